"""Parsing, derived columns and the join on small hand-written files.

All rows here are made up for the test; they are not dictionary data.
"""

from pyspark.sql import functions as F

from linetables import lines_df
from rhymebook.operators import checks
from rhymebook.operators.views import HEADWORDS_FULL_COLUMNS, SMALL_RHYMES_FULL_COLUMNS, headwords_full, \
    small_rhymes_full
from rhymebook.sources.parse import SMALL_RHYME_COLUMNS, read_headwords, read_small_rhymes

RHYME_FILE = [
    "小韻號,母,呼,等,重紐,韻,聲,反切",
    "1,端,,一,,東,平,德紅",
    "2,見,開,三,B,支,平,居宜",
    "3,來,合,一,,戈,平,落戈",
    "4,清,開,三,,清,平,七情",
    "5,羣,開,三,A,眞,上,",
    "6,群,開,三,,真,去,𠀀刃",
    "7,以,合,四,,先,入,弋雪切",
    "8,日,,二,,江,,而江",
]

HEADWORD_FILE = [
    "小韻號,字頭,釋義",
    "1,東,方位，日出處",
    "1,凍,",
    "99,孤,無小韻",
    '2,"羈","引號"',
    "1,東,又音",
    "6,𠀀,罕用字",
]

EXPECTED_FULL = [
    (1, "端一東平", "端", None, "一", None, "東", "平", "全清", "舌", "端", "通", 5, 1, 1, 1, "德", "紅"),
    (2, "見開三B支平", "見", "開", "三", "B", "支", "平", "全清", "牙", "見", "止", 30, 3, 3, 5, "居", "宜"),
    (3, "來合一戈平", "來", "合", "一", None, "戈", "平", "次濁", "舌", None, "果", 9, 9, 1, None, "落", "戈"),
    (4, "清開三清平", "清", "開", "三", None, "清", "平", "次清", "齒", "精", "梗", 15, 12, 3, 43, "七", "情"),
    (5, "羣開三A眞上", "羣", "開", "三", "A", "眞", "上", "全濁", "牙", "見", "臻", 32, 6, 3, 21, None, None),
    (6, "群開三真去", "群", "開", "三", None, "真", "去", None, None, None, None, None, None, 3, None, "𠀀", "刃"),
    (7, "以合四先入", "以", "合", "四", None, "先", "入", "次濁", "喉", None, "山", 38, 7, 4, 32, "弋", "雪"),
    (8, "日二江", "日", None, "二", None, "江", "", "次濁", "齒", None, "江", 29, 2, 2, 4, "而", "江"),
]


def _stored(spark):
    rhymes = read_small_rhymes(lines_df(spark, {"r.csv": RHYME_FILE})).select(*SMALL_RHYME_COLUMNS)
    entries = read_headwords(lines_df(spark, {"h.csv": HEADWORD_FILE})).select(
        "headword_id", "small_rhyme_id", "headword", "gloss")
    return rhymes, entries


def test_small_rhymes_full_golden_rows(spark):
    rhymes, _ = _stored(spark)
    full = small_rhymes_full(rhymes)
    assert full.columns == SMALL_RHYMES_FULL_COLUMNS
    assert sorted(tuple(r) for r in full.collect()) == EXPECTED_FULL
    types = dict(full.dtypes)
    assert types["小韻號"] == "bigint" and types["母號"] == "int" and types["等數字"] == "int"


def test_headwords_full_golden_rows(spark):
    rhymes, entries = _stored(spark)
    full = headwords_full(entries, rhymes)
    assert full.columns == HEADWORDS_FULL_COLUMNS
    got = sorted((r["字頭號"], r["字頭"], r["小韻號"], r["音韻描述"], r["解釋"]) for r in full.collect())
    assert got == [(1, "東", 1, "端一東平", "方位，日出處"), (2, "凍", 1, "端一東平", ""),
                   (4, '"羈"', 2, "見開三B支平", '"引號"'), (5, "東", 1, "端一東平", "又音"),
                   (6, "𠀀", 6, "群開三真去", "罕用字")]


def test_orphan_is_the_only_reference_warning(spark):
    report = checks.validation_report(lines_df(spark, {"r.csv": RHYME_FILE}), lines_df(spark, {"h.csv": HEADWORD_FILE}))
    rows = [tuple(r) for r in report.select("table_name", "line_no", "rule", "value", "severity").collect()]
    assert ("headwords", 4, "reference", "99", "warning") in rows
    assert [r for r in rows if r[4] == "error"] == []
    # The empty tone of small rhyme 8 is a length warning only.
    assert ("small_rhymes", 9, "length", "", "warning") in rows


EDGE_CASES = [
    ("9,端,,一,,東,平", {"field_count"}),
    ("9,端,,一,,東,平,德紅,x", {"field_count"}),
    ("x,端,,一,,東,平,德紅", {"not_null"}),
    ("1.5,端,,一,,東,平,德紅", {"not_null"}),
    ("1_0,端,,一,,東,平,德紅", {"not_null"}),
    ("1,端,,一,,東,平,德紅", {"unique"}),
    ("9,,,一,,東,平,德紅", {"length"}),
    ("9,端,中,一,,東,平,德紅", {"allowed"}),
    ("9,端,,〇,,東,平,德紅", {"range"}),
    ("9,端,,,,東,平,德紅", {"range"}),
    ("9,端,,五,,東,平,德紅", {"range"}),
    ("9,端,,一二,,東,平,德紅", set()),
    ("9,端,,一,a,東,平,德紅", {"allowed"}),
    ("9,端,,一,,東冬,平,德紅", {"length"}),
    ("9,端,,一,,東,平聲,德紅", set()),
    ("9,端,,一,,東,平,德", {"length"}),
    ("", {"field_count"}),
    (" +9 ,端,,一,,東,平,德紅", set()),
]


def test_edge_cases_have_their_error_rules(spark):
    for line, rules in EDGE_CASES:
        rhymes = lines_df(spark, {"r.csv": RHYME_FILE + [line]})
        report = checks.validation_report(rhymes, lines_df(spark, {"h.csv": HEADWORD_FILE[:1]}))
        errors = {r["rule"] for r in report.where((F.col("severity") == "error") & (F.col("line_no") == 10)).collect()}
        assert errors == rules, line


def test_division_and_fanqie_parsing(spark):
    rows = read_small_rhymes(lines_df(spark, {"r.csv": [
        "h", "1,端,,一二,,東,平,德", "2,端,,五,,東,平,", "3,端,,,,東,平,德紅切", "4,端,,一,,東,平,德紅\r"]})).collect()
    got = {r["line_no"]: (r["division"], r["upper_speller"], r["lower_speller"]) for r in rows}
    assert got == {2: (1, "德", ""), 3: (-1, None, None), 4: (0, "德", "紅"), 5: (1, "德", "紅")}


def test_crlf_header_only_and_blank_lines(spark):
    entries = read_headwords(lines_df(spark, {"a.csv": ["h\r", "1,東,x\r", "\r"], "b.csv": ["h"]})).collect()
    got = sorted((r["source_file"], r["line_no"], r["headword_id"], r["gloss"], r["parse_error"]) for r in entries)
    assert got == [("a.csv", 2, 1, "x", None), ("a.csv", 3, 2, None, "field_count")]
