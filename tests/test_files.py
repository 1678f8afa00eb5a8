"""Reading raw files: line numbers in file order, whatever the split size.

The file contents are made up for the test.
"""

import os

from rhymebook.sources.files import read_line_files
from rhymebook.sources.parse import read_headwords, read_small_rhymes


def write(folder, name, lines, crlf=False):
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)


def test_line_numbers_do_not_depend_on_split_size(spark, scratch):
    big = ["小韻號,字頭,釋義"] + [f"{i % 50 + 1},字{i},釋{'義' * (i % 7)}" for i in range(5000)]
    write(scratch, "a.csv", big)
    write(scratch, "b.csv", ["小韻號,字頭,釋義", "1,東,方", ""], crlf=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("4096", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_line_files(spark, scratch).collect()
            got = {(os.path.basename(r["source_file"]), r["line_no"]): r["line"] for r in rows}
            want = {("a.csv", n): text for n, text in enumerate(big, 1)}
            want.update({("b.csv", 1): "小韻號,字頭,釋義\r", ("b.csv", 2): "1,東,方\r", ("b.csv", 3): "\r"})
            assert got == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_files_feed_the_parsers(spark, scratch):
    write(scratch, "r.csv", ["小韻號,母,呼,等,重紐,韻,聲,反切", "1,端,,一,,東,平,德紅"], crlf=True)
    rhymes = read_small_rhymes(read_line_files(spark, os.path.join(scratch, "r.csv"))).collect()
    assert [(r["small_rhyme_id"], r["lower_speller"], r["parse_error"]) for r in rhymes] == [(1, "紅", None)]
    write(scratch, "h.csv", ["小韻號,字頭,釋義", "1,東,方", "1,凍,"])
    entries = read_headwords(read_line_files(spark, os.path.join(scratch, "h.csv"))).collect()
    assert sorted((r["headword_id"], r["headword"], r["gloss"]) for r in entries) == [(1, "東", "方"), (2, "凍", "")]


def test_general_checks_find_each_rule(spark):
    from linetables import lines_df
    from rhymebook.operators import checks
    from rhymebook.sources.parse import parse_small_rhyme_lines

    parsed = parse_small_rhyme_lines(lines_df(spark, {"r": [
        "h", "1,端,中,一,,東,平,德紅", "1,端冬,,五,,東,平,德紅", "x,端,,一,a,東,平,德紅"]}))
    found = (checks.check_unique(parsed, "small_rhyme_id", "small_rhymes")
             .unionByName(checks.check_not_null(parsed, ["small_rhyme_id"], "small_rhymes"))
             .unionByName(checks.check_length(parsed, ["initial"], 1, "small_rhymes"))
             .unionByName(checks.check_allowed(parsed, "openness", ["開", "合"], "small_rhymes"))
             .unionByName(checks.check_allowed(parsed, "chongniu", ["A", "B"], "small_rhymes"))
             .unionByName(checks.check_range(parsed, "division", 1, 4, "small_rhymes")))
    got = sorted((r["line_no"], r["rule"], r["column_name"]) for r in found.collect())
    assert got == [(2, "allowed", "openness"), (2, "unique", "small_rhyme_id"), (3, "length", "initial"),
                   (3, "range", "division"), (3, "unique", "small_rhyme_id"), (4, "allowed", "chongniu"),
                   (4, "not_null", "small_rhyme_id")]
    entries = spark.createDataFrame([("h", 2, 1), ("h", 3, 7)], "source_file string, line_no bigint, small_rhyme_id bigint")
    orphans = checks.check_references(entries, parsed, "small_rhyme_id", "headwords").collect()
    assert [(r["line_no"], r["value"], r["severity"]) for r in orphans] == [(3, "7", "warning")]


def test_number_lines_over_files(spark, scratch):
    from rhymebook.sources.files import number_lines

    write(scratch, "b.csv", ["h", "1,東,x"])
    write(scratch, "a.csv", ["h", "1,東,y", "2,西,z"])
    got = sorted((os.path.basename(r["source_file"]), r["line_no"], r["headword_id"])
                 for r in number_lines(spark, scratch).collect())
    assert got == [("a.csv", 2, 1), ("a.csv", 3, 2), ("b.csv", 2, 3)]
