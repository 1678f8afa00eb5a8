"""Releases built from raw files, against plain Python. File contents are made up for the tests."""

import re
from collections import Counter

import pytest

from rhymebook.plans import releases
from rhymebook.plans.dataset import TargetExistsError
from rhymebook.sources.files import split_files

RHYME_HEADER, HEADWORD_HEADER = "小韻號,母,呼,等,重紐,韻,聲,反切", "小韻號,字頭,釋義"


def file_of(lines, end="\n", last=True):
    return (end.join(lines) + end * last).encode()


@pytest.mark.parametrize("range_bytes", [1, 2, 3, 7, 1 << 20])
def test_line_ends_and_cuts(spark, range_bytes):
    files = [b"", b"a", b"a\n", b"a\r\nb\r\n", b"a\rb\r\r\nc\n\r", b"\n\n\n", b"\r\n\r\n", "頭\n字\r\n末".encode(), b"x\xff\xfe\ny\xe9\r", b"long line " * 9 + b"\r\n.", b"\r", b"ab\r\n"]
    frame = spark.createDataFrame(list(enumerate(files)), "id int, content binary")
    lines = split_files(frame, "content", range_bytes).selectExpr("id", "line_no", "cast(line as binary) line").collect()
    found = {(r["id"], r["line_no"]): bytes(r["line"]) for r in lines}
    expected = {}
    for i, content in enumerate(files):
        parts = re.split(rb"\r\n|\r|\n", content)
        expected |= {(i, n): part for n, part in enumerate(parts[:-1] if not parts[-1] else parts, 1)}
    assert found == expected and len(lines) == len(expected)


@pytest.fixture(scope="module")
def raw(spark):
    first = [RHYME_HEADER, "1,端,,一,,東,平,德紅", "2,見,開,二,,江,平,", "3,來,,三,A,東,平聲,力中"]
    entries = [HEADWORD_HEADER, "1,東,方", "1,東,春", "1,東,春", "2,江,水", "9,無,", "1,凍,"]
    rows = [
        (1, file_of(first), file_of(entries)),
        (2, file_of([*first, "3,來,,三,,東,平,"]), file_of(entries)),  # an id twice: refused
        (4, b"\xef\xbb\xbf" + file_of([first[0], first[2], first[1], "4,端,,四,,先,平,"], "\r\n"),
         file_of([entries[0], "4,顛,", *entries[2:4], entries[1], "1,東,方", "2,江,河"], "\r", last=False)),
        (5, file_of(first), file_of(entries)[:-1] + "凍".encode()[:2] + b"\n"),  # a cut character: refused
        (6, file_of(first), b""),
        (7, file_of([RHYME_HEADER]), file_of([HEADWORD_HEADER])),
        (8, file_of(first), b"\xff\n\xff\n"),  # the header is checked, too
    ]
    return spark.createDataFrame(rows, "release_id bigint, small_rhyme_file binary, headword_file binary")


def test_read_release_files(spark, raw):
    found = {(r["release_id"], r["table_name"], r["line_no"]): r for r in releases.read_release_files(raw, range_bytes=5).collect()}
    row = found[4, "small_rhymes", 3]
    assert (row["small_rhyme_id"], row["initial"], row["division"], row["lower_speller"], row["headword_id"]) == (1, "端", 1, "紅", None)
    row = found[4, "headwords", 7]
    assert (row["headword_id"], row["small_rhyme_id"], row["headword"], row["gloss"], row["parse_error"]) == (6, 2, "江", "河", None)
    broken = found[5, "headwords", 7].asDict()
    assert {k: v for k, v in broken.items() if v is not None} == {
        "release_id": 5, "table_name": "headwords", "line_no": 7, "headword_id": 6, "parse_error": "encoding"}
    assert not any(k[:2] == (6, "headwords") or k[0] == 7 for k in found)


def test_each_release_has_its_own_gate(spark, raw, scratch):
    target = f"{scratch}/all"
    report = {r["release_id"]: tuple(r)[1:] for r in releases.build_releases(spark, raw, target).collect()}
    assert report[1] == ("published", 3, 6, 5, 0, 2)  # warnings: an orphan, a tone of two characters
    assert report[2] == ("refused", 4, 6, None, 2, 2)
    assert report[4] == ("published", 3, 6, 6, 0, 0)
    assert report[5][:5] == ("refused", 3, 6, None, 1)
    assert report[6] == ("refused", 3, 0, None, 1, 1)
    assert report[8] == ("refused", 3, 1, None, 2, 1)
    assert report[7] == ("published", 0, 0, 0, 0, 0)
    done, rhymes, headwords = releases.published_releases(spark, target)
    assert [tuple(r) for r in done.select("release_id", "next_release_id").orderBy("release_id").collect()] == [(1, 4), (4, 7), (7, None)]
    assert Counter(r[0] for r in headwords.select("release_id").collect()) == {1: 6, 4: 6} and rhymes.count() == 6
    with pytest.raises(TargetExistsError):
        releases.build_releases(spark, raw, target)

    changes = {tuple(r) for r in releases.release_changes(spark, target).where("release_id = 4").collect()}
    assert changes == {(4, 1, "small_rhymes", 3, None, "removed"), (4, 1, "small_rhymes", 4, None, "added"),
                       (4, 1, "headwords", 1, "東", "changed"), (4, 1, "headwords", 1, "凍", "removed"), (4, 1, "headwords", 2, "江", "changed"),
                       (4, 1, "headwords", 4, "顛", "added"), (4, 1, "headwords", 9, "無", "removed")}
    crosswalk = {tuple(r) for r in releases.entry_id_crosswalk(spark, target).collect()}
    assert crosswalk == {(1, 1, 4, 2), (1, 2, 4, 3), (1, 3, 4, 4), (1, 4, 4, 6), (1, 5, 4, None), (1, 6, 4, None),
                         *((4, i, 7, None) for i in range(1, 7))}


def test_no_release_at_all(spark, raw, scratch):
    assert releases.build_releases(spark, raw.where("release_id = 6"), f"{scratch}/a").count() == 1
    assert releases.release_changes(spark, f"{scratch}/a").count() == releases.entry_id_crosswalk(spark, f"{scratch}/a").count() == 0
