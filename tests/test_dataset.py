"""Building, publishing and merging; all rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from linetables import lines_df
from rhymebook.plans import dataset, jobs

CLEAN_RHYMES = ["小韻號,母,呼,等,重紐,韻,聲,反切", "1,端,,一,,東,平,德紅", "2,見,開,三,B,支,平,居宜"]
CLEAN_HEADWORDS = ["小韻號,字頭,釋義", "1,東,方", "1,凍,", "9,孤,無"]


def test_build_publishes_tables_marker_and_views(spark, scratch):
    target = os.path.join(scratch, "ds")
    report = dataset.build_dataset(spark, lines_df(spark, {"r": CLEAN_RHYMES}),
                                   lines_df(spark, {"h": CLEAN_HEADWORDS}), target)
    assert [r["rule"] for r in report.collect()] == ["reference"]
    assert dataset.is_complete(spark, target)
    sr = spark.read.parquet(f"{target}/small_rhyme")
    assert sr.columns == [f.split()[0] for f in dataset.SMALL_RHYME_SCHEMA.split(", ")]
    hw = spark.read.parquet(f"{target}/headword")
    assert sorted(tuple(r) for r in hw.collect()) == [(1, 1, "東", "方"), (2, 1, "凍", ""), (3, 9, "孤", "無")]
    assert spark.sql("SELECT count(*) FROM `字頭全`").first()[0] == 2
    assert spark.sql("SELECT count(*) FROM `小韻`").first()[0] == 2
    with pytest.raises(dataset.TargetExistsError):
        dataset.build_dataset(spark, lines_df(spark, {"r": CLEAN_RHYMES}), lines_df(spark, {"h": CLEAN_HEADWORDS}),
                              target)


def test_build_with_errors_writes_nothing(spark, scratch):
    target = os.path.join(scratch, "ds")
    report = dataset.build_dataset(spark, lines_df(spark, {"r": CLEAN_RHYMES + ["2,端,,一,,東,平,德紅"]}),
                                   lines_df(spark, {"h": CLEAN_HEADWORDS}), target)
    assert sorted(r["line_no"] for r in report.where(F.col("rule") == "unique").collect()) == [3, 4]
    assert not os.path.exists(target)


def test_quarantine_keeps_good_lines(spark, scratch):
    target = os.path.join(scratch, "ds")
    rhymes = CLEAN_RHYMES + ["2,端,,一,,東,平,德紅", "3,端,中,五,,東,平,德紅", "4,端,,一,,東,平聲,德紅"]
    quarantine = dataset.build_dataset_quarantine(spark, lines_df(spark, {"r": rhymes}),
                                                  lines_df(spark, {"h": CLEAN_HEADWORDS + ["x,東,", "1,a,b,c"]}),
                                                  target)
    got = sorted((r["table_name"], r["line_no"], tuple(r["rules"])) for r in quarantine.collect())
    assert got == [("headwords", 5, ("not_null",)), ("headwords", 6, ("field_count",)),
                   ("small_rhymes", 3, ("unique",)), ("small_rhymes", 4, ("unique",)),
                   ("small_rhymes", 5, ("allowed", "range"))]
    assert sorted(r[0] for r in spark.read.parquet(f"{target}/small_rhyme").select("small_rhyme_id").collect()) \
        == [1, 4]
    assert sorted(r[0] for r in spark.read.parquet(f"{target}/headword").select("headword_id").collect()) \
        == [1, 2, 3]
    warnings = {r["rule"] for r in spark.read.parquet(f"{target}/warnings").collect()}
    assert warnings == {"length", "reference"}
    assert dataset.is_complete(spark, target)


def test_export_round_trip(spark, scratch, data_dir):
    sr = spark.read.parquet(f"{data_dir}/sf0.001/small_rhyme.parquet")
    hw = spark.read.parquet(f"{data_dir}/sf0.001/headword.parquet")
    target = os.path.join(scratch, "release")
    counts = {r["view"]: r["rows"] for r in dataset.export_views(spark, sr, hw, target).collect()}
    from rhymebook.operators.views import headwords_full, small_rhymes_full
    for name, view in (("小韻全", small_rhymes_full(sr)), ("字頭全", headwords_full(hw, sr))):
        back = spark.read.parquet(f"{target}/{name}")
        assert back.columns == view.columns
        assert back.exceptAll(view).count() == 0 and view.exceptAll(back).count() == 0
        assert counts[name] == view.count()


def test_upsert_latest_line_wins_and_is_idempotent(spark, scratch):
    first = lines_df(spark, {"a": ["h", "1,端,,一,,東,平,德紅", "2,見,開,三,B,支,平,居宜"]},
                     {"a": "2026-01-01 00:00:00"})
    second = lines_df(spark, {"b": ["h", "1,透,,一,,東,平,他紅", "2,x,開,五,B,支,平,居宜"]},
                      {"b": "2026-01-02 00:00:00"})
    table = os.path.join(scratch, "current")
    dataset.upsert_small_rhymes(spark, first, table)
    once = dataset.upsert_small_rhymes(spark, second, table)
    got = {r["small_rhyme_id"]: (r["source_file"], r["initial"]) for r in once.collect()}
    assert got == {1: ("b", "透"), 2: ("a", "見")}
    again = dataset.upsert_small_rhymes(spark, second, table)
    assert sorted(map(tuple, again.drop("received_at").collect())) == sorted(map(tuple, once.drop("received_at")
                                                                                 .collect()))


def test_the_last_load_is_merged_again(spark, data_dir):
    current = jobs.upsert_small_rhymes(spark, f"{data_dir}/sf0.001")
    folders = {os.path.dirname(f) for f in current.inputFiles()}
    assert sorted(map(os.path.basename, folders)) == ["s00000002", "v00000003", "v00000004"]
    table = os.path.dirname(folders.pop())
    assert set(spark.read.parquet(f"{table}/v00000003").collect()) == set(spark.read.parquet(f"{table}/v00000004").collect())


def test_loads_store_their_own_rows_and_compaction_changes_none(spark, scratch):
    table = os.path.join(scratch, "t")
    assert dataset.compact_small_rhymes(spark, table) is None
    loads = {"b": ["h", "1,端,,一,,東,平,德紅", "2,見,開,三,B,支,平,居宜", "2,見,開,三,A,支,平,居宜"],
             "c": ["h", "3,來,合,一,,戈,平,落戈"],
             "a": ["h", "1,透,,一,,東,平,他紅", "4,日,,二,,江,平,而江"],  # came late: older than the rows it meets
             "d": ["h", "3,透,合,一,,戈,平,落戈", "x,端,,一,,東,平,德紅"]}
    at = {name: f"2026-01-0{day} 00:00:00" for name, day in {"a": 1, "b": 2, "c": 3, "d": 4}.items()}
    seen = {}

    def rows(df):
        return sorted((r["small_rhyme_id"], r["source_file"], r["line_no"]) for r in df.collect())

    for number, (name, lines) in enumerate(loads.items(), 1):
        for line_no, line in enumerate(lines[1:], 2):
            if line[0] != "x":
                seen[int(line[0])] = max(seen.get(int(line[0]), ("", 0)), (name, line_no))
        expected = sorted((i, *place) for i, place in seen.items())
        assert rows(dataset.upsert_small_rhymes(spark, lines_df(spark, {name: lines}, at), table)) == expected
        load = max(n for n in os.listdir(table) if n[0] == "v")
        assert {r["source_file"] for r in spark.read.parquet(f"{table}/{load}").collect()} == {name}
        if number in (2, 3):
            assert rows(dataset.compact_small_rhymes(spark, table)) == expected
    newest = max(n for n in os.listdir(table) if n[0] == "s")
    os.remove(f"{table}/{newest}/{dataset.COMPLETE_MARKER}")  # as if that compaction had failed
    assert rows(dataset.current_small_rhymes(spark, table)) == expected


def test_build_from_files(spark, scratch):
    for name, lines in (("r.csv", CLEAN_RHYMES), ("h.csv", CLEAN_HEADWORDS)):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    target = os.path.join(scratch, "ds")
    report = dataset.build_dataset_from_files(spark, os.path.join(scratch, "r.csv"), os.path.join(scratch, "h.csv"),
                                              target)
    assert [r["rule"] for r in report.collect()] == ["reference"]
    assert spark.read.parquet(f"{target}/headword").count() == 3


def test_build_with_broken_text_writes_nothing(spark, scratch):
    target = os.path.join(scratch, "ds")
    rhymes = lines_df(spark, {"r": CLEAN_RHYMES}).withColumn(  # made up: a character cut off after its first byte
        "line", F.when(F.col("line_no") == 2, F.concat("line", F.expr("CAST(X'E6' AS STRING)"))).otherwise(F.col("line")))
    report = dataset.build_dataset(spark, rhymes, lines_df(spark, {"h": CLEAN_HEADWORDS}), target)
    # Entries of the small rhyme on the broken line are no orphans.
    assert sorted((r["rule"], r["line_no"]) for r in report.collect()) == [("encoding", 2), ("reference", 4)]
    assert not os.path.exists(target)


def test_views_need_a_complete_folder(spark, scratch):
    target = os.path.join(scratch, "ds")
    dataset.build_dataset(spark, lines_df(spark, {"r": CLEAN_RHYMES}), lines_df(spark, {"h": CLEAN_HEADWORDS}), target)
    dataset.register_views(spark, target)
    assert spark.sql("SELECT count(*) FROM `字頭`").first()[0] == 3
    os.remove(f"{target}/{dataset.COMPLETE_MARKER}")
    with pytest.raises(dataset.IncompleteDatasetError):
        dataset.register_views(spark, target)


def test_merge_after_a_failed_merge(spark, scratch):
    table, lines = os.path.join(scratch, "t"), lines_df(spark, {"r": CLEAN_RHYMES})
    dataset.upsert_small_rhymes(spark, lines, table)
    os.makedirs(f"{table}/v00000002")  # what a merge leaves that ended before its marker
    merged = dataset.upsert_small_rhymes(spark, lines_df(spark, {"s": ["h", "2,見,開,三,A,支,平,居宜"]},
                                                         {"s": "2030-01-01 00:00:00"}), table)
    assert sorted((r["small_rhyme_id"], r["source_file"]) for r in merged.collect()) == [(1, "r"), (2, "s")]
