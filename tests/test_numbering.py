"""Global numbering in file order does not depend on partitioning."""

import random

from pyspark.sql import functions as F

from linetables import lines_df
from rhymebook.operators.ordering import number_rows
from rhymebook.sources.parse import number_headword_lines


def test_number_rows_is_gapless_and_ordered(spark):
    rng = random.Random(7)
    keys = rng.sample(range(100000), 3000)
    df = spark.createDataFrame([(f"f{k % 13:02d}", k) for k in keys], "f string, k bigint")
    expected = {key: i for i, key in enumerate(sorted((f"f{k % 13:02d}", k) for k in keys), 1)}
    for parts in (1, 3, 17):
        got = number_rows(df.repartition(parts), ["f", "k"], "n", partitions=parts + 2).collect()
        assert {(r["f"], r["k"]): r["n"] for r in got} == expected


def test_headword_numbering_matches_sorted_order(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/headword_lines.parquet")
    numbered = number_headword_lines(lines.repartition(5)).toPandas()
    data = lines.where("line_no >= 2").select("source_file", "line_no").toPandas()
    data = data.sort_values(["source_file", "line_no"], kind="stable").reset_index(drop=True)
    data["headword_id"] = range(1, len(data) + 1)
    merged = numbered.merge(data, on=["source_file", "line_no"], suffixes=("", "_expected"))
    assert len(merged) == len(data) == len(numbered)
    assert (merged["headword_id"] == merged["headword_id_expected"]).all()


def test_binary_path_order(spark):
    # File names and lines are made up for the test.
    # Upper-case sorts before lower-case, and a longer path after its prefix.
    files = {"b.csv": ["h", "1,甲,"], "B.csv": ["h", "1,乙,"], "b.csv2": ["h", "1,丙,"]}
    got = number_headword_lines(lines_df(spark, files)).orderBy("headword_id").select("source_file").collect()
    assert [r[0] for r in got] == ["B.csv", "b.csv", "b.csv2"]


def test_repeated_lines_get_their_own_numbers(spark):
    files = {"a.csv": ["h", "1,東,x", "1,東,x", "1,東,x"]}
    ids = [r[0] for r in number_headword_lines(lines_df(spark, files)).select(F.col("headword_id")).collect()]
    assert sorted(ids) == [1, 2, 3]


def test_gaps_and_repeats_in_line_numbers(spark):
    rng = random.Random(5)
    # Made-up lines: whole files, gaps, repeats that make up for gaps, and numbers in far blocks.
    files = {"a": list(range(2, 60)), "b": [2, 4, 5, 9], "c": [3, 3, 5, 5, 7, 7, 70_000, 70_001], "d": [2, 2, 4], "e": [40_000 + i for i in range(30)]}
    rows = [(f, n) for f, numbers in files.items() for n in numbers]
    rng.shuffle(rows)
    got = number_headword_lines(spark.createDataFrame(rows, "source_file string, line_no bigint").repartition(4)).collect()
    assert [(r["source_file"], r["line_no"]) for r in sorted(got, key=lambda r: r["headword_id"])] == sorted(rows)
    assert sorted(r["headword_id"] for r in got) == list(range(1, len(rows) + 1))


def test_running_totals(spark, monkeypatch):
    from rhymebook.operators import ordering

    monkeypatch.setattr(ordering, "ROWS_SUMMED_TOGETHER", 7)
    df = spark.range(100).selectExpr("id", "id % 9 AS v").repartition(3)
    got = {r["id"]: r["t"] for r in ordering.running_totals(df, ["id"], "v", "t").collect()}
    assert got == {i: sum(k % 9 for k in range(i)) for i in range(100)}
