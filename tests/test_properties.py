"""Whole-table properties of the views and cross-tables."""

from pyspark.sql import functions as F

from rhymebook.functions import vocabulary as V
from rhymebook.operators.entries import initial_division_table, rhyme_openness_table
from rhymebook.operators.views import headwords_full, small_rhymes_full


def _tables(spark, data_dir, sf):
    return (spark.read.parquet(f"{data_dir}/{sf}/headword.parquet"),
            spark.read.parquet(f"{data_dir}/{sf}/small_rhyme.parquet"))


def test_view_row_counts(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        headword, small_rhyme = _tables(spark, data_dir, sf)
        assert small_rhymes_full(small_rhyme).count() == small_rhyme.count()
        orphans = headword.join(small_rhyme, "small_rhyme_id", "left_anti").count()
        assert headwords_full(headword, small_rhyme).count() + orphans == headword.count()


def test_cross_table_cells_sum_to_rows(spark, data_dir):
    _, small_rhyme = _tables(spark, data_dir, "sf0.01")
    rows = small_rhyme.where(F.col("division").between(1, 4)).count()
    a1 = initial_division_table(small_rhyme).agg(*[F.sum(d) for d in V.DIVISION_NUMERALS]).first()
    assert sum(a1) == rows
    a2 = rhyme_openness_table(small_rhyme).agg(F.sum("開") + F.sum("合") + F.sum("中立")).first()[0]
    assert a2 == small_rhyme.count()


def test_derived_classes_are_null_exactly_for_unknown_values(spark, data_dir):
    _, small_rhyme = _tables(spark, data_dir, "sf0.01")
    full = small_rhymes_full(small_rhyme)
    known_initial = F.col("母").isin(V.known_initials())
    known_rhyme = F.col("韻").isin(V.known_rhymes())
    assert full.where(known_initial != F.col("清濁").isNotNull()).count() == 0
    assert full.where(known_initial != F.col("母號").isNotNull()).count() == 0
    assert full.where(known_rhyme != F.col("攝").isNotNull()).count() == 0
    assert full.where(F.col("音韻描述").isNull()).count() == 0
