"""Matching small rhymes across sources; all rows are made up for the test."""

from rhymebook.operators.matching import match_sources
from rhymebook.plans.dataset import SMALL_RHYME_SCHEMA


def test_characters_then_fanqie_then_id_decide(spark):
    east, none = ("端", None, 1, None, "東", "平"), (None, None)
    own = [(1, *east, "德", "紅"), (2, *east, *none), (3, *east, "多", "東"), (4, "見", "開", 3, "A", "支", "平", "居", "宜")]
    other = [(70, *east, *none), (50, *east, "多", "東"), (60, *east, "德", "紅"), (40, "見", "開", 3, "B", "支", "平", "居", "宜")]
    entries = [(1, "東"), (1, "凍"), (1, "凍"), (2, ""), (4, "支")]
    others = [(70, "東"), (70, "凍"), (60, "東"), (50, ""), (40, "支")]
    found = match_sources(*(spark.createDataFrame(rows, schema) for rows, schema in (
        (own, SMALL_RHYME_SCHEMA), (entries, "small_rhyme_id bigint, headword string"),
        (other, SMALL_RHYME_SCHEMA), (others, "small_rhyme_id bigint, headword string"))))
    assert sorted(map(tuple, found.collect())) == [
        (1, 70, 3, 2, False), (2, 50, 3, 0, False), (3, 50, 3, 0, True), (4, None, 0, None, None)]
