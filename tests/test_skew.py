"""Hot keys: one small rhyme holds a third of all entries. The rows are made up for the test.

Broadcast joins are switched off and the adaptive skew thresholds lowered, so
the joins run as sort-merge joins whose hot partitions get split; the results
must not change.
"""

import random

import pytest
from pyspark.sql import functions as F

from rhymebook.operators.homophones import homophone_pair_counts
from rhymebook.operators.views import entries_by_rhyme_group_and_voicing, headwords_full

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _tables(spark):
    rng = random.Random(4)
    initials, rhymes = "幫端見精影", "東支魚寒歌"
    small = [(i, initials[i % 5], None, 1 + i % 4, None, rhymes[i % 5], "平", None, None) for i in range(1, 301)]
    chars = [chr(0x4E00 + k) for k in range(400)]
    entries = []
    for n in range(1, 3001):
        sid = 1 if n % 3 == 0 else rng.randrange(2, 320)  # id 1 is hot; ids above 300 are orphans
        entries.append((n, sid, rng.choice(chars), ""))
    sr = spark.createDataFrame(small, "small_rhyme_id bigint, initial string, openness string, division int, "
                                      "chongniu string, rhyme string, tone string, upper_speller string, "
                                      "lower_speller string")
    hw = spark.createDataFrame(entries, "headword_id bigint, small_rhyme_id bigint, headword string, gloss string")
    return hw, sr, entries


def test_hot_small_rhyme(spark, skewed):
    hw, sr, entries = _tables(spark)
    attested = [e for e in entries if e[1] <= 300]
    assert headwords_full(hw, sr).count() == len(attested)
    total = entries_by_rhyme_group_and_voicing(hw, sr).agg(F.sum("entries")).first()[0]
    assert total == len(attested)
    by_rhyme = {}
    for _, sid, char, _ in attested:
        by_rhyme.setdefault(sid, set()).add(char)
    expected = {}
    for sid, chars in by_rhyme.items():
        for c in chars:
            expected.setdefault(c, set()).update(chars)
    got = {r["headword"]: r["homophones"] for r in homophone_pair_counts(hw, sr).collect()}
    assert got == {c: len(s) - 1 for c, s in expected.items()}


def test_homophones_over_several_large_small_rhymes(spark, skewed):
    hw, sr, entries = _tables(spark)
    got = [{r["headword"]: r["homophones"] for r in homophone_pair_counts(hw, sr, large).collect()}
           for large in (0, 9, 1000)]  # all, some and none of the small rhymes are large
    by_rhyme = {}
    for _, sid, char, _ in entries:
        if sid <= 300:
            by_rhyme.setdefault(sid, set()).add(char)
    expected = {c: len(set().union(*(s for s in by_rhyme.values() if c in s))) - 1 for c in set().union(*by_rhyme.values())}
    assert got == [expected] * 3


def test_memory_for_homophones_of_a_hot_small_rhyme(spark):
    """Each of 3,000 characters meets all others; their pairs, or a bitmap for each, are never held."""
    hw = spark.range(1, 3001).selectExpr("id AS headword_id", "1L AS small_rhyme_id", "concat('字', id) AS headword", "'' AS gloss")
    counts = homophone_pair_counts(hw, spark.range(1, 2).selectExpr("id AS small_rhyme_id"))
    assert [tuple(r) for r in counts.groupBy("homophones").count().collect()] == [(2999, 3000)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "bitmap_or_agg" not in plan
