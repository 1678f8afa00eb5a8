"""Homophones: characters that share a reading (are entries of one small rhyme).

A small rhyme can hold a large share of all entries, so no job here expands
a small rhyme into all pairs of its characters:

* components link each character to the smallest character of each of its
  small rhymes (a star per small rhyme) and run the iterative components job;
* exact homophone counts keep the characters met as bits of 64-bit words. Only
  small rhymes of up to ``LARGE`` characters are expanded into pairs. Characters
  that are in the same larger small rhymes meet the same characters there, so
  these are gathered once for all of them;
* estimated homophone counts merge fixed-size cardinality sketches:
  one HyperLogLog sketch per small rhyme, merged per character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.operators.components import connected_components, star_edges, with_component_sizes
from rhymebook.operators.entries import attested_readings
from rhymebook.operators.ordering import number_rows
from rhymebook.plans.workspace import reliable_checkpoint

# log2 of the number of HyperLogLog buckets: relative standard error about
# 1.04 / sqrt(2**14) = 0.8%.
SKETCH_LG_K = 14

# The most characters of a small rhyme whose pairs are expanded.
LARGE = 1024


def _memberships(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Distinct (small_rhyme_id, headword) of 字頭全, non-empty headwords only."""
    return attested_readings(headword.where(F.col("headword") != ""), small_rhyme)


def homophone_components(headword: DataFrame, small_rhyme: DataFrame) -> DataFrame:
    """Group characters linked through shared readings, directly or in chains.

    Returns (headword, component, component_size); the component is named by
    its smallest character in code-point order.
    """
    # The distinct readings feed both the node set and the star edges: materialise them once.
    members = reliable_checkpoint(_memberships(headword, small_rhyme))
    nodes = members.select(F.col("headword").alias("node"))
    # Star edges join two members, and every member is a node.
    labels = connected_components(nodes, star_edges(members, "small_rhyme_id", "headword"), edges_within_nodes=True)
    return (with_component_sizes(labels, "component_size")
            .select(F.col("node").alias("headword"), "component", "component_size"))


def _as_bits(characters: DataFrame, key: str, char_id: str) -> DataFrame:
    """The characters of each key as (key, word, bits): bit i of word w stands for character 64 * w + i."""
    bit = F.expr(f"shiftleft(1L, cast({char_id} & 63 AS int))")
    return characters.groupBy(key, F.shiftright(char_id, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def homophone_pair_counts(headword: DataFrame, small_rhyme: DataFrame, large: int = LARGE) -> DataFrame:
    """For each character, how many other characters share at least one reading with it.

    Exact: the characters met in small rhymes of more than ``large`` characters,
    and those met only in others, minus the character itself.
    """
    members = _memberships(headword, small_rhyme)
    # Frequent characters get neighbouring numbers, so that they share words.
    ids = number_rows(members.groupBy("headword").count(), [F.desc("count"), "headword"], "char_id").drop("count")
    keyed = reliable_checkpoint(members.join(ids, "headword").select("small_rhyme_id", "char_id"))
    large_ones = keyed.groupBy("small_rhyme_id").count().where(F.col("count") > large).select("small_rhyme_id")

    in_large = keyed.join(large_ones, "small_rhyme_id", "left_semi")
    placed = in_large.groupBy("char_id").agg(F.sort_array(F.collect_list("small_rhyme_id")).alias("places"))
    groups = placed.groupBy("places").agg(F.min("char_id").alias("group"))
    group_of = placed.join(groups, "places").select("char_id", "group")
    met_by_group = (groups.select("group", F.explode("places").alias("small_rhyme_id"))
                    .join(_as_bits(in_large, "small_rhyme_id", "char_id"), "small_rhyme_id")
                    .groupBy("group", "word").agg(F.bit_or("bits").alias("met")))
    met_in_large = group_of.join(met_by_group.groupBy("group").agg(F.sum(F.bit_count("met")).alias("n")), "group")

    sets = (keyed.join(large_ones, "small_rhyme_id", "left_anti")
            .groupBy("small_rhyme_id").agg(F.collect_list("char_id").alias("others")))
    pairs = sets.select(F.explode("others").alias("char_id"), "others").select("char_id", F.explode("others").alias("other"))
    only_in_others = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("met", F.lit(0).cast("bigint"))))
    met_elsewhere = (_as_bits(pairs, "char_id", "other").join(group_of, "char_id", "left")
                     .join(met_by_group, ["group", "word"], "left")
                     .select("char_id", F.bit_count(only_in_others).alias("n")))

    counts = (met_in_large.select("char_id", "n").unionByName(met_elsewhere)
              .groupBy("char_id").agg((F.sum("n") - 1).alias("homophones")))
    return counts.join(ids, "char_id").select("headword", "homophones")


HOMOPHONE_PAIR_COUNTS_SQL = """
WITH m AS (
  SELECT DISTINCT h.small_rhyme_id, h.headword FROM headword h JOIN small_rhyme s ON h.small_rhyme_id = s.small_rhyme_id
  WHERE h.headword <> '')
SELECT a.headword, count(DISTINCT b.headword) FILTER (WHERE b.headword <> a.headword) AS homophones
FROM m a JOIN m b ON a.small_rhyme_id = b.small_rhyme_id GROUP BY a.headword
"""


def approx_homophone_counts(headword: DataFrame, small_rhyme: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimate for each character how many other characters share a reading with it.

    The estimate is the sketched size of the union of the character sets of its
    small rhymes, minus the character itself; a character alone in all its
    small rhymes gets exactly 0.
    """
    members = _memberships(headword, small_rhyme)
    sketches = members.groupBy("small_rhyme_id").agg(
        F.hll_sketch_agg("headword", lg_k).alias("sketch"), F.count(F.lit(1)).alias("size"))
    merged = (members.join(sketches, "small_rhyme_id").groupBy("headword")
              .agg(F.hll_union_agg("sketch", True).alias("sketch"), F.max("size").alias("largest")))
    estimate = F.round(F.hll_sketch_estimate("sketch")) - 1
    # A character that is alone in every one of its small rhymes has no homophone.
    homophones = F.when(F.col("largest") <= 1, F.lit(0.0)).otherwise(F.greatest(estimate, F.lit(0)).cast("double"))
    return merged.select("headword", homophones.alias("homophones"))
