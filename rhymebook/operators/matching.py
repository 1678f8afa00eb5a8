"""Matching the small rhymes of two sources of the dictionary whose ids have nothing to do with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.operators import checks

POSITION = ["initial", "openness", "division", "chongniu", "rhyme", "tone"]


def _described(small_rhyme: DataFrame) -> DataFrame:
    """Each small rhyme's id, position and fanqie; as structs, two of these are equal where both have the same nulls."""
    return small_rhyme.select("small_rhyme_id", F.struct(*POSITION).alias("position"),
                              F.struct("upper_speller", "lower_speller").alias("fanqie"))


def _characters(described: DataFrame, headword: DataFrame) -> DataFrame:
    """A row for each small rhyme and each distinct character entered under it."""
    entered = headword.where(F.col("headword") != "").select("small_rhyme_id", "headword").distinct()
    return described.distinct().join(entered, "small_rhyme_id")


def match_sources(small_rhyme: DataFrame, headword: DataFrame, other_small_rhyme: DataFrame, other_headword: DataFrame) -> DataFrame:
    """The counterpart of each small rhyme in another source: matched_id, with what speaks for it.

    Candidates have the same position. The one that shares most characters wins, then one with the same fanqie, then
    the smallest id. Only small rhymes that share a character are paired; for the others the smallest ids of each
    position and fanqie decide, so a position with many small rhymes does not bring all of their pairs.
    """
    own, other = _described(small_rhyme), _described(other_small_rhyme)
    spelled = F.col("fanqie.upper_speller").isNotNull() & F.col("fanqie.lower_speller").isNotNull()
    places = other.groupBy("position").agg(F.countDistinct("small_rhyme_id").alias("candidates"), F.min("small_rhyme_id").alias("any_id"))
    spellings = other.where(spelled).groupBy("position", "fanqie").agg(F.min("small_rhyme_id").alias("spelled_id"))

    theirs = _characters(other, other_headword).select(
        "position", "headword", F.col("small_rhyme_id").alias("id"), F.col("fanqie").alias("other_fanqie"))
    key = ["small_rhyme_id", "position", "fanqie"]
    pairs = (_characters(own, headword).join(theirs, ["position", "headword"]).groupBy(*key, "id", "other_fanqie")
             .agg(F.count(F.lit(1)).alias("shared")).withColumn("same", spelled & (F.col("fanqie") == F.col("other_fanqie"))))
    # The complement of an id orders ids from the largest to the smallest.
    best = pairs.groupBy(*key).agg(F.max_by(F.struct("id", "shared", "same"), F.struct("shared", "same", F.bitwise_not("id"))).alias("best"))

    found = own.join(places, "position", "left").join(spellings, ["position", "fanqie"], "left").join(best, key, "left")
    some = F.col("candidates").isNotNull()
    return found.select(
        "small_rhyme_id", F.coalesce("best.id", "spelled_id", "any_id").alias("matched_id"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(some, F.coalesce("best.shared", F.lit(0))).cast("bigint").alias("shared_characters"),
        F.when(some, F.coalesce("best.same", F.col("spelled_id").isNotNull())).alias("same_fanqie"))


#: Pairs every small rhyme with all of its candidates.
MATCH_SOURCES_SQL = "WITH " + checks.FINDINGS_SQL_CTES + """,
loadable AS (
  SELECT * FROM sr ANTI JOIN (SELECT source_file, line_no FROM findings WHERE table_name = 'small_rhymes'
    AND severity = 'error' AND rule <> 'unique') USING (source_file, line_no)),
other AS (
  SELECT * FROM loadable QUALIFY row_number() OVER (
    PARTITION BY small_rhyme_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1),
own_characters AS (
  SELECT small_rhyme_id, list(DISTINCT headword) AS characters FROM headword WHERE headword <> '' GROUP BY 1),
other_characters AS (
  SELECT small_rhyme_id, list(DISTINCT headword) AS characters FROM hw
  WHERE parse_error IS NULL AND small_rhyme_id IS NOT NULL AND headword <> '' GROUP BY 1),
pairs AS (
  SELECT s.small_rhyme_id, o.small_rhyme_id AS id,
         coalesce(len(list_intersect(a.characters, b.characters)), 0) AS shared,
         coalesce(s.upper_speller = o.upper_speller AND s.lower_speller = o.lower_speller, false) AS same
  FROM small_rhyme s LEFT JOIN other o
    ON s.initial IS NOT DISTINCT FROM o.initial AND s.openness IS NOT DISTINCT FROM o.openness
   AND s.division IS NOT DISTINCT FROM o.division AND s.chongniu IS NOT DISTINCT FROM o.chongniu
   AND s.rhyme IS NOT DISTINCT FROM o.rhyme AND s.tone IS NOT DISTINCT FROM o.tone
  LEFT JOIN own_characters a ON a.small_rhyme_id = s.small_rhyme_id
  LEFT JOIN other_characters b ON b.small_rhyme_id = o.small_rhyme_id)
SELECT small_rhyme_id, id AS matched_id, count(id) OVER (PARTITION BY small_rhyme_id) AS candidates,
       CASE WHEN id IS NOT NULL THEN shared END AS shared_characters, CASE WHEN id IS NOT NULL THEN same END AS same_fanqie
FROM pairs QUALIFY row_number() OVER (PARTITION BY small_rhyme_id ORDER BY shared DESC, same DESC, id) = 1
"""
