"""Mix documents of many sources to target weights by systematic sampling.

Every document of a source is expected `target / source size` times in the mix. The expected copies are prefix-summed
within the source, shifted by one random offset, and a document is taken once for each whole number that its stretch of
the sum crosses. So a document is taken the whole number of times just below or just above its expectation, and each
source comes out near its target.

No source is ever handled by one task: documents fall into cells by source, size class and hash; only one row per cell
is summed across cells, and only the documents of one cell are ranked together. Because cells run in order of size,
long and short documents are thinned or repeated evenly. Everything is integer arithmetic on built-in functions, so a
rerun gives the same mix, whatever the partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.plans.workspace import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are whole multiples of 2 ** -UNIT_BITS.
UNIT_BITS = 24
#: Cells per source and size class. A cell is ranked in one task.
CELLS = 128


def word_count(text: str | Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn, over and over.

    `sources` has one row per source, with the column `source`; returns it with `weight`.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Share `budget` times the size of all sources among them by weight.

    `sources` has one row per source with `source_size` and `weight`. No target exceeds `most` times its source's
    size; what a source can't take is shared by the others, by weight. Returns `sources` with `target`.
    """
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    # In order of limit / weight, the sources that reach their limit come first. `level` is the share of one unit of
    # weight if exactly the sources before this one are at their limit; it is greatest where that is true.
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sources.withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(budget)))
            .withColumn("_level", (F.col("_total") - before) / rest)
            .withColumn("target", F.least(limit, F.col("weight") * F.max("_level").over(everything)).cast("double"))
            .drop("_total", "_level"))


def mix(docs: DataFrame, size: str, weights: Sequence[float], budget: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    `docs` has the columns `source` and `size` (a whole number; null counts as 0) and any others. Returns its rows with
    `source_size`, `target` (both of the row's source) and `copies`, which replace columns of those names.
    Rows with a null source form a source of their own. Empty documents are taken as often as others of their source,
    or never if the whole source is empty. Repeated rows are drawn one by one. Reruns with the same seed agree.
    """
    out = ("source_size", "target", "copies")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in out])
    keyed = (docs.select(row.alias("row"), F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("unnamed"),
                         F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
             .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 2).cast("int"))
             .withColumn("draw", F.xxhash64("row", F.lit(seed)))
             .withColumn("slot", F.pmod("draw", F.lit(CELLS)).cast("int")))
    source, cell = ["name", "unnamed"], ["name", "unnamed", "size_class", "slot"]
    cells = reliable_checkpoint(keyed.groupBy(cell).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")))
    sources = (cells.groupBy(source).agg(F.sum("size").alias("source_size"))
               .withColumn("source", F.when(~F.col("unnamed"), F.col("name"))))
    rates = source_targets(cyclic_weights(sources, weights), budget, most).withColumn(
        "units", F.coalesce(F.round(F.try_divide("target", "source_size") * 2**UNIT_BITS), F.lit(0)).cast("long"))
    rows_before = F.sum("rows").over(Window.partitionBy(*source).orderBy("size_class", "slot")) - F.col("rows")
    starts = (cells.withColumn("rows_before", rows_before).drop("rows", "size")
              .join(rates.drop("source", "weight"), source))
    offset = F.pmod(F.xxhash64(F.lit(seed), *source), F.lit(2**UNIT_BITS))
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("draw"))
    end = offset + F.col("units") * (F.col("rows_before") + F.col("rank"))
    crossed = F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col("units"), UNIT_BITS)
    # Every row has its cell; a left join spares the check for null keys, which would count the words once more.
    return (keyed.join(starts, cell, "left").withColumn("rank", rank)
            .select("row.*", "source_size", "target", crossed.cast("int").alias("copies")))


def take(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as many times as `copies` says, without the columns that `mix` added."""
    rows = mixed.where(F.col("copies") > 0)
    return (rows.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("source_size", "target", "copies"))
