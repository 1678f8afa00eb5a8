"""Gapless global numbering of rows in a total order, without a single-task window.

A global ``row_number()`` over an un-partitioned window moves every row into
one task. Here the rows are range-partitioned on the sort keys instead, sorted
within each partition, and numbered locally; each partition then adds the row
count of all partitions before it. The only global step runs over one row per
partition, a table whose size is bounded by the partition count.

The locally numbered rows are checkpointed, so the per-partition counts and
the final numbers are computed from one materialised copy and stay consistent
even when executors are lost and tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.plans.workspace import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits

# Input bytes (as the optimizer estimates them from file sizes) per range partition.
BYTES_PER_RANGE_PARTITION = 64 * 1024 * 1024
MAX_RANGE_PARTITIONS = 200_000
UNKNOWN_SIZE = 1 << 62

# Rows whose values one task sums up in a running total.
ROWS_SUMMED_TOGETHER = 100_000


def range_partitions(df: DataFrame) -> int:
    """Range partitions for sorting ``df``: enough for about 64 MB of input each.

    The session's shuffle partition count is the floor; the optimizer's size
    estimate (the one ``explain("cost")`` prints, capped by the size of the
    input relations) raises it for large inputs, so that one sorted partition
    stays well within a task's memory.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        leaves = plan.collectLeaves()
        inputs = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.length()))
        # Join estimates can exceed the inputs by orders of magnitude; the jobs
        # here sort projections and many-to-one joins, which are no larger
        # than their inputs.
        estimate = min(int(str(plan.stats().sizeInBytes())), inputs)
    except Exception:
        return floor
    if estimate >= UNKNOWN_SIZE:  # no statistics: the optimizer reports its maximum
        return floor
    return min(MAX_RANGE_PARTITIONS, max(floor, -(-estimate // BYTES_PER_RANGE_PARTITION)))


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name`` = 1-based rank of each row in ``order_by`` order.

    The numbers run 1..N with no gap or repeat. Rows that tie on every sort key
    get distinct numbers in an unspecified order, so give a total order when the
    numbers must be reproducible.
    """
    n = partitions or range_partitions(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    local = (df.repartitionByRange(n, *keys)
             .sortWithinPartitions(*keys)
             .withColumn("_rb_mid", F.monotonically_increasing_id()))
    local = reliable_checkpoint(local)
    part = F.shiftright(F.col("_rb_mid"), _ROW_BITS)
    index = F.col("_rb_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    earlier = Window.orderBy("_rb_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy(part.alias("_rb_part")).count()
               .select("_rb_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_rb_offset")))
    # One row per range partition: the broadcast is bounded by the partition count.
    numbered = local.join(F.broadcast(offsets), part == F.col("_rb_part"))
    return numbered.withColumn(name, F.col("_rb_offset") + index + 1).drop("_rb_mid", "_rb_part", "_rb_offset")


def running_totals(df: DataFrame, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over all rows before this one in ``order_by`` order.

    Sums run within groups of neighbouring rows; only one row for each group is summed across them.
    """
    numbered = number_rows(df, order_by, "_rb_n")
    size = F.floor((F.col("_rb_n") - 1) / ROWS_SUMMED_TOGETHER).alias("_rb_group")
    grouped = numbered.select("*", size)
    own = Window.partitionBy("_rb_group").orderBy("_rb_n")
    groups = grouped.groupBy("_rb_group").agg(F.sum(value).alias("_rb_sum"))
    earlier = F.sum("_rb_sum").over(Window.orderBy("_rb_group")) - F.col("_rb_sum")
    return (grouped.withColumn("_rb_own", F.sum(value).over(own) - F.col(value))
            .join(groups.select("_rb_group", earlier.alias("_rb_before")), "_rb_group")
            .withColumn(name, F.col("_rb_own") + F.col("_rb_before"))
            .drop("_rb_n", "_rb_group", "_rb_own", "_rb_before"))
