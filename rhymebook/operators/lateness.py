"""Files that landed after files later in batch order.

Within one input, file F is late when some file G has a greater path (batch
order) but an earlier arrival. The report gives, per late file, how many such
files overtook it and when the first of them arrived.

The line tables are first reduced to one row per file (map-side partial
aggregation, so a huge file costs one row per task). Counting overtakers is a
dominance count over those file rows. With q the rank of a file in (arrival,
path) order and s its rank in path order, G overtakes F exactly when
q_G < q_F and s_G > s_F, so ties in arrival need no special case.

The count is split so that no task sees more than a bounded slice of files:
files fall into path blocks (by s) and arrival chunks (by q) of at most
``group_rows`` files. An overtaker of F lies either

* in an earlier chunk and a later block: counted from a grid of per-(chunk,
  block) file counts, at most ``max_groups`` squared cells per input;
* in F's own chunk: a merge count inside that chunk's task;
* in F's own block but an earlier chunk: a merge count inside that block's
  task, minus the part already counted within the chunk.

The earliest overtaker's arrival is the smallest arrival after F in path
order, from a suffix minimum within the block and across later blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.operators.checks import HEADWORDS, SMALL_RHYMES
from rhymebook.operators.ordering import number_rows

MIN_GROUP_ROWS = 1 << 16
MAX_GROUPS = 2048


def landed_files(rhyme_lines: DataFrame, headword_lines: DataFrame) -> DataFrame:
    """(table_name, source_file, received_at), one row per landed file."""
    def files(lines: DataFrame, table_name: str) -> DataFrame:
        return (lines.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
                .select(F.lit(table_name).alias("table_name"), "source_file", "received_at"))

    return files(rhyme_lines, SMALL_RHYMES).unionByName(files(headword_lines, HEADWORDS))


def later_smaller(values: np.ndarray) -> np.ndarray:
    """For each i, the number of j > i with values[j] < values[i] (strictly).

    A bottom-up merge count in whole-array numpy passes: at each level every
    block of ``width`` positions is paired with the next block, and each
    position of the left block counts the smaller values of the right block
    with one sorted search over all pairs at once.
    """
    n = len(values)
    counts = np.zeros(n, dtype=np.int64)
    if n < 2:
        return counts
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int64).reshape(-1)
    span = int(ranks.max()) + 1
    index = np.arange(n, dtype=np.int64)
    width = 1
    while width < n:
        pair = index // (2 * width)
        right = (index // width) % 2 == 1
        keys = np.sort(pair[right] * span + ranks[right])
        left_pair = pair[~right]
        below = np.searchsorted(keys, left_pair * span + ranks[~right], side="left")
        counts[~right] += below - np.searchsorted(keys, left_pair * span, side="left")
        width *= 2
    return counts


def earlier_greater(values: np.ndarray) -> np.ndarray:
    """For each i, the number of j < i with values[j] > values[i] (strictly)."""
    return later_smaller(-values[::-1])[::-1]


def _chunk_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("q").reset_index(drop=True)
    out = pdf[["table_name", "source_file"]].copy()
    out["in_chunk"] = earlier_greater(pdf["s"].to_numpy(dtype=np.int64))
    return out


def _block_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("q").reset_index(drop=True)
    s = pdf["s"].to_numpy(dtype=np.int64)
    in_block = earlier_greater(s)
    same_chunk = np.zeros(len(pdf), dtype=np.int64)
    for rows in pdf.groupby("k").indices.values():
        same_chunk[rows] = earlier_greater(s[rows])
    out = pdf[["table_name", "source_file"]].copy()
    out["in_block"] = in_block - same_chunk
    # Smallest arrival strictly after each file in path order, within the block.
    by_path = np.argsort(s, kind="stable")
    arrivals = pdf["arrival_us"].to_numpy(dtype=np.int64)[by_path]
    after = np.full(len(pdf), np.iinfo(np.int64).max, dtype=np.int64)
    if len(pdf) > 1:
        after[:-1] = np.minimum.accumulate(arrivals[::-1])[::-1][1:]
    local_after = np.empty(len(pdf), dtype=np.int64)
    local_after[by_path] = after
    out["after_in_block"] = local_after
    return out


def _grid_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    nk, nb = int(pdf["k"].max()) + 1, int(pdf["b"].max()) + 1
    cells = np.zeros((nk, nb), dtype=np.int64)
    cells[pdf["k"].to_numpy(), pdf["b"].to_numpy()] = pdf["n"].to_numpy()
    earlier_chunks = np.cumsum(cells, axis=0) - cells  # files in chunks before k, per block
    later_blocks = np.cumsum(earlier_chunks[:, ::-1], axis=1)[:, ::-1] - earlier_chunks  # and in blocks after b
    out = pdf[["table_name", "k", "b"]].copy()
    out["in_grid"] = later_blocks[pdf["k"].to_numpy(), pdf["b"].to_numpy()]
    return out


def late_file_report(rhyme_lines: DataFrame, headword_lines: DataFrame, group_rows: int = MIN_GROUP_ROWS,
                     max_groups: int = MAX_GROUPS) -> DataFrame:
    """Late files of each input with overtaken_by and first_overtaker_at.

    Each block or chunk holds at most max(group_rows, files / max_groups)
    files of one input. Arrivals cross into pandas as epoch microseconds, so
    the order does not depend on the session time zone.
    """
    files = landed_files(rhyme_lines, headword_lines).select(
        "table_name", "source_file", "received_at", F.unix_micros("received_at").alias("arrival_us"))
    by_path = number_rows(files, ["table_name", "source_file"], "s_all")
    by_arrival = number_rows(files.select("table_name", "source_file", "arrival_us"),
                             ["table_name", "arrival_us", "source_file"], "q_all")
    sizes = (by_path.groupBy("table_name")
             .agg(F.count(F.lit(1)).alias("n_files"), F.min("s_all").alias("s0")))
    starts = by_arrival.groupBy("table_name").agg(F.min("q_all").alias("q0"))
    per_input = sizes.join(starts, "table_name")
    width = F.greatest(F.lit(group_rows), F.ceil(F.col("n_files") / max_groups)).cast("long")
    ranked = (by_path.join(by_arrival.select("table_name", "source_file", "q_all"), ["table_name", "source_file"])
              .join(F.broadcast(per_input), "table_name")  # one row per input
              .select("table_name", "source_file", "received_at", "arrival_us",
                      (F.col("s_all") - F.col("s0")).alias("s"), (F.col("q_all") - F.col("q0")).alias("q"),
                      F.floor((F.col("s_all") - F.col("s0")) / width).cast("long").alias("b"),
                      F.floor((F.col("q_all") - F.col("q0")) / width).cast("long").alias("k")))

    chunk = ranked.groupBy("table_name", "k").applyInPandas(
        _chunk_counts, "table_name string, source_file string, in_chunk long")
    block = ranked.groupBy("table_name", "b").applyInPandas(
        _block_counts, "table_name string, source_file string, in_block long, after_in_block long")
    cells = ranked.groupBy("table_name", "k", "b").agg(F.count(F.lit(1)).alias("n"))
    grid = cells.groupBy("table_name").applyInPandas(_grid_counts, "table_name string, k long, b long, in_grid long")
    later = Window.partitionBy("table_name").orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    block_min = (ranked.groupBy("table_name", "b").agg(F.min("arrival_us").alias("block_min"))
                 .select("table_name", "b", F.min("block_min").over(later).alias("after_blocks")))

    keys = ["table_name", "source_file"]
    joined = (ranked.join(chunk, keys).join(block, keys).join(grid, ["table_name", "k", "b"])
              .join(block_min, ["table_name", "b"]))
    count = F.col("in_chunk") + F.col("in_block") + F.col("in_grid")
    earliest = F.least(F.col("after_in_block"), F.coalesce(F.col("after_blocks"), F.col("after_in_block")))
    return (joined.where(count > 0)
            .select("table_name", "source_file", "received_at", count.alias("overtaken_by"),
                    F.timestamp_micros(earliest).alias("first_overtaker_at")))


LATE_FILE_REPORT_SQL = """
WITH f AS (
  SELECT 'small_rhymes' AS table_name, source_file, min(received_at) AS received_at FROM rhyme_lines GROUP BY 2
  UNION ALL
  SELECT 'headwords', source_file, min(received_at) FROM headword_lines GROUP BY 2)
SELECT a.table_name, a.source_file, a.received_at, count(*) AS overtaken_by, min(b.received_at) AS first_overtaker_at
FROM f a JOIN f b ON a.table_name = b.table_name AND b.source_file > a.source_file AND b.received_at < a.received_at
GROUP BY a.table_name, a.source_file, a.received_at
"""
