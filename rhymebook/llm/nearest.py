"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors are dealt into shards of bounded size, and each shard builds a tree of balls: a centre and a radius that cover
the vectors below. No vector in a ball has a larger inner product with a query than `query . centre + |query| * radius`.
A shard opens balls in order of that bound and skips them for every query that already has enough better vectors.

Each tree is built once and stays with its shard; the queries, in blocks, come to it. Every block first searches one
shard; the k-th scores found there are shared with all other shards, which so skip more.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.plans.workspace import reliable_checkpoint

#: Vectors in a shard, queries searched together, and vectors in a ball that is not divided.
SHARD, BLOCK, LEAF = 16384, 2048, 256


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def build_tree(vectors: np.ndarray) -> list[tuple[np.ndarray, float, np.ndarray | None, int, int]]:
    """Balls as (centre, radius, rows, left, right): a leaf has rows, others two balls. Rows stay in ascending order."""
    balls, waiting = [], [(np.arange(len(vectors)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        own = vectors[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        balls.append([centre, float(away.max()), rows, -1, -1])
        if parent >= 0:
            balls[parent][3 + side] = len(balls) - 1
        if len(rows) > LEAF and balls[-1][1] > 0:
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            along = own @ (other - one)
            near = np.zeros(len(rows), bool)
            near[np.argsort(along, kind="stable")[: len(rows) // 2]] = True
            balls[-1][2] = None
            me = len(balls) - 1
            waiting += [(rows[near], me, 0), (rows[~near], me, 1)]
    return [tuple(b) for b in balls]


def search(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, balls: list[tuple], vectors: np.ndarray, ids: np.ndarray, k: int):
    """The k best vectors of each query: scores and ids, best first, ties to the smaller id; missing ones score -inf.

    `balls` is the tree of the vectors; `ids` ascend. Vectors with the query's own id take no part, nor do scores below `least`.
    """
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    norms = np.sqrt((queries**2).sum(axis=1))
    waiting = [(-np.inf, 0, np.arange(len(queries)))]
    while waiting:
        _, ball, rows_q = heapq.heappop(waiting)
        centre, radius, rows, *parts = balls[ball]
        bound = queries[rows_q] @ centre + norms[rows_q] * radius
        bound += 1e-9 * np.abs(bound) + 1e-6  # rounding must not hide a tie
        rows_q = rows_q[bound >= np.maximum(best[rows_q, -1], least[rows_q])]
        if not len(rows_q):
            continue
        if rows is None:
            for part in parts:
                centre, radius = balls[part][:2]
                heapq.heappush(waiting, (-float((queries[rows_q] @ centre + norms[rows_q] * radius).max()), part, rows_q))
            continue
        score = queries[rows_q] @ vectors[rows].T
        score[(ids[rows] == query_ids[rows_q, None]) | (score < least[rows_q, None])] = -np.inf
        top = np.argsort(-score, axis=1, kind="stable")[:, :k]
        both = np.concatenate((best[rows_q], np.take_along_axis(score, top, 1)), axis=1)
        names = np.concatenate((found[rows_q], ids[rows][top]), axis=1)
        order = np.lexsort((names, -both), axis=1)[:, :k]
        best[rows_q], found[rows_q] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
    return best, found


def _with_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            tree = pickle.dumps(build_tree(_matrix(row["vectors"], row["width"][0].as_py())))
            yield pa.RecordBatch.from_arrays([*row.columns, pa.array([tree], pa.binary())], [*row.schema.names, "balls"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank from 1, vec_id and score.

    Both tables have vec_id and `vector`, an array<long>; scores are exact up to 2 ** 53. A query is not compared with
    vectors of its own vec_id, and only with vectors as long as itself. Ties go to the smaller vec_id; a repeated row is
    one vector. Vectors that are null, empty or hold a null take no part. Fewer than k candidates give fewer rows.
    """
    def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
        rows = (rows.select("vec_id", "vector").where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
                .distinct().withColumn("width", F.size("vector")))
        parts = max(1, math.ceil(rows.count() / size))
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        groups = rows.groupBy("width", part.alias(name)).agg(F.array_sort(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))
        return groups.select("width", name, F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors"))

    shards = reliable_checkpoint(packed(vectors, SHARD, "shard").mapInArrow(
        _with_tree, "width int, shard int, ids array<long>, vectors array<long>, balls binary"))
    blocks = reliable_checkpoint(packed(queries, BLOCK, "block"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch["ids"][i].values.to_numpy(zero_copy_only=False)
                rows = _matrix(batch["vectors"].slice(i, 1), batch["width"][i].as_py())
                if batch["balls"][i].is_valid:  # a shard; the blocks that search it follow
                    shard = pickle.loads(batch["balls"][i].as_py()), rows, ids.copy()
                    continue
                least = np.full(len(ids), -np.inf)
                if batch["least"][i].is_valid:
                    shared = dict(batch["least"][i].as_py())
                    least = np.array([shared.get(q, -np.inf) for q in ids.tolist()], float)
                score, found = search(rows, ids, least, *shard, k)
                real = score > -np.inf
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, k)[real.ravel()]), pa.array(found[real]),
                                                  pa.array(score[real].astype(np.int64))], ["query_id", "vec_id", "score"])

    def searched(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
        """What the blocks find in the shards that they are paired with. Each shard moves once, ahead of its blocks."""
        known = shards.join(pairs, ["width", "shard"], "left_semi").withColumn("least", F.lit(None).cast("map<bigint,bigint>"))
        asked = blocks.join(pairs, ["width", "block"]).drop("block").withColumn("balls", F.lit(None).cast("binary"))
        return (known.unionByName(asked).repartition("width", "shard").sortWithinPartitions("width", "shard", F.col("balls").isNull())
                .mapInArrow(find, "query_id long, vec_id long, score long"))

    # Every block meets every shard: the stated queries against all vectors. Only numbers of shards and blocks are paired.
    pairs = shards.select("width", "shard").join(blocks.select("width", "block"), "width")
    first = pairs.groupBy("width", "block").agg(F.min_by("shard", F.xxhash64("shard", "block")).alias("shard"))
    pilot = reliable_checkpoint(searched(first, blocks.withColumn("least", F.lit(None).cast("map<bigint,bigint>"))))
    enough = (pilot.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
              .join(blocks.select("width", "block", F.explode("ids").alias("query_id")), "query_id")
              .groupBy("width", "block").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "score"))).alias("least")))
    rest = searched(pairs.join(first, ["width", "shard", "block"], "left_anti"), blocks.join(enough, ["width", "block"], "left"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pilot.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(vector: str, steps: int = 256) -> Column:
    """Components as whole steps, rounded down; null if the vector is null or holds a null or non-finite component."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v.cast("double") * steps)))
