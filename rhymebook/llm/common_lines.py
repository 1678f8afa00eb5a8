"""Drop lines that many documents share, such as menus and licence notes, from all documents but one.

A line is known by the 128-bit digest of its key: the line without white space at its ends and with a-z for A-Z. Lines
met in two documents or more go into an index. It is cut into shards of bounded size, and each shard is a minimal perfect
hash: a few bits for each line lead to its place in plain arrays, which hold a fingerprint, the number of documents and
the last document with the line. No line is stored, and nothing is searched or sorted to find one.

Documents ask the index about their lines by digest. A shard goes to as many tasks as its lines are met often, so a line
that a third of all documents have is asked for in many places at once. Questions stream past the arrays of their shard,
which are all that a task keeps in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.llm.words import describe, mapper, mix
from rhymebook.plans.workspace import reliable_checkpoint

#: Characters of the shortest key that counts, and documents that make a line common.
LEAST_CHARS, LEAST_DOCUMENTS = 40, 5
#: Lines in a shard, about.
SHARD_LINES = 1 << 16
WHITE_SPACE = " \t\n\v\f\r"

LINE = "high long, low long, doc_id long"


def _digest(line: str, least_chars: int) -> bytes | None:
    """The digest of a line's key, or None if the key is too short to count."""
    key = line.strip(WHITE_SPACE)
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest() if len(key) >= least_chars else None


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """The digests of each document's lines, each once. Rows without doc_id are left out."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [{_digest(line, least_chars) for line in (text or "").split("\n")} - {None} for text in batch["text"].to_pylist()]
        halves = np.frombuffer(b"".join(d for own in found for d in own), np.int64).reshape(-1, 2)
        owner = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found]))
        return pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch["doc_id"].take(owner)], ["high", "low", "doc_id"])

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").mapInArrow(mapper(find), LINE)


def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(mix(low + np.uint64(level)) ^ high) % np.uint64(size)).astype(np.int64)


def perfect_hash(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of all levels and their bits, one after the other, for different keys of two 64-bit halves.

    At each level, keys that have a slot to themselves set its bit; the others go on to the next level.
    """
    sizes, bits = [], []
    while len(high):
        size = 2 * len(high)
        slot = _slots(high, low, len(sizes), size)
        alone = np.bincount(slot, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        rest = ~alone[slot]
        high, low = high[rest], low[rest]
    return np.array(sizes, np.int64), np.concatenate([*bits, np.zeros(0, bool)])


class Shard:
    """Arrays over the lines of one shard, and the perfect hash that leads to them."""

    def __init__(self, arrays: list[bytes]):
        self.sizes, packed = np.frombuffer(arrays[0], np.int64), np.frombuffer(arrays[1], np.uint8)
        self.bits = np.unpackbits(packed, count=int(self.sizes.sum())).astype(bool)
        self.rank = np.cumsum(self.bits, dtype=np.int32) - 1
        self.fingerprints, self.documents, self.last = (np.frombuffer(a, np.int64) for a in arrays[2:])

    @staticmethod
    def build(high: np.ndarray, low: np.ndarray, documents: np.ndarray, last: np.ndarray) -> list[bytes]:
        sizes, bits = perfect_hash(high, low)
        shard = Shard([sizes.tobytes(), np.packbits(bits).tobytes(), b"", b"", b""])
        place = np.empty(len(high), np.int64)
        place[shard.places(high, low)] = np.arange(len(high))
        return [sizes.tobytes(), np.packbits(bits).tobytes(), *(x[place].tobytes() for x in (low.view(np.int64), documents, last))]

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The place of each key in the arrays; any place or -1 for keys that are not in the shard."""
        found, start = np.full(len(high), -1, np.int64), 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(found < 0)
            at = start + _slots(high[open_], low[open_], level, int(size))
            hit = self.bits[at]
            found[open_[hit]] = self.rank[at[hit]]
            start += int(size)
        return found

    def common_elsewhere(self, high: np.ndarray, low: np.ndarray, doc_id: np.ndarray, least: int) -> np.ndarray:
        """Whether at least so many documents have a line, and a later one than the document that asks."""
        place = self.places(high, low)
        known = np.flatnonzero(place >= 0)
        known = known[self.fingerprints[place[known]] == low.view(np.int64)[known]]
        found = np.zeros(len(high), bool)
        found[known] = (self.documents[place[known]] >= least) & (self.last[place[known]] != doc_id[known])
        return found


def _index(lines: DataFrame) -> tuple[DataFrame, int]:
    """All lines that two documents or more have, as shard, parts (tasks that it goes to) and arrays, and the number of shards."""
    repeated = reliable_checkpoint(lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last"))
                                   .where("documents > 1"))
    number, met = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("documents"), F.lit(0))).first()
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(tasks, -(-number // SHARD_LINES))

    def build(group: pa.Table) -> pa.Table:
        high, low, documents, last = (group[c].to_numpy() for c in ("high", "low", "documents", "last"))
        arrays = Shard.build(high.view(np.uint64), low.view(np.uint64), documents, last)
        parts = 1 + tasks * int(documents.sum()) // met
        return pa.table({"shard": group["shard"][:1], "parts": pa.array([parts], pa.int32()), "arrays": pa.array([arrays], pa.list_(pa.binary()))})

    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")
    return reliable_checkpoint(repeated.select(shard, "*").groupBy("shard").applyInArrow(build, "shard int, parts int, arrays array<binary>")), shards


def _found(lines: DataFrame, least_documents: int) -> DataFrame:
    """The lines that go, by document: doc_id and `gone`, an array of digests."""
    index, shards = _index(lines)
    # One row for each shard, of two small numbers.
    parts = F.broadcast(index.select("shard", "parts"))
    asked = (lines.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int")).join(parts, "shard")
             .select("shard", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), "high", "low", "doc_id",
                     F.lit(None).cast("array<binary>").alias("arrays")))
    nothing = F.lit(None).cast("long")
    copies = index.select("shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), nothing.alias("high"),
                          nothing.alias("low"), nothing.alias("doc_id"), "arrays")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            heads = np.flatnonzero(batch["arrays"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            for head, end in zip([-1, *heads], [*heads, len(batch)], strict=True):  # a shard's arrays, then questions to it
                if head >= 0:
                    shard = Shard(batch["arrays"][head].as_py())
                if end > head + 1:
                    part = batch.slice(head + 1, end - head - 1).select(["high", "low", "doc_id"])
                    high, low, doc_id = (c.to_numpy() for c in part.columns)
                    yield part.filter(pa.array(shard.common_elsewhere(high.view(np.uint64), low.view(np.uint64), doc_id, least_documents)))

    found = (asked.unionByName(copies).repartition("shard", "part")
             .sortWithinPartitions("shard", "part", F.asc_nulls_first("doc_id")).mapInArrow(answer, LINE))
    return found.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("high", "low")).alias("gone"))


def drop_common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Add n_lines, n_dropped and kept_text to documents (doc_id, text); columns of these names are replaced.

    A line whose key has `least_chars` characters or more and is in `least_documents` documents or more stays in the one
    with the largest doc_id only, there as often as it comes. Lines end at line feeds, which join those that stay. A null or
    empty text is one empty line. Rows that share a doc_id count as documents of their own, and are cut alike; rows without a
    doc_id are not compared, and keep all lines.
    """
    docs = docs.drop("of", "gone", "n_lines", "n_dropped", "kept_text")
    gone = _found(_lines(docs, least_chars), least_documents)

    def work(batch: pa.RecordBatch) -> list:
        counts, dropped, kept = [], [], []
        for text, listed in zip(batch["text"].to_pylist(), batch["gone"], strict=True):
            lines = (text or "").split("\n")
            left = lines
            if listed.is_valid:
                halves = np.column_stack([listed.values.field(k).to_numpy() for k in (0, 1)]).tobytes()
                known = {halves[i : i + 16] for i in range(0, len(halves), 16)}
                left = [line for line in lines if _digest(line, least_chars) not in known]
            counts.append(len(lines))
            dropped.append(len(lines) - len(left))
            kept.append("\n".join(left))
        return [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]

    joined = docs.join(gone, F.col("doc_id") == F.col("of"), "left").drop("of")
    return describe(joined, work, "n_lines long, n_dropped long, kept_text string").drop("gone")
