"""Group documents whose word shingles are nearly the same, exactly and without comparing all pairs.

The hashes of all shingles form one global order, in which every document is a sorted set.

* Equal sets are handled once.
* Two sets of Jaccard similarity t or more share one of their rarest shingles: of n, the n - ceil(t * n) + 1 first by
  document frequency. Only sets that meet there are candidates.
* Each set carries a bitmap in which every shingle flips one bit. Two bitmaps differ in no more bits than the sets differ
  in shingles, so most candidates are ruled out inside the join.
* Candidates are compared by vertical partitioning: the global order is cut into fragments, the overlap of a pair is
  counted in each fragment by itself, and the counts are summed per pair. No task needs a whole set of a long text.
* Large groups need few comparisons. First each set is compared with two others at most at each of its rarest shingles,
  then those left outside a shingle's largest group with two of that group, others at each shingle. After that, only sets that are still in
  different groups are compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.llm.words import mapper, mix, split_words, sums, window_hashes
from rhymebook.operators.components import connected_components
from rhymebook.plans.workspace import reliable_checkpoint

#: Shingles are counted in a share of the global order, this many times as large as the share of its rarest ones that a
#: set has to offer. A set takes them from there while it has enough.
COUNTED_TIMES = 2
BITMAP_LONGS = 8
FRAGMENTS = 4
#: Up to so many ids, the texts to compare are found by a broadcast of the ids, of 8 bytes each.
BROADCAST_IDS = 1_000_000

NAMES = "doc_id long, version int, shingles long, set_id long"
SETS = NAMES + ", rarest array<long>, bitmap array<long>"
FRAGMENT = "set_id long, fragment int, members array<long>"


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, with where each text's start, and a hash of each whole set.

    A text with fewer words than a shingle has all its words as one.
    """
    words = split_words(texts, lower=True)
    hashes, owner, counts = words.hashes(), words.owner(), words.counts
    shingles = window_hashes(hashes, words_each)
    inside = owner[: len(shingles)] == owner[words_each - 1 :] if len(shingles) else np.zeros(0, bool)
    values, owners = [shingles[inside]], [owner[: len(shingles)][inside]]
    for n in range(1, words_each):
        short = np.flatnonzero(counts == n)
        values.append(mix(window_hashes(hashes, n)[words.starts[short]] + np.uint64(n)) if len(short) else np.zeros(0, np.uint64))
        owners.append(short)
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(value), dtype=np.uint64)))
    return value, starts, mix(total[starts[1:]] - total[starts[:-1]] + np.diff(starts).astype(np.uint64))


def _signed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.ascontiguousarray(values).view(np.int64)))


def _names(words_each: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, starts, names = shingle_sets(batch["text"], words_each)
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["version"], pa.array(np.diff(starts), pa.int64()), pa.array(names.view(np.int64))],
                                          ["doc_id", "version", "shingles", "set_id"])

    return work


def _sets(words_each: int, percent: int):
    share = min(COUNTED_TIMES * (100 - percent) / 100, 1)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, starts, names = shingle_sets(batch["text"], words_each)
        sizes = np.diff(starts)
        counted = sums(value < np.uint64(min(int(share * 2**64), 2**64 - 1)), starts)
        taken = np.maximum(counted, sizes - -(-percent * sizes // 100) + (sizes > 0))
        place = np.arange(len(value)) - np.repeat(starts[:-1], sizes)
        rarest = value[place < np.repeat(taken, sizes)]
        bits = BITMAP_LONGS * 64
        cell = np.repeat(np.arange(len(sizes)), sizes) * bits + (mix(value) % np.uint64(bits)).astype(np.int64)
        odd = (np.bincount(cell, minlength=len(sizes) * bits) & 1).astype(np.uint8)
        bitmap = np.packbits(odd, bitorder="little").view(np.int64)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["version"], pa.array(sizes, pa.int64()), pa.array(names.view(np.int64)), _signed(rarest, np.append(0, np.cumsum(taken))),
             pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BITMAP_LONGS, pa.int32()), pa.array(bitmap))],
            ["doc_id", "version", "shingles", "set_id", "rarest", "bitmap"])

    return work


def _fragments(words_each: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, starts, names = shingle_sets(batch["text"], words_each)
        owner = np.repeat(np.arange(len(names)), np.diff(starts))
        part = owner * FRAGMENTS + (value >> np.uint64(64 - FRAGMENTS.bit_length() + 1)).astype(np.int64)
        bounds = np.searchsorted(part, np.arange(len(names) * FRAGMENTS + 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(names.view(np.int64), FRAGMENTS)), pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(names))), _signed(value, bounds)],
            ["set_id", "fragment", "members"])

    return work


def _least_overlap(both: Column, percent: int) -> Column:
    """The smallest overlap at which 100 * overlap >= percent * union, for two sets with so many shingles together."""
    return F.ceil(both * percent / F.lit(100 + percent) - 1e-9)


def _members(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each set and each shingle under which it has to meet sets similar to it, with the shingle before.

    Nearly all shingles belong to one set only, so what they cost is the shuffle that finds it out. A window counts them in
    the one shuffle that also keeps their sets; a set has a shingle once, so no shingle has more rows than there are sets.
    """
    needed = F.col("shingles") - F.ceil(F.col("shingles") * percent / 100) + 1
    about = sets.select("row", "set_id", "shingles", "bitmap", (F.size("rarest") - needed).alias("spare"))
    listed = sets.select("row", F.explode("rarest").alias("shingle"))
    counted = listed.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("sets > 1")
    shared = counted.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("all"))
    # A shingle of one set only comes first in the order but finds no partner: it just uses up a place.
    places = F.greatest(F.size("all") - F.col("spare"), F.lit(0)).cast("int")
    return (shared.join(about, "row").withColumn("first", F.slice("all.shingle", F.lit(1), places))
            .select("set_id", F.col("shingles").alias("size"), "first", *[F.col("bitmap")[i].alias(f"bits{i}") for i in range(BITMAP_LONGS)],
                    F.posexplode("first").alias("place", "shingle"))
            .withColumn("previous", F.get("first", F.col("place") - 1)).drop("first", "place"))


def _pairs(one: DataFrame, other: DataFrame, percent: int, condition: Column) -> DataFrame:
    """Pairs of sets that meet at a shingle and may be similar by size and bitmap: a < b, and their shingles together."""
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in range(BITMAP_LONGS)])
    sizes, ids = (F.col("a.size"), F.col("b.size")), (F.col("a.set_id"), F.col("b.set_id"))
    near = ((F.col("a.shingle") == F.col("b.shingle")) & condition & (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
            & (apart <= sizes[0] + sizes[1] - 2 * _least_overlap(sizes[0] + sizes[1], percent)))
    return (one.alias("a").join(other.alias("b"), near)
            .select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"), (sizes[0] + sizes[1]).alias("both")).distinct())


def _star_pairs(hosts: DataFrame, guests: DataFrame, order: Column, percent: int) -> DataFrame:
    """Pairs of each guest with the first and the last host at each of its shingles: two at most for a row."""
    hosts = hosts.withColumn("order", order)
    ends = hosts.groupBy("shingle").agg(F.min("order").alias("low"), F.max("order").alias("high"))
    centres = hosts.join(ends, "shingle").where("order = low OR order = high").drop("low", "high", "order")
    return _pairs(centres, guests, percent, F.col("a.set_id") != F.col("b.set_id"))


def _by_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Add component, and largest, the largest group at the shingle; shingles of one group only are left out."""
    grouped = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    largest = (grouped.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").drop("groups"))
    return grouped.join(largest, "shingle")


def _open_pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that are in different groups so far.

    Of two such sets at a shingle, at least one is outside the shingle's largest group. So only those outside look for
    partners, and a large group is never compared with itself.
    """
    once = (F.col("b.component") == F.col("a.largest")) | (F.col("a.set_id") < F.col("b.set_id"))
    earlier = F.coalesce(F.col("a.previous") == F.col("b.previous"), F.lit(False))  # they meet one shingle earlier, too
    return _pairs(grouped.where("component != largest"), grouped, percent, (F.col("a.component") != F.col("b.component")) & once & ~earlier)


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents by (doc_id, version), without a shuffle of texts while the ids are few."""
    ids = reliable_checkpoint(ids.distinct())
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, ["doc_id", "version"], how)


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs that are similar, from overlaps counted fragment by fragment."""
    names = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    texts = _matching(docs, sets.select("set_id", "doc_id", "version").join(names, "set_id").drop("set_id"), "left_semi")
    fragments = texts.select("text").mapInArrow(mapper(_fragments(words_each)), FRAGMENT)
    one = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("members").alias("members_a"))
    other = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("members").alias("members_b"))
    pair = ["a", "b", "both"]
    return (pairs.join(one, "a").join(other, ["b", "fragment"])
            .groupBy(*pair, "fragment").agg(F.max(F.size(F.array_intersect("members_a", "members_b"))).alias("overlap"))  # once for repeated rows
            .groupBy(*pair).agg(F.sum("overlap").alias("overlap"))
            .where(F.col("overlap") >= _least_overlap(F.col("both"), percent))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _linked(links: DataFrame) -> DataFrame:
    """The component of each set that has a link: node, component."""
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    return reliable_checkpoint(connected_components(nodes, links, edges_within_nodes=True))


def similar_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: doc_id, n_shingles (distinct shingles) and component_id.

    `docs` has doc_id and text. A-Z count as a-z. Two documents are linked if their sets of shingles of `words_each` words
    share at least `percent` of their union; component_id is the smallest doc_id that can be reached by links. Documents
    without words are linked with nothing. A repeated doc_id gives a row each time, grouped by that row's text; a
    null one is never a component_id unless the whole group has none.
    """
    docs = docs.select("doc_id", F.hash("text").alias("version"), "text")
    named = reliable_checkpoint(docs.mapInArrow(mapper(_names(words_each)), NAMES))
    full = named.where("shingles > 0")
    holders = full.groupBy("set_id").agg(F.min("doc_id").alias("holder"))
    copies = full.join(holders, "set_id").where("doc_id != holder").select("doc_id", "version")
    sets = _matching(docs, copies, "left_anti").mapInArrow(mapper(_sets(words_each, percent)), SETS)
    sets = reliable_checkpoint(sets.withColumn("row", F.monotonically_increasing_id()))  # a short key, fixed once written
    members = reliable_checkpoint(_members(sets.where("shingles > 0"), percent))

    compared = reliable_checkpoint(_star_pairs(members, members, F.col("set_id"), percent))
    links = reliable_checkpoint(_links(compared, sets, docs, words_each, percent))
    for last in (False, True):
        grouped = _by_group(members, _linked(links))
        pairs = _open_pairs(grouped, percent) if last else _star_pairs(
            grouped.where("component = largest"), grouped.where("component != largest"), F.xxhash64("set_id", "shingle"), percent)
        pairs = reliable_checkpoint(pairs.join(compared, ["a", "b"], "left_anti"))
        compared = compared.unionByName(pairs)
        links = reliable_checkpoint(links.unionByName(_links(pairs, sets, docs, words_each, percent)))
    groups = _linked(links)

    found = (full.select("doc_id", "shingles", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (found.join(smallest, "component").select("doc_id", F.col("shingles").alias("n_shingles"), "component_id")
            .unionByName(named.where("shingles = 0").select("doc_id", F.col("shingles").alias("n_shingles"), F.col("doc_id").alias("component_id"))))
