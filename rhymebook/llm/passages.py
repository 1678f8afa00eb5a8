"""Remove passages that an earlier document, or an earlier part of the same one, has word for word.

In the de Bruijn graph of a corpus each run of WINDOW words is an edge from its first WINDOW - 1 words to its last; a
passage that repeats is a path of edges that come more than once. The graph is never built edge by edge. Of the runs of
ANCHOR words inside an edge, the one with the smallest hash is the edge's anchor, so equal edges have equal anchors, and
neighbouring edges mostly share theirs. Edges in a row with one anchor are compacted into a stretch on the spot.

Passages that repeat inside one text are found right there. For the others Spark gathers stretches by anchor, in one shuffle.
Of equal stretches all but the first repeat, whole. Different ones can still share edges, as at the ends of copied passages.
An edge holds half of the words around its anchor, those before or those after it, so only stretches that have a half in
common with another document are opened, by their coordinates in the source, into edges, which are compared one by one. Long
copied passages so cost a few rows, whatever their number, and common phrases in different surroundings cost no edges. Keys
hold two independent 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rhymebook.llm.words import Words, describe, mapper, mix, split_words, sums, window_hashes
from rhymebook.plans.workspace import reliable_checkpoint

WINDOW, ANCHOR = 20, 6
HALF = (WINDOW - ANCHOR) // 2

#: `halves` holds a 32-bit hash of the HALF words before the anchor and one of those after it, 0 if no edge of the stretch
#: has them. `place` is the first word of the stretch times WINDOW, plus its number of edges.
STRETCH = "anchor long, path long, halves long, doc_id long, version int, place long"
EDGE = "anchor long, edge long, doc_id long, version int, start int"


class _Edges:
    """The edges of a run of texts: where each starts, its hash, and the place of its anchor."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(texts)
        self.hashes, owner = self.words.hashes(), self.words.owner()
        self.anchors = window_hashes(self.hashes, ANCHOR)
        edges = window_hashes(self.hashes, WINDOW)
        least, place, size, whole = self.anchors, np.arange(len(self.anchors)), 1, WINDOW - ANCHOR + 1
        while size < whole and len(edges):  # the smallest of 1, 2, 4, ... neighbours; the first among equals
            step = min(size, whole - size)
            right = least[step:] < least[:-step]
            place = np.where(right, place[step:], place[:-step])
            least = np.where(right, least[step:], least[:-step])
            size += step
        self.at = np.flatnonzero(owner[: len(edges)] == owner[WINDOW - 1 :]) if len(edges) else np.zeros(0, int)
        self.edge, self.place, self.owner = edges[self.at], place[self.at], owner[self.at] if len(edges) else self.at
        self.start = self.at - self.words.starts[self.owner]

    def heads(self) -> np.ndarray:
        """Whether an edge is the first of a stretch."""
        first = np.ones(len(self.at), bool)
        first[1:] = (self.place[1:] != self.place[:-1]) | (self.at[1:] != self.at[:-1] + 1)
        return first


def _again(owner: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether the keys came before in the same text."""
    total = mix(owner.astype(np.uint64))
    for key in keys:
        total = mix(total ^ key)
    later = np.ones(len(total), bool)
    later[np.unique(total, return_index=True)[1]] = False
    return later


def _inside(found: _Edges) -> np.ndarray:
    """Where edges start that came before in the same text. Their anchors did, too, so few edges must be compared."""
    heads = found.heads()
    _, number, count = np.unique(mix(found.owner[heads].astype(np.uint64)) ^ found.anchors[found.place[heads]], return_inverse=True, return_counts=True)
    some = np.flatnonzero((count > 1)[number][np.cumsum(heads) - 1])
    return found.at[some[_again(found.owner[some], found.edge[some], found.anchors[found.place[some]])]]


def _stretches(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The different stretches of each text."""
    found = _Edges(batch["text"])
    heads = np.flatnonzero(found.heads())
    ends = np.append(heads[1:], len(found.at))
    # A stretch is shorter than an edge, so its first and last edge hold all of its words.
    path = mix(found.edge[heads] ^ mix(found.edge[ends - 1] + (ends - heads).astype(np.uint64))) if len(heads) else found.edge
    new = ~_again(found.owner[heads], found.anchors[found.place[heads]], path)
    heads, ends, path = heads[new], ends[new], path[new]
    place, rows = found.place[heads], pa.array(found.owner[heads])
    half, halves = window_hashes(found.hashes, HALF), np.zeros(len(heads), np.uint64)
    for at, held, shift in ((place - HALF, place - HALF >= found.at[heads], 32),
                            (place + ANCHOR, place + ANCHOR + HALF <= found.at[ends - 1] + WINDOW, 0)):
        halves[held] |= (half[at[held]] >> np.uint64(32) | np.uint64(1)) << np.uint64(shift)
    return pa.RecordBatch.from_arrays(
        [pa.array(found.anchors[place].view(np.int64)), pa.array(path.view(np.int64)), pa.array(halves.view(np.int64)),
         batch["doc_id"].take(rows), batch["version"].take(rows), pa.array(found.start[heads] * WINDOW + ends - heads, pa.int64())],
        ["anchor", "path", "halves", "doc_id", "version", "place"])


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of its list for each value of all lists, and the values."""
    return np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0)), lists.flatten().to_numpy(zero_copy_only=False)


def _opened(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The different edges of each text in the stretches whose place counts no edges."""
    owner, places = _listed(batch["places"])
    opened = places % WINDOW == 0
    texts, owner = np.unique(owner[opened], return_inverse=True)
    batch = batch.take(pa.array(texts))
    found = _Edges(batch["text"])
    wanted = np.zeros(len(found.words.begins) + 1, bool)
    wanted[found.words.starts[owner] + places[opened] // WINDOW] = True
    heads = found.heads()
    kept = np.flatnonzero(wanted[found.at[heads]][np.cumsum(heads) - 1])
    kept = kept[~_again(found.owner[kept], found.edge[kept], found.anchors[found.place[kept]])]
    rows = pa.array(found.owner[kept])
    return pa.RecordBatch.from_arrays(
        [pa.array(found.anchors[found.place[kept]].view(np.int64)), pa.array(found.edge[kept].view(np.int64)), batch["doc_id"].take(rows),
         batch["version"].take(rows), pa.array(found.start[kept].astype(np.int32))],
        ["anchor", "edge", "doc_id", "version", "start"])


def _places(docs: DataFrame) -> DataFrame:
    """The `places` of stretches of each text that a smaller doc_id has, too, or, without their edges, that may share some."""
    stretches = (docs.select("doc_id", "version", "text").where(F.col("doc_id").isNotNull()).mapInArrow(mapper(_stretches), STRETCH)
                 .repartition("anchor"))  # all windows below work on this one shuffle

    def shared(*keys: Column) -> Column:
        """Whether several documents have stretches with this anchor and these keys that don't repeat as a whole."""
        same, new = Window.partitionBy("anchor", *keys), F.when(~F.col("whole"), F.col("doc_id"))
        return F.min(new).over(same) < F.max(new).over(same)

    before, after = F.shiftrightunsigned("halves", 32), F.col("halves").bitwiseAND(0xFFFFFFFF)
    return (stretches.withColumn("whole", F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("anchor", "path")))
            .withColumn("met", shared()).where("whole OR met")  # most anchors end here
            .withColumn("met", ((before != 0) & shared(before)) | ((after != 0) & shared(after))).where("whole OR met")
            .withColumn("place", F.when(F.col("whole"), F.col("place")).otherwise(F.col("place") - F.col("place") % WINDOW))
            .groupBy("doc_id", "version").agg(F.collect_list("place").alias("places")))


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add `places`, and `edges`, the starts of edges in opened stretches that a smaller doc_id has, too.

    `docs` has doc_id, version (a hash of the text) and text.
    """
    # Both uses of `marked` read one shuffle of the texts. Columns or rows must not be left out before mapInArrow, as Spark
    # would then shuffle the texts anew for each use.
    marked = docs.join(reliable_checkpoint(_places(docs)), ["doc_id", "version"], "left")
    later = (marked.mapInArrow(mapper(_opened), EDGE)
             .withColumn("first", F.min("doc_id").over(Window.partitionBy("anchor", "edge"))).where("doc_id > first")
             .groupBy("doc_id", "version").agg(F.collect_list("start").alias("edges")))
    return marked.join(later, ["doc_id", "version"], "left")


def _strings(data: np.ndarray, inside: np.ndarray, text_starts: np.ndarray) -> pa.Array:
    """The bytes of each text that are marked as inside."""
    offsets = np.concatenate(([0], np.cumsum(inside)))[text_starts]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])]).cast(pa.string())


def _cut(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text without the words that are not kept and the white space between two of them."""
    gone = np.flatnonzero(~kept)
    ends, owner = words.ends[gone], words.owner()[gone]
    on = np.flatnonzero((gone[1:] == gone[:-1] + 1) & (owner[1:] == owner[:-1]))  # the next word of the text goes, too
    ends[on] = words.begins[gone[on + 1]]
    change = np.zeros(len(words.data) + 1, np.int64)
    change[words.begins[gone]] += 1
    change[ends] -= 1
    return _strings(words.data, np.cumsum(change)[:-1] == 0, words.text_starts)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between."""
    data = words.data.copy()
    begins, ends = words.begins[kept], words.ends[kept]
    last = np.ones(len(begins), np.int64)
    owner = words.owner()[kept]
    last[:-1] = owner[1:] != owner[:-1]
    data[ends[last == 0]] = 0x20  # another word follows, so white space does
    change = np.zeros(len(data) + 2, np.int64)
    change[begins] += 1
    np.add.at(change, ends + 1 - last, -1)
    return _strings(data, np.cumsum(change)[: len(data)] > 0, words.text_starts)


def remove_repeats(docs: DataFrame, one_space: bool = False) -> DataFrame:
    """Add n_words, n_removed and kept_text, the text without its repeated passages, to documents (doc_id, text).

    Every word covered by a repeated run of WINDOW words goes. Runs are judged on the input, not on what is left. White
    space before, between and after the words left stays as it is; `one_space` puts one space between them instead.
    A null text has no words. Rows with one doc_id are not compared with each other, nor are rows without doc_id with any
    others. Columns of these names in the input are replaced.
    """
    docs = docs.drop("places", "edges").withColumn("version", F.hash("text"))

    def work(batch: pa.RecordBatch) -> list:
        found = _Edges(batch["text"])
        words = found.words
        again = _inside(found)
        owner, places = _listed(batch["places"])
        whole = places % WINDOW > 0
        text, start = _listed(batch["edges"])
        first = np.concatenate((again, words.starts[owner[whole]] + places[whole] // WINDOW, words.starts[text] + start))
        edges = np.ones(len(first), np.int64)
        edges[len(again) : len(again) + whole.sum()] = places[whole] % WINDOW
        change = np.zeros(len(words.begins) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + edges + WINDOW - 1, -1)
        kept = np.cumsum(change)[:-1] == 0
        return [pa.array(words.counts, pa.int64()), pa.array(sums(~kept, words.starts), pa.int64()), (_joined if one_space else _cut)(words, kept)]

    return describe(_with_repeats(docs), work, "n_words long, n_removed long, kept_text string").drop("version", "places", "edges")
