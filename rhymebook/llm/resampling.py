"""Draw documents that look like a target: importance resampling by hashed word runs.

Words and runs of words are hashed into buckets, and counted over all documents and over the target's texts. A bucket's gain
is the logarithm of how much more frequent it is in the target; a document's weight is the sum of the gains of its runs.
With random noise of the right kind (Gumbel's) added to each weight, the documents with the highest sums are a sample drawn
without replacement in proportion to the weights. The noise comes from a digest of the id, so reruns agree.

Texts repeat many of their lines. Line feeds separate words, so a text is cut into lines, and a run inside a line is the
same wherever the line stands. Each slice of texts finds the features of its distinct lines once and multiplies them by the
times that the line comes; runs that cross from one line to the next are added by themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.llm.words import describe, slices, span_hashes, split_words, window_hashes
from rhymebook.operators.ordering import number_rows
from rhymebook.plans.workspace import reliable_checkpoint

BUCKETS = 10_000
#: A word is a run of ASCII letters, digits and any characters beyond ASCII.
GAPS = np.zeros(256, bool)
GAPS[:0x80] = True
GAPS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = False


@dataclass
class Features:
    """The features of a run of texts, as bucket numbers: those inside distinct lines once, and those across lines."""

    n_words: np.ndarray  # of each text
    buckets: np.ndarray
    owner: np.ndarray  # the distinct line of each of these
    line: np.ndarray  # the distinct line that each line of a text equals
    text: np.ndarray  # the text of each line
    across: np.ndarray
    across_text: np.ndarray

    def count(self, buckets: int) -> np.ndarray:
        """How often each bucket comes in all texts."""
        times = np.bincount(self.line)
        inside = np.bincount(self.buckets, times[self.owner], buckets) if len(self.buckets) else np.zeros(buckets)
        return inside.astype(np.int64) + np.bincount(self.across, minlength=buckets)

    def total(self, gains: np.ndarray) -> np.ndarray:
        """The sum of the gains of each text's features."""
        texts = len(self.n_words)
        of_line = np.bincount(self.owner, gains[self.buckets], int(self.line.max(initial=-1)) + 1)
        return (np.bincount(self.text, of_line[self.line], texts) + np.bincount(self.across_text, gains[self.across], texts)).astype(np.int64)


def read_features(texts: pa.Array, longest: int, buckets: int) -> Features:
    """The features of texts: all runs of 1 to `longest` words."""
    words = split_words(texts, lower=True, gaps=GAPS)
    data, raw, hashes, owner = words.data, words.data.tobytes(), words.hashes(), words.owner()
    feeds = np.flatnonzero(data == 0x0A)
    begins = np.sort(np.concatenate((words.text_starts[:-1], feeds + 1)), kind="stable")
    ends = np.append(begins[1:], len(data))
    _, first, line = np.unique(span_hashes(data, begins, ends), return_index=True, return_inverse=True)
    chosen = np.zeros(len(begins), bool)
    chosen[first] = True
    starts = np.searchsorted(feeds, words.text_starts) + np.arange(len(words.text_starts))
    of_word = np.searchsorted(begins, words.begins, side="right") - 1

    def bucket_of(at: np.ndarray, runs: np.ndarray, size: int) -> np.ndarray:
        _, where, which = np.unique(runs[at], return_index=True, return_inverse=True)
        parts = [[raw[b:e] for b, e in zip(words.begins[at[where] + i].tolist(), words.ends[at[where] + i].tolist(), strict=True)] for i in range(size)]
        return np.array([crc32(b" ".join(p)) % buckets for p in zip(*parts, strict=True)], np.int64)[which]

    inside, across = [], []
    for size in range(1, longest + 1):
        runs = window_hashes(hashes, size)
        head, tail = np.arange(len(runs)), np.arange(len(runs)) + size - 1
        whole = of_word[head] == of_word[tail]
        at = np.flatnonzero(whole & chosen[of_word[head]])
        inside.append((bucket_of(at, runs, size), line[of_word[at]]))
        at = np.flatnonzero(~whole & (owner[head] == owner[tail]))
        across.append((bucket_of(at, runs, size), owner[at]))
    return Features(words.counts, *(np.concatenate(x) for x in zip(*inside, strict=True)), line,
                    np.repeat(np.arange(len(words.counts)), np.diff(starts)), *(np.concatenate(x) for x in zip(*across, strict=True)))


def count_features(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket comes in the column `text`. Each task sends one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, "text"):
            total += read_features(part["text"], longest, buckets).count(buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(total[met])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(corpus, target, strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1, keep_text: bool = True) -> DataFrame:
    """Add n_words, n_features and weight to documents with the column `text`, replacing columns of these names.

    A text that is null or has no word has no features and weighs 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    def work(batch: pa.RecordBatch) -> list:
        found = read_features(batch["text"], longest, len(shared.value))
        return [pa.array(x, pa.int64()) for x in (found.n_words, found.total(np.ones(len(shared.value))), found.total(shared.value))]

    return describe(docs, work, "n_words long, n_features long, weight long", keep_text)


def draw(weighed: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Add score and rank to weighed documents, replacing columns of these names; null ranks are not drawn.

    Of all documents with `least_words` or more, `percent` per cent (rounded down) with the highest scores are drawn, ties
    to the smaller doc_id, null last. Repeated rows are drawn one by one. Rows are sorted, so leave texts out beforehand.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    noise = F.floor(-1000 * F.ln(-F.ln(share)))
    scored = reliable_checkpoint(weighed.drop("rank").withColumn("score", F.col("weight") + noise))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = number_rows(scored, [(~enough).asc(), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(enough & (F.col("rank") <= drawn), F.col("rank")))
