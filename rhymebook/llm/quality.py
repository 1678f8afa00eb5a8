"""Score the quality of texts with a factorisation machine.

The features of a text are its words, hashed and weighted by their share of the text, a few statistics of its structure
and its stored length. Each feature has a weight and a short vector; the product of two vectors is the weight of the
two features together. By the sum-of-squares identity, half of (squared sum minus sum of squares) of all vectors, the
pairs of a text cost no more than its single features. Trained by stochastic gradient descent on labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.llm.words import Words, describe, labelled_sample, mapper, mix, split_words, sums

BUCKETS = 1 << 15
FACTORS = 4
#: Labelled texts that a model is trained on, at most.
SAMPLE_TEXTS = 5000
STATISTICS = ("constant", "length", "stored length", "capitals", "digits", "symbols", "stops", "word length",
              "different words", "repeated neighbours")

_KINDS = np.zeros((256, 4), np.int8)
_KINDS[ord("A") : ord("Z") + 1, 0] = 1
_KINDS[ord("0") : ord("9") + 1, 1] = 1
_KINDS[[ord(c) for c in "#*$%&|<>@^~_=+{}[]\\"], 2] = 1
_KINDS[[ord(c) for c in ".,;:!?"], 3] = 1


def _statistics(words: Words, hashes: np.ndarray, stored_length: np.ndarray) -> np.ndarray:
    """A row of numbers of about 0 to 1 for each text; stored_length may hold NaN."""
    counts, size = words.counts, np.diff(words.text_starts)
    kinds = [sums(_KINDS[words.data, k], words.text_starts) for k in range(4)]
    owner = words.owner()
    first = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)[1]
    different = np.bincount(owner[first], minlength=len(counts))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    letters, several = np.maximum(size, 1), np.maximum(counts, 1)
    return np.column_stack([
        np.ones(len(counts)), np.log1p(counts) / 10, np.log1p(np.nan_to_num(np.maximum(stored_length, 0))) / 10,
        *(np.minimum(5 * k / letters, 1) for k in kinds), np.minimum(size / several / 20, 1), different / several,
        sums(same, words.starts) / several])


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(batch["text"])
    hashes = words.hashes()
    stored = pc.cast(batch["n_chars"], pa.float64()).to_numpy(zero_copy_only=False)
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32), words.starts, _statistics(words, hashes, stored)


@dataclass
class QualityModel:
    """Rows 0 to BUCKETS - 1 are words, the others statistics; column 0 is the weight, the others are the vector."""

    table: np.ndarray

    def scores(self, rows: np.ndarray, starts: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        share = 1 / np.maximum(np.diff(starts), 1)[:, None]
        of_words, of_statistics = self.table[:BUCKETS], self.table[BUCKETS:]
        total = sums(of_words[rows], starts) * share + statistics @ of_statistics
        squares = sums((of_words[:, 1:] ** 2).sum(axis=1)[rows], starts) * share[:, 0] ** 2
        squares = squares + statistics**2 @ (of_statistics[:, 1:] ** 2).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, -30, 30)))


def _training_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, starts, statistics = _features(batch)
    found = [np.unique(rows[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [batch["label"], pa.array([r for r, _ in found], pa.list_(pa.int32())),
         pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32())),
         pa.array(list(statistics), pa.list_(pa.float64()))], ["label", "rows", "counts", "statistics"])


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, epochs: int = 5, seed: int = 0) -> QualityModel:
    """Train on `docs` (doc_id, text, n_chars) for at most `sample_texts` of `labels` (doc_id, label: 1 good, 0 bad).

    The sample depends on the ids alone, so reruns agree. Only word counts, at most BUCKETS for each text, come to the
    driver. Null labels are left out; without any others every text scores one half.
    """
    sample = labelled_sample(docs.select("doc_id", "text", "n_chars"), labels, sample_texts).select("text", "n_chars", F.col("label").cast("int"))
    found = (sample.mapInArrow(mapper(_training_rows), "label int, rows array<int>, counts array<int>, statistics array<double>")
             .orderBy("label", "rows", "counts").toArrow())
    truth = found["label"].to_numpy()
    random = np.random.default_rng(seed)
    table = np.zeros((BUCKETS + len(STATISTICS), 1 + FACTORS))
    if not len(truth):
        return QualityModel(table)
    table[BUCKETS:, 1:] = random.normal(0, 0.1, (len(STATISTICS), FACTORS))
    texts = []
    for r, c, s in zip(found["rows"].to_pylist(), found["counts"].to_pylist(), found["statistics"].to_pylist(), strict=True):
        count = np.array(c, float)
        rows = np.concatenate((np.array(r, int), BUCKETS + np.arange(len(s))))
        total = max(count.sum(), 1)
        # Occurrences of a word are features of their own, so squares are summed over occurrences.
        texts.append((rows, np.concatenate((count / total, s)), np.concatenate((count / total**2, np.square(s)))))
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        for i in random.permutation(len(texts)):
            rows, x, squares = texts[i]
            own = table[rows]
            total = x @ own
            score = total[0] + (total[1:] @ total[1:] - squares @ (own[:, 1:] ** 2).sum(axis=1)) / 2
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth[i]
            step = np.empty_like(own)
            step[:, 0] = x
            step[:, 1:] = np.outer(x, total[1:]) - squares[:, None] * own[:, 1:]
            table[rows] = own - rate * (error * step + 1e-5 * own)
    return QualityModel(table)


def score(docs: DataFrame, model: QualityModel, keep_text: bool = True) -> DataFrame:
    """Add `score`, from 0 to 1, to documents with the columns `text` and `n_chars`, which may be null.

    Empty and null texts are scored by their statistics alone. A column `score` of the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of rows

    def work(batch: pa.RecordBatch) -> list:
        return [shared.value.scores(*_features(batch))]

    return describe(docs, work, "score double", keep_text)
