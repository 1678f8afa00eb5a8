"""Tell the language of a text from its subwords.

Each run of three bytes around the first byte of a letter, of any script, is a subword, hashed into a table of
embeddings. A text is the average of its subwords' embeddings, and a linear softmax over it gives the languages. The
model is trained by stochastic gradient descent on a sample of labelled texts. As everything after the average is linear, a trained model is one table of
language scores per subword, and a text of any length is scored by adding up table rows.

Scores are calibrated on texts kept out of training: a temperature makes them probabilities, and a text is rejected if
its probability is lower than that of every such text that was recognised correctly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.llm.words import LOWER, SLICE_BYTES, describe, labelled_sample, mapper, sums, text_bytes

BUCKETS = 1 << 15
DIMENSIONS = 16
#: Labelled texts that a model is trained and calibrated on, at most.
SAMPLE_TEXTS = 5000
#: No text is rejected that has a language of at least this probability.
REJECTED_BELOW = 0.5
UNKNOWN = "und"

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[ord("a") : ord("z") + 1] = True
# Next to a letter, ASCII characters other than letters end a word and count as a space.
_KEPT = np.where(_ASCII_LETTER | (np.arange(256) >= 0x80), LOWER, 0x20).astype(np.uint32)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter by its Unicode category; as long as four bytes of UTF-8 can count."""
    found = np.zeros(1 << 21, bool)
    found[: sys.maxunicode + 1] = [category(chr(point))[0] == "L" for point in range(sys.maxunicode + 1)]
    return found


def _letter_places(data: np.ndarray) -> np.ndarray:
    """Where the letters of lower-case UTF-8 text start."""
    letter = _ASCII_LETTER[data]
    leads = np.flatnonzero(data >= 0xC0)
    if len(leads):
        first = data[leads].astype(np.int32)
        second, third, fourth = (data[np.minimum(leads + i, len(data) - 1)].astype(np.int32) & 0x3F for i in (1, 2, 3))
        two = (first & 0x1F) << 6 | second
        three = (first & 0x0F) << 12 | second << 6 | third
        four = (first & 0x07) << 18 | second << 12 | third << 6 | fourth
        letter[leads] = _letters()[np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))]
    return np.flatnonzero(letter)


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The table row of each subword of each text, and where each text's subwords start.

    They come in parts, for SLICE_BYTES of text at a time, so that a very long text needs no more memory than others.
    """
    data, text_starts = text_bytes(texts)
    for low in range(0, max(len(data), 1), SLICE_BYTES):
        high = min(low + SLICE_BYTES, len(data))
        around = LOWER[data[max(low - 1, 0) : high + 3]]  # a byte before and the rest of the last letter
        starts = np.clip(text_starts, low, high) - max(low - 1, 0)
        edges = text_starts - max(low - 1, 0)
        codes = np.full(len(around) + 2, 0x20, np.uint32)
        codes[1:-1] = _KEPT[around]
        places = _letter_places(around)
        places = places[slice(*np.searchsorted(places, starts[[0, -1]]))]
        before, after = codes[places], codes[places + 2]
        before[np.isin(places, edges)] = 0x20  # subwords do not reach over the end of a text
        after[np.isin(places + 1, edges)] = 0x20
        code = (before << 16 | codes[places + 1] << 8 | after) * np.uint32(0x9E3779B1)
        yield code >> np.uint32(32 - BUCKETS.bit_length() + 1), np.searchsorted(places, starts)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # a row for each subword: what it adds to each language, before the average
    bias: np.ndarray
    reject_below: float

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of each text, and whether it has any letter."""
        counts, total = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        for rows, starts in subwords(texts):
            counts += np.diff(starts)
            for i in range(len(self.languages)):  # one by one, as a row of scores for each subword would take much memory
                total[:, i] += sums(self.scores[:, i][rows], starts)
        mean = total / np.maximum(counts, 1)[:, None]
        return softmax(mean + self.bias), counts > 0


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _histograms(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(batch)
    for rows, starts in subwords(batch["text"]):
        for i in np.flatnonzero(np.diff(starts)):
            kinds, counts = np.unique(rows[starts[i] : starts[i + 1]], return_counts=True)
            if len(found[i][0]):  # a text in several parts
                both = np.concatenate((found[i][0], kinds))
                counts = np.bincount(both, np.concatenate((found[i][1], counts)))
                kinds = np.flatnonzero(counts)
                counts = counts[kinds]
            found[i] = kinds, counts
    return pa.RecordBatch.from_arrays(
        [batch["label"], pa.array([r.astype(np.int32) for r, _ in found], pa.list_(pa.int32())),
         pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))], ["label", "rows", "counts"])


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, epochs: int = 4, seed: int = 0) -> LanguageModel:
    """Train on the texts of `docs` (doc_id, text) for at most `sample_texts` of `labels` (doc_id, label).

    The sample depends on the ids alone, so reruns agree. Only subword counts, at most BUCKETS for each text, come to
    the driver. Null labels and texts without a letter are left out; without any others the model knows no language.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, sample_texts).select("text", F.col("label").cast("string"))
    found = sample.mapInArrow(mapper(_histograms), "label string, rows array<int>, counts array<int>").orderBy("label", "rows", "counts").toArrow()
    texts, names = [], []
    for batch in found.to_batches():  # as numpy views of the batch: a Python number for each subword would take ten times the memory
        lists = [(column.offsets.to_numpy(), column.values.to_numpy()) for column in (batch["rows"], batch["counts"])]
        for i, name in enumerate(batch["label"].to_pylist()):
            rows, counts = (values[starts[i] : starts[i + 1]] for starts, values in lists)
            if len(rows):
                texts.append((rows, counts))
                names.append(name)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    truth = np.array([languages.index(x) for x in names])
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    checked, learned = order[: len(texts) // 5], order[len(texts) // 5 :]
    vectors = np.zeros((BUCKETS, DIMENSIONS))  # a subword that training never meets says nothing
    weights, bias = random.normal(0, 0.3, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in random.permutation(learned):
            rows, counts = texts[i]
            share = counts / counts.sum()
            mean = share @ vectors[rows]
            error = softmax(mean @ weights + bias)
            error[truth[i]] -= 1
            back = weights @ error
            weights -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            vectors[rows] -= rate * np.minimum(50 * share, 1)[:, None] * back
    table = vectors @ weights
    checked = checked if len(checked) else learned
    raw = np.array([counts / counts.sum() @ table[rows] for rows, counts in map(texts.__getitem__, checked)]).reshape(-1, len(languages)) + bias
    loss = {t: -np.log(softmax(raw / t)[np.arange(len(raw)), truth[checked]] + 1e-12).mean() for t in np.geomspace(0.25, 8, 21)}
    heat = min(loss, key=loss.get)
    p = softmax(raw / heat)
    right = p.max(axis=1)[p.argmax(axis=1) == truth[checked]]
    limit = float(min(REJECTED_BELOW, *right)) if len(right) else 0.0
    return LanguageModel(languages, (table / heat).astype(np.float32), bias / heat, limit)


def identify(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """Add lang_pred, score (the probability of lang_pred) and rejected to documents with the column `text`.

    A text that is null or has no letter is `und` with score 0, and rejected. Ties go to the first language by name.
    Columns of these names in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS rows of one number per language

    def work(batch: pa.RecordBatch) -> list:
        model = shared.value
        if not model.languages:
            return [pa.array([UNKNOWN] * len(batch)), np.zeros(len(batch)), np.ones(len(batch), bool)]
        p, known = model.probabilities(batch["text"])
        best = np.where(known, p.max(axis=1), 0.0)
        names = np.where(known, np.array(model.languages, object)[p.argmax(axis=1)], UNKNOWN)
        return [pa.array(names, pa.string()), best, ~known | (best < model.reject_below)]

    return describe(docs, work, "lang_pred string, score double, rejected boolean", keep_text)
