"""Keep documents that mostly hold content, by labelling their lines.

A linear-chain conditional random field marks each line of a text as content or boilerplate: the look of a line speaks
for one label, and neighbouring lines tend to share theirs. Viterbi decoding finds the best labels of all lines of a
text together. A text is kept if enough of its words are in content lines.

Labels exist for whole texts only. So training starts with all lines of bad texts as boilerplate, fits the field,
relabels the lines of bad texts by decoding, and repeats that: ordinary lines inside bad texts become content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rhymebook.llm.words import SPACE, describe, labelled_sample, mapper, mix, span_hashes, split_words, sums, window_hashes

#: Labelled texts that a field is trained on, at most, the lines in a training sequence, and sequences of one text, at most:
#: a longer text gives some from all over it.
SAMPLE_TEXTS, SEQUENCE_LINES, TEXT_SEQUENCES = 4000, 64, 32
LINE_FEATURES = 9
#: A text needs this share of its words in content lines.
CONTENT_SHARE = 0.5
#: Texts with fewer words, or with more than this percentage of them in repeated runs, fail without a look at lines.
FEWEST_WORDS, MOST_REPEATED, RUN = 10, 20, 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in "!?:;=/\\_@"]] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # all bytes but those that continue a character


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it comes twice or more, and whether it came before."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order], later[order] = same[1:] | same[:-1], same[:-1]
    return several, later


@dataclass
class Lines:
    """Numbers about texts, and about their lines: text i has the lines starts[i] to starts[i + 1]."""

    basics: list[np.ndarray]  # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    starts: np.ndarray
    words: np.ndarray
    features: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    words = split_words(texts)
    data, text_starts, owner = words.data, words.text_starts, words.owner()
    hashes = words.hashes()
    salt = mix(np.arange(len(texts), dtype=np.uint64))  # texts are compared with themselves only

    windows = window_hashes(hashes, RUN)
    begins = np.flatnonzero(owner[: len(windows)] == owner[RUN - 1 :]) if len(windows) else np.zeros(0, int)
    begins = begins[_repeats(windows[begins] ^ salt[owner[begins]])[0]]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + RUN, -1)
    repeated = np.cumsum(change)[:-1] > 0

    feeds = np.flatnonzero(data == 0x0A)
    line_begins = np.sort(np.concatenate((text_starts[:-1], feeds + 1)), kind="stable")
    line_starts = np.searchsorted(feeds, text_starts) + np.arange(len(text_starts))
    line_ends = np.append(line_begins[1:], len(data))
    last = line_starts[1:] - 1
    line_ends -= 1
    line_ends[last] = text_starts[1:]
    bounds = np.append(line_begins, len(data))
    line_owner = np.repeat(np.arange(len(texts)), np.diff(line_starts))
    of_line = np.searchsorted(words.begins, bounds)
    line_words = np.diff(of_line)
    filled = np.flatnonzero(line_words)
    keys = span_hashes(data, line_begins[filled], line_ends[filled]) ^ salt[line_owner[filled]]
    duplicate = np.zeros(len(line_begins), bool)
    duplicate[filled] = _repeats(keys)[1]

    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    size, several = np.maximum(np.diff(bounds), 1), np.maximum(line_words, 1)
    features = np.column_stack([
        np.ones(len(size)), *(np.minimum(10 * sums(kind[data], bounds) / size, 1) for kind in (_SYMBOL, _CAPITAL, _DIGIT, _SIGN)),
        sums(same, of_line) / several, sums(repeated, of_line) / several, duplicate, line_words < 3])
    basics = [words.counts, sums(_CHARACTER[data] & ~SPACE[data], text_starts), sums(_SYMBOL[data], text_starts),
              sums(duplicate, line_starts), sums(repeated, words.starts)]
    return Lines(basics, line_starts, line_words, features)


@dataclass
class LineField:
    """Scores of label 1 (boilerplate) against 0 (content): by a line's features, for the first line, and by neighbours."""

    emit: np.ndarray
    first: float
    steps: np.ndarray  # [label before, label]

    def decode(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The best labels of all sequences, line after line of all sequences at once. Ties are content."""
        score, counts = features @ self.emit, np.diff(starts)
        order = np.argsort(-counts, kind="stable")
        heads, lengths = starts[:-1][order], counts[order]
        came_from = np.zeros((len(score), 2), np.int8)
        best = np.zeros((len(order), 2))
        live = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
        for t, n in enumerate(live):  # the first n sequences have a line t
            at = heads[:n] + t
            if t == 0:
                best[:n, 1] = self.first
            else:
                paths = best[:n, :, None] + self.steps
                came_from[at] = paths.argmax(axis=1)
                best[:n] = paths.max(axis=1)
            best[:n, 1] += score[at]
        labels = np.zeros(len(score), np.int8)
        label = (best[:, 1] > best[:, 0]).astype(np.int8)
        for t in range(len(live) - 1, -1, -1):
            at = heads[: live[t]] + t
            labels[at] = label[: live[t]]
            label[: live[t]] = came_from[at, labels[at]]
        return labels


def _gradient(field: LineField, x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Observed minus expected features of padded sequences, by the forward-backward algorithm."""
    n, length = real.shape
    emit = np.zeros((n, length, 2))
    emit[:, :, 1] = x @ field.emit
    forward, backward = np.zeros((length, n, 2)), np.zeros((length, n, 2))
    forward[0] = emit[:, 0] + [0, field.first]
    for t in range(1, length):
        step = np.logaddexp.reduce(forward[t - 1][:, :, None] + field.steps, axis=1) + emit[:, t]
        forward[t] = np.where(real[:, t, None], step, forward[t - 1])
    total = np.logaddexp.reduce(forward[-1], axis=1)
    pairs = np.zeros((2, 2))
    for t in range(length - 2, -1, -1):
        ahead = field.steps + (emit[:, t + 1] + backward[t + 1])[:, None, :]
        both = np.exp(forward[t][:, :, None] + ahead - total[:, None, None]) * real[:, t + 1, None, None]
        pairs -= both.sum(axis=0)
        backward[t] = np.where(real[:, t + 1, None], np.logaddexp.reduce(ahead, axis=2), 0)
    p = np.exp(forward[:, :, 1] + backward[:, :, 1] - total).T
    for a in (0, 1):
        for b in (0, 1):
            pairs[a, b] += ((truth[:, :-1] == a) & (truth[:, 1:] == b) & real[:, 1:]).sum()
    return np.einsum("nt,ntf->f", (truth - p) * real, x), float((truth[:, 0] - p[:, 0]).sum()), pairs


def _training_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = read_lines(batch["text"])
    cuts = [range(a, b, SEQUENCE_LINES) for a, b in zip(lines.starts[:-1], lines.starts[1:], strict=True)]
    rows = [(label, lines.features[i : min(i + SEQUENCE_LINES, cut.stop)].ravel())
            for label, cut in zip(batch["label"].to_pylist(), cuts, strict=True) for i in cut[:: -(-len(cut) // TEXT_SEQUENCES) or 1]]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.float64()))],
                                      ["label", "features"])


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, rounds: int = 3, steps: int = 60) -> LineField:
    """Train on `docs` (doc_id, text) for at most `sample_texts` of `labels` (doc_id, label: 1 good, 0 bad).

    The sample depends on the ids alone, so reruns agree; numbers about its lines come to the driver. Null labels are
    left out. Without both good and bad texts, every line is content.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, sample_texts).select("text", F.col("label").cast("int"))
    found = sample.mapInArrow(mapper(_training_lines), "label int, features array<double>").toArrow()
    bad = found["label"].to_numpy() == 0
    field = LineField(np.zeros(LINE_FEATURES), -1.0, np.zeros((2, 2)))
    if not bad.any() or bad.all():
        return field
    sequences = [np.array(f).reshape(-1, LINE_FEATURES) for f in found["features"].to_pylist()]
    counts = np.array([len(s) for s in sequences])
    real = np.arange(counts.max()) < counts[:, None]
    x = np.zeros((*real.shape, LINE_FEATURES))
    x[real] = np.concatenate(sequences)
    truth = np.where(real & bad[:, None], 1, 0)
    starts = np.concatenate(([0], np.cumsum(counts)))
    for _ in range(rounds):
        parameters = np.concatenate((field.emit, [field.first], field.steps.ravel()))
        mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
        for i in range(1, steps + 1):
            emit, first, pairs = _gradient(field, x, real, truth)
            slope = np.concatenate((emit, [first], pairs.ravel())) / real.sum() - 1e-3 * parameters
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            parameters = parameters + 0.3 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
            field = LineField(parameters[:LINE_FEATURES], parameters[LINE_FEATURES], parameters[-4:].reshape(2, 2))
        decoded = np.zeros_like(truth)
        decoded[real] = field.decode(x[real], starts)
        truth = np.where(bad[:, None], decoded, 0)
    return field


def judge(docs: DataFrame, field: LineField, keep_text: bool = True) -> DataFrame:
    """Add numbers about each text, the boilerplate lines and the verdict to documents with the column `text`.

    n_words; word_chars, characters in words; n_symbols, of # * $ % & | < >; n_dup_lines, lines with a word that are
    equal to an earlier line; n_repeat_words, words in runs of RUN words found twice or more in the text; base_failed,
    too few words or too many repeated ones; boilerplate, the numbers of such lines from 0; content_share, the share
    of words outside them; kept. Null counts as an empty text, which fails. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def work(batch: pa.RecordBatch) -> list:
        lines = read_lines(batch["text"])
        labels = shared.value.decode(lines.features, lines.starts)
        n_words, repeated = lines.basics[0], lines.basics[4]
        failed = (n_words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)
        share = sums(lines.words * (labels == 0), lines.starts) / np.maximum(n_words, 1)
        marked, bounds = np.flatnonzero(labels), np.concatenate(([0], np.cumsum(labels, dtype=np.int64)))[lines.starts]
        numbers = marked - np.repeat(lines.starts[:-1], np.diff(bounds))
        boilerplate = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(numbers, pa.int32()))
        return [*(pa.array(x, pa.int64()) for x in lines.basics), failed, boilerplate, share, ~failed & (share >= CONTENT_SHARE)]

    return describe(docs, work, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                "base_failed boolean, boilerplate array<int>, content_share double, kept boolean", keep_text)
