"""Words of whole texts as numpy arrays, the form in which the text operators work inside their tasks.

A word is a longest run of characters other than ASCII white space (space and U+0009 to U+000D). Words are found and
hashed on the UTF-8 bytes of many texts at once, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at a time inside a task. A longer text is handled alone and whole.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, SLICE_BYTES + 1), _powers(_INVERSE, SLICE_BYTES + 1)]


@dataclass
class Words:
    """The words of a run of texts.

    Text i spans data[text_starts[i]:text_starts[i + 1]] and has the words starts[i] to starts[i + 1]; word j is
    data[begins[j]:ends[j]].
    """

    data: np.ndarray
    text_starts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash of its bytes: the same in every text, slice and run."""
        return span_hashes(self.data, self.begins, self.ends)


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[begin:end]."""
    n = len(data)
    power, inverse = _POWERS if n < SLICE_BYTES else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:n], out=total[1:])
    return mix((total[ends] - total[begins]) * inverse[begins])


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of values[starts[i]:starts[i + 1]] for each i; 0 where that is empty."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.int64 if values.dtype.kind in "biu" else np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last one ends; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def split_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Find the words of each text; `lower` turns A-Z into a-z first. `gaps` marks the bytes between words."""
    data, text_starts = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~gaps[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = text_starts[(text_starts > 0) & (text_starts < len(data))]
    begin[edges] = inside[edges]  # words do not reach over the end of a text
    end[edges - 1] = inside[edges - 1]
    begins = np.flatnonzero(begin)
    return Words(data, text_starts, begins, np.flatnonzero(end) + 1, np.searchsorted(begins, text_starts))


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds less than SLICE_BYTES of text, or one text; empty batches are left out."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
            yield batch.slice(at, end - at)
            at = end


def give_back_memory() -> None:
    """Return what is free to the system. A worker outlives its task, and the C library would keep it from all others."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


def mapper(work: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text", after: Callable[[], None] | None = None):
    """A function for mapInArrow that applies `work` to slices of bounded text size, and calls `after` when a task ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for part in slices(batches, column):
                yield work(part)
        finally:
            if after:
                after()
            give_back_memory()

    return run


def describe(docs: DataFrame, work: Callable[[pa.RecordBatch], list], added: str, keep_text: bool = True,
             after: Callable[[], None] | None = None) -> DataFrame:
    """Add columns that `work` finds for each slice of documents, as arrays in the order of the DDL schema `added`.

    Columns of the same names in the input are replaced; `keep_text=False` leaves the texts out of the result. `after` is
    called when a task ends.
    """
    new = StructType.fromDDL(added)
    docs = docs.drop(*new.names)
    kept = [c for c in docs.columns if keep_text or c != "text"]
    types = [pa.float64() if f.dataType.typeName() == "double" else None for f in new]

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(work(batch), types, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + found, kept + new.names)

    return docs.mapInArrow(mapper(whole, after=after), StructType([f for f in docs.schema if f.name in kept] + list(new)))


def labelled_sample(docs: DataFrame, labels: DataFrame, texts: int) -> DataFrame:
    """Documents with their `label`, for at most `texts` labels: those whose doc_id has the smallest hash.

    Ids and labels are sampled without the texts; only that sample, of a fixed size, is broadcast to the documents.
    Null labels are left out. A repeated doc_id gives each of its documents.
    """
    chosen = (labels.where(F.col("label").isNotNull()).select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(texts))
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of `width` neighbouring words; runs may cross the end of a text."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total = hashes[: len(hashes) - width + 1].copy()
    for i in range(1, width):
        total *= np.uint64(_BASE)
        total += hashes[i : len(hashes) - width + 1 + i]
    return mix(total)
