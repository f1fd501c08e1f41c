"""Words, shingles and raw bytes of whole text columns as numpy arrays.

Spark hands a task Arrow batches; the helpers here cut a batch into slices of about
128 KiB of text and turn each slice into flat arrays with one entry per word of all its
documents. The work per word is a few vector operations on arrays that stay in cache, and
memory is bounded by the slice, or by the longest single document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64

#: Bytes that end a word: space and the control characters tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that end an alphanumeric word: every ASCII byte but digits and letters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Maps the bytes A-Z to a-z and leaves all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 8 * SLICE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hash` reads the hash of any byte range."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``; equal bytes, equal hashes."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets at which they begin and end (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of a slice in order: document index, byte range and hash of each."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # where each document's words begin; one entry more than documents


def words(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes outside ``ends``; no word crosses two documents."""
    inside = ~ends[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(doc, start, end, span_hash(prefix_hash(data), start, end), first)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words (fewer words: none)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i:i + n]
    return mix(out)


def document_shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all documents and where each document's begin.

    A document with fewer than ``size`` words has its whole sequence as its one shingle;
    one without words has none.
    """
    runs = shingles(w.hash, size)
    counts = np.diff(w.first)
    n = np.where(counts >= size, counts - size + 1, counts > 0)
    first = np.concatenate(([0], np.cumsum(n)))
    out = np.zeros(first[-1], np.uint64)
    whole = np.flatnonzero(counts >= size)
    at = np.repeat(w.first[whole] - first[whole], n[whole]) if len(whole) else np.zeros(0, np.int64)
    into = np.flatnonzero(np.repeat(counts >= size, n))
    out[into] = runs[into + at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        out[first[i]] = shingles(w.hash[w.first[i]:w.first[i + 1]], int(counts[i]))[0]
    return out, first
