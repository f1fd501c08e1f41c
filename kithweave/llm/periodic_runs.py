"""Find and collapse stretches in which a text repeats the same words over and over.

A catcher sits on every completed block of 1, 2, 4, ... words and watches the words that are
appended after it: where the last words equal the block, a square has begun whose period is the
distance. Comparing running hashes advances all catchers of one block size in one step. A caught
square is extended word by word in both directions; squares of one stretch merge into one run.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.tokens import mix, powers, slices

#: A run repeats its period at least this often, and has at least this many words.
MIN_REPEATS, MIN_WORDS = 4, 6
#: Words appended at a time.
APPEND = 1 << 16

RESULT = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of two arrays are equal, read in growing steps."""
    at, step, n = 0, 16, min(len(a), len(b))
    while at < n:
        differ = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


class RunCatcher:
    """All runs of a sequence of words that grows at its end."""

    def __init__(self) -> None:
        self.words = array("q")  # each word's 64-bit hash
        self.sums = array("Q", [0])  # running hash
        self.periods: dict[tuple[int, int], int] = {}  # smallest period of each stretch, by start and end

    def append(self, words: list[bytes]) -> None:
        old = len(self.words)
        new = np.fromiter(map(hash, words), np.int64, len(words))
        self.words.frombytes(new.tobytes())
        n = len(self.words)
        step = mix(new.astype(np.uint64) + np.uint64(1)) * powers(n)[0][old:n]
        step[:1] += np.uint64(self.sums[-1])
        self.sums.frombytes(np.cumsum(step, dtype=np.uint64).tobytes())
        ids, sums = np.frombuffer(self.words, np.int64), np.frombuffer(self.sums, np.uint64)

        for start, end in [span for span in self.periods if span[1] == old]:
            period = self.periods.pop((start, end))
            self._keep(start, end + equal_ahead(ids[end:], ids[end - period:]), period, n)
        size = 1
        while MIN_REPEATS * size <= n:
            # Each new stretch of `size` words against the last block completed before it.
            low, high = max(size, old - size + 1), n - size + 1
            blocks = np.arange((low // size - 1) * size, high - size, size)
            at = np.arange(low - blocks[0] - size, high - blocks[0] - size)
            caught = (sums[blocks + size] - sums[blocks])[at >> size.bit_length() - 1] * powers(2 * size)[0][size + (at & size - 1)]
            self._catch(ids, low + np.flatnonzero(sums[low + size:high + size] - sums[low:high] == caught), size)
            size *= 2

    def _keep(self, start: int, end: int, period: int, n: int) -> int:
        """Remember a stretch that is a run or may still become one; its smallest known period."""
        period = min(period, self.periods.get((start, end), period))
        if end == n or end - start >= max(MIN_WORDS, MIN_REPEATS * period):
            self.periods[start, end] = period
        return period

    def _catch(self, ids: np.ndarray, hits: np.ndarray, size: int) -> None:
        todo = [hits]
        while todo:
            hits = todo.pop()
            if not len(hits):
                continue
            at = int(hits[0])
            block = (at // size - 1) * size
            start = block - equal_ahead(ids[:block][::-1], ids[:at][::-1])
            end = at + equal_ahead(ids[at:], ids[block:])
            period = self._keep(start, end, at - block, len(ids))
            # Hits inside the stretch, a multiple of its period apart, tell nothing new.
            inside = max(1, int(np.searchsorted(hits, end - size, "right")))
            todo.append(hits[inside:])
            within, blocks = hits[1:inside], (hits[1:inside] // size - 1) * size
            todo.append(within[((within - blocks) % period != 0) | (blocks < start)])

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of each run so far, by start and then period."""
        return sorted((s, e - s, p) for (s, e), p in self.periods.items()
                      if e - s >= max(MIN_WORDS, MIN_REPEATS * p))


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a whole text."""
    catcher = RunCatcher()
    for at in range(0, len(words), APPEND):
        catcher.append(words[at:at + APPEND])
    return catcher.runs()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run of repeated words, and keep only the first period of each.

    Reads ``doc_id`` and ``text`` only. Words are separated by white space. A run is a stretch
    of at least six words that has its smallest period at least four times and cannot be
    extended. Returns per document: ``doc_id``, ``n_words``, ``runs`` (word number of the
    start, length and period, in words) and ``text`` (the words left, one space apart). A
    word goes if any run has it after that run's first period.

    A null, empty or blank text has no runs and an empty text left. Repeated rows and rows
    without doc_id each get their row. An empty table gives an empty result.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, found, left = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                runs = word_runs(words)
                n_words.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, RUNS),
                 pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(collapse, RESULT)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the text left.

    Reads and treats documents as :func:`collapse_runs` does. ``start``, ``length``,
    ``period`` and ``exponent_milli`` (length over period, in thousandths) belong to the
    longest run, the first of equals; they are null without runs. ``runs_sha256`` is the
    digest of a line ``start,length,period`` for every run, ``collapsed_sha256`` that of the
    words left.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("quick"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in (
        "start", "length", "period"))), F.lit("\n")))
    found = collapse_runs(docs).select("doc_id", "runs", "text", longest.alias("longest"))
    length, period = F.col("longest.length"), -F.col("longest.quick")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
