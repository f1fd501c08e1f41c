"""Exact removal of long repeated byte strings with a distributed, sparse suffix array.

A string of 200 bytes that starts in two places must be found wherever it stands, but one
suffix per byte would be 200 times the corpus. Each 200-byte window is therefore filed
under the 64 bytes in it whose hash is least, its anchor: equal windows have equal
anchors, and neighbouring windows share one, so a run of windows costs one row.

1. Anchors that stand in one place only go; most of a clean corpus ends here.
2. A run whose whole text occurs twice is repeated throughout.
3. What is left lies at the edges of repeats. Those runs are range-partitioned by anchor
   with sampled splitters; in each bucket the suffixes are sorted by multikey quicksort,
   eight bytes at a time, and suffixes that stay equal for 200 bytes are repeats.
4. Splitters fall between anchors, so that an anchor's runs meet in one bucket. Only an
   anchor with more text than a bucket may hold is cut, and compared across buckets by the
   hashes of its windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.tokens import mix, prefix_hash, slices, span_hash, text_bytes
from kithweave.session import StateTables

LENGTH = 200
ANCHOR = 64
BUCKET_BYTES = 1 << 20
WHOLE_ANCHOR_BYTES = 4 * BUCKET_BYTES  # an anchor with more text is spread over buckets

_PLACE = "doc_id long, text_key int, start int"
_RUNS = f"anchor long, run long, {_PLACE}, windows int"
_WINDOWS = f"key_a long, key_b long, {_PLACE}, windows int, sure boolean"


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, text hash, document, start, windows."""
    n, width = len(data) - LENGTH + 1, LENGTH - ANCHOR + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    prefix = prefix_hash(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = span_hash(prefix, at, at + ANCHOR)
    least, have = grams >> np.uint64(28) << np.uint64(28) | at.astype(np.uint64), 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.flatnonzero(np.arange(n) + LENGTH <= offsets[doc + 1])
    anchor, doc = anchor[whole], doc[whole]
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    start, windows = whole[new], np.diff(np.append(new, len(whole)))
    return grams[anchor[new]], span_hash(prefix, start, start + windows - 1 + LENGTH), doc[new], start - offsets[doc[new]], windows


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        anchor, run, doc, start, windows = _runs(*text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), batch.column("doc_id").take(pa.array(doc)),
             batch.column("text_key").take(pa.array(doc)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
            names=["anchor", "run", "doc_id", "text_key", "start", "windows"])


def equal_suffixes(data: np.ndarray, suffix: np.ndarray, group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Indices of suffixes that share their first ``length`` bytes with another of their group.

    A multikey quicksort on characters of eight bytes: each pass sorts the groups by the
    next character and splits them, and suffixes that are alone in their group are done.
    """
    left = np.arange(len(suffix))
    for depth in range(0, length, 8):
        depth = min(depth, length - 8)  # the last character may overlap the one before
        character = np.zeros(len(left), np.uint64)
        for i in range(8):
            character = character << np.uint64(8) | data[suffix[left] + depth + i]
        order = np.lexsort((character, group))
        left, group, character = left[order], group[order], character[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (np.diff(group) != 0) | (np.diff(character) != 0)
        tied = ~(new[:-1] & new[1:])
        left, group = left[tied], np.cumsum(new[:-1])[tied]
    return left


def _intervals(run: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted (run, offset) pairs as stretches of neighbouring offsets: run, offset, length."""
    order = np.lexsort((offset, run))
    run, offset = run[order], offset[order]
    new = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(offset, prepend=-9) != 1))
    return run[new], offset[new], np.diff(np.append(new, len(run)))


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a bucket; distinct windows of the spread anchors at its ends, to compare across."""
    def compare(table: pa.Table, edge: list[int]) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches()[0]
        data, offsets = text_bytes(batch.column("text"))
        anchor = batch.column("anchor").to_numpy()
        windows = np.diff(offsets) - LENGTH + 1
        run = np.repeat(np.arange(len(windows)), windows)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        suffix = offsets[run] + offset
        group = np.unique(anchor, return_inverse=True)[1]
        found = equal_suffixes(data, suffix, group[run])
        rows, at, n = _intervals(run[found], offset[found])
        spread = batch.column("part").is_valid().to_numpy(zero_copy_only=False)
        open_ = np.flatnonzero((spread & np.isin(anchor, edge))[run])
        key = span_hash(prefix_hash(data), suffix[open_], suffix[open_] + LENGTH)
        half = span_hash(prefix_hash(data), suffix[open_], suffix[open_] + LENGTH // 2)
        # Equal windows here are repeats already; one of them stands for all in other buckets.
        order = np.lexsort((half, key))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(key[order]) != 0) | (np.diff(half[order]) != 0)
        open_, key, half = (x[order[new]] for x in (open_, key, half))
        rows, at = np.concatenate((rows, run[open_])), np.concatenate((at, offset[open_]))
        sure = np.arange(len(rows)) < len(n)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((np.zeros(len(n), np.int64), key.view(np.int64)))),
             pa.array(np.concatenate((np.zeros(len(n), np.int64), half.view(np.int64)))),
             batch.column("doc_id").take(pa.array(rows)), batch.column("text_key").take(pa.array(rows)),
             pa.array((batch.column("start").to_numpy()[rows] + at).astype(np.int32)),
             pa.array(np.concatenate((n, np.ones(len(open_), np.int64))).astype(np.int32)), pa.array(sure)],
            names=["key_a", "key_b", "doc_id", "text_key", "start", "windows", "sure"])

    held: list[pa.RecordBatch] = []
    edge: set[int] = set()  # anchors that may have runs in another bucket or comparison
    for batch in batches:
        while batch.num_rows:
            anchor = batch.column("anchor").to_numpy()
            edge = edge or {int(anchor[0])}
            size = sum(b.nbytes for b in held)
            take = min(batch.num_rows, BUCKET_BYTES // 512)
            if size >= BUCKET_BYTES:
                last = held[-1].column("anchor")[-1].as_py()
                take = min(take, int(np.searchsorted(anchor, last, "right")))
                if not take or size >= 8 * BUCKET_BYTES:
                    if take:  # one anchor fills the memory: compare its parts like buckets
                        edge.add(last)
                    yield compare(pa.Table.from_batches(held), list(edge))
                    held = []
                    continue
            held.append(batch.slice(0, take))
            batch = batch.slice(take)
    if held:
        yield compare(pa.Table.from_batches(held), [*edge, held[-1].column("anchor")[-1].as_py()])


def _run_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted run."""
    for batch in slices(batches):
        rows = []
        for doc_id, key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "runs"))):
            data = text.encode()
            rows += [(r["anchor"], r["part"], doc_id, key, r["start"], data[r["start"]:r["start"] + r["windows"] - 1 + LENGTH])
                     for r in runs]
        if rows:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["anchor", "part", "doc_id", "text_key", "start", "text"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes that repeated windows cover, and describe what is left."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        rows, kept = [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[i]:offsets[i + 1]]
            gone = np.zeros(len(text) + 1, np.int32)
            for span in spans or ():
                gone[span["start"]] += 1
                gone[span["start"] + span["windows"] - 1 + LENGTH] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            left = text[~gone].tobytes()
            rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                         hashlib.sha256(left).hexdigest()))
            kept.append(left)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c) for c in zip(*rows)), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else.

    Reads ``doc_id`` and ``text`` only; texts are UTF-8 bytes. All copies of a repeated
    string go, also within one document, and strings are judged on the input. Returns per
    document: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches),
    ``kept_sha256`` (lowercase hex) and ``kept`` (the remaining bytes, which need not be
    valid UTF-8).

    A null text counts as empty. Every row counts as a document, also repeated ones, which
    then repeat each other, and those without doc_id. An empty table gives an empty result.
    """
    state = StateTables(docs.sparkSession, "repeated-bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("text_key"))
    runs = docs.mapInArrow(_find_runs, _RUNS)
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    runs = state.put(runs.join(shared, "anchor", "left_semi"), keep=None)

    place = F.struct("doc_id", "text_key", "start", "windows")
    texts = state.put(runs.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place")), keep=None)
    again = runs.join(texts.where("n > 1").select("anchor", "run"), ["anchor", "run"], "left_semi").select(
        "doc_id", "text_key", "start", "windows")
    # Anchors with several texts, at least one of which stands in one place only.
    mixed = (texts.groupBy("anchor")
             .agg(F.count(F.lit(1)).alias("texts"), F.min("n").alias("least"),
                  F.sum(F.col("place.windows") + LENGTH - 1).alias("bytes"))
             .where("texts > 1 and least = 1"))
    part = F.when(F.col("bytes") > WHOLE_ANCHOR_BYTES, F.col("run")).alias("part")  # null: the anchor stays whole
    wanted = (texts.join(mixed.select("anchor", "bytes"), "anchor")
              .select(F.col("place.doc_id").alias("of_doc"), F.col("place.text_key").alias("of_key"),
                      F.struct("anchor", part, "place.start", "place.windows").alias("r"))
              .groupBy("of_doc", "of_key").agg(F.collect_list("r").alias("runs")))
    same = docs["doc_id"].eqNullSafe(F.col("of_doc")) & (docs["text_key"] == F.col("of_key"))
    edges = state.put(docs.join(wanted, same).select("doc_id", "text_key", "text", "runs")
                      .mapInArrow(_run_texts, f"anchor long, part long, {_PLACE}, text binary"), keep=None)
    sorted_ = state.put(edges.repartitionByRange(F.col("anchor"), F.col("part")).sortWithinPartitions("anchor", "part")
                        .mapInArrow(_sort_bucket, _WINDOWS), keep=None)
    across = sorted_.where("not sure")
    repeated = across.groupBy("key_a", "key_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key_a", "key_b")
    parts = sorted_.where("sure").unionByName(across.join(repeated, ["key_a", "key_b"], "left_semi")).select(
        "doc_id", "text_key", "start", "windows")
    spans = (again.union(parts).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key"))
             .agg(F.collect_set(F.struct("start", "windows")).alias("spans")))
    return docs.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
