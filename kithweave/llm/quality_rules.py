"""Rule-based quality verdicts with a likelihood ratio of hashed word n-grams.

Two multinomials over hashed words and word pairs are counted on all documents: one on a
trusted target set, one on the raw corpus. A document's score is the mean of
log(p_target / p_raw) over its n-grams, so length does not matter. N-grams too rare to tell
the two apart count as neutral. Every document gets the same fixed threshold; nothing is
drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.lookup import with_ids
from kithweave.llm.tokens import SPACES, mix, prefix_hash, shingles, slices, span_hash, text_bytes, words

#: With fewer, n-grams of good and bad texts share buckets and bad texts score near 0.
BUCKETS = 1 << 16
#: Neutral occurrences added to each bucket, so that a few chance ones do not sway a score.
NEUTRAL = 30
THRESHOLD = -0.065
MIN_WORDS = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, score double")


def _ngrams(w) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every word and of every pair of neighbouring words."""
    pairs = shingles(w.hash, 2)
    inside = w.doc[1:] == w.doc[:-1]
    buckets = np.concatenate((w.hash, pairs[inside[:len(pairs)]])) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate((w.doc, w.doc[1:][inside]))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        total += np.bincount(_ngrams(words(*text_bytes(batch.column("text")), SPACES))[0], minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])


def _ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs: a fixed number of counts, whatever the corpus."""
    rows = texts.mapInArrow(_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"]] = rows["n"]
    return counts


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """log(p_target / p_raw) of each bucket, counted over all documents.

    The result has a fixed size, whatever the corpus. Without any trusted text all ratios
    are zero.
    """
    raw, target = _ngram_counts(docs.select("text")), _ngram_counts(
        with_ids(docs.select("doc_id", "text"), trusted).select("text"))
    if not target.sum():
        return np.zeros(BUCKETS)
    expected = raw * (target.sum() / raw.sum())
    return np.log((target + NEUTRAL) / (expected + NEUTRAL))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs, at every place where it stands."""
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[at]


def _measure(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray) -> list[np.ndarray]:
    n_docs = len(offsets) - 1
    w = words(data, offsets, SPACES)
    n_words = np.diff(w.first)
    total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])
    word_chars = total(~SPACES[data] & ((data & 0xC0) != 0x80))
    n_symbols = total(SYMBOLS[data])

    ends = np.flatnonzero(data == 0x0A)
    begin = np.sort(np.concatenate((offsets[:-1][np.diff(offsets) > 0], ends + 1)))
    begin = np.unique(begin[begin < len(data)])
    stop = np.minimum(np.append(begin[1:], len(data)), np.append(ends, len(data))[np.searchsorted(ends, begin)])
    doc = np.searchsorted(offsets, begin, "right") - 1
    wordy = np.searchsorted(w.start, stop) > np.searchsorted(w.start, begin)
    begin, stop, doc = begin[wordy], stop[wordy], doc[wordy]
    lines = span_hash(prefix_hash(data), begin, stop) ^ mix(doc.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    n_dup_lines = np.bincount(doc, minlength=n_docs) - np.bincount(doc[first], minlength=n_docs)

    triples = shingles(w.hash, 3)
    inside = np.flatnonzero(w.doc[2:] == w.doc[:-2])
    again = inside[_repeated(triples[inside] ^ mix(w.doc[inside].astype(np.uint64))) > 1]
    covered = np.zeros(len(w.doc), bool)
    for i in range(3):
        covered[again + i] = True
    n_repeat = np.bincount(w.doc[covered], minlength=n_docs)

    buckets, of = _ngrams(w)
    score = np.bincount(of, ratios[buckets], minlength=n_docs) / np.maximum(np.bincount(of, minlength=n_docs), 1)
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat, score]


def _verdicts(batch: pa.RecordBatch, ratios: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Base counts, whether the base rules fail, whether the text is kept, and its score."""
    *counts, score = _measure(*text_bytes(batch.column("text")), ratios)
    failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > 50 * counts[0])
    return [*(c.astype(np.int64) for c in counts), failed, ~failed & (score >= threshold), score]


def keep_good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`quality_rules` would keep.

    Each row is judged where it lies, also one without doc_id; nothing is joined or moved.
    """
    ratios = log_ratios(docs, trusted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_verdicts(batch, ratios, threshold)[-2]))

    return docs.mapInArrow(judge, docs.schema)


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every document; ``trusted`` lists the doc_id of documents known to be good.

    Reads ``doc_id`` and ``text`` only. Words are separated by white space. Returns per
    document: ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word, equal to an earlier line);
    ``n_repeat_words`` (words in a three-word run that the text has more than once);
    ``base_failed`` (under 50 words, or over half of them repeated); ``score`` (mean log
    ratio, 0 without words) and ``kept`` (not failed, and score at least ``threshold``).

    A null text counts as empty and fails. Repeated rows each get their row, and so does a
    row without doc_id. An empty table gives an empty result.
    """
    ratios = log_ratios(docs, trusted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, _verdicts(batch, ratios, threshold))], names=[c.split()[0] for c in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(judge, RESULT)
