"""Find benchmark items in documents by latent semantic retrieval.

Benchmark items and overlapping passages of all documents are TF-IDF vectors over the
items' rarer words. A distributed randomised SVD of all passages gives a latent space in
which items find passages by cosine, so a passage need not repeat an item word for word. Items
longer than a passage are searched by overlapping parts.
A candidate is then checked in its text: the longest common subsequence of words must
cover the item, or cover much of it and hold the item's last words, where its answer
stands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.tokens import LOWER, PUNCTUATION, Words, slices, text_bytes, words
from kithweave.session import StateTables

PASSAGES_AT_ONCE = 512
PASSAGE_WORDS = 48
STRIDE = 16
ITEMS_AT_ONCE = 250
SPARE_RANK = 56  # singular vectors beyond one for each item or part
RARE_WORDS = 10  # of an item or part carry its vector at most,
LEAST_WORDS = 6  # and at least, however common they are;
RARE = 3.0  # the others have this inverse document frequency or more
MIN_HITS = 4  # such words in a passage that is looked at
MIN_COSINE = 0.4
FULL_MATCH = 0.8
PART_MATCH = 0.6
ANSWER_WORDS = 5

RESULT = "doc_id long, item_id long, cosine double, matched double, answer boolean, at_word long"


class Vocabulary:
    """Sorted word hashes with a quick test that drops most other words."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[hashes & np.uint64(0xFFFF)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words of the vocabulary stand, and which they are."""
        found = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[found]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[found]
        return found[same], at[same]


@dataclass
class Items:
    """One block of benchmark items: their words, and the vocabulary their vectors use.

    ``parts`` holds the parts of all items in order; those of each item begin at ``first``.
    """

    ids: list[int]
    words: list[np.ndarray]
    parts: list[np.ndarray]
    first: np.ndarray
    vocabulary: Vocabulary
    weight: np.ndarray


def _parts(item: np.ndarray) -> list[np.ndarray]:
    """The item, or overlapping parts as long as a passage if it is longer."""
    last = len(item) - PASSAGE_WORDS
    starts = [*range(0, last, PASSAGE_WORDS // 2), last] if last > 0 else [0]
    return [item[at:at + PASSAGE_WORDS] for at in starts]


def _text_words(batch: pa.RecordBatch) -> Words:
    data, offsets = text_bytes(batch.column("text"))
    return words(LOWER[data], offsets, PUNCTUATION)


def _document_counts(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in slices(batches):
            w = _text_words(batch)
            found, word = vocabulary.find(w.hash)
            pairs = np.unique(w.doc[found] * len(vocabulary) + word)
            n[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            n[-1] += batch.num_rows
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], names=["word", "n"])

    got = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(vocabulary) + 1, np.int64)
    n[got["word"]] = got["n"]
    return n[:-1], int(n[-1])


def _passages(docs: DataFrame, items: Items) -> DataFrame:
    """Overlapping passages with enough words of the vocabulary.

    ``words`` lists those words; ``context`` holds all words of the passage and as many
    around it as the longest item needs.
    """
    margin = max(STRIDE, max(map(len, items.words)) - PASSAGE_WORDS + STRIDE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _text_words(batch)
            found, word = items.vocabulary.find(w.hash)
            begin = w.first[w.doc[found]]
            block = (found - begin) // STRIDE
            start = np.concatenate([begin + (block - i) * STRIDE for i in range(PASSAGE_WORDS // STRIDE)])
            word = np.tile(word, PASSAGE_WORDS // STRIDE)
            inside = start >= np.tile(begin, PASSAGE_WORDS // STRIDE)
            start, word = start[inside], word[inside]
            order = np.argsort(start, kind="stable")
            start, word = start[order], word[order]
            first = np.flatnonzero(np.diff(start, prepend=-1))
            n = np.diff(np.append(first, len(start)))
            word, start, n = word[np.repeat(n >= MIN_HITS, n)], start[first[n >= MIN_HITS]], n[n >= MIN_HITS]
            doc = w.doc[start]
            low = np.maximum(start - margin, w.first[doc])
            size = np.minimum(start + PASSAGE_WORDS + margin, w.first[doc + 1]) - low
            ends = np.concatenate(([0], np.cumsum(size)))
            context = w.hash[np.arange(ends[-1]) + np.repeat(low - ends[:-1], size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start - w.first[doc]),
                 pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n))).astype(np.int32), pa.array(word.astype(np.int32))),
                 pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(context.view(np.int64)))],
                names=["doc_id", "at_word", "words", "context"])

    return docs.mapInArrow(cut, "doc_id long, at_word long, words array<int>, context array<long>")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each list begins (one more than lists)."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets - offsets[0]


def _latent_space(passages: DataFrame, items: Items) -> np.ndarray:
    """Leading right singular vectors of all passages and items, by one randomised pass.

    Each task adds up A'(A R) for its passages A and a fixed random matrix R. The sums
    have the size of the vocabulary, and from them the singular vectors follow.
    """
    size = len(items.vocabulary)
    rank = min(len(items.parts) + SPARE_RANK, size)
    random = np.random.default_rng(7).standard_normal((size, rank)).astype(np.float32)

    def sketch(word: np.ndarray, first: np.ndarray, into: np.ndarray) -> None:
        if not len(first):
            return
        weight = items.weight[word].astype(np.float32)[:, None]
        n = np.diff(np.append(first, len(word)))
        rows = np.add.reduceat(weight * random[word], first, axis=0)
        norm = np.sqrt(np.add.reduceat(weight[:, 0] ** 2, first))
        parts = np.repeat(rows / norm[:, None] ** 2, n, axis=0) * weight
        order = np.argsort(word, kind="stable")
        begin = np.flatnonzero(np.diff(word[order], prepend=-1))
        into[word[order][begin]] += np.add.reduceat(parts[order], begin, axis=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank), np.float32)
        for batch in batches:
            for at in range(0, batch.num_rows, PASSAGES_AT_ONCE):
                word, first = _lists(batch.column("words").slice(at, PASSAGES_AT_ONCE))
                sketch(word, first[:-1], total)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array([r.tobytes() for r in total[seen]], pa.binary())],
                                         names=["word", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for word, part in zip(batch.column("word").to_pylist(), batch.column("sums").to_pylist()):
                sums[word] = sums.get(word, 0) + np.frombuffer(part, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         names=["word", "sums"])

    schema = "word long, sums binary"
    own = np.zeros((size, rank), np.float32)
    for hashes in items.parts:
        _, word = items.vocabulary.find(hashes)
        sketch(word, np.zeros(min(len(word), 1), np.int64), own)
    total = np.zeros((size, rank))
    for row in passages.select("words").mapInArrow(project, schema).repartition("word").mapInArrow(add, schema).collect():
        total[row["word"]] += np.frombuffer(row["sums"], np.float64)
    # The items together weigh as much as all passages, so the space holds each of them.
    total += own * max(1.0, np.linalg.norm(total) / max(np.linalg.norm(own), 1e-12))
    inner = random.T.astype(np.float64) @ total
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > values.max() * 1e-9
    left, _, _ = np.linalg.svd(total @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left.astype(np.float32)


def common_subsequence(text: np.ndarray, item: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of about ``ITEMS_AT_ONCE`` items or parts, each with its vocabulary."""
    texts = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    n_words = F.coalesce(F.size(F.split("text", "[^0-9A-Za-z\\x80-\\x{10FFFF}]+")), F.lit(0))
    n_parts = F.when(n_words > PASSAGE_WORDS, F.ceil(n_words * 2 / PASSAGE_WORDS)).otherwise(1)
    n = math.ceil((texts.agg(F.sum(n_parts)).first()[0] or 0) / ITEMS_AT_ONCE)
    for block in range(n):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == block).toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        w = _text_words(rows.to_batches()[0])
        full = [i for i in range(rows.num_rows) if w.first[i + 1] > w.first[i]]
        if not full:
            continue
        of_item = [w.hash[w.first[i]:w.first[i + 1]] for i in full]
        every = np.unique(np.concatenate(of_item))
        counts, n_docs = _document_counts(docs, Vocabulary(every))
        idf = np.log((n_docs + 1) / (counts + 1)) + 1e-3
        rare = set()
        parts = [_parts(item) for item in of_item]
        first = np.cumsum([0, *map(len, parts[:-1])])
        parts = [part for item in parts for part in item]
        for part in parts:
            own = np.unique(np.searchsorted(every, part))
            own = own[counts[own] > 0]  # words of no document find nothing
            own = own[np.argsort(-idf[own], kind="stable")[:RARE_WORDS]]
            rare.update(own[(idf[own] >= RARE) | (np.arange(len(own)) < LEAST_WORDS)].tolist())
        if not rare:
            continue
        keep = np.array(sorted(rare))
        yield Items([rows.column("item_id")[i].as_py() for i in full], of_item, parts, first, Vocabulary(every[keep]), idf[keep])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well it matches.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the benchmark.
    Words are runs of letters and digits; case does not count. Returns one row per
    document and item found, for its best passage: ``cosine`` (of the item or its nearest part), ``matched`` (share of the
    item's words in the longest common subsequence), ``answer`` (whether its last words are
    among them) and ``at_word`` (where the passage starts).

    Null or empty texts match nothing. An item of fewer than four words is never found: clean
    documents hold such strings too. Memory grows with the longest item. Repeated
    documents are reported once; rows without doc_id are reported together under a null
    one. With an empty table on either side the result is empty.
    """
    state = StateTables(docs.sparkSession, "benchmark-items")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], RESULT)
    for items in _blocks(docs, benchmark):
        passages = state.put(_passages(docs, items), keep=None)
        found = found.union(_search(passages, items, _latent_space(passages, items)))
    best = F.max(F.struct("matched", "answer", "cosine", "at_word"))
    return state.result(found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", *(F.col(f"best.{c}") for c in ("cosine", "matched", "answer", "at_word"))))


def _search(passages: DataFrame, items: Items, space: np.ndarray) -> DataFrame:
    latent = np.zeros((len(items.parts), space.shape[1]), np.float32)
    for i, hashes in enumerate(items.parts):
        _, word = items.vocabulary.find(hashes)
        latent[i] = items.weight[word] @ space[word]
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    weighted = (items.weight[:, None] * space).astype(np.float32)

    def check(batch: pa.RecordBatch) -> Iterator[tuple]:
        word, first = _lists(batch.column("words"))
        context, ends = _lists(batch.column("context"))
        rows = np.add.reduceat(weighted[word], first[:-1], axis=0)
        cosine = (rows @ latent.T) / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
        cosine = np.maximum.reduceat(cosine, items.first, axis=1)
        for p, i in zip(*np.nonzero(cosine >= MIN_COSINE)):
            text, item = context[ends[p]:ends[p + 1]].view(np.uint64), items.words[i]
            share, last = common_subsequence(text, item) / len(item), item[-ANSWER_WORDS:]
            answer = common_subsequence(text, last) == len(last)
            if share >= FULL_MATCH or (share >= PART_MATCH and answer):
                yield (batch.column("doc_id")[p].as_py(), items.ids[i], float(cosine[p, i]), share, answer,
                       batch.column("at_word")[p].as_py())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PASSAGES_AT_ONCE):
                rows = list(check(batch.slice(at, PASSAGES_AT_ONCE)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                                                                     pa.bool_(), pa.int64()))],
                        names=[c.split()[0] for c in RESULT.split(", ")])

    return passages.mapInArrow(search, RESULT)
