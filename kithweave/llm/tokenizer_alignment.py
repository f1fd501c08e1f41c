"""Align the tokens of two tokenizers, and count corpus-wide which tokens go together.

Both tokenizers start anew at a single space between other characters, so a text is aligned
word by word and each distinct word is encoded once. Two tokens are linked where they end at the
same byte.

The links are counted outside memory. Documents are taken in blocks; the pair-document records
of a block are sorted by the second tokenizer's token (the side) and stay where they are, in a
zstd run. Only the block's distinct pairs travel, in one run for each radix of the side. A k-way
heap merge adds up equal pairs of up to ``FAN_IN`` runs, and its results are merged again until
one run is left, so no task holds more runs than that, however common a token is. In side-major
order the last merge passes all pairs of a token together and yields its highest count. The
totals then go back down the same tree, each run getting those of its own pairs only, and every
block adds them up over its stored records.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.tokens import slices
from kithweave.session import StateTables

#: Text of a block of documents.
BLOCK_BYTES = 8 << 20
RADIX_BITS = 6
FAN_IN = 256
CACHED_WORDS = 300_000

#: How the first tokenizer cuts text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: All characters that count as white space there, in UTF-8.
WHITE = rb"[\x09-\x0d\x20]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
#: A space at which both tokenizers start anew, and a word they must get by itself.
BOUNDARY = re.compile(rb"(?<=[^ ]) (?!" + WHITE + rb"|\Z)")
ALONE = re.compile(rb"(?:" + WHITE + rb")|.*(?:" + WHITE + rb")\Z|\Z", re.DOTALL)
UNSAFE = [b" " + c for c in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r", b"\xc2\x85", b"\xc2\xa0",
                             b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")]
#: The character that stands for a space in the second vocabulary.
MARK = "▁"

DOCUMENT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
BLOCK = f"block long, docs array<struct<{DOCUMENT.replace(' ', ': ').replace(',:', ',')}>>, records binary"
RUN = "block long, radix int, run binary"
RESULT = f"{DOCUMENT}, n_best long, count_sum long"


def words_of(text: bytes) -> list[bytes]:
    """Cut a text at the spaces where both tokenizers start anew; those spaces are left out."""
    if text[:1] == b" " or text[-1:] == b" " or any(pair in text for pair in UNSAFE):
        return BOUNDARY.split(text)
    return text.split(b" ")


def byte_of_character() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligned tokens of single words; those seen before are kept at hand."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        of = byte_of_character()
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(map(of.__getitem__, entry)): i for entry, i in vocabulary.items() if set(entry) <= of.keys()}
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("the second vocabulary has tokens that go on after a space")
        self.bytes_a = dict(zip(ranks.values(), ranks))
        self.bytes_b = {i: bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace(MARK, " ").encode()
                        for i, name in enumerate(names)}
        self.length_a, self.length_b = (np.array([len(table.get(i, b"")) for i in range(max(table) + 1)])
                                        for table in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[bytes | None] = []  # None: no tokens that give the word back
        self.sizes = array("q")  # of each word: tokens of either side, groups
        self.links = array("Q")
        self.first = array("q", [0])

    def _add(self, words: list[bytes], ids_a: list[int], ids_b: list[int]) -> bool:
        """Learn words from the tokens of all of them in a row, each after a space."""
        text = b"".join([b" " + word for word in words])
        if (b"".join(map(self.bytes_a.__getitem__, ids_a)) != text
                or b"".join(map(self.bytes_b.__getitem__, ids_b)) != text):
            return False
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        # Groups end where both sides end a token.
        _, last_a, last_b = np.intersect1d(np.cumsum(self.length_a[a]), ends_b := np.cumsum(self.length_b[b]),
                                           assume_unique=True, return_indices=True)
        word = np.searchsorted(ends_b[last_b], np.cumsum([len(w) + 1 for w in words]))  # its last group
        # Write the groups out: all tokens in order, those of the first side before the others.
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        out = np.empty(len(a) + len(b), object)
        at_a = np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]
        at_b = np.arange(len(b)) + last_a[group_b] + 1
        out[at_a], out[at_b] = [b"%d," % i for i in ids_a], [b"%d," % i for i in ids_b]
        out[at_a[last_a]] = [b"%d|" % i for i in a[last_a]]
        out[at_b[last_b]] = [b"%d;" % i for i in b[last_b]]
        ends = [0, *(at_b[last_b[word]] + 1).tolist()]
        out = out.tolist()
        base = len(self.groups)
        self.groups += [b"".join(out[s:e]) for s, e in zip(ends, ends[1:])]
        self.known.update(zip(words, range(base, len(self.groups))))
        sizes = np.stack([last_a[word] + 1, last_b[word] + 1, word + 1], 1)
        self.sizes.frombytes(np.diff(sizes, axis=0, prepend=0).astype(np.int64).tobytes())
        self.links.frombytes(pair_key(a[last_a], b[last_b]).tobytes())
        self.first.frombytes((word + 1 + self.first[-1]).astype(np.int64).tobytes())
        return True

    def _learn(self, new: list[bytes]) -> None:
        alone = [word for word in new if ALONE.match(word) or MARK.encode() in word]
        together = list(set(new).difference(alone))
        if together:
            # The second tokenizer puts the first space itself.
            text = " ".join([word.decode() for word in together])
            if not self._add(together, self.a.encode_ordinary(" " + text), self.b.encode(text)):
                alone += together
        for word in alone:
            text = word.decode()
            if not self._add([word], self.a.encode_ordinary(" " + text), self.b.encode(text)):
                self.known[word] = len(self.groups)
                self.groups.append(None)
                self.sizes.extend((0, 0, 0))
                self.first.append(self.first[-1])

    def align(self, texts: list[bytes]) -> tuple[list[list[int]], list[bytes]]:
        """Numbers of each text's words, and its groups written out (neither without tokens)."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        words = [words_of(text) if text else [] for text in texts]
        if new := [w for w in set().union(*words) if w not in self.known]:
            self._learn(new)
        numbers = [list(map(self.known.__getitem__, of)) for of in words]
        groups = [[self.groups[i] for i in of] for of in numbers]
        broken = [None in of for of in groups]
        return ([[] if b else of for of, b in zip(numbers, broken)],
                [b"" if b else b"".join(of)[:-1] for of, b in zip(groups, broken)])


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One aligner for all tasks that a Python worker runs."""
    return Aligner(byte_level, pieces)


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sorts by radix of the side ``b``, then by ``b``, then by ``a``."""
    a, b = a.astype(np.uint64), b.astype(np.uint64)
    return (b & np.uint64((1 << RADIX_BITS) - 1)) << np.uint64(58) | b << np.uint64(29) | a


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one zstd run; the first one ascends and is stored as steps."""
    first, *rest = (c.astype(np.uint64) for c in columns)
    data = np.concatenate((np.diff(first, prepend=np.uint64(0)), *rest))
    # Equal bytes of all numbers stand together, which packs small numbers well.
    return zstandard.ZstdCompressor(level=1).compress(data.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(run: bytes, columns: int = 2) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(run), np.uint8)
    first, *rest = np.split(np.ascontiguousarray(data.reshape(8, -1).T).view(np.uint64).ravel(), columns)
    return [np.cumsum(first, dtype=np.uint64), *rest]


def merged(runs: list[bytes]) -> bytes:
    """Add up the counts of equal pairs over sorted runs."""
    if len(runs) == 1:
        return runs[0]
    keys, counts, last = array("Q"), array("Q"), None
    for key, count in heapq.merge(*(zip(*(c.tolist() for c in unpacked(run))) for run in runs)):
        if key == last:
            counts[-1] += count
        else:
            keys.append(key)
            counts.append(count)
            last = key
    return packed(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint64))


def with_best(run: bytes) -> bytes:
    """Mark each pair whose count is the highest of its side's token."""
    keys, counts = unpacked(run)
    side = keys >> np.uint64(29)
    first = np.flatnonzero(np.diff(side, prepend=~side[:1]))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(side)))
    return packed(keys, counts, counts == highest)


def _merge(runs: pa.Table) -> pa.Table:
    """One run for all runs of a radix below the same node of the tree."""
    return pa.table({"block": runs["above"][:1], "radix": runs["radix"][:1],
                     "run": pa.array([merged(runs["run"].to_pylist())], pa.binary())})


def _totals_of(runs: pa.Table, total: bytes) -> pa.Table:
    """For each run the totals and marks of its own pairs."""
    keys, *columns = unpacked(total, 3)
    own = [unpacked(run)[0] for run in runs["run"].to_pylist()]
    found = [packed(k, *(c[np.searchsorted(keys, k)] for c in columns)) for k in own]
    return pa.table({"block": runs["block"], "radix": runs["radix"], "run": pa.array(found, pa.binary())})


def _settle(runs: pa.Table) -> pa.Table:
    return _totals_of(runs, with_best(merged(runs["run"].to_pylist())))


def _hand_down(runs: pa.Table, totals: pa.Table) -> pa.Table:
    return _totals_of(runs, totals["run"][0].as_py())


def _rate(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """Add up the totals over the pair-document records of a block."""
    docs = blocks["docs"].combine_chunks().flatten()
    columns = {c.split()[0]: docs.field(i) for i, c in enumerate(DOCUMENT.split(", "))}
    records, times = unpacked(blocks["records"][0].as_py())
    pair, doc = np.divmod(records.astype(np.int64), max(len(docs), 1))
    of_pairs = [unpacked(run, 3)[1:] for run in totals.sort_by("radix")["run"].to_pylist()]
    count, best = (np.concatenate([np.zeros(0, np.uint64), *c]).astype(np.int64)[pair] * times.astype(np.int64)
                   for c in (zip(*of_pairs) if of_pairs else ((), ())))
    for name, values in (("n_best", best), ("count_sum", count)):
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, doc, values)
        columns[name] = pa.array(total)
    return pa.table(columns)


def _aligned_blocks(docs: DataFrame, byte_level_path: str, pieces_path: str, block_bytes: int) -> DataFrame:
    """Blocks of aligned documents with their pair-document records, and runs of their pairs."""
    files = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            files.append(file.read())
    vocabularies = docs.sparkSession.sparkContext.broadcast(files)
    columns = f"{BLOCK}, radix int, run binary"
    kinds = pa.list_(pa.struct([(c.split()[0], pa.string() if c.endswith("string") else pa.int64())
                                for c in DOCUMENT.split(", ")]))

    def block_rows(block: int, rows: list[dict], links: list[np.ndarray], of: list[np.ndarray]):
        keys, place, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        # Pair-document records in side-major order: the pair's place among all, and the document.
        records, times = np.unique(place.astype(np.int64) * len(rows) + np.concatenate(of), return_counts=True)
        radix = (keys >> np.uint64(58)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(radix, prepend=-1))
        runs = [packed(keys[s:e], counts[s:e]) for s, e in zip(cuts, [*cuts[1:], len(keys)])]
        n = len(runs)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * (n + 1)), pa.array([rows] + [None] * n, kinds),
             pa.array([packed(records, times)] + [None] * n, pa.binary()),
             pa.array([None, *radix[cuts].tolist()], pa.int32()), pa.array([None, *runs], pa.binary())],
            names=["block", "docs", "records", "radix", "run"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies.value)
        block, size = TaskContext.get().partitionId() << 32, 0
        rows, links, of = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in slices(batches):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            numbers, groups = aligner.align(texts)
            each = np.array([len(n) for n in numbers])
            word = np.fromiter((i for n in numbers for i in n), np.int64, each.sum())
            doc = np.repeat(np.arange(len(texts)), each)
            sizes, first = np.frombuffer(aligner.sizes, np.int64).reshape(-1, 3)[word], np.frombuffer(aligner.first, np.int64)[word]
            n_links = sizes[:, 2]
            at = np.arange(n_links.sum()) + np.repeat(first - np.cumsum(n_links) + n_links, n_links)
            links.append(np.frombuffer(aligner.links, np.uint64)[at])
            of.append(np.repeat(doc, n_links) + len(rows))
            totals = np.stack([np.bincount(doc, c, len(texts)) for c in sizes.T], 1).astype(np.int64).tolist()
            rows += [{"doc_id": i, "n_a": a, "n_b": b, "n_groups": g, "n_links": g,
                      "groups_sha256": hashlib.sha256(text).hexdigest() if text else ""}
                     for i, (a, b, g), text in zip(batch.column("doc_id").to_pylist(), totals, groups)]
            size += sum(map(len, texts))
            if size >= block_bytes:
                yield from block_rows(block, rows, links, of)
                block, size, rows, links[1:], of[1:] = block + 1, 0, [], [], []
        if rows:
            yield from block_rows(block, rows, links, of)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, columns)


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str,
                     block_bytes: int = BLOCK_BYTES, fan_in: int = FAN_IN) -> DataFrame:
    """Align every document's tokens of two tokenizers, and rate the links by their counts.

    Reads ``doc_id`` and ``text`` only. Side A is a byte-level BPE of the tokenizers library
    (``.json``) and encodes the text after a space; side B is a sentencepiece BPE with byte
    fallback (``.model``), which puts that space itself. Special tokens in a text are plain
    text. Places where tokens of both sides end cut them into groups; the last tokens of a
    group are linked. Returns per document ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``, ids in decimal), ``n_best``
    (links whose pair no other pair of the same B token exceeds in the corpus) and
    ``count_sum`` (how often its links' pairs are linked in the corpus, added up).

    Null and empty texts, and those whose tokens do not give the text back, have no tokens:
    zeros and an empty string. Repeated rows each count and get their row, and so do rows
    without doc_id. An empty table gives an empty result.
    """
    state = StateTables(docs.sparkSession, "alignment")
    both = state.put(_aligned_blocks(docs, byte_level_path, pieces_path, block_bytes), keep=None)
    blocks = both.where("docs IS NOT NULL").select("block", "docs", "records")
    runs = both.where("run IS NOT NULL").select("block", "radix", "run")
    n, levels = blocks.count(), []
    while True:
        n = max(1, math.ceil(n / fan_in))
        levels.append(runs.withColumn("above", F.pmod(F.xxhash64("block"), F.lit(n))))
        if n == 1:
            break
        runs = state.put(levels[-1].groupBy("above", "radix").applyInArrow(_merge, RUN), keep=None)
    totals = levels.pop().groupBy("above", "radix").applyInArrow(_settle, RUN)
    for runs in reversed(levels):
        totals = runs.groupBy("above", "radix").cogroup(totals.groupBy("block", "radix")).applyInArrow(_hand_down, RUN)
    rated = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_rate, RESULT)
    return state.result(rated)
