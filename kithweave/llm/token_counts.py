"""Exact token counts of whole documents, however long they are.

A tokenizer's memory grows with the text it gets at once, so a very long document is encoded
in overlapping chunks, with the place of every token. Two neighbouring chunks are spliced at a
boundary in their overlap that is proven stable: a single space between other characters, at
which every supported tokenizer starts anew, and around which both chunks have the same tokens.
Where an overlap holds no such boundary, it is widened; a text without any is encoded whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.packing import TEXT_BYTES, WordTokenizer
from kithweave.llm.tokens import slices

#: Texts of more characters are encoded in chunks of this length.
CHUNK = 1 << 16
#: Characters that neighbouring chunks share at first.
OVERLAP = 1 << 10
#: Tokens on each side of a boundary that both chunks must have alike.
ALIKE = 4
LIMIT = 2048

RESULT = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"

#: Ids of the tokens of a chunk, and the place in the whole text where each begins.
Spans = tuple[np.ndarray, np.ndarray]


def stable_boundary(text: str, left: Spans, right: Spans, begin: int, end: int) -> int | None:
    """A place in ``text[begin:end]``, which both chunks cover, where they can be spliced."""
    at = text.find(" ", (begin + end) // 2, end - 1)
    if at < 0:
        at = text.rfind(" ", begin + 1, (begin + end) // 2)
    while begin < at < end - 1:
        if not text[at - 1].isspace() and not text[at + 1].isspace():
            i, j = np.searchsorted(left[1], at), np.searchsorted(right[1], at)
            near = [(ids[max(n - ALIKE, 0):n + ALIKE], starts[max(n - ALIKE, 0):n + ALIKE])
                    for (ids, starts), n in ((left, i), (right, j))]
            if all(np.array_equal(*pair) for pair in zip(*near)) and min(i, j) >= ALIKE:
                return at
        further = text.find(" ", at + 1, end - 1) if at >= (begin + end) // 2 else -1
        at = further if further >= 0 else text.rfind(" ", begin + 1, min(at, (begin + end) // 2))
    return None


def count_in_chunks(text: str, encode: Callable[[str, int, int], Spans], chunk: int = CHUNK,
                    overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``; ``encode(text, begin, end)`` encodes one chunk of it."""
    total, kept, end = 0, 0, min(chunk, len(text))
    left = encode(text, 0, end)
    while end < len(text):
        width = overlap
        while True:
            begin = max(end - width, kept)
            # Twice as long as what is encoded again, so that widening stays cheap.
            stop = min(len(text), max(begin + chunk, 2 * end - begin))
            right = encode(text, begin, stop)
            # A chunk that begins at the last boundary takes the place of the left one.
            cut = kept if begin == kept else stable_boundary(text, left, right, begin, end)
            if cut is not None:
                break
            width *= 4
        total += int(np.searchsorted(left[1], cut) - np.searchsorted(left[1], kept))
        left, kept, end = right, cut, stop
    return total + len(left[1]) - int(np.searchsorted(left[1], kept))


class JsonTokenizer:
    """A vocabulary of the ``tokenizers`` library."""

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        config = json.loads(vocabulary)
        # Words can be counted one by one where white space is dropped and ends every token.
        self.words = WordTokenizer(vocabulary.decode()) if config["model"].get("end_of_word_suffix") else None
        self.tokenizer = self.words.tokenizer if self.words else Tokenizer.from_buffer(vocabulary)

    def counts(self, texts: list[str]) -> list[int]:
        if self.words:
            return [len(ids) // 4 for ids in self.words.encode([text.encode() for text in texts])]
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def spans(self, text: str, begin: int, end: int) -> Spans:
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return np.array(found.ids, np.int64), np.array([s for s, _ in found.offsets], np.int64) + begin


class PieceTokenizer:
    """A model of the ``sentencepiece`` library."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def spans(self, text: str, begin: int, end: int) -> Spans:
        # The model puts a space before each text; at a boundary it stands for the one there.
        begin += begin > 0 and text[begin] == " "
        pieces = self.model.encode(text[begin:end], return_type="proto").pieces
        # Places come in bytes; count the characters that begin before them.
        data = np.frombuffer(text[begin:end].encode(), np.uint8)
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        return (np.array([p.id for p in pieces], np.int64),
                characters[np.array([p.begin for p in pieces], np.int64)] + begin)


@lru_cache(maxsize=1)
def _tokenizer(name: str, vocabulary: bytes) -> JsonTokenizer | PieceTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return (PieceTokenizer if name.endswith(".model") else JsonTokenizer)(vocabulary)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT, chunk: int = CHUNK) -> DataFrame:
    """Count the tokens of every document as the tokenizer's own library would.

    Reads ``doc_id`` and ``text`` only. ``tokenizer_path`` names a ``.json`` file of the
    tokenizers library or a sentencepiece ``.model``; the launching process reads it. No
    begin, end or other special token is added. Returns per document: ``doc_id``,
    ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    A null or empty text has no tokens. Repeated rows and rows without doc_id each get their
    row. An empty table gives an empty result. One task counts one document, in memory
    that grows with its text but not with its tokens.
    """
    with open(tokenizer_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path, vocabulary.value)
        for batch in slices(batches, max_bytes=TEXT_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            short = [i for i, text in enumerate(texts) if len(text) <= chunk]
            n_tokens = np.zeros(len(texts), np.int64)
            n_tokens[short] = tokenizer.counts([texts[i] for i in short])
            for i in set(range(len(texts))).difference(short):
                n_tokens[i] = count_in_chunks(texts[i], tokenizer.spans, chunk)
            n_bytes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=[c.split()[0] for c in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, RESULT)
