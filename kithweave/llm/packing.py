"""Pack tokenized documents into training sequences of a fixed length.

Documents are tokenized where they lie; only the lengths of their pieces are packed. Each
packer works online over a bounded set of open sequences: a bitset has a bit for every
amount of free space that some open sequence has, so the tightest fit is found by one
shift, and when all places are taken the fullest sequence is closed. Long pieces come first, so
that short ones fill the gaps they leave. Packers get about equal, large shares of all tokens, so
what their last sequences leave free is a small, constant share.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.tokens import slices
from kithweave.session import StateTables

SEQUENCE_TOKENS = 2048
#: Sequences that a packer keeps open: as many as it fills on average. With fewer, sequences
#: that long pieces began are closed before the short ones come.
OPEN_SEQUENCES = PACKER_SEQUENCES = 16384
CACHED_WORDS = 500_000
#: Text that is tokenized at a time.
TEXT_BYTES = 1 << 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before kept at hand.

    For tokenizers that ignore case, drop white space and never join characters across it:
    the ids of a text are then the ids of its words in order. They must also end a token
    where a letter or digit meets punctuation, so a word and the comma after it are learned
    apart. About ``CACHED_WORDS`` words and as many parts of words are kept at most.
    """

    #: Upper case to lower case, and line ends to spaces.
    FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\n", b"abcdefghijklmnopqrstuvwxyz ")
    #: Before punctuation that follows a letter or digit.
    WORD_END = re.compile(r"(?<=[0-9a-zß-öø-ÿ])(?=[!-/:-@\[-`{-~])")
    #: Combining marks, which may join a small letter but not its capital.
    MARKS = (b"\xcc", b"\xcd")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark, self.mark_text = next((i, t.content) for i, t in sorted(special.items()))
        self.special = [t.content.lower().encode() for t in special.values()]
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: list[bytes]) -> None:
        """Encode the unknown parts of new words in one call, told apart by a special token."""
        # Words hold neither spaces nor line ends.
        split = [word.split("\n") for word in self.WORD_END.sub("\n", b" ".join(new).decode()).split(" ")]
        if parts := list({p for word in split for p in word if p not in self.parts}):
            ids = self._ids(self.mark_text.join(parts))
            ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
            start, data = 0, ids.tobytes()
            for part, end in zip(parts, ends):
                self.parts[part] = data[4 * start:4 * end]
                start = end + 1
        for word, of in zip(new, split):
            self.known[word] = b"".join([self.parts[p] for p in of]) if len(of) > 1 else self.parts[of[0]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text."""
        folded = [text.translate(self.FOLD) for text in texts]
        # Where case or a special token's text matters, the text is encoded as it stands.
        whole = [any(m in text for m in (*self.MARKS, *self.special)) for text in folded]
        plain = [b"" if w else text for text, w in zip(folded, whole)]
        # Number the words of all texts, so that each distinct one is looked up once.
        numbered = pc.split_pattern(pa.array([b" ".join(plain)], pa.large_binary()), b" ").values.dictionary_encode()
        distinct, word = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), numbered.indices.to_numpy()
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.known = {}
        if len(self.parts) > CACHED_WORDS:
            self.parts = {}
        found = list(map(self.known.get, distinct))
        if new := [i for i, ids in enumerate(found) if ids is None]:
            self._learn([distinct[i] for i in new])
            for i in new:
                found[i] = self.known[distinct[i]]
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        n = size[word]
        before = np.cumsum(n) - n
        ids = np.frombuffer(b"".join(found), "<u4")[
            np.arange(n.sum()) + np.repeat((np.cumsum(size) - size)[word] - before, n)].tobytes()
        first = np.cumsum([0, *(text.count(b" ") + 1 for text in plain)])
        ends = (4 * np.append(before, n.sum())[first]).tolist()
        return [self._ids(text.decode()).tobytes() if w else ids[s:e]
                for text, w, s, e in zip(texts, whole, ends, ends[1:])]


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_path: str, separator: int = 0,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids, ended by ``separator``, into pieces of at most ``capacity``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.asarray([separator], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(vocabulary.value)
        for batch in slices(batches, max_bytes=TEXT_BYTES):
            rows: list[tuple] = []
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


class BestFit:
    """Online best-fit over at most ``places`` open sequences."""

    def __init__(self, capacity: int, places: int):
        self.capacity, self.places = capacity, places
        self.free = 0  # bit n: some open sequence has n tokens free
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence, numbered from 0, and the offset for the next piece."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.made
            self.made += 1
        if left := free - length:
            if self.open == self.places:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   places: int = OPEN_SEQUENCES) -> DataFrame:
    """Assign every piece of every document a place in a sequence of ``capacity`` tokens.

    Reads ``doc_id`` and ``text`` only. A document is its token ids and then id 0; only
    longer ones are cut. Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset``. Pieces fill a sequence from offset 0 without a gap.

    A null or empty text is the single id 0. Repeated rows and rows without doc_id are
    packed like all others. An empty table gives an empty result.
    """
    state = StateTables(docs.sparkSession, "packing")
    pieces = state.put(token_pieces(docs, tokenizer_path, capacity=capacity), keep=None)
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    packers = max(1, math.ceil(tokens / (capacity * PACKER_SEQUENCES)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = BestFit(capacity, places), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + base), pa.array(placed[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition(packers).sortWithinPartitions(F.desc("length"), F.xxhash64("doc_id", "piece"), "ids_crc32")
    return state.result(dealt.mapInArrow(pack, f"{PIECES}, sequence_id long, offset long"))
