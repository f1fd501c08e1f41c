"""Token counts, aligned tokenizers and repeated words against plain versions.

All texts are made up for the tests: fragments with odd white space, marks and special tokens.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from kithweave.llm import token_counts
from kithweave.llm.packing import SEQUENCE_TOKENS, pack_documents
from kithweave.llm.periodic_runs import RunCatcher, collapse_runs, summarize_runs, word_runs
from kithweave.llm.token_counts import JsonTokenizer, PieceTokenizer, count_in_chunks, count_tokens
from kithweave.llm.tokenizer_alignment import MARK, align_tokenizers, byte_of_character

FRAGMENTS = ["foo", "Bar", " ", "  ", "\n", "bar.", "it's", " ", "　", "é", "é", MARK, "<|endoftext|>",
             "<|ENDOFTEXT|>", "<s>", "<0x0A>", "12345", "日本語", "\t", "😀", "a b", " x ", "\x00", "\r\n", "don't", "\x85"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n: int) -> list[str | None]:
    draw = random.Random(n)
    return [None, "", " ", "  ", "\n"] + ["".join(draw.choices(FRAGMENTS, k=draw.randint(1, 25))) for _ in range(n)]


@pytest.fixture(scope="module")
def json_tokenizer() -> JsonTokenizer:
    with open(path("word_bpe_49k.json"), "rb") as file:
        return JsonTokenizer(file.read())


def test_token_counts(spark, json_tokenizer):
    texts = odd_texts(400) + ["plain words " * 900]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x"), (None, "one", "x")],
                                 "doc_id long, text string, n_tokens string")
    rows = count_tokens(docs, path("word_bpe_49k.json"), limit=20, chunk=3000).collect()
    plain = json_tokenizer.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    want = [(i, len((t or "").encode()), len(e), len(e) > 20) for i, (t, e) in enumerate(zip(texts, plain))]
    assert sorted(map(tuple, rows), key=str) == sorted([*want, (0, 0, 0, False), (None, 3, 1, False)], key=str)
    assert count_tokens(docs.limit(0), path("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_chunks_splice_exactly(name):
    with open(path(name), "rb") as file:
        tokenizer = (PieceTokenizer if name.endswith("model") else JsonTokenizer)(file.read())
    draw = random.Random(5)
    for text in ["".join(draw.choices(FRAGMENTS, k=900)) for _ in range(25)] + [
            "word " * 999, "é" * 3000, " " * 3000, "日本語" * 700 + " then words" * 90, "a" * 900 + " b c d" * 300]:
        whole = len(tokenizer.spans(text, 0, len(text))[0])
        assert whole == count_in_chunks(text, tokenizer.spans, chunk=500, overlap=40)


def test_chunks_share_little(json_tokenizer):
    """Ordinary text is spliced in the first overlap: little is encoded twice."""
    read = []

    def spans(text, begin, end):
        read.append(end - begin)
        return json_tokenizer.spans(text, begin, end)

    text = " ".join(f"word{i} of a long text," for i in range(20000))
    assert count_in_chunks(text, spans) == json_tokenizer.counts([text])[0]
    assert sum(read) < 1.05 * len(text) and max(read) <= token_counts.CHUNK + token_counts.OVERLAP


def plainly_aligned(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    of = byte_of_character()
    entry = {i: bytes(map(of.get, e)) for e, i in a.get_vocab().items() if set(e) <= of.keys()}

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(MARK, " ").encode()

    found, counts = [], Counter()
    for text in texts:
        sides = [[(i, entry[i]) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids],
                 [(i, piece(i)) for i in b.encode(text or "")]]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            found.append(None)
            continue
        ends = []
        for side in sides:
            at, end = {}, 0
            for n, (_, token) in enumerate(side):
                at[end := end + len(token)] = n + 1
            ends.append(at)
        links, groups, before = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to = ends[0][end], ends[1][end]
            parts = [[i for i, _ in side[s:e]] for side, s, e in zip(sides, before, to)]
            groups.append("|".join(",".join(map(str, p)) for p in parts))
            links.append((parts[0][-1], parts[1][-1]))
            before = to
        counts.update(links)
        found.append((len(sides[0]), len(sides[1]), groups, links))
    best = Counter()
    for (_, side), n in counts.items():
        best[side] = max(best[side], n)
    return [(0, 0, 0, 0, "", 0, 0) if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest(),
        sum(counts[link] == best[link[1]] for link in f[3]), sum(counts[link] for link in f[3])) for f in found]


def test_alignment(spark):
    texts = odd_texts(600) + ["foo bar. it's 12345 don't " * 60] * 3
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    files = path("byte_bpe_50k.json"), path("piece_bpe_32k.model")
    want = {i: row for i, row in enumerate(plainly_aligned(texts))}
    # One merge, and a tree of merges with at most three runs each.
    for options in ({}, {"block_bytes": 1000, "fan_in": 3}):
        got = align_tokenizers(docs, *files, **options)
        assert {row[0]: tuple(row)[1:] for row in got.collect()} == want
    assert align_tokenizers(docs.limit(0), *files).count() == 0
    assert [tuple(r) for r in align_tokenizers(docs.where("text IS NULL"), *files).collect()] == [(0, *want[0])]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def repetitive(draw: random.Random) -> list[bytes]:
    words: list[bytes] = []
    for _ in range(draw.randint(0, 12)):
        unit = draw.choices([b"a", b"b", b"c"], k=draw.randint(1, 6))
        words += unit * draw.randint(1, 8) + unit[:draw.randint(0, 6)]
    return words


def test_runs_of_growing_text():
    draw = random.Random(1)
    for _ in range(300):
        words, catcher = repetitive(draw), RunCatcher()
        at = 0
        while at < len(words):
            step = draw.randint(1, 20)
            catcher.append(words[at:at + step])
            at += step
            assert catcher.runs() == plain_runs(words[:at])
        assert word_runs(words) == plain_runs(words)


def test_collapse_runs(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "one", "x\x0by " * 9, "  " * 8] + [b" \t".join(repetitive(draw)).decode() for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a " * 7, "x")],
                                 "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    sums = {r.doc_id: tuple(r)[1:] for r in summarize_runs(docs).collect()}
    for i, text in [*enumerate(texts), (None, "a " * 7)]:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        gone = {j for s, n, p in runs for j in range(s + p, s + n)}
        left = b" ".join(w for j, w in enumerate(words) if j not in gone)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].text.encode() == left and got[i].n_words == len(words)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
        assert sums[i] == (len(runs), *(longest or (None,) * 3), longest and 1000 * longest[1] // longest[2],
                           hashlib.sha256(lines).hexdigest(), hashlib.sha256(left).hexdigest())
    assert collapse_runs(docs.limit(0)).count() == 0


def test_few_sequences(spark, sf01):
    """Packing needs hardly more sequences than the tokens fill."""
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    rows = pack_documents(docs.unionByName(docs).unionByName(docs), path("word_bpe_49k.json")).toPandas()
    assert rows.sequence_id.nunique() <= 1.002 * rows.length.sum() / SEQUENCE_TOKENS + 1
