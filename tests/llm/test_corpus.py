"""The corpus operators against plain versions, on small tables with odd rows.

All texts are made up for the tests: random words, copies with edits, nulls, empty texts,
repeated rows, and columns whose names clash with those the operators make.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithweave.llm import repeated_bytes
from kithweave.llm.decontamination import common_subsequence, find_benchmark_items
from kithweave.llm.license_scan import scan_licenses
from kithweave.llm.near_duplicates import near_duplicates
from kithweave.llm.packing import SEQUENCE_TOKENS, pack_documents
from kithweave.llm.paragraphs import remove_passages, repeated_passages
from kithweave.llm.quality_classifier import score_quality, train_classifier
from kithweave.llm.quality_rules import quality_rules
from kithweave.llm.queries import read
from kithweave.llm.repeated_bytes import LENGTH, equal_suffixes, remove_repeated_bytes
from kithweave.llm.sharding import place_in_shards, slot_owners
from kithweave.llm.url_filters import filter_urls
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, label string, n_words string, start string, slot string"
ITEM = "which river carries amber barges past the glass mill before dawn answer the quiet selwyn river"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghiklmnoprstuvé", k=draw.randint(2, 9))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for i in places:
        words[i] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 200), prose(2, 60)
    return [
        (1, base), (2, edited(base, [50])), (3, edited(base, [20, 60, 100, 140])), (4, base.upper()),
        (5, edited(base, list(range(0, 200, 7)))),
        (6, prose(3, 80) + " " + passage + " " + prose(4, 70)), (7, prose(5, 90) + "\n" + passage + "\n" + prose(6, 40)),
        (8, None), (9, ""), (10, " \n\t "), (11, "two words"), (12, "Two  Words"), (13, "hi"),
        (14, prose(7, 9000)), (15, "é" * 500), (None, prose(8, 70)), (16, prose(9, 60)), (16, prose(9, 60)),
        (17, prose(10, 60) + " " + ITEM + " " + prose(11, 50)), (18, "same line again\n" * 40),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def near_groups(texts) -> tuple[dict[int, set], dict[int, int]]:
    """Shingle sets, and the least linked id of each, by comparing all pairs."""
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts if i is not None}
    links = []
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            links.append((a, b))
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sets, label


def test_near_duplicates_of_a_large_edited_group(spark):
    draw, base = random.Random(5), prose(20, 150)
    texts = [(i, edited(base, draw.sample(range(150), draw.randint(2, 14)))) for i in range(250)]
    # Later texts end early, so sizes differ too.
    texts = [(i, re.sub("changed", f"changed{i}", t)[:len(t) - 4 * max(0, i - 150)]) for i, t in texts]
    _, label = near_groups(texts)
    assert len(set(label.values())) > 5
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == label


def test_near_duplicates(docs, empty, texts):
    sets, label = near_groups(texts)
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id is None:
            assert r.kept and r.component_id is None
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("whole_bytes", [0, repeated_bytes.WHOLE_ANCHOR_BYTES])
def test_repeated_bytes_of_a_group_over_many_buckets(spark, monkeypatch, whole_bytes):
    monkeypatch.setattr(repeated_bytes, "WHOLE_ANCHOR_BYTES", whole_bytes)  # 0: every anchor is spread
    draw, base = random.Random(6), prose(21, 150)
    texts = [(i, edited(base, draw.sample(range(150), draw.randint(0, 5)))) for i in range(60)]
    check_repeated_bytes(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), texts)


def test_repeated_bytes(docs, empty, texts):
    check_repeated_bytes(docs, texts)
    assert remove_repeated_bytes(empty).count() == 0


def check_repeated_bytes(docs, texts) -> None:
    data = [(i, (t or "").encode()) for i, t in texts]
    uses = Counter(b[i:i + LENGTH] for _, b in data for i in range(len(b) - LENGTH + 1))
    expected = []
    for doc_id, b in data:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - LENGTH + 1):
            if uses[b[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        left = bytes(c for c, g in zip(b, gone) if not g)
        expected.append((doc_id or 0, len(b), int(gone.sum()), hashlib.sha256(left).hexdigest()))
    got = [(r.doc_id or 0, r.n_bytes, r.n_removed, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_equal_suffixes():
    data = np.frombuffer(b"abcdefghijXabcdefghijYabcdefghiZ" + b"q" * 16, np.uint8)
    at = np.array([0, 11, 22, 1])
    assert sorted(equal_suffixes(data, at, np.zeros(4, int), 10)) == [0, 1]
    assert sorted(equal_suffixes(data, at, np.zeros(4, int), 9)) == [0, 1, 2]
    assert not len(equal_suffixes(data, at, np.arange(4), 9))


def test_repeated_passages_are_cut_once(docs, empty):
    found = repeated_passages(docs)
    rows = found.collect()
    assert any(r.doc_id == 7 and r.kept_in == [6] for r in rows)
    assert not {r.doc_id for r in rows} & {None, 1, 6, 8, 9, 10, 11, 13, 14, 17}
    cut = remove_passages(docs, found)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    by_id = {r.doc_id: r.text for r in cut.collect()}
    original = {r.doc_id: r.text for r in docs.collect()}
    middle = " ".join(prose(2, 60).split(" ")[25:35])
    assert middle in by_id[6] and middle not in by_id[7]
    assert all(by_id[i] == original[i] for i in (None, 1, 6, 8, 9, 14))
    assert repeated_passages(empty).count() == 0


def test_short_lines_repeated_between_other_text(spark):
    """Lines of 16 to 24 words are found wherever they stand."""
    lines = {i: prose(1000 + i, 16 + i % 9) for i in range(60)}
    rows = [(i + 60 * copy, f"{prose(2000 + i + 60 * copy, 30)}\n{line}\n{prose(3000 + i + 60 * copy, 30)}")
            for i, line in lines.items() for copy in (0, 1)]
    found = {(r.doc_id, r.start, r.end) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(i + 60, 30, 46 + i % 9) for i in lines}


def test_similar_lines_behind_less_similar_ones(spark):
    """Near copies are linked although other variants of their template lead their bands."""
    def variant(text: str, seed: int, n: int) -> str:
        words = text.split(" ")
        for i in random.Random(seed).sample(range(120), n):
            words[i] = f"v{seed}x{i}"
        return " ".join(words)

    lines = {i: variant(prose(400, 120), i, 6) for i in range(100)}
    lines |= {i + 100: variant(lines[i], i + 100, 2) for i in range(40, 100)}
    sets = {i: {tuple(w[j:j + 5]) for j in range(116)} for i, line in lines.items() for w in [line.split(" ")]}
    least = {i: i for i in lines}
    for a, b in combinations(sorted(lines), 2):
        if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
            old, new = max(least[a], least[b]), min(least[a], least[b])
            least = {i: new if x == old else x for i, x in least.items()}
    found = repeated_passages(spark.createDataFrame(list(lines.items()), "doc_id long, text string")).collect()
    whole = {r.doc_id for r in found if (r.start, r.end) == (0, 120) and least[r.doc_id] in r.kept_in}
    linked = {i for i in lines if least[i] < i}
    assert len(linked) >= 60 and linked <= whole


def test_repeats_inside_lines_are_cut_to_their_ends(spark):
    """A passage between unrelated words goes from its first word to its last."""
    rows = []
    for i in range(20):
        passage = prose(500 + i, 100 + i)
        rows += [(i, f"{prose(600 + i, 45 + i)} {passage} {prose(700 + i, 50)}"), (i + 20, f"{prose(800 + i, 33)} {passage} {prose(900 + i, 40 + i)}")]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.end, *r.kept_in) for r in found} == {(i + 20, 33, 133 + i, i) for i in range(20)}


def test_benchmark_items(spark, docs, empty):
    items = spark.createDataFrame([(1, ITEM), (2, prose(99, 30)), (3, None), (4, ""), (None, ITEM)], "item_id long, text string")
    rows = find_benchmark_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.matched) for r in rows] == [(17, 1, 1.0)]
    assert find_benchmark_items(empty, items).count() == 0
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
    assert common_subsequence(np.array([1, 9, 2, 3, 8]), np.array([1, 2, 8, 3])) == 3


def test_long_and_reworded_benchmark_items(spark):
    """Exact copies of items of any length are all found, and most with a sixth of the words changed."""
    items = [prose(1000 + i, n) for i, n in enumerate([9, 30, 48, 49, 60, 100, 224, 700] * 8)]
    reworded = [edited(item, range(i % 6, len(item.split()) - 5, 6)) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    def found(texts):
        rows = [(i, f"{prose(2000 + i, 20 + i)} {text} {prose(3000 + i, 70)}") for i, text in enumerate(texts)]
        clean = [(500 + i, prose(4000 + i, 300)) for i in range(50)]
        rows = find_benchmark_items(spark.createDataFrame(rows + clean, "doc_id long, text string"), benchmark).collect()
        assert all(r.doc_id == r.item_id for r in rows)
        return {r.doc_id: r.matched for r in rows}

    assert found(items) == dict.fromkeys(range(len(items)), 1.0)
    assert len(found(reworded)) >= 0.9 * len(items)


def test_quality_rules(docs, empty, texts):
    rows = quality_rules(docs, docs.where("doc_id = 1")).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[18].n_dup_lines == 39 and by_id[18].n_repeat_words == 120 and by_id[18].base_failed
    assert by_id[1].n_words == 200 and by_id[1].n_repeat_words == 0 and by_id[1].kept
    assert by_id[8].n_words == 0 and not by_id[8].kept
    assert quality_rules(empty, empty).count() == 0


def test_quality_rules_on_held_out_labels(spark):
    """Labels left out of the trusted set: no bad text is kept and no good one rejected."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    trusted = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    judged = quality_rules(docs, labels.where(trusted & (F.col("quality") == 1))).where("not base_failed")
    n = {(r.quality, r.kept): r["count"] for r in
         judged.join(labels.where(~trusted), "doc_id").groupBy("quality", "kept").count().collect()}
    assert n[0, False] > 100 and n[1, True] > 1000
    assert (0, True) not in n and (1, False) not in n


def test_licenses(spark, empty):
    rows = [(1, "x all rights reserved. All  Rights-Reserved"), (2, "a\nLicensed under the Apache License, Version 2.0.\nb"),
            (3, "Licensed under CC BY-NC 4.0."), (4, None), (5, "general public licenses"), (6, "an apache landed")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 4, "reserved")
    assert got[2].labels == "apache-2.0" and got[2].n_base == 0 and got[2].first_word is None
    assert got[3].labels == "cc-by,cc-by-nc" and got[3].base_labels == "cc-by"
    assert all(got[i].labels == "" and got[i].score == 0 for i in (4, 5, 6))
    assert scan_licenses(empty).count() == 0


def test_licence_names_and_notices(spark):
    """Longer names overrule shorter ones, and several licences of a text are all found."""
    notice = "of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License"
    expected = [
        ("GNU Lesser General Public License version 2.1", "gpl,lgpl-2.1"),
        (notice.format("", 3), "gpl,gpl-3.0"), (notice.format("", 2), "gpl,gpl-2.0"),
        (notice.format("Affero ", 3), "agpl-3.0,gpl"), ("the GNU General Public License", "gpl"),
        ("Apache License\nVersion 2.0, January 2004", "apache-2.0"), ("The MIT License (MIT)", "mit"),
        ("Creative Commons Attribution-ShareAlike", "cc-by-sa"), ("CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa"),
        ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"), ("SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl-2.1"),
        ("mit license or gplv2; " + prose(3, 50) + " apache 2.0", "apache-2.0,gpl-2.0,mit"),
        # One word of the passage is changed and one is left out.
        ("Redistribution and use in source and binary forms, with or lacking modification, permitted", "bsd"),
        ("redistribution of sources is permitted with modification", ""), ("an apache helicopter, version 2.0", ""),
    ]
    docs = spark.createDataFrame([(i, f"{prose(i, 9)} {text} {prose(i + 50, 9)}") for i, (text, _) in enumerate(expected)],
                                 "doc_id long, text string")
    assert {expected[r.doc_id][0]: r.labels for r in scan_licenses(docs).collect()} == dict(expected)


def test_licence_phrases_of_whole_tables(spark):
    """The counted phrases against a plain search, over a table with odd rows."""
    docs = read(spark, os.path.join(data_root(), "odd"), "documents")
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

    def plain(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(w))
                 if w[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        return (len(w), len(found), min(places, default=None), max(places, default=None),
                ",".join(sorted({label for _, label in found})))

    expected = Counter((r.doc_id, *plain(r.text)) for r in docs.select("doc_id", "text").collect())
    got = scan_licenses(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert Counter(map(tuple, got.collect())) == expected


def test_url_verdicts_reach_aliases(spark):
    canonical = '<head><link rel="canonical" href="{}"></head>'
    pages = [(1, "http://bad.org/x", ""), (2, "http://mirror.net/x", canonical.format("https://bad.org/x/#top")),
             (3, "http://other.net/y", '<meta http-equiv="refresh" content="0; url=http://mirror.net/x">'),
             (4, "http://good.org/x", canonical.format("http://bad.org/x")), (5, None, None), (6, "no address", None),
             (7, "HTTP://Sub.BAD.org/x/z?q", None), (8, "http://notbad.org/x", None)]
    rules = [("block", "bad.org", "/x"), ("allow", "sub.bad.org", "/x/")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rule_table = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {r.page_id: r for r in filter_urls(table, rule_table).collect()}
    assert {i: r.verdict for i, r in got.items()} == {
        1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}
    assert got[7].rule == "sub.bad.org/x/" and (got[6].host, got[5].path) == ("", "")
    named = spark.createDataFrame([*rules, ("allow", "good.org", "/")], rule_table.schema)
    assert {r.page_id: r.verdict for r in filter_urls(table, named).collect()}[3] == "allow"


def test_url_verdicts_of_targets_that_are_no_pages(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.net/1", canonical.format("http://bad.org/gone")), (2, "http://a.net/d/2", canonical.format("old/x")),
             (3, "http://a.net/d/e/3", canonical.format("../old/y?p=1")), (4, "http://a.net/4", canonical.format("http://b.net/q?x=1&amp;y=2")),
             (5, "http://b.net/q?x=1&y=2", canonical.format("//bad.org/")), (6, "http://a.net/6", canonical.format("fine")),
             (7, "http://c.net", '<meta http-equiv="refresh" content="0; url=old/z">'), (8, "http://a.net/d/8", canonical.format("?page=2"))]
    rules = [("block", "bad.org", "/"), ("block", "a.net", "/d/old/"), ("block", "c.net", "/old/")]
    got = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                      spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 2, 3, 4, 5, 7} and len(got) == 8


def test_shards_are_even_and_stable(docs, empty):
    names = [f"s{i}" for i in range(10)]
    owners = slot_owners(names, 1009)
    assert max(Counter(owners).values()) - min(Counter(owners).values()) <= 1
    fewer = slot_owners(names[:9], 1009)
    assert sum(a != b for a, b in zip(owners, fewer) if a < 9) < 250
    placed = place_in_shards(docs, names, slots=1009)
    assert placed.columns == ["doc_id", "text", "label", "n_words", "start", "slot", "shard"]
    assert placed.count() == docs.count() and placed.where("shard is null").count() == 0
    assert all(r.shard == names[owners[r.slot]] for r in placed.collect())
    assert place_in_shards(empty, names).count() == 0


def test_packing_keeps_every_token(docs, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [(doc_id or 0, i // SEQUENCE_TOKENS, i, zlib.crc32(np.array(ids[i:i + SEQUENCE_TOKENS], "<u4").tobytes()))
                     for i in range(0, len(ids), SEQUENCE_TOKENS)]
    rows = pack_documents(docs, path).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.ids_crc32) for r in rows) == sorted(expected)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= SEQUENCE_TOKENS
    assert pack_documents(empty, path).count() == 0


def test_classifier_on_held_out_texts(spark, docs, texts):
    rows = [(i, prose(100 + i, 60) if i % 2 else re.sub(r"(\w+)", r"\1$$", prose(100 + i, 60)), i % 2) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = train_classifier(table, table.where("doc_id < 80"))
    held_out = score_quality(table.where("doc_id >= 80"), network).collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in held_out]) > 0.95
    odd = score_quality(docs, network).collect()
    assert len(odd) == len(texts) and all(0 <= r.score <= 1 for r in odd)


def test_equal_lines_are_not_compared(spark, monkeypatch):
    from kithweave.llm import paragraphs

    compared, similar = [], paragraphs._similar

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return similar(pairs, sets, percent)

    monkeypatch.setattr(paragraphs, "_similar", counted)
    # Lines made up for the test: six copies, and one with another last word.
    line = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, line) for i in range(6)] + [(6, line[:-3] + "other")], "doc_id long, text string")
    found = {r.doc_id for r in paragraphs.repeated_passages(docs).collect()}
    assert found == {1, 2, 3, 4, 5, 6} and compared[0] == 1
