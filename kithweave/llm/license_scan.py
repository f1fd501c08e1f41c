"""Find licence names and notices in texts through a positional index of rare licence words.

The licence templates form a small index: for each word, the templates and positions where
it stands. Word frequencies over all documents tell which of those words are rare. A text
that holds most of a template must hold one of the template's rarest words, so only a text's
rarest licence words are looked up. Postings that agree on where a template would begin
count once; there the template's mandatory phrase must stand, and most of its words at
their places. A longer phrase overrules shorter ones inside it: a "Lesser General Public
License" is no "General Public License".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.llm.tokens import LOWER, PUNCTUATION, Words, slices, text_bytes, words

#: Phrases whose every occurrence is counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Names that tell a licence wherever they stand, by label.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "mit": ["MIT License", "SPDX-License-Identifier: MIT"],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD-3-Clause"],
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "cc-by": ["Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": ["CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"],
    "cc-by-nc-sa": ["CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0-1.0": ["CC0 1.0", "CC0-1.0"],
}
#: The GNU licences: short name, full name and versions; their names come in several forms.
GNU = [
    ("gpl", "General Public License", ["2", "3"]),
    ("lgpl", "Library General Public License", ["2"]),
    ("lgpl", "Lesser General Public License", ["2.1", "3"]),
    ("agpl", "Affero General Public License", ["3"]),
]
GNU_FORMS = ["{name} version {v}", "{name} v{v}", "{short}-{v}", "{short} version {v}", "{short} v{v}", "{short}v{v}",
             "{name} as published by the Free Software Foundation, version {v}",
             "{name} as published by the Free Software Foundation, either version {v}"]
#: Label, passage of a licence text or notice, and the phrase in it that it cannot lack.
PASSAGES = [
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
     "is distributed on an \"AS IS\" BASIS", "distributed under the license is distributed on an as is basis"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
     "redistribution and use in source and binary forms"),
]
MIN_SHARE = 0.75  # of a template's words, weighted by rarity
SHIFT = np.arange(-2, 3)[:, None]  # how far from its place a word may stand

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def templates() -> list[tuple[str, str, str]]:
    """Label, text and mandatory phrase of every template; a name is its own phrase."""
    names = [(label, name) for label, forms in NAMES.items() for name in forms]
    for short, name, versions in GNU:
        names += [(short, name)] if short != "gpl" else []
        for v in versions:
            label = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            names += [(label, form.format(short=short, name=name, v=v)) for form in GNU_FORMS]
    return [(label, name, name) for label, name in names] + PASSAGES


def _hashes(text: str) -> np.ndarray:
    return _words(pa.array([text])).hash


def _words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    return words(LOWER[data], offsets, PUNCTUATION)


def _rarity(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, float]:
    """log(documents / documents with the word) for each word, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches):
            w = _words(batch.column("text"))
            found = np.flatnonzero(np.isin(w.hash, vocabulary))
            pairs = np.unique(w.doc[found] * len(vocabulary) + np.searchsorted(vocabulary, w.hash[found]))
            n[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            n[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(n))), pa.array(n)], names=["word", "n"])

    n = np.zeros(len(vocabulary) + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        n[row["word"]] = row["n"]
    return dict(zip(vocabulary.tolist(), (np.log((n[-1] + 1) / (n[:-1] + 1)) + 1e-3).tolist()))


def _starts(hashes: np.ndarray, doc: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Every word at which ``phrase`` begins, within one document."""
    at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[(hashes[at + i] == phrase[i]) & (doc[at + i] == doc[at])]
    return at


def _stands(w: Words, doc: np.ndarray, at: np.ndarray, word: np.uint64) -> np.ndarray:
    """Whether ``word`` stands at the places ``at`` and these lie in the documents ``doc``."""
    inside = (at >= w.first[doc]) & (at < w.first[doc + 1])
    return inside & (w.hash[np.where(inside, at, 0)] == word)


class Index:
    """Templates with the postings of their rarest words."""

    def __init__(self, rarity: dict[int, float]):
        self.templates = []
        postings = []
        for t, (label, text, key) in enumerate(templates()):
            text, key = _hashes(text), _hashes(key)
            weight = np.array([rarity[int(h)] for h in text])
            offset = int(_starts(text, np.zeros(len(text)), key)[0])
            self.templates.append((label, text, weight / weight.sum(), key, offset))
            # Without all of these words, less than MIN_SHARE of the template is left.
            order = np.argsort(-weight, kind="stable")
            n = 1 + np.searchsorted(np.cumsum(weight[order]) / weight.sum(), 1 - MIN_SHARE + 1e-9)
            postings += [(int(text[i]), t, int(i)) for i in order[:n]]
        postings.sort()
        self.word = np.array([p[0] for p in postings], np.uint64)
        self.template, self.place = (np.array([p[i] for p in postings]) for i in (1, 2))

    def matches(self, w: Words) -> Iterator[tuple[int, int, int, str, float]]:
        """Document, first and last word of the mandatory phrase, label and share of each match."""
        hits = np.flatnonzero(np.isin(w.hash, self.word))
        low, high = (np.searchsorted(self.word, w.hash[hits], side) for side in ("left", "right"))
        n = high - low
        posting = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        hit, template = np.repeat(hits, n), self.template[posting]
        for t in np.unique(template):
            label, text, weight, key, offset = self.templates[t]
            mine = template == t
            doc = w.doc[hit[mine]]
            # Where the phrase may begin, if the looked-up word is about at its place.
            places = np.stack([np.tile(doc, len(SHIFT)), (hit[mine] - self.place[posting[mine]] + offset + SHIFT).ravel()])
            doc, at = np.unique(places, axis=1)
            for i, word in enumerate(key):
                stands = _stands(w, doc, at + i, word)
                doc, at = doc[stands], at[stands]
            share = np.zeros(len(at))
            for i, word in enumerate(text):
                share += weight[i] * _stands(w, doc[None, :], at - offset + i + SHIFT, word).any(axis=0)
            for m in np.flatnonzero(share >= MIN_SHARE - 1e-9):
                yield int(doc[m]), int(at[m]), int(at[m]) + len(key) - 1, label, float(share[m])


def _longest(matches: Iterator[tuple[int, int, int, str, float]]) -> Iterator[tuple[int, str, float]]:
    """Document, label and share of the matches whose phrase is no part of a longer match's."""
    outer = (-1, -1, -1)
    for doc, first, last, label, share in sorted(matches, key=lambda m: (m[0], m[1], -m[2])):
        if doc == outer[0] and last <= outer[2] and (first, last) != outer[1:]:
            continue
        outer = (doc, first, last)
        yield doc, label, share


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Reads ``doc_id`` and ``text`` only. Words are runs of ASCII letters, digits and all
    characters beyond ASCII; A-Z count as a-z. Returns per document: ``n_words``; ``n_base``,
    ``first_word`` and ``last_word`` (number of places where a phrase of :data:`PHRASES` stands,
    and the first and last word where one begins, else null); ``base_labels`` (of those
    phrases) and ``labels`` (those and the matched templates'), sorted and joined by commas;
    ``score`` (the best template's share of matched words, weighted by rarity; 0 without one).

    A null text counts as empty and has no label. Every row gets its result, also repeated
    ones and those without doc_id. An empty table gives an empty result.
    """
    phrases = [(label, _hashes(text)) for text, label in PHRASES.items()]
    index = Index(_rarity(docs, np.unique(np.concatenate([_hashes(text) for _, text, _ in templates()]))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = _words(batch.column("text"))
            n = batch.num_rows
            base: list[set[str]] = [set() for _ in range(n)]
            starts = []
            for label, phrase in phrases:
                starts.append(at := _starts(w.hash, w.doc, phrase))
                for d in set(w.doc[at].tolist()):
                    base[d].add(label)
            at = np.sort(np.concatenate(starts))
            doc, first = w.doc[at], np.full(n, -1)
            last = first.copy()
            first[doc[::-1]] = (at - w.first[doc])[::-1]
            last[doc] = at - w.first[doc]

            labels, score = [set(b) for b in base], np.zeros(n)
            for d, label, share in _longest(index.matches(w)):
                labels[d].add(label)
                score[d] = max(score[d], share)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(w.first)), pa.array(np.bincount(doc, minlength=n)),
                 pa.array(first, mask=first < 0), pa.array(last, mask=last < 0),
                 pa.array([",".join(sorted(b)) for b in base], pa.string()),
                 pa.array([",".join(sorted(x)) for x in labels], pa.string()), pa.array(np.minimum(score, 1.0))],
                names=[c.split()[0] for c in RESULT.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, RESULT)
