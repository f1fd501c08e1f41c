"""Repeated paragraphs across documents, found by MinHash banding and exact checks.

Two kinds of paragraph are compared. A line of at least 16 words is a set of five-word shingles:
12 minima form six bands of two, which finds a pair at a similarity of 0.75 with
probability 0.993; lines that share a band are confirmed by exact Jaccard similarity and
joined into components. Passages that begin or end inside a line
are found as blocks: texts are cut where the local word hash is least, at ends of
sentences first, so a copied passage is cut at the same places wherever it stands, and
equal blocks are grouped by hash. Each match is then extended word by word against the copy
that stays.

The first copy of each group stays, and every other one is marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithweave.llm.lookup import split_by_ids, with_ids
from kithweave.llm.tokens import LOWER, SPACES, Words, mix, shingles, slices, text_bytes, words
from kithweave.operators.components import component_labels
from kithweave.session import StateTables

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 6, 2
BLOCK_WINDOW = 20
#: Equal text that goes on for longer than this is cut alike again and has blocks of its own.
REACH = 2 * BLOCK_WINDOW + 3
#: Shorter repeats are common phrases and stay.
MIN_WORDS = 16

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?")] = True


def _lines(data: np.ndarray, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each line with at least ``MIN_WORDS`` words."""
    newlines = np.concatenate(([0], np.cumsum(data == 0x0A)))[w.start]
    new = np.ones(len(w.start), bool)
    new[1:] = (np.diff(newlines) > 0) | (np.diff(w.doc) > 0)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(w.start))
    return begin[end - begin >= MIN_WORDS], end[end - begin >= MIN_WORDS]


def _blocks(data: np.ndarray, w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each block between two content-defined cuts."""
    n = len(w.start)
    cut = np.zeros(n, bool)
    cut[w.first[:-1][np.diff(w.first) > 0]] = True
    if n >= BLOCK_WINDOW + 2:
        index = np.arange(n - 2, dtype=np.uint64)
        inner = np.ones(n - 2, np.uint64)
        inner[1:] = ~_SENTENCE_END[data[w.end[:n - 3] - 1]]
        key = inner << np.uint64(63) | shingles(w.hash, 3) >> np.uint64(30) << np.uint64(29) | index
        least, width = key, 1
        while width < BLOCK_WINDOW:
            step = min(width, BLOCK_WINDOW - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        inside = w.doc[:len(least)] == w.doc[BLOCK_WINDOW + 1:BLOCK_WINDOW + 1 + len(least)]
        cut[(least[inside] & np.uint64((1 << 29) - 1)).astype(np.int64)] = True
    begin = np.flatnonzero(cut)
    return begin, np.append(begin[1:], n)


def _line_shingles(w: Words, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = end - begin - SHINGLE_WORDS + 1
    first = np.cumsum(n) - n
    at = np.arange(n.sum()) + np.repeat(begin - first, n)
    return shingles(w.hash, SHINGLE_WORDS)[at] if len(at) else np.zeros(0, np.uint64), first


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each block, and one for each band of each line."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        w = words(LOWER[data], offsets, SPACES)
        begin, end = _blocks(data, w)
        # Sums of word hashes, each scrambled with its place in the block.
        place = (np.arange(len(w.hash)) - np.repeat(begin, end - begin)).astype(np.uint64)
        keys = [np.add.reduceat(mix(w.hash + mix(place)), begin) if len(begin) else w.hash]
        froms, tos, lines = [begin], [end], [np.zeros(len(begin), bool)]
        begin, end = _lines(data, w)
        if len(begin):
            values, first = _line_shingles(w, begin, end)
            minima = [np.minimum.reduceat(values * f, first) for f in _FACTORS]
            for band in range(BANDS):
                keys.append(mix(mix(minima[2 * band] + np.uint64(band)) + minima[2 * band + 1]))
                froms.append(begin), tos.append(end), lines.append(np.ones(len(begin), bool))
        begin, end = np.concatenate(froms), np.concatenate(tos)
        doc = w.doc[begin]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys).view(np.int64)), batch.column("doc_id").take(pa.array(doc)),
             pa.array((begin - w.first[doc]).astype(np.int32)), pa.array((end - w.first[doc]).astype(np.int32)),
             pa.array(np.concatenate(lines))],
            names=["key", "doc_id", "start", "end", "line"])


def _line_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        w = words(LOWER[data], offsets, SPACES)
        begin, end = _lines(data, w)
        values, first = _line_shingles(w, begin, end)
        sets = [np.unique(part).view(np.int64) for part in np.split(values, first[1:])] if len(begin) else []
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(w.doc[begin])), pa.array((begin - w.first[w.doc[begin]]).astype(np.int32)),
             pa.array(sets, pa.list_(pa.int64()))],
            names=["doc_id", "start", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those rows of ``pairs(a, b, ...)`` whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared * (100 + percent) >= (F.size("of_a") + F.size("of_b")) * percent).select(*pairs.columns)


def _links_across(lines: DataFrame, sets: DataFrame, state: StateTables, percent: int) -> DataFrame:
    """Links between the labels ``a`` and ``b`` of components that meet in a band.

    ``lines(key, id, label)`` are the lines of all bands. Equal lines of a component are
    compared once. Two sets this similar have one of their rarest shingles in common, and
    it stands early enough in both for the rest to follow.
    """
    split = lines.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("key")
    apart = lines.join(split, "key").select("id", "label").distinct()
    nodes = state.put(apart.join(sets, "id").groupBy("label", "shingles").agg(F.min("id").alias("id")), keep=None)
    each = nodes.select("id", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # A shingle that only one component has links it with no other.
    uses = (each.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("label").alias("x"), F.max("label").alias("y"))
            .select("shingle", "uses", (F.col("x") < F.col("y")).alias("meets")))
    rare = Window.partitionBy("id").orderBy("uses", "shingle")
    first = state.put(each.join(uses, "shingle").withColumn("place", F.row_number().over(rare))
                      .where("meets").where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
                      .select("shingle", "id", "label", "n", "place"), keep=None)
    x, y = (first.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "label", "n", "place"))) for side in "ab")
    most_shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    pairs = (x.join(y, "shingle").where("label_a < label_b")
             .where(most_shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
             .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "label_a", "label_b").distinct())
    return state.put(_similar(pairs, nodes, percent).select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
                     .distinct(), keep=None)


def _line_groups(led: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The least line of its component for each line that has a similar one: ``(id, label)``.

    Lines are compared with the first line of each of their bands, which joins up most of a
    group, and then with those that share a band but lie in another component.
    """
    state = StateTables(docs.sparkSession, "passage-lines")
    lines = led.where("line").select("key", F.struct("doc_id", "start").alias("id"), F.struct("first.doc_id", "first.start").alias("a"))
    pairs = state.put(lines.select("a", F.col("id").alias("b")).where("a <> b").distinct(), keep=None)
    wanted = pairs.select("a").union(pairs.select("b")).toDF("id").distinct()
    sets = (with_ids(docs, wanted.select("id.doc_id"))
            .mapInArrow(_line_sets, "doc_id long, start int, shingles array<long>")
            .select(F.struct("doc_id", "start").alias("id"), "shingles").join(wanted, "id", "left_semi"))
    sets = state.put(sets, keep=None)
    # Lines with equal sets are linked as they are, and only the first of them is compared.
    equal = [F.xxhash64("shingles"), F.xxhash64("shingles", F.lit(1))]
    hashed = sets.select("id", F.struct(*equal).alias("set"))
    same = state.put(hashed.join(hashed.groupBy("set").agg(F.min("id").alias("same")), "set").select("id", "same"), keep=None)
    differ = (pairs.join(same.toDF("a", "same_a"), "a").join(same.toDF("b", "same_b"), "b")
              .select(F.least("same_a", "same_b").alias("a"), F.greatest("same_a", "same_b").alias("b")).where("a < b").distinct())
    links = _similar(differ, sets, percent).union(same.where("same < id").select("same", "id"))
    groups = component_labels(links, "paragraph-groups")
    labelled = lines.join(groups, "id", "left").select("key", "id", F.coalesce("label", "id").alias("label"))
    across = _links_across(state.put(labelled, keep=None), sets, state, percent)
    merged = None if across.isEmpty() else component_labels(across, "paragraph-groups").toDF("merged", "top")
    state.drop_older(0)  # the labels are tables of their own
    if merged is None:
        return groups
    # A line without a link so far is its own label and has no row in ``groups`` yet.
    alone = merged.join(groups, merged["merged"] == groups["id"], "left_anti").toDF("id", "label")
    return groups.join(merged, groups["label"] == merged["merged"], "left").select(
        "id", F.coalesce("top", "label").alias("label")).union(alone)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The next ``REACH`` words at each asked place of a text, or those before it, nearest first.

    Half of each word's hash is enough here: one in four billion comparisons takes a word too many.
    """
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        w = words(LOWER[data], offsets, SPACES)
        hashes, asked = (w.hash >> np.uint64(32)).astype(np.uint32).view(np.int32), batch.column("asked")
        row = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy(zero_copy_only=False))
        at, ahead = asked.flatten().flatten()
        near = []
        for i, place, onward in zip(row, at.to_numpy() + w.first[row], ahead.to_pylist()):
            near.append(hashes[place:min(place + REACH, w.first[i + 1])] if onward else
                        hashes[max(place - REACH, w.first[i]):place][::-1])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), at, ahead, pa.array(near, pa.list_(pa.int32()))],
                                         names=["doc_id", "at", "ahead", "near"])


def _extensions(blocks: DataFrame, docs: DataFrame, state: StateTables) -> DataFrame:
    """What surrounds matched blocks and equals the text around the first copy, as further blocks.

    ``blocks(doc_id, start, end, first)``; where two in a row match two in a row, nothing is
    left to extend between them. Nor is it where all words within ``REACH`` are in matched
    blocks already, of whatever text.
    """
    order = Window.partitionBy("doc_id").orderBy("start")
    stretch = Window.partitionBy("doc_id", "stretch")
    shift = F.col("first.start") - F.col("start")

    def joined(other, own: str, its: str):
        beside = other(F.struct(F.col(its).alias("at"), F.col("first.doc_id").alias("of"), shift.alias("shift"))).over(order)
        return F.coalesce(beside == F.struct(F.col(own).alias("at"), F.col("first.doc_id").alias("of"), shift.alias("shift")), F.lit(False))

    ends = (blocks.distinct().withColumn("shift", shift)
            .withColumn("apart", F.coalesce(F.lag("end").over(order) != F.col("start"), F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("apart").over(order))
            .withColumn("before", joined(F.lag, "start", "end") | (F.col("start") - F.min("start").over(stretch) >= REACH))
            .withColumn("after", joined(F.lead, "end", "start") | (F.max("end").over(stretch) - F.col("end") >= REACH))
            .select("doc_id", F.col("first.doc_id").alias("first_doc_id"), "shift", F.explode(F.array(
                F.struct(F.col("start").alias("at"), F.lit(False).alias("ahead"), F.col("before").alias("done")),
                F.struct(F.col("end").alias("at"), F.lit(True).alias("ahead"), F.col("after").alias("done")))).alias("e"))
            .where("not e.done").select("doc_id", "first_doc_id", "e.at", "e.ahead", (F.col("e.at") + F.col("shift")).alias("first_at")))
    ends = state.put(ends, keep=None)
    asked = (ends.select("doc_id", "at", "ahead").union(ends.select("first_doc_id", "first_at", "ahead")).distinct()
             .groupBy("doc_id").agg(F.collect_list(F.struct("at", "ahead")).alias("asked")))
    near = state.put(split_by_ids(docs, asked)[0].join(asked.hint("merge"), "doc_id").select("doc_id", "text", "asked")
                     .mapInArrow(_surroundings, "doc_id long, at int, ahead boolean, near array<int>"), keep=None)
    both = ends.join(near, ["doc_id", "at", "ahead"]).join(
        near.select(F.col("doc_id").alias("first_doc_id"), F.col("at").alias("first_at"), "ahead", F.col("near").alias("first_near")),
        ["first_doc_id", "first_at", "ahead"])
    # A place after the last word that both have: the first that differs, or is missing in one.
    same = F.zip_with("near", "first_near", lambda x, y: F.coalesce(x == y, F.lit(False)))
    differs = F.array_position(same, False).cast("int")
    n = F.when(differs > 0, differs - 1).otherwise(F.size(same))
    return both.withColumn("n", n).where("n > 0").select(
        "doc_id", F.expr("IF(ahead, at, at - n)").alias("start"), F.expr("IF(ahead, at + n, at)").alias("end"), "first_doc_id")


def repeated_passages(docs: DataFrame, percent: int = 75, min_words: int = MIN_WORDS) -> DataFrame:
    """Every repeated passage of at least ``min_words`` words but the first copy of each.

    Reads ``doc_id`` and ``text`` only. Words are separated by white space and A-Z count as
    a-z. Returns ``doc_id``, ``start`` and ``end`` (words from 0, end exclusive) and
    ``kept_in``, the documents that keep its parts: for each part the least doc_id that has
    it. A document may repeat itself.

    Null and empty texts have no passage. Rows without doc_id take no part. Rows that share
    a doc_id and a text count as one. An empty table gives an empty result.
    """
    state = StateTables(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    all_keys = StateTables(docs.sparkSession, "passage-keys")
    keys = all_keys.put(docs.mapInArrow(_keys, "key long, doc_id long, start int, end int, line boolean"), keep=None)
    place = F.struct("doc_id", "start")
    # Written by itself, so that its shuffle is gone when the keys are joined.
    groups = all_keys.put(keys.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                          .where("first < last").select("key", "first"), keep=None)
    led = state.put(keys.join(groups, "key"), keep=None)
    all_keys.drop_older(0)  # from here on only keys that repeat are read
    matched = led.where("not line").where(F.col("first") < place).select("doc_id", "start", "end", "first")
    surroundings = StateTables(docs.sparkSession, "passage-surroundings")
    blocks = state.put(matched.select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id")).union(
        _extensions(matched, docs, surroundings)), keep=None)
    surroundings.drop_older(0)
    labels = _line_groups(led, docs, percent)
    lines = (labels.where("label < id").select("id.doc_id", "id.start", F.col("label.doc_id").alias("first_doc_id"))
             .join(led.where("line").select("doc_id", "start", "end").distinct(), ["doc_id", "start"])
             .select("doc_id", "start", "end", "first_doc_id"))
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    runs = (blocks.union(lines)
            .withColumn("reach", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("run", F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(before))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.array_sort(F.collect_set("first_doc_id")).alias("kept_in")))
    return state.result(runs.where(F.col("end") - F.col("start") >= min_words)
                        .select("doc_id", "start", "end", "kept_in"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the word ranges of ``passages(doc_id, start, end)`` cut from their texts.

    All columns and rows stay; texts without a passage are unchanged.
    """
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("of_doc"), "spans")
    docs, others = split_by_ids(docs, passages)
    marked = docs.join(spans.hint("merge"), docs["doc_id"] == spans["of_doc"], "left")
    cut = marked.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].alias("text"), spans["spans"].alias("spans"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            w = words(data, offsets, SPACES)
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    at = np.append(w.start[w.first[i]:w.first[i + 1]], offsets[i + 1])
                    kept, last = [], int(offsets[i])
                    for span in spans:
                        kept.append(data[last:at[min(span["start"], len(at) - 1)]].tobytes())
                        last = int(at[min(span["end"], len(at) - 1)])
                    texts[i] = b"".join([*kept, data[last:offsets[i + 1]].tobytes()]).decode()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    schema = cut.select("row", "text").schema
    done = cut.mapInArrow(clean, schema)
    return others.unionByName(
        done.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)))
