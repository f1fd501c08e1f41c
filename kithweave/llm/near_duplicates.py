"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles. Its 128 minima form 32 bands of
four; documents that share a band are candidates. Only the low four bits of each minimum
are kept for comparing them (64 bytes a document), and the similarity estimated from
equal groups of bits is corrected for those that agree by chance. Candidates whose
estimate is far below the threshold go; all others are confirmed on their full shingle
sets, so every reported link is exact. At a similarity of 0.75 a pair shares no band with
probability 5e-6, and is lost to the estimate with probability below 1e-6.

Groups of copies never become all pairs. Equal sets are one node. In each band, documents
are first compared with one leader only, which joins up most of a group; what still lies
in different components is found by signature and joined on rare shingles only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithweave.llm.tokens import LOWER, SPACES, document_shingles, mix, slices, text_bytes, words
from kithweave.operators.components import component_labels
from kithweave.session import StateTables

SHINGLE_WORDS = 5
HASHES = 128
BAND_ROWS = 4
BITS = 4
#: Five standard deviations of the estimate from 128 minima at a similarity of 0.75.
ESTIMATE_MARGIN = 0.2

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
_PER_LONG = 64 // BITS


def _signatures(minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits, and band keys, of a (documents, HASHES) array of minima."""
    low = mix(minima) & np.uint64((1 << BITS) - 1)
    shifts = np.arange(_PER_LONG, dtype=np.uint64) * np.uint64(BITS)
    packed = np.bitwise_or.reduce(low.reshape(len(minima), -1, _PER_LONG) << shifts, axis=2)
    rows = minima.reshape(len(minima), -1, BAND_ROWS)
    keys = np.broadcast_to(np.arange(rows.shape[1], dtype=np.uint64), rows.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + rows[:, :, i])
    return packed.view(np.int64), keys.view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values.reshape(-1))


def _document_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document of a slice, and where each document's begin."""
    data, offsets = text_bytes(batch.column("text"))
    found, first = document_shingles(words(LOWER[data], offsets, SPACES), SHINGLE_WORDS)
    sets = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]
    return np.concatenate([found[:0], *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, first = _document_sets(batch)
        n = np.diff(first)
        full = np.flatnonzero(n)
        minima = np.zeros((batch.num_rows, HASHES), np.uint64)
        keys = np.zeros((batch.num_rows, 2), np.uint64)
        if len(full):
            for i, factor in enumerate(_MULTIPLIERS):
                minima[full, i] = np.minimum.reduceat(values * factor, first[full])
            for i in range(2):
                keys[full, i] = np.add.reduceat(mix(values + np.uint64(i)), first[full])
        packed, bands = _signatures(minima)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), *(pa.array(keys[:, i].view(np.int64)) for i in range(2)),
             _lists(packed), _lists(bands)],
            names=["doc_id", "n_shingles", "set_a", "set_b", "packed", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values, first = _document_sets(batch)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(first.astype(np.int32), pa.array(values.view(np.int64)))],
            names=["doc_id", "shingles"])


def estimated_similarity(a: str, b: str):
    """Jaccard estimate from two packed signatures, corrected for chance agreement."""
    differing = "0L"
    ones = sum(1 << shift for shift in range(0, 64, BITS))
    for i in range(HASHES // _PER_LONG):
        x = f"({a}[{i}] ^ {b}[{i}])"
        spread = " | ".join(f"shiftrightunsigned({x}, {s})" for s in range(BITS))
        differing += f" + bit_count(({spread}) & {ones}L)"
    chance = 2.0 ** -BITS
    return (1 - F.expr(differing) / HASHES - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, docs: DataFrame, state: StateTables, percent: int) -> DataFrame:
    """Those rows of ``pairs(a, b, ...)`` whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = state.put(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles array<long>"),
                     keep=None)
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    total = F.size("shingles_a") + F.size("shingles_b")
    return both.where(shared * (100 + percent) >= total * percent).select(*pairs.columns)


def _links_across(apart: DataFrame, docs: DataFrame, state: StateTables, close, percent: int) -> DataFrame | None:
    """Links between the labels ``a`` and ``b`` of components that meet in a band; None if there are none.

    ``apart`` holds the bands in which several components meet. At least one end of a
    missing link lies outside the band's main component, so only those rows look for
    partners by their signatures. Documents with a partner are then joined on their rarest
    shingles, which finds every link but few of the pairs that only resemble each other:
    where the first shingle two sets share stands late in one of them, too few follow it.
    """
    def side(rows: DataFrame, x: str) -> DataFrame:
        return rows.select(*(F.col(c).alias(f"{c}_{x}") for c in rows.columns))

    meets = (F.col("band_a") == F.col("band_b")) & (F.col("label_a") != F.col("label_b"))
    close = meets & close
    outer = side(apart.where("label <> main"), "a")
    seekers = outer.join(side(apart, "b"), close, "left_semi").select("band_a", "doc_id_a")
    found = side(apart, "b").join(outer, close, "left_semi").select("band_b", "doc_id_b")
    near = state.put(apart.join(seekers.union(found).distinct().toDF("band", "doc_id"), ["band", "doc_id"], "left_semi"),
                     keep=None)
    if near.isEmpty():
        return None
    near = near.select("doc_id", "label").distinct()
    sets = (docs.join(near, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles array<long>")
            .select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    sets = state.put(sets, keep=None)
    # Of two sets this similar, the rarest shingles of one and of the other have one in common.
    rare = Window.partitionBy("doc_id").orderBy("uses", "shingle")
    first = (sets.join(sets.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1"), "shingle", "left")
             .withColumn("uses", F.coalesce("uses", F.lit(1))).withColumn("place", F.row_number().over(rare))
             .where(F.col("uses") > 1).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
             .select("doc_id", "shingle", "n", "place").join(near, "doc_id"))
    first = state.put(first, keep=None)
    most_shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    enough = most_shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    pairs = (side(first, "a").join(side(first, "b"), (F.col("shingle_a") == F.col("shingle_b"))
                                   & (F.col("label_a") < F.col("label_b")) & enough)
             .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "label_a", "label_b").distinct())
    found = state.put(_confirmed(state.put(pairs, keep=None), docs, state, percent)
                      .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct(), keep=None)
    return None if found.isEmpty() else found


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` (integer) and ``text`` only; other columns may have any name. Words
    are separated by white space and A-Z count as a-z. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id reachable over links)
    and ``kept`` (whether that is the document itself).

    A text of fewer than five words is one shingle. A null text or one without words has
    no shingle, is linked with nothing and kept. Rows with one doc_id are one node, and
    each gets its row. A row without doc_id is linked with nothing and kept; its
    component_id is null. An empty table gives an empty result.
    """
    state = StateTables(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = state.put(docs.mapInArrow(
        _features, "doc_id long, n_shingles long, set_a long, set_b long, packed array<long>, bands array<long>"), keep=None)
    filled = features.where("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    copies = filled.select("doc_id", "set_a", "set_b").join(sets, ["set_a", "set_b"]).select("doc_id", "first_id")
    nodes = state.put(filled.join(sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                      .select("doc_id", "packed", "bands"), keep=None)
    bands = nodes.select("doc_id", F.explode("bands").alias("band"))
    shared = state.put(bands.join(bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
                                  .where("leader < last").select("band", "leader"), "band"), keep=None)
    packed = nodes.select("doc_id", "packed")

    close = estimated_similarity("packed_a", "packed_b") >= percent / 100 - ESTIMATE_MARGIN
    led = (shared.where("leader < doc_id").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
           .join(packed.select(F.col("doc_id").alias("a"), F.col("packed").alias("packed_a")), "a")
           .join(packed.select(F.col("doc_id").alias("b"), F.col("packed").alias("packed_b")), "b")
           .where(close).select("a", "b").distinct())
    tried = state.put(led, keep=None)
    # Rows that repeat a doc_id may hold different texts; links of their copies join them.
    same = copies.where("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    links = state.put(_confirmed(tried, docs, state, percent).union(same), keep=None)
    groups = component_labels(links, "near-duplicate-groups")

    labelled = shared.select("band", "doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    main = (labelled.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("band")
            .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1").select("band", "main"))
    apart = state.put(labelled.join(main, "band").join(packed, "doc_id"), keep=None)
    across = _links_across(apart, docs, state, close, percent)
    if across is not None:
        merged = component_labels(across, "near-duplicate-groups").toDF("merged", "top")
        # A document without a link so far is its own label and has no row in ``groups`` yet.
        alone = merged.join(groups, merged["merged"] == groups["id"], "left_anti").select(F.col("merged").alias("id"), F.col("top").alias("label"))
        groups = (groups.join(merged, groups["label"] == merged["merged"], "left")
                  .select("id", F.coalesce("top", "label").alias("label")).union(alone))
    component = F.coalesce("label", "doc_id")
    return state.result(
        features.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"),
                F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))
