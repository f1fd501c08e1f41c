"""Pick documents by id without a shuffle of all texts.

A bit table of fixed size, with a bit for each hashed id that is looked for, sorts out most other
documents where they lie. Only those that may be meant take part in an exact join, which is the
same whatever the number of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table, and of each part of it.
TABLE_BITS, PART_BITS = 1 << 26, 1 << 15


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose doc_id may be in ``ids(doc_id)``, and those whose is not."""
    def place(column) -> tuple:
        bit = F.pmod(F.xxhash64(column.cast("long")), F.lit(TABLE_BITS))
        return F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("at")

    part, at = place(ids["doc_id"])
    parts = ids.where(ids["doc_id"].isNotNull()).select(part, at).groupBy("part").agg(
        F.bitmap_construct_agg("at").alias("bits")).collect()
    # Parts are numbered from 1, but bit 0 has part 0 to itself.
    table = np.zeros((TABLE_BITS // PART_BITS + 2, PART_BITS // 8), np.uint8)
    for row in parts:
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    flags = docs.sparkSession.sparkContext.broadcast(table)
    marked = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *place(docs["doc_id"]))

    def picked(wanted: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part, at = (batch.column(c).to_numpy() for c in ("part", "at"))
                found = (flags.value[part, at // 8] >> (at % 8).astype(np.uint8) & 1).astype(bool)
                yield batch.filter(pa.array(found == wanted)).select(["row"])

        return marked.mapInArrow(pick, marked.select("row").schema).select("row.*")

    return picked(True), picked(False)


def _ids(ids: DataFrame) -> DataFrame:
    return ids.select(F.col("doc_id").cast("long").alias("_wanted_id")).distinct().hint("merge")


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``."""
    likely, ids = split_by_ids(docs, ids)[0], _ids(ids)
    return likely.join(ids, likely["doc_id"] == ids["_wanted_id"], "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``ids``, those without doc_id included."""
    (likely, others), ids = split_by_ids(docs, ids), _ids(ids)
    return others.unionByName(likely.join(ids, likely["doc_id"] == ids["_wanted_id"], "left_anti"))
