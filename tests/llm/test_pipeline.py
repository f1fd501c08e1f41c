"""The corpus pipeline and its stages on tables with odd rows, and the lookup by ids."""

from __future__ import annotations

import os

import corpus_pipeline
from kithweave.llm.lookup import with_ids, without_ids
from kithweave.llm.queries import read
from tests.conftest import data_root


def test_lookup(spark):
    docs = spark.createDataFrame([(i % 40 or None, f"t{i}", i) for i in range(120)], "doc_id long, text string, part int")
    ids = spark.createDataFrame([(i,) for i in [1, 2, 2, 39, 77, None]], "doc_id long")
    inside = {(r.doc_id, r.text, r.part) for r in with_ids(docs, ids).collect()}
    assert inside == {(i % 40, f"t{i}", i) for i in range(120) if i % 40 in (1, 2, 39)}
    outside = without_ids(docs, ids)
    assert outside.columns == docs.columns and outside.count() == 120 - len(inside)
    assert outside.join(ids, "doc_id", "left_semi").count() == 0 and outside.where("doc_id is null").count() == 3


def test_stages(spark):
    """Each stage but the last returns the columns of its documents, also of an empty table."""
    base = os.path.join(data_root(), "odd")
    docs = read(spark, base, "documents")
    n = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept, none = stage(spark, docs, base), stage(spark, docs.limit(0), base)
        assert none.count() == 0, name
        if name != "packing":
            assert kept.columns == docs.columns == none.columns and 0 < kept.count() <= n, name
    packed = corpus_pipeline.run(spark, base)
    assert packed.where("offset + length > 2048").count() == 0 < packed.count()
