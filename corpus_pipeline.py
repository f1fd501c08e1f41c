"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. All but the last return the columns of the
documents table. Duplicates and leaks are named by doc_id, so rows without one pass these stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithweave.llm.decontamination import find_benchmark_items
from kithweave.llm.lookup import without_ids
from kithweave.llm.near_duplicates import near_duplicates
from kithweave.llm.packing import pack_documents
from kithweave.llm.paragraphs import remove_passages, repeated_passages
from kithweave.llm.quality_rules import keep_good_documents
from kithweave.llm.queries import read, tokenizer_path
from kithweave.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs, read(spark, sf_dir, "labels").where("quality = 1"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_ids(docs, near_duplicates(docs).where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    cut = remove_passages(docs, repeated_passages(docs))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_ids(docs, find_benchmark_items(docs, read(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all remaining documents in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs, folder = read(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
