"""The corpus operators applied to whole tables, each ``(spark, base folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithweave.llm.decontamination import find_benchmark_items
from kithweave.llm.license_scan import scan_licenses
from kithweave.llm.near_duplicates import near_duplicates
from kithweave.llm.packing import pack_documents
from kithweave.llm.paragraphs import repeated_passages
from kithweave.llm.quality_classifier import score_quality, train_classifier
from kithweave.llm.quality_rules import quality_rules
from kithweave.llm.repeated_bytes import remove_repeated_bytes
from kithweave.llm.sharding import place_in_shards
from kithweave.llm.token_counts import count_tokens
from kithweave.llm.tokenizer_alignment import align_tokenizers
from kithweave.llm.url_filters import filter_urls
from kithweave.session import table_path

TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
SHARDS = [f"shard-{i:03d}" for i in range(128)]
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Learned quality of every document; a third of the labels is held out from training."""
    docs, held_out = read(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = train_classifier(docs, read(spark, base, "labels").where(~held_out))
    return score_quality(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages that an earlier document already has, and the documents that keep them."""
    return repeated_passages(read(spark, base, "documents"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read(spark, base, "documents"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used, by the rules for its address and its aliases."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(v).alias(k) for k, v in zip(("verdict", "host", "path"), rule))) for rule in URL_RULES))))
    return filter_urls(read(spark, base, "pages"), rules)


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based verdict on every document; documents labelled good are the trusted target."""
    return quality_rules(read(spark, base, "documents"), read(spark, base, "labels").where("quality = 1"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_benchmark_items(read(spark, base, "documents"), read(spark, base, "benchmark"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, with its size in bytes."""
    docs = read(spark, base, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return place_in_shards(docs, SHARDS)


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read(spark, base, "documents"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(read(spark, base, "documents"), tokenizer_path())


def document_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without byte strings that stand elsewhere too."""
    return remove_repeated_bytes(read(spark, base, "documents")).drop("kept")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read(spark, base, "documents"), tokenizer_path())


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    return align_tokenizers(read(spark, base, "documents"), tokenizer_path(BYTE_LEVEL), tokenizer_path(PIECES))
