"""The operators of this package applied to whole tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (alignment, licenses, mixing, multi_index, neighbours, packing, quality, sharding, simhash, substrings,
                           toxicity, whitening)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and its near-duplicate component."""
    return simhash.simhash_components(table(spark, tables_dir, "documents"), shingle_words=3, distance=2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, those removed as passages of earlier documents, and the digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs, window=50).drop("text")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards whose row counts are at most one apart."""
    shards = sharding.assign_shards(table(spark, tables_dir, "documents"), shards=40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes of each document."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The sequence of 2048 tokens and the offset in it of every piece of every document."""
    return packing.packed_pieces(table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learnt from toxic examples and unlabelled text."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score from a factorisation machine."""
    return quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.9 or more, and the component it belongs to."""
    return multi_index.near_vectors(table(spark, tables_dir, "embeddings"), cosine=0.9)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(rows, rows.where("vec_id % 50 = 0"), nearest=5)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's 16 leading whitened coordinates."""
    whitened = whitening.whiten(table(spark, tables_dir, "embeddings"), components=16)
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names, by exact phrases and by altered notices."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match up in each document, and how common those matches are."""
    return alignment.align_tokens(table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
