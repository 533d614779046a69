"""Prepares documents for training: filter, deduplicate, mix and pack.

``run`` takes the documents through all stages. Each stage works on all rows that the one before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.mixing import mixed_documents
from fraudlens.llm.packing import packed_tokens
from fraudlens.llm.quality import keep_good_documents
from fraudlens.llm.queries import table
from fraudlens.llm.simhash import keep_one_of_each
from fraudlens.llm.substrings import remove_repeats
from fraudlens.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return keep_good_documents(docs, table(spark, tables_dir, "labels"), threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle_words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; documents left without a word go."""
    cut = remove_repeats(docs, window=50).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the token ids of every document in sequences of 2048 tokens."""
    return packed_tokens(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each returns is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
