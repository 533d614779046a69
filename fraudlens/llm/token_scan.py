"""Document lengths from flat token files that have no index.

A flat token file is a sequence of fixed-width ids in which one id ends each document. Files are cut
into blocks of equal size, each read on its own; numpy finds the separators of a block at once. A
document that runs over block edges is put together by running sums over the blocks of its file, of
which there is one small row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.session import materialize

BLOCK_TOKENS = 1 << 20


def token_blocks(spark: SparkSession, folder: str, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, first, tokens): the blocks of all files in ``folder``, listed without reading them.

    A file's last bytes that do not fill an id are left out.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")
    total = F.floor(F.col("length") / width)
    return (files.where(total > 0).withColumn("total", total)
            .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens).cast("long"))))
            .select(F.col("path").alias("file"), "first", F.least(F.lit(block_tokens), F.col("total") - F.col("first")).alias("tokens")))


def scan_separators(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """(file, first, tokens, ends array<int>): where in each block a document ends."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                system, path = fs.FileSystem.from_uri(row.file)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(row.tokens * width, row.first * width), f"<u{width}")
                yield pd.DataFrame({"file": [row.file], "first": [row.first], "tokens": [row.tokens],
                                    "ends": [np.flatnonzero(ids == separator).astype(np.int32)]})

    return (blocks.repartition(F.col("file"), F.col("first"))
            .mapInPandas(scan, "file string, first long, tokens long, ends array<int>"))


def document_token_counts(spark: SparkSession, folder: str, separator: int, width: int = 2,
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, first_token, n_tokens, ended): every document of every flat token file in ``folder``.

    ``document`` numbers the documents of a file from 0. ``n_tokens`` leaves the separator out;
    two separators in a row enclose an empty document. Tokens after a file's last separator are a
    document that has not ``ended``. Empty files have no documents.
    """
    scanned = materialize(scan_separators(token_blocks(spark, folder, width, block_tokens), separator, width), "separators")
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.when(F.size("ends") > 0, F.col("first") + F.element_at("ends", -1) + 1)
    carried = (scanned.select("file", "first", "tokens", F.size("ends").alias("found"), last_end.alias("last_end"))
               .withColumn("documents_before", F.coalesce(F.sum("found").over(before), F.lit(0)))
               .withColumn("open_from", F.coalesce(F.max("last_end").over(before), F.lit(0)))
               .withColumn("next", F.lead("first").over(Window.partitionBy("file").orderBy("first"))))
    inner = (scanned.join(carried.select("file", "first", "documents_before", "open_from"), ["file", "first"])
             .select("file", "first", "documents_before", "open_from", "ends", F.posexplode("ends").alias("at", "end")))
    start = F.when(F.col("at") == 0, F.col("open_from")).otherwise(F.col("first") + F.get("ends", F.col("at") - 1) + 1)
    ended = inner.select("file", (F.col("documents_before") + F.col("at")).alias("document"), start.alias("first_token"),
                         (F.col("first") + F.col("end") - start).alias("n_tokens"), F.lit(True).alias("ended"))
    stop, begun = F.col("first") + F.col("tokens"), F.coalesce("last_end", "open_from")
    rest = (carried.where(F.col("next").isNull() & (begun < stop))
            .select("file", (F.col("documents_before") + F.col("found")).alias("document"), begun.alias("first_token"),
                    (stop - begun).alias("n_tokens"), F.lit(False).alias("ended")))
    return ended.union(rest)
