"""The raw transaction topic: broker records read as a table or a stream, and messages written.

Records have Kafka's columns. On a cluster the topic is read with the Kafka source; a folder of
Parquet files with the same columns stands in for it (tests, replays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["txn_messages"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of broker records stored as Parquet."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_record_stream(spark: SparkSession, source: str, *, kafka: dict[str, str] | None = None,
                       starting: str = "latest", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of broker records with the fixed record schema.

    With ``kafka`` options the Kafka source is used with ``startingOffsets=starting``; a new
    consumer starts at the latest offset by default. Otherwise ``source`` is a folder of Parquet
    record files, read from its first file (a file folder has no "latest" position).
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").option("subscribe", source) \
            .option("startingOffsets", starting)
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load().select(*RECORD_COLUMNS)
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(source))


def stream_path(path: str) -> str:
    """A file source watches folders; a single ``.parquet`` file is named through a glob."""
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def transaction_messages(ledger: DataFrame) -> DataFrame:
    """Topic messages for stored transactions: key = card id bytes, value = six-field JSON."""
    payload = F.struct(
        F.col("transaction_id"),
        F.col("card_id"),
        F.col("amount"),
        F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        F.col("location"),
        F.col("merchant_category"),
    )
    return ledger.select(
        F.encode(F.col("card_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
    )


def alert_messages(alerts: DataFrame, profile: str = "v2") -> DataFrame:
    """Alert-topic messages. v1 keys by card and carries detected_at; v2 has no key and a null time."""
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    detected = F.date_format("detected_at", iso) if profile == "v1" else F.lit(None).cast("string")
    payload = F.struct(
        "transaction_id", "card_id",
        "amount",
        F.date_format("timestamp", iso).alias("timestamp"),
        "location", "merchant_category",
        "fraud_score",
        "fraud_reason", "risk_level", "velocity_triggered", "velocity_count",
        detected.alias("detected_at"),
        "latency_ms",
    )
    key = F.encode("card_id", "UTF-8") if profile == "v1" else F.lit(None).cast("binary")
    return alerts.select(key.alias("key"),
                         F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def as_records(messages: DataFrame, topic: str) -> DataFrame:
    """Key/value messages with the broker record columns; each Spark partition is a topic partition."""
    return messages.select(
        "key", "value", F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def write_messages(messages: DataFrame, path: str, topic: str, *, kafka: dict[str, str] | None = None) -> None:
    """Write key/value messages to a Kafka topic, or to a new Parquet folder with the record columns."""
    if kafka is not None:
        writer = messages.withColumn("topic", F.lit(topic)).write.format("kafka")
        for k, v in kafka.items():
            writer = writer.option(k, v)
        writer.save()
        return
    as_records(messages, topic).write.parquet(path)
