"""Streaming jobs over the raw transaction topic.

Each job reads broker records with the fixed record schema, decodes and validates them like the
batch ingest, and keeps per-card window state across micro-batches, in the state store of the stream
or, where the job writes each micro-batch itself, in a table (see ``open_windows``). Sinks write per micro-batch under the checkpointed query, so a restart neither
loses nor repeats a record's effects: file sinks are exactly-once, and ``foreachBatch`` writes
overwrite a partition named by the batch id.

The functions named like the queries take (spark, tables_dir), replay the stored topic through
the stream with an ``availableNow`` trigger and return the sink's final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fraudlens.operators import detector as dt
from fraudlens.operators import ingest as ig
from fraudlens.profiles import V1, V2
from fraudlens.session import new_checkpoint_location, prepare_session
from fraudlens.sources import topic
from fraudlens.sources.tables import table_path
from fraudlens.streaming.open_windows import carried_windows
from fraudlens.streaming.state import STATE_SCHEMA, window_state_update

SECOND_US = 1_000_000
PASSTHROUGH = ["topic", "partition", "offset", "broker_time", "transaction_id", "card_id", "amount",
               "event_time", "offset_minutes", "location", "merchant_category"]
WINDOW_OUT = ("topic string, partition int, offset bigint, broker_time timestamp, transaction_id string, "
              "card_id string, amount double, event_time timestamp, offset_minutes int, location string, "
              "merchant_category string, velocity_count int, window_total double, window_mean double, "
              "is_late boolean")


def accepted_stream(records: DataFrame, profile: str = "v2") -> DataFrame:
    """Accepted transactions of a record stream under the deployed (v2) or strict (v1) rules."""
    return ig.ingest_strict(records) if profile == "v1" else ig.ingest_standard(records)


def start_rejected_counts(records: DataFrame, store_dir: str, checkpoint: str, available_now: bool = False):
    """Counts the records that the deployed rules turn away, per hour of broker time and error.

    Each micro-batch writes its own counts to ``rejected`` under ``store_dir``, where they stay. A
    batch that is repeated after a restart replaces its counts.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        _write(batch.groupBy("hour", "error").agg(F.count(F.lit(1)).alias("rejected")), f"{store_dir}/rejected", f"{epoch_id:012d}")

    writer = ig.rejected_standard(records).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def rejected_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """(hour, error, rejected) over all micro-batches that ``start_rejected_counts`` has finished so far."""
    counts = spark.read.schema("hour timestamp, error string, rejected bigint, batch_id string").parquet(f"{store_dir}/rejected")
    return counts.groupBy("hour", "error").agg(F.sum("rejected").alias("rejected"))


def start_dead_letters(records: DataFrame, sink: str, checkpoint: str, available_now: bool = False):
    """Strict-profile dead letters of a record stream, written as JSON text files (exactly once)."""
    letters = ig.dead_letters(ig.route_errors(records))
    text = letters.select(F.to_json(F.struct(*letters.columns)).alias("value"))
    writer = text.writeStream.format("text").option("path", sink).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def windowed_stream(accepted: DataFrame, window_seconds: int = 60, idle_seconds: int | None = None,
                    lateness_seconds: int | None = None) -> DataFrame:
    """Accepted rows with the card's arrival-order window, state kept per card across batches.

    No record is dropped unless ``lateness_seconds`` bounds how far behind the card's latest
    event time a record may be."""
    if idle_seconds is not None and idle_seconds < window_seconds:
        raise ValueError("idle eviction must wait at least the window length, or counts are lost")
    keyed = accepted.withColumn("_t", F.unix_micros("event_time")).withColumn("_b", F.unix_micros("broker_time"))
    timeout = GroupStateTimeout.NoTimeout
    if idle_seconds is not None:
        # the wall clock, not a watermark: a watermark would drop records that arrive out of order
        timeout = GroupStateTimeout.ProcessingTimeTimeout
        # state is dropped along with the next records; batches without records would never let a replay end
        accepted.sparkSession.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    update = window_state_update(window_seconds * SECOND_US, PASSTHROUGH,
                                 idle_seconds * SECOND_US if idle_seconds is not None else None,
                                 lateness_seconds * SECOND_US if lateness_seconds is not None else None)
    return keyed.groupBy("card_id").applyInPandasWithState(update, WINDOW_OUT, STATE_SCHEMA, "append", timeout)


def run_to_folder(stream: DataFrame, sink: str, checkpoint: str, *, trigger_once: bool = True,
                  output_mode: str = "append") -> None:
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()


def _replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic as a stream; its single file is spread over the cores before decoding."""
    prepare_session(spark)
    records = topic.read_record_stream(spark, table_path(tables_dir, "txn_messages"), starting="earliest")
    return records.repartition(spark.sparkContext.defaultParallelism)


# ---- jobs that a deployment starts ----------------------------------------------------------

def start_velocity_state(records: DataFrame, sink: str, checkpoint: str, window_seconds: int = 60,
                         available_now: bool = False):
    windowed = windowed_stream(accepted_stream(records), window_seconds).select(
        "topic", "partition", "offset", "card_id", "velocity_count", "window_total", "window_mean", "is_late")
    writer = (windowed.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def detection_batch_writer(store_dir: str, alert_topic_dir: str | None = None, threshold: int = 5,
                           tables_dir: str | None = None, profile: str = "v2", kafka: dict[str, str] | None = None):
    """``foreachBatch`` function: scores a micro-batch of accepted rows and writes its outputs.

    Card windows carry on from batch to batch through the table ``open_windows`` of ``store_dir``.
    Alerts go to ``alerts_out``. The deployed profile also merges cards, transactions, stored
    alerts and numbered cases as the batch job does (``store_scored``); the strict profile
    writes no tables and publishes alerts keyed by card. Each write overwrites the partition
    ``batch_id=<epoch>``, so a replayed epoch after a restart replaces its own rows.
    """
    from fraudlens.plans.jobs import publish_alerts, store_scored

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{epoch_id:012d}"
        accepted = batch.persist()
        decided = None
        try:
            featured = dt.with_features(carried_windows(accepted, f"{store_dir}/open_windows", epoch_id))
            if profile == "v1":
                decided = dt.decide(dt.with_flat_score(featured), V1).persist()
            else:
                decided = dt.decide(dt.with_tiered_score(featured), V2, threshold).persist()
            alerts = dt.alerts_of(decided)
            _write(alerts, f"{store_dir}/alerts_out", batch_id)
            if profile == "v1":
                if alert_topic_dir:
                    stamped = alerts.select(
                        "transaction_id", "card_id", "amount", F.col("event_time").alias("timestamp"), "location",
                        "merchant_category", "fraud_score", "fraud_reason", "risk_level", "velocity_triggered",
                        "velocity_count", F.current_timestamp().alias("detected_at"),
                        F.lit(None).cast("decimal(10,3)").alias("latency_ms"))
                    publish_alerts(topic.alert_messages(stamped, "v1"), alert_topic_dir, batch_id, kafka)
            else:
                store_scored(batch.sparkSession, decided, tables_dir, store_dir, batch_id, alert_topic_dir, kafka)
        finally:
            if decided is not None:
                decided.unpersist()
            accepted.unpersist()

    return write


def _write(df: DataFrame, path: str, batch_id: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_fraud_detection(records: DataFrame, store_dir: str, checkpoint: str, alert_topic_dir: str | None = None,
                          available_now: bool = False, tables_dir: str | None = None, profile: str = "v2",
                          kafka: dict[str, str] | None = None):
    """The detector as a stream; ``tables_dir`` names the stored tables new rows are checked
    against. With ``kafka`` options (``kafka.bootstrap.servers``, ...) alerts go to the topic that
    ``alert_topic_dir`` names, otherwise to a folder. Start ``start_rejected_counts`` on the same
    records to count what is turned away, or ``start_dead_letters`` for the strict profile."""
    writer = accepted_stream(records, profile).writeStream.foreachBatch(
        detection_batch_writer(store_dir, alert_topic_dir, tables_dir=tables_dir, profile=profile, kafka=kafka)) \
        .option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


# ---- named queries --------------------------------------------------------------------------

def read_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record read through the stream, unchanged."""
    base = new_checkpoint_location(spark, "read-message-stream")
    run_to_folder(_replay(spark, tables_dir), f"{base}/out", f"{base}/checkpoint")
    return spark.read.schema(topic.RECORD_SCHEMA).parquet(f"{base}/out")


def stream_velocity_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_checkpoint_location(spark, "stream-velocity")
    start_velocity_state(_replay(spark, tables_dir), f"{base}/out", f"{base}/checkpoint",
                         available_now=True).awaitTermination()
    return spark.read.parquet(f"{base}/out").select(
        "topic", "partition", "offset", "card_id", "velocity_count", "window_total", "window_mean")


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_checkpoint_location(spark, "stream-late")
    start_velocity_state(_replay(spark, tables_dir), f"{base}/out", f"{base}/checkpoint",
                         available_now=True).awaitTermination()
    return spark.read.parquet(f"{base}/out").select(
        "topic", "partition", "offset", "card_id", "velocity_count", "is_late")


def stream_fraud_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_checkpoint_location(spark, "stream-detect")
    start_fraud_detection(_replay(spark, tables_dir), f"{base}/stores", f"{base}/checkpoint",
                          f"{base}/alert_topic", available_now=True, tables_dir=tables_dir).awaitTermination()
    start_rejected_counts(_replay(spark, tables_dir), f"{base}/stores", f"{base}/rejected-checkpoint",
                          available_now=True).awaitTermination()
    return spark.read.parquet(f"{base}/stores/alerts_out").drop("batch_id")


def stream_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the topic that the deployed rules turn away, per hour and error."""
    base = new_checkpoint_location(spark, "stream-rejected")
    start_rejected_counts(_replay(spark, tables_dir), base, f"{base}/checkpoint", available_now=True).awaitTermination()
    return rejected_records(spark, base)


def stream_minute_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records per minute of broker time; complete-mode state, no record dropped as late."""
    base = new_checkpoint_location(spark, "stream-minute")
    counts = (accepted_stream(_replay(spark, tables_dir))
              .groupBy(F.date_trunc("minute", "broker_time").alias("minute"))
              .agg(F.count(F.lit(1)).alias("transactions")))

    def overwrite(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/out")

    query = (counts.writeStream.outputMode("complete").foreachBatch(overwrite)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.parquet(f"{base}/out")
            .withColumn("per_second", F.col("transactions") / F.lit(60.0)).orderBy("minute"))


def running_metrics_writer(out_dir: str):
    """``foreachBatch`` function: a micro-batch's totals and the delays of its last 100 alerts."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / 1000.0
        # both outputs read the batch; without the copy each would run the card windows again
        decided = (dt.decide(dt.with_tiered_score(dt.with_features(batch)), V2)
                   .select("broker_time", "partition", "offset", "is_alert", "velocity_triggered", delay.alias("latency_ms"))
                   .persist())
        totals = decided.agg(F.count(F.lit(1)).alias("transactions"), F.count_if("is_alert").alias("alerts"),
                             F.count_if("velocity_triggered").alias("violations"))
        latest = (decided.filter("is_alert").select("broker_time", "partition", "offset", "latency_ms")
                  .orderBy(F.desc("broker_time"), F.desc("partition"), F.desc("offset")).limit(100))
        try:
            _write(totals, f"{out_dir}/totals", f"{epoch_id:012d}")
            _write(latest, f"{out_dir}/latencies", f"{epoch_id:012d}")
        finally:
            decided.unpersist()

    return write


def running_metrics(totals: DataFrame, latencies: DataFrame) -> DataFrame:
    """Per micro-batch: running transactions, alerts and violations, the alert rate in percent, and the
    mean event-to-broker delay of the last 100 alerts so far, whichever batches they came in."""
    batch = F.col("batch_id").cast("long").alias("batch")
    so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrival = ["batch", "broker_time", "partition", "offset"]
    last_hundred = Window.orderBy(*arrival).rowsBetween(-99, Window.currentRow)
    recent = (latencies.withColumn("batch", batch).withColumn("mean", F.avg("latency_ms").over(last_hundred))
              .groupBy("batch").agg(F.max_by("mean", F.struct(*arrival)).alias("mean")))
    counts = ["transactions", "alerts", "violations"]
    return (totals.withColumn("batch", batch).join(recent, "batch", "left")
            .select("batch", *[F.sum(c).over(so_far).alias(c) for c in counts],
                    F.last("mean", ignorenulls=True).over(so_far).alias("latency_ms"))
            .withColumn("fraud_rate", F.when(F.col("transactions") > 0, F.round(
                F.col("alerts") / F.col("transactions") * 100, 2)).otherwise(F.lit(0.0)))
            .orderBy("batch"))


def stream_running_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running metrics after each micro-batch of the replayed topic."""
    base = new_checkpoint_location(spark, "stream-metrics")
    write_metrics = running_metrics_writer(base)

    def write(batch: DataFrame, epoch_id: int) -> None:
        accepted = batch.persist()
        try:
            write_metrics(carried_windows(accepted, f"{base}/open_windows", epoch_id), epoch_id)
        finally:
            accepted.unpersist()

    (accepted_stream(_replay(spark, tables_dir)).writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return running_metrics(spark.read.parquet(f"{base}/totals"), spark.read.parquet(f"{base}/latencies"))


def stream_idle_eviction(spark: SparkSession, tables_dir: str, idle_seconds: int = 300) -> DataFrame:
    """Window rows with state that is dropped once a card is idle ``idle_seconds`` of broker time;
    a card seen again after eviction starts a fresh window."""
    base = new_checkpoint_location(spark, "stream-idle")
    windowed = windowed_stream(accepted_stream(_replay(spark, tables_dir)), idle_seconds=idle_seconds)
    run_to_folder(windowed.select("topic", "partition", "offset", "card_id", "broker_time", "velocity_count"),
                  f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")
