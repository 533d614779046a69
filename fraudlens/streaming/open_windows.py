"""Card windows of a micro-batch, with each card's open entries kept in a table between batches.

``applyInPandasWithState`` hands all records of a card over as one piece, which Spark holds in one
buffer: a card with a gigabyte of records in a micro-batch stops the stream. Here the window of the
batch job runs over the micro-batch and cuts a busy card over many tasks. The entries that are still
open after the batch are few; they go to a table keyed by card and come first in the next batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.operators.velocity import ARRIVAL, SECOND_US, velocity_by_arrival

OPEN_SCHEMA = "card_id string, amount double, event_time timestamp, place bigint, epoch bigint, slot int"


def open_entries(rows: DataFrame, window_seconds: int = 60) -> DataFrame:
    """(card_id, amount, event_time, place) of the rows that no later arrival of their card has evicted.

    Most rows fall to a later hour's largest event time. A row that falls so cannot have evicted one
    that stays, so only the rest are compared with each other.
    """
    closes = F.unix_micros("event_time") + window_seconds * SECOND_US
    timed = rows.select("card_id", "amount", "event_time", *ARRIVAL, F.unix_micros("event_time").alias("_t"),
                        closes.alias("_e"), F.date_trunc("hour", "broker_time").alias("_hour"))
    later_hours = Window.partitionBy("card_id").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (timed.groupBy("card_id", "_hour").agg(F.max("_t").alias("_m"))
             .select("card_id", "_hour", F.max("_m").over(later_hours).alias("_after")))
    later = (Window.partitionBy("card_id", "_hour").orderBy(*[F.desc(c) for c in ARRIVAL])
             .rowsBetween(Window.unboundedPreceding, -1))
    still_open = (timed.join(hours, ["card_id", "_hour"])
                  .filter(F.col("_after").isNull() | (F.col("_after") <= F.col("_e")))
                  .withColumn("_later", F.max("_t").over(later))
                  .filter(F.col("_later").isNull() | (F.col("_later") <= F.col("_e"))))
    place = F.row_number().over(Window.partitionBy("card_id").orderBy(*ARRIVAL)).cast("bigint")
    return still_open.select("card_id", "amount", "event_time", place.alias("place"))


def _carried(spark: SparkSession, path: str, epoch_id: int) -> DataFrame:
    """Entries left open by the batch before ``epoch_id``."""
    try:
        entries = spark.read.schema(OPEN_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        entries = spark.createDataFrame([], OPEN_SCHEMA)
    return entries.filter((F.col("slot") == (epoch_id - 1) % 2) & (F.col("epoch") == epoch_id - 1))


def carried_windows(accepted: DataFrame, path: str, epoch_id: int, window_seconds: int = 60,
                    target_rows: int = 100_000) -> DataFrame:
    """The rows of a micro-batch with their card's arrival-order window, carried on from earlier batches.

    ``accepted`` is read several times. The table under ``path`` holds the open entries after this batch
    and after the one before, so a batch that is repeated after a restart starts from the same entries.
    """
    start = accepted.agg(F.min("broker_time").alias("_start"))
    # carried entries arrived before all rows of the batch, in the order of their place; the card's name
    # as topic keeps their positions apart
    carried = (_carried(accepted.sparkSession, path, epoch_id).crossJoin(F.broadcast(start))
               .select("card_id", "amount", "event_time", F.col("card_id").alias("topic"), F.lit(0).alias("partition"),
                       F.col("place").alias("offset"), F.lit(True).alias("_carried"),
                       F.coalesce(F.col("_start") - F.expr("INTERVAL 1 MICROSECOND"), "event_time").alias("broker_time")))
    rows = accepted.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    (open_entries(rows, window_seconds)
     .withColumn("epoch", F.lit(epoch_id).cast("bigint")).withColumn("slot", F.lit(epoch_id % 2))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path))
    return velocity_by_arrival(rows, window_seconds, target_rows).filter(~F.col("_carried")).drop("_carried")
