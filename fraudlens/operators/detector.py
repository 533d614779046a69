"""The fraud detector: window, features, score, gate, velocity floor, level and reason.

Every step after the velocity window is a Column expression, so scoring runs inside whole-stage
codegen with no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import features as fx
from fraudlens.functions import scoring as sc
from fraudlens.operators.ingest import ingest_standard, ingest_strict
from fraudlens.operators.velocity import velocity_by_arrival
from fraudlens.profiles import V1, V2, Profile

POSITION = ["topic", "partition", "offset"]
FEATURE_COLUMNS = ["amount_normalized", "hour_of_day", "day_of_week", "is_weekend",
                   "merchant_category_encoded", "velocity_count", "amount_deviation", "location_risk"]
ALERT_COLUMNS = POSITION + ["transaction_id", "card_id", "amount", "event_time", "location",
                            "merchant_category", "raw_score", "fraud_score", "fraud_reason", "risk_level",
                            "velocity_triggered", "velocity_count"]


def with_features(windowed: DataFrame) -> DataFrame:
    """Adds the eight features and the ``features`` vector to rows carrying window statistics."""
    clock = fx.wall_clock(F.col("event_time"), F.col("offset_minutes"))
    out = (windowed
           .withColumn("amount_normalized", fx.amount_normalized(F.col("amount")))
           .withColumn("hour_of_day", fx.hour_of_day(clock))
           .withColumn("day_of_week", fx.day_of_week(clock))
           .withColumn("is_weekend", F.col("day_of_week") >= 5)
           .withColumn("merchant_category_encoded", fx.merchant_code(F.col("merchant_category")))
           .withColumn("amount_deviation", fx.amount_deviation(F.col("amount"), F.col("velocity_count"),
                                                               F.col("window_mean")))
           .withColumn("location_risk", fx.location_risk(F.col("location"))))
    return out.withColumn("features", fx.feature_vector(*[F.col(c) for c in FEATURE_COLUMNS]))


def transaction_features(accepted: DataFrame, window_seconds: int = 60, target_rows: int = 100_000) -> DataFrame:
    return with_features(velocity_by_arrival(accepted, window_seconds, target_rows))


def with_tiered_score(featured: DataFrame, jitter: str = "off", seed: int = 42) -> DataFrame:
    """Adds ``raw_points`` and ``raw_score``. ``jitter="hashed"`` draws each tier's random part
    from (seed, transaction_id, factor); the points are then fractional (double)."""
    key = F.col("transaction_id") if jitter == "hashed" else None
    points = sc.tiered_points(F.col("velocity_count"), F.col("hour_of_day"), F.col("is_weekend"),
                              F.col("amount_deviation"), F.col("location_risk"), F.col("amount_normalized"),
                              key, seed)
    points = points.cast("int") if key is None else points.cast("double")
    return featured.withColumn("raw_points", points).withColumn(
        "raw_score", F.col("raw_points") / F.lit(100.0))


def with_flat_score(featured: DataFrame) -> DataFrame:
    points = sc.flat_points(F.col("velocity_count"), F.col("hour_of_day"), F.col("amount_deviation"),
                            F.col("location_risk"), F.col("amount_normalized"))
    return featured.withColumn("raw_points", points.cast("int")).withColumn(
        "raw_score", F.col("raw_points") / F.lit(100.0))


def decide(scored: DataFrame, profile: Profile, threshold: int | None = None) -> DataFrame:
    """Adds trigger, gate, final points, score, level and reason; keeps every row."""
    limit = profile.velocity_threshold if threshold is None else threshold
    count = F.col("velocity_count")
    triggered = count > limit
    final = sc.final_points(F.col("raw_points"), triggered, count, profile)
    return (scored
            .withColumn("velocity_triggered", triggered)
            .withColumn("is_alert", (F.col("raw_points") >= profile.alert_points) | triggered)
            .withColumn("final_points", final)
            .withColumn("fraud_score", F.col("final_points") / F.lit(100.0))
            .withColumn("risk_level", sc.risk_level(F.col("final_points"), profile))
            .withColumn("fraud_reason", sc.fraud_reason(triggered, count, F.col("amount_deviation"),
                                                        F.col("location_risk"), F.col("hour_of_day"),
                                                        F.col("raw_points"), profile.window_seconds)))


def alerts_of(decided: DataFrame) -> DataFrame:
    return decided.filter("is_alert").select(*ALERT_COLUMNS)


def _keep(df: DataFrame) -> DataFrame:
    return df


def scored_standard(records: DataFrame, threshold: int | None = None, target_rows: int = 100_000,
                    prepare: Callable[[DataFrame], DataFrame] = _keep) -> DataFrame:
    """Every accepted record of the deployed profile, scored and decided.

    ``prepare`` receives the accepted rows before the window, for example to materialize them.
    """
    featured = transaction_features(prepare(ingest_standard(records)), V2.window_seconds, target_rows)
    return decide(with_tiered_score(featured), V2, threshold)


def scored_strict(records: DataFrame, target_rows: int = 100_000,
                  prepare: Callable[[DataFrame], DataFrame] = _keep) -> DataFrame:
    featured = transaction_features(prepare(ingest_strict(records)), V1.window_seconds, target_rows)
    return decide(with_flat_score(featured), V1)


def detect_fraud(records: DataFrame, profile: Profile = V2, threshold: int | None = None,
                 target_rows: int = 100_000, prepare: Callable[[DataFrame], DataFrame] = _keep) -> DataFrame:
    """Zero or one alert per raw record, for the given profile."""
    if profile.name == "v1":
        return alerts_of(scored_strict(records, target_rows, prepare))
    return alerts_of(scored_standard(records, threshold, target_rows, prepare))


def detector_stats(scored: DataFrame, threshold: int = 5) -> DataFrame:
    """One row: transactions, alerts, velocity violations, distinct cards."""
    return scored.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_alert").alias("alerts"),
        F.count_if(F.col("velocity_count") > threshold).alias("velocity_violations"),
        F.count_distinct("card_id").alias("cards_tracked"),
    )
