"""Second passes over stored data: dead letters retried, and the ledger scored again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators import detector as dt
from fraudlens.operators.ingest import decode_records, standard_checks
from fraudlens.operators.stores import ledger_rows, stored_amount
from fraudlens.profiles import V2

PASSED = ["transaction_id", "card_id", "amount", "event_time", "location", "merchant_category"]


def retry_dead_letters(letters: DataFrame, ledger: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every dead letter with its ``outcome`` under the deployed rules.

    A letter is rejected if its text still fails, unstorable if its amount does not fit the stored
    precision, a duplicate if the ledger or an earlier recovered letter has its transaction, and
    recovered otherwise. Only recovered letters carry the transaction. ``prepare`` receives the
    checked letters, which are used more than once, for example to materialize them.
    """
    # the letter's id takes the place of a topic name, as decoding keeps a record's position
    records = letters.select(F.col("id").alias("topic"), "partition", "offset", "timestamp",
                             F.encode("original_message", "UTF-8").alias("value"))
    decoded = decode_records(records)
    failed = standard_checks(decoded)
    passes = F.col("is_object") & (F.size(failed) == 0)
    checked = prepare(decoded.select(
        F.col("topic").alias("id"), F.col("broker_time").alias("at"), *PASSED, passes.alias("passes"),
        F.when(F.col("is_object") & (F.size(failed) > 0), failed).alias("failed_fields"),
        (passes & stored_amount(F.col("amount")).isNotNull()).alias("fits")))
    first = (checked.filter("fits").groupBy("transaction_id").agg(F.min(F.struct("at", "id")).alias("first"))
             .join(ledger.select("transaction_id"), "transaction_id", "left_anti")
             .select(F.col("first.id").alias("id"), F.lit(True).alias("new")))
    outcome = (F.when(~F.col("passes"), "rejected").when(~F.col("fits"), "unstorable")
               .when(F.col("new"), "recovered").otherwise("duplicate"))
    judged = checked.join(first, "id", "left").withColumn("outcome", outcome)
    values = {name: F.col(name) for name in PASSED} | {"amount": stored_amount(F.col("amount"))}
    return judged.select("id", "outcome", "failed_fields",
                         *[F.when(F.col("outcome") == "recovered", value).alias(name) for name, value in values.items()])


def recovered_ledger_rows(retried: DataFrame) -> DataFrame:
    """Recovered letters as ledger rows without an alert."""
    return ledger_rows(retried.filter("outcome = 'recovered'").select(
        *PASSED[:3], F.col("event_time").alias("timestamp"), "location", "merchant_category",
        F.lit("completed").alias("status"), F.lit(0).cast("decimal(5,4)").alias("fraud_score"),
        F.lit(False).alias("is_fraud"), F.lit(None).cast("decimal(10,3)").alias("processing_time_ms"),
        F.current_timestamp().alias("created_at")))


def ledger_as_accepted(ledger: DataFrame) -> DataFrame:
    """Ledger rows that pass the deployed checks, in the form of accepted records.

    They arrive by write time, then by transaction id. The id takes the place of a topic name, so
    a row's position is unique.
    """
    rows = ledger.select(
        F.col("transaction_id").alias("topic"), F.lit(0).alias("partition"),
        F.coalesce("created_at", "timestamp").alias("broker_time"), "transaction_id", "card_id",
        F.col("amount").cast("double").alias("amount"), F.col("timestamp").alias("event_time"),
        F.lit(0).alias("offset_minutes"), "location", "merchant_category", "is_fraud")
    accepted = rows.filter(F.size(standard_checks(rows)) == 0)
    same_time = Window.partitionBy("card_id", "broker_time").orderBy("transaction_id")
    return accepted.withColumn("offset", F.row_number().over(same_time).cast("bigint"))


def scored_ledger(ledger: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Valid ledger rows with the detector's features and rule score, as if they arrived anew."""
    return dt.with_tiered_score(dt.transaction_features(prepare(ledger_as_accepted(ledger)), V2.window_seconds))


def rescore_ledger(ledger: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The deployed detector's decision on every stored transaction, and whether it would change.

    ``change`` is new for an alert on a row not marked as fraud, dropped for the reverse, else same.
    """
    decided = dt.decide(scored_ledger(ledger, prepare), V2)
    flagged = F.coalesce(F.col("is_fraud"), F.lit(False))
    return decided.select(
        "transaction_id", "velocity_count", F.col("is_alert").alias("alerts"),
        F.when(F.col("is_alert"), F.col("fraud_score")).otherwise(F.lit(0.0)).alias("fraud_score"),
        F.when(F.col("is_alert"), F.col("risk_level")).alias("risk_level"),
        F.when(F.col("is_alert") & ~flagged, "new").when(~F.col("is_alert") & flagged, "dropped")
        .otherwise("same").alias("change"))
