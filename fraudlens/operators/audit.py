"""Checks of past decisions: alert thresholds, fraud losses, missed fraud, and stores that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLDS = [f"0.{step}" for step in range(50, 100, 5)]


def case_verdicts(cases: DataFrame) -> DataFrame:
    """Per alert with a case: ``verdict`` is confirmed, cleared or undecided; one confirmed case is enough."""
    found = cases.filter(F.col("alert_id").isNotNull()).groupBy(F.col("alert_id").alias("id")).agg(
        F.max(F.col("resolution") == "confirmed_fraud").alias("confirmed"),
        F.max(F.col("resolution") == "false_positive").alias("cleared"))
    return found.select("id", F.when(F.col("confirmed"), "confirmed").when(F.col("cleared"), "cleared")
                        .otherwise("undecided").alias("verdict"))


def alert_threshold_report(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Per candidate threshold, the alerts kept, how their cases ended, and the confirmed fraud missed.

    Velocity alerts are kept at every threshold. Alerts are first summed per score, so what is
    compared with the thresholds does not grow with the number of alerts.
    """
    judged = (alerts.select("id", "fraud_score", "velocity_triggered", "amount")
              .join(case_verdicts(cases), "id", "left")
              .groupBy("fraud_score", "velocity_triggered", "verdict")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    levels = F.array(*[F.lit(value).cast("decimal(3,2)") for value in THRESHOLDS])
    kept = F.coalesce((F.col("fraud_score") >= F.col("threshold")) | F.col("velocity_triggered"), F.lit(False))
    confirmed = F.coalesce(F.col("verdict") == "confirmed", F.lit(False))
    totals = judged.withColumn("threshold", F.explode(levels)).groupBy("threshold").agg(
        F.sum(F.when(kept, F.col("n"))).alias("alerts"),
        F.sum(F.when(kept & confirmed, F.col("n"))).alias("confirmed"),
        F.sum(F.when(kept & (F.col("verdict") == "cleared"), F.col("n"))).alias("cleared"),
        F.sum(F.when(~kept & confirmed, F.col("n"))).alias("missed"),
        F.sum(F.when(~kept & confirmed, F.col("amount"))).alias("missed_amount"))
    every = alerts.sparkSession.range(1).select(F.explode(levels).alias("threshold"))
    filled = every.join(totals, "threshold", "left").fillna(0, ["alerts", "confirmed", "cleared", "missed"])
    decided = (F.col("confirmed") + F.col("cleared")).cast("decimal(20,0)")
    precision = F.when(decided > 0, F.col("confirmed").cast("decimal(20,0)") * 100 / decided).otherwise(F.lit(0))
    return filled.select(
        "threshold", "alerts", "confirmed", "cleared", F.round(precision, 2).cast("decimal(5,2)").alias("precision_pct"),
        "missed", F.coalesce("missed_amount", F.lit(0)).cast("decimal(25,2)").alias("missed_amount")).orderBy("threshold")


def fraud_loss_report(cases: DataFrame) -> DataFrame:
    """Money lost to confirmed fraud and money recovered, per month of opening and case category."""
    def total(column: str):
        return F.sum(F.coalesce(F.col(column), F.lit(0).cast("decimal(15,2)"))).alias(column)

    return (cases.filter(F.col("resolution") == "confirmed_fraud")
            .groupBy(F.trunc("created_at", "month").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("cases"), total("potential_loss"), total("recovered_amount"))
            .withColumn("net_loss", (F.col("potential_loss") - F.col("recovered_amount")).cast("decimal(25,2)"))
            .orderBy("month", "category"))


def review_compromised_cards(ledger: DataFrame, alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Transactions without an alert on a card, from its first confirmed fraud on.

    They may be fraud that the detector missed. ``card_exposure`` is their total amount per card. A
    card's rows are only joined and summed, so a busy card is spread over several tasks.
    """
    confirmed = (alerts.select("id", "transaction_id")
                 .join(case_verdicts(cases).filter("verdict = 'confirmed'"), "id").select("transaction_id"))
    since = (ledger.join(confirmed, "transaction_id", "left_semi")
             .groupBy("card_id").agg(F.min("timestamp").alias("compromised_since")))
    missed = (ledger.select("id", "transaction_id", "card_id", "amount", "timestamp").join(since, "card_id")
              .filter("timestamp >= compromised_since").join(alerts, "transaction_id", "left_anti"))
    exposure = missed.groupBy("card_id").agg(F.sum("amount").cast("decimal(25,2)").alias("card_exposure"))
    return missed.join(exposure, "card_id").select(
        "id", "transaction_id", "card_id", "amount", "timestamp", "compromised_since", "card_exposure")


def reconcile_alerts_with_ledger(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per transaction and way in which its ledger row and its alerts disagree.

    Alerts are first summed up per transaction: all of them equal the ledger's value only where
    their least and greatest values do.
    """
    compared = ["card_id", "amount", "fraud_score"]
    per_transaction = alerts.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        *[limit(c).alias(f"{name}_{c}") for c in compared for name, limit in (("least", F.min), ("most", F.max))])
    both = (ledger.select("transaction_id", "is_fraud", *compared, F.lit(True).alias("stored"))
            .join(per_transaction, "transaction_id", "full_outer"))
    stored, alerted = F.col("stored").isNotNull(), F.col("alerts").isNotNull()
    flagged = F.coalesce(F.col("is_fraud"), F.lit(False))

    def differs(column: str):
        return stored & alerted & ~(F.col(column).eqNullSafe(F.col(f"least_{column}"))
                                    & F.col(column).eqNullSafe(F.col(f"most_{column}")))

    findings = {
        "missing_transaction": ~stored,
        "missing_alert": ~alerted & flagged,
        "repeated_alert": F.col("alerts") > 1,
        "not_flagged": stored & alerted & ~flagged,
        "card_differs": differs("card_id"),
        "amount_differs": differs("amount"),
        "score_differs": differs("fraud_score"),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in findings.items()]))
    return both.select("transaction_id", F.explode(found).alias("finding"),
                       F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).
ALERT_THRESHOLD_REPORT_SQL = """
WITH judged AS (
  SELECT a.fraud_score, coalesce(a.velocity_triggered, false) AS velocity, a.amount,
         EXISTS (SELECT 1 FROM fraud_cases c WHERE c.alert_id = a.id AND c.resolution = 'confirmed_fraud') AS bad,
         EXISTS (SELECT 1 FROM fraud_cases c WHERE c.alert_id = a.id AND c.resolution = 'false_positive') AS good
  FROM alert_log a),
levels AS (SELECT CAST(i AS DECIMAL(5, 2)) / 100 AS threshold FROM range(50, 100, 5) r(i)),
counted AS (
  SELECT threshold, count(*) FILTER (WHERE kept) AS alerts, count(*) FILTER (WHERE kept AND bad) AS confirmed,
         count(*) FILTER (WHERE kept AND good AND NOT bad) AS cleared, count(*) FILTER (WHERE bad AND NOT kept) AS missed,
         coalesce(sum(amount) FILTER (WHERE bad AND NOT kept), 0) AS missed_amount
  FROM (SELECT *, velocity OR fraud_score >= threshold - 0.00001 AS kept FROM levels, judged) GROUP BY threshold)
SELECT threshold, alerts, confirmed, cleared,
       CASE WHEN confirmed + cleared = 0 THEN 0 ELSE round(confirmed * 100.0 / (confirmed + cleared), 2) END
         AS precision_pct, missed, missed_amount
FROM counted ORDER BY threshold
"""

FRAUD_LOSS_REPORT_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, category, count(*) AS cases,
       coalesce(sum(potential_loss), 0) AS potential_loss, coalesce(sum(recovered_amount), 0) AS recovered_amount,
       coalesce(sum(potential_loss), 0) - coalesce(sum(recovered_amount), 0) AS net_loss
FROM fraud_cases WHERE resolution = 'confirmed_fraud' GROUP BY 1, 2
"""

REVIEW_COMPROMISED_CARDS_SQL = """
WITH bad AS (
  SELECT l.card_id, min(l.timestamp) AS compromised_since
  FROM card_ledger l JOIN alert_log a USING (transaction_id) JOIN fraud_cases c ON c.alert_id = a.id
  WHERE c.resolution = 'confirmed_fraud' GROUP BY 1)
SELECT l.id, l.transaction_id, l.card_id, l.amount, l.timestamp, compromised_since,
       sum(l.amount) OVER (PARTITION BY l.card_id) AS card_exposure
FROM card_ledger l JOIN bad USING (card_id)
WHERE l.timestamp >= compromised_since
  AND NOT EXISTS (SELECT 1 FROM alert_log a WHERE a.transaction_id = l.transaction_id)
"""

RECONCILE_ALERTS_WITH_LEDGER_SQL = """
WITH n AS (SELECT transaction_id, count(*) AS alerts FROM alert_log GROUP BY 1),
pairs AS (SELECT l.transaction_id, l.is_fraud, l.card_id <> a.card_id AS card, l.amount <> a.amount AS amount,
                 l.fraud_score IS DISTINCT FROM a.fraud_score AS score
          FROM card_ledger l JOIN alert_log a USING (transaction_id)),
found AS (
  SELECT transaction_id, 'missing_transaction' AS finding FROM n
  WHERE transaction_id NOT IN (SELECT transaction_id FROM card_ledger)
  UNION SELECT transaction_id, 'missing_alert' FROM card_ledger
  WHERE is_fraud AND transaction_id NOT IN (SELECT transaction_id FROM alert_log)
  UNION SELECT transaction_id, 'repeated_alert' FROM n WHERE alerts > 1
  UNION SELECT transaction_id, 'not_flagged' FROM pairs WHERE is_fraud IS NOT TRUE
  UNION SELECT transaction_id, 'card_differs' FROM pairs WHERE card
  UNION SELECT transaction_id, 'amount_differs' FROM pairs WHERE amount
  UNION SELECT transaction_id, 'score_differs' FROM pairs WHERE score)
SELECT found.transaction_id, finding, coalesce(n.alerts, 0) AS alerts FROM found LEFT JOIN n USING (transaction_id)
"""
