"""Named queries: each is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``. Report queries use
their default parameters and the default ``as_of`` of ``fraudlens.functions.time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import audit as au
from fraudlens.operators import cases as cs
from fraudlens.operators import detector as dt
from fraudlens.operators import ingest as ig
from fraudlens.operators import learning as ln
from fraudlens.operators import models as md
from fraudlens.operators import recovery as rc
from fraudlens.operators import rules as rl
from fraudlens.operators import velocity as vl
from fraudlens.profiles import V1, V2
from fraudlens.plans import jobs
from fraudlens.session import materialize, new_checkpoint_location, prepare_session
from fraudlens.sources import topic
from fraudlens.sources.tables import Tables, table_path

POSITION = ["topic", "partition", "offset"]


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, tables_dir)


def _store(spark: SparkSession) -> str:
    """A new folder for the tables that a query writes."""
    return new_checkpoint_location(spark, "stores")


# ---- ingest -------------------------------------------------------------------------------

def parse_transaction_messages(spark, tables_dir):
    return ig.parse_messages(_t(spark, tables_dir).txn_messages)


def validate_standard(spark, tables_dir):
    return ig.validate_standard(ig.parse_messages(_t(spark, tables_dir).txn_messages))


def validate_strict(spark, tables_dir):
    return ig.validate_strict(ig.parse_messages(_t(spark, tables_dir).txn_messages))


def route_bad_messages(spark, tables_dir):
    return ig.route_errors(_t(spark, tables_dir).txn_messages).select(*POSITION, "error_type")


def dead_letter_envelopes(spark, tables_dir):
    """Writes the envelopes as JSON text to a new folder and returns them."""
    letters = materialize(ig.dead_letters(ig.route_errors(_t(spark, tables_dir).txn_messages)), "letters")
    letters.select(F.to_json(F.struct("*")).alias("value")).write.text(f"{_store(spark)}/dead_letters")
    return letters


def ingest_standard(spark, tables_dir):
    """Runs the deployed ingest job into a new table and returns its rows."""
    out = f"{_store(spark)}/accepted"
    jobs.ingest_job(spark, _t(spark, tables_dir).txn_messages, out)
    return spark.read.parquet(out)


def ingest_strict(spark, tables_dir):
    """Runs the strict ingest job into new folders and returns the accepted rows."""
    out = _store(spark)
    jobs.ingest_job(spark, _t(spark, tables_dir).txn_messages, f"{out}/accepted", f"{out}/dead_letters", strict=True)
    return spark.read.parquet(f"{out}/accepted")


def publish_transaction_messages(spark, tables_dir):
    """Writes the ledger as a new topic folder and returns its messages."""
    out = new_checkpoint_location(spark, "published")
    topic.write_messages(topic.transaction_messages(_t(spark, tables_dir).card_ledger), out, "card-transactions")
    return topic.read_records(spark, out).select("key", "value")


def publish_alert_messages(spark, tables_dir):
    """Writes the stored alerts as a new topic folder and returns its messages."""
    out = new_checkpoint_location(spark, "published-alerts")
    topic.write_messages(topic.alert_messages(_t(spark, tables_dir).alert_log, "v2"), out, "fraud-alerts")
    return topic.read_records(spark, out).select("key", "value")


# ---- velocity, features, scores, detector -------------------------------------------------

def _accepted(spark, tables_dir) -> DataFrame:
    """Accepted rows under the deployed rules, decoded once and materialized for reuse."""
    return materialize(ig.ingest_standard(_t(spark, tables_dir).txn_messages))


def velocity_by_arrival(spark, tables_dir):
    return vl.velocity_by_arrival(_accepted(spark, tables_dir)).select(
        *POSITION, "card_id", "velocity_count", "window_total", "window_mean")


def velocity_count_event_time(spark, tables_dir):
    return vl.velocity_event_time(_accepted(spark, tables_dir)).select(
        *POSITION, "card_id", "velocity_count", "window_total", "window_mean", "triggered")


def transaction_features(spark, tables_dir):
    return dt.transaction_features(_accepted(spark, tables_dir)).select(
        *POSITION, *dt.FEATURE_COLUMNS[:5], "velocity_count", "amount_deviation", "location_risk", "features")


def tiered_scores(spark, tables_dir):
    featured = dt.transaction_features(_accepted(spark, tables_dir))
    return dt.with_tiered_score(featured).select(*POSITION, "raw_points", "raw_score")


def flat_scores(spark, tables_dir):
    featured = dt.transaction_features(materialize(ig.ingest_strict(_t(spark, tables_dir).txn_messages)))
    return dt.with_flat_score(featured).select(*POSITION, "velocity_count", "raw_points", "raw_score")


def detect_fraud_v2(spark, tables_dir):
    return dt.detect_fraud(_t(spark, tables_dir).txn_messages, V2, prepare=materialize)


def detect_fraud_v1(spark, tables_dir):
    return dt.detect_fraud(_t(spark, tables_dir).txn_messages, V1, prepare=materialize)


def detector_stats(spark, tables_dir):
    return dt.detector_stats(dt.scored_standard(_t(spark, tables_dir).txn_messages, prepare=materialize))


def detector_run_metrics(spark, tables_dir):
    """Run health over the whole topic as one run: rate per second of broker-time uptime,
    alert rate, mean event-to-broker delay of the last 1,000 accepted records, violations, rejects."""
    records = _t(spark, tables_dir).txn_messages
    scored = dt.scored_standard(records, prepare=materialize)
    span = scored.agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if("is_alert").alias("alerts"),
        F.count_if("velocity_triggered").alias("velocity_violations"),
        ((F.unix_micros(F.max("broker_time")) - F.unix_micros(F.min("broker_time"))) / 1e6).alias("uptime_s"))
    recent = (scored.orderBy(F.col("broker_time").desc(), F.col("partition").desc(), F.col("offset").desc())
              .limit(1000)
              .agg(F.avg((F.unix_micros("broker_time") - F.unix_micros("event_time")) / 1000.0)
                   .alias("recent_latency_ms")))
    rejected = ig.rejected_count(records).select("rejected")
    return span.crossJoin(recent).crossJoin(rejected).select(
        "transactions",
        F.round(F.when(F.col("uptime_s") > 0, F.col("transactions") / F.col("uptime_s")).otherwise(F.lit(0.0)), 2)
        .alias("transactions_per_second"),
        F.round(F.when(F.col("transactions") > 0, F.col("alerts") / F.col("transactions") * 100)
                .otherwise(F.lit(0.0)), 2).alias("fraud_rate"),
        F.round(F.coalesce("recent_latency_ms", F.lit(0.0)), 2).alias("recent_latency_ms"),
        "velocity_violations", "rejected")


# ---- stores --------------------------------------------------------------------------------


def open_auto_cases(spark, tables_dir):
    """Appends a numbered case for every severe alert without one to a new table and returns those cases."""
    t = _t(spark, tables_dir)
    auto = materialize(cs.open_auto_cases(t.alert_log, t.fraud_cases), "automatic-cases")
    jobs.append_new_rows(jobs.stored_cases(auto, cs.case_numbers(auto, t.fraud_cases)), _store(spark), "fraud_cases")
    return auto


def case_numbers(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.case_numbers(cs.open_auto_cases(t.alert_log, t.fraud_cases), t.fraud_cases)


def refresh_card_holders(spark, tables_dir):
    """Writes the refreshed card-holder table to a new folder and returns its main columns."""
    out = new_checkpoint_location(spark, "card-holders")
    jobs.refresh_card_holders(spark, tables_dir, out)
    return spark.read.parquet(out).select(
        "card_id", "customer_name", "risk_score", "risk_level", "total_transactions", "total_spent", "total_alerts",
        "first_transaction_at", "last_transaction_at")


def refresh_rule_counters(spark, tables_dir):
    """Writes the refreshed rule table to a new folder and returns its counters."""
    out = new_checkpoint_location(spark, "rule-book")
    jobs.refresh_rule_counters(spark, tables_dir, out)
    return spark.read.parquet(out).select(
        "id", "name", "is_active", "total_triggers", "true_positives", "false_positives")


def daily_rollup(spark, tables_dir):
    """Writes the daily table to a new folder, one partition per date, and returns it."""
    out = f"{_store(spark)}/daily"
    jobs.daily_rollup_job(spark, tables_dir, out)
    days = spark.read.parquet(out)
    return days.select("date", *[c for c in days.columns if c != "date"]).orderBy("date")


def detect_and_store_batch(spark, tables_dir):
    """Runs the whole batch job into new stores under the checkpoint folder and returns its alerts."""
    store = new_checkpoint_location(spark, "batch-stores")
    jobs.detect_and_store(spark, tables_dir, store, batch_id="first")
    return spark.read.parquet(f"{store}/alerts_out").drop("batch_id")


def retry_dead_letters(spark, tables_dir):
    """Runs the retry job into new stores under the checkpoint folder and returns each letter's outcome."""
    store = new_checkpoint_location(spark, "retry-stores")
    jobs.retry_dead_letters(spark, tables_dir, store, batch_id="first")
    return spark.read.parquet(f"{store}/retried").select(
        "id", "outcome", "failed_fields", "transaction_id", "card_id", "amount", "event_time")


def rescore_ledger(spark, tables_dir):
    """Runs the rescoring job into a new folder and returns its rows."""
    out = new_checkpoint_location(spark, "rescored-ledger")
    jobs.rescore_ledger(spark, tables_dir, out)
    return spark.read.parquet(out)


# ---- cases ----------------------------------------------------------------------------------

def create_cases(spark, tables_dir):
    """Appends the cases that the command log creates to a new case table and returns them."""
    created = materialize(cs.create_cases(_t(spark, tables_dir).case_commands), "created-cases")
    jobs.append_new_rows(created, _store(spark), "fraud_cases")
    return created


def patch_cases(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.patch_cases(t.fraud_cases, t.case_commands)


def assign_cases(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.assign_cases(t.fraud_cases, t.case_commands)


def resolve_cases(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.resolve_cases(t.fraud_cases, t.case_commands)


def apply_case_commands(spark, tables_dir):
    """Runs the case workflow into new tables and returns the merged snapshot."""
    out = _store(spark)
    jobs.case_workflow(spark, tables_dir, out)
    return cs.case_snapshot(spark.read.parquet(f"{out}/fraud_cases"))


def add_case_comments(spark, tables_dir):
    """Appends the comments of the command log to a new table and returns them."""
    t = _t(spark, tables_dir)
    comments = materialize(cs.add_case_comments(t.fraud_cases, t.case_commands, t.analysts), "case-comments")
    jobs.append_comments(comments, _store(spark))
    return comments


def case_activity_log(spark, tables_dir):
    """Appends the audit rows of the command log to a new trail and returns them."""
    t = _t(spark, tables_dir)
    trail = materialize(cs.case_activity_log(t.fraud_cases, t.case_commands, t.analysts), "case-activity")
    jobs.append_case_activity(trail, _store(spark))
    return trail


def active_analysts(spark, tables_dir):
    return cs.active_analysts(_t(spark, tables_dir).analysts)


def list_cases(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.list_cases(t.fraud_cases, t.analysts)


def case_details(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.case_details(t.fraud_cases, t.analysts, t.case_commands.select(F.col("case_id").alias("id")))


def case_comment_view(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.case_comment_view(t.case_notes, t.analysts, t.fraud_cases.select("id"))


def case_timeline(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cs.case_timeline(t.case_trail, t.analysts, t.fraud_cases.select("id"))


# ---- reports --------------------------------------------------------------------------------


def alert_threshold_report(spark, tables_dir):
    t = _t(spark, tables_dir)
    return au.alert_threshold_report(t.alert_log, t.fraud_cases)


def fraud_loss_report(spark, tables_dir):
    return au.fraud_loss_report(_t(spark, tables_dir).fraud_cases)


def reconcile_alerts_with_ledger(spark, tables_dir):
    t = _t(spark, tables_dir)
    return au.reconcile_alerts_with_ledger(t.card_ledger, t.alert_log)


def review_compromised_cards(spark, tables_dir):
    """After a confirmed fraud, the card's later transactions that never raised an alert."""
    t = _t(spark, tables_dir)
    return au.review_compromised_cards(t.card_ledger, t.alert_log, t.fraud_cases)


# ---- rules ----------------------------------------------------------------------------------

def rule_high_velocity(spark, tables_dir):
    return rl.rule_high_velocity(_t(spark, tables_dir).card_ledger)


def rule_large_amount(spark, tables_dir):
    return rl.rule_large_amount(_t(spark, tables_dir).card_ledger)


def rule_night(spark, tables_dir):
    return rl.rule_night(_t(spark, tables_dir).card_ledger)


def rule_risky_location(spark, tables_dir):
    return rl.rule_risky_location(_t(spark, tables_dir).card_ledger)


def rule_card_testing(spark, tables_dir):
    return rl.rule_card_testing(_t(spark, tables_dir).card_ledger)


def rule_model_threshold(spark, tables_dir):
    return rl.rule_model_threshold(_t(spark, tables_dir).card_ledger)


def rule_impossible_travel(spark, tables_dir):
    return rl.rule_impossible_travel(_t(spark, tables_dir).card_ledger)


def evaluate_rules(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rl.evaluate_rules(t.card_ledger, t.rule_book)


def rule_decisions(spark, tables_dir):
    t = _t(spark, tables_dir)
    return rl.rule_decisions(rl.evaluate_rules(t.card_ledger, t.rule_book))


def rule_outcomes(spark, tables_dir):
    t = _t(spark, tables_dir)
    hits = rl.evaluate_rules(t.card_ledger, t.rule_book)
    return rl.rule_outcomes(hits, t.rule_book, t.alert_log, t.fraud_cases)


# ---- models ---------------------------------------------------------------------------------

def _training_features(spark, tables_dir) -> DataFrame:
    featured = dt.transaction_features(_accepted(spark, tables_dir))
    return materialize(featured.select(*POSITION, "features"))


def standardize_features(spark, tables_dir):
    """Saves the mean and scale of each feature to a new folder and returns the rows scaled by them."""
    featured, out = _training_features(spark, tables_dir), f"{_store(spark)}/scaler"
    md.scaler_stats(featured).write.parquet(out)
    return md.standardize(featured, spark.read.parquet(out)).select(*POSITION, "scaled")


def fit_isolation_forest(spark, tables_dir):
    """Trains the forest, saves it with its scaler and returns the saved node table (one row per tree node)."""
    path = new_checkpoint_location(spark, "forest")
    jobs.train_and_save_forest(spark, tables_dir, path)
    return md.load_forest(spark, path)[0]


def isolation_forest_scores(spark, tables_dir):
    featured = _training_features(spark, tables_dir)
    scaled = md.standardize(featured, md.scaler_stats(featured))
    nodes, psi = md.fit_isolation_forest(scaled)
    scored, _ = md.isolation_forest_scores(scaled.select(*POSITION, "scaled"), nodes, psi, prepare=materialize)
    return scored.select(*POSITION, "anomaly", "fraud_score", "is_anomaly")


def classifier_scores(spark, tables_dir):
    """Logistic regression trained on transaction features labelled by the stored alert log
    (a transaction id with a stored alert is label 1), then every transaction scored."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    t = _t(spark, tables_dir)
    # only what the scores need is written; the classifier reads it several times
    featured = materialize(dt.transaction_features(_accepted(spark, tables_dir)).select(*POSITION, "transaction_id", "features"))
    alerted = t.alert_log.select("transaction_id").distinct().withColumn("label", F.lit(1.0))
    labelled = (featured.join(alerted, "transaction_id", "left")
                .withColumn("label", F.coalesce("label", F.lit(0.0)))
                .withColumn("_features_vec", array_to_vector("features")))
    model = LogisticRegression(featuresCol="_features_vec", labelCol="label", maxIter=20).fit(labelled)
    return md.classifier_scores(featured, model).select(*POSITION, "transaction_id", "fraud_score")


def score_with_model_or_rules(spark, tables_dir):
    """Every accepted record scored by the newest usable saved model, or by the rules where none is."""
    scored = dt.with_tiered_score(dt.transaction_features(_accepted(spark, tables_dir)))
    return md.score_with_model_or_rules(scored, _t(spark, tables_dir).saved_models).select(
        *POSITION, "fraud_score", "scored_by")


# ---- learning from investigations -----------------------------------------------------------

def train_fraud_classifier(spark, tables_dir):
    """Runs the retraining job into a new store and returns the model that it saved."""
    store = _store(spark)
    jobs.train_fraud_classifier(spark, tables_dir, store, "retrained")
    return spark.read.parquet(table_path(store, "saved_models")).select(
        "kind", "weights", "intercept", "means", "scales", "training_rows", "frauds", "loss")


def compare_fraud_models(spark, tables_dir):
    """How well each saved model and the rules find the fraud that investigations confirmed."""
    models = _t(spark, tables_dir).saved_models
    return ln.compare_fraud_models(jobs.labelled_ledger(spark, tables_dir), models)


def feature_drift_report(spark, tables_dir):
    """How far the features of new topic records have moved from those of the stored ledger."""
    stored = rc.scored_ledger(_t(spark, tables_dir).card_ledger, materialize)
    return ln.feature_drift_report(stored, dt.transaction_features(_accepted(spark, tables_dir)))
