"""Jobs that write: batch detect-and-store, ingest, case workflow, daily rollup, model training.

Stored tables live as Parquet folders ``<store_dir>/<table>``. Writes are retry-safe: each run
names a ``batch_id`` and overwrites only that partition (dynamic partition overwrite), and
inserts anti-join against the base tables and the *other* batches, so a retried batch replaces
its own rows instead of seeing them as already stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens.operators import cases as cs
from fraudlens.operators import detector as dt
from fraudlens.operators import ingest as ig
from fraudlens.operators import learning as ln
from fraudlens.operators import models as md
from fraudlens.operators import recovery as rc
from fraudlens.operators import rules as rl
from fraudlens.operators import stores as st
from fraudlens.profiles import V2
from fraudlens.session import materialize, prepare_session
from fraudlens.sources import topic
from fraudlens.sources.tables import SCHEMAS, read_table, table_path

BATCH_TABLES = ["card_holders", "card_ledger", "alert_log", "fraud_cases"]


def _write_batch(df: DataFrame, path: str, batch_id: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _written(spark: SparkSession, store_dir: str, name: str, columns: str | None = None) -> DataFrame:
    """All rows that jobs have written to a store, with their ``batch_id``; none before the first write."""
    schema = (columns or SCHEMAS[name]) + ", batch_id string"
    try:
        return spark.read.schema(schema).parquet(f"{store_dir}/{name}").select(*_names(schema))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new_rows(rows: DataFrame, store_dir: str, name: str, key: str = "id", by_day_of: str | None = None) -> None:
    """Appends ``rows`` to a stored table, except those whose ``key`` it holds already.

    A rerun appends nothing. Columns of the table that ``rows`` lack are null, others are left out. With
    ``by_day_of`` the table is partitioned by the UTC date of that column.
    """
    known = materialize(_written(rows.sparkSession, store_dir, name).select(key), "stored-keys")
    fields = StructType.fromDDL(SCHEMAS[name])
    new = rows.join(known, key, "left_anti").select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    if by_day_of:
        new = new.withColumn("day", F.to_date(by_day_of))
    new.write.mode("append").partitionBy(*(["day"] if by_day_of else [])).parquet(f"{store_dir}/{name}")


def _names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).fieldNames()


def _stored(spark: SparkSession, tables_dir: str | None, store_dir: str, name: str, batch_id: str) -> DataFrame:
    """Base table (when ``tables_dir`` is given) plus rows written by batches other than ``batch_id``."""
    written = _written(spark, store_dir, name).filter(F.col("batch_id") != batch_id).drop("batch_id")
    return read_table(spark, tables_dir, name).unionByName(written) if tables_dir else written


def _batch_rows(spark: SparkSession, store_dir: str, name: str, batch_id: str) -> int:
    return _written(spark, store_dir, name).filter(F.col("batch_id") == batch_id).count()


def _append_alerts(spark: SparkSession, alert_rows: DataFrame, store_dir: str, batch_id: str) -> None:
    """Appends the alerts whose id is not stored yet, by day of detection.

    An id names the source record, so neither a retry nor another batch stores an alert twice.
    """
    known = materialize(_written(spark, store_dir, "alert_log").select("id"), "stored-alert-ids")
    (alert_rows.join(known, "id", "left_anti").withColumn("batch_id", F.lit(batch_id))
     .withColumn("detected_on", F.to_date("detected_at")).write.mode("append").partitionBy("detected_on")
     .parquet(f"{store_dir}/alert_log"))


def detect_and_store(spark: SparkSession, tables_dir: str, store_dir: str, batch_id: str,
                     records: DataFrame | None = None, alert_topic_dir: str | None = None) -> dict[str, int]:
    """Ingest, detect with the deployed profile and merge into the stores; returns row counts."""
    prepare_session(spark)
    records = records if records is not None else read_table(spark, tables_dir, "txn_messages")
    scored = materialize(dt.scored_standard(records, prepare=materialize), "scored")
    _write_batch(dt.alerts_of(scored), f"{store_dir}/alerts_out", batch_id)
    counts = store_scored(spark, scored, tables_dir, store_dir, batch_id, alert_topic_dir)
    counts["rejected"] = records.count() - scored.count()
    return counts


def publish_alerts(messages: DataFrame, alert_topic: str, batch_id: str, kafka: dict[str, str] | None = None) -> None:
    """Sends a batch's alert messages to a Kafka topic, or writes them as its partition of a folder.

    The folder holds each message once. A Kafka topic gets a batch's messages again if the batch is retried.
    """
    if kafka is not None:
        topic.write_messages(messages, "", alert_topic, kafka=kafka)
    else:
        _write_batch(messages, alert_topic, batch_id)


def store_scored(spark: SparkSession, scored: DataFrame, tables_dir: str | None, store_dir: str, batch_id: str,
                 alert_topic_dir: str | None = None, kafka: dict[str, str] | None = None) -> dict[str, int]:
    """Merges scored rows (accepted rows with ``is_alert`` and the final score) into the stores.

    New cards, first-seen transactions, every alert and a numbered case per new HIGH or
    CRITICAL alert are written to the partition ``batch_id`` of each table under
    ``store_dir``; inserts anti-join against the base tables in ``tables_dir`` (when given) and
    against other batches, so rewriting the same batch replaces its rows. Rows whose amount does
    not fit the stored precision are kept apart in ``unstorable`` and counted; they stop nothing.
    With ``kafka`` options ``alert_topic_dir`` names a topic instead of a folder.
    """
    fits = F.coalesce(st.stored_amount(F.col("amount")).isNotNull(), F.lit(False))
    _write_batch(scored.filter(~fits).select("topic", "partition", "offset", "transaction_id", "card_id", "amount"),
                 f"{store_dir}/unstorable", batch_id)
    holders = _stored(spark, tables_dir, store_dir, "card_holders", batch_id)
    ledger = _stored(spark, tables_dir, store_dir, "card_ledger", batch_id)
    cases = _stored(spark, tables_dir, store_dir, "fraud_cases", batch_id)
    new_cards = st.card_holder_rows(st.register_new_cards(scored, holders))
    new_txns = st.ledger_rows(st.store_new_transactions(scored, ledger))
    alert_rows = st.alert_log_rows(st.append_alerts(scored.filter("is_alert"))).persist()
    try:
        auto = cs.open_auto_cases(alert_rows, cases)
        numbers = cs.case_numbers(auto, cases)
        new_cases = stored_cases(auto, numbers)
        _write_batch(new_cards, f"{store_dir}/card_holders", batch_id)
        _write_batch(new_txns, f"{store_dir}/card_ledger", batch_id)
        _append_alerts(spark, alert_rows, store_dir, batch_id)
        _write_batch(new_cases, f"{store_dir}/fraud_cases", batch_id)
        if alert_topic_dir:
            publish_alerts(topic.alert_messages(alert_rows, "v2"), alert_topic_dir, batch_id, kafka)
        counts = {name: _batch_rows(spark, store_dir, name, batch_id) for name in BATCH_TABLES}
        return counts | {"unstorable": scored.filter(~fits).count()}
    finally:
        alert_rows.unpersist()


def stored_cases(auto: DataFrame, numbers: DataFrame) -> DataFrame:
    """Automatic cases and their numbers as rows of ``fraud_cases``."""
    return auto.join(numbers, "alert_id").select(
        st.stable_id(F.lit("case"), F.col("alert_id")).alias("id"), "case_number", "title", "description",
        "alert_id", "customer_id", "card_id", "priority", "status", "category", "total_amount",
        "potential_loss", F.lit(0).cast("decimal(15,2)").alias("recovered_amount"),
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("assigned_to", "string"), ("assigned_at", "timestamp"), ("escalated_to", "string"),
            ("escalated_at", "timestamp"), ("resolution", "string"), ("resolution_notes", "string"),
            ("resolved_by", "string"), ("resolved_at", "timestamp"))],
        "sla_due_at", F.lit(False).alias("sla_breached"), "created_at", F.col("created_at").alias("updated_at"))


def ingest_job(spark: SparkSession, records: DataFrame, accepted_dir: str, dead_letter_dir: str | None = None,
               strict: bool = False) -> dict[str, int]:
    """Writes accepted rows as a new table; the strict profile also writes dead letters as JSON text.
    The output folders must not exist yet."""
    prepare_session(spark)
    if strict:
        accepted, letters = ig.ingest_strict_split(records)
        accepted.write.parquet(accepted_dir)
        if dead_letter_dir:
            letters.select(F.to_json(F.struct(*letters.columns)).alias("value")).write.text(dead_letter_dir)
        return {"accepted": spark.read.parquet(accepted_dir).count(),
                "dead_letters": spark.read.text(dead_letter_dir).count() if dead_letter_dir else 0}
    ig.ingest_standard(records).write.parquet(accepted_dir)
    accepted = spark.read.parquet(accepted_dir).count()
    return {"accepted": accepted, "rejected": records.count() - accepted}


def retry_dead_letters(spark: SparkSession, tables_dir: str, store_dir: str, batch_id: str) -> dict[str, int]:
    """Retries every dead letter and returns the number per outcome.

    Recovered transactions go to the ledger store, all other letters stay in ``dead_letters``, and
    ``retried`` keeps each letter's outcome. A rerun of the same batch replaces its own rows; another
    batch finds the recovered transactions stored, and keeps only letters that no batch has recovered
    or kept.
    """
    prepare_session(spark)
    letters = read_table(spark, tables_dir, "dead_letters")
    ledger = _stored(spark, tables_dir, store_dir, "card_ledger", batch_id)
    retried = materialize(rc.retry_dead_letters(letters, ledger, materialize), "retried-letters")
    _write_batch(rc.recovered_ledger_rows(retried), f"{store_dir}/card_ledger", batch_id)
    other_batch = F.col("batch_id") != batch_id
    settled = materialize(
        _written(spark, store_dir, "dead_letters").filter(other_batch).select("id")
        .union(_written(spark, store_dir, "retried", "id string, outcome string")
               .filter(other_batch & (F.col("outcome") == "recovered")).select("id")), "settled-letters")
    _write_batch(letters.join(retried.filter("outcome <> 'recovered'").select("id"), "id", "left_semi")
                 .join(settled, "id", "left_anti"), f"{store_dir}/dead_letters", batch_id)
    _write_batch(retried, f"{store_dir}/retried", batch_id)
    return {row["outcome"]: row["count"] for row in retried.groupBy("outcome").count().collect()}


def rescore_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Writes the detector's decision on every valid ledger row to a new folder; counts those and the rows left out."""
    prepare_session(spark)
    ledger = read_table(spark, tables_dir, "card_ledger")
    rc.rescore_ledger(ledger, materialize).write.parquet(out_dir)
    scored = spark.read.parquet(out_dir).count()
    return {"scored": scored, "left_out": ledger.count() - scored}


def refresh_card_holders(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes the merged card-holder snapshot as a new table."""
    prepare_session(spark)
    ledger, alerts, holders = (read_table(spark, tables_dir, n) for n in ("card_ledger", "alert_log", "card_holders"))
    st.refresh_card_holders(holders, st.customer_profiles(ledger, alerts)).write.parquet(out_dir)


def refresh_rule_counters(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes the rule table with fresh trigger and outcome counters as a new table."""
    prepare_session(spark)
    ledger, alerts, cases, rules = (read_table(spark, tables_dir, n) for n in (
        "card_ledger", "alert_log", "fraud_cases", "rule_book"))
    outcomes = rl.rule_outcomes(rl.evaluate_rules(ledger, rules), rules, alerts, cases)
    st.refresh_rule_counters(rules, outcomes).write.parquet(out_dir)


def case_workflow(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Replays the command log: writes the case snapshot to a new table under ``out_dir`` and appends
    its comments and audit rows."""
    prepare_session(spark)
    cases = read_table(spark, tables_dir, "fraud_cases")
    commands = read_table(spark, tables_dir, "case_commands")
    analysts = read_table(spark, tables_dir, "analysts")
    applied = cs.applied_commands(cases, commands)
    cs.merge_commands(cases, applied).write.parquet(f"{out_dir}/fraud_cases")
    append_comments(cs.add_case_comments(cases, commands, analysts), out_dir)
    append_case_activity(cs.case_activity_log(cases, commands, analysts), out_dir)


def append_comments(comments: DataFrame, store_dir: str) -> None:
    """Appends comment commands to ``case_notes``, each once."""
    append_new_rows(comments.withColumn("id", st.stable_id(F.lit("note"), F.col("seq")))
                    .withColumn("updated_at", F.col("created_at")), store_dir, "case_notes")


def append_case_activity(trail: DataFrame, store_dir: str) -> None:
    """Appends audit rows to ``case_trail``, each once."""
    append_new_rows(trail.withColumn("id", st.stable_id(F.lit("trail"), F.col("seq"), F.col("action"))), store_dir, "case_trail")


def daily_rollup_job(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Writes the daily table, one partition per date, replacing the dates it recomputes."""
    prepare_session(spark)
    ledger = read_table(spark, tables_dir, "card_ledger")
    rules = read_table(spark, tables_dir, "rule_book")
    hits = rl.evaluate_rules(ledger, rules, carry=["created_at"])
    rollup = st.daily_rollup(ledger, read_table(spark, tables_dir, "alert_log"),
                             read_table(spark, tables_dir, "fraud_cases"), hits)
    (rollup.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
     .parquet(out_dir))


def train_and_save_forest(spark: SparkSession, tables_dir: str, path: str, trees: int = 100,
                          contamination: float = 0.05, seed: int = 42) -> float:
    """Trains the scaler and forest on transaction features and saves them; returns the offset."""
    prepare_session(spark)
    records = read_table(spark, tables_dir, "txn_messages")
    accepted = materialize(ig.ingest_standard(records))
    featured = materialize(dt.transaction_features(accepted)
                           .select("topic", "partition", "offset", "features"))
    stats = md.scaler_stats(featured)
    scaled = md.standardize(featured, stats)
    nodes, psi = md.fit_isolation_forest(scaled, trees=trees, seed=seed)
    nodes = nodes.persist()
    _, offset = md.isolation_forest_scores(scaled, nodes, psi, contamination)
    md.save_forest(nodes, stats, psi, offset, path)
    nodes.unpersist()
    return offset


def labelled_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, rule score and label of the stored transactions whose outcome is known, written once."""
    scored = rc.scored_ledger(read_table(spark, tables_dir, "card_ledger"), materialize)
    labelled = ln.labelled_transactions(scored.select("transaction_id", "features", "raw_score"),
                                        read_table(spark, tables_dir, "alert_log"),
                                        read_table(spark, tables_dir, "fraud_cases"))
    return materialize(labelled, "labelled-ledger")


def train_fraud_classifier(spark: SparkSession, tables_dir: str, store_dir: str, version: str) -> int:
    """Learns a classifier from investigated transactions and adds it to the table ``saved_models`` of ``store_dir``.

    Returns the number of models saved: none unless both fraud and legitimate transactions are known.
    The row also keeps how many of each it learnt from, and the loss reached.
    """
    prepare_session(spark)
    model = ln.fit_fraud_classifier(labelled_ledger(spark, tables_dir)).select(
        F.expr("uuid()").alias("id"), F.lit(version).alias("version"), "*", F.current_timestamp().alias("saved_at"))
    rows = model.collect()
    spark.createDataFrame(rows, model.schema).coalesce(1).write.mode("append").parquet(table_path(store_dir, "saved_models"))
    return len(rows)
