"""Jobs that write: reruns add nothing, retries replace their own batch, outputs are complete."""

import os
from datetime import datetime

from pyspark.sql import functions as F

import pytest

from fraudlens.operators import detector as dt
from fraudlens.plans import jobs, queries
from fraudlens.sources.tables import SCHEMAS, read_table


def test_detect_and_store_is_idempotent(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    first = jobs.detect_and_store(spark, sf0001, store, "b1", alert_topic_dir=os.path.join(scratch_dir, "topic"))
    retry = jobs.detect_and_store(spark, sf0001, store, "b1")
    assert retry == first
    again = jobs.detect_and_store(spark, sf0001, store, "b2")
    assert again["card_holders"] == 0 and again["card_ledger"] == 0 and again["fraud_cases"] == 0
    assert again["alert_log"] == 0 < first["alert_log"]
    alert_log = spark.read.parquet(f"{store}/alert_log")
    assert alert_log.count() == alert_log.select("id").distinct().count() == first["alert_log"]
    assert alert_log.where("detected_on <> to_date(detected_at)").count() == 0
    ledger = spark.read.parquet(f"{store}/card_ledger")
    assert ledger.count() == ledger.select("transaction_id").distinct().count()
    stored = read_table(spark, sf0001, "card_ledger").select("transaction_id")
    assert ledger.join(stored, "transaction_id").count() == 0
    cases = spark.read.parquet(f"{store}/fraud_cases")
    assert cases.count() == cases.select("case_number").distinct().count()
    alerts = spark.read.parquet(f"{store}/alert_log").filter("batch_id = 'b1'")
    assert cases.join(alerts.select(F.col("id").alias("alert_id")), "alert_id").count() == cases.count()


def test_an_amount_beyond_stored_precision_stops_nothing(spark, scratch_dir):
    # made-up payloads, one with an amount that no stored column can hold
    rows = [(b"CARD-A", f'{{"transaction_id":"t{i}","card_id":"CARD-A","amount":{amount},"timestamp":"2025-03-03T03:00:0{i}Z",'
             f'"location":"x","merchant_category":"y"}}'.encode(), "t", 0, i, datetime(2025, 3, 3, 3, 0, i), 0)
            for i, amount in enumerate(["5", "2e16", "7", "1e13", "Infinity", "8", "9", "10", "11"])]
    records = spark.createDataFrame(rows, SCHEMAS["txn_messages"])
    scored = dt.scored_standard(records)
    counts = jobs.store_scored(spark, scored, None, scratch_dir, "one")
    assert (counts["unstorable"], counts["card_ledger"]) == (3, 6)
    kept = spark.read.parquet(f"{scratch_dir}/unstorable")
    assert {r.transaction_id for r in kept.collect()} == {"t1", "t3", "t4"}


def test_strict_ingest_writes_every_record_once(spark, sf0001, scratch_dir):
    records = read_table(spark, sf0001, "txn_messages")
    counts = jobs.ingest_job(spark, records, os.path.join(scratch_dir, "accepted"),
                             os.path.join(scratch_dir, "dead"), strict=True)
    assert counts["accepted"] + counts["dead_letters"] == records.count()
    letters = spark.read.json(os.path.join(scratch_dir, "dead"))
    assert set(letters.columns) >= {"original_message", "error_type", "error_message", "topic", "partition", "offset"}


def test_daily_rollup_rerun_replaces_partitions(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "daily")
    jobs.daily_rollup_job(spark, sf0001, out)
    n = spark.read.parquet(out).count()
    jobs.daily_rollup_job(spark, sf0001, out)
    again = spark.read.parquet(out)
    assert again.count() == n == again.select("date").distinct().count()


def test_case_workflow_outputs(spark, sf0001, scratch_dir):
    jobs.case_workflow(spark, sf0001, scratch_dir)
    cases = spark.read.parquet(os.path.join(scratch_dir, "fraud_cases"))
    stored = read_table(spark, sf0001, "fraud_cases")
    assert cases.count() >= stored.count()
    assert cases.select("id").distinct().count() == cases.count()


def test_appended_rows_are_stored_once_in_the_form_of_the_table(spark, scratch_dir):
    from fraudlens.sources.tables import SCHEMAS

    rows = spark.createDataFrame([("a", "CARD-1", "x"), ("b", "CARD-2", "x")], "id string, card_id string, note string")
    jobs.append_new_rows(rows.limit(1), scratch_dir, "card_holders", key="card_id")
    for _ in range(2):
        jobs.append_new_rows(rows, scratch_dir, "card_holders", key="card_id")
    stored = spark.read.parquet(f"{scratch_dir}/card_holders")
    assert sorted((r.id, r.card_id, r.email) for r in stored.collect()) == [("a", "CARD-1", None), ("b", "CARD-2", None)]
    assert stored.schema.simpleString() == spark.createDataFrame([], SCHEMAS["card_holders"]).schema.simpleString()
