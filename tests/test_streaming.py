"""Streams over the topic split into files, read as several micro-batches and across a restart."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fraudlens.operators import detector as dt
from fraudlens.operators import ingest as ig
from fraudlens.operators import velocity as vl
from fraudlens.sources.tables import read_table
from fraudlens.sources.topic import read_record_stream
from fraudlens.profiles import V1
from fraudlens.streaming import jobs as sj

POS = ["topic", "partition", "offset"]


def _split_topic(tables_dir, out_dir, parts):
    table = pq.read_table(f"{tables_dir}/txn_messages.parquet")
    order = pc.sort_indices(table, [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    table = table.take(order)
    size = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _arrive(src, dst, order):
    """Copies a topic file into the watched folder; the file source reads files in modification-time
    order, so each file is stamped after the previous one."""
    shutil.copy(src, dst)
    stamp = 1_800_000_000 + order
    os.utime(dst, (stamp, stamp))


def test_velocity_stream_equals_batch_across_restart(spark, sf0001, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    staged = os.path.join(scratch_dir, "staged")
    _split_topic(sf0001, staged, 6)
    os.makedirs(source)
    files = sorted(os.listdir(staged))
    sink, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for i, f in enumerate(files[:3]):
        _arrive(os.path.join(staged, f), os.path.join(source, f), i)
    sj.start_velocity_state(read_record_stream(spark, source, max_files_per_trigger=1), sink, checkpoint,
                            available_now=True).awaitTermination()
    first = spark.read.parquet(sink).count()
    for i, f in enumerate(files[3:], start=3):
        _arrive(os.path.join(staged, f), os.path.join(source, f), i)
    sj.start_velocity_state(read_record_stream(spark, source, max_files_per_trigger=2), sink, checkpoint,
                            available_now=True).awaitTermination()
    got = spark.read.parquet(sink)
    batch = vl.velocity_by_arrival(ig.ingest_standard(read_table(spark, sf0001, "txn_messages")))
    assert 0 < first < got.count()
    assert got.count() == batch.count() == got.select(*POS).distinct().count()
    diff = (got.select(*POS, "card_id", "velocity_count", F.round("window_total", 6).alias("t"))
            .exceptAll(batch.select(*POS, "card_id", "velocity_count", F.round("window_total", 6).alias("t"))))
    assert diff.count() == 0


def test_stream_detection_equals_batch(spark, sf0001, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    _split_topic(sf0001, source, 4)
    stores, checkpoint = os.path.join(scratch_dir, "stores"), os.path.join(scratch_dir, "ck")
    sj.start_fraud_detection(read_record_stream(spark, source, max_files_per_trigger=1), stores, checkpoint,
                             os.path.join(scratch_dir, "alerts_topic"), available_now=True,
                             tables_dir=sf0001).awaitTermination()
    got = spark.read.parquet(f"{stores}/alerts_out").drop("batch_id")
    want = dt.detect_fraud(read_table(spark, sf0001, "txn_messages"))
    cols = [c for c in want.columns if c not in ("raw_score", "fraud_score", "amount")]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    ledger = spark.read.parquet(f"{stores}/card_ledger")
    assert ledger.count() == ledger.select("transaction_id").distinct().count()
    assert ledger.join(read_table(spark, sf0001, "card_ledger").select("transaction_id"), "transaction_id").count() == 0
    cases = spark.read.parquet(f"{stores}/fraud_cases")
    assert cases.count() == cases.select("case_number").distinct().count()
    assert cases.count() == got.filter(F.col("risk_level").isin("HIGH", "CRITICAL")).count()
    topic = spark.read.parquet(os.path.join(scratch_dir, "alerts_topic"))
    assert topic.count() == got.count()


def test_minute_throughput_is_exact(spark, sf0001):
    got = sj.stream_minute_throughput(spark, sf0001)
    want = (ig.ingest_standard(read_table(spark, sf0001, "txn_messages"))
            .groupBy(F.date_trunc("minute", "broker_time").alias("minute")).count())
    joined = got.join(want, "minute", "full_outer")
    assert joined.filter(F.col("transactions").isNull() | F.col("count").isNull()
                         | (F.col("transactions") != F.col("count"))).count() == 0


def test_read_message_stream_is_the_table(spark, sf0001):
    got = sj.read_message_stream(spark, sf0001)
    want = read_table(spark, sf0001, "txn_messages")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_strict_stream_and_dead_letters(spark, sf0001, scratch_dir):
    source = os.path.join(scratch_dir, "topic")
    _split_topic(sf0001, source, 3)
    out = os.path.join(scratch_dir, "v1")
    sj.start_fraud_detection(read_record_stream(spark, source, max_files_per_trigger=1), out,
                             os.path.join(scratch_dir, "ck1"), os.path.join(scratch_dir, "topic_v1"),
                             available_now=True, profile="v1").awaitTermination()
    sj.start_dead_letters(read_record_stream(spark, source, max_files_per_trigger=1),
                          os.path.join(scratch_dir, "dead"), os.path.join(scratch_dir, "ck2"),
                          available_now=True).awaitTermination()
    got = spark.read.parquet(f"{out}/alerts_out").drop("batch_id")
    want = dt.detect_fraud(read_table(spark, sf0001, "txn_messages"), V1)
    assert got.count() == want.count()
    records = read_table(spark, sf0001, "txn_messages")
    letters = spark.read.json(os.path.join(scratch_dir, "dead"))
    assert letters.count() + ig.ingest_strict(records).count() == records.count()
    keys = spark.read.parquet(os.path.join(scratch_dir, "topic_v1")).filter("key IS NULL").count()
    assert keys == 0


def test_lateness_bound_drops_only_late_rows(spark, sf0001, scratch_dir):
    accepted = ig.ingest_standard(read_record_stream(spark, os.path.join(sf0001, "txn_messages.parquet")))
    windowed = sj.windowed_stream(accepted, lateness_seconds=3600)
    sink = os.path.join(scratch_dir, "late")
    sj.run_to_folder(windowed.select("topic", "partition", "offset", "is_late", "velocity_count"), sink,
                     os.path.join(scratch_dir, "ck"))
    bounded = spark.read.parquet(sink)
    unbounded = sj.stream_late_events(spark, sf0001)
    assert bounded.count() <= unbounded.count()
    dropped = unbounded.join(bounded.select("topic", "partition", "offset"), ["topic", "partition", "offset"],
                             "left_anti")
    assert dropped.filter("NOT is_late").count() == 0


def test_named_stream_query_equals_batch(spark, sf0001):
    got = sj.stream_velocity_state(spark, sf0001)
    want = vl.velocity_by_arrival(ig.ingest_standard(read_table(spark, sf0001, "txn_messages")))
    cols = [*POS, "card_id", "velocity_count"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_idle_cards_lose_their_window(spark, scratch_dir):
    from datetime import datetime, timedelta, timezone

    base = datetime(2025, 3, 3, tzinfo=timezone.utc)

    def record(offset, card, broker_s, event_s):
        # made-up payload for a card seen again after a long pause
        payload = ('{"transaction_id": "%032x", "card_id": "%s", "amount": 10.0, "timestamp": "%s", '
                   '"location": "x", "merchant_category": "grocery"}'
                   % (offset, card, (base + timedelta(seconds=event_s)).strftime("%Y-%m-%dT%H:%M:%SZ")))
        return (bytearray(card.encode()), bytearray(payload.encode()), "t", 0, offset,
                base + timedelta(seconds=broker_s), 0)

    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int")
    source = os.path.join(scratch_dir, "topic")
    os.makedirs(source)
    first = spark.createDataFrame([record(0, "CARD-A", 0, 0), record(1, "CARD-B", 400, 400)], schema)
    second = spark.createDataFrame([record(2, "CARD-A", 401, 30), record(3, "CARD-B", 100, 100)], schema)
    first.coalesce(1).write.parquet(os.path.join(source, "a"))
    second.coalesce(1).write.parquet(os.path.join(source, "b"))
    files = sorted(os.path.join(root, f) for root, _, names in os.walk(source) for f in names
                   if f.endswith(".parquet"))
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    for i, path in enumerate(files):
        _arrive(path, os.path.join(flat, f"part-{i}.parquet"), i)

    def run(idle):
        records = read_record_stream(spark, flat, max_files_per_trigger=1)
        windowed = sj.windowed_stream(ig.ingest_standard(records), idle_seconds=idle)
        sink = os.path.join(scratch_dir, f"out-{idle}")
        sj.run_to_folder(windowed.select("offset", "velocity_count"), sink, os.path.join(scratch_dir, f"ck-{idle}"))
        return {r.offset: r.velocity_count for r in spark.read.parquet(sink).collect()}

    assert run(None)[2] == 2
    evicting = run(300)
    assert evicting[2] == 1
    # the record that arrives behind all earlier ones gets its row too
    assert set(evicting) == {0, 1, 2, 3}


def test_running_metrics_average_the_last_hundred_alerts_over_batches(spark):
    from datetime import datetime

    totals = spark.createDataFrame([(200, 80, 5, 0), (50, 40, 1, 1), (10, 0, 0, 2)],
                                   "transactions long, alerts long, violations long, batch_id int")
    rows = [(datetime(2025, 3, 3), 0, i, 1.0 if i < 80 else 3.0, int(i >= 80)) for i in range(120)]
    latencies = spark.createDataFrame(rows, "broker_time timestamp, partition int, offset long, latency_ms double, "
                                            "batch_id int")
    got = [tuple(r) for r in sj.running_metrics(totals, latencies).collect()]
    assert got == [(0, 200, 80, 5, 1.0, 40.0), (1, 250, 120, 6, 1.8, 48.0), (2, 260, 120, 6, 1.8, 46.15)]


def test_rejected_records_are_counted_across_restarts(spark, sf0001, scratch_dir):
    source, staged = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "staged")
    files = _split_topic(sf0001, staged, 8)
    os.makedirs(source)
    totals = []
    for i, path in enumerate(files):
        _arrive(path, os.path.join(source, f"part-{i}.parquet"), i)
        if i % 4 == 3:
            sj.start_rejected_counts(read_record_stream(spark, source, max_files_per_trigger=1), scratch_dir,
                                     os.path.join(scratch_dir, "state"), available_now=True).awaitTermination()
            totals.append(sj.rejected_records(spark, scratch_dir).agg(F.sum("rejected")).first()[0])
    records = read_table(spark, sf0001, "txn_messages")
    assert 0 < totals[0] < totals[1] == ig.rejected_count(records).first()["rejected"]
    routed = ig.route_errors(records)
    not_json = routed.filter("error_type = 'JSONDecodeError'").groupBy(F.date_trunc("hour", "broker_time").alias("hour")).count()
    counted = sj.rejected_records(spark, scratch_dir)
    assert counted.count() == counted.select("hour", "error").distinct().count()
    assert (counted.filter("error = 'Invalid JSON'").select("hour", "rejected").exceptAll(not_json).count() == 0
            == not_json.exceptAll(counted.filter("error = 'Invalid JSON'").select("hour", "rejected")).count())


def test_alerts_go_to_a_broker_topic_by_option(spark, monkeypatch):
    from fraudlens.plans import jobs
    from fraudlens.sources import topic

    sent = []
    monkeypatch.setattr(topic, "write_messages", lambda messages, path, name, kafka: sent.append((messages.count(), name, kafka)))
    options = {"kafka.bootstrap.servers": "broker:9092"}
    jobs.publish_alerts(spark.range(3), "fraud-alerts", "one", options)
    assert sent == [(3, "fraud-alerts", options)]


def test_running_metrics_compute_each_batch_once(spark, scratch_dir):
    from datetime import datetime

    seen = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    now = datetime(2025, 3, 3)
    rows = [("t", 0, i, now, f"{i}", "CARD-1", 10.0, now, 0, "x", "grocery", i + 1, 10.0 * (i + 1), 10.0, False) for i in range(9)]
    batch = spark.createDataFrame(rows, sj.WINDOW_OUT)
    sj.running_metrics_writer(scratch_dir)(batch.mapInArrow(count_rows, batch.schema), 0)
    totals = spark.read.parquet(f"{scratch_dir}/totals").first()
    assert (totals.transactions, totals.violations) == (9, 4)
    assert seen.value == 9
