"""Round trips of the topic writers, the one-pass rule evaluator, and the constraint report."""

import json

import pandas as pd
from pyspark.sql import functions as F

from fraudlens.operators import ingest as ig
from fraudlens.operators import rules as rl
from fraudlens.sources import topic
from fraudlens.sources.tables import read_table

TABLES = ["card_ledger", "alert_log", "card_holders", "fraud_cases", "case_notes", "case_trail", "analysts",
          "rule_book"]


def test_transaction_messages_round_trip(spark, sf001):
    ledger = read_table(spark, sf001, "card_ledger")
    messages = topic.transaction_messages(ledger)
    records = messages.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    parsed = ig.parse_messages(records).select(
        "transaction_id", "card_id", "amount", "event_time", "offset_minutes", "location", "merchant_category")
    want = ledger.select("transaction_id", "card_id", F.col("amount").cast("double").alias("amount"),
                         F.col("timestamp").alias("event_time"), F.lit(0).alias("offset_minutes"), "location",
                         "merchant_category")
    assert parsed.count() == want.count()
    assert parsed.exceptAll(want).count() == 0
    keys = messages.select(F.col("key").cast("string").alias("k")).toPandas()["k"]
    assert list(keys) == list(ledger.select("card_id").toPandas()["card_id"])


def test_alert_messages_carry_every_value(spark, sf001):
    alerts = read_table(spark, sf001, "alert_log").orderBy("id").toPandas()
    for profile in ("v2", "v1"):
        out = topic.alert_messages(read_table(spark, sf001, "alert_log").orderBy("id"), profile).toPandas()
        for (_, row), (key, value) in zip(alerts.iterrows(), out.itertuples(index=False)):
            doc = json.loads(bytes(value).decode("utf-8"))
            assert len(doc) == 13
            assert doc["transaction_id"] == row.transaction_id and doc["risk_level"] == row.risk_level
            assert float(doc["amount"]) == float(row.amount)
            assert float(doc["fraud_score"]) == float(row.fraud_score)
            assert (doc["latency_ms"] is None) == pd.isna(row.latency_ms)
            if profile == "v2":
                assert key is None and doc["detected_at"] is None
            else:
                assert bytes(key).decode() == row.card_id and doc["detected_at"].endswith("Z")


def test_evaluate_rules_equals_each_rule(spark, sf001):
    ledger = read_table(spark, sf001, "card_ledger")
    rules = read_table(spark, sf001, "rule_book")
    hits = rl.evaluate_rules(ledger, rules)
    by_rule = {r.rule_name: r.n for r in hits.groupBy("rule_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = {
        "Burst of charges": rl.rule_high_velocity(ledger, 5, 60).count(),
        "Big ticket": rl.rule_large_amount(ledger, 5000).count(),
        "Small hours": rl.rule_night(ledger, 2, 5).count(),
        "Anonymised network": rl.rule_risky_location(ledger, ["VPN", "TOR", "Proxy"]).count(),
        "Card probing": rl.rule_card_testing(ledger, 2, 3, 10).count(),
        "Model says fraud": rl.rule_model_threshold(ledger, 0.8).count(),
        "Too fast to travel": rl.rule_impossible_travel(ledger, 1000, 2).count(),
        "Night and large": rl.rule_night(ledger, 0, 4).count(),
        "Rapid small": rl.rule_card_testing(ledger, 5, 5, 60).count(),
    }
    assert {k: v for k, v in by_rule.items()} == {k: v for k, v in expected.items() if v}
    assert "Big ticket (strict)" not in by_rule
    assert hits.select("transaction_id", "rule_id").distinct().count() == hits.count()


def test_rules_share_one_scan_and_skip_unusable_parameters(spark, sf0001):
    ledger, rules = read_table(spark, sf0001, "card_ledger"), read_table(spark, sf0001, "rule_book")
    spoilt = rules.withColumn("conditions", F.regexp_replace("conditions", r":\s*\d+(\.\d+)?", ': "many"'))
    assert {r.rule_name for r in rl.evaluate_rules(ledger, spoilt).select("rule_name").distinct().collect()} <= {"Anonymised network"}
    plan = rl.evaluate_rules(ledger, rules)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
