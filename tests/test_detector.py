"""Scores, gate, floor and level on hand-worked feature vectors, in both profiles."""

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.parsing import tenths_text
from fraudlens.operators import detector as dt
from fraudlens.profiles import V1, V2

# count, hour, weekend, deviation, risky place, amount -> v2 raw, v2 (final, level), v1 raw, v1 (final, level)
VECTORS = [
    ("normal", 1, 12, False, 0.0, False, 40, 5, None, 14, None),
    ("at threshold", 5, 12, False, 0.0, False, 40, 25, None, 44, None),
    ("burst of 6", 6, 12, False, 0.0, False, 40, 40, (65, "MEDIUM"), 44, (85, "HIGH")),
    ("burst of 8", 8, 12, False, 0.0, False, 40, 55, (80, "HIGH"), 44, (85, "HIGH")),
    ("burst of 10", 10, 12, False, 0.0, False, 40, 70, (95, "CRITICAL"), 44, (85, "HIGH")),
    ("large amount", 1, 12, False, 0.0, False, 6000, 15, None, 24, None),
    ("on the gate", 1, 5, True, 0.0, True, 40, 50, (50, "LOW"), 41, None),
    ("weekend night", 1, 3, True, 0.0, True, 9000, 78, (78, "HIGH"), 51, None),
    ("exactly critical", 4, 3, False, 2.5, True, 700, 85, (85, "CRITICAL"), 91, (91, "CRITICAL")),
    ("capped", 10, 3, True, 5.0, True, 9000, 98, (98, "CRITICAL"), 100, (100, "CRITICAL")),
]


def _features(spark):
    rows = [(name, c, h, 6 if wk else 2, wk, d, 0.8 if risky else 0.2, min(a / 10000, 1.0))
            for name, c, h, wk, d, risky, a, *_ in VECTORS]
    return spark.createDataFrame(rows, "name string, velocity_count int, hour_of_day int, day_of_week int, "
                                       "is_weekend boolean, amount_deviation double, location_risk double, "
                                       "amount_normalized double")


@pytest.mark.parametrize("profile", [V2, V1])
def test_score_vectors(spark, profile):
    scored = dt.with_tiered_score(_features(spark)) if profile is V2 else dt.with_flat_score(_features(spark))
    got = {r.name: r for r in dt.decide(scored, profile).collect()}
    for name, *_, v2_raw, v2_alert, v1_raw, v1_alert in VECTORS:
        raw, alert = (v2_raw, v2_alert) if profile is V2 else (v1_raw, v1_alert)
        row = got[name]
        assert row.raw_points == raw, name
        assert row.is_alert == (alert is not None), name
        if alert:
            assert (row.final_points, row.risk_level) == alert, name
            assert row.fraud_score == alert[0] / 100


def test_reason_text(spark):
    row = dt.decide(dt.with_tiered_score(_features(spark)), V2).filter("name = 'capped'").first()
    assert row.fraud_reason == ("Velocity violation: 10 txns in 60s; Unusual amount (deviation: 5.0x); "
                                "High-risk location detected; Suspicious transaction time")
    gate = dt.decide(dt.with_tiered_score(_features(spark)), V2).filter("name = 'on the gate'").first()
    assert gate.fraud_reason == "High-risk location detected; Suspicious transaction time"
    fallback = dt.decide(dt.with_tiered_score(_features(spark)), V2).filter("name = 'large amount'").first()
    assert fallback.fraud_reason == "Multiple risk factors detected"


def test_tenths_round_from_exact_binary(spark):
    values = [2.25, 2.45, 2.15, 2.05, 3.35, 4.999, 2.0]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(tenths_text(F.col("x")).alias("t")).collect()]
    assert got == [f"{v:.1f}" for v in values]


def test_hashed_jitter_is_repeatable_and_within_tiers(spark):
    feats = _features(spark).withColumn("transaction_id", F.col("name"))
    a = {r.name: r.raw_points for r in dt.with_tiered_score(feats, jitter="hashed").collect()}
    b = {r.name: r.raw_points for r in dt.with_tiered_score(feats, jitter="hashed").collect()}
    low = {r.name: r.raw_points for r in dt.with_tiered_score(feats).collect()}
    assert a == b
    for name in a:
        assert low[name] <= a[name] <= 98
    assert a["burst of 10"] <= low["burst of 10"] + 15 + 0.0001


def test_exact_rounding_matches_python_on_random_values(spark):
    import random

    from fraudlens.functions.parsing import round_half_even_exact

    rng = random.Random(5)
    # three-decimal amounts (many exact decimal ties) and arbitrary doubles
    amounts = [rng.randint(0, 100_000_000) / 1000 for _ in range(3000)] + [rng.uniform(0, 1e6) for _ in range(1000)]
    deviations = [rng.uniform(2, 5) for _ in range(2000)] + [rng.randint(200, 499) / 100 + 0.05 for _ in range(500)]
    df = spark.createDataFrame([(a,) for a in amounts], "x double")
    got = [r.y for r in df.select(round_half_even_exact(F.col("x"), 2).alias("y")).collect()]
    assert got == [round(a, 2) for a in amounts]
    dv = spark.createDataFrame([(d,) for d in deviations], "x double")
    got_t = [r.t for r in dv.select(tenths_text(F.col("x")).alias("t")).collect()]
    assert got_t == [f"{d:.1f}" for d in deviations]
