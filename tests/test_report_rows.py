"""Reports over a few rows at the edges of their periods, with results worked out by hand."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from fraudlens.operators.percentiles import exact_percentiles


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(f"2025-{text}:00").replace(tzinfo=timezone.utc) if text else None


@pytest.fixture(scope="module")
def tables(spark):
    ledger = [("03-02 17:30", 10), ("03-02 18:30", 20), ("03-01 18:00", 30), ("03-01 17:59", 40), ("02-24 00:00", 50),
              ("02-23 23:59", 60)]
    alerts = [("03-02 17:30", 10, "CRITICAL", True, 4), ("03-02 17:00", 20, "HIGH", False, 8),
              ("03-02 16:59", 30, "critical", True, 100), ("03-01 10:00", 40, "CRITICAL", True, None)]
    cases = [("open", "03-01 12:00", None, "03-02 12:00"), ("investigating", "03-02 12:00", None, "03-03 12:00"),
             ("resolved", "02-23 00:00", "02-24 00:00", "02-23 12:00"),
             ("closed", "02-28 00:00", "02-28 12:00", "03-01 00:00"), (None, "02-28 00:00", None, None)]
    return {
        "ledger": spark.createDataFrame([(at(t), Decimal(a)) for t, a in ledger],
                                        "created_at timestamp, amount decimal(15,2)"),
        "alerts": spark.createDataFrame(
            [(at(t), Decimal(a), level, fast, None if ms is None else Decimal(ms)) for t, a, level, fast, ms in alerts],
            "detected_at timestamp, amount decimal(15,2), risk_level string, velocity_triggered boolean, "
            "latency_ms decimal(10,3)"),
        "cases": spark.createDataFrame(
            [(s, at(c), at(r), at(d), False, "low") for s, c, r, d in cases],
            "status string, created_at timestamp, resolved_at timestamp, sla_due_at timestamp, sla_breached boolean, "
            "priority string"),
    }


def test_exact_percentiles_equal_sorted_values(spark):
    rng = random.Random(3)
    groups = {None: [5.0], "one": [rng.choice([-1, 1]) * rng.lognormvariate(3, 4) for _ in range(500)],
              "two": [rng.choice([0.0, 1.0, 1.0, 7.25]) for _ in range(80)], "none": []}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("none", None), ("two", None)]
    got = exact_percentiles(spark.createDataFrame(rows, "k string, v double"), ["k"], F.col("v"), {"a": 0.0, "m": 0.5, "p": 0.95, "z": 1.0})
    found = {r.k: tuple(r)[1:] for r in got.collect()}
    assert set(found) == {None, "one", "two"}
    for k, values in found.items():
        assert values == pytest.approx(np.quantile(groups[k], [0, 0.5, 0.95, 1]).tolist(), rel=1e-12)
