"""Daily rollup and rule outcomes against DuckDB, given the rule hits computed by Spark."""

import pandas as pd

from fraudlens.operators import rules as rl
from fraudlens.plans import queries as q
from fraudlens.sources.tables import read_table
from tests.frames import assert_same_rows, duck_connection

TABLES = ["card_ledger", "alert_log", "fraud_cases", "rule_book"]

DAILY_SQL = """
WITH l AS (SELECT CAST(created_at AS DATE) AS date, count(*) AS total_transactions, sum(amount) AS total_amount,
                  round(avg(amount), 2) AS avg_transaction_amount FROM card_ledger GROUP BY 1),
o AS (SELECT alert_id AS id, bool_or(resolution = 'confirmed_fraud') AS c, bool_or(resolution = 'false_positive') AS f
      FROM fraud_cases WHERE alert_id IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(detected_at AS DATE) AS date, count(*) AS total_alerts,
             count(*) FILTER (WHERE coalesce(o.c, false)) AS confirmed_frauds,
             count(*) FILTER (WHERE coalesce(o.f, false)) AS false_positives,
             sum(amount) AS fraud_amount, avg(CAST(latency_ms AS DOUBLE)) AS avg_lat,
             quantile_cont(CAST(latency_ms AS DOUBLE), 0.95) AS p95_lat,
             count(*) FILTER (WHERE velocity_triggered) AS velocity_violations
      FROM alert_log LEFT JOIN o USING (id) GROUP BY 1),
co AS (SELECT CAST(created_at AS DATE) AS date, count(*) AS cases_opened FROM fraud_cases GROUP BY 1),
cr AS (SELECT CAST(resolved_at AS DATE) AS date, count(*) AS cases_resolved,
              avg(epoch(resolved_at - created_at) / 3600.0) AS hours FROM fraud_cases
       WHERE resolved_at IS NOT NULL GROUP BY 1),
days AS (SELECT date FROM (SELECT date FROM l UNION SELECT date FROM a UNION SELECT date FROM co
                           UNION SELECT date FROM cr) WHERE date IS NOT NULL)
SELECT days.date, coalesce(total_transactions, 0) AS total_transactions, coalesce(total_amount, 0) AS total_amount,
       avg_transaction_amount, coalesce(total_alerts, 0) AS total_alerts,
       coalesce(confirmed_frauds, 0) AS confirmed_frauds, coalesce(false_positives, 0) AS false_positives,
       coalesce(fraud_amount, 0) AS fraud_amount,
       CASE WHEN coalesce(total_transactions, 0) > 0
            THEN round(CAST(coalesce(total_alerts, 0) AS DECIMAL(20, 0)) * 100 / total_transactions, 4)
            ELSE 0 END AS fraud_rate,
       round(avg_lat, 3) AS avg_detection_latency_ms, round(p95_lat, 3) AS p95_detection_latency_ms,
       coalesce(cases_opened, 0) AS cases_opened, coalesce(cases_resolved, 0) AS cases_resolved,
       round(hours, 2) AS avg_resolution_hours, coalesce(velocity_violations, 0) AS velocity_violations
FROM days LEFT JOIN l USING (date) LEFT JOIN a USING (date) LEFT JOIN co USING (date) LEFT JOIN cr USING (date)
"""

OUTCOMES_SQL = """
WITH links AS (
  SELECT a.transaction_id, bool_or(c.resolution = 'confirmed_fraud') AS confirmed,
         bool_or(c.resolution = 'false_positive') AS cleared
  FROM alert_log a JOIN fraud_cases c ON c.alert_id = a.id GROUP BY 1),
per AS (
  SELECT rule_id, count(*) AS total_triggers,
         count(*) FILTER (WHERE coalesce(confirmed, false)) AS true_positives,
         count(*) FILTER (WHERE NOT coalesce(confirmed, false) AND coalesce(cleared, false)) AS false_positives
  FROM hits LEFT JOIN links USING (transaction_id) GROUP BY 1)
SELECT r.id AS rule_id, r.name AS rule_name, coalesce(per.total_triggers, 0) AS total_triggers,
       coalesce(per.true_positives, 0) AS true_positives, coalesce(per.false_positives, 0) AS false_positives
FROM rule_book r LEFT JOIN per ON per.rule_id = r.id
"""


def _with_hits(spark, tables_dir):
    con = duck_connection(tables_dir, TABLES)
    hits = rl.evaluate_rules(read_table(spark, tables_dir, "card_ledger"),
                             read_table(spark, tables_dir, "rule_book")).toPandas()
    con.register("hits", hits)
    return con, hits


def test_daily_rollup(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        got = q.daily_rollup(spark, tables).toPandas()
        con, _ = _with_hits(spark, tables)
        want = con.execute(DAILY_SQL + " ORDER BY days.date").fetchdf()
        assert_same_rows(got.drop(columns=["rule_triggers"]), want, ordered=True)
        ledger_days = con.execute("SELECT transaction_id, CAST(created_at AS DATE) AS d FROM card_ledger").fetchdf()
        counts = (con.execute("SELECT CAST(l.created_at AS DATE) AS d, h.rule_name, count(*) AS n FROM hits h "
                              "JOIN card_ledger l USING (transaction_id) GROUP BY 1, 2").fetchdf())
        assert len(ledger_days) > 0
        counts["d"] = pd.to_datetime(counts["d"]).dt.date
        for row in got.itertuples():
            want_map = {r.rule_name: r.n for r in counts[counts.d == row.date].itertuples()}
            assert dict(row.rule_triggers) == want_map, row.date


def test_rule_outcomes(spark, sf001):
    got = q.rule_outcomes(spark, sf001).toPandas()
    con, _ = _with_hits(spark, sf001)
    assert_same_rows(got, con.execute(OUTCOMES_SQL).fetchdf())
