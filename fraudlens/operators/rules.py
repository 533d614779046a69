"""Fraud rules over stored transactions, and their outcomes.

Each rule is a filter or a windowed count over ``card_ledger``. ``evaluate_rules`` reads the
rule table (a small configuration table, collected to build the plan), turns every active rule
into Column expressions or a windowed sub-plan, and unions the hits.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.geo import coordinates, haversine_km
from fraudlens.operators.velocity import trailing_window, with_halo

SECOND_US = 1_000_000
DEFAULT_TERMS = ("VPN", "TOR", "Proxy")


def _high_velocity(ledger: DataFrame, count_threshold: int, window_seconds: int) -> DataFrame:
    rows = ledger.filter(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull())
    counted = trailing_window(rows, ["card_id"], F.unix_micros("timestamp"), [F.col("transaction_id")],
                              window_seconds * SECOND_US, prefix="velocity_")
    return counted.filter(F.col("velocity_count") > count_threshold)


def rule_high_velocity(ledger: DataFrame, count_threshold: int = 5, window_seconds: int = 60) -> DataFrame:
    return _high_velocity(ledger, count_threshold, window_seconds).select("transaction_id", "card_id",
                                                                          "velocity_count")


def large_amount_hit(min_amount: float = 5000) -> Column:
    return F.col("amount") > F.lit(min_amount)


def rule_large_amount(ledger: DataFrame, min_amount: float = 5000) -> DataFrame:
    return ledger.filter(large_amount_hit(min_amount)).select("transaction_id", "amount")


def night_hit(start_hour: int = 2, end_hour: int = 5) -> Column:
    return F.hour("timestamp").between(start_hour, end_hour)


def rule_night(ledger: DataFrame, start_hour: int = 2, end_hour: int = 5) -> DataFrame:
    return ledger.filter(night_hit(start_hour, end_hour)).select(
        "transaction_id", F.hour("timestamp").alias("hour_of_day"))


def matched_term(terms: Sequence[str] = DEFAULT_TERMS) -> Column:
    """The first listed term found in the location, ignoring case; null when none."""
    lowered = F.lower("location")
    expr = F.lit(None).cast("string")
    for term in reversed(list(terms)):
        expr = F.when(lowered.contains(term.lower()), F.lit(term)).otherwise(expr)
    return expr


def rule_risky_location(ledger: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    return (ledger.withColumn("matched_term", matched_term(terms)).filter(F.col("matched_term").isNotNull())
            .select("transaction_id", "location", "matched_term"))


def _card_testing(ledger: DataFrame, max_amount: float, min_count: int, window_minutes: int) -> DataFrame:
    small = ledger.filter((F.col("amount") < F.lit(max_amount)) & F.col("card_id").isNotNull()
                          & F.col("timestamp").isNotNull())
    counted = trailing_window(small, ["card_id"], F.unix_micros("timestamp"), [F.col("transaction_id")],
                              window_minutes * 60 * SECOND_US, prefix="small_")
    return counted.filter(F.col("small_count") >= min_count)


def rule_card_testing(ledger: DataFrame, max_amount: float = 2, min_count: int = 3,
                      window_minutes: int = 10) -> DataFrame:
    return _card_testing(ledger, max_amount, min_count, window_minutes).select("transaction_id", "card_id",
                                                                               "small_count")


def model_threshold_hit(min_score: float = 0.8) -> Column:
    return F.col("fraud_score") > F.lit(min_score)


def rule_model_threshold(ledger: DataFrame, min_score: float = 0.8) -> DataFrame:
    return ledger.filter(model_threshold_hit(min_score)).select("transaction_id", "fraud_score")


def _impossible_travel(ledger: DataFrame, max_speed_kmh: float, window_hours: float,
                       bucket_hours: float | None = None) -> DataFrame:
    window_us = int(window_hours * 3600 * SECOND_US)
    bucket_us = max(int((bucket_hours or 12 * window_hours) * 3600 * SECOND_US), window_us, 1)
    lat, lng = coordinates(F.col("location"))
    located = (ledger.filter(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull())
               .withColumns({"_lat": lat, "_lng": lng}).filter(F.col("_lat").isNotNull()))
    order = Window.partitionBy("card_id", "_b").orderBy("_t", "transaction_id")
    paired = with_halo(located, F.unix_micros("timestamp"), bucket_us, window_us).select(
        "*", *[F.lag(c).over(order).alias(f"_prev{c}") for c in ("transaction_id", "_lat", "_lng", "_t")])
    gap = (F.col("_t") - F.col("_prev_t")) / F.lit(3_600_000_000.0)
    dist = haversine_km(F.col("_prev_lat"), F.col("_prev_lng"), F.col("_lat"), F.col("_lng"))
    return (paired.filter(~F.col("_halo") & F.col("_prevtransaction_id").isNotNull())
            .withColumns({"distance_km": dist, "gap_hours": gap})
            .filter((F.col("gap_hours") <= window_hours)
                    & (F.col("distance_km") > F.lit(max_speed_kmh) * F.col("gap_hours"))))


def rule_impossible_travel(ledger: DataFrame, max_speed_kmh: float = 1000, window_hours: float = 2,
                           bucket_hours: float | None = None) -> DataFrame:
    """Rows too far from the card's previous located row for the time between them.

    Only a previous row within ``window_hours`` can make a hit, so rows are bucketed by time
    and the last ``window_hours`` of each bucket is copied into the next; ``lag`` inside a
    (card, bucket) partition then finds every previous row that matters.
    """
    return _impossible_travel(ledger, max_speed_kmh, window_hours, bucket_hours).select(
        "transaction_id", F.col("_prevtransaction_id").alias("prev_transaction_id"), "distance_km", "gap_hours")


def _params(conditions: str | None) -> dict:
    try:
        value = json.loads(conditions or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _numbers(params: dict, *keys: str) -> bool:
    """Whether all these parameters are numbers; a rule without them is skipped."""
    return all(isinstance(params.get(k), (int, float)) and not isinstance(params[k], bool) for k in keys)


class CardWindows:
    """What the rules need to know of a card's earlier rows, for several windows in one sorted pass.

    Rows lie in time buckets of four times the longest window, which has at most ``longest_us``
    microseconds, with the last part of each bucket copied into the next. Rows without a card or a
    time take no part in any window and are spread over many buckets.
    """

    def __init__(self, ledger: DataFrame, longest_us: int):
        bucket_us = 4 * max(longest_us, 15 * 60 * SECOND_US)
        self.placed = F.col("card_id").isNotNull() & F.col("_t").isNotNull()
        timed = ledger.withColumn("_t", F.unix_micros("timestamp"))
        start = F.col("_t") - F.pmod("_t", F.lit(bucket_us))
        near_end = F.col("_t") >= start + F.lit(bucket_us - longest_us)
        buckets = (F.when(~self.placed, F.array(F.xxhash64("transaction_id")))
                   .when(near_end, F.array(start, start + F.lit(bucket_us))).otherwise(F.array(start)))
        self.rows = timed.withColumn("_b", F.explode(buckets)).withColumn("_own", ~self.placed | (F.col("_b") <= F.col("_t")))
        self.card = Window.partitionBy("card_id", "_b")
        self.in_order = self.card.orderBy("_t", "transaction_id")

    def count(self, counts: Column, window_us: int) -> Column:
        """Rows of the card that match ``counts`` in the window up to each row, itself included."""
        one = F.when(counts, 1).otherwise(0)
        so_far = F.sum(one).over(self.in_order.rowsBetween(Window.unboundedPreceding, 0))
        too_old = F.sum(one).over(self.card.orderBy("_t").rangeBetween(Window.unboundedPreceding, -window_us - 1))
        return so_far - F.coalesce(too_old, F.lit(0))

    def previous(self, value: Column) -> Column:
        """The last value of the card before each row that is not null."""
        return F.last(value, ignorenulls=True).over(self.in_order.rowsBetween(Window.unboundedPreceding, -1))


def _row_hit(kind: str, p: dict) -> Column | None:
    """The condition of a rule that looks at one row only; none for other rules."""
    if kind == "amount" and _numbers(p, "min_amount"):
        return large_amount_hit(p["min_amount"])
    if kind == "time" and _numbers(p, "start_hour", "end_hour"):
        return night_hit(int(p["start_hour"]), int(p["end_hour"]))
    if kind == "location" and isinstance(p.get("countries"), list):
        return matched_term([str(t) for t in p["countries"]]).isNotNull()
    if kind == "ml_threshold" and _numbers(p, "min_score"):
        return model_threshold_hit(p["min_score"])
    return None


def _window_us(kind: str, p: dict) -> int | None:
    """The length of the window of a rule that looks at a card's earlier rows; none for other rules."""
    if kind == "velocity" and _numbers(p, "count_threshold", "window_seconds"):
        return int(p["window_seconds"]) * SECOND_US
    if kind == "pattern" and _numbers(p, "max_amount", "min_count", "window_minutes"):
        return int(p["window_minutes"]) * 60 * SECOND_US
    if kind == "location" and _numbers(p, "max_speed_kmh", "window_hours"):
        return int(p["window_hours"] * 3600 * SECOND_US)
    return None


def _window_hit(kind: str, p: dict, windows: CardWindows, window_us: int) -> Column:
    if kind == "velocity":
        return windows.count(windows.placed, window_us) > int(p["count_threshold"])
    if kind == "pattern":
        small = F.col("amount") < F.lit(p["max_amount"])
        return small & (windows.count(small, window_us) >= int(p["min_count"]))
    lat, lng = coordinates(F.col("location"))
    before = windows.previous(F.when(lat.isNotNull(), F.struct(lat.alias("lat"), lng.alias("lng"), F.col("_t").alias("t"))))
    hours = (F.col("_t") - before["t"]) / F.lit(3_600_000_000.0)
    distance = haversine_km(before["lat"], before["lng"], lat, lng)
    return lat.isNotNull() & (hours <= p["window_hours"]) & (distance > F.lit(p["max_speed_kmh"]) * hours)


def evaluate_rules(ledger: DataFrame, rules: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (transaction, active rule) hit, with the rule's action, weight and priority.

    The ledger is read once, whatever the number of rules. Rules with windows share one shuffle and
    sort by card and time. A rule whose parameters are missing or of the wrong kind is skipped.
    ``carry`` names further columns of the transaction to return with each hit.
    """
    active = rules.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "id", "name", "rule_type", "conditions", "action", "risk_weight", "priority").collect()
    judged = [(rule, _params(rule["conditions"])) for rule in active]
    lengths = {rule["id"]: _window_us(rule["rule_type"], p) for rule, p in judged if _row_hit(rule["rule_type"], p) is None}
    lengths = {rule_id: length for rule_id, length in lengths.items() if length is not None}
    rows = ledger.select(*dict.fromkeys(["transaction_id", "card_id", "timestamp", "amount", "location", "fraud_score", *carry]))
    windows = CardWindows(rows, max(lengths.values())) if lengths else None
    hits = {}
    for rule, p in judged:
        hit = _row_hit(rule["rule_type"], p)
        if hit is None and rule["id"] in lengths:
            hit = windows.placed & _window_hit(rule["rule_type"], p, windows, lengths[rule["id"]])
        if hit is not None:
            hits[f"_hit{len(hits)}"] = (hit, F.struct(
                F.lit(rule["id"]).alias("rule_id"), F.lit(rule["name"]).alias("rule_name"), F.lit(rule["action"]).alias("action"),
                F.lit(rule["risk_weight"]).cast("decimal(5,2)").alias("risk_weight"),
                F.lit(rule["priority"]).cast("int").alias("priority")))
    flagged = (windows.rows if windows else rows.withColumn("_own", F.lit(True))).select(
        "transaction_id", *carry, "_own", *[hit.alias(name) for name, (hit, _) in hits.items()])
    found = F.array(*[F.when(F.col(name), rule) for name, (_, rule) in hits.items()]) if hits else F.expr(
        "CAST(array() AS array<struct<rule_id: string, rule_name: string, action: string, risk_weight: decimal(5,2), priority: int>>)")
    return (flagged.filter("_own").select("transaction_id", *carry, F.explode(F.array_compact(found)).alias("r"))
            .select("transaction_id", "r.*", *carry))


def rule_decisions(hits: DataFrame) -> DataFrame:
    """One decision per transaction with hits: that of the rule with the lowest priority number.

    Ties go to the greater weight, then to the smaller rule id. A rule without a priority counts
    as 100, one without a weight as 1.
    """
    weight = F.coalesce(F.col("risk_weight"), F.lit(1).cast("decimal(5,2)"))
    rank = F.struct(F.coalesce(F.col("priority"), F.lit(100)), -weight, F.col("rule_id"))
    return (hits.groupBy("transaction_id").agg(
        F.min_by(F.struct("action", "rule_id", "rule_name"), rank).alias("first"),
        F.count(F.lit(1)).alias("hits"), F.sum(weight).cast("decimal(15,2)").alias("total_weight"))
        .select("transaction_id", "first.*", "hits", "total_weight"))


def case_outcomes_by_transaction(alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """Per transaction id: whether a linked case was confirmed as fraud or cleared."""
    linked = (alerts.select(F.col("id").alias("alert_id"), "transaction_id")
              .join(cases.select("alert_id", "resolution").filter(F.col("alert_id").isNotNull()), "alert_id"))
    return linked.groupBy("transaction_id").agg(
        F.max(F.col("resolution") == "confirmed_fraud").alias("confirmed"),
        F.max(F.col("resolution") == "false_positive").alias("cleared"))


def rule_outcomes(hits: DataFrame, rules: DataFrame, alerts: DataFrame, cases: DataFrame) -> DataFrame:
    outcome = case_outcomes_by_transaction(alerts, cases)
    per_rule = (hits.join(outcome, "transaction_id", "left").groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("total_triggers"),
        F.count_if(F.coalesce(F.col("confirmed"), F.lit(False))).alias("true_positives"),
        F.count_if(~F.coalesce(F.col("confirmed"), F.lit(False)) & F.coalesce(F.col("cleared"), F.lit(False)))
        .alias("false_positives")))
    return (rules.select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name"))
            .join(per_rule, "rule_id", "left")
            .select("rule_id", "rule_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_triggers", "true_positives", "false_positives")]))


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the rules
# at their default parameters.
RULE_LARGE_AMOUNT_SQL = "SELECT transaction_id, amount FROM card_ledger WHERE amount > 5000"

RULE_NIGHT_SQL = """
SELECT transaction_id, hour("timestamp") AS hour_of_day FROM card_ledger WHERE hour("timestamp") BETWEEN 2 AND 5
"""

RULE_MODEL_THRESHOLD_SQL = "SELECT transaction_id, fraud_score FROM card_ledger WHERE fraud_score > 0.8"

RULE_RISKY_LOCATION_SQL = """
SELECT transaction_id, location,
       CASE WHEN contains(lower(location), 'vpn') THEN 'VPN' WHEN contains(lower(location), 'tor') THEN 'TOR'
            ELSE 'Proxy' END AS matched_term
FROM card_ledger
WHERE contains(lower(location), 'vpn') OR contains(lower(location), 'tor') OR contains(lower(location), 'proxy')
"""

RULE_HIGH_VELOCITY_SQL = """
SELECT r.transaction_id, r.card_id, count(*) AS velocity_count
FROM card_ledger r JOIN card_ledger j ON j.card_id = r.card_id
 AND ((j."timestamp" >= r."timestamp" - INTERVAL 60 SECOND AND j."timestamp" < r."timestamp")
      OR (j."timestamp" = r."timestamp" AND j.transaction_id <= r.transaction_id))
GROUP BY r.transaction_id, r.card_id HAVING count(*) > 5
"""

RULE_CARD_TESTING_SQL = """
WITH small AS (SELECT * FROM card_ledger WHERE amount < 2)
SELECT r.transaction_id, r.card_id, count(*) AS small_count
FROM small r JOIN small j ON j.card_id = r.card_id
 AND ((j."timestamp" >= r."timestamp" - INTERVAL 10 MINUTE AND j."timestamp" < r."timestamp")
      OR (j."timestamp" = r."timestamp" AND j.transaction_id <= r.transaction_id))
GROUP BY r.transaction_id, r.card_id HAVING count(*) >= 3
"""

RULE_IMPOSSIBLE_TRAVEL_SQL = r"""
WITH located AS (
  SELECT transaction_id, card_id, "timestamp" AS ts,
         CAST(regexp_extract(location, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*,\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DOUBLE) AS lat,
         CAST(regexp_extract(location, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*,\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 2) AS DOUBLE) AS lng
  FROM card_ledger
  WHERE regexp_matches(location, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*,\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$')
    AND card_id IS NOT NULL AND "timestamp" IS NOT NULL),
ok AS (SELECT * FROM located WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180),
paired AS (
  SELECT transaction_id, lat, lng, ts,
         lag(transaction_id) OVER w AS prev_id, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng,
         lag(ts) OVER w AS pts
  FROM ok WINDOW w AS (PARTITION BY card_id ORDER BY ts, transaction_id)),
measured AS (
  SELECT transaction_id, prev_id AS prev_transaction_id,
         2 * 6371.0 * asin(least(sqrt(pow(sin(radians(lat - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2)), 1)) AS distance_km,
         epoch(ts - pts) / 3600.0 AS gap_hours
  FROM paired WHERE prev_id IS NOT NULL)
SELECT * FROM measured WHERE gap_hours <= 2 AND distance_km > 1000 * gap_hours
"""
