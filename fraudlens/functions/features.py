"""The detector's eight features as Columns."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# merchant category codes the detector uses; any other category is 10
MERCHANT_CODES = {
    "grocery": 0, "gas_station": 1, "restaurant": 2, "online": 3, "retail": 4,
    "travel": 5, "entertainment": 6, "healthcare": 7, "education": 8, "utilities": 9,
}
OTHER_MERCHANT_CODE = 10
# lower-cased location substrings that mark a risky place
RISKY_LOCATION_TERMS = ("unknown", "vpn", "tor", "proxy")


def amount_normalized(amount: Column) -> Column:
    return F.least(amount / F.lit(10000.0), F.lit(1.0))


def wall_clock(event_time: Column, offset_minutes: Column) -> Column:
    """The event time on the clock as written (UTC instant moved by the written offset)."""
    return F.timestamp_micros(F.unix_micros(event_time)
                              + F.coalesce(offset_minutes, F.lit(0)).cast("bigint") * 60_000_000)


def hour_of_day(clock: Column) -> Column:
    return F.hour(clock)


def day_of_week(clock: Column) -> Column:
    """Monday is 0."""
    return F.weekday(clock)


def merchant_code(category: Column) -> Column:
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in MERCHANT_CODES.items()))
    return F.coalesce(F.try_element_at(mapping, F.lower(category)), F.lit(OTHER_MERCHANT_CODE))


def location_risk(location: Column, terms=RISKY_LOCATION_TERMS) -> Column:
    lowered = F.lower(location)
    hit = None
    for term in terms:
        cond = F.coalesce(lowered.contains(term), F.lit(False))
        hit = cond if hit is None else hit | cond
    return F.when(hit, F.lit(0.8)).otherwise(F.lit(0.2))


def amount_deviation(amount: Column, velocity_count: Column, window_mean: Column) -> Column:
    """|amount - mean| / mean over the window (the row included), capped at 5; 0 when alone."""
    return (F.when((velocity_count == 1) | (window_mean <= 0), F.lit(0.0))
            .otherwise(F.least(F.abs(amount - window_mean) / window_mean, F.lit(5.0))))


def feature_vector(amount_norm: Column, hour: Column, day: Column, weekend: Column, code: Column,
                   velocity_count: Column, deviation: Column, risk: Column) -> Column:
    return F.array(
        amount_norm.cast("double"),
        hour.cast("double") / F.lit(23.0),
        day.cast("double") / F.lit(6.0),
        F.when(weekend, F.lit(1.0)).otherwise(F.lit(0.0)),
        code.cast("double") / F.lit(10.0),
        F.least(velocity_count.cast("double") / F.lit(10.0), F.lit(1.0)),
        F.least(deviation, F.lit(1.0)),
        risk.cast("double"),
    )
