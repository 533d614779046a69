"""Report clocks: the ``as_of`` instant and look-back bounds measured back from it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# reports look back from this instant unless told otherwise
DEFAULT_AS_OF = datetime(2025, 3, 2, 18, 0, 0, tzinfo=timezone.utc)


def as_of_instant(as_of: datetime | str | None = None) -> datetime:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def instant(as_of: datetime | str | None = None) -> Column:
    return F.lit(as_of_instant(as_of))


def hours_back(as_of: datetime | str | None, hours: int) -> Column:
    """Lower bound ``as_of - hours``; there is no upper bound."""
    return F.timestamp_add("HOUR", F.lit(-hours), instant(as_of))


def check_range(name: str, value: int, low: int, high: int) -> int:
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}, got {value}")
    return value


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
