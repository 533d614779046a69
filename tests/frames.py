"""Comparing query results from Spark and DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat() + "T00:00:00"
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_frame: pd.DataFrame, duck_frame: pd.DataFrame, ordered: bool = False) -> None:
    assert list(spark_frame.columns) == list(duck_frame.columns), (list(spark_frame.columns), list(duck_frame.columns))
    left, right = rows_of(spark_frame), rows_of(duck_frame)
    if not ordered:
        left, right = sorted(left, key=sort_key), sorted(right, key=sort_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-4), (a, b)
            else:
                assert x == y, (a, b)


def duck_connection(tables_dir: str, names: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
