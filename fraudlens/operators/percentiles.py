"""Exact percentiles without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS_PER_DOUBLING = 256


def _bucket(value: Column) -> Column:
    """Never falls as the value rises; 256 buckets between a value and its double."""
    return F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * PARTS_PER_DOUBLING)


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: Column, fractions: dict[str, float]) -> DataFrame:
    """The keys and one interpolated percentile of ``value`` per named fraction, for each group with a value.

    For fraction f over n sorted values this is position f(n - 1), linear between neighbours. Equal
    values are counted first, then buckets of values. Only the buckets that hold a wanted position
    are put in order. Null and NaN values are left out; groups of a null key count like others.
    """
    keyed = rows.select(F.struct(F.lit(0).alias("all"), *keys).alias("key"), value.cast("double").alias("value"))
    counts = (keyed.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("key", "value")
              .agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", _bucket(F.col("value"))))
    group = Window.partitionBy("key")
    buckets = (counts.groupBy("key", "bucket").agg(F.sum("n").alias("m"))
               .withColumn("upto", F.sum("m").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("last", F.sum("m").over(group) - 1))

    def holds(position: Column, size: str) -> Column:
        return (F.col("upto") > position) & (F.col("upto") - F.col(size) <= position)

    places = {name: F.col("last") * F.lit(float(f)) for name, f in fractions.items()}
    ends = [rounded(p) for p in places.values() for rounded in (F.floor, F.ceil)]
    wanted = F.exists(F.array(*ends), lambda end: holds(end, "m"))
    found = (buckets.filter(wanted).select("key", "bucket", "last", (F.col("upto") - F.col("m")).alias("before"))
             .join(counts, ["key", "bucket"]))
    in_order = Window.partitionBy("key", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("upto", F.col("before") + F.sum("n").over(in_order))
    sides = [F.max(F.when(holds(rounded(p), "n"), F.col("value"))).alias(f"{name}_{side}")
             for name, p in places.items() for side, rounded in (("low", F.floor), ("high", F.ceil))]
    share = {name: p - F.floor(p) for name, p in places.items()}
    return found.groupBy("key", "last").agg(*sides).select(
        *[F.col(f"key.{k}").alias(k) for k in keys],
        *[((1 - share[name]) * F.col(f"{name}_low") + share[name] * F.col(f"{name}_high")).alias(name) for name in fractions])
