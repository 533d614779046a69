"""Per-card velocity windows.

``velocity_by_arrival`` follows the detector's own rule, where arrival order decides what is in
the window (see ``arrival_window``). ``trailing_window`` is the event-time form: rows of the key
with time in ``[t - W, t)`` plus equal times that come at or before the row.

Both split a card's rows by time so that a hot card is spread over many tasks: the event-time
form by buckets with a halo of ``W`` copied from the previous bucket, the arrival form by chunks
of broker time with still-open rows carried from chunk to chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.arrival_window import VAST, exact_parts, parts_total, scan_groups
from fraudlens.session import materialize

ARRIVAL = ["broker_time", "partition", "offset"]
SECOND_US = 1_000_000


def with_halo(df: DataFrame, time_us: Column, bucket_us: int, window_us: int) -> DataFrame:
    """Rows with their time (``_t``) and the start of their time bucket (``_b``).

    Rows in the last ``window_us`` of a bucket appear in the next bucket too, marked ``_halo``, so
    every trailing window lies inside one bucket. The input is read once.
    """
    start = F.col("_t") - F.pmod("_t", F.lit(bucket_us).cast("bigint"))
    near_end = F.col("_t") >= start + F.lit(bucket_us - window_us)
    return (df.withColumn("_t", time_us)
            .withColumn("_b", F.explode(F.when(near_end, F.array(start, start + F.lit(bucket_us)))
                                        .otherwise(F.array(start))))
            .withColumn("_halo", F.col("_b") > F.col("_t")))


def _counted(df: DataFrame, keys: Sequence[str], time_us: Column, tie_order: Sequence[Column], window_us: int,
             bucket_us: int | None, name: str) -> DataFrame:
    """Rows and halo copies with the number of rows in each one's trailing window.

    A count is the rows so far less those that are too old. Both are running counts, so the work
    grows with the rows, not with the rows times the window.
    """
    bucket = max(int(bucket_us or 10 * window_us), window_us, 1)
    part = Window.partitionBy(*keys, "_b")
    too_old = part.orderBy("_t").rangeBetween(Window.unboundedPreceding, -window_us - 1)
    return (with_halo(df, time_us, bucket, window_us)
            .withColumn("_so_far", F.row_number().over(part.orderBy("_t", *tie_order)))
            .withColumn(name, (F.col("_so_far") - F.count(F.lit(1)).over(too_old)).cast("int"))
            .drop("_so_far"))


def trailing_window(df: DataFrame, keys: Sequence[str], time_us: Column, tie_order: Sequence[Column],
                    window_us: int, bucket_us: int | None = None, prefix: str = "") -> DataFrame:
    """Adds ``{prefix}count`` over the trailing window.

    Rows of the same keys with time in ``[t - window, t)`` count, plus rows with the same time
    that sort at or before the row by ``tie_order``; the row counts itself.
    """
    counted = _counted(df, keys, time_us, tie_order, window_us, bucket_us, f"{prefix}count")
    return counted.filter(~F.col("_halo")).drop("_t", "_b", "_halo")


def window_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds ``window_total``, the sum of each row's last ``velocity_count`` amounts, and drops halo rows.

    Rows come sorted by card, bucket and time. Between batches only the rows of the latest window
    are held. Totals are exact sums of the window's own amounts (see ``exact_parts``).
    """
    held = pd.DataFrame({"amount": np.zeros(0), "velocity_count": np.zeros(0, np.int64)})
    for frame in batches:
        if frame.empty:
            continue
        both = pd.concat([held, frame[["amount", "velocity_count"]]], ignore_index=True)
        amount = both["amount"].to_numpy().astype(np.float64)
        last = np.arange(len(held), len(both))
        first = last - both["velocity_count"].to_numpy().astype(np.int64)[len(held):] + 1
        parts = exact_parts(amount)
        running = np.concatenate((np.zeros((len(parts), 1), np.int64), np.cumsum(parts, axis=1)), axis=1)
        total = parts_total(running[:, last + 1] - running[:, first])
        for row in np.flatnonzero(~(np.abs(amount) < VAST)):
            total[max(row - len(held), 0):np.searchsorted(first, row, side="right")] += amount[row]
        held = both.iloc[first[-1]:]
        yield frame.assign(window_total=total)[~frame["_halo"].to_numpy()]


def velocity_event_time(accepted: DataFrame, window_seconds: int = 60, threshold: int = 5,
                        bucket_seconds: int | None = None) -> DataFrame:
    """Event-time window per accepted transaction, with count, total, mean and the trigger flag."""
    counted = _counted(accepted, ["card_id"], F.unix_micros("event_time"), [F.col(c) for c in ARRIVAL],
                       window_seconds * SECOND_US, bucket_seconds and bucket_seconds * SECOND_US, "velocity_count")
    ordered = counted.sortWithinPartitions("card_id", "_b", "_t", *ARRIVAL)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields)
    return (ordered.mapInPandas(window_totals, f"{schema}, window_total double").drop("_t", "_b", "_halo")
            .withColumn("window_mean", F.col("window_total") / F.col("velocity_count"))
            .withColumn("triggered", F.col("velocity_count") > threshold))


BATCH_ROWS = 10_000
_WINDOW_FIELDS = "velocity_count int, window_total double, window_mean double"


def _group_numbers(rows: pa.Table) -> np.ndarray:
    """A number per row that grows by one where the card or its chunk changes."""
    card = rows["card_id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    chunk = rows["_chunk"].to_numpy()
    return np.cumsum(np.r_[False, (card[1:] != card[:-1]) | (chunk[1:] != chunk[:-1])])


def _scan_partitions(window_us: int, keep: list[str]):
    """The scan over rows sorted by card, chunk and arrival; columns that it only passes on stay in Arrow.

    Carried entries come as text: sending a list column, though null in almost every row, takes longer
    than the scan.
    """
    def run(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        group_no = _group_numbers(rows)
        has_carry = rows["_carry_e"].is_valid().to_numpy()
        thresholds = [text.split(",") for text in rows["_carry_e"].drop_null().to_pylist()]
        amounts = [text.split(",") for text in rows["_carry_a"].drop_null().to_pylist()]
        count, total = scan_groups(group_no, rows["_t"].to_numpy().astype(np.int64),
                                   rows["amount"].to_numpy().astype(np.float64), window_us,
                                   np.repeat(group_no[has_carry], [len(entries) for entries in thresholds]),
                                   np.array([int(e) for entries in thresholds for e in entries], np.int64),
                                   np.array([float(a) for entries in amounts for a in entries], np.float64))
        out = rows.select(keep)
        for name, values in (("velocity_count", count.astype(np.int32)), ("window_total", total), ("window_mean", total / count)):
            out = out.append_column(name, pa.array(values))
        yield from out.to_batches(max_chunksize=BATCH_ROWS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows since the start of the latest group, which may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            # with the last held row in front, a batch that only goes on with its group has one number
            seam = [held[-1].slice(held[-1].num_rows - 1)] if held else []
            group_no = _group_numbers(pa.Table.from_batches([*seam, batch]))
            start = int(np.searchsorted(group_no, group_no[-1])) - len(seam)
            if group_no[-1] == 0:
                held.append(batch)
                continue
            yield from run(pa.Table.from_batches([*held, batch.slice(0, start)]))
            held = [batch.slice(start)]
        if held:
            yield from run(pa.Table.from_batches(held))

    return scan


def hot_card_chunks(cards: DataFrame, target_rows: int = 100_000) -> DataFrame:
    """Chunk widths for cards with more than ``target_rows`` rows: (card_id, _width_us).

    A hot card's broker-time span is cut into chunks of about ``target_rows`` rows.
    """
    stats = cards.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.unix_micros(F.max("broker_time")) - F.unix_micros(F.min("broker_time"))).alias("_span"))
    hot = stats.filter(F.col("_n") > target_rows)
    width = F.greatest(F.lit(SECOND_US), (F.col("_span") * F.lit(target_rows) / F.col("_n")).cast("bigint"))
    return hot.select("card_id", width.alias("_width_us"))


def velocity_by_arrival(accepted: DataFrame, window_seconds: int = 60, target_rows: int = 100_000,
                        carry_steps: int = 1) -> DataFrame:
    """Accepted rows with window count, total and mean under the arrival-order eviction rule.

    Arrival order is (broker_time, partition, offset); cards match on exact text. A card with
    more than ``target_rows`` rows is cut into chunks of broker time holding about that many
    rows each, so a hot card spreads over many tasks; rows are shuffled once, by (card, chunk).
    Rows still open at a chunk's end are found with a window function over that partitioning
    and carried into the following chunks of the card until a chunk holds an event time beyond
    their threshold; ``carry_steps`` equi-join steps settle almost all of them, an exact range
    join the rest. The carried entries of a chunk are attached to its first row, and a numpy
    scan per partition finishes.
    """
    window_us = window_seconds * SECOND_US
    keep = accepted.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in accepted.schema.fields)
    widths = materialize(hot_card_chunks(accepted, target_rows), "hot-cards")
    if widths.isEmpty():
        # no card is cut, so no rows are open at the end of a chunk: one shuffle by card, then the scan
        whole = (accepted.select(*keep, F.unix_micros("event_time").alias("_t"),
                                 F.lit(-1).cast("bigint").alias("_chunk"),
                                 F.lit(None).cast("string").alias("_carry_e"),
                                 F.lit(None).cast("string").alias("_carry_a"))
                 .repartition("card_id").sortWithinPartitions("card_id", *ARRIVAL))
        return whole.mapInArrow(_scan_partitions(window_us, keep), f"{schema}, {_WINDOW_FIELDS}")
    rows = (accepted.join(widths, "card_id", "left")
            .select(*keep, F.unix_micros("event_time").alias("_t"),
                    F.coalesce(F.floor(F.unix_micros("broker_time") / F.col("_width_us")), F.lit(-1))
                    .cast("bigint").alias("_chunk")))
    # only cards cut into several chunks (chunk >= 0) carry open rows from chunk to chunk, so the
    # carry plan reads just their rows
    hot_rows = rows.filter(F.col("_chunk") >= 0)
    chunk = Window.partitionBy("card_id", "_chunk")
    # the largest later event time, as a running max in reverse arrival order (a frame ending at
    # UNBOUNDED FOLLOWING would be recomputed for every row)
    later = (chunk.orderBy(*[F.col(c).desc() for c in ARRIVAL])
             .rowsBetween(Window.unboundedPreceding, -1))
    marked = (hot_rows.withColumn("_later_max", F.max("_t").over(later))
              .withColumn("_m", F.max("_t").over(chunk)))
    probe_key = ["topic", "partition", "offset"]
    open_rows = (marked.filter(F.col("_later_max").isNull() | (F.col("_later_max") <= F.col("_t") + window_us))
                 .select(*probe_key, "card_id", "_chunk", "amount", "_m", (F.col("_t") + window_us).alias("_e")))
    chunks = (open_rows.groupBy("card_id", "_chunk").agg(F.max("_m").alias("_m"))
              .withColumn("_idx", F.row_number().over(Window.partitionBy("card_id").orderBy("_chunk"))))
    probes = (open_rows.join(chunks.select("card_id", "_chunk", "_idx"), ["card_id", "_chunk"])
              .select(*probe_key, "card_id", "amount", "_e", (F.col("_idx") + 1).alias("_target")))
    by_idx = chunks.withColumnRenamed("_idx", "_target")
    deliveries = []
    for _ in range(carry_steps):
        hit = probes.join(by_idx, ["card_id", "_target"])
        deliveries.append(hit.select("card_id", "_chunk", "amount", "_e"))
        probes = hit.filter(F.col("_m") <= F.col("_e")).select(
            *probe_key, "card_id", "amount", "_e", (F.col("_target") + 1).alias("_target"))
    later_chunks = probes.alias("p").join(
        chunks.alias("c"), (F.col("p.card_id") == F.col("c.card_id")) & (F.col("c._idx") >= F.col("p._target")))
    first_beyond = (later_chunks.filter(F.col("c._m") > F.col("p._e"))
                    .groupBy(*[F.col(f"p.{k}") for k in probe_key]).agg(F.min("c._idx").alias("_stop")))
    rest = (later_chunks.select(*[F.col(f"p.{k}").alias(k) for k in probe_key],
                                F.col("p.card_id").alias("card_id"), F.col("c._chunk").alias("_chunk"),
                                F.col("p.amount").alias("amount"), F.col("p._e").alias("_e"),
                                F.col("c._idx").alias("_idx"))
            .join(first_beyond, probe_key, "left")
            .filter(F.col("_stop").isNull() | (F.col("_idx") <= F.col("_stop")))
            .select("card_id", "_chunk", "amount", "_e"))
    deliveries.append(rest)
    carried = deliveries[0]
    for more in deliveries[1:]:
        carried = carried.unionByName(more)
    carried = (carried.groupBy("card_id", "_chunk")
               .agg(F.collect_list(F.struct("_e", "amount")).alias("_carried"))
               .select("card_id", "_chunk", F.array_join("_carried._e", ",").alias("_carry_e"),
                       F.array_join("_carried.amount", ",").alias("_carry_a"))
               .withColumn("_first", F.lit(True)))
    first = rows.withColumn("_first", F.row_number().over(chunk.orderBy(*ARRIVAL)) == 1)
    combined = (first.join(carried, ["card_id", "_chunk", "_first"], "left")
                .select(*keep, "_t", "_chunk", "_carry_e", "_carry_a")
                .sortWithinPartitions("card_id", "_chunk", *ARRIVAL))
    return combined.mapInArrow(_scan_partitions(window_us, keep), f"{schema}, {_WINDOW_FIELDS}")
