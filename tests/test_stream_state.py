"""The keyed window state of a busy card: bounded memory, and slices that change nothing."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fraudlens.operators.velocity import velocity_by_arrival
from fraudlens.streaming import state as ss
from fraudlens.streaming.open_windows import carried_windows

PASSED = ["transaction_id", "offset"]
MINUTE = 60_000_000


class CardState:
    """Stands in for the state that Spark hands to the function."""

    hasTimedOut = False

    def __init__(self):
        self.get = None

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value

    def setTimeoutDuration(self, milliseconds):
        pass


def frames(count, rows=2_000, seed=3):
    """Made-up records of one card, out of order and partly late."""
    rng = np.random.default_rng(seed)
    for number in range(count):
        offset = rng.permutation(rows) + number * rows
        broker = offset * 1_000_000 + (offset // 5_000) * 10 * MINUTE
        yield pd.DataFrame({
            "transaction_id": [f"{o:0200d}" for o in offset], "offset": offset, "partition": 0, "_b": broker,
            "_t": broker - rng.integers(0, 3 * MINUTE, rows), "amount": rng.integers(1, 10_000, rows) / 100})


def windows(batches, **options):
    state, results = CardState(), []
    for batch in batches:
        results += list(ss.window_state_update(MINUTE, PASSED, **options)(("card",), iter(batch), state))
    return pd.concat(results).sort_values("offset").reset_index(drop=True), state.get


@pytest.mark.parametrize("options", [{}, {"idle_us": 5 * MINUTE}, {"lateness_us": MINUTE}])
def test_slices_and_held_files_change_nothing(monkeypatch, options):
    whole, state = windows([frames(8)], **options)
    monkeypatch.setattr(ss, "SLICE_ROWS", 701)
    monkeypatch.setattr(ss, "HELD_ROWS", 3_000)
    sliced, sliced_state = windows([frames(8)], **options)
    pd.testing.assert_frame_equal(whole, sliced)
    assert state == sliced_state
    in_batches, _ = windows([[frame] for frame in frames(8)], **options)
    pd.testing.assert_frame_equal(whole, in_batches)


def test_records_of_a_busy_card_do_not_stay_in_memory():
    tracemalloc.start()
    try:
        rows = sum(len(out) for out in ss.window_state_update(MINUTE, PASSED)(("card",), frames(300), CardState()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 600_000
    assert peak < 100_000_000  # the ids alone take 150 MB


def test_open_windows_carry_a_busy_card_over_tasks_and_batches(spark, scratch_dir):
    """Made-up records of a busy and a quiet card, out of order and partly late, in four batches."""
    rows = pd.concat(frames(4, rows=500)).sort_values("offset")
    rows["card_id"] = np.where(rows["offset"] % 50 == 0, "quiet", "busy")
    accepted = spark.createDataFrame(rows).select(
        F.lit("t").alias("topic"), F.col("partition").cast("int"), "offset", "card_id", "amount",
        F.timestamp_micros("_b").alias("broker_time"), F.timestamp_micros("_t").alias("event_time"))
    want = velocity_by_arrival(accepted).select("offset", "velocity_count", "window_total")
    got = []
    for epoch in [0, 1, 1, 2, 3]:  # batch 1 is repeated, as after a restart
        batch = accepted.filter(F.floor(F.col("offset") / 500) == epoch)
        windowed = carried_windows(batch, f"{scratch_dir}/open", epoch, target_rows=100)
        got = [*got[:epoch], windowed.select("offset", "velocity_count", "window_total").collect()]
    assert sorted(row for batch in got for row in batch) == sorted(want.collect())
