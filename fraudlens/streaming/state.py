"""Per-card keyed state for the arrival-order velocity window.

The state of a card is its open window: the thresholds ``t + W`` and amounts of entries not yet
evicted, and the largest event time seen. Each micro-batch brings the card's new records; they
are sorted by arrival, scanned with the carried entries, and the still-open entries become the
new state. An optional idle timeout drops the state of cards that have been quiet.

A busy card may have millions of records in one micro-batch. Only the numbers that the window needs
stay in memory then; whole records wait in a temporary file, and the scan goes slice by slice.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from fraudlens.operators.arrival_window import open_at_end, scan_groups

STATE_SCHEMA = "thresholds array<bigint>, amounts array<double>, max_t bigint, last_seen bigint"
CLOCK = ["_b", "partition", "offset", "_t", "amount"]
HELD_ROWS = 50_000
SLICE_ROWS = 100_000


class HeldFrames:
    """Frames to be read a second time, in memory up to ``HELD_ROWS`` rows and in a temporary file beyond."""

    def __init__(self) -> None:
        self.frames: list[pd.DataFrame] = []
        self.rows = 0
        self.file = None

    def add(self, frame: pd.DataFrame) -> None:
        self.frames.append(frame)
        self.rows += len(frame)
        if self.rows > HELD_ROWS:
            self.file = self.file or tempfile.TemporaryFile()
            for held in self.frames:
                pickle.dump(held, self.file, pickle.HIGHEST_PROTOCOL)
            self.frames, self.rows = [], 0

    def read(self) -> Iterator[pd.DataFrame]:
        if self.file is not None:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield pickle.load(self.file)
            self.file.close()
        yield from self.frames


def window_state_update(window_us: int, passthrough: list[str], idle_us: int | None = None,
                        lateness_us: int | None = None):
    """The function for ``applyInPandasWithState`` over accepted rows keyed by ``card_id``.

    With ``lateness_us``, a record whose event time is more than that behind the largest event
    time of the card's earlier records is dropped (no output, no window entry); without it no
    record is ever dropped.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        held, clocks = HeldFrames(), []
        for frame in batches:
            if len(frame):
                held.add(frame[passthrough])
                clocks.append([frame[c].to_numpy() for c in CLOCK])
        if not clocks:
            return
        broker, partition, offset, t, amount = (np.concatenate(parts) for parts in zip(*clocks))
        del clocks
        order = np.lexsort((offset, partition, broker))
        del partition, offset
        t, broker, amount = t[order].astype(np.int64), broker[order].astype(np.int64), amount[order].astype(np.float64)
        if state.exists:
            thresholds, amounts, max_t, last_seen = state.get
            carry_e = np.asarray(thresholds, dtype=np.int64)
            carry_a = np.asarray(amounts, dtype=np.float64)
        else:
            carry_e, carry_a, max_t, last_seen = np.zeros(0, np.int64), np.zeros(0), None, None
        n_rows = len(t)
        if lateness_us is not None:
            seen = np.maximum.accumulate(t)
            prior = np.r_[t[0] if max_t is None else max_t, seen[:-1]]
            if max_t is not None:
                prior = np.maximum(prior, max_t)
            in_time = t >= prior - lateness_us
            t, broker, amount, order = t[in_time], broker[in_time], amount[in_time], order[in_time]
            if not len(t):
                return
        fresh = np.zeros(len(t), dtype=bool)
        if idle_us is not None:
            # a card idle for longer than the limit (in broker time) starts a fresh window
            fresh = broker - np.r_[broker[0] if last_seen is None else last_seen, broker[:-1]] > idle_us
        last = int(broker.max()) if last_seen is None else max(int(last_seen), int(broker.max()))
        # results by place in the input; rows that were dropped keep a count of 0
        count, total, late = np.zeros(n_rows, np.int32), np.zeros(n_rows), np.zeros(n_rows, dtype=bool)
        for start in range(0, len(t), SLICE_ROWS):
            part = slice(start, start + SLICE_ROWS)
            now, paid, place, group = t[part], amount[part], order[part], np.cumsum(fresh[part])
            count[place], total[place] = scan_groups(group, now, paid, window_us, np.zeros(len(carry_e), np.int64),
                                                     carry_e, carry_a)
            latest = np.maximum.accumulate(now if max_t is None else np.maximum(now, max_t))
            late[place] = now < np.r_[now[0] if max_t is None else max_t, latest[:-1]]
            keep = (carry_e >= now.max()) & (group[-1] == 0)
            still_open = open_at_end(group, now, window_us) & (group == group[-1])
            carry_e = np.r_[carry_e[keep], now[still_open] + window_us]
            carry_a = np.r_[carry_a[keep], paid[still_open]]
            max_t = int(latest[-1])
        state.update((carry_e.tolist(), carry_a.tolist(), max_t, last))
        if idle_us is not None:
            state.setTimeoutDuration(idle_us // 1000)
        del t, broker, amount, order, fresh
        start = 0
        for frame in held.read():
            part = slice(start, start + len(frame))
            start += len(frame)
            out = frame.assign(velocity_count=count[part], window_total=total[part],
                               window_mean=total[part] / np.maximum(count[part], 1), is_late=late[part])
            yield out if lateness_us is None else out[count[part] > 0]

    return update
