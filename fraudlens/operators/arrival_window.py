"""Vectorised scan for the arrival-order velocity window.

The detector keeps, per card, a list of (event time, amount) in arrival order. Each arrival
first drops every kept entry more than ``W`` older than its own event time, then joins the list.
So an entry ``j`` stays until the first later arrival with event time above ``t[j] + W``: its
*evictor*. The window of row ``i`` holds the rows at or before ``i`` whose evictor comes after
``i``.

``scan_groups`` handles many groups (one card's rows in one time chunk) at once with numpy:
evictors by binary lifting over a sparse table of range maxima, counts and totals by
cumulative sums. Entries still open at the end of earlier chunks arrive as *carried* rows;
a carried entry with threshold ``e`` counts for row ``i`` while ``e`` is at least the largest
event time seen in the chunk up to ``i``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def _group_bounds(group_no: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(group_no)
    change = np.flatnonzero(np.r_[True, group_no[1:] != group_no[:-1]])
    ends = np.r_[change[1:], n]
    lengths = ends - change
    start_of = np.repeat(change, lengths)
    end_of = np.repeat(ends, lengths)
    return start_of, end_of


def evictors(group_no: np.ndarray, t: np.ndarray, window: int) -> np.ndarray:
    """Index of each row's evictor inside its group, or the group's end when there is none."""
    n = len(t)
    start_of, end_of = _group_bounds(group_no)
    max_len = int((end_of - start_of).max())
    levels = [t]
    level = 1
    while (1 << level) <= max_len - 1:
        prev = levels[-1]
        half = 1 << (level - 1)
        cur = prev.copy()
        cur[: n - half] = np.maximum(prev[: n - half], prev[half:])
        levels.append(cur)
        level += 1
    threshold = t + window
    pos = np.arange(n)
    for lv in range(len(levels) - 1, -1, -1):
        cand = pos + (1 << lv)
        ok = cand <= end_of - 1
        probe = np.where(ok, pos + 1, 0)
        ok &= levels[lv][probe] <= threshold
        pos = np.where(ok, cand, pos)
    return pos + 1


VAST = 2.0 ** 62
# Place values of the whole numbers that an amount is split into; each part is below 2**31.
PLACES = 2.0 ** np.array([31, 0, -26, -52, -78])


def exact_parts(amount: np.ndarray) -> np.ndarray:
    """Amounts as whole numbers per place value, whose running sums have no rounding error.

    Amounts of ``VAST`` and more, and non-finite ones, count as zero here.
    """
    rest = np.where(np.abs(amount) < VAST, amount, 0.0)
    parts = np.empty((len(PLACES), len(amount)), np.int64)
    for i, place in enumerate(PLACES):
        whole = np.floor(rest / place)
        parts[i] = whole
        rest = rest - whole * place
    return parts


def parts_total(parts: np.ndarray) -> np.ndarray:
    """The value of summed parts, smallest places first."""
    return sum((parts[i] * PLACES[i] for i in reversed(range(len(PLACES)))), np.zeros(parts.shape[1]))


def scan_groups(group_no: np.ndarray, t: np.ndarray, amount: np.ndarray, window: int,
                carry_group: np.ndarray, carry_threshold: np.ndarray,
                carry_amount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Window count and total per row.

    Rows are sorted by group, then arrival; ``group_no`` is non-decreasing. Carried rows name
    their group in ``carry_group`` and hold ``t + W`` in ``carry_threshold``. A total is the sum of
    the window's own amounts: ordinary amounts are summed as whole numbers, and each vast or
    infinite one is added to just the rows whose window holds it.
    """
    n = len(t)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    start_of, end_of = _group_bounds(group_no)
    ev = evictors(group_no, t, window)
    evicted = ev < end_of
    evict_count = np.bincount(ev[evicted], minlength=n)
    parts = exact_parts(amount)
    change = parts.copy()
    for change_of, part in zip(change, parts):
        np.subtract.at(change_of, ev[evicted], part[evicted])
    keys = pd.Series(group_no)
    cum_evict = pd.Series(evict_count).groupby(keys).cumsum().to_numpy()
    position = np.arange(n) - start_of
    count = position + 1 - cum_evict
    running = np.concatenate((np.zeros((len(PLACES), 1), np.int64), np.cumsum(change, axis=1)), axis=1)
    held = running[:, 1:] - running[:, start_of]
    vast = np.zeros(n)
    for row in np.flatnonzero(~(np.abs(amount) < VAST)):
        vast[row:ev[row]] += amount[row]
    if len(carry_threshold):
        prefix_max = pd.Series(t).groupby(keys).cummax().to_numpy()
        values, inverse = np.unique(np.concatenate([carry_threshold, prefix_max]), return_inverse=True)
        span = len(values) + 1
        carry_rank = inverse[: len(carry_threshold)]
        row_rank = inverse[len(carry_threshold):]
        carry_key = carry_group.astype(np.int64) * span + carry_rank
        order = np.argsort(carry_key, kind="stable")
        carry_key = carry_key[order]
        carried = exact_parts(carry_amount[order])
        csum = np.concatenate((np.zeros((len(PLACES), 1), np.int64), np.cumsum(carried, axis=1)), axis=1)
        g = group_no.astype(np.int64)
        lo = np.searchsorted(carry_key, g * span + row_rank, side="left")
        hi = np.searchsorted(carry_key, (g + 1) * span, side="left")
        count = count + (hi - lo)
        held = held + csum[:, hi] - csum[:, lo]
        for entry in np.flatnonzero(~(np.abs(carry_amount) < VAST)):
            vast[(group_no == carry_group[entry]) & (prefix_max <= carry_threshold[entry])] += carry_amount[entry]
    return count.astype(np.int64), parts_total(held) + vast


def open_at_end(group_no: np.ndarray, t: np.ndarray, window: int) -> np.ndarray:
    """Mask of rows never evicted inside their group (still in the window at the group's end)."""
    if len(t) == 0:
        return np.zeros(0, dtype=bool)
    _, end_of = _group_bounds(group_no)
    return evictors(group_no, t, window) >= end_of
