"""Hashes of word windows, and the anchors that equal windows share."""

from __future__ import annotations

import numpy as np

from fraudlens.llm.text import Powers, mix

_WORD_POWERS = Powers(0xD6E8FEB86659FD93)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, by start position."""
    count = max(0, len(words) - size + 1)
    powers = _WORD_POWERS.need(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers.up[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size])[:count] * powers.down[:count]) if count else np.zeros(0, np.uint64)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of ``size`` values, with a logarithmic number of passes."""
    best, reach = values, 1
    while 2 * reach <= size:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(best[:-rest], best[rest:]) if rest else best
