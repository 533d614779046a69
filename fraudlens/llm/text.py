"""Vectorised word access over Arrow text columns.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are cut into blocks of whole documents, so that the arrays made from a
block stay small however many rows an Arrow batch holds; one very long document is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_codes(seed: int, fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


CODES = _byte_codes(11, False)
FOLDED_CODES = _byte_codes(11, True)


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base = base | 1
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def need(self, n: int) -> Powers:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            self.up = self._series(self.base, size)
            self.down = self._series(pow(self.base, -1, 1 << 64), size)
        return self

    @staticmethod
    def _series(base: int, size: int) -> np.ndarray:
        series = np.full(size, base & _MASK, np.uint64)
        series[0] = 1
        return np.multiply.accumulate(series)


_BYTE_POWERS = Powers(_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class TextBlock:
    """Some consecutive documents: their bytes, the byte span of each word, first word of each document."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray  # byte offset of each document, and the end
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray  # word index at which each document begins, and the number of words

    @property
    def documents(self) -> int:
        return len(self.bounds) - 1

    @property
    def words(self) -> np.ndarray:
        """Number of words of each document."""
        return np.diff(self.first_word)

    def byte_sums(self, fold_case: bool = False) -> np.ndarray:
        """Running sums from which ``span_hash`` takes the hash of any span of bytes."""
        codes = (FOLDED_CODES if fold_case else CODES)[self.data]
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes * _BYTE_POWERS.need(len(self.data) + 1).up[:len(self.data)], out=sums[1:])
        return sums

    def word_hashes(self) -> np.ndarray:
        return span_hash(self.byte_sums(), self.starts, self.ends)


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _BYTE_POWERS.down[starts])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, blanks: np.ndarray = _BLANK) -> Iterator[TextBlock]:
    """Blocks over a text column; a null text counts as empty. ``blanks`` marks the bytes between words."""
    column = column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield _block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], blanks)
        row = stop


def _block(first_row: int, data: np.ndarray, bounds: np.ndarray, blanks: np.ndarray) -> TextBlock:
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(blanks[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    finishes = solid[1:-1] & ~solid[2:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = solid[1:-1][inner]
    finishes[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return TextBlock(first_row, data, bounds, starts, ends, np.searchsorted(starts, bounds))
