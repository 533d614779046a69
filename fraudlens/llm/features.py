"""Hashed features of texts for the classifiers, and the choice of their training rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import TextBlock, span_hash

BITS = 18
_MARKS = np.zeros(256, bool)
_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of their id, whose labels no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drawn(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """At most ``most`` doc_ids of ``rows`` outside the held-out quarter, the same on every run."""
    return (rows.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id")
            .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most))


def _trimmed(block: TextBlock) -> np.ndarray:
    """Word ends without one closing punctuation mark."""
    closing = _MARKS[block.data[block.ends - 1]] & (block.ends - block.starts > 1)
    return block.ends - closing


def word_features(block: TextBlock, beginnings: tuple[int, ...] = (4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature), each pair once and sorted: words and word beginnings, case folded.

    Beginnings are counted in bytes and tie the inflected forms of a word together.
    """
    sums, ends = block.byte_sums(fold_case=True), _trimmed(block)
    document = np.repeat(np.arange(block.documents, dtype=np.int64), block.words)
    shift = np.uint64(64 - BITS)
    keys = [document << BITS | (span_hash(sums, block.starts, ends) >> shift).astype(np.int64)]
    for length in beginnings:
        long = np.flatnonzero(ends - block.starts > length)
        hashes = span_hash(sums, block.starts[long], block.starts[long] + length) ^ np.uint64(length << 50)
        keys.append(document[long] << BITS | (hashes >> shift).astype(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys >> BITS, keys & ((1 << BITS) - 1)


def structure(block: TextBlock) -> np.ndarray:
    """Statistics of each document's form, one row each, all between 0 and 1.

    Shares of punctuation, capitals, digits and blanks among its bytes, of words ending in a mark,
    of distinct words and of words equal to the one before; mean word length; length in bytes.
    """
    n = block.documents
    size, words = np.maximum(np.diff(block.bounds), 1), np.maximum(block.words, 1)
    share = []
    for table in (_MARKS, _UPPER, _DIGIT):
        sums = np.concatenate(([0], np.cumsum(table[block.data])))
        share.append((sums[block.bounds[1:]] - sums[block.bounds[:-1]]) / size)
    document = np.repeat(np.arange(n, dtype=np.int64), block.words)
    hashes = block.word_hashes()
    count = lambda rows: np.bincount(document[rows], minlength=n)
    keys = np.sort((document.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((keys[np.concatenate(([True], keys[1:] != keys[:-1]))] >> np.uint64(40)).astype(np.int64)
                           if len(keys) else document, minlength=n)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])) + 1
    letters = np.bincount(document, block.ends - block.starts, minlength=n)
    return np.stack([*share, 1 - letters / size, count(_MARKS[block.data[block.ends - 1]]) / words, distinct / words,
                     count(again) / words, np.minimum(letters / words / 16, 1), np.minimum(np.log2(size) / 24, 1)], axis=1)
