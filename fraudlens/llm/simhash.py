"""SimHash near-duplicates: fingerprints of word shingles, compared as vertical bit planes.

A fingerprint has one bit for each bit of the shingle hashes, set where more than half of the
hashes have it set. Two texts are near-duplicates when their fingerprints differ in at most
``distance`` bits.

Fingerprints are cut into ``distance + 3`` blocks. Two fingerprints within the distance agree on three
blocks at least, so only fingerprints with three equal blocks are compared. With the default distance these
have about 38 bits, so buckets stay small for billions of fingerprints. Inside a bucket 64
fingerprints at a time lie as 64 bit planes of one machine word each, and a fingerprint is compared
with all of them at once: the differing planes are added into carry-save counters, two bits of
state per lane, and a comparison ends as soon as every lane is beyond the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components, merge_linked, settle
from fraudlens.session import materialize

BUCKET_ROWS = 16384
EQUAL_BLOCKS = 3
_PAIRS = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)


def fingerprint(text: str | bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one text; zero without a word."""
    if not text:
        return 0
    words = (text.encode() if isinstance(text, str) else text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-shingle_words] + 1)).tolist()
    slices = map(slice, starts, ends[shingle_words - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, slices), repeat(42)),
                         np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) for every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_bits(prints: np.ndarray, bucket: np.ndarray, asks: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by bucket, the lowest linked row known of each row after all comparisons.

    ``asks`` marks the rows that are compared with their whole bucket. Rows of one bucket joined by
    a chain of links get the same value, so the result keeps every component without listing
    every pair.
    """
    n = len(prints)
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    size = np.diff(np.append(first, n))
    words = -(-size // 64)  # 64 rows of a bucket share a machine word of each plane
    word_at = np.concatenate(([0], np.cumsum(words)))
    of = np.repeat(np.arange(len(first)), size)
    rank = np.arange(n) - first[of]
    word, lane = word_at[of] + rank // 64, (rank % 64).astype(np.uint64)
    starts_word = np.flatnonzero(lane == 0)
    planes = np.empty((64, word_at[-1]), np.uint64)
    for bit in range(64):
        planes[bit] = np.bitwise_or.reduceat(((prints >> np.uint64(bit)) & _ONE) << lane, starts_word)
    filled = np.bitwise_or.reduceat(_ONE << lane, starts_word)
    base = np.arange(n)[starts_word]  # row in lane 0 of each word

    parent = np.arange(n)
    asking = np.flatnonzero(asks & (size[of] > 1))
    todo = words[of[asking]]
    ends = np.cumsum(todo)
    done = 0
    while done < len(asking):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + _PAIRS, "right")))
        own, count = asking[done:upto], todo[done:upto]
        row = np.repeat(own, count)
        against = np.repeat(word_at[of[own]], count) + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        _compare(prints, planes, filled, base, row, against, distance, parent)
        done = upto
    return settle(parent)


def _compare(prints, planes, filled, base, row, against, distance, parent) -> None:
    counters = [np.zeros(len(row), np.uint64) for _ in range(int(distance).bit_length())]
    beyond = ~filled[against]
    for bit in range(64):
        carry = planes[bit][against] ^ (np.uint64(0) - ((prints[row] >> np.uint64(bit)) & _ONE))
        # A lane whose counter stands at the distance goes beyond it with one more differing bit.
        full = carry.copy()
        for k, counter in enumerate(counters):
            full &= counter if distance >> k & 1 else ~counter
        beyond |= full
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        if bit % 8 == 7:
            alive = beyond != _ALL
            if not alive.any():
                return
            row, against, beyond = row[alive], against[alive], beyond[alive]
            counters = [c[alive] for c in counters]
    lanes = np.unpackbits((~beyond).view(np.uint8), bitorder="little").reshape(-1, 64)
    pair, lane = np.nonzero(lanes)
    merge_linked(parent, row[pair], base[against[pair]] + lane)


def near_duplicate_links(prints: DataFrame, distance: int = 2, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) that join all rows of ``prints`` (id, fingerprint) within ``distance`` bits.

    ``prints`` holds each fingerprint once. Links form a tree for each bucket, not all pairs. A
    bucket of more than ``bucket_rows`` rows is cut into tiles, and every two tiles are compared in
    a task of their own, so no task holds more than about twice that many rows.
    """
    blocks = distance + EQUAL_BLOCKS
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << high) - (1 << low) for low, high in chosen)
             for chosen in combinations(zip(cuts, cuts[1:]), EQUAL_BLOCKS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    parts = [F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("part"))
             for i, mask in enumerate(signed)]
    same = Window.partitionBy("band", "part")
    rows = (prints.select("id", "fingerprint", F.explode(F.array(*parts)).alias("x"))
            .select("id", "fingerprint", "x.band", "x.part")
            .withColumn("rows", F.count(F.lit(1)).over(same)).where("rows > 1")
            .withColumn("tiles", F.ceil(F.col("rows") / bucket_rows).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .select("id", "fingerprint", (F.col("own") <= F.col("other")).alias("asks"),
                    F.xxhash64("band", "part", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, fps, asks, bucket in _whole_buckets(batches):
            low = near_bits(fps.view(np.uint64), bucket, asks, distance)
            linked = np.flatnonzero(low != np.arange(len(low)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[low[linked]])], names=["a", "b"])

    return (rows.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a long, b long").distinct())


def _whole_buckets(batches: Iterator[pa.RecordBatch]):
    """Regroups sorted batches so that no bucket is cut in two."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        last = columns[3][-1]
        cut = int(np.argmax(columns[3] == last))
        if held and (cut or columns[3][0] != held[-1][3][-1]):
            held.append([c[:cut] for c in columns])
            yield [np.concatenate(x) for x in zip(*held)]
            held = []
        elif cut:
            yield [c[:cut] for c in columns]
        held.append([c[cut:] for c in columns])
    if held:
        yield [np.concatenate(x) for x in zip(*held)]


def simhash_components(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over near-duplicate links, the
    row's own included. Texts without a word have fingerprint zero and link like any other. Rows
    without a doc_id keep their fingerprint and get a null component. Repeated doc_ids stay
    separate rows. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    classes = materialize(classes, "fingerprint-classes")
    merged = connected_components(near_duplicate_links(classes, distance))
    classes = (classes.join(merged, F.col("id") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return (prints.join(classes, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, for each near-duplicate component.

    Rows without a doc_id stay.
    """
    found = simhash_components(docs, shingle_words, distance)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    return (docs.join(first, F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"])
            .union(docs.where("doc_id is null")))
