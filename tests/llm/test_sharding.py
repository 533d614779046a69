import random
import zlib
from collections import Counter

import pytest

from fraudlens.llm.sharding import assign_shards, deal, ring_owners


def test_counts_at_most_one_apart_and_slots_gapless(spark):
    rows = [(i, f"text {i % 7}" if i % 11 else None) for i in range(1003)] + [(5, "twice"), (5, "twice"), (None, "é")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, slot int")
    got = assign_shards(docs, 40).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(rows) and set(counts) == set(range(40))
    assert max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want


def test_spare_room_moves_few_rows_when_a_shard_is_added(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'x' as text")
    before = {r.doc_id: r.shard for r in assign_shards(docs, 10, spare=0.5).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, 11, spare=0.5).collect()}
    assert max(Counter(after.values()).values()) <= 4000 * 1.5 / 11 + 1
    assert sum(before[i] != after[i] for i in before) < 4000 * 0.25


def test_a_new_shard_only_takes_places_over(spark):
    for shards, nodes, places in ((10, 32, 4096), (10, 5, 55)):
        old, new = ring_owners(spark, shards, nodes, places), ring_owners(spark, shards + 1, nodes, places)
        assert all(b in (a, shards) for a, b in zip(old, new)) and set(new) == set(range(shards + 1))


def test_many_shards(spark):
    docs = spark.range(5500).selectExpr("id as doc_id", "'x' as text")
    counts = Counter(r.shard for r in assign_shards(docs, 1000).collect())
    assert len(counts) == 1000 and set(counts.values()) == {5, 6}


def test_deal_equals_a_plain_walk_round_the_ring():
    rng = random.Random(1)
    for _ in range(50):
        owners = [*range(6), *(rng.randrange(6) for _ in range(24))]
        rng.shuffle(owners)
        counts = {place: rng.randrange(9) for place in range(30)}
        capacity = [-(-sum(counts.values()) // 6) + rng.randrange(3) for _ in range(6)]
        used, want = Counter(), []
        for place, rows in counts.items():
            for rank in range(rows):
                at = next(p % 30 for p in range(place, place + 30) if used[owners[p % 30]] < capacity[owners[p % 30]])
                want.append((place, rank, owners[at], used[owners[at]]))
                used[owners[at]] += 1
        got = [(place, low + i, shard, slot + i) for place, low, high, shard, slot in deal(counts, owners, capacity)
               for i in range(high - low)]
        assert got == want


def test_no_room_for_all_rows():
    with pytest.raises(ValueError):
        deal({0: 3}, [0, 0], [2, 2])


def test_overflow_goes_clockwise():
    assert deal({0: 5, 2: 1}, [0, 1, 2], [2, 2, 2]) == [(0, 0, 2, 0, 0), (0, 2, 4, 1, 0), (0, 4, 5, 2, 0), (2, 0, 1, 2, 1)]


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
