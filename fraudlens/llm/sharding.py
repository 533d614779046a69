"""Document shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has at least twice as many places as virtual nodes. Each shard has several nodes, each at a
place of its own; a document belongs to the next virtual node clockwise of its own place. A shard takes no more rows
than its capacity, and rows beyond that go on clockwise to the next shard with room. How many rows
of a place go where depends only on the number of rows at each place, so that plan is made from
one small count table and the documents are then dealt by a join, without moving their texts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.session import materialize

PLACES = 4096
NODES = 32


def ring_places(shards: int, nodes: int = NODES) -> int:
    """The number of places of the ring, a power of two."""
    return max(PLACES, 1 << (2 * shards * nodes - 1).bit_length())


def place_of(h: Column, places: int) -> Column:
    """The place of a 64-bit hash. A ring of twice as many places cuts each place in two."""
    return F.shiftrightunsigned(h, 65 - places.bit_length()).cast("int")


def ring_owners(spark: SparkSession, shards: int, nodes: int = NODES, places: int | None = None) -> list[int]:
    """The shard that owns each place of the ring. On the same ring, one more shard only takes places over.

    A node whose place is taken by an earlier one moves on to the next free place, so every shard
    keeps all its nodes.
    """
    places = places or ring_places(shards, nodes)
    if places < shards * nodes:
        raise ValueError("the ring has fewer places than virtual nodes")
    node = spark.range(shards * nodes).select(
        "id", place_of(F.xxhash64(F.floor(F.col("id") / nodes), F.col("id") % nodes), places).alias("place"))
    owners: list[int | None] = [None] * places
    for row in node.orderBy("id").collect():
        at = row.place
        while owners[at] is not None:
            at = (at + 1) % places
        owners[at] = row.id // nodes
    current = next(owner for owner in owners if owner is not None)
    for place in reversed(range(places)):
        current = owners[place] = current if owners[place] is None else owners[place]
    return owners


def deal(counts: dict[int, int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(place, first rank, end rank, shard, slot of the first) for the rows at each place.

    ``counts`` has the rows at each place, ``capacity`` the most rows of each shard; together the
    shards that own a place must have room for all rows.
    """
    if sum(capacity[shard] for shard in set(owners)) < sum(counts.values()):
        raise ValueError("the shards have no room for all rows")
    used, plan = [0] * len(capacity), []
    onward = [(place + 1) % len(owners) for place in range(len(owners))]  # skips places of full shards

    def with_room(at: int) -> int:
        full = []
        while used[owners[at]] >= capacity[owners[at]]:
            full.append(at)
            at = onward[at]
        for place in full:
            onward[place] = at
        return at

    for place in sorted(counts):
        rank, at = 0, place
        while rank < counts[place]:
            at = with_room(at)
            shard = owners[at]
            take = min(counts[place] - rank, capacity[shard] - used[shard])
            plan.append((place, rank, rank + take, shard, used[shard]))
            used[shard] += take
            rank += take
    return plan


def assign_shards(docs: DataFrame, shards: int = 40, spare: float = 0.0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    With ``spare`` zero the row counts of the shards are at most one apart; with a larger value a
    shard may hold that share more than the mean, and fewer rows leave the shard that their hash
    names. ``size`` is the text's UTF-8 bytes plus 16; a null text has none. ``slot`` numbers the
    rows of a shard from 0 without gaps. Rows that are equal in doc_id and text are
    interchangeable. An empty table gives no rows.
    """
    spark, places = docs.sparkSession, ring_places(shards)
    rows = materialize(docs.select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"))
        .withColumn("h", F.xxhash64("doc_id", "text_crc32"))
        .withColumn("place", place_of(F.col("h"), places)), "ring-places")
    counts = {r.place: r["count"] for r in rows.groupBy("place").count().collect()}
    total = sum(counts.values())
    owners = ring_owners(spark, shards)
    most = -(-int(total * (1 + spare)) // shards)
    capacity = [most if spare else total // shards + (s < total % shards) for s in range(shards)]
    plan = json.dumps(deal(counts, owners, capacity))
    parts = (spark.range(1).select(F.explode(F.from_json(F.lit(plan), "array<array<long>>")).alias("x"))
             .select(F.col("x")[0].cast("int").alias("place"), F.col("x")[1].alias("low"), F.col("x")[2].alias("high"),
                     F.col("x")[3].cast("int").alias("shard"), F.col("x")[4].alias("base")))
    rank = F.row_number().over(Window.partitionBy("place").orderBy("h", "doc_id", "size")) - 1
    # The plan has a row for each place and a few more for shards that fill up; it grows with the shards only.
    return (rows.withColumn("rank", rank).join(F.broadcast(parts), "place").where("rank >= low and rank < high")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("low")).alias("slot")))
