"""Near-duplicate embeddings, found with an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of their entries form a grid of
cells. A vector lies in the cell of its nearest entries. It looks for near-duplicates in the cells
nearest to it, in the order of the multi-sequence walk: by the summed distance of both halves. How
many cells it visits is measured: enough to find the wanted share of partners that stand exactly
at the similarity threshold. All vectors met there are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components, merge_linked, settle
from fraudlens.llm.vectors import directions, matrix, usable_vectors, vector_lengths
from fraudlens.session import materialize

CELL_ROWS = 128
SAMPLE = 16384
HOMES, ASKING = 4096, 16384


def codebook(half: np.ndarray, entries: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centres of ``half`` by k-means; fewer if there are fewer distinct rows."""
    rng = np.random.default_rng(seed)
    centres = np.unique(half[rng.permutation(len(half))[:entries]], axis=0)
    for _ in range(rounds):
        near = _distances(half, centres).argmin(axis=1)
        count = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, minlength=len(centres)) for column in half.T], axis=1)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(axis=1) - 2 * rows @ centres.T + (rows ** 2).sum(axis=1)[:, None]


def nearest_cells(units: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The first ``visits`` cells of each vector's multi-sequence walk, nearest first.

    The cell of the a-th nearest entry of one half and the b-th nearest of the other comes after
    all a * b cells of nearer entries, so only pairs with a * b up to ``visits`` are looked at.
    """
    half = units.shape[1] // 2
    one, two = _distances(units[:, :half], books[0]), _distances(units[:, half:], books[1])
    first, second = one.argsort(axis=1, kind="stable"), two.argsort(axis=1, kind="stable")
    a, b = np.array([(a, b) for a in range(len(books[0])) for b in range(len(books[1])) if (a + 1) * (b + 1) <= visits]).T
    total = np.take_along_axis(one, first, 1)[:, a] + np.take_along_axis(two, second, 1)[:, b]
    order = total.argsort(axis=1, kind="stable")[:, :visits]
    return np.take_along_axis(first, a[order], 1) * len(books[1]) + np.take_along_axis(second, b[order], 1)


def visits_for_recall(units: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float,
                      seed: int = 1) -> int:
    """Cells to visit so that a share ``recall`` of pairs at exactly ``cosine`` meet.

    Partners at that similarity are made up in random directions. A pair meets if either vector
    visits the cell of the other.
    """
    noise = np.random.default_rng(seed).normal(size=units.shape)
    noise = directions(noise - (noise * units).sum(axis=1)[:, None] * units) if units.shape[1] > 1 else units
    others = cosine * units + np.sqrt(1 - cosine ** 2) * noise
    cells, visits = len(books[0]) * len(books[1]), 1
    while True:
        visits = min(4 * visits, cells)
        there, back = nearest_cells(units, books, visits), nearest_cells(others, books, visits)
        rank = np.full(len(units), cells)
        for walk, home in ((there, back[:, 0]), (back, there[:, 0])):
            met = walk == home[:, None]
            rank = np.where(met.any(axis=1), np.minimum(rank, met.argmax(axis=1)), rank)
        if visits == cells or (rank < visits).mean() >= recall:
            return int(min(cells, np.quantile(rank, recall, method="higher") + 1))


def _compare(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the vectors at home in one cell and those that visit it.

    Gives (id, links, root): linked vectors seen from each side, and a tree of the links. A pair
    whose vectors visit each other is met in both cells and adds to one side in each; otherwise
    both sides are added here.
    """
    units = directions(matrix(group["vector"]))
    ids, copies, own = (group[c].to_numpy() for c in ("id", "copies", "home"))
    walks, asks = np.stack(group["cells"]), group["asks"].to_numpy()
    visitors, homes = np.flatnonzero(asks), np.flatnonzero(~asks)
    parent, links = np.arange(len(group)), np.zeros(len(group), np.int64)
    for some in np.array_split(visitors, -(-len(visitors) // 512)) if len(visitors) and len(homes) else []:
        a, b = np.nonzero(units[some] @ units[homes].T >= cosine)
        a, b = some[a], homes[b]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        np.add.at(links, a, copies[b])
        one_way = ~(walks[b] == own[a][:, None]).any(axis=1)
        np.add.at(links, b[one_way], copies[a[one_way]])
        merge_linked(parent, a, b)
    root = settle(parent)
    found = np.flatnonzero((links > 0) | (root != np.arange(len(group))))
    return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})


def near_vectors(rows: DataFrame, cosine: float = 0.9, recall: float = 0.97) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``. Vectors
    without a direction (see ``usable_vectors``) have no links and are components of their own, and
    vectors of different lengths are never linked. Rows that share a vec_id all get the most links
    and the smallest component that one of them has.
    The codebooks and the number of cells to visit come from at most ``SAMPLE`` vectors; all
    vectors are indexed and all of them search. Equal vectors are searched for once.
    """
    found = [_near_of_length(rows, length, cosine, recall) for length in vector_lengths(rows)]
    every = rows.select(F.col("vec_id").cast("long"))
    linked = reduce(DataFrame.unionByName, found) if found else every.selectExpr("vec_id", "0L AS links", "vec_id AS component").limit(0)
    linked = linked.groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    return (every.join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _near_of_length(rows: DataFrame, length: int, cosine: float, recall: float) -> DataFrame:
    """(vec_id, links, component) of the vectors with ``length`` components."""
    vectors = materialize(usable_vectors(rows, length), "vectors")
    classes = materialize(vectors.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    if length == 1:
        # A single component only has a sign, the highest bit of its last byte; equal signs have a cosine of 1.
        sign = F.conv(F.hex(F.substring("vector", 8, 1)), 16, 10).cast("int") >= 128
        alike = classes.groupBy(sign.alias("sign")).agg(F.min("id").alias("root"), F.sum("copies").alias("all"))
        linked = classes.withColumn("sign", sign).join(alike, "sign").select("id", (F.col("all") - F.col("copies")).alias("links"), "root")
    else:
        sample = classes.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
        if not sample:
            return vectors.selectExpr("vec_id", "0L AS links", "vec_id AS component")
        linked = _search(classes, directions(matrix([r.vector for r in sample])), cosine, recall)
    linked = materialize(linked, "vector-links")
    merged = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (classes.join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(merged, F.col("id") == F.col("node"), "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return vectors.join(found, "vector").select("vec_id", "links", "component")


def _search(classes: DataFrame, sample: np.ndarray, cosine: float, recall: float) -> DataFrame:
    half = sample.shape[1] // 2
    entries = max(1, round((classes.count() / CELL_ROWS) ** 0.5))
    books = codebook(sample[:, :half], entries), codebook(sample[:, half:], entries)
    visits = visits_for_recall(sample[:2048], books, cosine, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                cells = nearest_cells(directions(matrix(part.column(1).to_pylist())), books, visits).astype(np.int32)
                walks = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells[:, 0]), walks],
                                                 names=["id", "vector", "copies", "home", "cells"])

    routed = materialize(classes.select("id", "vector", "copies").mapInArrow(
        route, "id long, vector binary, copies long, home int, cells array<int>"), "cells")
    # Full cells are cut into tiles: each slice of the vectors at home meets each slice of the visitors.
    parts = lambda most: F.ceil(F.count(F.lit(1)) / most).cast("int")
    tiles = materialize(routed.groupBy(F.col("home").alias("cell")).agg(parts(HOMES).alias("home_parts")).join(
        routed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(parts(ASKING).alias("asking_parts")), "cell"), "tiles")
    slice_of = lambda count: F.array(F.pmod(F.xxhash64("id"), F.col(count)).cast("int"))
    all_of = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    at_home = (routed.withColumn("cell", F.col("home")).join(tiles, "cell").withColumn("asks", F.lit(False))
               .withColumn("x", F.explode(slice_of("home_parts"))).withColumn("y", F.explode(all_of("asking_parts"))))
    visiting = (routed.withColumn("cell", F.explode("cells")).join(tiles, "cell").withColumn("asks", F.lit(True))
                .withColumn("x", F.explode(all_of("home_parts"))).withColumn("y", F.explode(slice_of("asking_parts"))))
    return (at_home.unionByName(visiting).groupBy("cell", "x", "y")
            .applyInPandas(lambda group: _compare(group, cosine), "id long, links long, root long"))
