"""Approximate nearest neighbours by cosine: one navigable small-world graph for each shard.

A graph has layers. The lowest holds all vectors of the shard, each higher one a fraction of them,
and every layer is one flat array with a row of neighbours for each vector. As the vectors are
numbered from the top layer down, a layer holds the first so many. A search walks down from the
top, always to the nearest neighbour, and keeps a list of the best in the lowest layer. Searches
and insertions run in step for many vectors at once. The shards' results are merged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.vectors import directions, matrix, usable_vectors, vector_lengths
from fraudlens.session import materialize

SHARD = 8192
LINKS = 12
BATCH = 256
QUERIES = 4096


def _beam(units: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, similarities) of the ``width`` best found in one layer for each query, best first; -1 where fewer."""
    n = len(queries)
    seen = np.zeros((n, len(links) + 1), bool)  # the last column takes missing neighbours
    seen[:, -1] = True
    best = np.full((n, width), -1)
    near = np.full((n, width), -np.inf)
    done = np.ones((n, width), bool)
    start = start.reshape(n, -1)[:, :width]
    known = start >= 0
    best[:, :start.shape[1]] = start
    near[:, :start.shape[1]] = np.where(known, np.einsum("qd,qsd->qs", queries, units[start]), -np.inf)
    done[:, :start.shape[1]] = ~known
    seen[np.arange(n)[:, None], start] = True
    active = np.arange(n)
    while len(active):
        pick = np.where(done[active], -np.inf, near[active]).argmax(axis=1)
        open_ = ~done[active, pick]
        active, pick = active[open_], pick[open_]
        if not len(active):
            break
        done[active, pick] = True
        reached = links[best[active, pick]]
        fresh = ~seen[active[:, None], reached]
        seen[active[:, None], reached] = True
        similar = np.where(fresh, np.einsum("qd,qmd->qm", queries[active], units[reached]), -np.inf)
        every = np.concatenate((near[active], similar), axis=1)
        order = (-every).argsort(axis=1, kind="stable")[:, :width]
        near[active] = np.take_along_axis(every, order, 1)
        best[active] = np.take_along_axis(np.concatenate((best[active], np.where(fresh, reached, -1)), axis=1), order, 1)
        done[active] = np.take_along_axis(np.concatenate((done[active], ~fresh), axis=1), order, 1)
    return best, near


def _choose(units: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours for each row of candidates: first those nearer to it than to a chosen one, then the rest."""
    order = (-near).argsort(axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    between = np.einsum("qad,qbd->qab", units[found], units[found])
    chosen = np.zeros(found.shape, bool)
    for c in range(found.shape[1]):
        blocked = (chosen & (between[:, c] > near[:, c, None])).any(axis=1)
        chosen[:, c] = ~blocked & (found[:, c] >= 0) & (chosen.sum(axis=1) < most)
    rank = np.where(found < 0, 2, ~chosen).argsort(axis=1, kind="stable")[:, :most]
    return np.take_along_axis(found, rank, 1)


def build_graph(units: np.ndarray, links: int = LINKS, width: int = 32) -> list[np.ndarray]:
    """The layers of the graph over ``units``, lowest first; missing neighbours are -1. Rows must be in random order."""
    sizes = [len(units)]
    while sizes[-1] > links * 2:
        sizes.append(sizes[-1] // links)
    layers = [np.full((n, links * (2 if i == 0 else 1)), -1) for i, n in enumerate(sizes)]
    at = 1
    while at < len(units):
        upto = min(len(units), at + min(BATCH, max(1, at // 2)), *[n for n in sizes if n > at])
        new = np.arange(at, upto)
        start = np.zeros((len(new), 1), int)
        for level in reversed(range(len(layers))):
            table = layers[level]
            if at >= len(table):
                start = _beam(units, table, units[new], start, 1)[0]
                continue
            found, near = _beam(units, table, units[new], start, width)
            start = found[:, :4]
            among = units[new] @ units[new].T
            np.fill_diagonal(among, -np.inf)
            peers = (-among).argsort(axis=1, kind="stable")[:, :links]
            found = np.concatenate((found, np.where(np.eye(len(new), dtype=bool)[np.arange(len(new))[:, None], peers], -1, new[peers])), axis=1)
            near = np.concatenate((near, np.take_along_axis(among, peers, 1)), axis=1)
            table[new] = _pad(_choose(units, found, near, links), table.shape[1])
            _link_back(units, table, new)
        at = upto
    return layers


def _pad(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])), constant_values=-1)


def _link_back(units: np.ndarray, table: np.ndarray, new: np.ndarray) -> None:
    """Adds the new vectors to the rows of their neighbours, eight for each neighbour at a time."""
    source, target = np.repeat(new, table.shape[1]), table[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    present = (table[target] == source[:, None]).any(axis=1)
    source, target = source[~present], target[~present]
    order = target.argsort(kind="stable")
    source, target = source[order], target[order]
    turn = np.arange(len(target)) - np.searchsorted(target, target)
    for low in range(0, int(turn.max(initial=-1)) + 1, 8):
        some = (turn >= low) & (turn < low + 8)
        rows, at = np.unique(target[some], return_inverse=True)
        added = np.full((len(rows), 8), -1)
        added[at, turn[some] - low] = source[some]
        found = np.concatenate((table[rows], added), axis=1)
        near = np.where(found >= 0, np.einsum("qd,qmd->qm", units[rows], units[found]), -np.inf)
        table[rows] = _choose(units, found, near, table.shape[1])


def search_graph(units: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` best vectors found for each query, best first."""
    start = np.zeros((len(queries), 1), int)
    for table in reversed(layers[1:]):
        start = _beam(units, table, queries, start, 4)[0]
    return _beam(units, layers[0], queries, start, width)[0]


def build_index(rows: DataFrame, length: int, nearest: int = 5, shard: int = SHARD) -> DataFrame:
    """(shard, vectors, members, sizes, links): one row of flat arrays for each shard of about ``shard`` vectors.

    Vectors with other than ``length`` components are left out.

    Equal vectors are one point of the graph. ``members`` has the ``nearest`` + 1 smallest vec_ids of
    each point, which is all that a list of ``nearest`` neighbours can show of it.
    """
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = materialize(usable_vectors(rows, length).withColumn("nth", smallest).where(F.col("nth") <= nearest + 1)
                         .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members")), "points")
    shards = max(1, -(-points.count() // shard))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "vector"], ignore_index=True)
        vectors = matrix(group["vector"])
        layers = build_graph(directions(vectors).astype(np.float32))
        members = np.stack([np.pad(m, (0, nearest + 1 - len(m)), constant_values=-1) for m in group["members"]])
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "vectors": [vectors.tobytes()],
                             "points": [len(vectors)], "members": [members.astype("<i8").tobytes()],
                             "sizes": [[len(t) for t in layers]],
                             "links": [b"".join(t.astype("<i4").tobytes() for t in layers)]})

    return (points.withColumn("place", F.xxhash64("vector")).withColumn("shard", F.pmod("place", F.lit(shards)).cast("int"))
            .withColumn("place", F.xxhash64("place")).groupBy("shard")
            .applyInPandas(build, "shard int, vectors binary, points long, members binary, sizes array<int>, links binary"))


def nearest_vectors(rows: DataFrame, queries: DataFrame, nearest: int = 5, width: int = 144, shard: int = SHARD) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``nearest`` rows found for each of ``queries``.

    Both tables have (vec_id, embedding). A query's own vec_id is no candidate. ``score`` is the
    cosine of the original vectors in double precision; ties go to the smaller vec_id. Vectors
    without a direction (see ``usable_vectors``) take no part, and a query only meets vectors of its
    own length. With fewer candidates all are given.
    """
    found = [_nearest_of_length(rows, queries, length, nearest, width, shard) for length in vector_lengths(queries)]
    return reduce(DataFrame.unionByName, found) if found else queries.sparkSession.createDataFrame([], NEAREST)


NEAREST = "query_id long, rank int, vec_id long, score double"


def _nearest_of_length(rows: DataFrame, queries: DataFrame, length: int, nearest: int, width: int, shard: int) -> DataFrame:
    index = materialize(build_index(rows, length, nearest, shard), "neighbour-index")
    asked = materialize(usable_vectors(queries, length).distinct(), "queries")
    shards, blocks = index.count(), max(1, -(-asked.count() // QUERIES))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "query": [], "vec_id": [], "score": []})
        row = left.iloc[0]
        units = directions(np.frombuffer(row["vectors"], "<f8").reshape(row["points"], -1))
        members = np.frombuffer(row["members"], "<i8").reshape(row["points"], -1)
        flat, layers = np.frombuffer(row["links"], "<i4"), []
        for i, size in enumerate(row["sizes"]):
            taken = size * LINKS * (2 if i == 0 else 1)
            layers.append(flat[:taken].reshape(size, -1).astype(np.int64))
            flat = flat[taken:]
        small, out = units.astype(np.float32), []
        for at in range(0, len(right), BATCH):
            part = right.iloc[at:at + BATCH]
            asking, ids = directions(matrix(part["vector"])), part["vec_id"].to_numpy()
            found = search_graph(small, layers, asking.astype(np.float32), min(width, max(2 * nearest, len(units))))
            score = np.where(found >= 0, np.einsum("qd,qmd->qm", asking, units[found]), -np.inf)
            vec_id = np.where(found[:, :, None] >= 0, members[found], -1)
            valid = (vec_id >= 0) & (vec_id != ids[:, None, None])
            vec_id, valid = vec_id.reshape(len(part), -1), valid.reshape(len(part), -1)
            score = np.where(valid, np.repeat(score, members.shape[1], axis=1), -np.inf)
            order = np.lexsort((vec_id, -score), axis=1)[:, :nearest]
            keep = np.take_along_axis(valid, order, 1)
            out.append(pd.DataFrame({
                "query_id": np.repeat(ids, keep.sum(axis=1)), "query": np.repeat(part["query"].to_numpy(), keep.sum(axis=1)),
                "vec_id": np.take_along_axis(vec_id, order, 1)[keep], "score": np.take_along_axis(score, order, 1)[keep]}))
        return pd.concat(out)

    # The given queries go to every shard, in blocks.
    sent = (asked.withColumn("query", F.xxhash64("vector")).withColumn("block", F.pmod("query", F.lit(blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(shards, 1) - 1)))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = held.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, query long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
