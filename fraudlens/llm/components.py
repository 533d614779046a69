"""Connected components: of a link table with joins and group-wise minima, of rows in a task with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Alternates two steps until the links stay as they are: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Each step keeps the
    components and at most the number of links; the rounds grow with the logarithm of the
    longest path. Links with a null end and links of a node to itself count for nothing; nodes
    without links get no row. A node with very many links is a skewed join key, which Spark's
    adaptive joins split.
    """
    current = materialize(links.where("a <> b")
                          .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = _state(current)
    while state[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = materialize(large.where("u <> v").distinct(), "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        small = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))))
        current = materialize(small.where("u <> v").distinct(), "links")
        before, state = state, _state(current)
        if before == state:
            break
    nodes = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    roots = current.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return nodes.union(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def settle(parent: np.ndarray) -> np.ndarray:
    """Lets every row point at the root of its tree."""
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent[:] = up


def merge_linked(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the trees of the linked rows ``a`` and ``b``; the lowest row of a tree is its root."""
    while len(a):
        settle(parent)
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
