"""Feature scaling and model scoring: an isolation forest and pluggable classifiers.

The forest follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): each tree is grown on a
random sample of at most 256 rows with random features and random split points, up to depth
ceil(log2(sample size)). Trees are grown in parallel, one task per tree, from hash-chosen
samples; the grown forest is a small table (trees x at most 2^(depth+1) nodes) that is
broadcast for scoring inside an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

N_FEATURES = 8
EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size bigint, depth int")


def average_path(n: float) -> float:
    """c(n) = 2 H(n - 1) - 2 (n - 1) / n, the mean unsuccessful-search path in a random BST."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    harmonic = sum(1.0 / k for k in range(1, int(n))) if n <= 64 else math.log(n - 1.0) + EULER_GAMMA + 0.5 / (n - 1.0)
    return 2.0 * harmonic - 2.0 * (n - 1.0) / n


def scaler_stats(featured: DataFrame, column: str = "features") -> DataFrame:
    """One row: per-position mean and scale (population deviation; 1 where it is 0)."""
    aggs = []
    for k in range(N_FEATURES):
        aggs += [F.avg(F.col(column)[k]).alias(f"m{k}"), F.stddev_pop(F.col(column)[k]).alias(f"s{k}")]
    stats = featured.agg(*aggs)
    return stats.select(
        F.array(*[F.col(f"m{k}") for k in range(N_FEATURES)]).alias("mean"),
        F.array(*[F.when(F.coalesce(F.col(f"s{k}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"s{k}"))
                  for k in range(N_FEATURES)]).alias("scale"))


def standardize(featured: DataFrame, stats: DataFrame, column: str = "features") -> DataFrame:
    """Adds ``scaled``: (x - mean) / scale per position, using a one-row statistics table."""
    scaled = F.transform(F.col(column), lambda x, i: (x - F.col("mean")[i]) / F.col("scale")[i])
    return featured.crossJoin(F.broadcast(stats)).withColumn("scaled", scaled).drop("mean", "scale")


def _grow_tree(tree: int, sample: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    rng = np.random.default_rng([seed, tree])
    nodes: list[tuple] = []
    stack = [(0, np.arange(len(sample)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        part = sample[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        lo, hi = part.min(axis=0), part.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            nodes.append((tree, node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        feature = int(rng.choice(usable))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        left, right = next_id, next_id + 1
        next_id += 2
        nodes.append((tree, node, feature, threshold, left, right, len(idx), depth))
        goes_left = part[:, feature] < threshold
        stack.append((right, idx[~goes_left], depth + 1))
        stack.append((left, idx[goes_left], depth + 1))
    return nodes


def fit_isolation_forest(scaled: DataFrame, trees: int = 100, sample_size: int = 256, seed: int = 42,
                         column: str = "scaled", row_key: list[str] | None = None) -> tuple[DataFrame, int]:
    """(node table, sample size used). Each tree takes the ``sample_size`` rows with the smallest
    hash of (seed, tree, row key). All rows take part in every tree's draw; rows whose hash for a tree is
    far above what the sample can reach are left out before the ranking."""
    key = row_key or ["topic", "partition", "offset"]
    n = scaled.count()
    psi = int(min(sample_size, n))
    reach = int(2 ** 63 * min(1.0, 4.0 * psi / max(n, 1))) - 1
    # plain rows per tree, not a lambda over an array: Spark compiles the draws, and there are trees x rows of them
    per_tree = (scaled.select(column, F.xxhash64(F.lit(seed), *[F.col(c) for c in key]).alias("_h"))
                .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
                .withColumn("_r", F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("tree"), F.col("_h")), 1))
                .filter(F.col("_r") <= reach))
    ranked = per_tree.withColumn("_n", F.row_number().over(Window.partitionBy("tree").orderBy("_r", "_h")))
    chosen = ranked.filter(F.col("_n") <= psi).select("tree", column)
    max_depth = max(1, math.ceil(math.log2(max(psi, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iat[0])
        sample = np.stack(pdf[column].to_numpy()).astype(np.float64)
        return pd.DataFrame(_grow_tree(tree, sample, seed, max_depth),
                            columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    nodes = chosen.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)
    return nodes, psi


def _forest_arrays(nodes: pd.DataFrame) -> dict:
    trees = sorted(nodes["tree"].unique())
    width = int(nodes["node"].max()) + 1
    shape = (len(trees), width)
    arr = {k: np.full(shape, -1, dtype=np.int64) for k in ("feature", "left", "right", "size", "depth")}
    arr["threshold"] = np.zeros(shape)
    index = {t: i for i, t in enumerate(trees)}
    ti = nodes["tree"].map(index).to_numpy()
    ni = nodes["node"].to_numpy()
    for k in ("feature", "left", "right", "size", "depth"):
        arr[k][ti, ni] = nodes[k].to_numpy()
    arr["threshold"][ti, ni] = nodes["threshold"].to_numpy()
    return arr


def path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean path length of each row of ``x`` over the forest, with c(size) added at leaves."""
    n_trees, width = forest["feature"].shape
    sizes, which = np.unique(forest["size"], return_inverse=True)
    length = forest["depth"] + np.array([average_path(float(n)) for n in sizes])[which.reshape(forest["size"].shape)]
    inner = forest["feature"] >= 0
    feature = np.where(inner, forest["feature"], 0)
    # the two next nodes of a node lie side by side; a leaf leads to itself
    here = np.arange(width)
    following = np.stack([np.where(inner, forest["right"], here), np.where(inner, forest["left"], here)], axis=2)
    values, first = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    total = np.zeros(len(x))
    for t in range(n_trees):
        node = np.zeros(len(x), dtype=np.int64)
        following_t = following[t].ravel()
        for _ in range(int(forest["depth"][t].max())):
            goes_left = values.take(first + feature[t].take(node)) < forest["threshold"][t].take(node)
            node = following_t.take(2 * node + goes_left)
        total += length[t].take(node)
    return total / n_trees


def anomaly_column(spark: SparkSession, nodes: DataFrame, sample_size: int, column: str = "scaled") -> Column:
    """Column with 2^(-mean path / c(sample size)); the forest is collected (bounded size) and broadcast."""
    forest = spark.sparkContext.broadcast(_forest_arrays(nodes.toPandas()))
    norm = average_path(sample_size)

    @F.pandas_udf(DoubleType())
    def anomaly(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        arrays = forest.value
        for entries in batches:
            x = np.column_stack([entry.to_numpy(dtype=np.float64) for entry in entries])
            yield pd.Series(np.power(2.0, -path_lengths(x, arrays) / norm))

    return anomaly(*[F.col(column)[k] for k in range(N_FEATURES)])


def _keep(df: DataFrame) -> DataFrame:
    return df


def isolation_forest_scores(scaled: DataFrame, nodes: DataFrame, sample_size: int,
                            contamination: float = 0.05, offset: float | None = None,
                            prepare: Callable[[DataFrame], DataFrame] = _keep) -> tuple[DataFrame, float]:
    """(scored rows with anomaly, fraud_score, is_anomaly; offset). The offset is the
    ``contamination`` quantile of -anomaly over ``scaled`` unless given.

    ``prepare`` receives the rows with their anomaly, for example to materialize them, as both the
    offset and the scores read them.
    """
    spark = scaled.sparkSession
    with_anomaly = prepare(scaled.withColumn("anomaly", anomaly_column(spark, nodes, sample_size)))
    if offset is None:
        offset = with_anomaly.agg(F.percentile_approx(-F.col("anomaly"), contamination, 100000)).first()[0]
    decision = -F.col("anomaly") - F.lit(offset)
    scored = (with_anomaly.withColumn("fraud_score", F.lit(1.0) / (F.lit(1.0) + F.exp(decision)))
              .withColumn("is_anomaly", F.col("fraud_score") >= 0.5))
    return scored, float(offset)


def save_forest(nodes: DataFrame, stats: DataFrame, sample_size: int, offset: float, path: str) -> None:
    """Saves the forest as new Parquet tables under ``path``: nodes, scaler statistics, parameters."""
    nodes.write.parquet(f"{path}/nodes")
    stats.write.parquet(f"{path}/scaler")
    stats.sparkSession.createDataFrame([(sample_size, offset)], "sample_size int, offset double") \
        .write.parquet(f"{path}/params")


def load_forest(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, int, float]:
    nodes = spark.read.parquet(f"{path}/nodes")
    stats = spark.read.parquet(f"{path}/scaler")
    params = spark.read.parquet(f"{path}/params").first()
    return nodes, stats, int(params["sample_size"]), float(params["offset"])


def usable_models(models: DataFrame) -> DataFrame:
    """The saved linear models that fit the feature vector.

    A model answers with a probability, a decision value or a label. It needs a weight per feature
    and, where it has a scaler, a mean and a scale other than zero per feature.
    """
    def per_feature(name: str) -> Column:
        return (F.size(name) == N_FEATURES) & F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x))

    scaler = F.col("means").isNull() & F.col("scales").isNull() | (
        per_feature("means") & per_feature("scales") & F.forall("scales", lambda x: x != 0))
    return models.filter(F.col("kind").isin("probability", "decision", "label") & per_feature("weights")
                         & F.col("intercept").isNotNull() & scaler)


def newest_usable_model(models: DataFrame) -> DataFrame:
    """The latest saved model that fits the feature vector; no row where none does."""
    return (usable_models(models).orderBy(F.col("saved_at").desc_nulls_last(), "id").limit(1)
            .select("version", "kind", "weights", "intercept", "means", "scales"))


def with_linear_answer(rows: DataFrame) -> DataFrame:
    """Adds ``answer``: the fraud score of ``features`` by the saved model in the same row; null if not a number.

    A decision value is low for fraud; a label of fraud scores 0.9, else 0.1.
    """
    parts = F.transform("weights", lambda weight, k: weight * (
        (F.col("features")[k] - F.coalesce(F.col("means")[k], F.lit(0.0))) / F.coalesce(F.col("scales")[k], F.lit(1.0))))
    value = F.aggregate(parts, F.col("intercept"), lambda total, part: total + part)
    margin = F.col("margin")
    answer = (F.when(F.col("kind") == "probability", 1 / (1 + F.exp(-margin)))
              .when(F.col("kind") == "decision", 1 / (1 + F.exp(margin)))
              .when(margin > 0, 0.9).otherwise(0.1))
    usable = F.col("kind").isNotNull() & margin.isNotNull() & ~F.isnan(margin)
    return rows.withColumn("margin", value).withColumn("answer", F.when(usable, answer)).drop("margin")


def score_with_model_or_rules(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Adds ``fraud_score`` and ``scored_by`` to rows with ``features`` and the rule score ``raw_score``.

    The newest usable model scores a row; where there is none, or its answer is not a number, the
    rule score stands.
    """
    return (with_linear_answer(scored.join(F.broadcast(newest_usable_model(models)), F.lit(True), "left"))
            .withColumn("fraud_score", F.coalesce("answer", "raw_score"))
            .withColumn("scored_by", F.when(F.col("answer").isNotNull(), F.col("version")).otherwise("rules"))
            .drop("answer", "version", "kind", "weights", "intercept", "means", "scales"))


def classifier_scores(featured: DataFrame, model, column: str = "features") -> DataFrame:
    """Fraud probability from a fitted MLlib classifier, clipped to [0, 1].

    The class-1 probability is used when the model gives probabilities (the only one when it
    gives one). A model that gives margins scores by the margin of its first class, which is low for
    fraud. Otherwise the prediction maps to 0.9 for label 1 and 0.1 for others.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array

    vec = featured.withColumn("_features_vec", array_to_vector(F.col(column)))
    out = model.transform(vec)
    if "probability" in out.columns:
        probs = vector_to_array("probability")
        score = F.when(F.size(probs) > 1, probs[1]).otherwise(probs[0])
    elif "rawPrediction" in out.columns:
        score = 1 / (1 + F.exp(vector_to_array("rawPrediction")[0]))
    else:
        score = F.when(F.col("prediction") == 1, F.lit(0.9)).otherwise(F.lit(0.1))
    return out.withColumn("fraud_score", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)))
