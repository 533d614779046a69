"""Scaler and isolation forest laws, and path lengths on a hand-made tree."""

import math

import numpy as np
from pyspark.sql import functions as F

from fraudlens.operators import detector as dt
from fraudlens.operators import ingest as ig
from fraudlens.operators import models as md
from fraudlens.sources.tables import read_table


def test_average_path():
    assert md.average_path(1) == 0.0 and md.average_path(2) == 1.0
    for n in (3, 64, 65, 256):
        harmonic = sum(1 / k for k in range(1, n))
        assert math.isclose(md.average_path(n), 2 * harmonic - 2 * (n - 1) / n, rel_tol=1e-5)


def test_path_lengths_on_a_small_tree():
    # one tree: root splits feature 0 at 0.5; left leaf holds 3 rows at depth 1, right leaf 1 row
    forest = {"feature": np.array([[0, -1, -1]]), "threshold": np.array([[0.5, 0, 0]]),
              "left": np.array([[1, -1, -1]]), "right": np.array([[2, -1, -1]]),
              "size": np.array([[4, 3, 1]]), "depth": np.array([[0, 1, 1]])}
    x = np.zeros((2, 8))
    x[1, 0] = 0.9
    got = md.path_lengths(x, forest)
    assert np.allclose(got, [1 + md.average_path(3), 1 + md.average_path(1)])


def test_scaler_and_forest_laws(spark, sf001):
    accepted = ig.ingest_standard(read_table(spark, sf001, "txn_messages"))
    featured = dt.transaction_features(accepted).select("topic", "partition", "offset", "features").persist()
    stats = md.scaler_stats(featured)
    scaled = md.standardize(featured, stats).persist()
    for k in range(8):
        m, s = scaled.agg(F.avg(F.col("scaled")[k]), F.stddev_pop(F.col("scaled")[k])).first()
        assert abs(m) < 1e-6
        assert abs(s - 1) < 1e-6 or s < 1e-9
    nodes, psi = md.fit_isolation_forest(scaled)
    nodes = nodes.persist()
    assert nodes.select("tree").distinct().count() == 100
    assert nodes.agg(F.max("depth")).first()[0] <= math.ceil(math.log2(psi))
    scored, offset = md.isolation_forest_scores(scaled, nodes, psi)
    scored = scored.persist()
    share = scored.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert 0.04 <= share <= 0.06
    lo, hi = scored.agg(F.min("fraud_score"), F.max("fraud_score")).first()
    assert 0.26 <= lo and hi <= 0.74
    median = scored.agg(F.percentile("fraud_score", 0.5)).first()[0]
    extreme = spark.createDataFrame([([8.0] * 8,)], "scaled array<double>")
    probe, _ = md.isolation_forest_scores(extreme, nodes, psi, offset=offset)
    assert probe.first()["fraud_score"] > median


def test_the_newest_usable_model_scores_and_rules_stand_in(spark):
    from datetime import datetime

    from fraudlens.sources.tables import SCHEMAS

    def model(kind, day, weights=8, means=None, scales=None, intercept=0.5):
        return (f"m{day}", f"v{day}", kind, [1.0] + [0.0] * (weights - 1), intercept, means, scales, datetime(2025, 3, day))

    rows = spark.createDataFrame([([2.0] + [0.0] * 7, 0.3), ([float("nan")] + [0.0] * 7, 0.4)],
                                 "features array<double>, raw_score double")

    def scores(*models):
        saved = spark.createDataFrame(list(models), SCHEMAS["saved_models"])
        got = md.score_with_model_or_rules(rows, saved).orderBy("raw_score").collect()
        return [(round(r.fraud_score, 6), r.scored_by) for r in got]

    sigmoid = lambda x: round(1 / (1 + math.exp(-x)), 6)
    rules = (0.4, "rules")
    assert scores() == [(0.3, "rules"), rules]
    assert scores(model("unknown", 3), model("probability", 2, weights=7), model("label", 1, scales=[1.0] * 8)) == [
        (0.3, "rules"), rules]
    assert scores(model("probability", 1), model("unknown", 2)) == [(sigmoid(2.5), "v1"), rules]
    assert scores(model("decision", 2), model("probability", 1)) == [(sigmoid(-2.5), "v2"), rules]
    assert scores(model("label", 1, means=[1.0] * 8, scales=[2.0] * 8)) == [(0.9, "v1"), rules]
    assert scores(model("label", 1, intercept=-3.0)) == [(0.1, "v1"), rules]


def test_classifiers_score_by_probability_or_margin(spark):
    from pyspark.ml.classification import LinearSVC, LogisticRegression
    from pyspark.ml.functions import array_to_vector

    rows = spark.createDataFrame([([float(x), 1.0], float(x > 4)) for x in range(10)], "features array<double>, label double")
    labelled = rows.withColumn("vector", array_to_vector("features"))
    for learner in (LogisticRegression, LinearSVC):
        model = learner(featuresCol="vector", labelCol="label", maxIter=20, regParam=0.1).fit(labelled)
        model.setFeaturesCol("_features_vec")
        scores = [r.fraud_score for r in md.classifier_scores(rows, model).orderBy(F.col("features")[0]).collect()]
        assert scores == sorted(scores) and len(set(scores)) == 10
        assert 0 <= scores[0] < 0.5 < scores[-1] <= 1


def test_leaf_lengths_are_found_once_per_size_not_per_row(monkeypatch):
    calls = []
    known = md.average_path
    monkeypatch.setattr(md, "average_path", lambda n: calls.append(n) or known(n))
    forest = {"feature": np.array([[0, -1, -1]]), "threshold": np.array([[0.5, 0, 0]]),
              "left": np.array([[1, -1, -1]]), "right": np.array([[2, -1, -1]]),
              "size": np.array([[4, 3, 1]]), "depth": np.array([[0, 1, 1]])}
    x = np.random.default_rng(1).random((1000, 8))
    assert np.array_equal(md.path_lengths(x, forest), np.where(x[:, 0] < 0.5, 1 + known(3), 1.0))
    assert len(calls) <= 3


def test_samples_are_drawn_by_compiled_expressions(spark):
    rows = spark.range(1000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                    F.array(*[F.rand(k) for k in range(8)]).alias("scaled"))
    nodes, psi = md.fit_isolation_forest(rows, trees=5, sample_size=16)
    # a lambda would be interpreted for each tree and row
    assert "lambda" not in nodes._jdf.queryExecution().optimizedPlan().toString()
    roots = nodes.filter("node = 0").collect()
    assert psi == 16 and [r["size"] for r in roots] == [16] * 5
