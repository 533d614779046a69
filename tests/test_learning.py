"""Learning from investigations, compared with plain Python and numpy on small rows."""

import math
import random
from datetime import datetime, timezone

import numpy as np
import pytest

from fraudlens.operators import learning as ln
from fraudlens.operators import models as md
from fraudlens.plans import jobs
from fraudlens.plans import queries as q
from fraudlens.sources.tables import SCHEMAS, read_table

LABELLED = "transaction_id string, features array<double>, raw_score double, label int"


def labelled_rows(n: int) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(n):
        features = [rng.randrange(65) / 64 for _ in range(7)] + [0.25]  # exact sums; the last one never varies
        fraud = int(rng.random() < 1 / (1 + math.exp(4 - 5 * features[0] - 2 * features[5])))
        rows.append((f"t{i}", features, round(features[5], 1), fraud))
    return rows


def test_labels_come_from_investigations(spark):
    transactions = spark.createDataFrame([(t,) for t in ("quiet", "bad", "good", "open", "both", "no case")],
                                         "transaction_id string")
    alerts = spark.createDataFrame([("a1", "bad"), ("a2", "good"), ("a3", "open"), ("a4", "both"), ("a5", "both"),
                                    ("a6", "no case"), ("a7", "not stored")], "id string, transaction_id string")
    cases = spark.createDataFrame(
        [("a1", "confirmed_fraud"), ("a1", "false_positive"), ("a2", "false_positive"), ("a3", None),
         ("a4", "false_positive"), ("a5", "confirmed_fraud"), (None, "confirmed_fraud")], "alert_id string, resolution string")
    got = {r.transaction_id: r.label for r in ln.labelled_transactions(transactions, alerts, cases).collect()}
    assert got == {"quiet": 0, "bad": 1, "good": 0, "both": 1}


def test_classifier_reaches_the_least_loss(spark):
    rows = labelled_rows(400)
    model = ln.fit_fraud_classifier(spark.createDataFrame(rows, LABELLED)).first()
    x, y = np.array([r[1] for r in rows]), np.array([r[3] for r in rows])
    scale = x.std(axis=0)
    scale[scale < 1e-12] = 1
    z = np.column_stack([(x - x.mean(axis=0)) / scale, np.ones(len(x))])
    penalty = np.array([0.005] * 8 + [0])

    def loss(w):
        return np.logaddexp(0, np.where(y == 1, -1, 1) * (z @ w)).mean() + (penalty * w * w).sum()

    best = np.zeros(9)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-z @ best))
        hessian = (z * (p * (1 - p))[:, None]).T @ z / len(z) + np.diag(2 * penalty + 1e-12)
        best -= np.linalg.solve(hessian, z.T @ (p - y) / len(z) + 2 * penalty * best)
    assert model.loss == pytest.approx(loss(np.array([*model.weights, model.intercept])), rel=1e-9)
    assert loss(best) <= model.loss * (1 + 1e-9) and model.loss <= loss(best) * 1.0001
    assert (model.kind, model.training_rows, model.frauds) == ("probability", 400, y.sum())


def test_no_classifier_from_one_label(spark):
    rows = [(*r[:3], 0) for r in labelled_rows(20)]
    assert ln.fit_fraud_classifier(spark.createDataFrame(rows, LABELLED)).count() == 0
    assert ln.fit_fraud_classifier(spark.createDataFrame([], LABELLED)).count() == 0


def test_comparison_counts_every_pair(spark):
    rows = labelled_rows(150)
    now = datetime(2025, 3, 3, tzinfo=timezone.utc)
    weights = [3.0, 0.0, 0.0, 0.0, 0.0, 2.0, 0.0, 0.0]
    models = [("p", "1", "probability", weights, -2.5, None, None, now),
              ("sure", "2", "probability", [900 * w for w in weights], -2250.0, None, None, now),
              ("d", "3", "decision", [-w for w in weights], 2.5, [0.125] * 8, [2.0] * 8, now),
              ("l", "4", "label", weights, -2.5, None, None, now),
              ("nan", "5", "label", weights, float("nan"), None, None, now),
              ("short", "6", "label", weights[:7], 0.0, None, None, now)]
    got = {r.model_id: r for r in ln.compare_fraud_models(
        spark.createDataFrame(rows, LABELLED), spark.createDataFrame(models, SCHEMAS["saved_models"])).collect()}
    assert set(got) == {"p", "sure", "d", "l", "nan", "rules"}

    def sigmoid(v):
        return 1 / (1 + math.exp(-v)) if v > -700 else 0.0

    def margin(features, scale=1.0, mean=0.0, divisor=1.0):
        total = -2.5 * scale
        for w, f in zip(weights, features):
            total = total + w * scale * ((f - mean) / divisor)
        return total

    scores = {"p": lambda r: sigmoid(margin(r[1])), "sure": lambda r: sigmoid(margin(r[1], 900)),
              "d": lambda r: sigmoid(margin(r[1], 1.0, 0.125, 2.0)), "l": lambda r: 0.9 if margin(r[1]) > 0 else 0.1,
              "nan": lambda r: 0.0, "rules": lambda r: r[2]}
    for name, score in scores.items():
        fraud, legit = ([score(r) for r in rows if r[3] == label] for label in (1, 0))
        flagged, caught = sum(s >= 0.5 for s in fraud + legit), sum(s >= 0.5 for s in fraud)
        auc = sum((a > b) + (a == b) / 2 for a in fraud for b in legit) / (len(fraud) * len(legit))
        r = got[name]
        assert (r.frauds, r.flagged, r.caught) == (len(fraud), flagged, caught), name
        assert r.precision == pytest.approx(caught / flagged if flagged else 0)
        assert r.recall == pytest.approx(caught / len(fraud)) and r.auc == pytest.approx(auc, abs=1e-12)


def test_comparison_without_labelled_rows(spark):
    got = ln.compare_fraud_models(spark.createDataFrame([], LABELLED), spark.createDataFrame([], SCHEMAS["saved_models"]))
    assert [tuple(r) for r in got.collect()] == [("rules", 0, 0, 0, 0.0, 0.0, None)]


def test_drift_of_each_feature(spark):
    def side(values):
        return spark.createDataFrame([([v] + [0.5] * 7,) for v in values], "features array<double>")

    old, new = [0.05, 0.1 - 1e-12, 0.15, 1.0], [0.95, 0.05, 0.3]
    got = {r.feature: r for r in ln.feature_drift_report(side(old), side(new)).collect()}
    shares = [({0: 1 / 4, 1: 2 / 4, 9: 1 / 4}.get(b, 0.0001), {0: 1 / 3, 3: 1 / 3, 9: 1 / 3}.get(b, 0.0001)) for b in range(10)]
    assert got["amount_normalized"].psi == pytest.approx(sum((n - o) * math.log(n / o) for o, n in shares))
    assert got["amount_normalized"].new_mean == pytest.approx(sum(new) / 3)
    assert len(got) == 8 and got["location_risk"].psi == 0 and got["location_risk"].old_mean == 0.5
    assert ln.feature_drift_report(side(old), side([])).count() == 0


def test_retrained_model_scores_transactions(spark, sf001, scratch_dir):
    assert jobs.train_fraud_classifier(spark, sf001, scratch_dir, "new") == 1
    models = read_table(spark, scratch_dir, "saved_models")
    rows = spark.createDataFrame([([0.1] * 8, 0.3)], "features array<double>, raw_score double")
    scored = md.score_with_model_or_rules(rows, models).first()
    assert scored.scored_by == "new" and 0 < scored.fraud_score < 1


def test_queries_over_whole_tables(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        assert {r.feature for r in q.feature_drift_report(spark, tables).collect()} == set(ln.FEATURE_COLUMNS)
        compared = q.compare_fraud_models(spark, tables).collect()
        assert len({r.model_id for r in compared}) == len(compared) > 1
        assert len({r.frauds for r in compared}) == 1
