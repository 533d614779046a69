"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Nothing is known to be clean, so the classifiers minimise a positive-unlabelled risk: the loss of
taking unlabelled texts for clean, less the part of it that toxic texts among them cause, which
follows from the share of toxic texts. That difference estimates a loss and cannot be negative;
where it falls below zero, the step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.features import BITS, drawn, held_out, word_features
from fraudlens.llm.text import text_blocks


STEP = 0.2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(features: list[np.ndarray], positive: np.ndarray, prior: float, steps: int = 120,
                            rate: float = 0.1, shrink: float = 0.2, least: int = 4, seed: int = 0) -> np.ndarray:
    """Weights of all hashed features and, last, the bias of one logistic classifier.

    ``features`` has the distinct features of each text. Features of fewer than ``least`` texts get
    no weight, and every step draws all weights towards zero by ``shrink`` times its rate, so that
    only features with a steady pull keep one. A text's activation is ``STEP`` times the sum of its
    weights.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros((1 << BITS) + 1)
    used = np.bincount(np.concatenate(features), minlength=1 << BITS) >= least
    features = [f[used[f]] for f in features]
    toxic, other = np.flatnonzero(positive), np.flatnonzero(~positive)
    if not len(toxic) or not len(other):
        weights[-1] = -30 if not len(toxic) else 0
        return weights
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    parts = max(1, len(other) // 512)
    step = 0
    for _ in range(-(-steps // parts)):
        for some, rest in zip(np.array_split(rng.permutation(toxic), parts) if len(toxic) >= parts else [toxic] * parts,
                              np.array_split(rng.permutation(other), parts)):
            rows = np.concatenate((some, rest))
            flat = np.concatenate([features[i] for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(features[i]) for i in rows])
            score = _sigmoid(np.bincount(owner, weights[flat], minlength=len(rows)) * STEP + weights[-1])
            p, u = score[:len(some)], score[len(some):]
            # Logistic losses: -log s for "toxic", -log(1 - s) for "clean".
            clean = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
            sign = 1 if clean >= 0 else -1
            slope = np.concatenate(((sign > 0) * prior * (p - 1) / len(p) - sign * prior * p / len(p), sign * u / len(u)))
            gradient = np.append(np.bincount(flat, (slope * STEP)[owner], minlength=1 << BITS), slope.sum())
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient ** 2 - second)
            weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - shrink * rate, 0)
    return weights


def train(docs: DataFrame, toxic: DataFrame, prior: float, most_toxic: int = 4000, most_unlabelled: int = 9000,
          members: int = 3) -> np.ndarray:
    """One row of weights for each classifier. All learn from the same toxic texts and from their own unlabelled ones.

    ``toxic`` has the doc_ids of confirmed toxic texts. The bounds hold for the rows learnt from,
    at any size of ``docs``; held-out documents are never among them.
    """
    # Both lists have the stated bounds.
    chosen = (drawn(toxic, most_toxic, 1).select("doc_id", F.lit(True).alias("positive"))
              .union(drawn(docs, most_unlabelled, 2).select("doc_id", F.lit(False))))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("positive", "text", "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                document, feature = word_features(block)
                cuts = np.searchsorted(document, np.arange(block.documents + 1))
                part = batch.slice(block.first_row, block.documents)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2),
                     pa.array([feature[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["positive", "doc_id", "features"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["positive", "doc_id"], kind="stable")
        weights = fit_positive_unlabelled([np.frombuffer(f, "<i4") for f in group["features"]],
                                          group["positive"].to_numpy(), prior, seed=int(group["member"].iloc[0]))
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()]})

    extracted = rows.mapInArrow(extract, "positive boolean, doc_id long, features binary")
    own = F.when(F.col("positive"), F.sequence(F.lit(0), F.lit(members - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(members)).cast("int")))
    fitted = (extracted.withColumn("member", F.explode(own)).groupBy("member")
              .applyInPandas(fit, "weights binary").collect())
    if not fitted:
        return np.append(np.zeros(1 << BITS, np.float32), np.float32(-30))[None, :]
    return np.stack([np.frombuffer(r.weights, "<f4") for r in fitted])


def score_texts(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``; empty and null texts get the bias alone."""
    mean = weights.mean(axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                document, feature = word_features(block)
                score = _sigmoid(np.bincount(document, mean[feature], minlength=block.documents) * STEP + mean[-1])
                part = batch.slice(block.first_row, block.documents)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores every row of ``docs`` with classifiers learnt from ``labels`` (doc_id, toxic).

    The share of toxic texts is taken from the labelled rows outside the held-out quarter. Without
    a confirmed toxic text all scores are near zero.
    """
    counts = labels.where(~held_out() & F.col("toxic").isNotNull()).agg(F.avg("toxic").alias("share")).first()
    prior = min(max(counts.share or 0.0, 1e-3), 0.9)
    return score_texts(docs, train(docs, labels.where("toxic = 1"), prior), threshold)
