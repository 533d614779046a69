"""Quality scores from a factorisation machine over words, form and length.

The machine weighs every feature and every pair of features; the weight of a pair is the product
of two short vectors. All pairs together are half the squared sum of a text's vectors less the
sum of their squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.features import BITS, drawn, held_out, structure, word_features
from fraudlens.llm.text import TextBlock, text_blocks

RANK = 4
BINS = 16
FORMS = 9
SIZE = (1 << BITS) + FORMS * BINS


def machine_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, feature, value), sorted by document.

    A text's distinct words share a total squared value of one; each statistic of its form, its length among
    them, falls into one of ``BINS`` bins with value one.
    """
    document, word = word_features(block, beginnings=())
    value = 1 / np.sqrt(np.maximum(np.bincount(document, minlength=block.documents), 1))[document]
    bins = np.minimum((structure(block) * BINS).astype(np.int64), BINS - 1)
    form = (1 << BITS) + np.arange(FORMS) * BINS + bins
    document = np.concatenate((document, np.repeat(np.arange(block.documents), FORMS)))
    order = np.argsort(document, kind="stable")
    return (document[order], np.concatenate((word, form.ravel()))[order],
            np.concatenate((value, np.ones(form.size)))[order])


def activation(document, feature, value, count: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output for each document, and the sums of its vectors. The last row of ``weights`` is the bias."""
    parts = weights[feature] * value[:, None]
    parts = np.concatenate((parts, (parts[:, 1:] ** 2).sum(axis=1)[:, None]), axis=1)
    sums = np.stack([np.bincount(document, p, minlength=count) for p in parts.T], axis=1)
    vectors = sums[:, 1:-1]
    return weights[-1, 0] + sums[:, 0] + ((vectors ** 2).sum(axis=1) - sums[:, -1]) / 2, vectors


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 12, rate: float = 0.02,
                decay: float = 1e-4, seed: int = 0) -> np.ndarray:
    """Weights (feature, 1 + RANK) by Adagrad on the logistic loss; ``rows`` has (feature, value) of each text."""
    rng = np.random.default_rng(seed)
    weights = np.zeros((SIZE + 1, 1 + RANK))
    weights[:, 1:] = rng.normal(0, 0.02, (SIZE + 1, RANK))
    share = min(max(float(good.mean()), 0.01), 0.99)
    weights[-1] = 0
    weights[-1, 0] = np.log(share / (1 - share))
    seen = np.full_like(weights, 1e-4)
    for _ in range(rounds):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(rows) // 128)):
            feature = np.concatenate([rows[i][0] for i in batch])
            value = np.concatenate([rows[i][1] for i in batch])
            document = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            output, vectors = activation(document, feature, value, len(batch), weights)
            slope = (_sigmoid(output) - good[batch]) / len(batch)
            touched, at = np.unique(feature, return_inverse=True)
            pull = np.empty((len(feature), 1 + RANK))
            pull[:, 0] = value
            pull[:, 1:] = value[:, None] * vectors[document] - value[:, None] ** 2 * weights[feature, 1:]
            pull *= slope[document][:, None]
            gradient = np.stack([np.bincount(at, p, minlength=len(touched)) for p in pull.T], axis=1)
            gradient += decay * weights[touched]
            seen[touched] += gradient ** 2
            weights[touched] -= rate * gradient / np.sqrt(seen[touched])
            seen[-1, 0] += slope.sum() ** 2
            weights[-1, 0] -= rate * slope.sum() / np.sqrt(seen[-1, 0])
    return weights


def train(docs: DataFrame, labels: DataFrame, most: int = 8000) -> np.ndarray | None:
    """Fits the machine in one task on at most ``most`` labelled texts outside the held-out quarter."""
    labels = labels.where("quality is not null and doc_id is not null")
    chosen = drawn(labels, most, 4).distinct().join(labels, "doc_id").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # The chosen rows have the stated bound.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                document, feature, value = machine_features(block)
                cuts = np.searchsorted(document, np.arange(block.documents + 1))
                part = batch.slice(block.first_row, block.documents)
                cut = lambda x, kind: pa.array([x[a:b].astype(kind).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1).cast(pa.int32()), cut(feature, "<i4"),
                                                  cut(value, "<f4")], names=["doc_id", "good", "features", "amounts"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", kind="stable")
        rows = [(np.frombuffer(f, "<i4"), np.frombuffer(v, "<f4")) for f, v in zip(group["features"], group["amounts"])]
        weights = fit_machine(rows, group["good"].to_numpy().astype(float))
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()]})

    fitted = (rows.mapInArrow(extract, "doc_id long, good int, features binary, amounts binary")
              .groupBy(F.lit(0).alias("one")).applyInPandas(fit, "weights binary").collect())
    return np.frombuffer(fitted[0].weights, "<f4").reshape(SIZE + 1, 1 + RANK) if fitted else None


def scorer(weights: np.ndarray | None):
    """A function from a text column to one score for each text; 0.5 where nothing could be learnt."""

    def scores(column: pa.Array) -> np.ndarray:
        if weights is None:
            return np.full(len(column), 0.5)
        parts = [_sigmoid(activation(*machine_features(b), b.documents, weights)[0]) for b in text_blocks(column)]
        return np.concatenate(parts) if parts else np.zeros(0)

    return scores


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, learnt from ``labels`` (doc_id, quality).

    A null text scores as an empty one. Only the text is an input of the score.
    """
    scores = scorer(train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = scores(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
            .mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    scores = scorer(train(docs, labels))
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(place)) >= threshold))

    return docs.mapInArrow(run, docs.schema)
