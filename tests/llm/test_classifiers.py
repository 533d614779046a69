import zlib

import numpy as np
import pyarrow as pa
import pytest

from fraudlens.llm.features import word_features
from fraudlens.llm.quality import activation, keep_good_documents, quality_scores
from fraudlens.llm.text import text_blocks
from fraudlens.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, score string, lang string"


def made_up_documents(n=3000):
    """Invented texts: every tenth has words of a small rude vocabulary, every seventh is junk."""
    rng = np.random.default_rng(4)
    rude, rows, labels = [f"grr{x}" for x in "abcdef"], [], []
    for i in range(n):
        words = [f"word{x}" for x in rng.zipf(1.3, rng.integers(20, 200)) % 3000]
        toxic, junk = i % 10 == 0, i % 7 == 0
        if toxic:
            for at in rng.integers(0, len(words), 6):
                words[at] = rude[rng.integers(0, 6)]
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if junk else " ".join(words), "x", None))
        labels.append((i, int(not junk), int(toxic)))
    odd = [(n, None, None, None), (n + 1, "", "", ""), (n + 2, "  ", "", ""), (None, "text", "", ""), (5, rows[5][1], "", "")]
    return rows + odd, labels


def accuracy(rows, truth):
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 200
    return np.mean([r.predicted == truth[r.doc_id] for r in held])


def test_held_out_accuracy(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, column, threshold in ((quality_scores, 1, 0.7), (toxicity_scores, 2, 0.3)):
        got = scores(docs, marks).collect()
        assert len(got) == len(rows)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in got)
        assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
        assert accuracy(got, {r[0]: r[column] for r in labels}) > 0.95
    kept = keep_good_documents(docs, marks)
    assert kept.columns == docs.columns and 2400 < kept.count() < 2700


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "", ""), (2, None, "", "")], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality_scores(docs, marks).collect()} == {0.5}
    assert all(r.score < 0.01 for r in toxicity_scores(docs, marks).collect())
    assert quality_scores(docs.limit(0), marks).count() == 0


def test_machine_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    weights, feature, value = rng.normal(size=(11, 4)), rng.permutation(10)[:6], rng.normal(size=6)
    pairs = sum(weights[feature[i], 1:] @ weights[feature[j], 1:] * value[i] * value[j] for i in range(6) for j in range(i))
    want = weights[-1, 0] + weights[feature, 0] @ value + pairs
    assert activation(np.zeros(6, int), feature, value, 1, weights)[0][0] == pytest.approx(want)


def test_features_ignore_case_closing_marks_and_repeats():
    blocks = list(text_blocks(pa.array(["Hello, world", None, "HELLO WORLD. hello", "helloes"])))
    document, feature = word_features(blocks[0])
    of = [set(feature[document == i].tolist()) for i in range(4)]
    assert of[0] == of[2] and not of[1] and of[0] & of[3] and len(feature) == sum(map(len, of))
