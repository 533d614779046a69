from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraudlens.llm.mixing import MIDDLE, mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size int"


def plain_targets(sizes, share=1.5, weights=(5, 2, 1), most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (i % 40), ["b", "a", None, "é", "z"][(i % 9) % 5], 0) for i in range(3000)]
    rows += [(5000, None, "a", 0), (5001, "", "only empty", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    want = plain_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 20
    again = mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}
    assert mixed_documents(docs).count() == sum(r.copies for r in got)
    assert mixed_documents(docs).columns == docs.columns


def test_empty_table_and_tables_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = mix_sources(spark.createDataFrame([(1, None, None, 0), (1, "", "a", 0)], SCHEMA)).collect()
    assert [(r.size, r.target, r.copies) for r in rows] == [(0, 0.0, 0)] * 2


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    """One source of long and short documents, half of whose words are taken."""
    rows = [(i, "w " * (20 if i % 5 else 2000), "a", 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("part", F.lit("kept"))
    got = mix_sources(docs, share=0.5).collect()
    lean = {20: 20 * 1024 // (20 + MIDDLE), 2000: 2000 * 1024 // (2000 + MIDDLE)}
    mean = sum(lean[r.size] * r.size for r in got) / sum(r.size for r in got)
    shares = {}
    for size in lean:
        taken = [r.copies for r in got if r.size == size]
        shares[size] = sum(taken) / len(taken)
        assert set(taken) == {0, 1}
        assert shares[size] == pytest.approx(0.5 + 0.25 * (lean[size] - mean) / 1024, abs=0.04)
    assert shares[2000] > shares[20] + 0.1
    assert abs(sum(r.copies * r.size for r in got) - got[0].target) <= 1000
    assert {r.part for r in got} == {"kept"}
