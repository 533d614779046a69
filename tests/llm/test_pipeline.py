import os
from itertools import pairwise

import pytest

import corpus_pipeline
from fraudlens.session import materialize


def test_stages_keep_the_columns_and_take_effect(spark, odd_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_dir))
        assert docs.columns == columns
        counts.append(docs.count())
    assert all(a > b for a, b in pairwise(counts[:3])) and counts[3] <= counts[2] and counts[3] > 0.6 * counts[0]
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.where("offset + length > 2048").count() == 0 and packed.count() > counts[3]
