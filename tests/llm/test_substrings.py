import hashlib

import numpy as np

from fraudlens.llm.substrings import piece_lengths, remove_repeats


def plain(docs, window):
    words = {i: (t or "").encode().split() for i, t in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for at in range(len(w) - window + 1):
            if first[tuple(w[at:at + window])] < i:
                gone[at:at + window] = [True] * window
        kept = [x for x, g in zip(w, gone) if not g]
        out[i] = (len(w), sum(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


def made_up_documents(seed=1, window=50):
    rng = np.random.default_rng(seed)
    fresh = lambda n: [f"w{x}" for x in rng.integers(0, 10**6, n)]
    passages = [fresh(n) for n in (window - 1, window, window + 1, 3 * window, 400)]
    texts = [None, "", "  ", "one", " ".join(["la"] * 300), " ".join(["la"] * 120), " ".join(["la"] * 49)]
    for i in range(60):
        parts = [fresh(rng.integers(0, 80))]
        for _ in range(rng.integers(0, 4)):
            passage = passages[rng.integers(0, 5)]
            parts += [passage[rng.integers(0, 3):], fresh(rng.integers(0, 60))]
        texts.append(" \n".join(w for p in parts for w in p) + " " * (i % 2))
    texts += texts[8:20] + [" ".join(fresh(3)) + " " + " ".join(passages[3])]
    ids = rng.permutation(len(texts) * 2)[:len(texts)]
    return [(int(i), t) for i, t in zip(ids, texts)]


def test_lengths_at_most_double():
    assert piece_lengths(50) == [13, 25, 50]
    assert piece_lengths(10) == [10]


def test_equals_brute_force(spark):
    for window in (50, 20):
        docs = made_up_documents(window, window)
        rows = remove_repeats(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, known int"), window)
        got = {r.doc_id: r for r in rows.collect()}
        assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in got.items()} == plain(docs, window)
        texts = dict(docs)
        for i, r in got.items():
            assert hashlib.sha256(b" ".join((r.text or "").encode().split())).hexdigest() == r.kept_sha256
            assert r.n_removed or r.text == texts[i]


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"x{i}" for i in range(60))
    rows = remove_repeats(spark.createDataFrame([(None, text), (3, text), (3, text), (9, text)], schema)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed) for r in rows) == [(-1, 0), (3, 0), (3, 0), (9, 60)]
