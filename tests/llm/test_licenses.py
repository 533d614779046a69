import random
import re

from fraudlens.llm import licenses

GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
         "documentation files (the \"Software\"), to deal in the Software without restriction")


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, t.label) for t in licenses.PHRASES for i in range(len(words)) if words[i:i + len(t.words.split())] == t.words.split()]
    return len(words), len(found), min((i for i, _ in found), default=None), max((i for i, _ in found), default=None), \
        ",".join(sorted({label for _, label in found}))


def scanned(spark, texts):
    rows = spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], "doc_id long, text string, score double, labels string")
    return [r for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()]


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(4)
    vocabulary = ["Under", "the", "MIT", "license,", "apache", "License.", "version", "2", "cc", "BY-NC", "by", "nc", "Ärger", "\x00"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "cc by", "CC BY-NC CC-BY-NC cc by nc nc", "Released under the MIT License. " * 3000]
    for text, row in zip(texts, scanned(spark, texts)):
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == places(text)
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert row.score == 1.0 if row.n_base else row.score < 1


def test_altered_notices_are_found_and_the_nearest_license_wins(spark):
    altered = "Some words first. " + GRANT.replace("hereby ", "").replace("any person", "any natural person").replace("deal", "trade")
    texts = [GRANT, altered, "granted free of charge to any person",
             "This work is licensed under the GNU General Public License, version 3.",
             "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
             "Licensed under a Creative Commons Attribution 4.0 International License", "a clean text about nothing in particular"]
    rows = scanned(spark, texts)
    assert [r.labels for r in rows] == ["mit", "mit", "", "gpl-3", "cc-by-nc", "cc-by", ""]
    assert rows[0].score == 1.0 and 0.8 <= rows[1].score < 1 and rows[6].score == 0
    assert all(r.n_base == 0 and r.base_labels == "" for r in rows)


def test_spans_point_at_the_words(spark):
    rows = spark.createDataFrame([(7, "one two " + GRANT + " three")] * 2, "doc_id long, text string")
    span, = licenses.license_spans(rows).collect()
    assert (span.doc_id, span.label, span.first, span.last, span.score) == (7, "mit", 2, 2 + 29, 1.0)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "under the mit license"
    rows = spark.createDataFrame([(1, text), (1, text), (1, "other"), (None, text), (None, text), (None, None)], "doc_id long, text string")
    got = licenses.scan_licenses(rows).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base) for r in got) == [(0, 0, 0), (0, 4, 1), (0, 4, 1), (1, 1, 0), (1, 4, 1), (1, 4, 1)]
    assert licenses.scan_licenses(rows.where("false")).count() == 0
