"""License notices in texts, found by diagonal voting.

Texts and templates are read as sequences of words. Every run of ``GRAM`` words of every text is
joined to the places where a template has the same run. A match votes for a diagonal, the offset
between the word's place in the text and in the template: a template that stands in a text unchanged
collects all its votes on one diagonal, and each word put in or left out moves the rest to a
neighbouring one. Neighbouring diagonals are merged, and the spans they point at are compared with
the template word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.text import TextBlock, span_hash, text_blocks
from fraudlens.llm.word_windows import window_hashes
from fraudlens.session import materialize

GRAM = 3
DRIFT = 4
SIMILARITY = 0.8
BETWEEN = np.ones(256, bool)
BETWEEN[48:58] = BETWEEN[65:91] = BETWEEN[97:123] = BETWEEN[128:] = False
FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@dataclass(frozen=True)
class Template:
    """Words that show a license. Phrases must stand in a text as they are, notices may be altered."""

    label: str
    words: str
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
)

# Opening notices of common licenses, as their publishers ask authors to quote them.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files the software to deal in the software without restriction"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                         "license at http www apache org licenses license 2 0"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                      "published by the free software foundation either version 3 of the license"),
    Template("gpl-2", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                      "published by the free software foundation either version 2 of the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)


def _blocks(column: pa.Array) -> Iterator[TextBlock]:
    """Text blocks whose words are runs of ASCII letters and digits and of bytes beyond ASCII."""
    return text_blocks(column, blanks=BETWEEN)


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of ``GRAM`` words inside one document, case folded."""
    hashes = window_hashes(span_hash(block.byte_sums(fold_case=True), block.starts, block.ends), GRAM)
    document = np.repeat(np.arange(block.documents), block.words)
    inside = np.flatnonzero(document[:len(hashes)] == document[GRAM - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return inside, hashes[inside].view(np.int64)


def _template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(gram, template, place): every run of words of every template."""
    rows = []
    for number, template in enumerate(templates):
        for block in _blocks(pa.array([template.words])):
            places, grams = _grams(block)
            rows += [(gram, number, place) for place, gram in zip(places.tolist(), grams.tolist())]
            if not len(places):
                raise ValueError(f"a template needs {GRAM} words: {template.words!r}")
    return spark.createDataFrame(rows, "gram long, template int, place int")


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text). Rows with equal keys have equal results."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def _same_row(left: str, right: str) -> Column:
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def candidate_spans(docs: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """(doc_id, text_key, template, first, last): spans of words that may hold a template.

    For a phrase, a diagonal with a vote from every run of its words. For a notice, neighbouring
    diagonals, at most ``DRIFT`` apart, with votes from at least a third of its runs; an altered word
    takes away up to ``GRAM`` votes.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(2)):
                first, hashes = _grams(block)
                document = np.repeat(np.arange(block.documents), block.words)[first]
                row = pa.array(document + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row),
                     pa.array((first - block.first_word[document]).astype(np.int32)), pa.array(hashes)],
                    names=["doc_id", "text_key", "at", "gram"])

    rows = _keyed(docs).mapInArrow(grams, "doc_id long, text_key long, at int, gram long")
    # The templates are arguments of the caller, a few rows each, whatever the size of the input.
    matches = rows.join(F.broadcast(_template_grams(docs.sparkSession, templates)), "gram")
    runs = F.element_at(F.array(*[F.lit(len(t.words.split()) - GRAM + 1) for t in templates]), F.col("template") + 1)
    phrase = F.element_at(F.array(*[F.lit(t.phrase) for t in templates]), F.col("template") + 1)
    diagonals = (matches.groupBy("doc_id", "text_key", "template", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places")).withColumn("phrase", phrase).withColumn("runs", runs))
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along) > DRIFT)
    merged = (diagonals.withColumn("group", F.sum(apart.cast("long")).over(along))
              .groupBy("doc_id", "text_key", "template", "group", "phrase", "runs")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
                   F.min(F.col("diagonal") + F.array_min("places")).alias("first"),
                   F.max(F.col("diagonal") + F.array_max("places") + GRAM).alias("last")))
    return (merged.where(F.when(F.col("phrase"), F.col("votes") == F.col("runs")).otherwise(3 * F.col("votes") >= F.col("runs")))
            .select("doc_id", "text_key", "template", "first", "last"))


def best_alignment(template: list[bytes], words: list[bytes], first: int, last: int) -> tuple[float, int, int]:
    """(score, first, last) of the span that is most like the template and begins in the given one.

    The score is the number of words that both have in the same order, over the longer length. The
    words in common are counted with bit vectors, for every end of a span in one pass.
    """
    places: dict[bytes, int] = {}
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    full, size, best = (1 << len(template)) - 1, len(template), (0.0, first, first)
    for a in range(max(0, first - GRAM), max(first, last - size) + 1):
        free = full
        for b in range(a, min(len(words), a + size + size // 4 + 1)):
            hit = free & places.get(words[b], 0)
            free = ((free + hit) | (free - hit)) & full
            score = (size - free.bit_count()) / max(size, b + 1 - a)
            if score > best[0]:
                best = score, a, b + 1
    return best


def verified(words: list[bytes], spans: list[dict], templates: tuple[Template, ...]) -> list[tuple]:
    """(label, phrase, first, last, score) of the candidate spans of one text that hold their template.

    Of notices whose spans overlap, the best one counts, as licenses share much of their wording.
    """
    phrases, notices = [], []
    for span in spans:
        template = templates[span["template"]]
        own = template.words.encode().split()
        if template.phrase:
            if words[span["first"]:span["last"]] == own:
                phrases.append((template.label, True, span["first"], span["last"], 1.0))
        else:
            score, first, last = best_alignment(own, words, span["first"], span["last"])
            if score >= SIMILARITY:
                notices.append((template.label, False, first, last, score))
    kept: list[tuple] = []
    for notice in sorted(notices, key=lambda n: (-n[4], n[2] - n[3], n)):
        if all(notice[3] <= k[2] or notice[2] >= k[3] for k in kept):
            kept.append(notice)
    return phrases + kept


def license_spans(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """(doc_id, text_key, label, phrase, first, last, score): spans of words of ``docs`` that hold a template.

    ``text_key`` is a hash of the row's text. Words are counted from 0, ``last`` is the word after the
    span. ``score`` is 1 for phrases and at least ``SIMILARITY`` for notices. Rows that are equal in
    doc_id and text give their spans once.
    """
    found = materialize(candidate_spans(docs, templates), "license-spans")
    spans = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("template", "first", "last")).alias("spans"))
    texts = _keyed(docs).alias("d").join(spans.alias("s"), _same_row("d", "s")).select("d.*", "s.spans")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in _blocks(batch.column(2)):
                raw = block.data.tobytes().translate(FOLD)
                for i in range(block.documents):
                    a, b = block.first_word[i], block.first_word[i + 1]
                    words = [raw[x:y] for x, y in zip(block.starts[a:b], block.ends[a:b])]
                    row = block.first_row + i
                    out += [(row, *span) for span in verified(words, batch.column(3)[row].as_py(), templates)]
            row, label, phrase, first, last, score = zip(*out) if out else [()] * 6
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), pa.array(label, pa.string()), pa.array(phrase, pa.bool_()),
                 pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(score, pa.float64())],
                names=["doc_id", "text_key", "label", "phrase", "first", "last", "score"])

    return texts.mapInArrow(verify, "doc_id long, text_key long, label string, phrase boolean, first long, last long, "
                                    "score double").distinct()


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """One row per row of ``docs``: which licenses its text names, and where.

    (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score). ``n_base`` counts the
    places of phrases, ``first_word`` and ``last_word`` are the smallest and largest word at which one
    begins. ``labels`` adds those of notices. Both lists are sorted, distinct and joined by commas, empty
    where there is none. ``score`` is that of the best span, 0 without one. Null texts are empty. Rows with
    equal doc_id and text each get the same result; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [block.words for block in _blocks(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(np.concatenate(words) if words else [], pa.int64())],
                                             names=["doc_id", "text_key", "n_words"])

    def labels(column: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.collect_set(column)))

    start = F.when(F.col("phrase"), F.col("first"))
    found = license_spans(docs, templates).groupBy("doc_id", "text_key").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("score").alias("score"))
    counted = _keyed(docs).mapInArrow(count, "doc_id long, text_key long, n_words long")
    return counted.alias("d").join(found.alias("s"), _same_row("d", "s"), "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
