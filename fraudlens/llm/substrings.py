"""Removal of long passages that an earlier document already has, by level-wise doubling.

A passage is a window of ``window`` consecutive words. Windows are first judged by short pieces:
each window picks the piece with the smallest hash among all pieces inside it, so equal windows
pick the same piece wherever they stand, and neighbouring windows mostly share one. Only windows
whose piece occurs in another text are judged again by pieces of twice the length, until the
piece is the whole window. Documents leave the search as soon as none of their windows survives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import TextBlock, text_blocks
from fraudlens.llm.word_windows import sliding_minimum, window_hashes
from fraudlens.session import materialize


def piece_lengths(window: int, shortest: int = 12) -> list[int]:
    """Lengths from about ``shortest`` words up to ``window``, each at most twice the one before."""
    lengths = [window]
    while lengths[0] >= 2 * shortest:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _pieces(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """The piece that each window of one word sequence picks."""
    return sliding_minimum(window_hashes(words, length), window - length + 1)


def _first_pieces(block: TextBlock, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, piece) for all documents of a block, runs of one piece given once."""
    words = block.word_hashes()
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    document = np.repeat(np.arange(block.documents), block.words)
    picked = _pieces(words, length, window)
    inside = document[:len(picked)] == document[window - 1:]
    document, picked = document[:len(picked)][inside], picked[inside]
    new = np.ones(len(picked), bool)
    new[1:] = (picked[1:] != picked[:-1]) | (document[1:] != document[:-1])
    return document[new], picked[new]


def _surviving(words: np.ndarray, lengths: list[int], window: int, known: np.ndarray) -> np.ndarray:
    """Distinct pieces of the last length, of windows whose piece of the length before is known."""
    alive = np.isin(_pieces(words, lengths[0], window), known)
    return np.unique(_pieces(words, lengths[1], window)[alive])


def _in_other_texts(pieces: DataFrame) -> DataFrame:
    """The rows of (doc_id, text_key, piece) whose piece occurs in at least two different texts, by document."""
    shared = (pieces.groupBy("piece").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
              .where("low <> high").select("piece"))
    return pieces.join(shared, "piece").groupBy("doc_id").agg(F.collect_set("piece").alias("known"))


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, known array<long>, copy boolean): what each document has from earlier documents.

    ``known`` holds the hashes of the document's windows that also start in a document with a
    smaller doc_id. ``copy`` marks documents whose whole text an earlier document has; for them
    ``known`` is null. Documents without such windows get no row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    lengths = piece_lengths(window)

    texts = materialize(docs.select("doc_id", F.unhex(F.md5("text")).alias("digest")), "text-digests")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = materialize(texts.join(first, "digest").where("doc_id > first").select("doc_id").distinct(), "copies")

    def all_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                document, picked = _first_pieces(block, lengths[0], window)
                rows = pa.array(document + block.first_row)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(2).take(rows),
                                                  pa.array(picked.view(np.int64))], names=["doc_id", "text_key", "piece"])

    schema = "doc_id long, text_key long, piece long"
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    pieces = materialize(keyed.mapInArrow(all_pieces, schema), "pieces")
    held = keyed
    for step in zip(lengths, lengths[1:]):
        known = _in_other_texts(pieces).join(copies, "doc_id", "left_anti")
        held = materialize(held.select("doc_id", "text", "text_key").join(known, "doc_id"), "candidates")

        def longer(batches: Iterator[pa.RecordBatch], step: tuple[int, int] = step) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    words = block.word_hashes()
                    for i in range(block.documents):
                        row = block.first_row + i
                        survivors = _surviving(words[block.first_word[i]:block.first_word[i + 1]], step, window,
                                               _hashes(batch.column(3)[row]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(batch.column(0)[row], len(survivors)),
                             pa.repeat(batch.column(2)[row], len(survivors)), pa.array(survivors.view(np.int64))],
                            names=["doc_id", "text_key", "piece"])

        pieces = materialize(held.select("doc_id", "text", "text_key", "known").mapInArrow(longer, schema), "pieces")
    earliest = pieces.groupBy("piece").agg(F.min("doc_id").alias("earliest"))
    known = (pieces.join(earliest, "piece").where("doc_id > earliest")
             .groupBy("doc_id").agg(F.collect_set("piece").alias("known")).withColumn("copy", F.lit(False)))
    return known.unionByName(copies.select("doc_id", F.lit(None).cast("array<long>").alias("known"),
                                           F.lit(True).alias("copy")))


def _hashes(known: pa.ListScalar) -> np.ndarray:
    return known.values.to_numpy(zero_copy_only=False).view(np.uint64)


def _covered(words: np.ndarray, window: int, known: np.ndarray | None) -> np.ndarray:
    """Marks the words inside a known window; without a list, inside any window."""
    starts = np.zeros(len(words) + 1, np.int64)
    if len(words) >= window:
        hit = np.ones(len(words) - window + 1, bool) if known is None else np.isin(window_hashes(words, window), known)
        at = np.flatnonzero(hit)
        starts[at] += 1
        starts[at + window] -= 1
    return np.cumsum(starts)[:-1] > 0


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with every word removed that lies in a window an earlier document also has.

    Every row keeps its columns. ``text`` is the remaining text in its original spacing. Added are
    ``n_words`` (before), ``n_removed`` and ``kept_sha256``, the digest of the remaining words joined
    by single spaces; columns of these names are replaced. Windows are judged on the given texts,
    not on what is left of them. A null text stays null and has no words; rows without a doc_id
    stay as they are; rows that share a doc_id count as one document.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    found = repeated_windows(docs, window).withColumnsRenamed({"doc_id": "repeats_in", "known": "repeats", "copy": "repeats_all"})
    rows = (docs.drop("repeats_in", "repeats", "repeats_all").join(found, F.col("doc_id") == F.col("repeats_in"), "left")
            .drop("repeats_in"))
    names = [n for n in docs.columns if n in rows.columns]
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                part = batch.slice(block.first_row, block.documents)
                known, whole = part.column(len(names)), part.column(len(names) + 1)
                touched = whole.is_valid().to_numpy(zero_copy_only=False)
                hashes = block.word_hashes() if touched.any() else None
                raw, out = block.data.tobytes(), []
                for i in range(block.documents):
                    a, b = block.first_word[i], block.first_word[i + 1]
                    text, removed = raw[block.bounds[i]:block.bounds[i + 1]], 0
                    if touched[i]:
                        gone = _covered(hashes[a:b], window, None if whole[i].as_py() else _hashes(known[i]))
                        removed = int(gone.sum())
                        text = _without(raw, block, i, gone) if removed else text
                    out.append((text if part.column(place)[i].is_valid else None, b - a, removed,
                                hashlib.sha256(b" ".join(text.split())).hexdigest()))
                text, words, removed, digest = zip(*out)
                columns = part.columns[:len(names)]
                columns[place] = pa.array(text, pa.binary()).cast(part.column(place).type)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest)],
                    names=[*names, "n_words", "n_removed", "kept_sha256"])

    schema = rows.select(*names).schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    return rows.select(*names, "repeats", "repeats_all").mapInArrow(cut, schema)


def _without(raw: bytes, block: TextBlock, i: int, gone: np.ndarray) -> bytes:
    """The document's bytes without the removed words and the blanks after them."""
    a, b = block.first_word[i], block.first_word[i + 1]
    begins = np.append(block.starts[a:b], block.bounds[i + 1])
    begins[0] = block.bounds[i]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
    return b"".join(raw[begins[x]:begins[y]] for x, y in zip(edge[::2], edge[1::2]))
