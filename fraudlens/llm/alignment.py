"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Every text is encoded whole by a byte-level vocabulary (A) and by a sentence-piece vocabulary (B).
Where tokens of both end at the same byte, the text is cut into groups, and the tokens of a group are
linked. A document's ends, groups and links are worked out with whole arrays, not token by token.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fraudlens.llm.packing import byte_encoding
from fraudlens.session import materialize

LONGEST = 64
LINKS_AT_ONCE = 1 << 22
FREQUENT = 1 << 16


@lru_cache(1)
def vocabularies(tokenizer_dir: str) -> tuple[list[bytes], SentencePieceProcessor, list[bytes]]:
    """The bytes of each byte-level token, the sentence-piece encoder and the bytes of each of its pieces."""
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    pieces = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    spelled = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return [ranks[i] for i in range(len(ranks))], pieces, spelled


def joined(values: pa.LargeBinaryArray, places: np.ndarray) -> pa.Buffer:
    """The values at ``places``, one after the other."""
    _, ends, data = values.take(pa.array(places)).buffers()
    return data.slice(0, int(np.frombuffer(ends, np.int64)[len(places)]))


@dataclass(frozen=True)
class Aligned:
    """Two encodings of a text, and how many tokens of each lie in every group."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked pair once, with A's id in the upper 32 bits and B's in the lower, and how often it is linked.

        Groups of more than ``LONGEST`` tokens, such as long runs of one sign, are linked by their distinct ids.
        """
        b_starts = np.cumsum(self.b_sizes) - self.b_sizes
        long = np.maximum(self.a_sizes, self.b_sizes) > LONGEST
        partners = np.repeat(np.where(long, 0, self.b_sizes), self.a_sizes)
        first, so_far = np.repeat(b_starts, self.a_sizes), np.cumsum(partners)
        cuts = np.searchsorted(so_far, np.arange(LINKS_AT_ONCE, so_far[-1], LINKS_AT_ONCE))
        found = []
        for i, j in zip([0, *cuts], [*cuts, len(self.a)]):
            n = partners[i:j]
            other = np.arange(n.sum()) + np.repeat(first[i:j] - np.cumsum(n) + n, n)
            found.append(np.unique(np.repeat(self.a[i:j] << 32, n) | self.b[other], return_counts=True))
        a_starts = np.cumsum(self.a_sizes) - self.a_sizes
        for group in np.flatnonzero(long):
            ours, times = np.unique(self.a[a_starts[group]:][:self.a_sizes[group]], return_counts=True)
            theirs, again = np.unique(self.b[b_starts[group]:][:self.b_sizes[group]], return_counts=True)
            found.append(((ours[:, None] << 32 | theirs).ravel(), np.outer(times, again).ravel()))
        if len(found) == 1:
            return found[0]
        pairs, place = np.unique(np.concatenate([pairs for pairs, _ in found]), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.concatenate([times for _, times in found]))
        return pairs, total


class Aligner:
    """Aligns whole documents."""

    def __init__(self, tokenizer_dir: str):
        self.encode = byte_encoding(tokenizer_dir)
        a, self.pieces, b = vocabularies(tokenizer_dir)
        self.a_lengths, self.b_lengths = (np.array([len(token) for token in tokens], np.int64) for tokens in (a, b))
        self.b_tokens = pa.array(b, pa.large_binary())
        # every id as it is written inside a group and at its end
        self.written = pa.array([f"{i}{mark}".encode() for tokens, end in ((a, "|"), (b, ";")) for i in range(len(tokens))
                                 for mark in (",", end)], pa.large_binary())

    def align(self, text: str | None) -> Aligned | None:
        """Aligns both encodings of a space and the text; nothing if the text is empty or they do not spell it.

        The byte-level vocabulary only joins the bytes that it is given, so its tokens always spell them.
        """
        if not text:
            return None
        spaced = " " + text
        b = np.array(self.pieces.encode(text), np.int64)
        if not len(b) or not joined(self.b_tokens, b).equals(pa.py_buffer(spaced.encode())):
            return None
        a = self.encode(spaced).astype(np.int64)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        near = np.searchsorted(b_ends, a_ends)
        shared = b_ends[near] == a_ends
        return Aligned(a, b, np.diff(np.flatnonzero(shared), prepend=-1), np.diff(near[shared], prepend=-1))

    def digest(self, found: Aligned) -> str:
        """SHA-256 of the groups as text, such as ``1,2|3;4|5,6``."""
        a_stops, b_stops = np.cumsum(found.a_sizes), np.cumsum(found.b_sizes)
        order = np.empty(len(found.a) + len(found.b), np.int64)
        order[np.arange(len(found.a)) + np.repeat(b_stops - found.b_sizes, found.a_sizes)] = 2 * found.a
        order[np.arange(len(found.b)) + np.repeat(a_stops, found.b_sizes)] = 2 * (found.b + len(self.a_lengths))
        order[a_stops + b_stops - found.b_sizes - 1] += 1
        order[a_stops + b_stops - 1] += 1
        return hashlib.sha256(joined(self.written, order)[:-1]).hexdigest()


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


def aligned_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per row of ``docs``: its numbers of tokens, groups and links, a digest of the groups, and the linked pairs.

    ``pairs`` has each pair of token ids once, A's in the upper 32 bits, ``times`` how often it is
    linked. Texts that are null or empty, or that one of the encodings does not spell exactly, have no
    tokens: zeros, an empty digest and no pairs.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, none = Aligner(tokenizer_dir), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out, links = batch.slice(at, 256), [], []
                for text in part.column(1):
                    found = aligner.align(text.as_py())
                    if found is None:
                        links.append((none, none))
                        out.append((0, 0, 0, 0, ""))
                        continue
                    links.append(found.links())
                    out.append((len(found.a), len(found.b), len(found.a_sizes), int(found.a_sizes @ found.b_sizes), aligner.digest(found)))
                *counts, digest = zip(*out)
                ends = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in links)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digest, pa.string()),
                     *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v))) for v in zip(*links))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, held, best): in how many documents each pair is linked, and whether no pair of its A token is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("held").alias("highest"))
    return counts.join(highest, "a").select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))


def align_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``aligned_documents`` with what the corpus says about each document's links, instead of the pairs.

    ``count_sum`` adds up, over all links, the number of documents that link the same pair of ids.
    ``n_best`` counts the links whose number is the highest of their A id. Every row of ``docs`` counts
    as a document, whatever its doc_id; other columns are ignored.

    The pairs that stand in more than one ``FREQUENT``-th of all (document, pair) rows are at most
    ``FREQUENT``, however large the corpus is. Their counts are sent to every task, and only the other,
    rare pairs are joined.
    """
    aligned = materialize(aligned_documents(docs, tokenizer_dir).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(pair_counts(aligned), "pair-counts")
    total = counts.agg(F.sum("held")).first()[0] or 0
    often = np.array([(r.pair, r.held, r.best) for r in counts.where(F.col("held") * FREQUENT > total).orderBy("pair").collect()],
                     np.int64).reshape(-1, 3)

    def add_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(batch.num_rows), lengths)
            pairs, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in (1, 2))
            at = np.minimum(np.searchsorted(often[:, 0], pairs), max(0, len(often) - 1))
            known = often[at, 0] == pairs if len(often) else np.zeros(len(pairs), bool)
            held, best = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(held, row[known], times[known] * often[at[known], 1])
            np.add.at(best, row[known], times[known] * often[at[known], 2])
            offsets = np.append(0, np.cumsum(np.bincount(row[~known], minlength=batch.num_rows))).astype(np.int32)
            rare = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(v[~known])) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held), pa.array(best), *rare],
                                             names=["row", "held", "best", "pairs", "times"])

    summed = materialize(aligned.select("row", "pairs", "times").mapInArrow(
        add_frequent, "row long, held long, best long, pairs array<long>, times array<long>"), "frequent-links")
    rare = (summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
            .join(counts, F.col("pairs") == F.col("pair"))
            .select("row", (F.col("times") * F.col("held")).alias("held"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("best")))
    per_row = summed.select("row", "held", "best").unionByName(rare).groupBy("row").agg(
        F.sum("best").alias("n_best"), F.sum("held").alias("count_sum"))
    return aligned.drop("pairs", "times").join(per_row, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
