"""Packing tokenised documents into training sequences of one length.

Documents are cut into full sequences and a rest. The rests are packed first-fit decreasing: the
longest first, each into the first open sequence with room. A tournament tree over the room of all
sequences finds that one in logarithmic time. Documents are dealt at random into groups of about
``GROUP`` documents, which are packed on their own.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.session import materialize

GROUP = 8192
END = 1
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def byte_encoding(tokenizer_dir: str, special: bool = False) -> Callable[[str], np.ndarray]:
    """Encodes texts with the byte-level vocabulary.

    Strings of special tokens are ordinary text, or with ``special`` those tokens.

    The rank file serves the faster library. Runs of about a million blanks are beyond its pattern
    matcher; such texts go through the vocabulary file, which gives the same ids.
    """
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)} if special else {})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            slow = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
            slow.encode_special_tokens = not special
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 2048, end_token: int = END) -> DataFrame:
    """(doc_id, doc_key, start, length, doc_tokens, ids binary): each document's tokens in pieces.

    A document's tokens are those of its whole text and ``end_token``. All pieces but the last have
    ``length`` tokens. ``ids`` are little-endian unsigned 32-bit numbers. A null text is empty.
    ``doc_key`` is a hash of the row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoding(tokenizer_dir, special=True)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part, rows, out = batch.slice(at, 64), [], []
                for i, text in enumerate(part.column(2)):
                    ids = np.append(encode(text.as_py() or ""), end_token).astype("<u4")
                    for start in range(0, len(ids), length):
                        rows.append(i)
                        out.append((start, min(length, len(ids) - start), len(ids), ids[start:start + length].tobytes()))
                start, size, total, ids = zip(*out)
                rows = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "doc_key", "start", "length", "doc_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
            .mapInArrow(cut, "doc_id long, doc_key long, start long, length long, doc_tokens long, ids binary"))


def first_fit_decreasing(sizes: np.ndarray, room: int, documents: np.ndarray | None = None) -> np.ndarray:
    """The bin of each item. Ties keep the order of the items. Items of one of ``documents`` never share a bin."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins = np.empty(len(sizes), np.int64)
    held: dict[int, list[int]] = {}

    def resize(node: int, size: int) -> None:
        tree[node] = size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        used = held.setdefault(int(documents[item]), []) if documents is not None else []
        closed = [(place, tree[place]) for place in used if tree[place] >= size]
        for place, _ in closed:
            resize(place, 0)
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        for place, left in closed:
            resize(place, left)
        resize(node, tree[node] - size)
        bins[item] = node - leaves
        used.append(node)
    return bins


def pack(pieces: DataFrame, length: int = 2048, group: int = GROUP) -> DataFrame:
    """``pieces`` (with doc_key, start and length) with a ``sequence_id`` and an ``offset`` in it.

    Every piece of at most ``length`` tokens lies in one sequence, without gaps from offset 0. Copies
    of a document never share a sequence, so that none is trained on in one context with itself. The
    number of groups follows the number of documents. Columns of these names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "packing_group")
    groups = max(1, -(-pieces.where("start = 0").count() // group))
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_key", F.lit(5)), F.lit(groups)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_key", "start"], kind="stable", ignore_index=True)
        bins = first_fit_decreasing(rows["length"].to_numpy(), length, rows["doc_key"].to_numpy())
        rows["sequence_id"] = rows["packing_group"].to_numpy() * (1 << 32) + bins
        rows["offset"] = rows.groupby(bins)["length"].cumsum() - rows["length"]
        return rows[columns]

    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("packing_group").applyInPandas(fill, schema)


def packed_pieces(docs: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids instead of the ids."""
    pieces = (token_pieces(docs, tokenizer_dir, length)
              .select("doc_id", "doc_key", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return pack(materialize(pieces, "pieces"), length).drop("doc_key")


def packed_tokens(docs: DataFrame, tokenizer_dir: str, length: int = 2048) -> DataFrame:
    """Each piece with its place in a sequence and its token ``ids``, little-endian unsigned 32-bit numbers.

    The ids of a sequence are those of its pieces in the order of ``offset``. Only the lengths of the
    pieces are packed; the ids are joined to the result, so long documents don't swell a group.
    """
    pieces = materialize(token_pieces(docs, tokenizer_dir, length)
                         .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("piece", "doc_key", "start", "length"), length).select("piece", "sequence_id", "offset")
    return pieces.join(places, "piece").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
