import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from fraudlens.llm.packing import byte_encoding, first_fit_decreasing, packed_pieces, packed_tokens


def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


TEXTS = [None, "", " ", "plain words", "\t\n  x  \r\n y", "Ünïcode ñandú 你好 🙂🙂 ١٢٣ x²", "it's we'll I'D don't",
         "<|endoftext|> in a text", "a" * 3000, " " * 3000, "  x\u0085y", "é a\u0000b"]


def test_same_ids_as_the_tokenizer_file():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(f"{folder()}/byte_bpe_50k.json")
    for special in (False, True):
        reference.encode_special_tokens = not special
        for text in [*TEXTS[1:], "a<|endoftext|><|endoftext|> b", " " * 1_500_000 + "x"]:
            assert byte_encoding(folder(), special)(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(2).integers(1, 100, 300)
    room, want = [], {}
    for i in sorted(range(300), key=lambda i: -sizes[i]):
        at = next((b for b, r in enumerate(room) if r >= sizes[i]), len(room))
        room += [100] * (at == len(room))
        room[at] -= sizes[i]
        want[i] = at
    assert dict(enumerate(first_fit_decreasing(sizes, 100).tolist())) == want


def test_round_trip(spark):
    texts = TEXTS + [" ".join(f"word{i}" for i in range(n)) for n in (5, 90, 700, 5000)] * 3
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_pieces(docs, folder()).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*byte_encoding(folder(), special=True)(text or ""), 1], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    assert packed_pieces(docs.limit(0), folder()).count() == 0


def test_copies_of_a_document_lie_in_different_sequences(spark):
    docs = spark.createDataFrame([(i % 60, f"some text number {i % 60}") for i in range(120)], "doc_id long, text string")
    rows = packed_pieces(docs, folder()).collect()
    assert len(rows) == 120 == len({(r.doc_id, r.sequence_id) for r in rows})
    assert len({r.sequence_id for r in rows}) == 2


def test_sequences_hold_the_token_ids(spark):
    texts = [t for t in TEXTS if t] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(bytes)
    for r in packed_tokens(docs, folder()).orderBy("doc_id", "start").collect():
        assert len(r.ids) == 4 * r.length and r.offset + r.length <= 2048
        found[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*byte_encoding(folder(), special=True)(text), 1]
