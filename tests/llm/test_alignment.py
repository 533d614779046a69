import hashlib
import os
import random
import sys
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fraudlens.llm import alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def plain_alignment(texts):
    """Groups and links of every text by a direct walk over both encodings of the vocabulary files."""
    byte_level = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    units = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    units |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in units.values())}
    documents = []
    for text in texts:
        if not text:
            documents.append(([], [], []))
            continue
        a = byte_level.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        a_bytes = [bytes(units[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
                   for p in map(pieces.id_to_piece, b)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            documents.append(([], [], []))
            continue
        groups, i, j, x, y = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if x <= y:
                groups[-1][0].append(a[i])
                x, i = x + len(a_bytes[i]), i + 1
            else:
                groups[-1][1].append(b[j])
                y, j = y + len(b_bytes[j]), j + 1
            if x == y and i < len(a):
                groups.append(([], []))
        documents.append((a, b, groups))
    links = [[(p, q) for left, right in groups for p in left for q in right] for _, _, groups in documents]
    held = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (p, _), n in held.items():
        highest[p] = max(highest.get(p, 0), n)
    return [(len(a), len(b), len(groups), len(found), sum(held[pair] == highest[pair[0]] for pair in found), sum(held[p] for p in found),
             hashlib.sha256(";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups).encode()).hexdigest() if a else "")
            for (a, b, groups), found in zip(documents, links)]


def texts():
    # Made-up texts: words, runs of signs, scripts beyond Latin, strings of special tokens.
    rng = random.Random(8)
    parts = ["the", "tokenizers", "Übergröße", "<|endoftext|>", "<s>", "\n\n", "  ", "\t", "1234567", "東京都", "नमस्ते", "🙂👍🏽", "don't", "=====", "\x00",
             "internationalisation", "é", "."]
    made = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(40))) for _ in range(120)]
    return made + [None, "", " ", "has ▁ inside", "=" * 5000, " " * 3000 + "x", "word " * 4000, "same text", "same text"]


def test_equals_a_plain_walk(spark, monkeypatch):
    rows = [(i // 2 if i % 7 else None, t, i) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").repartition(3)
    expected = Counter((row[0], *found) for row, found in zip(rows, plain_alignment([t for _, t, _ in rows])))
    for most in (alignment.FREQUENT, 8):
        monkeypatch.setattr(alignment, "FREQUENT", most)
        got = alignment.align_tokens(docs, TOKENIZERS)
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert Counter(tuple(r[n] for n in names) for r in got.collect()) == expected


def test_no_rows(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), TOKENIZERS).count() == 0


def test_new_words_take_no_steps_of_their_own():
    aligner = alignment.Aligner(TOKENIZERS)
    rng = random.Random(3)

    def calls(words):
        # Made-up words, none of them seen before.
        text = " ".join("".join(rng.choices("abcdeinorst", k=9)) for _ in range(words))
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            aligner.align(text).links()
        finally:
            sys.setprofile(None)
        return len(seen)

    calls(10)
    assert calls(3000) < 2 * calls(30)


def test_many_links_are_counted_in_slices(monkeypatch):
    text = "Made-up words: Übergröße, 東京都, internationalisation. " * 50 + "=" * 3000
    found = alignment.Aligner(TOKENIZERS).align(text)
    whole = found.links()
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 7)
    assert all((x == y).all() for x, y in zip(whole, found.links()))
    assert whole[1].sum() == found.a_sizes @ found.b_sizes
