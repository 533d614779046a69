import numpy as np
import xxhash

from fraudlens.llm.simhash import fingerprint, near_bits, near_duplicate_links, simhash_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_fingerprints_equal_the_plain_definition():
    for text in [None, "", " \t", "One", "One two", "one two three", "a b c d e f  g\n" * 30, "Ärger ÄRGER x"]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_bit_planes_find_every_close_pair():
    rng = np.random.default_rng(3)
    bucket = np.sort(rng.integers(0, 12, 900))
    centre = rng.integers(0, 1 << 63, 40, np.uint64)
    prints = centre[rng.integers(0, 40, 900)]
    for _ in range(2):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64))
    for distance in (0, 1, 2, 3):
        low = near_bits(prints, bucket, np.ones(900, bool), distance)
        links = [(i, j) for i in range(900) for j in range(i)
                 if bucket[i] == bucket[j] and int(prints[i] ^ prints[j]).bit_count() <= distance]
        assert dict(enumerate(low.tolist())) == components(range(900), links)


def test_components_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "One", "ONE two"]
    for _ in range(40):
        words = list(rng.choice(vocabulary, 400))
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.integers(0, 400)] = "changed"
            texts.append("  ".join(words))
    texts += texts[6:12]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash_components(docs).collect()}
    prints = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = components(prints, [(a, b) for a in prints for b in prints
                               if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_large_buckets_are_shared_between_tasks(spark):
    base = 0x0123456789ABCDE
    rows = [(i, base ^ (1 << (i % 60)) ^ (1 << (i // 60 + 7))) for i in range(500)]
    prints = spark.createDataFrame(rows, "id long, fingerprint long").dropDuplicates(["fingerprint"])
    whole = {(r.a, r.b) for r in near_duplicate_links(prints, 2).collect()}
    split = {(r.a, r.b) for r in near_duplicate_links(prints, 2, bucket_rows=50).collect()}
    ids = [r.id for r in prints.collect()]
    assert components(ids, whole) == components(ids, split)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash_components(spark.createDataFrame([], schema)).count() == 0
    rows = simhash_components(spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d")], schema)).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows) == [(False, 7), (False, 7), (True, None)]
