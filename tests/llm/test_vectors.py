import numpy as np

from fraudlens.llm.multi_index import near_vectors
from fraudlens.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, kept string"


def made_up_vectors(groups=60, size=24, seed=8):
    """Groups of close vectors, lone ones, exact copies and vectors without a direction."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, size))
    rows = [c + rng.normal(size=size) * spread for c in centres for spread in (0.1, 0.2, 0.3, 0.5) for _ in range(4)]
    rows += [rng.normal(size=size) for _ in range(700)] + [rows[0]] * 9 + [rows[5] * 4]
    rows = [r.astype(np.float32).tolist() for r in rows]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0, 2.0]]
    ids = rng.permutation(3 * (len(rows) + len(odd)))[:len(rows) + len(odd)]
    return [(int(i), v, "x") for i, v in zip(ids, rows + odd)], len(rows)


def cosines(rows):
    units = np.array([r[1] for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    return units @ units.T


def test_near_vectors_against_brute_force(spark):
    rows, usable = made_up_vectors()
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    ids, close = np.array([r[0] for r in rows[:usable]]), cosines(rows[:usable]) >= 0.9
    np.fill_diagonal(close, False)
    degree = dict(zip(ids.tolist(), close.sum(axis=1).tolist()))
    assert len(got) == len(rows)
    assert all(got[i].n_links <= n for i, n in degree.items())
    assert sum(got[i].n_links for i in degree) >= 0.95 * sum(degree.values()) > 2000
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(close, component[None, :], 1 << 40).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    assert np.mean([got[i].component_id == c for i, c in zip(ids.tolist(), component)]) > 0.95
    for i, _, _ in rows[usable:]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_nearest_vectors_against_brute_force(spark):
    rows, usable = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_vectors(table, table.where("vec_id % 5 = 0"), shard=400).collect()
    near, ids = cosines(rows[:usable]), np.array([r[0] for r in rows[:usable]])
    hits = total = 0
    for q in np.flatnonzero(ids % 5 == 0):
        order = [i for i in np.lexsort((ids, -near[q].round(12))) if i != q][:5]
        mine = sorted((r for r in got if r.query_id == ids[q]), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        at = {int(ids[i]): near[q, i] for i in range(usable)}
        assert all(abs(at[r.vec_id] - r.score) < 1e-12 and r.vec_id != ids[q] for r in mine)
        hits += len({r.vec_id for r in mine} & {int(ids[i]) for i in order})
        total += 5
    assert hits >= 0.95 * total and len(got) == total


def test_small_and_empty_tables(spark):
    for rows in ([], [(1, None, "")], [(50, [1.0, 0.0], "")], [(50, [1.0, 0.0], ""), (2, [2.0, 0.1], ""), (3, [0.0, 1.0], "")]):
        table = spark.createDataFrame(rows, SCHEMA)
        links = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
        assert links == {i: int(len(rows) == 3 and i != 3) for i, _, _ in rows}
        found = nearest_vectors(table, table.where("vec_id % 50 = 0")).collect()
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == ([2, 3] if len(rows) == 3 else [])


def test_vectors_of_every_length_take_part(spark):
    long = [(i, [float(i % 7 + 1), float(i), 1.0]) for i in range(20)]
    rows = spark.createDataFrame(long + [(100, [1.0, 1.0]), (101, [2.0, 2.0]), (102, [-1.0, 1.0]), (103, [2.0]), (104, [3.0]),
                                         (105, [-3.0]), (106, [0.0]), (107, [])], "vec_id long, embedding array<double>")
    near = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(rows).where("vec_id >= 100").collect()}
    assert near == {100: (1, 100), 101: (1, 100), 102: (0, 102), 103: (1, 103), 104: (1, 103), 105: (0, 105), 106: (0, 106), 107: (0, 107)}
    found = nearest_vectors(rows, rows.where("vec_id in (3, 101, 105, 107)")).collect()
    assert {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (101, 105, 107)} == {
        101: [100, 102], 105: [103, 104], 107: []}
    assert sum(r.query_id == 3 for r in found) == 5
