import numpy as np
import pytest

from fraudlens.llm import whitening


def test_eigenvectors_of_a_matrix_known_by_its_products():
    rng = np.random.default_rng(5)
    root = rng.standard_normal((400, 150))
    matrix = root.T @ root
    values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 150, 6)
    expected, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:6], rtol=1e-12)
    assert np.allclose(np.abs((vectors * axes[:, ::-1][:, :6]).sum(axis=0)), 1, atol=1e-10)


def test_equal_eigenvalues_give_orthonormal_vectors():
    matrix = np.diag([3.0, 3, 3, 1, 1, 0, 0, 0])
    values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, 8, 6)
    assert np.allclose(values, [3, 3, 3, 1, 1, 0], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)


def test_minres_solves_indefinite_systems_side_by_side():
    rng = np.random.default_rng(6)
    matrix, right = rng.standard_normal((30, 30)), rng.standard_normal((30, 3))
    matrix += matrix.T
    found = whitening.minres(lambda block: matrix @ block, right, 90, 1e-13)
    assert np.allclose(matrix @ found, right, atol=1e-8)


def brute_force(vectors, components):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return (n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes / np.sqrt(values), values / np.trace(covariance))


def test_rows_equal_a_dense_eigensolver(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 6)) * [6, 5, 4, 3, 2, 1]).tolist()
    vectors += vectors[:20]
    odd = [(900, None), (901, [None, 1.0, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] + [1.0] * 5),
           (903, [float("inf")] + [1.0] * 5), (904, [])]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = rows.selectExpr("*", "'x' AS component", "1 AS x", "2 AS width")
    got = whitening.whiten(rows, components=4).orderBy("vec_id", "component").collect()
    n, deviation, whitened, explained = brute_force(vectors, 4)
    assert len(got) == 4 * len(vectors)
    assert {r.n for r in got} == {n} == {300}
    assert [int(r.deviation) for r in got[::4]] == deviation.tolist()
    assert np.allclose([r.explained for r in got[:4]], explained, rtol=1e-10)
    found = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(found * np.sign((found * whitened).sum(axis=0)), whitened, atol=1e-8)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-10


def test_lengths_apart_no_variance_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 3.0]), (None, [0.0, 1.0]), (4, [1.0]), (5, [2.0]), (6, [1.0] * 3)], schema)
    got = whitening.whiten(rows).collect()
    # Two vectors that differ in one direction lie one deviation from their mean.
    assert sorted((r.vec_id or 0, r.component, r.n, abs(round(r.whitened, 9))) for r in got) == [
        (0, 1, 2, 1), (1, 1, 2, 1), (1, 1, 2, 1), (4, 1, 2, 1), (5, 1, 2, 1)]
    assert whitening.whiten(rows.where("false")).count() == 0


@pytest.mark.parametrize("rows", [3, 10 ** 12])
def test_deviation_is_exact_beyond_64_bits(rows):
    offset, rest = np.array([[5, -7], [1 << 40, 3]]), np.array([2, 1])
    expected = [sum((rows * int(o) - int(r)) ** 2 for o, r in zip(row, rest)) for row in offset]
    assert whitening._deviation(offset, rows, rest) == [e if e < 10 ** 38 else None for e in expected]
