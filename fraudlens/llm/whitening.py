"""Whitening of embeddings with the leading eigenvectors of their covariance, found by Jacobi-Davidson.

The covariance is never formed. Spark multiplies it with a few vectors at a time, as a sum over the
centred rows, and only those products reach the driver. There a small search space is kept: its
Rayleigh-Ritz vectors approximate the eigenvectors, those that are accurate are locked, and for the
others a projected correction equation is solved by MINRES, whose steps are again such products.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import materialize

GRID = 64.0
SHIFT = 1_000_000
FARTHEST = float(1 << 42)
# Rounding alone leaves residuals of a few of these, relative to the largest eigenvalue.
ACCURACY = 2.0 ** -44
INNER_STEPS = 4

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """The fit of vectors of one length: ``axes`` holds a unit eigenvector per column, by falling variance."""

    rows: int
    sums: list[int]  # of each dimension
    trace: float
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float


def _centre(rows: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The mean's whole part and what is left of the sums, so that rows lose nothing when the mean is taken off."""
    return np.array([s // rows for s in sums], np.int64), np.array([s % rows for s in sums], np.int64)


def _grid_rows(column: pa.Array) -> np.ndarray:
    values = np.frombuffer(b"".join(column.to_pylist()), "<i8")
    return values.reshape(len(column), -1)


def grid_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, width, x binary) of the rows whose vector is neither null nor empty and all finite.

    ``x`` holds 64 times each entry, rounded down, plus a million, as little-endian 64-bit numbers.
    Entries beyond 2**42 steps of that grid count as lying at its end.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            widths = np.diff(vectors.offsets.to_numpy())
            flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            ends = np.cumsum(widths)
            broken = np.concatenate(([0], np.cumsum(~np.isfinite(flat))))
            good = np.flatnonzero(broken[ends] == broken[ends - widths])
            grid = np.clip(np.floor(GRID * np.nan_to_num(flat)), -FARTHEST, FARTHEST).astype("<i8") + SHIFT
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(good)), pa.array(widths[good], pa.int32()),
                 pa.array([grid[ends[i] - widths[i]:ends[i]].tobytes() for i in good], pa.binary())],
                names=["vec_id", "width", "x"])

    return (rows.where(F.size(column) > 0).select(F.col("vec_id").cast("long"), F.col(column))
            .mapInArrow(read, "vec_id long, width int, x binary"))


def summed(rows: DataFrame, width: int, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``term``, which maps a block of grid vectors of ``width`` entries to an array.

    Each task adds up its rows, a few further tasks add those sums, and the driver the last of them.
    """
    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(term(_grid_rows(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(part.as_py(), kind) for batch in batches for part in batch.column(0))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    empty = term(np.zeros((0, width), np.int64))
    kind, shape = empty.dtype, empty.shape
    tasks = max(1, math.isqrt(rows.rdd.getNumPartitions()))
    parts = rows.select("x").mapInArrow(add_rows, "part binary").repartition(tasks).mapInArrow(add_parts, "part binary")
    return sum((np.frombuffer(row.part, kind) for row in parts.collect()), np.zeros(empty.size, kind)).reshape(shape)


def _orthonormal(block: np.ndarray, *against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``against``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for basis in against:
            block = block - basis @ (basis.T @ block)
    kept = []
    for column in block.T:
        for _ in range(2):
            for basis in (*against, *(k[:, None] for k in kept)):
                column = column - basis @ (basis.T @ column)
        size = np.linalg.norm(column)
        if size > 1e-10:
            kept.append(column / size)
    return np.stack(kept, axis=1) if kept else np.zeros((len(block), 0))


def minres(product: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, column by column, for a symmetric product.

    The columns are independent; they only share each call of ``product``. Stops after ``steps``
    products, or when every residual has fallen to ``reduction`` of its start.
    """
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    start = np.maximum(beta, tiny)
    before, now = np.zeros_like(right), right / start
    x, w_before, w = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    c_before, c, s_before, s = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    left, link = beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        ahead = product(now) - link * before
        alpha = (now * ahead).sum(axis=0)
        ahead -= alpha * now
        following = np.linalg.norm(ahead, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations and a new one.
        upper, rest = s_before * link, c_before * link
        middle, corner = c * rest + s * alpha, c * alpha - s * rest
        size = np.maximum(np.hypot(corner, following), tiny)
        c_before, s_before, c, s = c, s, corner / size, following / size
        w_before, w = w, (now - upper * w_before - middle * w) / size
        x = x + c * left * w
        left = -s * left
        going = following > 1e-14 * start
        before, now, link = now, np.where(going, ahead / np.maximum(following, tiny), 0), np.where(going, following, 0)
        if (np.abs(left) <= reduction * start).all():
            break
    return x


def leading_eigenvectors(product: Product, size: int, count: int, accuracy: float = ACCURACY,
                         seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the ``count`` largest eigenvalues of a symmetric matrix known by its products.

    Values fall; vectors are unit columns. An eigenpair is locked when its residual is at most
    ``accuracy`` times the largest eigenvalue, and the search goes on orthogonally to it. The search
    space is cut back to its best vectors when it holds four times ``count`` columns.
    """
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((size, count)))
    image = product(basis)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    while True:
        ritz, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        missing = count - len(values)
        residual = image[:, :missing] - basis[:, :missing] * ritz[:missing]
        residual -= locked @ (locked.T @ residual)
        scale = max(np.abs(ritz).max(initial=0), np.abs(values).max(initial=0))
        good = np.linalg.norm(residual, axis=0) <= accuracy * scale
        whole = basis.shape[1] + locked.shape[1] == size
        done = missing if whole or good.all() else int(np.argmin(good))
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        basis, image, ritz, residual = basis[:, done:], image[:, done:], ritz[done:], residual[:, done:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        wanted = residual.shape[1]
        if basis.shape[1] + wanted > max(4 * count, 2 * wanted):
            basis, image, ritz = basis[:, :2 * wanted], image[:, :2 * wanted], ritz[:2 * wanted]
        known = np.hstack([locked, basis[:, :wanted]])

        def corrected(block: np.ndarray, known: np.ndarray = known, ritz: np.ndarray = ritz[:wanted]) -> np.ndarray:
            block = block - known @ (known.T @ block)
            block = product(block) - block * ritz
            return block - known @ (known.T @ block)

        right = -(residual - known @ (known.T @ residual))
        fresh = _orthonormal(minres(corrected, right, INNER_STEPS, 0.05), locked, basis)
        if not fresh.shape[1]:
            fresh = _orthonormal(np.random.default_rng(len(values) + seed).standard_normal((size, wanted)), locked, basis)
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])


def fit(distinct: DataFrame, width: int, components: int = 16) -> Whitening:
    """The whitening fitted to grid vectors of ``width`` entries, each given once (``x``); there must be one.

    Directions in which the vectors do not vary get no component.
    """
    rows = distinct.count()
    # The halves of a number are summed apart, so that no sum overflows.
    halves = summed(distinct, width, lambda x: np.stack([(x >> 24).sum(axis=0), (x & 0xFFFFFF).sum(axis=0)]))
    sums = [(int(high) << 24) + int(low) for high, low in halves.T]
    whole, rest = _centre(rows, sums)
    part = rest / rows

    def product(block: np.ndarray) -> np.ndarray:
        def term(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - part
            return centred.T @ (centred @ block)
        return summed(distinct, width, term) / rows

    trace = float(summed(distinct, width, lambda x: np.array([(((x - whole) - part) ** 2).sum()]))[0]) / rows
    values, axes = leading_eigenvectors(product, width, min(components, width))
    varied = values > width * np.finfo(float).eps * max(trace, np.finfo(float).tiny)
    values, axes = values[varied], axes[:, varied]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    error = 0.0
    if len(values):
        whitened = axes.T @ product(axes) / np.sqrt(np.outer(values, values))
        error = float(np.abs(whitened - np.eye(len(values))).max())
    return Whitening(rows, sums, trace, values, axes, error)


def _exact_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row sums of the products of whole numbers, in Python's numbers where 64 bits might not do."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a * b).sum(axis=1) if largest < 2.0 ** 62 else (a.astype(object) * b).sum(axis=1)


def _deviation(offset: np.ndarray, rows: int, rest: np.ndarray) -> list[Decimal | None]:
    """Exact squared lengths of ``rows * offset - rest``, row by row; null beyond 38 digits."""
    squares, crossed = _exact_sums(offset, offset).tolist(), _exact_sums(offset, rest).tolist()
    last = sum(int(r) ** 2 for r in rest)
    exact = (rows * rows * a - 2 * rows * b + last for a, b in zip(squares, crossed))
    return [Decimal(d) if d < 10 ** 38 else None for d in exact]


def whiten(rows: DataFrame, components: int = 16, column: str = "embedding") -> DataFrame:
    """Each vector's leading whitened coordinates, one row per vector and component.

    (vec_id, component from 1, n, deviation decimal(38,0), whitened, explained, identity_error). The
    fit counts equal vectors once; every row gets its coordinates, repeated and null ids included.
    Left out are vectors that are null, empty or hold a null or non-finite entry. Vectors of
    different lengths are fitted apart. There are no more components than directions in which the
    vectors vary, so vectors that are all equal give no rows. Other columns are ignored.
    """
    grid = materialize(grid_vectors(rows, column), "grid-vectors")
    out = None
    for width in sorted(r.width for r in grid.select("width").distinct().collect()):
        same = grid.where(F.col("width") == width)
        model = fit(materialize(same.select("x").distinct(), "distinct-vectors"), width, components)
        part = same.mapInArrow(_coordinates(model), COORDINATES)
        out = part if out is None else out.unionByName(part)
    return out if out is not None else rows.sparkSession.createDataFrame([], COORDINATES)


COORDINATES = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
               "identity_error double")


def _coordinates(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    whole, rest = _centre(model.rows, model.sums)
    count = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _grid_rows(batch.column(2)) if batch.num_rows else np.zeros((0, len(whole)), np.int64)
            offset = x - whole
            whitened = (offset - rest / model.rows) @ model.axes / np.sqrt(model.variances)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            deviation = pa.array(_deviation(offset, model.rows, rest), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                 pa.repeat(pa.scalar(model.rows, pa.int64()), len(each)), deviation.take(each), pa.array(whitened.ravel()),
                 pa.array(np.tile(model.variances / model.trace if count else np.zeros(0), len(x))),
                 pa.repeat(pa.scalar(model.identity_error, pa.float64()), len(each))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return project
