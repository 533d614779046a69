"""Reading embedding columns: usable vectors as bytes, equal vectors once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_lengths(rows: DataFrame, column: str = "embedding") -> list[int]:
    """The lengths of the vectors in a table. Only vectors of one length have angles to each other."""
    lengths = rows.where(F.size(column) > 0).select(F.size(column).alias("n")).distinct().collect()
    return sorted(row.n for row in lengths)


def usable_vectors(rows: DataFrame, length: int, column: str = "embedding") -> DataFrame:
    """(vec_id, vector binary) of the rows with ``length`` components that have a direction, as little-endian doubles.

    Left out are vectors that are null, zero or hold a null or non-finite component. Negative zeros
    become zeros, so that equal vectors have equal bytes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            values = flat.reshape(-1, length) + 0.0
            good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)), pa.array([v.tobytes() for v in values[good].astype("<f8")], pa.binary())],
                names=["vec_id", "vector"])

    return (rows.where((F.size(column) == length) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long"), F.col(column)).mapInArrow(read, "vec_id long, vector binary"))


def matrix(column) -> np.ndarray:
    """The vectors of a column of bytes, one row each."""
    joined = np.frombuffer(b"".join(column), "<f8")
    return joined.reshape(len(column), -1) if len(column) else joined.reshape(0, 1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one. Scaling by the largest component first keeps extreme values in range."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True) if len(vectors) else vectors
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
