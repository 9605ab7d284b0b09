"""Columns of vectors as whole-number matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is not null and holds only finite components."""
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def dimensions(vectors: DataFrame) -> int:
    """The length of the longest vector, 0 without any."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 0


def whole_numbers(column: pa.Array, scale: int, width: int, limit: float = 2.0**62) -> np.ndarray:
    """floor(scale * x) of all components, a row for each vector; shorter vectors end in zeros.

    Raises ValueError where a number reaches ``limit``, beyond which the caller's sums would not be exact.
    """
    sizes = np.asarray(column.value_lengths(), np.int64)
    values = np.floor(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    if np.abs(values).max(initial=0) >= limit:
        raise ValueError(f"vector components beyond {limit / scale:g} are too large for exact sums")
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix
