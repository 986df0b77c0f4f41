"""Vectors of numbers as integer matrices, for the operators that need exact arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integers beyond this size could overflow the sums of squares and products.
LARGEST = 1 << 28


def usable(vector_col: str) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    v = F.col(f"`{vector_col}`").cast("array<double>")
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def width(df: DataFrame, vector_col: str) -> int:
    """Length of the longest vector, 0 if there is none."""
    return df.agg(F.max(F.size(f"`{vector_col}`"))).first()[0] or 0


def integer_matrix(column: pa.Array, scale: int, columns: int, largest: int = LARGEST) -> np.ndarray:
    """``floor(scale * x)`` of vectors of doubles, one a row; shorter vectors are filled up with zeros.

    Raises ValueError if an integer is beyond ``largest``, since results would no longer be exact.
    """
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False) * float(scale))
    if len(flat) and np.abs(flat).max() > largest:
        raise ValueError(f"a vector component times {scale} is beyond {largest}, too large for exact results")
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), columns), dtype=np.int64)
    out[np.arange(columns) < lengths[:, None]] = flat
    return out
