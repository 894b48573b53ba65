"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    def good(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, good), F.lit(False))


def longest(df: DataFrame, vector: str) -> int:
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors without gaps as rows of doubles; shorter ones end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
