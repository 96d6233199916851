"""Embedding columns: which rows can be compared, and their NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str | Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def of_one_length(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vector is as long as that of the smallest id, and nothing if there are no rows."""
    length = rows.agg(F.min_by(F.size(vector), "id")).first()[0]
    return rows.where(F.size(vector) == F.lit(length or 0))


def matrix(column) -> np.ndarray:
    """Vectors of one length, from an Arrow column of lists, as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
