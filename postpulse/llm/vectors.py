"""Embedding vectors as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * c)`` of every component; null if the vector or a component is null or not finite."""
    values = F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    return F.when(finite, values)


def with_scaled(df: DataFrame, vector_col: str, out_col: str = "x", scale: int = 256) -> DataFrame:
    """``df`` without the rows whose vector is incomplete, and with its whole numbers as ``out_col``."""
    return df.withColumn(out_col, scaled(vector_col, scale)).filter(F.col(out_col).isNotNull())


def matrix(vectors: pa.Array | pa.ChunkedArray, dims: int, dtype: type = np.int64) -> np.ndarray:
    """A row of ``dims`` numbers per vector; shorter vectors end in zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    if (sizes == dims).all():
        return values.reshape(len(lists), dims)
    rows = np.zeros((len(lists), dims), dtype)
    rows[np.arange(dims) < sizes[:, None]] = values
    return rows
