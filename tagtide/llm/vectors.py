"""Integer vectors from an embeddings table, and their way into numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str = "embedding") -> Column:
    """True for a vector that is not null and whose components are all finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine, F.lit(False))


def to_integers(scale: int, vector: str = "embedding") -> Column:
    """Every component as floor(scale * component), the component taken as a double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def matrix(column: pa.Array, width: int, kind: str = "int64") -> np.ndarray:
    """A list column as a matrix of ``width`` columns; shorter lists are filled up with zeros."""
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    if (size == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(size), width), kind)
    out[np.arange(width) < size[:, None]] = flat
    return out


def check_size(vectors: np.ndarray) -> None:
    """Raise if sums of products over two such vectors might not fit 64 bits."""
    if len(vectors) and 4.0 * vectors.shape[1] * float(np.abs(vectors).max()) ** 2 >= 2 ** 63:
        raise ValueError("vector components are too large for exact 64-bit scores")
