"""Embedding columns as NumPy rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F


def vector_bytes(embedding: Column) -> Column:
    """Arrays of numbers as 64-bit floats; null where null or zero, or where a number is null or not finite."""
    @F.arrow_udf("binary")
    def convert(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows.to_pylist():
            values = np.array([np.nan if v is None else v for v in row or []], float)
            found.append(values.tobytes() if np.isfinite(values).all() and values.any() else None)
        return pa.array(found, pa.binary())

    return convert(embedding)


def matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    parts = [r.as_py() for r in rows]
    return np.frombuffer(b"".join(parts)).reshape(len(parts), -1)
