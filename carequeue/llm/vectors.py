"""Helpers for validating vector columns and converting them to NumPy matrices inside a task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from carequeue.functions.columns import ColumnOrName, null_as_false


def is_finite(vector: ColumnOrName) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return null_as_false(
        forall(vector, lambda component: F.abs(component.cast("double")) < math.inf)
    )


def max_dimension(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the columns, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 1 for vectors in columns
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Stack finite vectors as matrix rows, zero-padded to the longest vector or ``width``, whichever is larger."""
    values = pc.list_flatten(vectors).to_numpy()
    width = max(width, max_dimension(vectors))
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def as_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Like ``as_matrix``, but L2-normalize each row without overflow. The vectors must be non-zero."""
    matrix = as_matrix(vectors, width).astype(np.float64, copy=False)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
