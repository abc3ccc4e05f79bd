"""Moving values between Arrow columns and NumPy inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extend_schema(df: DataFrame, added: str) -> StructType:
    """The schema of `df` followed by more columns, for a task that passes its input through."""
    return StructType(df.schema.fields + StructType.fromDDL(added).fields)


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row each."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten()
    widths = np.diff(vectors.offsets.to_numpy())
    if vectors.null_count or values.null_count or (widths != widths[0]).any():
        raise ValueError("Feature vectors must be complete and equally long")
    return values.to_numpy().reshape(len(vectors), widths[0])


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays of doubles."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.astype(np.float64).ravel()
    )


def pickle_column(*values: object) -> pa.Array:
    """Objects as a binary column, for states and sums that travel between the tasks of one run."""
    return pa.array(
        [pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in values], pa.binary()
    )


def unpickle_column(column: Iterable[pa.BinaryScalar]) -> Iterator:
    """The objects of such a column."""
    return (pickle.loads(value.as_buffer()) for value in column)
