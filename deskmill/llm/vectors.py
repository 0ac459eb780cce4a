"""Helpers for working with embeddings as Spark columns and as NumPy matrices on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def to_fixed_point(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """Convert each element to a fixed-point long: ``floor(x * scale) + offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + offset)


def to_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), length)


def matrices_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield each group's row indices and matrix, skipping null and empty vectors."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, to_matrix(vectors.take(rows), length)
