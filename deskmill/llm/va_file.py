"""A vector-approximation file (Weber, Schek and Blott, 1998): integer vectors stored with their quantized cell indices.

Lookup tables give lower and upper bounds on a vector's distance to each centroid from the cell indices alone. A
centroid whose lower bound exceeds another's upper bound cannot be the nearest and is pruned.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import to_binary_array
from deskmill.llm.frames import store, with_batch_columns
from deskmill.llm.vectors import to_fixed_point, is_finite_vector, to_matrix

# Inner cells lie within this many standard deviations of the mean, so outliers widen only the two outer cells.
_INNER_DEVIATIONS = 3
_INT64_MAX = np.iinfo(np.int64).max


def pack_bits(bits: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a bit matrix into bytes."""
    packed = np.ascontiguousarray(np.packbits(bits, axis=1))
    return to_binary_array(packed, np.arange(len(packed) + 1) * packed.shape[1])


def unpack_bits(rows: pa.Array, n_bits: int) -> np.ndarray:
    packed = np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(
        len(rows), -(-n_bits // 8)
    )
    return np.unpackbits(packed, axis=1, count=n_bits)


@dataclass(frozen=True)
class Grid:
    """A quantization grid where cell ``j`` of dimension ``d`` covers ``marks[d, j]`` through ``marks[d, j + 1]``."""

    marks: np.ndarray
    bits: int

    @property
    def dimensions(self) -> int:
        return len(self.marks)

    @property
    def origin(self) -> np.ndarray:
        return self.marks[:, 0]

    def encode(self, points: np.ndarray) -> pa.BinaryArray:
        cells = np.stack(
            [
                np.searchsorted(edges[1:-1], values)
                for edges, values in zip(self.marks, points.T)
            ],
            axis=1,
        )
        return pack_bits(
            np.hstack([cells.astype(np.uint8) >> bit & 1 for bit in range(self.bits)])
        )

    def decode(self, encoded: pa.Array) -> np.ndarray:
        bit_planes = unpack_bits(encoded, self.bits * self.dimensions).reshape(
            len(encoded), self.bits, self.dimensions
        )
        return sum(bit_planes[:, bit] << bit for bit in range(self.bits))


@dataclass(frozen=True)
class CentroidTables:
    """Two-phase nearest-centroid search: filter candidates by cell bounds, then refine with exact distances."""

    grid: Grid
    centroids: np.ndarray

    @cached_property
    def _tables(self) -> np.ndarray:
        """Lower and upper bounds on a value's contribution to each centroid's squared distance, by dimension and cell.

        The value's squared term is omitted because it is the same for all centroids and would only loosen the bounds.
        """
        edges = (self.grid.marks - self.grid.origin[:, None])[:, :, None]
        centroids = (self.centroids - self.grid.origin).T[:, None, :]
        edge_terms = centroids * (centroids - 2 * edges)
        endpoints = edge_terms[:, :-1], edge_terms[:, 1:]
        return np.stack([np.minimum(*endpoints), np.maximum(*endpoints)], axis=2)

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """Return a per-vector mask of the centroids whose lower bound does not exceed the smallest upper bound."""
        bounds = np.zeros((len(cells), 2, len(self.centroids)), np.int64)
        for table, cell_indices in zip(self._tables, cells.T, strict=True):
            bounds += table.take(cell_indices, axis=0)
        return bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)

    def nearest(
        self, points: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest candidate centroid and its squared distance. Ties go to the lowest index."""
        distances = np.full(candidates.shape, _INT64_MAX)
        for centroid_idx, centroid in enumerate(self.centroids):
            rows = np.flatnonzero(candidates[:, centroid_idx])
            diffs = points[rows] - centroid
            distances[rows, centroid_idx] = np.einsum("ij,ij->i", diffs, diffs)
        return distances.argmin(axis=1), distances.min(axis=1)


@dataclass(frozen=True)
class VAFile:
    """A materialized table of ``vec_id``, integer ``point`` and packed ``cells``, with its quantization grid."""

    rows: DataFrame
    grid: Grid


def build_va_file(
    vectors: DataFrame, dimensions: int, scale: int = 1024, bits: int = 6
) -> VAFile:
    """Store each ``embedding`` as the integers ``floor(scale * x)``, with a ``bits``-bit cell index per dimension.

    Drops vectors that are null, have the wrong length or contain null or non-finite elements. Duplicate rows and rows
    with a null id are kept, and columns other than ``vec_id`` and ``embedding`` are ignored. Raises ``ValueError`` if a
    squared distance between vectors could overflow a long.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"a cell has 1 to 8 bits, not {bits}")
    valid_df = vectors.where(
        (F.size("embedding") == dimensions) & is_finite_vector("embedding")
    )
    points = valid_df.select(
        "vec_id", to_fixed_point("embedding", scale).alias("point")
    )
    grid = _fit_grid(points, dimensions, bits)

    def quantize_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [grid.encode(to_matrix(batch["point"], dimensions))]

    return VAFile(
        store(with_batch_columns(points, quantize_batch, "cells binary")), grid
    )


def _fit_grid(points: DataFrame, dimensions: int, bits: int) -> Grid:
    by_dimension = points.select(
        F.posexplode("point").alias("dimension", "value")
    ).groupBy("dimension")
    stats = by_dimension.agg(
        F.min("value"), F.max("value"), F.avg("value"), F.stddev_pop("value")
    ).collect()
    if sum((high - low) ** 2 for _, low, high, *_ in stats) >= _INT64_MAX:
        raise ValueError(
            "squared distances between these vectors do not fit a long; choose a smaller scale"
        )
    edges = np.zeros((dimensions, 2**bits + 1), np.int64)
    z_scores = np.linspace(-_INNER_DEVIATIONS, _INNER_DEVIATIONS, 2**bits + 1)[1:-1]
    for dimension, low, high, mean, stddev in stats:
        edges[dimension] = [
            low,
            *(min(max(round(mean + z * stddev), low), high) for z in z_scores),
            high,
        ]
    return Grid(edges, bits)
