"""PCA whitening for embeddings: centre them, project onto the principal components and scale to unit variance.

Fitting takes two passes over all vectors, one for the mean and one for the scatter matrix. Each task emits a single
partial sum, so the data shuffled per task and collected to the driver depends only on the vector dimension.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import lengths_to_offsets
from deskmill.llm.eigen import principal_axes
from deskmill.llm.frames import Batches, map_batches
from deskmill.llm.vectors import is_finite_vector, matrices_by_length


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix (sum of outer products of deviations from the mean) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model.

    ``components`` holds unit column vectors by descending variance, and ``explained`` their explained variance ratios.
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def centred_moments(df: DataFrame, column: str = "embedding") -> dict[int, Moments]:
    """Compute the moments of finite vectors by dimension. Centring first avoids precision loss from a large mean."""
    finite_df = df.select(_finite_vector_or_null(column).alias("vector"))
    sums = _sum_by_dimension(
        finite_df, lambda matrix: np.append(len(matrix), matrix.sum(axis=0))
    )
    means = {dim: totals[1:] / totals[0] for dim, totals in sums.items()}

    def compute_scatter_terms(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - means[matrix.shape[1]]
        return np.append(
            centred.sum(axis=0), (centred.T @ centred)[np.tril_indices(matrix.shape[1])]
        )

    moments = {}
    for dim, totals in _sum_by_dimension(finite_df, compute_scatter_terms).items():
        count = int(sums[dim][0])
        lower_triangle = np.zeros((dim, dim))
        lower_triangle[np.tril_indices(dim)] = totals[dim:]
        # Any residual in the sum of the centred vectors is due to rounding error in the mean.
        mean_error = totals[:dim] / count
        scatter = (
            lower_triangle
            + np.tril(lower_triangle, -1).T
            - count * np.outer(mean_error, mean_error)
        )
        has_variance = scatter.diagonal() > count * mean_error**2
        moments[dim] = Moments(
            count,
            means[dim] + mean_error,
            scatter * np.outer(has_variance, has_variance),
        )
    return moments


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> dict[int, Whitening]:
    """Fit one whitening model per vector dimension, since vectors of different dimensions are not comparable.

    Each model keeps the top ``components`` principal components (all by default). Zero-variance directions are dropped,
    so a small sample may yield fewer components and a single vector yields none. Variances are population variances
    (divisor n), and components with equal variance form an arbitrary orthogonal basis of their subspace. Vectors that
    are null, empty or contain a null or non-finite element are ignored. Rows are not deduplicated, and an empty
    DataFrame yields no models.
    """
    models = {}
    for dim, moments in centred_moments(df, column).items():
        eigvals, eigvecs = principal_axes(moments.scatter)
        variances = eigvals[:components] / moments.count
        explained = eigvals[:components] / moments.scatter.trace()
        models[dim] = Whitening(
            moments.mean, eigvecs[:, :components], variances, explained
        )
    return models


def whiten(
    df: DataFrame, models: Mapping[int, Whitening], column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with one element per component; null for invalid vectors or unfitted dimensions."""
    transforms = {
        dim: (model.mean, model.components / np.sqrt(model.variances))
        for dim, model in models.items()
    }

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        groups = [
            (rows, matrix, *transforms[matrix.shape[1]])
            for rows, matrix in matrices_by_length(vectors)
        ]
        output_dims = np.zeros(len(vectors), np.int64)
        for rows, _, _, projection in groups:
            output_dims[rows] = projection.shape[1]
        offsets = lengths_to_offsets(output_dims)
        values = np.empty(output_dims.sum())
        for rows, matrix, mean, projection in groups:
            values[offsets[rows, None] + np.arange(projection.shape[1])] = (
                matrix - mean
            ) @ projection
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values, mask=vectors.is_null()
        )

    return df.withColumn(
        "whitened",
        project(
            F.when(F.size(column).isin(*transforms), _finite_vector_or_null(column))
        ),
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity, or 0 with no vectors."""
    moments = centred_moments(whitened_df, "whitened").items()
    return max(
        (
            float(np.abs(stats.scatter / stats.count - np.eye(dim)).max())
            for dim, stats in moments
        ),
        default=0.0,
    )


def _finite_vector_or_null(column: str) -> Column:
    return F.when(is_finite_vector(column), F.col(column).cast("array<double>"))


def _sum_by_dimension(
    finite_df: DataFrame, compute_terms: Callable[[np.ndarray], np.ndarray]
) -> dict[int, np.ndarray]:
    """Apply ``compute_terms`` to each batch's vectors by dimension, then sum within each task and across tasks."""

    def sum_partition(batches: Batches) -> Batches:
        totals = {}
        for batch in batches:
            for _, matrix in matrices_by_length(batch["vector"]):
                totals[matrix.shape[1]] = totals.get(
                    matrix.shape[1], 0
                ) + compute_terms(matrix)
        for dim, total in totals.items():
            yield pa.record_batch(
                {
                    "length": np.full(len(total), dim),
                    "slot": np.arange(len(total)),
                    "term": total,
                }
            )

    partial_sums_df = map_batches(
        finite_df, sum_partition, "length long, slot long, term double"
    )
    sums = (
        partial_sums_df.groupBy("length", "slot")
        .agg(F.sum("term").alias("term"))
        .toArrow()
        .sort_by("slot")
    )
    dims = sums["length"].to_numpy()
    totals = sums["term"].to_numpy()
    return {dim: totals[dims == dim] for dim in np.unique(dims).tolist()}
