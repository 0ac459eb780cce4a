"""Exact k-means over a vector-approximation file (VA-file).

Each iteration is a single scan and shuffles only one partial aggregate per task. Cluster sums are updated
incrementally, so a vector is skipped when its grid cells prove that its assignment has not changed. Full vectors are
fetched only when the distance bounds overlap or the assignment changes. All arithmetic uses integers, so the result is
independent of the grid cells, partitioning and row order.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import Batches, map_batches, with_batch_columns
from deskmill.llm.va_file import CentroidTables, VAFile, pack_bits, unpack_bits
from deskmill.llm.vectors import to_matrix


def seed_centroids(va_file: VAFile, clusters: int, seed: int) -> np.ndarray:
    """Return up to ``clusters`` initial centroids: the first vectors ordered by the SHA-256 of ``<seed>:<vec_id>``.

    Rows with the same id are ordered by vector, and null ids sort last.
    """
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = (
        va_file.rows.select(sort_key.alias("draw"), "point")
        .orderBy(F.asc_nulls_last("draw"), "point")
        .take(clusters)
    )
    return np.array([row.point for row in sample], np.int64).reshape(
        len(sample), va_file.grid.dimensions
    )


def fit_centroids(
    va_file: VAFile, clusters: int = 8, rounds: int = 10, seed: int = 3
) -> np.ndarray:
    """Run up to ``rounds`` k-means iterations, flooring each mean, and return one centroid per row.

    Uses squared Euclidean distance and breaks ties by lowest cluster index. An empty cluster keeps its centroid,
    duplicate rows are all counted, and an empty file yields no centroids.
    """
    centroids = seed_centroids(va_file, clusters, seed)
    totals = np.zeros((len(centroids), 1 + va_file.grid.dimensions), object)
    recent_tables: list[CentroidTables] = []
    for _ in range(rounds if len(centroids) else 0):
        recent_tables = [CentroidTables(va_file.grid, centroids), *recent_tables[:1]]
        totals += _compute_cluster_deltas(va_file, recent_tables)
        counts, sums = totals[:, :1], totals[:, 1:]
        means = (sums // np.maximum(counts, 1)).astype(np.int64) + va_file.grid.origin
        centroids = np.where(counts > 0, means, centroids)
        if np.array_equal(centroids, recent_tables[0].centroids):
            break
    return centroids


def assign_clusters(va_file: VAFile, centroids: np.ndarray) -> DataFrame:
    """Return each vector's ``vec_id``, nearest ``cluster``, squared ``distance`` and count of ``candidates`` checked."""
    grid = va_file.grid
    tables = CentroidTables(va_file.grid, centroids)

    def assign_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        candidates = tables.candidates(grid.decode(batch["cells"]))
        return [
            *tables.nearest(to_matrix(batch["point"], grid.dimensions), candidates),
            candidates.sum(axis=1),
        ]

    return with_batch_columns(
        va_file.rows, assign_batch, "cluster int, distance long, candidates int"
    ).drop("point", "cells")


def fetch_candidate_vectors(
    va_file: VAFile, recent_tables: Sequence[CentroidTables]
) -> DataFrame:
    """Return each ``point`` that may have changed cluster, with its current and any previous ``candidates``."""
    grid = va_file.grid

    @F.arrow_udf("binary")
    def find_candidates(encoded: pa.Array) -> pa.Array:
        cells = grid.decode(encoded)
        current, *previous = (tables.candidates(cells) for tables in recent_tables)
        is_unchanged = (
            (current | previous[0]).sum(axis=1) == 1
            if previous
            else np.zeros(len(current), bool)
        )
        return pc.if_else(
            is_unchanged, None, pack_bits(np.hstack([current, *previous]))
        )

    # Marked nondeterministic only to stop Spark from duplicating the UDF call in the filter.
    candidates_df = va_file.rows.select(
        "point", find_candidates.asNondeterministic()("cells").alias("candidates")
    )
    return candidates_df.where(F.isnotnull("candidates"))


def _compute_cluster_deltas(
    va_file: VAFile, recent_tables: Sequence[CentroidTables]
) -> np.ndarray:
    """Return this iteration's change per cluster: the count, then per-dimension sums relative to the grid origin."""
    grid = va_file.grid
    clusters = len(recent_tables[0].centroids)
    shape = clusters, 1 + grid.dimensions

    def aggregate_partition(batches: Batches) -> Batches:
        deltas = np.zeros(shape, np.int64)
        for batch in batches:
            points = to_matrix(batch["point"], grid.dimensions)
            contributions = np.insert(points - grid.origin, 0, 1, axis=1)
            candidates = np.hsplit(
                unpack_bits(batch["candidates"], clusters * len(recent_tables)),
                len(recent_tables),
            )
            for tables, mask, ufunc in zip(
                recent_tables, candidates, (np.add, np.subtract)
            ):
                ufunc.at(deltas, tables.nearest(points, mask)[0], contributions)
        slots = np.flatnonzero(deltas)
        yield pa.record_batch({"slot": slots, "gain": deltas.ravel()[slots]})

    partial_sums = map_batches(
        fetch_candidate_vectors(va_file, recent_tables),
        aggregate_partition,
        "slot long, gain long",
    )
    deltas = np.zeros(shape, object)
    for slot, delta in (
        partial_sums.groupBy("slot")
        .agg(F.sum(F.col("gain").cast("decimal(38,0)")))
        .collect()
    ):
        deltas.flat[slot] = int(delta)
    return deltas
