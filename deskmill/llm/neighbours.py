"""Approximate nearest neighbour search by inner product, over learned partitions.

A classifier fitted on a sample assigns every vector to one partition and routes each query to its most probable
partitions, where candidates are reranked exactly. The number of partitions to probe is calibrated against brute-force
search: it is the smallest number that reaches the target recall.

Vector DataFrames have ``vec_id`` and ``embedding`` columns. A row is ignored if its id is null, or if its vector is
null, zero or contains a null or non-finite value. Rows that share an id are deduplicated to the lexicographically
smallest vector. Vectors of different dimensions have no inner product, so each dimension is indexed and searched
separately.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.llm.arrays import spread
from deskmill.llm.frames import Batches, map_batches, store, with_batch_columns
from deskmill.llm.partition_model import Router, fit_router
from deskmill.tables.constants import no_rows

MIN_PARTITIONS = 64

_SAMPLES_PER_PARTITION = 32
_TARGET_SAMPLES_PER_PARTITION = 128
_SCORES_PER_BATCH = 1 << 20
_MATCH_SCHEMA = "query_id long, vec_id long, partition long, score double"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, measured_recall double"
)


@dataclass(frozen=True)
class PartitionedVectors:
    """The valid vectors of one dimension with their ``partition``, plus the router and partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


VectorIndex = dict[int, PartitionedVectors]


def build_index(
    vectors: DataFrame, partitions: int | None = None, sample_size: int = 32_768
) -> VectorIndex:
    """Index all vectors, learning up to ``partitions`` partitions from at most ``sample_size`` vectors per dimension.

    By default the partition count grows with the square root of the vector count. Each partition requires 32 sampled
    vectors. More partitions mean fewer comparisons, but a query is shuffled once for each partition it probes.
    """
    valid_vectors = store(_select_valid_vectors(vectors))

    def build_subindex(dim: int, count: int) -> PartitionedVectors:
        target_partitions = partitions or max(MIN_PARTITIONS, math.isqrt(count) // 4)
        dim_vectors = valid_vectors.where(F.size("embedding") == dim)
        sample = _to_embedding_matrix(
            _sample_vectors(
                dim_vectors,
                min(sample_size, target_partitions * _TARGET_SAMPLES_PER_PARTITION),
            )
        )
        router = fit_router(
            sample,
            min(target_partitions, math.ceil(len(sample) / _SAMPLES_PER_PARTITION)),
        )
        rows = store(
            with_batch_columns(
                dim_vectors,
                lambda batch: [router.likeliest(_to_embedding_matrix(batch))],
                "partition long",
            )
        )
        return PartitionedVectors(
            rows, router, _count_rows_per_partition(rows, len(router.biases))
        )

    return {
        dim: build_subindex(dim, count)
        for dim, count in valid_vectors.groupBy(F.size("embedding")).count().collect()
    }


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trial_queries: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, and ties are broken by the smaller id. A query never matches its
    own id, and gets ``k`` rows whenever the index has that many other vectors. Up to ``trial_queries`` queries
    calibrate the number of partitions to probe, and up to as many held-out queries give ``measured_recall``. If none
    are held out, it is the recall of the whole result. A task compares about ``block_rows`` queries with as many
    vectors at a time, regardless of partition size.
    """
    valid_queries = store(_select_valid_vectors(queries))
    results = [no_rows(queries.sparkSession, _RESULT_SCHEMA)]
    for dim, subindex in index.items():
        dim_queries = valid_queries.where(F.size("embedding") == dim)
        sampled_queries = _sample_vectors(dim_queries, 2 * trial_queries)
        query_indices, probe_depths = (
            _measure_probe_depths(subindex, sampled_queries, k)
            if len(sampled_queries)
            else ((), ())
        )
        if len(query_indices):
            is_calibration = query_indices < trial_queries
            probes = (
                int(
                    np.quantile(
                        probe_depths[is_calibration],
                        min(recall, 1.0),
                        method="inverted_cdf",
                    )
                )
                + 1
            )
            measured_recall = np.mean(
                (
                    probe_depths
                    if is_calibration.all()
                    else probe_depths[~is_calibration]
                )
                < probes
            )
            neighbours = _select_top_k(
                _rerank(subindex, dim_queries, probes, k, block_rows), k
            )
            results.append(
                neighbours.select(
                    "query_id", "rank", "vec_id", "score", F.lit(float(measured_recall))
                )
            )
    return reduce(DataFrame.union, results)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    rows = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` rows, ordered by id hash. A prefilter keeps each task's output near its share of them."""
    prefilter = F.pmod(F.xxhash64("vec_id"), F.lit(max(vectors.count(), 1))) < 2 * size
    return vectors.where(prefilter).orderBy(F.xxhash64("vec_id")).limit(size).toArrow()


def _count_rows_per_partition(rows: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    embeddings = pa.table(rows)["embedding"].combine_chunks()
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def _measure_probe_depths(
    index: PartitionedVectors, sampled_queries: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each true neighbour, return its query's row index and the number of partitions probed before its own."""

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            yield from _find_nearest(sampled_queries, batch, k)

    ground_truth = (
        _select_top_k(map_batches(index.rows, search_brute_force, _MATCH_SCHEMA), k)
        .select("query_id", "partition")
        .collect()
    )
    row_by_query_id = {
        query_id: row
        for row, query_id in enumerate(sampled_queries["vec_id"].to_pylist())
    }
    query_indices, partitions = (
        np.array(
            [
                (row_by_query_id[query_id], partition)
                for query_id, partition in ground_truth
            ],
            int,
        )
        .reshape(-1, 2)
        .T
    )
    return (
        query_indices,
        np.argsort(index.router.ranking(_to_embedding_matrix(sampled_queries)))[
            query_indices, partitions
        ],
    )


def _rerank(
    index: PartitionedVectors, queries: DataFrame, probes: int, k: int, block_rows: int
) -> DataFrame:
    """Return each query's nearest neighbours within every block of the partitions it probes.

    A partition is shuffled once per block of queries routed to it, and not at all if no query probes it.
    """
    router, sizes = index.router, index.sizes

    def route_queries(batch: pa.RecordBatch) -> list[list[np.ndarray]]:
        ranking = router.ranking(_to_embedding_matrix(batch))
        min_probes_per_query = (np.cumsum(sizes[ranking], axis=1) <= k).sum(axis=1) + 1
        return [
            [
                partitions[: max(probes, min_probes)]
                for partitions, min_probes in zip(
                    ranking, min_probes_per_query, strict=True
                )
            ]
        ]

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _find_nearest(query_block, vector_block, k),
            _build_match_batch([], [], [], []).schema,
        )

    def hash_to_block(num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")

    def explode_blocks(num_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def count_blocks(row_counts: np.ndarray) -> Column:
        return F.lit([max(1, math.ceil(count / block_rows)) for count in row_counts])[
            F.col("partition")
        ]

    routes = store(with_batch_columns(queries, route_queries, "partition array<long>"))
    routed_queries = routes.withColumn("partition", F.explode("partition"))
    query_counts = _count_rows_per_partition(routed_queries, len(sizes))
    candidates = store(
        _prune_duplicate_vectors(
            index.rows.where(
                F.col("partition").isin(np.flatnonzero(query_counts).tolist())
            ),
            k,
        )
    )
    num_query_blocks = count_blocks(query_counts)
    num_vector_blocks = count_blocks(_count_rows_per_partition(candidates, len(sizes)))
    query_blocks = routed_queries.withColumn(
        "asking_block", hash_to_block(num_query_blocks)
    ).withColumn("stored_block", explode_blocks(num_vector_blocks))
    vector_blocks = candidates.withColumn(
        "stored_block", hash_to_block(num_vector_blocks)
    ).withColumn("asking_block", explode_blocks(num_query_blocks))
    block_keys = ["partition", "asking_block", "stored_block"]
    return (
        query_blocks.groupBy(block_keys)
        .cogroup(vector_blocks.groupBy(block_keys))
        .applyInArrow(search_block, _MATCH_SCHEMA)
    )


def _prune_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot be among any query's ``k`` nearest neighbours.

    Identical vectors always tie, so only their ``k + 1`` smallest ids are needed, as one may be the query's own. Spark
    applies the limit before the shuffle, so a large group of duplicates never ends up in a single task.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("partition", "embedding").orderBy("vec_id")
    )
    return (
        rows.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _build_match_batch(*columns) -> pa.RecordBatch:
    types = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "partition": pa.int64(),
        "score": pa.float64(),
    }
    return pa.record_batch(list(columns), schema=pa.schema(types))


def _find_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours among the candidates.

    Rounding in a matrix product varies by position, so the product is only used to build a shortlist. Final scores are
    summed component by component, so identical vectors tie exactly wherever they are stored.
    """
    if not len(queries) or not len(candidates):
        return
    vectors = _to_embedding_matrix(candidates)
    ids = candidates["vec_id"].to_numpy()
    partitions = candidates["partition"].to_numpy()
    kth = -min(k, len(ids))
    batch_size = math.ceil(_SCORES_PER_BATCH / len(ids))
    max_abs_value = np.abs(vectors).max()
    for batch in (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    ):
        query_vectors, query_ids = (
            _to_embedding_matrix(batch),
            batch["vec_id"].to_numpy(),
        )
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -np.inf)
        thresholds = np.partition(approx_scores, kth)[
            :, kth
        ] - 1e-9 * max_abs_value * np.abs(query_vectors).sum(axis=1)
        query_indices, vector_indices = np.nonzero(
            is_not_self & (approx_scores >= thresholds[:, None])
        )
        scores = sum(
            query_col[query_indices] * vector_col[vector_indices]
            for query_col, vector_col in zip(query_vectors.T, vectors.T, strict=True)
        )
        top_k = np.lexsort((ids[vector_indices], -scores, query_indices))[
            spread(np.bincount(query_indices))[1] < k
        ]
        yield _build_match_batch(
            query_ids[query_indices[top_k]],
            ids[vector_indices[top_k]],
            partitions[vector_indices[top_k]],
            scores[top_k],
        )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)
