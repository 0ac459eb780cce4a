import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm import queries
from deskmill.llm.clustering import (
    assign_clusters,
    fit_centroids,
    fetch_candidate_vectors,
)
from deskmill.llm.va_file import CentroidTables, build_va_file
from tests.llm.corpora import embeddings, sort_rows, make_invalid_vectors


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, num_clusters, num_iterations):
    points = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]
    seed_candidates = sorted(
        ("z" if vec_id is None else sha256(f"3:{vec_id}"), point)
        for vec_id, point in points
    )
    centroids = [point for _, point in seed_candidates[:num_clusters]]

    def find_nearest_centroid(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), cluster)
            for cluster, centroid in enumerate(centroids)
        )

    for _ in range(num_iterations):
        labels = [find_nearest_centroid(point)[1] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(point)[::-1]) for vec_id, point in points
    ]


def test_centroid_clusters_matches_reference_k_means(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(5, 64))[rng.integers(5, size=200)] / 20
        + rng.normal(size=(200, 64)) / 8
    ).tolist()
    rows = [
        *enumerate(vectors),
        (3, vectors[3]),
        (4, vectors[5]),
        (None, vectors[6]),
        (-7, [0.0] * 64),
    ]
    rows.append((500, [1e5, *vectors[7][1:]]))
    embeddings_df = embeddings(
        [*rows, *make_invalid_vectors(64), (9100, [0.5] * 63), (9101, [0.5] * 65)]
    )
    conflicting_columns_df = embeddings_df.withColumns(
        {name: F.lit(name) for name in ("point", "cells", "cluster", "meta.url")}
    )
    conflicting_columns_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    centroids, assignments = reference_k_means(rows, 8, 10)
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, cluster, distance in assignments
    ]
    assert sort_rows(queries.centroid_clusters(spark, str(tmp_path))) == sort_rows(
        expected
    )


@pytest.mark.parametrize("bits", [1, 8])
def test_ties_and_empty_clusters_are_independent_of_quantization(bits):
    rows = list(
        enumerate((np.random.default_rng(2).integers(-1, 2, (60, 2)) / 1024).tolist())
    )
    va_file = build_va_file(embeddings(rows), 2, bits=bits)
    centroids, assignments = reference_k_means(rows, 7, 3)
    fitted_centroids = fit_centroids(va_file, 7, 3)
    assert (
        fitted_centroids.tolist() == centroids
        and len({cluster for _, cluster, _ in assignments}) < 7
    )
    assert sort_rows(
        assign_clusters(va_file, fitted_centroids).drop("candidates")
    ) == sort_rows(assignments)


def test_fetches_few_full_vectors_for_well_separated_clusters():
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(4, 16))
    vectors = centroids[rng.integers(4, size=1000)] + rng.normal(size=(1000, 16)) / 2
    va_file = build_va_file(embeddings(enumerate(vectors.tolist())), 16)
    centroid_tables = [
        CentroidTables(va_file.grid, (1024 * centroids).astype(np.int64) + shift)
        for shift in (0, 20)
    ]
    assert fetch_candidate_vectors(va_file, centroid_tables).count() < 20
    assert va_file.rows.agg(F.max(F.length("cells"))).first()[0] == 16 * 6 // 8


@pytest.mark.parametrize("usable", [0, 2])
def test_each_vector_is_a_centroid_when_fewer_vectors_than_clusters(
    spark, tmp_path, usable
):
    rows = [(i, [float(i)] * 64) for i in range(usable)]
    embeddings(rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.centroid_clusters(spark, str(tmp_path))
    assert sort_rows(result_df.select("cluster", "inertia")) == [
        (i, 0) for i in range(usable)
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


def test_rejects_vectors_whose_distances_overflow():
    with pytest.raises(ValueError, match="do not fit"):
        build_va_file(embeddings([(1, [0.0]), (2, [1e12])]), 1)
