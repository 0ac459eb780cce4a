import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm import neighbours
from deskmill.llm.neighbours import build_index, search
from deskmill.llm.partition_model import balanced_partition, neighbour_graph
from tests.llm.corpora import sort_rows


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_graph_partitions_are_balanced_and_follow_clusters():
    rng = np.random.default_rng(11)
    points = rng.normal(size=(4, 16)).repeat(100, axis=0) + 0.3 * rng.normal(
        size=(400, 16)
    )
    graph = neighbour_graph(points / np.linalg.norm(points, axis=1, keepdims=True), 10)
    labels = balanced_partition(graph, rng.random((400, 4)))
    assert np.bincount(labels).tolist() == [100] * 4
    assert (labels[graph] == labels[:, None]).mean() > 0.7


@pytest.mark.parametrize("shape", ["uniform", "clustered", "a third alike"])
def test_recall_against_brute_force_with_exact_scores(spark, shape):
    rng = np.random.default_rng(12)
    points = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    if shape == "clustered":
        points += 4 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    if shape == "a third alike":
        points[::3] = points[0]
    points = points.astype(np.float32).astype(np.float64)
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    index = build_index(vectors_df, sample_size=1000)
    result_df = search(
        index, vectors_df.where("vec_id % 10 = 0"), trial_queries=100, block_rows=128
    )
    rows = result_df.orderBy("query_id", "rank").toArrow()

    scores = (points[::10, None] * points).sum(axis=2)
    scores[np.arange(300), np.arange(0, 3000, 10)] = -np.inf
    actual_ids = rows["vec_id"].to_numpy().reshape(300, 20)
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :20]
    assert index[24].sizes.sum() == 3000
    assert (actual_ids[:, :, None] == expected_ids[:, None]).any(axis=2).mean() >= 0.9
    assert rows["score"].to_numpy() == pytest.approx(
        np.take_along_axis(scores, actual_ids, axis=1).ravel(), rel=1e-12
    )
    assert rows == rows.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )


def test_duplicate_vectors_return_smallest_ids_excluding_self(spark):
    vectors_df = create_vectors_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(200)] + [(200, [-1.0, 0.0])]
    )
    result_df = search(build_index(vectors_df), vectors_df, k=3, block_rows=16).select(
        "query_id", "rank", "vec_id"
    )
    expected_ids = {
        query_id: [vec_id for vec_id in range(4) if vec_id != query_id][:3]
        for query_id in range(201)
    }
    assert sort_rows(result_df) == sort_rows(
        (query_id, *ranked)
        for query_id in expected_ids
        for ranked in enumerate(expected_ids[query_id], 1)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, valid_vector_rows + list(enumerate(invalid_vectors, 10))
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS score", "2 AS partition", "3 AS rank")
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 10")
    ).drop("measured_recall")
    assert sort_rows(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_searches_only_vectors_of_the_same_dimension(spark):
    vectors_df = create_vectors_df(
        spark,
        [
            (0, [1.0]),
            (1, [2.0]),
            (2, [3.0]),
            (3, [1.0, 1.0]),
            (4, [2.0, 0.5]),
            (5, [1.0] * 3),
        ],
    )
    result_df = search(build_index(vectors_df), vectors_df.where("vec_id > 1")).drop(
        "measured_recall"
    )
    assert sort_rows(result_df) == [
        (2, 1, 1, 6.0),
        (2, 2, 0, 3.0),
        (3, 1, 4, 2.5),
        (4, 1, 3, 2.5),
    ]


def test_probes_smaller_fraction_of_partitions_as_clustered_table_grows(
    spark, monkeypatch
):
    original_rerank = neighbours._rerank
    probe_fractions = []

    def record_and_rerank(index, queries, n_probes, *args):
        probe_fractions.append(n_probes / len(index.sizes))
        return original_rerank(index, queries, n_probes, *args)

    monkeypatch.setattr(neighbours, "_rerank", record_and_rerank)
    elements = (
        F.signum(F.hash(F.col("id") % 509, F.lit(i))) + F.hash("id", F.lit(i)) / 2**34
        for i in range(32)
    )
    embedding = F.array(*elements).alias("embedding")
    for count in (15_000, 300_000):
        vectors_df = spark.range(count).select(F.col("id").alias("vec_id"), embedding)
        result_df = search(
            build_index(vectors_df), vectors_df.where("vec_id < 200"), trial_queries=100
        )
        assert result_df.first().measured_recall >= 0.9
    assert probe_fractions[1] < probe_fractions[0] < 0.1


@pytest.mark.parametrize(
    ("stored", "asked"),
    [([], [(0, [1.0])]), ([(0, [1.0])], []), ([(0, [1.0])], [(0, [1.0])])],
)
def test_returns_no_rows_without_queries_or_candidates(spark, stored, asked):
    assert (
        search(
            build_index(create_vectors_df(spark, stored)),
            create_vectors_df(spark, asked),
        ).collect()
        == []
    )
