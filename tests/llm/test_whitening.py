import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm import queries
from deskmill.llm.eigen import pivoted_cholesky, principal_axes
from deskmill.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpora import embeddings, sort_rows, make_invalid_vectors


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (5, 0), (7, 7), (64, 64), (30, 11)])
def test_principal_axes_match_numpy_eigensolver(size, rank):
    random_factor = np.random.default_rng(size).normal(size=(size, rank))
    scatter = random_factor @ random_factor.T
    factor = pivoted_cholesky(scatter)
    assert factor.shape == (size, rank) and factor @ factor.T == pytest.approx(scatter)
    assert (factor == 0).sum() == rank * (rank - 1) // 2
    eigenvalues, eigenvectors = principal_axes(scatter)
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(scatter)[::-1][:rank])
    assert scatter @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=1e-10
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(rank), abs=1e-13)


def test_preserves_precision_of_repeated_and_tiny_eigenvalues():
    assert principal_axes(np.eye(4) * 3)[0] == pytest.approx([3] * 4)
    scales = np.array([1e-12, 1, 1e-6])
    eigenvalues, _ = principal_axes((np.eye(3) + 1) * np.outer(scales, scales))
    assert eigenvalues == pytest.approx([2, 1.5e-12, 4e-24 / 3], rel=1e-9, abs=0)


def test_report_matches_numpy_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(150, 12)) @ rng.normal(size=(12, 12)) / 10
    vectors[1] = vectors[0]
    embeddings_df = embeddings(
        [*enumerate(vectors.tolist()), *make_invalid_vectors(12)]
    )
    with_conflicts_df = embeddings_df.withColumns(
        {name: F.lit(name) for name in ("whitened", "n", "component", "meta.url")}
    )
    with_conflicts_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = (
        queries.embedding_whitening(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: result[name].to_numpy().reshape(150, 8) for name in result.column_names
    }

    points = np.floor(1024 * vectors).astype(np.int64) + 100_000
    centred = points - points.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 150)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]
    assert columns["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * columns["whitened"][0]), abs=1e-9
    )
    assert columns["explained"] == pytest.approx(
        np.tile(eigenvalues[:-9:-1] / eigenvalues.sum(), (150, 1))
    )
    assert (
        columns["deviation"].T == ((150 * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (columns["component"] == range(1, 9)).all() and (columns["n"] == 150).all()
    assert (
        0 < columns["identity_error"].max() == columns["identity_error"].min() < 1e-12
    )


def test_wide_deviation_is_exact_when_deviation_overflows_long(spark, tmp_path):
    vectors = [[-3e14, 1.0], [0.5, 2.0], [3e14, 4.0]]
    embeddings(list(enumerate(vectors))).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = (
        queries.embedding_whitening(spark, str(tmp_path))
        .where("component = 1")
        .orderBy("vec_id")
        .collect()
    )
    points = np.array([[int(1024 * x) for x in vector] for vector in vectors], object)
    expected = ((3 * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert [int(row.wide_deviation) for row in result] == expected
    assert [row.deviation for row in result] == [None, expected[1], None]


def test_whitens_each_embedding_size_along_axes_with_nonzero_variance():
    offset_collinear_rows = [(i, [1e9 + i, 1e9 - 2 * i, 0.1]) for i in range(3)]
    embeddings_df = embeddings(
        [
            *offset_collinear_rows,
            (None, [1.0]),
            (7, [3.0]),
            (8, [0.1, 0.7]),
            (8, [0.1, 0.7]),
            (9, None),
        ]
    )
    embeddings_df = embeddings_df.withColumn("meta.url", F.lit("kept"))
    whitened_df = whiten(embeddings_df, fit_whitening(embeddings_df))
    rounded_df = whitened_df.select(
        "vec_id", F.transform("whitened", lambda x: F.round(x, 3) + 0), "`meta.url`"
    )
    expected = [
        (0, [1.225]),
        (1, [0.0]),
        (2, [-1.225]),
        (None, [-1.0]),
        (7, [1.0]),
        (8, []),
        (8, []),
        (9, None),
    ]
    assert sort_rows(rounded_df) == sort_rows((*row, "kept") for row in expected)
    assert identity_error(whitened_df) < 1e-9
    assert sort_rows(
        whiten(embeddings([(1, [0.5] * 4)]), fit_whitening(embeddings_df)).select(
            "whitened"
        )
    ) == [(None,)]


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.25])]])
def test_report_is_empty_when_input_has_no_variance(spark, tmp_path, rows):
    embeddings(rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = queries.embedding_whitening(spark, str(tmp_path))
    assert result_df.collect() == []
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
        "decimal(38,0)",
    ]
