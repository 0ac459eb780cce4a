import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmill.llm import incidence, jaccard
from deskmill.llm.incidence import overlap_counts
from deskmill.llm.jaccard import jaccard_join
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    build_corpus_rows,
    generate_words,
    words,
)
from tests.llm.test_minhash import reference_connected_components


def shingles(text):
    tokens = words(text)
    return {
        tuple(tokens[i : i + 4])
        for i in range(max(len(tokens) - 3, min(len(tokens), 1)))
    }


@pytest.mark.parametrize(
    ("min_percent", "block_rows", "salted"), [(85, 512, 1000), (85, 2, 30), (50, 1, 0)]
)
def test_groups_match_brute_force_across_block_sizes(
    monkeypatch, min_percent, block_rows, salted
):
    monkeypatch.setattr(incidence, "SALTED_COLUMNS", salted)
    monkeypatch.setattr(incidence, "ENTRIES_PER_BUCKET", 30_000)
    rng = random.Random(min_percent + block_rows)
    texts = [
        apply_random_edits(rng, base, rng.randrange(6))
        for base in (generate_words(rng, 80) for _ in range(6))
        for _ in range(25)
    ]
    passage, mutated_text, long_text = (
        generate_words(rng, 120),
        generate_words(rng, 90),
        generate_words(rng, 40_000),
    )
    texts += [
        passage + generate_words(rng, rng.randrange(4, 30)) for _ in range(60)
    ] + [long_text, apply_random_edits(rng, long_text, 50)]
    texts += [
        mutated_text := apply_random_edits(rng, mutated_text, 1) for _ in range(30)
    ]
    texts += [rng.choices("ab", k=rng.randrange(1, 25)) for _ in range(80)]
    for prefix, n_shared in (("at", 88), ("below", 87)):
        texts += [[f"{prefix}{i}" for i in range(count)] for count in (103, n_shared)]
    rows = build_corpus_rows(rng, [" ".join(text) for text in texts])

    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    overlaps = (
        (a, b, n_common := len(x & y), len(x) + len(y) - n_common)
        for (a, x), (b, y) in pairs
    )
    expected_edges = {
        (min(a, b), max(a, b), *sizes)
        for a, b, *sizes in overlaps
        if 100 * sizes[0] >= min_percent * sizes[1]
    }
    component_ids = reference_connected_components(
        [edge[:2] for edge in expected_edges]
    )
    result = jaccard_join(documents(rows), 4, min_percent, block_rows)
    assert sort_rows(result.groups) == sort_rows(
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets
    )
    actual_edges = {
        (min(a, b), max(a, b), *sizes) for a, b, *sizes in result.links.collect()
    }
    assert actual_edges <= expected_edges
    assert (
        reference_connected_components(
            [edge[:2] for edge in actual_edges]
            + [(node, node) for node in component_ids]
        )
        == component_ids
    )


def test_large_near_duplicate_group_takes_linear_work(monkeypatch):
    original_multiply = jaccard._multiply
    tile_sizes = []

    def count_and_multiply(assignments_df, *args):
        tile_sizes.extend(
            count
            for _, count in assignments_df.distinct().groupBy("tile").count().collect()
        )
        return original_multiply(assignments_df, *args)

    monkeypatch.setattr(jaccard, "_multiply", count_and_multiply)
    rng = random.Random(5)
    base = generate_words(rng, 200)
    docs = documents(
        (doc_id, " ".join([*apply_random_edits(rng, base, 1), str(doc_id)]))
        for doc_id in range(1500)
    )
    result = jaccard_join(docs, 4, 85, block_rows=50)
    assert sort_rows(result.groups.select("component_id").distinct()) == [(0,)]
    assert (
        max(tile_sizes) < 100 and sum(tile_sizes) < 2000 and result.links.count() < 2000
    )


def test_overlap_counts_handles_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(incidence, "_PANEL_CELLS", 1000)
    rng = np.random.default_rng(6)
    matrix = rng.random((90, 400)) < rng.random(400) ** 4
    expected = matrix.astype(int) @ matrix.T
    np.fill_diagonal(expected, 0)
    assert (
        overlap_counts([rng.permutation(np.flatnonzero(row)) for row in matrix])
        == expected
    ).all()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "Alone")]])
def test_handles_input_with_extra_columns_and_no_similar_pairs(rows):
    docs = documents(rows).withColumns(
        {name: F.lit(name) for name in ("size", "set_id", "n_shingles", "meta.url")}
    )
    result = jaccard_join(docs)
    assert sort_rows(result.groups) == [
        (doc_id, len(words(text)), doc_id) for doc_id, text in rows
    ]
    assert result.links.count() == 0
