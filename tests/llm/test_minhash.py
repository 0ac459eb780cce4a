import random
from itertools import combinations

import numpy as np
import pytest

from deskmill.llm import minhash
from deskmill.llm.components import connected_components
from deskmill.llm.minhash import near_duplicate_groups
from deskmill.llm.signatures import MinHash
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    build_corpus_rows,
    generate_words,
    words,
)


def reference_connected_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (left, right)
        for left, right in edges
        if component_ids[left] != component_ids[right]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def shingles(text):
    tokens = words(text)
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


@pytest.mark.parametrize("tile_sets", [512, 3])
def test_groups_match_brute_force_across_tile_sizes(tile_sets):
    rng = random.Random(7)
    texts = [
        apply_random_edits(rng, base, rng.randrange(7))
        for base in (generate_words(rng, 70) for _ in range(8))
        for _ in range(20)
    ]
    passage, mutated_text, long_text = (
        generate_words(rng, 80),
        generate_words(rng, 90),
        generate_words(rng, 40_000),
    )
    texts += [
        passage + generate_words(rng, rng.randrange(10, 45)) for _ in range(60)
    ] + [long_text, apply_random_edits(rng, long_text, 50)]
    texts += [
        mutated_text := apply_random_edits(rng, mutated_text, 2) for _ in range(30)
    ]
    for prefix, n_shared in (("at", 79), ("below", 78)):
        texts += [[f"{prefix}{i}" for i in range(count)] for count in (104, n_shared)]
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
    component_ids = reference_connected_components(
        [(a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 75 * len(x | y)]
    )
    component_ids = {doc_id: component_ids.get(doc_id, doc_id) for doc_id, _ in rows}
    expected = [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]
    assert sort_rows(
        near_duplicate_groups(documents(rows), tile_sets=tile_sets).drop("text_hash")
    ) == sort_rows(expected)


def test_tiles_hold_fewer_sets_for_longer_documents(monkeypatch):
    original_compare = minhash._compare
    tile_sizes = []

    def count_and_compare(assignments_df, *args):
        tile_counts_df = (
            assignments_df.select("tile", "set_id").distinct().groupBy("tile").count()
        )
        tile_sizes.extend(count for _, count in tile_counts_df.collect())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(minhash, "_compare", count_and_compare)
    long_text = " ".join(
        generate_words(random.Random(14), 10 * minhash.SHINGLES_PER_WEIGHT)
    )
    docs = documents((doc_id, f"{long_text} {doc_id}") for doc_id in range(60))
    groups = near_duplicate_groups(docs, MinHash(bands=1, band_minima=1), tile_sets=100)
    assert sort_rows(groups.select("component_id")) == [(0,)] * 60
    assert max(tile_sizes) <= 25


def test_signature_agreement_estimates_jaccard_similarity():
    rng, hasher = np.random.default_rng(8), MinHash()
    unions = rng.integers(0, 2**64, (300, 400), np.uint64)
    pairs = (
        (hasher.signature(union[:350]), hasher.signature(union[50:]))
        for union in unions
    )
    agreement = [
        np.mean(np.frombuffer(left, "<u4") == np.frombuffer(right, "<u4"))
        for left, right in pairs
    ]
    assert np.mean(agreement) == pytest.approx(0.75, abs=0.01)
    assert np.std(agreement) == pytest.approx(
        np.sqrt(0.75 * 0.25 / hasher.size), rel=0.2
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    result_df = connected_components(
        spark.createDataFrame(
            [*edges, edges[0], (1, None)], "left_id long, right_id long"
        )
    )
    assert sort_rows(result_df) == sort_rows(
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    )
