import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmill.llm import contamination
from deskmill.llm.contamination import find_contamination
from deskmill.llm.fm_index import FMIndex, suffix_array
from deskmill.llm.words import ALPHANUMERIC_PATTERN
from tests.llm.corpora import (
    documents,
    sort_rows,
    build_corpus_rows,
    generate_words,
    spans_of,
    words,
)
from tests.support.plans import get_executed_plan, written_frames


def benchmark(items):
    return documents(items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 9),
    st.integers(1, 4),
    st.integers(3, 70_000),
)
def test_fm_index_finds_all_occurrences_in_repetitive_sequences(
    pattern, repeats, length, max_symbol
):
    symbols = pattern * repeats
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated), 20).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    phrases = np.indices([3] * length).reshape(length, -1).T + 1
    actual = sorted(
        zip(*FMIndex(np.array(symbols, int), max_symbol).find(phrases), strict=True)
    )
    indexed_phrases = enumerate(phrases.tolist())
    ngrams = [symbols[i : i + length] for i in range(len(symbols))]
    assert actual == [
        (row, i)
        for row, phrase in indexed_phrases
        for i, ngram in enumerate(ngrams)
        if ngram == phrase
    ]


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 600])
def test_hits_match_brute_force_with_single_or_multiple_passes(
    monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(contamination, "PHRASES_AT_ONCE", 7)
    rng = random.Random(5)
    passages = [generate_words(rng, rng.randint(2, 40)) for _ in range(14)]
    items = [(i, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, None),
        (22, "?!"),
        (23, "漢字"),
        (None, "least id"),
    ]
    contaminated = [
        generate_words(rng, 30)
        + rng.choice(passages)[: rng.randint(8, 40)]
        + rng.choice(passages)
        for _ in range(60)
    ]
    rows = build_corpus_rows(
        rng,
        [
            rng.choice([" ", ",\n"]).join(text).upper()
            for text in [*contaminated, generate_words(rng, 50_000)]
        ],
    )

    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = words(text, ALPHANUMERIC_PATTERN)
        for i in range(max(len(tokens) - 9, min(len(tokens), 1))):
            item_ids_by_ngram.setdefault(tuple(tokens[i : i + 10]), set()).add(item_id)

    def build_expected_row(doc_id, text):
        tokens = words(text, ALPHANUMERIC_PATTERN)
        ngrams = (
            (i, tuple(tokens[i : i + length]))
            for i in range(len(tokens))
            for length in range(1, 11)
        )
        hits = [(i, ngram) for i, ngram in ngrams if ngram in item_ids_by_ngram]
        hit_positions = {
            i + offset for i, ngram in hits for offset in range(len(ngram))
        }
        matched_ids = {
            str(item_id)
            for _, ngram in hits
            for item_id in item_ids_by_ngram[ngram] - {None}
        }
        return (
            doc_id,
            len(tokens),
            spans_of(hit_positions),
            len(hit_positions),
            sorted(matched_ids),
        )

    result_df = find_contamination(
        documents(rows), benchmark(items), bytes_per_pass=bytes_per_pass
    )
    assert sort_rows(result_df.drop("text", "clean_text")) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_removes_spans_without_crossing_document_boundaries():
    rows = [(1, "Keep: Two, plus TWO!\nAnd this. Two"), (2, "plus two"), (3, None)]
    single_partition_df = documents(rows).coalesce(1).sortWithinPartitions("doc_id")
    result_df = find_contamination(
        single_partition_df, benchmark([(1, "two plus two")])
    )
    assert sort_rows(result_df.select("doc_id", "clean_text")) == [
        (1, "Keep: And this. Two"),
        (2, "plus two"),
        (3, None),
    ]


def test_empty_benchmark_produces_no_hits():
    assert sort_rows(find_contamination(documents([(1, "a b")]), benchmark([]))) == [
        (1, "a b", 2, [], 0, [], "a b")
    ]


def test_20mb_benchmark_uses_single_scan_without_materializing(spark):
    text = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.lit(150)), lambda i: F.hash("id", i) % 300_000
        ),
        " ",
    )
    items = spark.range(20_000).select(F.col("id").alias("item_id"), text.alias("text"))
    assert items.agg(F.sum(F.length("text"))).first()[0] > 20_000_000
    contaminated_df = items.where("item_id IN (7, 19999)").select(
        F.col("item_id").alias("doc_id"), "text"
    )
    with written_frames() as writes:
        result_df = find_contamination(
            contaminated_df.union(documents([(0, "1 2 3")])), items
        )
    assert not writes and get_executed_plan(result_df).count("MapInArrow") == 1
    assert sort_rows(result_df.select("n_hit", "item_ids")) == [
        (0, []),
        (150, ["19999"]),
        (150, ["7"]),
    ]


def test_phrase_repeated_in_corpus_and_benchmark_is_located_once():
    zeros = "0 " * 100_000
    result_df = find_contamination(
        documents([(1, zeros)]), benchmark([(1, zeros), (2, "0")])
    )
    assert sort_rows(result_df.select("hit_spans", "item_ids")) == [
        ([(0, 100_000)], ["1", "2"])
    ]
