import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmill.llm.substrings import iter_reference_shards, remove_repeated_spans
from deskmill.llm.suffix_automaton import SuffixAutomaton, place
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    build_corpus_rows,
    generate_words,
    spans_of,
    words,
)


def find_repeats_brute_force(texts, window_size):
    """For each (doc_id, tokens) pair, return the positions covered by a window that also occurs earlier in the corpus."""

    def get_windows(doc_id, tokens):
        return (
            []
            if doc_id is None
            else [
                (i, tuple(tokens[i : i + window_size]))
                for i in range(len(tokens) - window_size + 1)
            ]
        )

    first_seen = {}
    for doc_id, tokens in texts:
        for i, window in get_windows(doc_id, tokens):
            first_seen[window] = min(first_seen.get(window, (doc_id, i)), (doc_id, i))
    return [
        {
            i + offset
            for i, window in get_windows(doc_id, tokens)
            if first_seen[window] < (doc_id, i)
            for offset in range(window_size)
        }
        for doc_id, tokens in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.integers(-1, 3), st.lists(st.sampled_from([b"a", b"b"]), max_size=30)
        )
    ),
    st.integers(1, 6),
)
def test_suffix_automaton_matches_brute_force(texts, window_size):
    automaton = SuffixAutomaton((place(doc_id, 0), tokens) for doc_id, tokens in texts)
    actual = [
        list(automaton.repeated_spans(place(doc_id, 0), tokens, window_size))
        for doc_id, tokens in texts
    ]
    assert actual == list(map(spans_of, find_repeats_brute_force(texts, window_size)))


def test_splits_long_document_passages_across_shards():
    first, second, third = ((1, start, "x" * 10) for start in range(3))
    required_passages = [(0, first), (1, first), (1, second), (1, third)]
    assert list(iter_reference_shards(required_passages, 20)) == [
        ({first, second}, {0, 1}),
        ({third}, {1}),
    ]


@pytest.mark.parametrize(
    ("width", "broadcast_passages", "shard_chars"),
    [(20, 0, 10**6), (20, 5, 10**6), (4, 10_000, 10**6), (20, 0, 3000)],
)
def test_removed_spans_match_brute_force_regardless_of_sharding(
    width, broadcast_passages, shard_chars
):
    rng = random.Random(2)
    originals = [generate_words(rng, rng.randrange(1, 900)) for _ in range(25)] + [
        generate_words(rng, 30_000),
        ["la"] * 500,
    ]
    boilerplate = generate_words(rng, 21)
    near_duplicates = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(8))
        for _ in range(40)
    ]
    with_boilerplate = [
        generate_words(rng, 9)
        + boilerplate[: rng.randint(19, 21)]
        + generate_words(rng, 9)
        for _ in range(40)
    ]
    rows = build_corpus_rows(
        rng, [" ".join(text) for text in originals + near_duplicates + with_boilerplate]
    )
    texts = [(doc_id, words(text, lower=False)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(tokens),
            spans_of(removed_positions),
            len(removed_positions),
            [word for i, word in enumerate(tokens) if i not in removed_positions],
        )
        for (doc_id, tokens), removed_positions in zip(
            texts, find_repeats_brute_force(texts, width), strict=True
        )
    ]
    result = (
        remove_repeated_spans(documents(rows), width, broadcast_passages, shard_chars)
        .drop("text")
        .collect()
    )
    assert sort_rows(
        (*row[:-1], words(row.kept_text, lower=False)) for row in result
    ) == sort_rows(expected)


def test_preserves_whitespace_in_remaining_text():
    rows = [(1, " a b\tc "), (2, "x\n\na  b c\ny\t z"), (3, None)]
    deduplicated_df = remove_repeated_spans(documents(rows), 3).select(
        "doc_id", "kept_text"
    )
    assert sort_rows(deduplicated_df) == [(1, " a b\tc "), (2, "x\n\ny\t z"), (3, None)]
