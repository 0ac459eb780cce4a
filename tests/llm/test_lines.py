import random

import pytest

from deskmill.llm.lines import remove_similar_lines
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    build_corpus_rows,
    generate_words,
    words,
)

SETTINGS = {
    "defaults": {},
    "searches left unfinished": {"enough": 1, "min_percent": 60},
    "lists split and rarities blurred": {
        "list_limit": 40,
        "rarity_bits": 10,
        "min_percent": 90,
    },
}


@pytest.mark.parametrize("name", SETTINGS)
def test_removes_exactly_the_lines_similar_to_an_earlier_line(monkeypatch, name):
    if SETTINGS[name]:
        monkeypatch.setattr("deskmill.llm.lines.TILE_POSTINGS", 5)
    rng = random.Random(10)
    min_percent = SETTINGS[name].get("min_percent", 75)
    bases = [
        generate_words(rng, count)
        for count in [1, 2, 3, 4, 5, 7, 8, 12, 20, 40, 90, 100, 200, 500] * 2
    ]
    lines = [
        apply_random_edits(rng, base, rng.randint(0, len(base) // 4 + 1))
        for base in bases
        for _ in range(25)
    ]
    lines += [generate_words(rng, rng.randrange(12), vocabulary=12) for _ in range(300)]
    lines += [
        [f"t{size}-{i}" for i in range(count)]
        for size in (4, 64, 256)
        for count in (size, size * 3 // 4)
    ]
    rng.shuffle(lines)
    rows = build_corpus_rows(
        rng,
        [
            "\n".join(map(" ".join, lines[start : start + 9]))
            for start in range(0, len(lines), 9)
        ],
    )

    def tokenize_lines(doc_id, text):
        doc_lines = [] if doc_id is None else (text or "").split("\n")
        return [
            ((doc_id, line_no), set(words(line)))
            for line_no, line in enumerate(doc_lines)
        ]

    def is_similar(left, right):
        return left and (100 + min_percent) * len(left & right) >= min_percent * (
            len(left) + len(right)
        )

    corpus_lines = [line for row in rows for line in tokenize_lines(*row)]
    result = remove_similar_lines(documents(rows), **SETTINGS[name]).collect()
    assert sort_rows(row[:2] for row in result) == sort_rows(rows)
    for row in result:
        matches = {
            (position[1], *other_position)
            for position, tokens in tokenize_lines(row.doc_id, row.text)
            for other_position, other_tokens in corpus_lines
            if other_position < position and is_similar(tokens, other_tokens)
        }
        removed_line_nos = sorted({line_no for line_no, *_ in matches})
        assert [line.line_no for line in row.removed_lines] == removed_line_nos and set(
            row.removed_lines
        ) <= matches
        doc_lines = row.text.split("\n") if row.text else []
        expected_text = row.text and "\n".join(
            line
            for line_no, line in enumerate(doc_lines)
            if line_no not in removed_line_nos
        )
        assert (row.n_lines, row.n_removed, row.kept_text) == (
            len(doc_lines),
            len(removed_line_nos),
            expected_text,
        )


def test_keeps_first_of_thousands_of_duplicate_and_near_duplicate_lines():
    prefix = "all of these lines share their first ten words here"
    rows = [
        (doc_id, f"{prefix} {doc_id}\n\nHome | About") for doc_id in range(3000)
    ] + [(3000, "again\n" * 50_000)]
    deduplicated_df = (
        remove_similar_lines(documents(rows))
        .where("kept_text != ''")
        .select("doc_id", "kept_text")
    )
    assert sort_rows(deduplicated_df) == [rows[0], (3000, "again\n")]
