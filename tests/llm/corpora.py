"""Small synthetic test corpora, including edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskmill.llm.words import NON_WHITESPACE_PATTERN

Row = tuple[int | None, str | None]

EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c \n"),
    (9004, "One"),
    (9005, "ONE"),
    (9006, "Été İ K 漢字 😀\x00 nul\x1c\x85 end"),
    (9007, "x" * 3000 + " " + "x" * 2999 + "y"),
    (9008, "this row comes twice with all of its own words " * 5),
    (9008, "this row comes twice with all of its own words " * 5),
    (9009, "one id with a first text of quite a few words in it"),
    (9009, "and\nthen one id with a first text of quite a few words in it"),
    (None, "this row comes twice with all of its own words " * 5),
    (None, None),
    (-(2**63), "the least id there is"),
    (2**63 - 1, "the least id there is"),
]


def documents(rows: Iterable[Row]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return SparkSession.active().createDataFrame(table).repartition(3)


def words(
    text: str | None, pattern: str = NON_WHITESPACE_PATTERN, lower: bool = True
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


@cache
def very_long_text() -> str:
    """Return 20 MB of text with no repeated word 5-grams."""
    return " ".join(
        random.Random(0).choices(
            [f"everlasting{i:04d}" for i in range(10_000)], k=1_260_000
        )
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return edited


def build_corpus_rows(rng: random.Random, texts: list[str]) -> list[Row]:
    """Assign shuffled IDs to the texts and append the edge-case rows."""
    return [
        *zip(rng.sample(range(len(texts)), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Recursively convert rows to plain tuples and sort them in a null-safe order."""

    def to_builtin(value):
        if isinstance(value, list):
            return [to_builtin(item) for item in value]
        return tuple(map(to_builtin, value)) if isinstance(value, tuple) else value

    return sorted(
        map(to_builtin, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=repr,
    )


def spans_of(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def embeddings(rows: Iterable[tuple[int | None, list | None]]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return SparkSession.active().createDataFrame(table).repartition(3)


def make_invalid_vectors(dimensions: int) -> list[tuple[int, list | None]]:
    invalid_vectors = (
        [*[0.5] * (dimensions - 1), value]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    )
    return list(enumerate([None, [], *invalid_vectors], 9001))
