"""Test corpus queries against their reference SQL, and operators on empty input and conflicting column names."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from deskmill import llm
from deskmill.catalog import load_sql_statements
from deskmill.llm import bpe, queries
from deskmill.llm.contamination import find_contamination
from deskmill.llm.jaccard import jaccard_join
from deskmill.llm.languages import fit_language_model, identify_languages
from deskmill.llm.licenses import scan_licenses
from deskmill.llm.lines import remove_similar_lines
from deskmill.llm.minhash import drop_near_duplicates
from deskmill.llm.substrings import remove_repeated_spans
from deskmill.llm.token_counts import count_tokens
from deskmill.llm.vocabularies import (
    BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    vocabulary_path,
)
from deskmill.running import run_concurrently
from tests.llm.corpora import documents, sort_rows, very_long_text
from tests.support.comparison import differences, run_sql

STATEMENTS = load_sql_statements(llm)
OPERATORS = {
    "licenses": scan_licenses,
    "substrings": lambda docs: remove_repeated_spans(docs, 3),
    "token counts": lambda docs: count_tokens(
        docs, vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    ),
    "near duplicates": drop_near_duplicates,
    "languages": lambda docs: identify_languages(
        docs, fit_language_model(docs.withColumn("lang", F.lit("en")))
    ),
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.col("doc_id"))
    ),
    "lines": remove_similar_lines,
    "bpe": lambda docs: bpe.decode(
        bpe.encode(docs, vocabulary_path(BPE_RANKS_FILE)),
        vocabulary_path(BPE_RANKS_FILE),
    ),
}
CONFLICTING_COLUMNS = """text_hash row rows findings document words n_words licenses removed_spans n_removed kept_text n_tokens
    kept score rejected turn features hit_spans item_ids removed_lines token_ids decoded bucket
    meta.url odd`name""".split()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(STATEMENTS[name], sample_dir)
    assert (
        differences(getattr(queries, name)(spark, sample_dir).toArrow(), expected) == ""
    )


def test_round_trip_report_hashes_token_ids_as_little_endian_uint32(spark, tmp_path):
    documents([(1, "Hello world"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (struct.pack("<2I", 15496, 995), b"Hello world", b"", b"")
    ]
    assert sort_rows(queries.bpe_round_trip(spark, str(tmp_path))) == [
        (1, 2, *digests[:2]),
        (2, 0, *digests[2:]),
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_conflicting_columns_and_empty_input(spark, name):
    docs = documents(
        [
            (1, "Under the MIT License, 1999"),
            (2, "Under the MIT License, 1999"),
            (3, None),
        ]
    )
    inputs = (
        docs,
        docs.withColumns({column: F.lit(column) for column in CONFLICTING_COLUMNS}),
        documents([]),
        documents([(1, "")]),
    )
    jobs = (lambda df=df: OPERATORS[name](df).toArrow() for df in inputs)
    baseline, with_conflicts, empty, blank = run_concurrently(spark, *jobs)
    assert (
        with_conflicts.select(baseline.column_names).sort_by("doc_id").to_pylist()
        == baseline.sort_by("doc_id").to_pylist()
    )
    assert all(
        set(with_conflicts[column].to_pylist()) == {column}
        for column in CONFLICTING_COLUMNS
        if column not in baseline.column_names
    )
    assert (len(empty), empty.column_names, len(blank)) == (0, baseline.column_names, 1)


def test_operators_process_20mb_text_without_truncation(spark, tmp_path):
    suffix = " and this is how it ends under the MIT License"
    text = very_long_text() + suffix
    n_words = very_long_text().count(" ") + 11
    documents([(1, suffix), (2, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    items = docs.where("doc_id = 1").toDF("item_id", "text")
    ranks_path = vocabulary_path(BPE_RANKS_FILE)
    checks = {
        f"licenses[0].stop = {n_words}": OPERATORS["licenses"],
        f"n_removed = 10 AND removed_spans[0].stop = {n_words}": lambda docs: remove_repeated_spans(
            docs, 10
        ),
        f"n_tokens > {n_words}": OPERATORS["token counts"],
        "text IS NOT NULL": OPERATORS["near duplicates"],
        "lang_pred = 'en'": OPERATORS["languages"],
        f"n_hit = 10 AND hit_spans[0].stop = {n_words}": lambda docs: find_contamination(
            docs, items
        ),
        "kept_text = text": OPERATORS["lines"],
        "string(decoded) = text": lambda docs: bpe.decode(
            bpe.encode(docs, ranks_path), ranks_path
        ),
        f"n_shingles = {n_words - 4}": lambda docs: jaccard_join(docs).groups,
    }
    jobs = (
        lambda predicate=predicate: checks[predicate](docs)
        .where(f"doc_id = 2 AND {predicate}")
        .count()
        for predicate in checks
    )
    assert dict(
        zip(checks, run_concurrently(spark, *jobs), strict=True)
    ) == dict.fromkeys(checks, 1)


def test_reports_without_reference_sql_have_expected_row_counts(spark, sample_dir):
    reports = (
        queries.unigram_token_counts,
        queries.line_dedup,
        queries.nearest_neighbours,
    )
    n_token_rows, n_line_rows, n_neighbour_rows = run_concurrently(
        spark,
        *(
            lambda report=report: report(spark, sample_dir).count()
            for report in reports
        ),
    )
    assert (
        n_token_rows
        == n_line_rows
        == queries.read_table(spark, sample_dir, "documents").count()
    )
    assert (
        n_neighbour_rows
        == 20
        * queries.read_table(spark, sample_dir, "embeddings")
        .where("vec_id % 20 = 0")
        .count()
    )
