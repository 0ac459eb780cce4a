"""Queries that run each corpus operator on a full table in a data directory, as functions of ``(spark, data_dir)``."""

import hashlib
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import map_values
from deskmill.llm import bpe
from deskmill.llm.archives import archive_pages, base32_sha1, restore_pages
from deskmill.llm.clustering import assign_clusters, fit_centroids
from deskmill.llm.contamination import find_contamination
from deskmill.llm.frames import store
from deskmill.llm.jaccard import jaccard_join
from deskmill.llm.languages import fit_language_model, held_out, identify_languages
from deskmill.llm.license_templates import BASE_PHRASES
from deskmill.llm.licenses import scan_licenses
from deskmill.llm.lines import remove_similar_lines
from deskmill.llm.minhash import near_duplicate_groups
from deskmill.llm.neighbours import build_index, search
from deskmill.llm.substrings import remove_repeated_spans
from deskmill.llm.token_counts import count_tokens
from deskmill.llm.va_file import build_va_file
from deskmill.llm.vectors import to_fixed_point, is_finite_vector
from deskmill.llm.vocabularies import (
    BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    vocabulary_path,
)
from deskmill.llm.whitening import fit_whitening, identity_error, whiten
from deskmill.llm.words import NON_WHITESPACE_PATTERN, extract_words
from deskmill.tables.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected license labels and highest template coverage."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans.label)), ",")

    spans = F.col("licenses")
    base_spans = F.filter(spans, lambda span: span.template < len(BASE_PHRASES))
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans.start).alias("first_word"),
        F.array_max(base_spans.start).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.coverage), F.lit(0.0)).alias("score"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word sequences, and hash the remaining words."""
    kept_digest = F.sha2(
        F.array_join(extract_words("kept_text", NON_WHITESPACE_PATTERN), " "), 256
    ).alias("kept_sha256")
    return remove_repeated_spans(_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", kept_digest
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, treating the SentencePiece vocabulary as a unigram model."""
    counts_df = count_tokens(
        _texts(spark, data_dir), vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    )
    return counts_df.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of each vector whose id is divisible by 20, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.where(F.col("vec_id") % 20 == 0))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near duplicates, and whether it is the one that stays."""
    return near_duplicate_groups(_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    contamination_df = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to shared scratch storage, read them back, and return their record and payload metadata."""
    archive_dir = new_scratch_path(spark)
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": base32_sha1("payload"),
    }
    return restore_pages(spark, archive_dir, **metrics).select(
        "page_id", *metrics, "record_type", "refers_to"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines, returning each document's remaining text and each removed line's match."""
    deduplicated_df = remove_similar_lines(_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_removed", "removed_lines", "kept_text"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""

    @F.arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    ranks_path = vocabulary_path(BPE_RANKS_FILE)
    return bpe.decode(
        bpe.encode(_texts(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight clusters to the 64-dimensional vectors in ten iterations; return assignments, distances and inertia."""
    va_file = build_va_file(read_table(spark, data_dir, "embeddings"), dimensions=64)
    centroids = fit_centroids(va_file, clusters=8, rounds=10, seed=3)
    assignments_df = store(assign_clusters(va_file, centroids))
    inertias = dict(assignments_df.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments_df.select(
        "vec_id",
        "cluster",
        "distance",
        _lookup_by_key("cluster", inertias, "long").alias("cluster_inertia"),
        F.lit(sum(inertias.values())).cast("long").alias("inertia"),
        _lookup_by_key("cluster", dict(enumerate(digests)), "string").alias(
            "centroid_sha256"
        ),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight whitened components per finite vector, one per row, after fixed-point conversion with a large offset.

    ``deviation`` is the vector's squared distance from the mean times n squared. It overflows a long and becomes null
    at a few million vectors, so ``wide_deviation`` holds the same value as a 38-digit decimal.
    """
    finite_df = read_table(spark, data_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    points = store(
        finite_df.select(
            "vec_id", to_fixed_point("embedding", 1024, 100_000).alias("embedding")
        )
    )
    models = fit_whitening(points, components=8)
    whitened_df = whiten(points, models)
    variance_ratios = {
        length: model.explained.tolist() for length, model in models.items()
    }
    stats_df = whitened_df.withColumns(
        {
            **_exact_deviation_columns(points),
            "shares": _lookup_by_length(variance_ratios, "array<double>"),
        }
    )
    exploded_df = stats_df.select(
        "vec_id",
        "n",
        "wide_deviation",
        "shares",
        F.posexplode("whitened").alias("at", "value"),
    )
    return exploded_df.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("wide_deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("shares", "at").alias("explained"),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
        "wide_deviation",
    )


def ngram_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and its connected component at Jaccard similarity >= 0.85."""
    return jaccard_join(_texts(spark, data_dir), shingle_words=4, min_percent=85).groups


def _exact_deviation_columns(points: DataFrame) -> dict[str, Column]:
    """Build the ``n`` and ``wide_deviation`` columns from exact integer sums, grouped by vector length."""
    exploded_df = points.select(
        F.size("embedding").alias("length"),
        F.posexplode("embedding").alias("dimension", "entry"),
    )
    totals_df = exploded_df.groupBy("length", "dimension").agg(
        F.count("*"), F.sum("entry")
    )
    counts, sums = {}, defaultdict(list)
    for length, _, count, total in sorted(totals_df.collect()):
        counts[length] = count
        sums[length].append(total)

    def squared_deviation(value: Column, total: Column) -> Column:
        deviation = F.try_subtract(F.try_multiply(n, value), total).cast(
            "decimal(19,0)"
        )
        return deviation * deviation

    n = _lookup_by_length(counts, "long")
    squares = F.zip_with(
        "embedding", _lookup_by_length(sums, "array<long>"), squared_deviation
    )
    sum_of_squares = F.aggregate(
        squares, F.lit(0).cast("decimal(38,0)"), lambda acc, x: F.try_add(acc, x)
    )
    return {"n": n, "wide_deviation": sum_of_squares}


def _lookup_by_length(mapping: dict, kind: str) -> Column:
    return _lookup_by_key(F.size("embedding"), mapping, kind)


def _lookup_by_key(key: Column | str, mapping: dict, kind: str) -> Column:
    return (map_values(key, mapping) if mapping else F.lit(None)).cast(kind)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
