"""Near-duplicate line removal using an exact set-similarity join.

One earlier match is enough to remove a line, so each line's most likely candidates are verified first, and only lines
that are still unmatched are compared with their remaining candidates. No match is missed, and clusters of near
duplicates take linear work even though they contain a quadratic number of pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.llm import line_sets
from deskmill.llm.arrays import pack, packed_schema, unpack
from deskmill.llm.frames import (
    Batches,
    PortableBroadcast,
    join_results,
    select_valid_texts,
    map_batches,
    map_buckets,
    store,
    get_batch_texts,
    with_batch_columns,
)
from deskmill.llm.words import NON_WHITESPACE_PATTERN, TokenizedTexts, mix64
from deskmill.operators.joins import lookup

WORDS_PER_BUCKET = 2 << 20
# Pending postings are joined in tiles of about this many per side, with this many bands per doubling of set size.
TILE_POSTINGS = 2048
BANDS_PER_DOUBLING = 4

_COUNT_LAYOUT = {"cell": np.int32, "count": np.int64}
_CELLS_PER_RANGE = 1 << 16
_LINE_KEYS = ["doc_id", "line_no"]
_MATCH_KEYS = ["match_doc_id", "match_line_no"]
_REMOVAL_COLUMNS = ["doc_id", "text_hash", "line_no", *_MATCH_KEYS]


def remove_similar_lines(
    docs: DataFrame,
    min_percent: int = 75,
    rarity_bits: int = 22,
    list_limit: int = 250_000,
    enough: int = 4,
) -> DataFrame:
    """Remove near-duplicate lines, adding ``removed_lines``, ``n_lines``, ``n_removed`` and ``kept_text``.

    Lines are split on line feeds and numbered from 0. A line's tokens are its distinct words, split on ASCII
    whitespace, with A-Z lower-cased. A line is removed if its Jaccard similarity to any earlier input line (a smaller
    ``doc_id``, or the same id and a smaller line number) is at least ``min_percent``. ``removed_lines`` records one
    such match per removed line.

    The other parameters only affect performance. Token frequencies are counted in ``2 ** rarity_bits`` hash cells,
    which are broadcast at one byte each. A task receives at most about ``list_limit`` postings per token, and the
    first pass stops searching for a posting once it has ``enough`` candidates.

    Blank lines are kept. A null text has no lines and stays null. A row with a null id cannot be ordered, so it is
    left unchanged and matches nothing. Identical rows tie in the ordering and get the same result. Very long texts and
    lines are compared without truncation.
    """
    if not 50 <= min_percent <= 100:
        raise ValueError("min_percent must be from 50 to 100")
    texts = select_valid_texts(docs)
    rarity_classes, num_words = _rank_tokens(texts, 1 << rarity_bits)
    rarity = PortableBroadcast(docs.sparkSession, rarity_classes)
    lines = store(_match_equal_sets(texts, rarity, min_percent))

    num_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_words / WORDS_PER_BUCKET),
    )
    search_results = store(
        _search_posting_lists(
            lines.dropna(subset="prefix"),
            rarity,
            num_buckets,
            min_percent,
            list_limit,
            enough,
        )
    )
    cooccurrences = search_results.dropna(subset="needed").select(
        *_LINE_KEYS, *_MATCH_KEYS, "needed"
    )
    pending_postings = search_results.dropna(subset="token").select(
        *line_sets.POSTING_LAYOUT
    )
    candidates = store(_select_candidate_pairs(cooccurrences))
    keys_to_fetch = (
        candidates.select(_LINE_KEYS)
        .union(candidates.select(_MATCH_KEYS))
        .union(pending_postings.select(_LINE_KEYS))
    )
    line_texts = store(_fetch_lines(texts, keys_to_fetch))

    compared_pairs = store(
        _verify_pairs(_select_top_candidates(candidates), line_texts, min_percent)
    )
    confirmed_lines = store(_select_confirmed_lines(compared_pairs))
    extra_cooccurrences = _finish_search(
        pending_postings.join(confirmed_lines, _LINE_KEYS, "anti"),
        pending_postings,
        min_percent,
    )
    remaining_candidates = store(
        _select_candidate_pairs(
            cooccurrences.join(confirmed_lines, _LINE_KEYS, "anti").unionByName(
                extra_cooccurrences
            )
        )
    )
    similar_pairs = compared_pairs.unionByName(
        _verify_pairs(remaining_candidates, line_texts, min_percent)
    ).where("similar")

    removals = (
        lines.dropna(subset="match_doc_id")
        .select(_REMOVAL_COLUMNS)
        .unionByName(similar_pairs.select(_REMOVAL_COLUMNS))
    )
    return _apply_removals(docs, removals)


def _rank_tokens(texts: DataFrame, num_cells: int) -> tuple[np.ndarray, int]:
    """Return the token rarity class of each hash cell and the total word count of the corpus.

    The join is exact under any consistent token ordering, so hash collisions only slow it down.
    """
    num_ranges = math.ceil(num_cells / _CELLS_PER_RANGE)
    range_width = num_cells // num_ranges

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(num_cells, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                line_sets.tokens_to_cells(
                    TokenizedTexts(
                        get_batch_texts(batch), NON_WHITESPACE_PATTERN, lower=True
                    ).hashes()
                    >> 8,
                    num_cells,
                ),
                1,
            )
        used_cells = np.flatnonzero(counts)
        yield pack(
            used_cells // range_width,
            _COUNT_LAYOUT,
            cell=used_cells % range_width,
            count=counts[used_cells],
        )

    def merge_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        counts = np.zeros(range_width, np.int64)
        for records in (unpack(batch, _COUNT_LAYOUT) for batch in batches):
            np.add.at(counts, records["cell"], records["count"])
        classes = line_sets.rarity_classes(counts).tobytes()
        yield pa.record_batch(
            {"number": [key[0].as_py()], "words": [counts.sum()], "classes": [classes]}
        )

    partial_counts = map_batches(
        texts.select("text"), count_tokens, packed_schema(_COUNT_LAYOUT)
    )
    totals = (
        partial_counts.groupBy("bucket")
        .applyInArrow(merge_counts, "number long, words long, classes binary")
        .collect()
    )
    rarity = np.zeros((num_ranges, range_width), np.uint8)
    for total in totals:
        rarity[total.number] = np.frombuffer(total.classes, np.uint8)
    return rarity.ravel(), sum(total.words for total in totals)


def _match_equal_sets(
    texts: DataFrame, rarity: PortableBroadcast, min_percent: int
) -> DataFrame:
    """Return each non-blank line with either an earlier match that has the same token set, or its ``prefix``.

    Duplicates are first matched within each batch, so even a very common set adds only one row per batch to its
    window partition.
    """

    def describe_batches(batches: Batches) -> Batches:
        return (
            line_sets.describe_lines(batch, rarity.value, min_percent)
            for batch in batches
        )

    salt = F.when(F.col("match_doc_id").isNotNull(), F.xxhash64(*_LINE_KEYS))
    digest_window = Window.partitionBy("digest_a", "digest_b", salt).orderBy(
        *_LINE_KEYS
    )
    running_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_keys = {
        f"first_{name}": F.first(name).over(running_window) for name in _LINE_KEYS
    }
    is_later = F.struct(*_LINE_KEYS) != F.struct(*first_keys)
    match_cols = {
        name: F.coalesce(name, F.when(is_later, F.col(first_key)))
        for name, first_key in zip(_MATCH_KEYS, first_keys)
    }
    is_representative = F.col("match_doc_id").isNull() & (F.col("turn") == 1)
    search_cols = (
        F.when(is_representative, F.col(name)).alias(name)
        for name in ("size", *line_sets.BITMAP_COLUMNS, "prefix")
    )
    lines = map_batches(texts, describe_batches, line_sets.LINE_SCHEMA)
    ranked = lines.withColumns(
        first_keys | {"turn": F.row_number().over(digest_window)}
    )
    return ranked.withColumns(match_cols).select(*_REMOVAL_COLUMNS, *search_cols)


def _search_posting_lists(
    lines: DataFrame,
    rarity: PortableBroadcast,
    num_buckets: int,
    min_percent: int,
    list_limit: int,
    enough: int,
) -> DataFrame:
    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            postings = line_sets.postings_of(batch)
            num_splits = line_sets.count_posting_list_splits(
                postings["token"], rarity.value, list_limit
            )
            salt = mix64(postings["doc_id"].view(np.uint64)) % num_splits
            yield pack(
                (postings["token"].view(np.uint32) + salt) % num_buckets,
                line_sets.POSTING_LAYOUT,
                **postings,
            )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        posting_lists = line_sets.PostingLists(
            unpack(bucket, line_sets.POSTING_LAYOUT), min_percent
        )
        return posting_lists.search(
            line_sets.count_posting_list_splits(
                posting_lists.postings["token"], rarity.value, list_limit
            )
            > 1,
            enough,
        )

    line_prefixes = lines.select(
        *_LINE_KEYS, "size", *line_sets.BITMAP_COLUMNS, "prefix"
    )
    packed = map_batches(
        line_prefixes, emit_postings, packed_schema(line_sets.POSTING_LAYOUT)
    )
    return map_buckets(
        packed, num_buckets, search_bucket, line_sets.SEARCH_RESULT_SCHEMA
    )


def _finish_search(
    probes: DataFrame, pending_postings: DataFrame, min_percent: int
) -> DataFrame:
    """Return the probes' co-occurrences with earlier pending postings that pass the positional and bitmap filters."""
    later, earlier = F.col("later"), F.col("earlier")
    prefix_extension = F.floor(
        F.least(later.size, earlier.size) / line_sets.TOKENS_PER_PREFIX_EXTENSION
    )
    min_prefix_distance = (
        later.position
        + earlier.position
        - 2 * F.least(prefix_extension, later.position, earlier.position)
    )
    bitmap_distance = sum(
        F.bit_count(later[name].bitwiseXOR(earlier[name]))
        for name in line_sets.BITMAP_COLUMNS
    )
    min_suffix_distance = F.greatest(
        bitmap_distance,
        F.abs(later.size - later.position - earlier.size + earlier.position),
    )
    may_match = (min_prefix_distance + min_suffix_distance) * (100 + min_percent) <= (
        later.size.cast("long") + earlier.size
    ) * (100 - min_percent)
    is_ordered = F.struct(earlier.doc_id, earlier.line_no) < F.struct(
        later.doc_id, later.line_no
    )
    pairs = _join_in_tiles(probes, pending_postings, min_percent)
    columns = (
        later.doc_id,
        later.line_no,
        earlier.doc_id,
        earlier.line_no,
        (prefix_extension + 1).cast("int"),
    )
    return (
        pairs.where(may_match & is_ordered)
        .select(*columns)
        .toDF(*_LINE_KEYS, *_MATCH_KEYS, "needed")
    )


def _join_in_tiles(
    probes: DataFrame, postings: DataFrame, min_percent: int
) -> DataFrame:
    """Join each probe, as ``later``, to the postings with the same token in compatible size bands.

    Within a band, probes are hashed to the rows of a grid and postings to its columns. This bounds the number of
    pairs per tile, even for heavily skewed tokens.
    """

    def size_to_band(size: Column) -> Column:
        return F.floor(BANDS_PER_DOUBLING * F.log2(size))

    def assign_tiles(
        df: DataFrame, posting_col: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        line_hash = F.xxhash64(*(f"{posting_col}.{name}" for name in _LINE_KEYS))
        tile_coords = F.pmod(line_hash, hashed_axis).alias(hashed_axis), F.explode(
            F.sequence(F.lit(0), F.col(replicated_axis) - 1)
        ).alias(replicated_axis)
        return lookup(df, grid_sizes, band_keys, "inner").select(
            *band_keys, posting_col, *tile_coords
        )

    def count_splits(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(band_keys).agg(
            F.ceil(F.count("*") / TILE_POSTINGS).alias(axis)
        )

    band_keys = ["token", "band"]
    size = F.col("size").cast("long")
    posting = F.struct(*line_sets.POSTING_LAYOUT)
    compatible_bands = F.sequence(
        size_to_band(F.ceil(size * min_percent / 100)),
        size_to_band(F.floor(size * 100 / min_percent)),
    )
    banded_probes = store(probes).select(
        "token", F.explode(compatible_bands).alias("band"), posting.alias("later")
    )
    banded_postings = postings.select(
        "token", size_to_band(size).alias("band"), posting.alias("earlier")
    )
    grid_sizes = store(
        count_splits(banded_probes, "row").join(
            count_splits(banded_postings, "column"), band_keys
        )
    )
    tile_keys = [*band_keys, "row", "column"]
    return assign_tiles(banded_probes, "later", "row", "column").join(
        assign_tiles(banded_postings, "earlier", "column", "row"), tile_keys
    )


def _select_candidate_pairs(cooccurrences: DataFrame) -> DataFrame:
    """Return the line pairs that co-occur in at least as many posting lists as their sizes require."""
    pair_counts = cooccurrences.groupBy(*_LINE_KEYS, *_MATCH_KEYS).agg(
        F.count("*").alias("meetings"), F.min("needed").alias("needed")
    )
    return pair_counts.where(F.col("meetings") >= F.col("needed")).drop("needed")


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Return each line's earliest candidate and the candidate with the most co-occurrences."""
    match = F.struct(*_MATCH_KEYS)
    top_matches = F.array_distinct(
        F.array(F.min(match), F.min_by(match, F.struct(-F.col("meetings"), match)))
    )
    return (
        candidates.groupBy(_LINE_KEYS)
        .agg(top_matches.alias("matches"))
        .select(*_LINE_KEYS, F.inline("matches"))
    )


def _select_confirmed_lines(compared_pairs: DataFrame) -> DataFrame:
    """Return the line keys with a confirmed match. If rows share an id, each of their texts must have one."""
    unmatched = F.array_except(
        F.collect_set("text_hash"),
        F.collect_set(F.when(F.col("similar"), F.col("text_hash"))),
    )
    return (
        compared_pairs.groupBy(_LINE_KEYS)
        .agg(F.size(unmatched).alias("unmatched"))
        .where(F.col("unmatched") == 0)
    )


def _fetch_lines(texts: DataFrame, line_keys: DataFrame) -> DataFrame:
    requested_lines = line_keys.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("wanted")
    )
    split_texts = texts.join(requested_lines.hint("shuffle_hash"), "doc_id").withColumn(
        "lines", F.split("text", "\n")
    )
    valid_line_nos = F.filter("wanted", lambda line_no: line_no < F.size("lines"))
    lines = F.transform(
        valid_line_nos,
        lambda line_no: F.struct(
            line_no.alias("line_no"), F.col("lines")[line_no].alias("line")
        ),
    )
    return split_texts.select("doc_id", "text_hash", F.inline(lines)).distinct()


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, min_percent: int
) -> DataFrame:
    """Add a ``similar`` flag to each pair by comparing the words of its two lines."""

    @F.arrow_udf("boolean")
    def is_similar_udf(lines: pa.Array, matches: pa.Array) -> pa.Array:
        text_pairs = zip(lines.to_pylist(), matches.to_pylist(), strict=True)
        return pa.array(
            [
                line_sets.are_similar(line, match, min_percent)
                for line, match in text_pairs
            ],
            pa.bool_(),
        )

    match_texts = line_texts.select(*_LINE_KEYS, "line").toDF(*_MATCH_KEYS, "match")
    pairs_with_text = pairs.join(match_texts, _MATCH_KEYS).join(line_texts, _LINE_KEYS)
    is_similar = is_similar_udf(
        F.col("line").cast("binary"), F.col("match").cast("binary")
    )
    return pairs_with_text.select(*_REMOVAL_COLUMNS, is_similar.alias("similar"))


def _apply_removals(docs: DataFrame, removals: DataFrame) -> DataFrame:
    def rebuild_texts(batch: pa.RecordBatch) -> list[list]:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        lines_per_doc = [text.split(b"\n") if text else [] for text in texts]
        removed_per_doc = [
            {line["line_no"] for line in doc_removals}
            for doc_removals in batch["removed_lines"].to_pylist()
        ]
        kept_texts = [
            (
                b"\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                )
                if removed
                else text
            )
            for text, lines, removed in zip(
                texts, lines_per_doc, removed_per_doc, strict=True
            )
        ]
        return [
            list(map(len, lines_per_doc)),
            list(map(len, removed_per_doc)),
            kept_texts,
        ]

    unique_removals = removals.groupBy("doc_id", "text_hash", "line_no").agg(
        F.min(F.struct("line_no", *_MATCH_KEYS)).alias("line")
    )
    removals_by_doc = unique_removals.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list("line")).alias("removed_lines")
    )
    docs_with_removals = join_results(docs, store(removals_by_doc)).withColumn(
        "removed_lines", F.coalesce("removed_lines", F.array())
    )
    return with_batch_columns(
        docs_with_removals,
        rebuild_texts,
        "n_lines long, n_removed long, kept_text string",
    )
