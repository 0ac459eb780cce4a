"""Exact substring deduplication: use suffix automata to remove long passages that occur earlier in the corpus.

The corpus is matched against itself, so comparing every document with every shard would take quadratic time. Instead,
fingerprints first identify the *reference passages* each document must be checked against. The most referenced
passages form a bounded-size shard whose automaton is broadcast. The rest grow with the corpus, so they are joined to
the documents that need them and split into bounded-size shards within each task. Only matches confirmed by an
automaton are removed.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import pack, packed_schema, run_starts, spread, unpack
from deskmill.llm.frames import (
    Batches,
    PortableBroadcast,
    join_results,
    select_valid_texts,
    map_batches,
    map_buckets,
    store,
    total_text_bytes,
    get_batch_texts,
    with_batch_columns,
)
from deskmill.llm.suffix_automaton import SuffixAutomaton, place
from deskmill.llm.words import (
    NON_WHITESPACE_PATTERN,
    SPANS_SCHEMA,
    TokenizedTexts,
    hash_windows,
    merge_spans,
    mix64,
    extract_words,
)

# A reference passage covers windows that start within the same block of this many words.
BLOCK_WORDS = 256
TEXT_BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS = 128

_FINGERPRINT_LAYOUT = {"fingerprint": np.uint64, "doc_id": np.int64, "start": np.int32}
_SOURCE_BLOCK_SCHEMA = (
    "doc_id long, source_id long, block int, start_min int, start_max int"
)
_PASSAGE_KEYS = ["source_id", "block"]

# A reference passage: (source document id, word offset in the source, text).
Passage = tuple[int, int, str]


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 20,
    broadcast_passages: int = 256,
    shard_chars: int = 1 << 20,
) -> DataFrame:
    """Add ``n_words``, ``removed_spans`` (zero-based, half-open word ranges), ``n_removed`` and ``kept_text``.

    Words are split on ASCII whitespace and matched exactly. A word is removed if it is in a window of ``min_words``
    words that also occurs earlier in the input: at a lower ``doc_id``, or at a lower offset with the same id. The
    remaining text keeps its whitespace. At most ``broadcast_passages`` passages, each shorter than
    ``BLOCK_WORDS + min_words``, are collected and broadcast. Each task builds automata over the other passages, about
    ``shard_chars`` characters at a time, regardless of a duplicate document's length. Neither setting affects the
    result. A 64-bit fingerprint collision can cause a missed duplicate, but never a false positive.

    Null text has zero words and stays null. Rows with a null id cannot be ordered, so they are left intact and never
    used as references. Identical rows tie in the ordering and get the same result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = select_valid_texts(docs).drop("text_hash")
    references = store(_find_required_passages(texts, min_words))
    passages = store(_extract_passages(texts, references, min_words))

    is_broadcast = F.col("readers") > _reader_count_threshold(
        passages, broadcast_passages
    )
    hot_passages = (
        passages.where(is_broadcast).select("source_id", "start", "words").collect()
    )
    automaton_bc = PortableBroadcast(docs.sparkSession, _automaton(set(hot_passages)))

    doc_refs = F.struct(
        F.bool_or(is_broadcast).alias("shared"),
        F.collect_list(
            F.when(~is_broadcast, F.struct("source_id", "start", "words"))
        ).alias("own"),
    )
    refs_by_doc = (
        references.select("doc_id", *_PASSAGE_KEYS)
        .join(passages, _PASSAGE_KEYS)
        .groupBy("doc_id")
    )
    # Stage the passages in an output column, which is overwritten anyway, to avoid colliding with the caller's columns.
    return _remove_spans_in_batches(
        join_results(docs, refs_by_doc.agg(doc_refs.alias("removed_spans"))),
        automaton_bc,
        min_words,
        shard_chars,
    )


def _reader_count_threshold(passages: DataFrame, limit: int) -> int:
    """Return the lowest reference count (``readers``) that at most ``limit`` passages exceed."""
    for ref_count, n_passages in (
        passages.groupBy("readers").count().orderBy(F.desc("readers")).take(limit + 1)
    ):
        limit -= n_passages
        if limit < 0:
            return ref_count
    return 0


def _automaton(passages: set[Passage]) -> SuffixAutomaton:
    return SuffixAutomaton(
        (place(source_id, start), text.encode().split())
        for source_id, start, text in passages
    )


def _find_required_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Find the source blocks and offset ranges where each document's repeated window fingerprints first occur."""
    n_buckets = max(
        MIN_BUCKETS, math.ceil(total_text_bytes(texts) / TEXT_BYTES_PER_BUCKET)
    )

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            records = _salt_hot_fingerprints(_compute_fingerprints(batch, min_words))
            yield pack(
                records["fingerprint"] % n_buckets, _FINGERPRINT_LAYOUT, **records
            )

    packed_df = map_batches(
        texts, fingerprint_batches, packed_schema(_FINGERPRINT_LAYOUT)
    )
    blocks_df = map_buckets(
        packed_df, n_buckets, _find_first_occurrences, _SOURCE_BLOCK_SCHEMA
    )
    return blocks_df.groupBy("doc_id", *_PASSAGE_KEYS).agg(
        F.min("start_min").alias("start"), F.max("start_max").alias("last")
    )


def _compute_fingerprints(
    batch: pa.RecordBatch, min_words: int
) -> dict[str, np.ndarray]:
    words = TokenizedTexts(get_batch_texts(batch), NON_WHITESPACE_PATTERN, lower=False)
    rows, starts = spread(np.maximum(words.counts - min_words + 1, 0))
    fingerprints = hash_windows(words.hashes(), min_words)[words.bounds[rows] + starts]
    return {
        "fingerprint": fingerprints,
        "doc_id": batch["doc_id"].to_numpy()[rows],
        "start": starts,
    }


def _find_repeated_fingerprints(
    records: dict[str, np.ndarray], times: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of records whose fingerprint count is at least ``times``, and of each one's first occurrence."""
    order = np.argsort(records["fingerprint"])
    group_ids = np.cumsum(run_starts(records["fingerprint"][order]))
    is_frequent = np.bincount(group_ids)[group_ids] >= times
    order = order[is_frequent]
    group_ids = group_ids[is_frequent]
    order = order[
        np.lexsort((records["start"][order], records["doc_id"][order], group_ids))
    ]
    is_group_start = run_starts(group_ids)
    return order, order[is_group_start][np.cumsum(is_group_start) - 1]


def _salt_hot_fingerprints(records: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Reduce skew by salting each hot fingerprint with the position of its first occurrence in this batch.

    Duplicates then match that first occurrence, which is the only one also emitted unsalted to match other batches.
    """
    indices, first_indices = _find_repeated_fingerprints(records, times=3)
    representatives = indices[indices == first_indices]
    salted = {
        name: np.concatenate([values, values[representatives]])
        for name, values in records.items()
    }
    salt = mix64(records["doc_id"][first_indices].astype(np.uint64)) + records["start"][
        first_indices
    ].astype(np.uint64)
    salted["fingerprint"][indices] = mix64(records["fingerprint"][indices] + salt)
    return salted


def _find_first_occurrences(bucket: pa.Table) -> pa.Table:
    records = unpack(bucket, _FINGERPRINT_LAYOUT)
    indices, first_indices = _find_repeated_fingerprints(records, times=2)
    ids, starts = records["doc_id"], records["start"]
    is_duplicate = (ids[indices] != ids[first_indices]) | (
        starts[indices] != starts[first_indices]
    )
    indices = indices[is_duplicate]
    first_indices = first_indices[is_duplicate]
    start = starts[first_indices]
    references = pa.table(
        {
            "doc_id": ids[indices],
            "source_id": ids[first_indices],
            "block": start // BLOCK_WORDS,
            "start": start,
        }
    )
    return references.group_by(["doc_id", *_PASSAGE_KEYS], use_threads=False).aggregate(
        [("start", "min"), ("start", "max")]
    )


def _extract_passages(
    texts: DataFrame, references: DataFrame, min_words: int
) -> DataFrame:
    """Extract each referenced passage's text (``words``), source offset (``start``) and reference count (``readers``)."""
    ranges_df = (
        references.groupBy(*_PASSAGE_KEYS)
        .agg(
            F.min("start").alias("start"),
            F.max("last").alias("last"),
            F.count("*").alias("readers"),
        )
        .groupBy("source_id")
        .agg(
            F.collect_list(F.struct("block", "start", "last", "readers")).alias(
                "ranges"
            )
        )
    )
    sources_df = texts.withColumnRenamed("doc_id", "source_id").join(
        ranges_df.hint("shuffle_hash"), "source_id"
    )

    def add_passage_text(passage: Column) -> Column:
        words = F.slice(
            "source_words", passage.start + 1, passage.last - passage.start + min_words
        )
        return passage.withField("words", F.array_join(words, " "))

    tokenized_df = sources_df.select(
        "source_id",
        "ranges",
        extract_words("text", NON_WHITESPACE_PATTERN).alias("source_words"),
    )
    return tokenized_df.select(
        "source_id", F.inline(F.transform("ranges", add_passage_text))
    )


def iter_reference_shards(
    references: Iterable[tuple[int, Passage]], shard_chars: int
) -> Iterator[tuple[set[Passage], set[int]]]:
    """Yield shards of passages with the rows that reference them, flushing each shard once it reaches ``shard_chars``."""
    passages, rows, n_chars = set(), set(), 0
    for row, passage in references:
        rows.add(row)
        if passage not in passages:
            passages.add(passage)
            n_chars += len(passage[-1])
        if n_chars >= shard_chars:
            yield passages, rows
            passages, rows, n_chars = set(), set(), 0
    if passages:
        yield passages, rows


def _remove_spans_in_batches(
    docs: DataFrame, automaton_bc: PortableBroadcast, min_words: int, shard_chars: int
) -> DataFrame:
    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        ids = batch["doc_id"].to_pylist()
        texts = get_batch_texts(batch)
        refs_by_row = {
            row: refs
            for row, refs in enumerate(batch["removed_spans"].to_pylist())
            if refs
        }
        spans = [[] for _ in texts]

        def add_matching_spans(automaton: SuffixAutomaton, rows: Iterable[int]) -> None:
            for row in rows:
                matches = automaton.repeated_spans(
                    place(ids[row], 0), texts[row].split(), min_words
                )
                spans[row] = merge_spans([*spans[row], *matches])

        add_matching_spans(
            automaton_bc.value,
            (row for row, refs in refs_by_row.items() if refs["shared"]),
        )
        references = (
            (row, tuple(passage.values()))
            for row, refs in refs_by_row.items()
            for passage in refs["own"]
        )
        for passages, rows in iter_reference_shards(references, shard_chars):
            add_matching_spans(_automaton(passages), rows)
        words = TokenizedTexts(texts, NON_WHITESPACE_PATTERN, lower=False)
        has_text = batch["text"].is_valid().to_pylist()
        return [
            words.counts,
            spans,
            [sum(stop - start for start, stop in row_spans) for row_spans in spans],
            [
                words.text_without(row, row_spans) if has_text[row] else None
                for row, row_spans in enumerate(spans)
            ],
        ]

    return with_batch_columns(
        docs,
        deduplicate_batch,
        f"n_words long, removed_spans {SPANS_SCHEMA}, n_removed long, kept_text string",
    )
