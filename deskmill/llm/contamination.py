"""Benchmark contamination detection for training documents, using one FM-index per corpus shard.

A shard is one batch of a few megabytes of documents. The task that reads a shard indexes it once and streams all
benchmark phrases through the index, so the corpus is never shuffled or materialized.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import lengths_to_offsets, run_starts
from deskmill.llm.fm_index import FMIndex
from deskmill.llm.frames import (
    BATCH_BYTES,
    PortableBroadcast,
    join_results,
    store,
    total_text_bytes,
    text_hash,
    get_batch_texts,
    with_batch_columns,
)
from deskmill.llm.words import (
    ALPHANUMERIC_PATTERN,
    SPANS_SCHEMA,
    TokenizedTexts,
    merge_spans,
)

PHRASES_AT_ONCE = 1 << 18

# Marks the end of a document or item, and any out-of-vocabulary word. Benchmark word symbols are numbered after it.
_UNKNOWN_SYMBOL = 1
_PAIR_HASH_BITS = 23
_HIT_COLUMN_TYPES = {"hit_spans": SPANS_SCHEMA, "item_ids": "array<string>"}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    bytes_per_pass: int = 128 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` (sorted strings) and ``clean_text`` columns.

    ``benchmark`` has ``item_id`` and ``text``. A phrase is ``window_words`` consecutive words of an item, or the whole
    item if shorter; words are alphanumeric runs, with A-Z lowercased. Matches are merged into ``hit_spans`` (zero-based
    word offsets, stop exclusive) and removed to produce ``clean_text``. Each pass broadcasts about ``bytes_per_pass`` of
    items, at four bytes per word. Larger benchmarks need extra scans, which materialize only their hits.

    Null text has no words and stays null. Rows are processed independently, and a very long text gets its own shard.
    Items with no words never match, duplicate items are listed once, and items with a null id contribute spans but are
    omitted from ``item_ids``.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    num_passes = max(1, math.ceil(total_text_bytes(items) / bytes_per_pass))

    def run_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        pass_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        ).toArrow()
        return _search_phrases(
            df,
            PortableBroadcast(
                docs.sparkSession, BenchmarkPhrases(pass_items, window_words)
            ),
        )

    input_df = docs.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _HIT_COLUMN_TYPES.items()}
    )
    hits = (
        run_pass(input_df.select("text", *_HIT_COLUMN_TYPES), i).where("n_hit > 0")
        for i in range(1, num_passes)
    )
    if prior_hits := [
        store(df.select(text_hash().alias("text_hash"), *_HIT_COLUMN_TYPES).distinct())
        for df in hits
    ]:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMN_TYPES
        )
        input_df = join_results(
            docs,
            reduce(DataFrame.union, prior_hits).groupBy("text_hash").agg(*agg_exprs),
        )
    return run_pass(input_df, 0)


class BenchmarkPhrases:
    """Benchmark items encoded as a single symbol sequence, where each phrase is a contiguous slice."""

    def __init__(self, items: pa.Table, window_words: int):
        texts = items["text"].cast(pa.large_binary()).to_numpy()
        end_offsets = np.cumsum(
            pc.binary_length(items["text"]).to_numpy(), dtype=np.int64
        )
        chunks, word_counts = [], []
        for text_batch in np.split(
            texts, np.flatnonzero(run_starts(end_offsets // BATCH_BYTES))[1:]
        ):
            words = TokenizedTexts(text_batch, ALPHANUMERIC_PATTERN, lower=True)
            chunks.append(words.to_arrow().dictionary_encode())
            word_counts.append(words.counts)
        encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
        offsets = lengths_to_offsets(np.concatenate(word_counts))
        self._vocabulary = encoded.dictionary
        self._ids = items["item_id"].combine_chunks()
        self._symbols = np.insert(
            encoded.indices.to_numpy() + _UNKNOWN_SYMBOL + 1,
            offsets[1:],
            _UNKNOWN_SYMBOL,
        )
        self._origins = offsets + np.arange(len(offsets))
        self._lengths = np.minimum(np.diff(offsets), window_words)
        self._window_words = window_words

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, list[str | None]]]:
        """Index a shard and yield ``(row, spans, item_ids)`` for each phrase found in each row."""
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.insert(
            word_ids + _UNKNOWN_SYMBOL + 1, words.bounds[1:], _UNKNOWN_SYMBOL
        )
        doc_offsets = words.bounds + np.arange(len(words.bounds))
        # Collapse each run of out-of-vocabulary words into one symbol.
        indexed_positions = np.flatnonzero(
            (symbols != _UNKNOWN_SYMBOL) | run_starts(symbols)
        )
        index = FMIndex(
            symbols[indexed_positions], len(self._vocabulary) + _UNKNOWN_SYMBOL
        )
        for starts, length in self._possible_phrases(symbols[indexed_positions]):
            ngrams = self._symbols[starts[:, None] + np.arange(length)]
            phrases, inverse = np.unique(ngrams, axis=0, return_inverse=True)
            phrase_items = np.unique(
                np.stack(
                    [inverse, np.searchsorted(self._origins, starts, side="right") - 1]
                ),
                axis=1,
            )
            item_ids = self._ids.take(phrase_items[1]).to_pylist()
            item_offsets = np.searchsorted(phrase_items[0], np.arange(len(phrases) + 1))
            phrase_ids, positions = index.find(phrases)
            order = np.lexsort((positions, phrase_ids))
            phrase_ids = phrase_ids[order]
            positions = indexed_positions[positions[order]]
            rows = np.searchsorted(doc_offsets, positions, side="right") - 1
            spans = (positions - doc_offsets[rows])[:, None] + [0, length]
            group_starts = np.flatnonzero(run_starts(phrase_ids, rows))
            for phrase_id, row, row_spans in zip(
                phrase_ids[group_starts].tolist(),
                rows[group_starts].tolist(),
                np.split(spans, group_starts[1:]),
            ):
                yield row, row_spans, item_ids[
                    item_offsets[phrase_id] : item_offsets[phrase_id + 1]
                ]

    def _possible_phrases(self, shard: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield candidate phrases as ``(starts, length)`` groups, pruning any with a bigram hash not in the shard."""
        bigram_filter = np.zeros(1 << _PAIR_HASH_BITS, bool)
        width = self._window_words
        bigram_filter[_hash_symbol_pairs(shard)] = True
        for offset in range(0, len(self._symbols), PHRASES_AT_ONCE):
            chunk = self._symbols[offset : offset + PHRASES_AT_ONCE + width - 1]
            cum_misses = lengths_to_offsets(~bigram_filter[_hash_symbol_pairs(chunk)])
            cum_separators = lengths_to_offsets(chunk == _UNKNOWN_SYMBOL)
            num_windows = max(len(chunk) - width + 1, 0)
            is_candidate = (cum_misses[width - 1 :] == cum_misses[:num_windows]) & (
                cum_separators[width:] == cum_separators[:num_windows]
            )
            if is_candidate.any():
                yield offset + np.flatnonzero(is_candidate), width
            item_slice = slice(
                *np.searchsorted(self._origins[:-1], [offset, offset + PHRASES_AT_ONCE])
            )
            starts = self._origins[item_slice] - offset
            lengths = self._lengths[item_slice]
            is_short_candidate = (
                (lengths > 0)
                & (lengths < width)
                & (cum_misses[starts + lengths - 1] == cum_misses[starts])
            )
            for length in np.unique(lengths[is_short_candidate]).tolist():
                yield offset + starts[is_short_candidate & (lengths == length)], length


def _hash_symbol_pairs(symbols: np.ndarray) -> np.ndarray:
    values = symbols.astype(np.uint32)
    return (values[:-1] * np.uint32(0x85EBCA6B) + values[1:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _PAIR_HASH_BITS


def _search_phrases(docs: DataFrame, phrases: PortableBroadcast) -> DataFrame:
    """Search for the broadcast phrases and merge the hits with those from earlier passes."""

    def search_shard(shard: pa.RecordBatch) -> list:
        words = TokenizedTexts(get_batch_texts(shard), ALPHANUMERIC_PATTERN, lower=True)
        spans = [
            [[span["start"], span["stop"]] for span in row_spans or ()]
            for row_spans in shard["hit_spans"].to_pylist()
        ]
        item_ids = [set(ids or ()) for ids in shard["item_ids"].to_pylist()]
        for row, matched_spans, matched_ids in phrases.value.occurrences(words):
            spans[row] += matched_spans.tolist()
            item_ids[row].update(matched_ids)
        merged = [merge_spans(row_spans) for row_spans in spans]
        has_text = shard["text"].is_valid().to_pylist()
        return [
            words.counts,
            merged,
            [sum(stop - start for start, stop in row_spans) for row_spans in merged],
            [sorted(ids - {None}) for ids in item_ids],
            [
                words.text_without(row, row_spans) if has_text[row] else None
                for row, row_spans in enumerate(merged)
            ],
        ]

    columns_ddl = f"n_words long, hit_spans {SPANS_SCHEMA}, n_hit long, item_ids array<string>, clean_text string"
    return with_batch_columns(docs, search_shard, columns_ddl)
