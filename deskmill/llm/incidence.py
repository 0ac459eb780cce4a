"""The sparse document-shingle incidence matrix, and pairwise overlap counts for a block of its rows.

Most shingles occur in only one set and cannot contribute to any overlap. Entries are therefore grouped by column to
drop these singletons, then regrouped by row. Identical sets are deduplicated into one row in the process.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import pack, packed_schema, run_starts, spread, unpack
from deskmill.llm.frames import (
    Batches,
    map_batches,
    map_buckets,
    store,
    get_batch_texts,
)
from deskmill.llm.words import shingle_sets

ENTRIES_PER_BUCKET = 1 << 20
# Column counting is split across this many scans, so only a fraction of the entries is on disk at a time.
COLUMN_SCANS = 2
# Maximum number of hot shingles to salt by set id, since a single skewed column could overflow a bucket.
SALTED_COLUMNS = 1 << 20

_MIN_HOT_SHINGLE_COUNT = 8
_ENTRY_LAYOUT = {"shingle": np.int64, "set_id": np.int64}
_COUNTED_ENTRY_LAYOUT = _ENTRY_LAYOUT | {"holders": np.float32}
_HOT_SHINGLES_TYPE = pa.list_(pa.struct({"shingle": pa.int64(), "holders": pa.int64()}))

# Columns present in more than this fraction of a block's rows are faster to multiply as part of a dense panel.
_DENSITY_THRESHOLD = 1 / 16
_PANEL_CELLS = 1 << 22


class IncidenceMatrix(NamedTuple):
    """``members`` has each input row's ``doc_id``, ``set_id`` and ``size``; ``sets`` has each set's minimum ``doc_id``.

    ``rows`` has the sets that share enough shingles to be linked, with their shared ``shingles`` ordered rarest first.
    """

    members: DataFrame
    sets: DataFrame
    rows: DataFrame


def build_incidence_matrix(
    docs: DataFrame, shingle_words: int, min_percent: int
) -> IncidenceMatrix:
    """Build and materialize the incidence matrix for all documents. Texts are scanned but never shuffled."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = store(_summarize_shingle_sets(texts, shingle_words))
    members = summaries.drop("common")
    valid_members = members.where(F.isnotnull("doc_id") & (F.col("size") > 0))
    sets = store(
        valid_members.groupBy("set_id", "size").agg(F.min("doc_id").alias("doc_id"))
    )

    buckets = max(
        1,
        math.ceil(
            (valid_members.agg(F.sum("size")).first()[0] or 0) / ENTRIES_PER_BUCKET
        ),
    )
    hot_counts = (
        summaries.select(F.inline("common"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    hot_shingles = (
        hot_counts.orderBy(F.desc("holders"), "shingle")
        .limit(SALTED_COLUMNS)
        .toArrow()
        .sort_by("shingle")
    )
    shared = _find_shared_shingles(
        texts.where(F.isnotnull("doc_id")), shingle_words, hot_shingles, buckets
    )
    rows = shared.join(sets, "set_id").where(
        100 * F.size("shingles").cast("long") >= min_percent * F.col("size")
    )
    return IncidenceMatrix(members, sets, store(rows))


def _build_matrix_entries(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the id and size of each text's shingle set, and the matrix entries for the batch's distinct sets."""
    sets = list(shingle_sets(get_batch_texts(batch), shingle_words))
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)
    sizes = np.fromiter(map(len, sets), np.int64)
    unique_idx = np.unique(ids, return_index=True)[1]
    shingles = np.concatenate([sets[row] for row in unique_idx]).view(np.int64)
    return (
        ids,
        sizes,
        {"shingle": shingles, "set_id": ids[unique_idx].repeat(sizes[unique_idx])},
    )


def _summarize_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's set id and size. A batch's first row also lists the batch's hot shingles in ``common``."""

    def summarize_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids, sizes, entries = _build_matrix_entries(batch, shingle_words)
            shingles, counts = np.unique(entries["shingle"], return_counts=True)
            is_hot = counts >= _MIN_HOT_SHINGLE_COUNT
            hot_shingles = pa.StructArray.from_arrays(
                [shingles[is_hot], counts[is_hot]],
                fields=list(_HOT_SHINGLES_TYPE.value_type),
            )
            hot_lists = pa.ListArray.from_arrays(
                [0, *[len(hot_shingles)] * len(batch)], hot_shingles
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_id": ids,
                    "size": sizes,
                    "common": hot_lists,
                }
            )

    schema = "doc_id long, set_id long, size long, common array<struct<shingle: long, holders: long>>"
    return map_batches(texts, summarize_batches, schema)


def _find_shared_shingles(
    texts: DataFrame, shingle_words: int, hot_shingles: pa.Table, buckets: int
) -> DataFrame:
    """Return each set's shingles that also occur in another set, in global frequency order (estimated if salted)."""
    hot_keys = hot_shingles["shingle"].combine_chunks()
    estimated_counts = hot_shingles["holders"].to_numpy()
    buckets_per_scan = math.ceil(buckets / COLUMN_SCANS)

    def get_hot_key_indices(shingles: np.ndarray) -> np.ndarray:
        return pc.index_in(shingles, hot_keys).fill_null(-1).to_numpy()

    def bucket_by_shingle(scan: int, batches: Batches) -> Batches:
        for batch in batches:
            *_, entries = _build_matrix_entries(batch, shingle_words)
            in_scan = entries["shingle"] % COLUMN_SCANS == scan
            shingles = entries["shingle"][in_scan]
            ids = entries["set_id"][in_scan]
            partition_keys = np.where(
                get_hot_key_indices(shingles) >= 0, ids, shingles // COLUMN_SCANS
            )
            yield pack(
                partition_keys % buckets_per_scan,
                _ENTRY_LAYOUT,
                shingle=shingles,
                set_id=ids,
            )

    def count_shared_shingles(bucket: pa.Table) -> pa.Table:
        shingles, ids = unpack(bucket, _ENTRY_LAYOUT).values()
        order = np.argsort(shingles)
        is_run_start = run_starts(shingles[order])
        is_singleton = (
            is_run_start
            & np.append(is_run_start[1:], True)
            & (get_hot_key_indices(shingles[order]) < 0)
        )
        shingles = shingles[order[~is_singleton]]
        ids = ids[order[~is_singleton]]
        order = np.lexsort((ids, shingles))
        order = order[run_starts(shingles[order], ids[order])]
        shingles, ids = shingles[order], ids[order]
        col_idx = np.cumsum(run_starts(shingles)) - 1
        counts = np.bincount(col_idx)[col_idx]
        hot_idx = get_hot_key_indices(shingles)
        counts[hot_idx >= 0] = estimated_counts[hot_idx[hot_idx >= 0]]
        is_shared = counts > 1
        entries = {
            "shingle": shingles[is_shared],
            "set_id": ids[is_shared],
            "holders": counts[is_shared],
        }
        return pa.table(
            pack(ids[is_shared] % buckets, _COUNTED_ENTRY_LAYOUT, **entries)
        )

    def group_by_set(bucket: pa.Table) -> pa.Table:
        shingles, ids, counts = unpack(bucket, _COUNTED_ENTRY_LAYOUT).values()
        order = np.lexsort((shingles, counts, ids))
        group_starts = np.flatnonzero(run_starts(ids[order]))
        shingle_lists = pa.ListArray.from_arrays(
            pa.array(np.append(group_starts, len(order)), pa.int32()), shingles[order]
        )
        return pa.table({"set_id": ids[order[group_starts]], "shingles": shingle_lists})

    scan_dfs = (
        map_batches(
            texts, partial(bucket_by_shingle, scan), packed_schema(_ENTRY_LAYOUT)
        )
        for scan in range(COLUMN_SCANS)
    )
    counted_dfs = (
        store(
            map_buckets(
                df,
                buckets_per_scan,
                count_shared_shingles,
                packed_schema(_COUNTED_ENTRY_LAYOUT),
            )
        )
        for df in scan_dfs
    )
    return map_buckets(
        reduce(DataFrame.union, counted_dfs),
        buckets,
        group_by_set,
        "set_id long, shingles array<long>",
    )


def overlap_counts(rows: list[np.ndarray]) -> np.ndarray:
    """Count the columns shared by each pair of rows in a block (``A @ A.T``), with the diagonal set to 0."""
    num_rows = len(rows)
    entries = np.concatenate(rows)
    order = np.argsort(entries)
    row_idx = np.repeat(np.arange(num_rows), [len(row) for row in rows])[order]
    col_idx = np.cumsum(run_starts(entries[order])) - 1
    col_counts = np.bincount(col_idx)
    is_dense = col_counts > max(1, num_rows * _DENSITY_THRESHOLD)

    sparse_overlaps = np.zeros(num_rows * num_rows, np.int64)
    for pairs in _iter_sparse_column_pairs(
        row_idx[~is_dense[col_idx]], col_counts[~is_dense], num_rows
    ):
        sparse_overlaps += np.bincount(pairs, minlength=len(sparse_overlaps))
    overlaps = sparse_overlaps.reshape(num_rows, num_rows)
    overlaps = overlaps + overlaps.T

    row_idx = row_idx[is_dense[col_idx]]
    col_idx = spread(col_counts[is_dense])[0]
    panel_width = max(1, _PANEL_CELLS // num_rows)
    for first_col in range(0, int(is_dense.sum()), panel_width):
        start, stop = np.searchsorted(col_idx, [first_col, first_col + panel_width])
        panel = np.zeros((num_rows, col_idx[stop - 1] - first_col + 1), np.float32)
        panel[row_idx[start:stop], col_idx[start:stop] - first_col] = 1
        overlaps += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def _iter_sparse_column_pairs(
    row_idx: np.ndarray, col_counts: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """Yield the flat overlap matrix indices to increment, for entries 1, 2, ... positions apart in a sparse column."""
    col_idx, position = spread(col_counts)
    remaining = col_counts[col_idx] - position - 1
    entries = np.flatnonzero(remaining)
    for offset in range(1, col_counts.max(initial=0)):
        yield row_idx[entries] * count + row_idx[entries + offset]
        entries = entries[remaining[entries] > offset]
