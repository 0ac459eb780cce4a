"""Exact n-gram Jaccard self-join, computed as a blocked product of the incidence matrix with its transpose.

Two sets match if their overlap reaches a threshold derived from their sizes. With shingles sorted rarest first, the
first shared shingle must occur early enough in both sets to reach that threshold (prefix filtering). Only these
*prefix* entries determine which rows are multiplied:

1. Rows are clustered by the most representative row of their prefix shingles, the cluster's ``head``. Each cluster is
   split into blocks, and each block is multiplied with itself and the head. This connects any number of
   near-duplicates in linear time.
2. A prefix shingle whose rows still span several components and blocks is unresolved. For each such shingle, the blocks
   of the rows outside its largest component are multiplied with the blocks of all its rows, subject to the size filter.

Each product keeps only a spanning forest of its matches, so a component is never expanded into all its pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.components import connected_components
from deskmill.llm.frames import Batches, map_batches, store
from deskmill.llm.incidence import build_incidence_matrix, overlap_counts
from deskmill.operators.joins import lookup

# Number of shingles per unit of row weight, used to size blocks.
SHINGLES_PER_WEIGHT = 1024

# Small tiles are batched into one multiplication until they reach this many rows.
_ROWS_PER_TILE_BATCH = 128
_LINK_COLUMNS = ["left_id", "right_id", "n_common", "n_union"]


class JaccardJoinResult(NamedTuple):
    """``groups`` has each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    ``links`` has ``left_id``, ``right_id``, ``n_common`` and ``n_union`` for enough links to connect every component.
    """

    groups: DataFrame
    links: DataFrame


class _Row(NamedTuple):
    tile: int
    doc_id: int
    size: int
    shingles: np.ndarray


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_rows: int = 512,
) -> JaccardJoinResult:
    """Link and group documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lower-cased, and shingles are compared as 64-bit hashes. A text with too
    few words forms one shingle, and long texts are not truncated. The groups do not depend on ``block_rows``.

    A text that is null or has no words has an empty set and is never linked. A row with a null id is never linked
    either, and has no component. Rows with the same id form one node with the links of all their texts, and each row
    is returned. Other columns are ignored, and empty input gives empty results.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError(f"the similarity must be 1 to 100 per cent, not {min_percent}")
    members, sets, rows = build_incidence_matrix(docs, shingle_words, min_percent)
    prefix_entries = store(_select_prefix_entries(rows, min_percent))
    clusters = prefix_entries.groupBy("set_id", "doc_id", "weight").agg(
        F.max("typical")["set_id"].alias("head")
    )
    blocked_sets = store(_assign_blocks(store(clusters), ["head"], block_rows))

    diagonal_tiles = blocked_sets.select(
        F.col("block").alias("tile"),
        F.explode(F.array("set_id", "head")).alias("set_id"),
    )
    intra_block_links = store(_multiply(diagonal_tiles, rows, min_percent))
    initial_components = connected_components(intra_block_links)
    cross_block_links = store(
        _multiply(
            _build_candidate_tiles(
                prefix_entries, blocked_sets, initial_components, block_rows
            ),
            rows,
            min_percent,
        )
    )

    members_with_sets = lookup(
        members,
        sets.withColumnRenamed("doc_id", "right_id"),
        ["set_id", "size"],
        "inner",
    )
    duplicate_links = members_with_sets.where(
        F.col("doc_id") != F.col("right_id")
    ).select("doc_id", "right_id", "size", "size")
    additional_links = cross_block_links.union(duplicate_links)
    components = connected_components(
        additional_links.select("left_id", "right_id").union(initial_components)
    )
    labelled = lookup(members, components, {"node": "doc_id"})
    component = F.coalesce("component", "doc_id").alias("component_id")
    return JaccardJoinResult(
        labelled.select("doc_id", F.col("size").alias("n_shingles"), component),
        intra_block_links.union(additional_links),
    )


def _select_prefix_entries(rows: DataFrame, min_percent: int) -> DataFrame:
    """Select the entries that could be the first shared shingle of a matching pair.

    ``typical`` is the shingle's representative row. ``reach`` is the largest set size that the row can still match
    using only its shingles from that entry on.
    """
    shared_count = F.size("shingles").cast("long")
    size = F.col("size")
    max_position = F.floor((100 * shared_count - min_percent * size) / 100)
    entries = rows.select(
        "set_id",
        "doc_id",
        "size",
        shared_count.alias("shared"),
        F.slice("shingles", 1, (max_position + 1).cast("int")).alias("leading"),
    ).select(
        "set_id",
        "doc_id",
        "size",
        "shared",
        F.posexplode("leading").alias("place", "shingle"),
    )
    max_match_size = (
        F.floor((F.col("shared") - F.col("place")) * (100 + min_percent) / min_percent)
        - size
    )
    bounded_entries = entries.withColumns(
        {
            "reach": max_match_size,
            "weight": F.ceil(F.col("shared") / SHINGLES_PER_WEIGHT),
        }
    )
    shingle_stats = bounded_entries.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.max(F.struct((F.col("shared") / size).alias("share"), "set_id")).alias(
            "typical"
        ),
        *_size_bounds(),
    )
    candidates = lookup(
        bounded_entries,
        shingle_stats.where(F.col("holders") > 1),
        ["shingle"],
        "inner",
        where=_passes_size_filter(),
    )
    return candidates.select(
        "shingle", "set_id", "doc_id", "size", "reach", "weight", "typical"
    )


def _size_bounds() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _passes_size_filter() -> Column:
    return (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )


def _assign_blocks(sets: DataFrame, keys: list[str], block_rows: int) -> DataFrame:
    """Hash-partition each key's sets into a number of blocks proportional to their total weight."""
    block_counts = sets.groupBy(*keys).agg(
        F.ceil(F.sum("weight") / block_rows).alias("parts")
    )
    return (
        lookup(sets, block_counts, keys)
        .withColumn("block", F.xxhash64(*keys, F.pmod("set_id", "parts")))
        .drop("parts")
    )


def _build_candidate_tiles(
    prefix_entries: DataFrame,
    blocked_sets: DataFrame,
    components: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Build a ``tile`` for each candidate block pair sharing an unresolved shingle, with rows for the sets involved.

    A cluster's outliers (``stray``: sets outside a shingle's largest component) first get their own blocks, so that a
    few outliers in every block do not force all blocks to be paired.
    """
    labelled = lookup(blocked_sets, components, {"node": "doc_id"}).withColumn(
        "group", F.coalesce("component", "doc_id")
    )
    sets = labelled.select(
        "set_id", "head", "group", F.col("block").alias("first_block")
    )
    entries = prefix_entries.select(
        "shingle", "set_id", "size", "reach", "weight"
    ).join(sets, "set_id")
    component_stats = entries.groupBy("shingle", "group").agg(
        F.count("*").alias("rows"),
        F.min("first_block").alias("least"),
        F.max("first_block").alias("greatest"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("rows", "group"))["group"].alias("largest"),
        ((F.count("*") > 1) & (F.min("least") < F.max("greatest"))).alias("open"),
    )
    unresolved = lookup(entries, shingle_stats.where("open"), ["shingle"], "inner")
    unresolved = store(
        unresolved.withColumn("stray", F.col("group") != F.col("largest"))
    )
    unresolved_sets = unresolved.groupBy("set_id", "head", "weight").agg(
        F.bool_or("stray").alias("stray")
    )
    blocks = store(
        _assign_blocks(unresolved_sets, ["head", "stray"], block_rows).select(
            "set_id", "block"
        )
    )
    blocked_entries = unresolved.join(blocks, "set_id")

    def assign_tiles(probe_entries: DataFrame, target_entries: DataFrame) -> DataFrame:
        target_bounds = target_entries.groupBy(
            "shingle", F.col("block").alias("host")
        ).agg(*_size_bounds())
        candidates = lookup(
            probe_entries,
            target_bounds,
            ["shingle"],
            "inner",
            where=_passes_size_filter(),
        )
        return candidates.select(
            F.xxhash64(F.least("block", "host"), F.greatest("block", "host")).alias(
                "tile"
            ),
            "set_id",
        )

    return assign_tiles(blocked_entries.where("stray"), blocked_entries).union(
        assign_tiles(blocked_entries, blocked_entries.where("stray"))
    )


def _multiply(seats: DataFrame, rows: DataFrame, min_percent: int) -> DataFrame:
    """Partition rows by their ``tile`` in ``seats``, count overlaps, and keep a spanning forest of the matches."""

    def iter_rows(batches: Batches) -> Iterator[_Row]:
        for batch in batches:
            shingles = (
                row_shingles.values.to_numpy() for row_shingles in batch["shingles"]
            )
            yield from map(
                _Row, *(batch[name].to_pylist() for name in _Row._fields[:-1]), shingles
            )

    def find_links(batches: Batches) -> Batches:
        for block in _batch_tiles(iter_rows(batches)):
            ids = np.array([row.doc_id for row in block])
            sizes = np.array([row.size for row in block])
            overlaps = overlap_counts([row.shingles for row in block])
            left, right = _spanning_forest(
                (100 + min_percent) * overlaps
                >= min_percent * np.add.outer(sizes, sizes)
            )
            n_common = overlaps[left, right]
            yield pa.record_batch(
                [
                    ids[left],
                    ids[right],
                    n_common,
                    sizes[left] + sizes[right] - n_common,
                ],
                _LINK_COLUMNS,
            )

    tile_rows = (
        lookup(seats.distinct(), rows, ["set_id"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    links = map_batches(
        tile_rows, find_links, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    )
    return links.where(F.col("left_id") != F.col("right_id"))


def _batch_tiles(rows: Iterable[_Row]) -> Iterator[list[_Row]]:
    """Yield batches of whole tiles, combining small ones. Links found across tiles in a batch are also valid."""
    block, weight = [], 0
    for _, tile in groupby(rows, lambda row: row.tile):
        for row in tile:
            block.append(row)
            weight += 1 + len(row.shingles) // SHINGLES_PER_WEIGHT
        if weight >= _ROWS_PER_TILE_BATCH:
            yield block
            block, weight = [], 0
    if block:
        yield block


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the child and parent indices of a breadth-first spanning forest of a symmetric adjacency matrix."""
    parents = np.full(len(adjacency), -1)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            frontier_edges = adjacency[frontier] & unvisited
            neighbours = np.flatnonzero(frontier_edges.any(axis=0))
            parents[neighbours] = frontier[frontier_edges[:, neighbours].argmax(axis=0)]
            frontier = neighbours
    children = np.flatnonzero(parents >= 0)
    return children, parents[children]
