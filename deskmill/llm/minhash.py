"""Near-duplicate document clustering using MinHash with LSH banding.

Documents with identical shingle sets are first deduplicated to one set. Sets whose signatures match in a band share a
bucket, and any two sets in a bucket must end up either connected or compared. This takes two passes and never
materializes the candidate pairs:

1. Compare every set with the *pivot* of each of its buckets, the member that shares buckets with the most other sets.
   This resolves a cluster of near duplicates of any size in linear time.
2. In each unresolved bucket, compare the sets outside the pivot's group with all the others.

Both passes compare sets in *tiles* of bounded size, which only emit links between sets that are not yet connected.
Sizes are sums of *weights*, so a long document counts as the number of short ones that would use the same memory.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.llm.components import connected_components
from deskmill.llm.frames import (
    Batches,
    join_results,
    select_valid_texts,
    map_batches,
    store,
    text_hash,
    get_batch_texts,
    with_batch_columns,
)
from deskmill.llm.signatures import TileMember, MinHash
from deskmill.operators.joins import lookup

SHINGLES_PER_WEIGHT = 2048

_LINKS_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_sets: int = 512
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Each input row yields ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two documents are linked if the Jaccard similarity of
    their shingle sets meets the scheme's threshold, and every link is verified on the full sets. A tile holds at most
    about ``2 * tile_sets`` sets, and proportionally fewer if they exceed ``SHINGLES_PER_WEIGHT`` shingles. Neither
    setting affects the result.

    A text with no words has an empty set and is never linked. A row with a null id is never linked either, has no
    component and is kept. Rows that share an id form a single node with the links of all their texts.
    """
    signatures = store(_compute_signatures(docs, scheme))
    linkable = signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight")
    representative = F.min(F.struct("doc_id", "text_hash", "signature", weight)).alias(
        "first"
    )
    deduplicated = (
        linkable.groupBy("digest")
        .agg(representative, F.count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )
    sets = store(deduplicated.withColumn("set_id", F.xxhash64("digest")))
    duplicated_sets = sets.where(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("right_id")
    )
    exact_links = linkable.join(duplicated_sets, "digest").select(
        F.col("doc_id").alias("left_id"), "right_id"
    )

    components = connected_components(
        exact_links.unionByName(
            _find_near_duplicate_links(docs, sets, scheme, tile_sets)
        )
    )
    return signatures.join(
        components, F.col("doc_id").eqNullSafe(F.col("node")), "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and all ungrouped rows."""
    duplicate_ids = (
        near_duplicate_groups(docs, scheme)
        .where(~F.col("kept"))
        .select("doc_id", "kept")
        .distinct()
    )
    rows = docs.select("doc_id", F.struct("*").alias("document"))
    return (
        join_results(rows, duplicate_ids)
        .where(F.col("kept").isNull())
        .select("document.*")
    )


def _compute_signatures(docs: DataFrame, scheme: MinHash) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> list[list]:
        sets = list(scheme.shingle_sets(get_batch_texts(batch)))
        return [
            list(map(func, sets))
            for func in (len, xxhash.xxh3_128_digest, scheme.signature)
        ]

    texts = docs.select(
        F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text"
    )
    return with_batch_columns(
        texts,
        compute_batch_signatures,
        "n_shingles long, digest binary, signature binary",
    ).drop("text")


def _find_near_duplicate_links(
    docs: DataFrame, sets: DataFrame, scheme: MinHash, tile_sets: int
) -> DataFrame:
    members = store(_with_pivots(store(_find_shared_buckets(sets, scheme))))
    candidate_sets = sets.join(members, "set_id", "semi").select(
        "doc_id", "text_hash", "set_id", "signature"
    )
    candidate_texts = select_valid_texts(docs).join(
        candidate_sets.hint("shuffle_hash"), ["doc_id", "text_hash"]
    )
    contents = store(candidate_texts.drop("text_hash").distinct())

    pivot_links = store(
        _compare(_build_pivot_tiles(members, tile_sets), contents, scheme)
    )
    unresolved = store(_select_unresolved_members(_label_members(members, pivot_links)))
    oversized_bucket_sets = unresolved.where(F.col("size") > tile_sets).select("set_id")
    if not oversized_bucket_sets.isEmpty():
        isolated_sets = _find_isolated_sets(
            contents.join(oversized_bucket_sets, "set_id", "semi"), scheme
        ).withColumn("crowded", F.lit(True))
        flagged_members = unresolved.withColumn("crowded", F.col("size") > tile_sets)
        unresolved = store(
            _select_unresolved_members(
                store(
                    flagged_members.join(isolated_sets, ["set_id", "crowded"], "anti")
                )
            )
        )
    remaining_links = _compare(
        _build_unresolved_tiles(unresolved, tile_sets), contents, scheme
    )
    return pivot_links.unionByName(remaining_links).select("left_id", "right_id")


def _find_shared_buckets(sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Return ``bucket``, ``set_id``, set ``weight`` and bucket ``size`` for LSH buckets with at least two sets."""
    band_bytes = 4 * scheme.band_minima
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(scheme.bands)
    )
    banded = sets.select(
        "set_id", "weight", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    bucket_sizes = banded.groupBy("bucket").agg(
        F.count("*").alias("sets"), F.sum("weight").alias("size")
    )
    return lookup(
        banded, bucket_sizes.where(F.col("sets") > 1).drop("sets"), ["bucket"], "inner"
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` and its ``reach``, the total size of all buckets that contain the pivot."""
    members_with_reach = members.withColumn(
        "reach", F.sum("size").over(Window.partitionBy("set_id"))
    )
    pivots = members_with_reach.groupBy("bucket").agg(
        F.max(F.struct("reach", F.col("set_id").alias("pivot"))).alias("best")
    )
    return lookup(
        members.drop("size"), pivots.select("bucket", "best.*"), ["bucket"], "inner"
    )


def _num_splits(count: str, tile_sets: int) -> Column:
    return F.ceil(F.col(count) / tile_sets)


def _split_index(count: str, tile_sets: int) -> Column:
    return F.pmod("set_id", _num_splits(count, tile_sets))


def _build_pivot_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Split each pivot's candidates into as many tiles as its ``reach`` requires, with the pivot as the probe."""
    tile = F.xxhash64("pivot", _split_index("reach", tile_sets)).alias("tile")
    candidates = members.where(F.col("set_id") != F.col("pivot"))
    assignments = candidates.select(
        tile, "pivot", F.explode(F.array("set_id", "pivot")).alias("set_id")
    )
    return assignments.withColumns(
        {"label": F.col("set_id"), "probe": F.col("set_id") == F.col("pivot")}
    )


def _label_members(members: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Label each non-pivot member with the most-linked pivot it links to, or with its own id if there is none."""
    links_with_counts = lookup(
        pivot_links, pivot_links.groupBy("probe_set").count(), ["probe_set"], "inner"
    )
    labels = store(
        links_with_counts.groupBy("set_id").agg(
            F.max(F.struct("count", "probe_set"))["probe_set"].alias("label")
        )
    )
    label = F.coalesce("label", "set_id")
    is_outside_pivot_group = label != F.coalesce("pivot_label", "pivot")
    return (
        members.where(F.col("set_id") != F.col("pivot"))
        .join(labels.toDF("pivot", "pivot_label"), "pivot", "left")
        .join(labels, "set_id", "left")
        .select(
            "bucket",
            "set_id",
            "weight",
            label.alias("label"),
            is_outside_pivot_group.alias("outsider"),
        )
    )


def _select_unresolved_members(labelled: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one label, deduplicating buckets that have the same members."""
    bucket_stats = labelled.groupBy("bucket").agg(
        F.sum("weight").alias("size"),
        F.sum(F.when(F.col("outsider"), F.col("weight")).otherwise(0)).alias(
            "outsiders"
        ),
        F.bit_xor("set_id").alias("membership"),
        (F.min("label") != F.max("label")).alias("mixed"),
    )
    distinct_buckets = (
        bucket_stats.where("mixed")
        .groupBy("membership", "size", "outsiders")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = labelled.select("bucket", "set_id", "weight", "label", "outsider")
    return members.join(distinct_buckets.drop("membership"), "bucket")


def _find_isolated_sets(contents: DataFrame, scheme: MinHash) -> DataFrame:
    """Return the sets with too many unshared shingles to meet the similarity threshold with any other set.

    Such sets cause oversized buckets when many otherwise different documents share one passage.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            sets = list(scheme.shingle_sets(get_batch_texts(batch)))
            sizes = np.array([len(shingles) for shingles in sets])
            ids, shingles = batch["set_id"].to_numpy().repeat(sizes), np.concatenate(
                sets
            ).view(np.int64)
            yield pa.record_batch(
                {"set_id": ids, "size": sizes.repeat(sizes), "shingle": shingles}
            )

    shingles = map_batches(
        contents.select("set_id", "text"),
        explode_shingles,
        "set_id long, size long, shingle long",
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*"), F.min("set_id"), F.min("size")
    )
    unshared_shingles = shingle_counts.toDF(
        "shingle", "holders", "set_id", "size"
    ).where(F.col("holders") == 1)
    unshared_counts = unshared_shingles.groupBy("set_id", "size").count()
    return unshared_counts.where(
        100 * (F.col("size") - F.col("count")) < scheme.min_percent * F.col("size")
    ).select("set_id")


def _build_unresolved_tiles(unresolved: DataFrame, tile_sets: int) -> DataFrame:
    """Build a tile grid per bucket, splitting ``outsider`` sets (the probes) by row and all members by column."""

    def assign_tiles(
        members: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        assignments = members.select(
            "bucket", "set_id", "label", row.alias("row"), column.alias("column")
        )
        return assignments.withColumns(
            {"tile": F.xxhash64("bucket", "row", "column"), "probe": F.lit(is_probe)}
        )

    def explode_splits(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), _num_splits(count, tile_sets) - 1))

    probes = assign_tiles(
        unresolved.where("outsider"),
        _split_index("outsiders", tile_sets),
        explode_splits("size"),
        True,
    )
    return probes.unionByName(
        assign_tiles(
            unresolved,
            explode_splits("outsiders"),
            _split_index("size", tile_sets),
            False,
        )
    )


def _compare(seats: DataFrame, contents: DataFrame, scheme: MinHash) -> DataFrame:
    """Compare the sets that ``seats`` assigns to each tile, and return the links with their set and document ids."""
    column_names = ["set_id", "probe_set", "left_id", "right_id"]

    def iter_tile_members(batches: Batches) -> Iterator[tuple[int, TileMember]]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in TileMember._fields[:-1])
            yield from zip(
                batch["tile"].to_pylist(),
                map(TileMember, *columns, scheme.shingle_sets(get_batch_texts(batch))),
            )

    def find_links(batches: Batches) -> Batches:
        tiles = (
            [member for _, member in tile]
            for _, tile in groupby(iter_tile_members(batches), lambda item: item[0])
        )
        links = (pair for tile in tiles for pair in scheme.spanning_links(tile))
        rows = (
            (member.set_id, probe.set_id, member.doc_id, probe.doc_id)
            for member, probe in links
        )
        for chunk in batched(rows, _LINKS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), names=column_names)

    unique_assignments = seats.groupBy("tile", "set_id", "label").agg(
        F.bool_or("probe").alias("probe")
    )
    tile_contents = (
        unique_assignments.join(contents, "set_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "set_id")
    )
    return map_batches(
        tile_contents, find_links, ", ".join(f"{name} long" for name in column_names)
    )
