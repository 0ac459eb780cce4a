"""Load strategies for writing new rows to a warehouse table.

Reloads overwrite only the affected partitions. Merges by key are merge-on-read: rows are appended, readers take the
latest version of each key, and ``compact`` rewrites them later. Each load publishes atomically and is idempotent.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true
from deskmill.functions.times import within
from deskmill.operators.bloom import fingerprint, apply_bloom_filter
from deskmill.operators.joins import Keys, anti_join, semi_join, key_columns, lookup
from deskmill.periods import first_day, period_of_day
from deskmill.tables.changes import FINGERPRINT_COLUMN, LOAD_ID_COLUMN, TOMBSTONE_COLUMN
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Draft, Partition, Table


def replace_partitions(
    table: Table, rows: DataFrame, partitions: Collection[Partition]
) -> Draft:
    """Overwrite exactly the given month or day partitions, including those with no new rows."""
    if table.partition_by:
        in_partitions = F.col(table.partition_by).isin(
            [value for value in partitions if value is not None]
        )
        rows = rows.where(
            in_partitions | F.isnull(table.partition_by)
            if None in partitions
            else in_partitions
        )
    draft = table.stage(rows)
    table.publish(draft, lambda partition: partition in partitions)
    return draft


def make_reload_predicate(period: int) -> Callable[[Partition], bool]:
    """Return a predicate for the partitions to reload. The null partition has no period, so it is always reloaded."""
    return lambda partition: partition is None or partition >= period


def replace_from_period(table: Table, rows: DataFrame, period: int) -> Draft:
    """Overwrite all partitions from ``period`` onwards, including those with no new rows."""
    partition_col = F.col(table.partition_by)
    draft = table.stage(rows.where(partition_col.isNull() | (partition_col >= period)))
    table.publish(draft, make_reload_predicate(period))
    return draft


def read_range(
    table: Table, column: str, since: date | None, before: date | None
) -> DataFrame:
    """Read the rows whose ``column`` is in ``[since, before)``, scanning only the overlapping month partitions."""
    months = [
        period
        for period in table.partitions()
        if _period_overlaps_range(period, since, before)
    ]
    return table.read(only=months).where(within(column, since, before))


def _period_overlaps_range(
    period: int | None, since: date | None, before: date | None
) -> bool:
    if period is None:
        return since is None and before is None
    return (since is None or period >= period_of_day(since)) and (
        before is None or first_day(period) < before
    )


def stage_range(
    table: Table,
    rows: DataFrame,
    column: str,
    since: date | None,
    before: date | None,
    /,
    **metrics: Column,
) -> tuple[Draft, Callable[[Partition], bool]]:
    """Stage a ``replace_range`` for validation before publishing. Return the draft and its overwrite predicate."""
    in_range = within(column, since, before)
    partial_months = {
        period_of_day(bound)
        for bound in (since, before)
        if bound is not None and bound.day > 1
    }
    retained_rows = table.read(like=rows, only=partial_months).where(~in_range)

    def should_replace(period: int | None) -> bool:
        return _period_overlaps_range(period, since, before) or period in partial_months

    return (
        table.stage(rows.where(in_range).unionByName(retained_rows), **metrics),
        should_replace,
    )


def replace_range(
    table: Table,
    rows: DataFrame,
    /,
    column: str,
    since: date | None = None,
    before: date | None = None,
    **metrics: Column,
) -> Draft:
    """Overwrite the rows whose ``column`` is in ``[since, before)``, in a table partitioned by that column's month.

    Existing rows are read only for partially covered months. Rows with a null date are included
    only when the range is unbounded on both sides.
    """
    draft, should_replace = stage_range(table, rows, column, since, before, **metrics)
    table.publish(draft, should_replace)
    return draft


def replace_present_periods(
    table: Table,
    rows: DataFrame,
    group_by: Sequence[str] = (),
    delivered: DataFrame | None = None,
    retain_from: int | None = None,
) -> Draft:
    """Overwrite only the periods present in the input, separately for each value of the ``group_by`` columns.

    ``delivered`` lists those combinations explicitly, for when a delivery may have no rows left but
    must still replace the previous one. Periods before ``retain_from`` are purged in the same
    commit, unless nothing was delivered.
    """
    periods = set()
    if table.exists():
        keys = [table.partition_by, *group_by]
        replaced_keys = materialize(
            (rows if delivered is None else delivered).select(*keys).distinct()
        )
        periods = table.partitions_of(replaced_keys)
        if not periods:
            return Draft(table.warehouse, rows.schema, [])
        if group_by:
            rows = rows.unionByName(
                anti_join(table.read(only=periods), replaced_keys, keys)
            )

    def should_replace(period: Partition) -> bool:
        return period in periods or (
            retain_from is not None and (period is None or period < retain_from)
        )

    draft = table.stage(rows)
    table.publish(draft, should_replace)
    return draft


def append_daily_snapshot(table: Table, rows: DataFrame, day: date) -> Draft:
    """Append rows to a history table as the snapshot for ``day``. A rerun overwrites that day's partition."""
    return replace_partitions(
        table, rows.withColumn(table.partition_by, F.lit(day)), {day}
    )


def publish_upserts(
    table: Table,
    draft: Draft,
    keys: Sequence[str],
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Publish a draft whose rows supersede existing rows with the same key. This is a metadata-only operation."""
    pending = table.pending_changes()
    if pending and table.marks()["key"] != list(keys):
        raise ValueError(
            f"table {table.name!r} must be compacted before it is merged into by another key"
        )
    if table.partitions():
        pending += draft.loads() - set(pending)
    table.publish(
        draft,
        lambda partition: False,
        {**(marks or {}), "key": list(keys), "changes": pending},
    )


def replace_by_key(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    marks: Mapping[str, Any] | None = None,
) -> Draft:
    """Replace each incoming key's existing rows with all its new rows, including duplicates. Matching is null-safe."""
    draft = table.stage(rows)
    publish_upserts(table, draft, keys, marks)
    return draft


def merge_by_key(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    partitions: Collection[Partition],
    marks: Mapping[str, Any] | None = None,
) -> Draft:
    """Within ``partitions``, replace the existing rows that share a key with ``rows`` with the output of ``merge_fn``.

    The merge may move a key's rows between those partitions or delete them; other partitions are unaffected.
    ``rows`` is read several times, so it should be materialized.
    """
    existing = table.read(like=rows, only=partitions)
    merge_keys = [*keys, table.partition_by]
    if not table.partitions() & set(partitions):
        return replace_by_key(table, merge_fn(existing), merge_keys, marks)
    matched = materialize(
        semi_join(apply_bloom_filter(existing, rows, keys), rows, keys, null_safe=True)
    )
    tombstones = matched.select(
        *merge_keys, F.lit(True).alias(TOMBSTONE_COLUMN)
    ).distinct()
    return replace_by_key(
        table,
        merge_fn(matched).unionByName(tombstones, allowMissingColumns=True),
        merge_keys,
        marks,
    )


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    version: str | None = None,
    marks: Mapping[str, Any] | None = None,
) -> dict[str, int]:
    """Update matching rows, even with nulls, and insert the rest. Return the inserted and updated row counts.

    ``rows`` must have unique, non-null keys. ``insert_only`` columns keep their existing value.
    A row whose ``version`` is lower than the existing one is ignored, so replaying old input is safe.
    Changes are detected by fingerprint, without reading the other stored columns, and only changed rows are written.
    Rows not written by an upsert have no fingerprint and are treated as changed.
    """
    incoming = rows.withColumn(
        FINGERPRINT_COLUMN, fingerprint(*sorted(set(rows.columns) - set(insert_only)))
    )
    if not table.partitions():
        changes = incoming.withColumn("_updated", F.lit(False))
    else:
        incoming = materialize(incoming)
        old = F.col("_old")
        old_struct = F.struct(
            *dict.fromkeys(filter(None, [FINGERPRINT_COLUMN, version, *insert_only]))
        ).alias("_old")
        existing = apply_bloom_filter(
            table.read(fingerprints=True).select(*keys, old_struct), incoming, keys
        )
        is_stale = is_true(F.col(version) < old[version]) if version else F.lit(False)
        joined = incoming.join(existing, list(keys), "left")
        preserved = {
            name: F.when(old.isNull(), F.col(name)).otherwise(old[name])
            for name in insert_only
        }
        changed = joined.where(
            ~is_stale & ~old[FINGERPRINT_COLUMN].eqNullSafe(F.col(FINGERPRINT_COLUMN))
        ).withColumns(preserved)
        changes = changed.select(*incoming.columns, old.isNotNull().alias("_updated"))
    draft = table.stage(
        changes, inserted=F.count_if(~F.col("_updated")), updated=F.count_if("_updated")
    )
    final_draft = replace(
        draft, folders=draft.folders if any(draft.figures.values()) else []
    )
    publish_upserts(table, final_draft.without("_updated"), keys, marks)
    return dict(draft.figures)


def compact(table: Table) -> set[Partition]:
    """Rewrite and return the partitions that contain pending changes or the rows they supersede."""
    if not (pending := table.pending_changes()):
        return set()
    published = table.published()
    keys = table.marks()["key"]
    with_load_ids = published.showing(f"{LOAD_ID_COLUMN} string").read()
    changes = with_load_ids.where(F.col(LOAD_ID_COLUMN).isin(pending))
    affected_rows = semi_join(
        apply_bloom_filter(with_load_ids, changes, keys), changes, keys, null_safe=True
    )
    partitions = table.partitions_of(affected_rows)
    draft = table.stage(table.read(only=partitions, fingerprints=True))
    table.publish(draft, lambda partition: partition in partitions, {"changes": []})
    return partitions


def filter_new_events(
    table: Table, rows: DataFrame, key: Keys, batch_col: str, comparable: Column
) -> DataFrame:
    """Return the rows to append in an insert-only merge: those whose key is not in the table or an earlier batch.

    Duplicates within a batch are kept. So is any row for which ``comparable`` is not true, unless
    the table has its key from the same or a later batch, which makes restarts idempotent.
    Keys are compared null-safely and must determine the partition. All batches are processed in one pass.

    A key fingerprint is added to each row. Later merges read it instead of the key, which may be a long
    string, and shuffle only the existing fingerprints that pass a Bloom filter built from the incoming ones.
    """
    key_hash = fingerprint(*key_columns(key))
    events = rows.withColumn(FINGERPRINT_COLUMN, key_hash)
    events_by_key = events.groupBy(
        FINGERPRINT_COLUMN, *filter(None, [table.partition_by])
    )
    batch_ranges = events_by_key.agg(
        F.min(batch_col).alias("_first"), F.max(batch_col).alias("_last")
    )
    if table.partitions():
        batch_ranges = materialize(batch_ranges)
        existing = table.read(only=table.partitions_of(batch_ranges), fingerprints=True)
        # The second scan skips files in which every row already has a fingerprint.
        backfilled = existing.where(F.isnull(FINGERPRINT_COLUMN)).withColumn(
            FINGERPRINT_COLUMN, key_hash
        )
        stored_keys = (
            existing.where(filled(FINGERPRINT_COLUMN))
            .union(backfilled)
            .select(FINGERPRINT_COLUMN, batch_col)
        )
        candidates = apply_bloom_filter(
            stored_keys, batch_ranges, [FINGERPRINT_COLUMN]
        ).groupBy(FINGERPRINT_COLUMN)
        key_stats = batch_ranges.join(
            candidates.agg(F.max(batch_col).alias("_stored")),
            FINGERPRINT_COLUMN,
            "left",
        )
    else:
        key_stats = batch_ranges.withColumn(
            "_stored", F.lit(None).cast(rows.schema[batch_col].dataType)
        )
    # Most keys occur only once, so join just the few duplicate keys back to the rows.
    duplicate_stats = key_stats.where(
        filled("_stored") | (F.col("_first") < F.col("_last"))
    )
    duplicates = materialize(
        duplicate_stats.select(FINGERPRINT_COLUMN, "_first", "_stored")
    )
    is_replay = F.col(batch_col) <= F.col("_stored")
    is_duplicate = comparable & (
        filled("_stored") | (F.col("_first") < F.col(batch_col))
    )
    return (
        lookup(events, duplicates, [FINGERPRINT_COLUMN])
        .where(~is_true(is_replay | is_duplicate))
        .select(*events.columns)
    )


def append_new_keys(table: Table, rows: DataFrame, keys: Sequence[str]) -> Draft:
    """Append the rows whose key is not yet in the table, leaving existing rows unchanged. Matching is null-safe."""
    return table.append(anti_join(rows, table.read(like=rows), keys, null_safe=True))


def refresh_late_attribute(
    table: Table, mapping: DataFrame, on: Keys, column: str
) -> int:
    """Backfill a column across all history from a mapping with one row per key. Return the changed row count.

    Values that no longer have a mapping are set to null. A first pass over just the key and that
    column finds the partitions with changes, and only those are rewritten.
    """
    joined = lookup(
        table.read(), mapping.select(*on, F.col(column).alias("_fresh")), on
    )
    changed = joined.where(~F.col(column).eqNullSafe(F.col("_fresh")))
    counts_by_partition = dict(
        changed.groupBy(table.partition_by or F.lit(None)).count().collect()
    )
    if counts_by_partition:
        updated = joined.withColumn(column, F.col("_fresh")).drop("_fresh")
        replace_partitions(table, updated, counts_by_partition.keys())
    return sum(counts_by_partition.values())


def split_reloaded_rows(
    rows: DataFrame, key: Keys, batch_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into each key's first batch, duplicates included, and later ones with ``first_<batch_col>`` added."""
    first_col = f"first_{batch_col}"
    key_stats = rows.groupBy(*key_columns(key)).agg(
        F.min(batch_col).alias(first_col), F.max(batch_col).alias("_last")
    )
    reloaded_keys = key_stats.where(F.col(first_col) < F.col("_last")).drop("_last")
    joined = lookup(rows, reloaded_keys, key, null_safe=True)
    is_reload = is_true(F.col(batch_col) > F.col(first_col))
    return joined.where(~is_reload).drop(first_col), joined.where(is_reload)
