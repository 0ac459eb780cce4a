"""Type 2 slowly changing dimensions (SCD2) maintained from full snapshots."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import any_of, filled, is_true, map_values, recode
from deskmill.functions.text import match_key
from deskmill.functions.times import to_period
from deskmill.operators.joins import flag_membership
from deskmill.tables.warehouse import Table

# Reasons for opening a version: the key is new, has reappeared after an absence, or has changed values.
NEW = "NUEVO"
RETURNING = "REINGRESO"
CHANGED = "MODIFICADO"

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Scd2Config:
    """SCD2 change detection settings. A change in a ``tracked`` column opens a new version for the ``key``.

    String comparisons ignore case and trailing spaces. A change to or from null is treated as missing
    data and ignored unless ``null_safe`` is set. ``overwritten`` columns always take the latest
    snapshot's value.
    """

    key: str
    tracked: Sequence[str]
    overwritten: Sequence[str] = ()
    null_safe: bool = False

    def differs(self, current_version: Column, snapshot_row: Column) -> Column:
        """Return whether a snapshot row differs from the current version in any tracked column."""

        def has_changed(old: Column, new: Column) -> Column:
            is_exact_match = old.eqNullSafe(new)
            return ~is_exact_match & F.coalesce(
                match_key(old) != match_key(new), F.lit(self.null_safe)
            )

        return any_of(
            has_changed(current_version[name], snapshot_row[name])
            for name in self.tracked
        )


def collect_snapshot_dates(
    snapshots: DataFrame, date_col: str = "snapshot_date"
) -> list[date]:
    """Return the sorted distinct snapshot dates. Collecting is safe, as there is at most one per day."""
    return sorted(row[0] for row in snapshots.select(date_col).distinct().collect())


def snapshot_date_asof(day: Column, dates: Sequence[date]) -> Column:
    """Return the latest of the sorted ``dates`` on or before ``day``, for use as an as-of join key."""
    return (
        recode([(day >= d, d) for d in reversed(dates)])
        if dates
        else F.lit(None).cast("date")
    )


def with_validity_range(
    snapshots: DataFrame, dates: Sequence[date], date_col: str = "snapshot_date"
) -> DataFrame:
    """Add ``valid_from`` and ``valid_to``. Each snapshot ends the day before the next; the last is open-ended."""
    end_dates = {day: next_date - _ONE_DAY for day, next_date in pairwise(dates)}
    valid_to = (
        map_values(date_col, end_dates) if end_dates else F.lit(None).cast("date")
    )
    return snapshots.withColumns({"valid_from": F.col(date_col), "valid_to": valid_to})


def apply_scd2(
    history: DataFrame | None,
    snapshots: DataFrame,
    dates: Sequence[date],
    config: Scd2Config,
) -> DataFrame:
    """Apply full snapshots to an SCD2 history. All ``dates`` must be later than those already applied.

    ``snapshots`` must have one row per key and ``snapshot_date``. Change detection depends on the
    version open at the time, so each key's rows are reduced in date order. This takes one shuffle
    for any number of snapshots, and each key's array is bounded by the number of snapshots.
    """
    value_cols = list(dict.fromkeys([*config.tracked, *config.overwritten]))
    fields = ["valid_from", "valid_to", "opened_as", *value_cols]
    records = with_validity_range(snapshots, dates).withColumn(
        "opened_as", F.lit(None).cast("string")
    )
    records = records.select(config.key, *fields)
    if history is not None:
        if not dates:
            return history
        records = records.unionByName(
            history.withColumn(
                "valid_to", F.coalesce("valid_to", F.lit(dates[0] - _ONE_DAY))
            )
        )

    def merge_row(versions: Column, row: Column) -> Column:
        latest = F.try_element_at(versions, F.lit(-1))
        change_type = recode(
            [
                (row["opened_as"].isNotNull(), row["opened_as"]),
                (latest.isNull(), NEW),
                (F.date_add(latest["valid_to"], 1) < row["valid_from"], RETURNING),
                (config.differs(latest, row), CHANGED),
            ]
        )
        update_cols = {"valid_to", *config.overwritten}
        extended = F.struct(
            *(
                (row if name in update_cols else latest)[name].alias(name)
                for name in fields
            )
        )
        prior_versions = F.slice(versions, 1, F.size(versions) - 1)
        with_new_version = F.array_append(
            versions, row.withField("opened_as", change_type)
        )
        return F.when(
            change_type.isNull(), F.array_append(prior_versions, extended)
        ).otherwise(with_new_version)

    timelines = records.groupBy(config.key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("timeline")
    )
    empty_versions = F.array().cast(
        timelines.schema["timeline"].dataType.simpleString()
    )
    return timelines.select(
        config.key, F.inline(F.aggregate("timeline", empty_versions, merge_row))
    )


def merge_scd2(
    table: Table,
    snapshots: DataFrame,
    dates: Sequence[date],
    config: Scd2Config,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Merge snapshots into an SCD2 table partitioned by the month of ``valid_to``.

    Only open versions are merged and rewritten. For closed versions, only the keys are read, to
    detect returning keys.
    """
    open_versions = (
        table.read(only={None}).drop(table.partition_by) if table.exists() else None
    )
    versions = apply_scd2(open_versions, snapshots, dates, config)
    if closed_partitions := table.partitions() - {None}:
        flagged = flag_membership(
            versions, table.read(only=closed_partitions), [config.key], "_was_here"
        )
        is_returning = F.col("_was_here") & (F.col("opened_as") == NEW)
        versions = flagged.withColumn(
            "opened_as", F.when(is_returning, RETURNING).otherwise(F.col("opened_as"))
        )
    staged = table.stage(
        versions.drop("_was_here").withColumn(table.partition_by, to_period("valid_to"))
    )
    table.publish(staged, lambda month: month is None, metadata)


def classify_membership(history: DataFrame, key: str, snapshot_date: date) -> DataFrame:
    """Classify each key as new, returning, changed, unchanged or removed as of ``snapshot_date``.

    Keys that were removed earlier and have not returned are omitted. ``previous_from`` and
    ``previous_to`` give the validity range of the key's last version that ended before that date.
    """
    is_expired = is_true(F.col("valid_to") < snapshot_date)
    summary = (
        history.where(F.col("valid_from") <= snapshot_date)
        .groupBy(key)
        .agg(
            F.max(
                F.when(F.col("valid_from") == snapshot_date, F.col("opened_as"))
            ).alias("opened_as"),
            F.bool_or(~is_expired).alias("present"),
            F.max(F.when(is_expired, F.col("valid_from"))).alias("previous_from"),
            F.max(F.when(is_expired, F.col("valid_to"))).alias("previous_to"),
        )
    )
    change_type = F.coalesce(
        map_values(
            "opened_as", {NEW: "new", RETURNING: "returning", CHANGED: "changed"}
        ),
        F.when(F.col("present"), "unchanged").when(
            F.col("previous_to") == snapshot_date - _ONE_DAY, "removed"
        ),
    )
    return summary.select(
        key, change_type.alias("movement"), "previous_from", "previous_to"
    ).where(filled("movement"))
