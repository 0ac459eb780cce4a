"""Lookup joins that enrich a DataFrame while preserving its row count."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, all_of, as_column, filled, recode
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.tables.scratch import materialize

# Join keys: column names shared by both sides, or a mapping from lookup table columns to left-side expressions.
Keys = Sequence[str] | Mapping[str, ColumnLike]
# ``lookup``, or an alternative join strategy that produces the same result.
Lookup = Callable[[DataFrame, DataFrame, Keys], DataFrame]


def key_expressions(on: Keys) -> dict[str, Column]:
    """Map each key column of the lookup table to its left-side expression."""
    return {
        name: as_column(on[name] if isinstance(on, Mapping) else name) for name in on
    }


def key_columns(on: Keys) -> list[Column]:
    """Return the left-side join keys, aliased to the lookup table's column names."""
    return [key.alias(name) for name, key in key_expressions(on).items()]


def _force_shuffle_key(key: ColumnLike) -> Column:
    """Wrap a join key in a no-op expression so Spark cannot reuse upstream partitioning.

    Adaptive query execution (AQE) splits a hot key only when both sides of a join come directly
    from a shuffle. A side that was just grouped by the key would reuse that partitioning, sending
    all rows of the hot key to a single task.
    """
    return F.greatest(key, F.lit(None))


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, adding its non-key columns.

    Spark broadcasts the table if it is small at runtime, and otherwise splits hot keys, including
    null, across tasks. ``where`` is an additional join condition that may reference both sides.
    """
    keys = key_expressions(on)
    left_keys = {
        f"_probe_{name}": _force_shuffle_key(key) for name, key in keys.items()
    }
    right_keys = {f"_entry_{name}": _force_shuffle_key(name) for name in keys}
    conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in zip(left_keys, right_keys, strict=True)
    ]
    if where is not None:
        conditions.append(where)
    joined = df.withColumns(left_keys).join(
        table.withColumns(right_keys).drop(*keys), conditions, how
    )
    return joined.drop(*left_keys, *right_keys)


def lookup_first(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    order_by: Sequence[ColumnLike],
    *columns: str,
    join: Lookup = lookup,
) -> DataFrame:
    """Add ``columns`` from the first matching row of a lookup table that may have duplicate keys."""
    return join(
        df, deduplicate_by_key(table, list(on), order_by).select(*on, *columns), on
    )


def semi_join(
    df: DataFrame, other: DataFrame, on: Keys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(df, other.select(*on).distinct(), on, "left_semi", null_safe)


def anti_join(
    df: DataFrame, other: DataFrame, on: Keys, null_safe: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``other``. Unlike SQL NOT IN, a null there does not empty the result."""
    return lookup(df, other.select(*on).distinct(), on, "left_anti", null_safe)


def flag_membership(
    df: DataFrame, other: DataFrame, on: Keys, output_col: str, join: Lookup = lookup
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    return join(
        df, other.select(*on).distinct().withColumn(output_col, F.lit(True)), on
    ).fillna(False, [output_col])


def update_from(
    df: DataFrame,
    table: DataFrame,
    on: Keys,
    order_by: Sequence[ColumnLike],
    assignments: Mapping[str, ColumnLike],
) -> DataFrame:
    """Update columns from the first matching row, keeping the old value if unmatched or if the new one is null."""
    updates = table.withColumns(
        {f"_new_{name}": as_column(value) for name, value in assignments.items()}
    )
    temp_columns = [f"_new_{name}" for name in assignments]
    joined = lookup_first(df, updates, on, order_by, *temp_columns)
    return joined.withColumns(
        {name: F.coalesce(f"_new_{name}", name) for name in assignments}
    ).drop(*temp_columns)


def keep_latest_batch(df: DataFrame, keys: Sequence[str], batch_col: str) -> DataFrame:
    """Keep all rows of each key's latest batch, avoiding a ranking window that would send them to a single task.

    The latest batch IDs are materialized first, so Spark knows their size and can broadcast them if they are few.
    """
    latest_batches = materialize(
        df.groupBy(*keys).agg(F.max(batch_col).alias(batch_col))
    )
    return lookup(df, latest_batches, [*keys, batch_col], "left_semi")


def join_valid_at(
    df: DataFrame, history: DataFrame, on: Keys, day: Column
) -> DataFrame:
    """Join the version valid on ``day``, between ``valid_from`` and ``valid_to`` inclusive.

    A null ``valid_to`` is open-ended. The validity ranges of a key must not overlap.
    """
    is_valid = (F.col("valid_from") <= F.col("_day")) & (
        F.isnull("valid_to") | (F.col("_day") <= F.col("valid_to"))
    )
    return lookup(df.withColumn("_day", day), history, on, where=is_valid).drop(
        "_day", "valid_from", "valid_to"
    )


def join_asof(
    df: DataFrame, snapshots: DataFrame, on: Keys, day: Column, snapshot_day: str
) -> DataFrame:
    """Join each row to its key's latest snapshot on or before ``day``. Expects one snapshot per key and day.

    Only distinct (key, day) pairs are sorted, so even a hot key's window is bounded by the number
    of calendar days. The matched snapshots are then attached to the rows with an equi-join.
    """
    keys = key_expressions(on)
    join_keys = {**keys, "_day": day}
    distinct_keys = df.select(*key_columns(join_keys)).dropna().distinct()
    payload = F.struct(*(name for name in snapshots.columns if name not in keys)).alias(
        "_snapshot"
    )
    keyed_snapshots = snapshots.select(
        *keys, F.col(snapshot_day).alias("_day"), payload
    ).where(filled(*join_keys))
    window = (
        Window.partitionBy(*keys)
        .orderBy("_day", "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched_snapshots = (
        keyed_snapshots.unionByName(distinct_keys, allowMissingColumns=True)
        .withColumn("_asked", F.isnull("_snapshot"))
        .withColumn("_snapshot", F.last("_snapshot", ignorenulls=True).over(window))
        .where(F.col("_asked") & filled("_snapshot"))
    )
    return lookup(df, matched_snapshots.select(*join_keys, "_snapshot.*"), join_keys)


def join_latest_between(
    df: DataFrame,
    snapshots: DataFrame,
    on: Keys,
    first_day: Column,
    last_day: Column,
    snapshot_day: str,
) -> DataFrame:
    """Run ``join_asof`` at ``last_day``, ignoring snapshots older than each row's ``first_day``."""
    in_range = F.col(snapshot_day) >= first_day
    value_columns = [name for name in snapshots.columns if name not in on]
    joined = join_asof(df, snapshots, on, last_day, snapshot_day)
    return joined.withColumns(
        {name: F.when(in_range, F.col(name)) for name in value_columns}
    )


class MatchLevel(NamedTuple):
    """One level of a hierarchical lookup: the join keys (``on``) and filters on the lookup table (``among``)."""

    on: Keys
    among: Sequence[Column] = ()


def lookup_hierarchy(
    df: DataFrame,
    table: DataFrame,
    levels: Mapping[str, MatchLevel],
    order_by: Sequence[ColumnLike],
    *columns: str,
) -> DataFrame:
    """Add a struct column named after each level, holding ``columns`` from its first match, or null if unmatched."""
    for name, level in levels.items():
        candidates = table.where(all_of(level.among)).withColumn(
            name, F.struct(*columns)
        )
        df = lookup_first(df, candidates, level.on, order_by, name)
    return df


def join_any_key(
    df: DataFrame,
    table: DataFrame,
    keys: Mapping[str, Keys],
    order_by: Sequence[ColumnLike],
    *columns: str,
) -> DataFrame:
    """Add ``columns`` using the first labelled join key that matches, and record its label in ``matched_by``.

    Runs one equi-join per key, because an OR in the join condition would force a nested loop join.
    """
    levels = {
        f"_by_{position}": MatchLevel(on) for position, on in enumerate(keys.values())
    }
    label = recode(zip(map(F.isnotnull, levels), keys, strict=True))
    matched_values = {name: F.coalesce(*levels)[name] for name in columns}
    joined = lookup_hierarchy(df, table, levels, order_by, *columns)
    return joined.withColumns({"matched_by": label, **matched_values}).drop(*levels)


def join_exact_or_latest(
    df: DataFrame,
    history: DataFrame,
    on: Keys,
    period: Column,
    order_by: Sequence[ColumnLike],
    *columns: str,
) -> DataFrame:
    """Join the key's version for ``period`` (``matched_by`` is 'EXACT'), falling back to its latest ('LATEST')."""
    keys = {"EXACT": {**key_expressions(on), "period": period}, "LATEST": on}
    return join_any_key(df, history, keys, [F.desc("period"), *order_by], *columns)
