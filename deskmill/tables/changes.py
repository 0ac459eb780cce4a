"""Merge-on-read for tables where keyed changes are appended without removing the superseded rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ID of the load that wrote the row, derived from its folder name.
LOAD_ID_COLUMN = "load_id"
# True on tombstone rows, which only mark the earlier rows for their key as deleted.
TOMBSTONE_COLUMN = "_removed"
# Fingerprint of an event's key, or of an updatable row's values, used for comparison in later merges.
FINGERPRINT_COLUMN = "_fingerprint"


def get_latest_records(
    df: DataFrame,
    changes: DataFrame,
    key_columns: Sequence[str],
    load_ids: Sequence[str],
) -> DataFrame:
    """Drop tombstones and rows superseded by a later load in ``load_ids`` (oldest first). Key matching is null-safe.

    Only the keys of ``changes`` are read. When they are few enough, Spark broadcasts them and ``df`` is not shuffled.
    """
    latest_load = F.max_by(
        LOAD_ID_COLUMN, F.array_position(F.lit(list(load_ids)), F.col(LOAD_ID_COLUMN))
    ).alias("_last_load")
    changed_keys = changes.groupBy(
        *(F.col(name).alias(f"_changed_{name}") for name in key_columns)
    ).agg(latest_load)
    key_conditions = (
        F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in key_columns
    )
    current = df.join(
        changed_keys,
        [*key_conditions, F.col(LOAD_ID_COLUMN) != F.col("_last_load")],
        "left_anti",
    )
    return current.where(F.isnull(TOMBSTONE_COLUMN)).drop(
        LOAD_ID_COLUMN, TOMBSTONE_COLUMN
    )
