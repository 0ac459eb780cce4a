"""Tests for SCD Type 2 history and surrogate keys."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.operators.dimensions import (
    UNKNOWN_KEY,
    Dimension,
    build_fact,
    extend_dimension,
)
from deskmill.operators.history import CHANGED, NEW, RETURNING, Scd2Config, apply_scd2
from tests.support.frames import column, create_df, on, rows

MONTHS = [date(2026, month, 1) for month in range(1, 6)]
VERSIONING = Scd2Config("key", tracked=["segment"])


def snapshots(*segments: str | None) -> DataFrame:
    """Build monthly segment snapshots for a single key. Pass 'absent' to omit the key from that month."""
    records = (
        ("k", month, segment)
        for month, segment in zip(MONTHS, segments, strict=True)
        if segment != "absent"
    )
    return create_df("key string, snapshot_date date, segment string", *records)


def test_scd2_detects_change_after_null_value():
    history_df = apply_scd2(
        None, snapshots("a", None, "A ", "b", "b"), MONTHS, VERSIONING
    )
    assert rows(history_df) == [
        ("k", MONTHS[0], on("2026-03-31"), NEW, "a"),
        ("k", MONTHS[3], None, CHANGED, "b"),
    ]


def test_null_safe_scd2_treats_nulls_as_changes():
    null_safe_config = Scd2Config("key", ["segment"], null_safe=True)
    history_df = apply_scd2(
        None, snapshots("a", None, None, "a", "a"), MONTHS, null_safe_config
    )
    assert column(history_df, "valid_from") == [MONTHS[0], MONTHS[1], MONTHS[3]]


@pytest.mark.parametrize("cut", [1, 2, 4])
def test_incremental_scd2_matches_full_load(cut):
    snapshots_df = snapshots("a", "absent", "a", "b", "absent")
    initial_df = apply_scd2(
        None,
        snapshots_df.where(F.col("snapshot_date") < MONTHS[cut]),
        MONTHS[:cut],
        VERSIONING,
    )
    merged_df = apply_scd2(
        initial_df,
        snapshots_df.where(F.col("snapshot_date") >= MONTHS[cut]),
        MONTHS[cut:],
        VERSIONING,
    )
    assert rows(merged_df, "valid_from", "valid_to", "opened_as") == [
        (MONTHS[0], on("2026-01-31"), NEW),
        (MONTHS[2], on("2026-03-31"), RETURNING),
        (MONTHS[3], on("2026-04-30"), CHANGED),
    ]


def test_surrogate_keys_are_stable_when_members_are_added(warehouse):
    unit_dim = Dimension(warehouse.table("units"), "unit", "unit_key")
    extend_dimension(
        unit_dim, create_df("unit string", ("m",), (" ",), (None,)), seeds=["seed"]
    )
    keys_before = dict(rows(unit_dim.table.read()))
    extend_dimension(unit_dim, create_df("unit string", ("a",), ("m",), ("z",)))
    keys_after = dict(rows(unit_dim.table.read()))
    assert keys_after.keys() == {"", "a", "m", "seed", "z"}
    assert (
        keys_before.items() <= keys_after.items() and len(set(keys_after.values())) == 5
    )
    assert column(
        build_fact(create_df("unit string", ("m",), (None,)), [unit_dim]), "unit_key"
    ) == [UNKNOWN_KEY, keys_after["m"]]
