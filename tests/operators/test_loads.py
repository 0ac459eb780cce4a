"""Tests that each load strategy replaces the intended rows and leaves unrelated data files untouched."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import to_period
from deskmill.operators.loads import (
    compact,
    merge_by_key,
    refresh_late_attribute,
    replace_by_key,
    replace_from_period,
    replace_present_periods,
    replace_range,
    filter_new_events,
    upsert,
)
from deskmill.plans.intake.upkeep import compact_tables
from deskmill.tables.warehouse import Table
from tests.support.feeds import corrupt_data_pages
from tests.support.frames import column, create_df, on, rows
from tests.support.plans import (
    measure_max_shuffle_rows,
    get_executed_plan,
    written_frames,
)

SCHEMA = "id int, value string, period int"


@pytest.fixture
def table(warehouse) -> Table:
    target = warehouse.table("facts", "period")
    target.replace(
        create_df(SCHEMA, (1, "old", 202601), (2, "old", 202602), (3, "old", 202603))
    )
    return target


def list_partition_files(table: Table, period: int) -> list[str]:
    return sorted(
        file for file in table.read().inputFiles() if f"/period={period}/" in file
    )


def test_replace_from_period_clears_periods_missing_from_batch(table):
    january_files = list_partition_files(table, 202601)
    replace_from_period(
        table, create_df(SCHEMA, (8, "too early", 202601), (9, "new", 202602)), 202602
    )
    assert rows(table.read()) == [(1, "old", 202601), (9, "new", 202602)]
    assert list_partition_files(table, 202601) == january_files


def test_replace_present_periods_overwrites_batch_periods_and_purges_expired(table):
    replace_present_periods(
        table, create_df(SCHEMA, (9, "new", 202602)), retain_from=202602
    )
    assert rows(table.read()) == [(3, "old", 202603), (9, "new", 202602)]


def test_replace_range_preserves_out_of_range_rows_in_boundary_partitions(warehouse):
    def create_daily_df(label: str, *days: str):
        df = create_df("day date, label string", *((on(day), label) for day in days))
        return df.withColumn("period", to_period("day"))

    target = warehouse.table("daily", "period")
    target.replace(
        create_daily_df(
            "old",
            "2026-01-09",
            "2026-01-10",
            "2026-02-15",
            "2026-03-19",
            "2026-03-20",
            "2026-04-01",
        )
    )
    replace_range(
        target,
        create_daily_df("new", "2026-01-01", "2026-01-11"),
        "day",
        on("2026-01-10"),
        on("2026-03-20"),
    )
    assert [(str(day), label) for day, label, _ in rows(target.read())] == [
        ("2026-01-09", "old"),
        ("2026-01-11", "new"),
        ("2026-03-20", "old"),
        ("2026-04-01", "old"),
    ]


def test_null_date_rows_are_replaced_only_by_full_load(warehouse):
    target = warehouse.table("daily", "period")
    schema = "label string, day date, period int"
    replace_range(target, create_df(schema, ("old", None, None)), "day")
    replace_range(
        target,
        create_df(schema, ("partial", None, None)),
        "day",
        since=on("2026-01-01"),
    )
    assert column(target.read(), "label") == ["old"]
    replace_range(target, create_df(schema, ("full", None, None)), "day")
    assert column(target.read(), "label") == ["full"]


def test_replace_by_key_keeps_duplicates_and_moves_rows_between_partitions(table):
    february_files = list_partition_files(table, 202602)
    replace_by_key(
        table, create_df(SCHEMA, (1, "new", 202603), (1, "new", 202603)), ["id"]
    )
    assert rows(table.read()) == [
        (1, "new", 202603),
        (1, "new", 202603),
        (2, "old", 202602),
        (3, "old", 202603),
    ]
    assert list_partition_files(table, 202602) == february_files


def test_upsert_overwrites_with_null_and_is_idempotent(table):
    batch_df = create_df(SCHEMA, (1, None, 202609), (4, "new", None))
    assert upsert(table, batch_df, ["id"], insert_only=["period"]) == {
        "inserted": 1,
        "updated": 1,
    }
    assert upsert(table, batch_df, ["id"], insert_only=["period"]) == {
        "inserted": 0,
        "updated": 0,
    }
    assert rows(table.read()) == [
        (1, None, 202601),
        (2, "old", 202602),
        (3, "old", 202603),
        (4, "new", None),
    ]


@pytest.mark.parametrize("merge", [replace_by_key, upsert])
def test_merge_writes_only_batch_rows_and_compaction_preserves_results(
    warehouse, merge
):
    target = warehouse.table("facts", "period")
    merge(
        target,
        create_df(SCHEMA, *((key, "old", 202601 + key // 48) for key in range(50))),
        ["id"],
    )
    for keys, value in (([11, 19], "new"), ([12, 45], "between"), ([45, 12], "new")):
        files_before = set(list_partition_files(target, 202601))
        merge(
            target, create_df(SCHEMA, *((key, value, 202601) for key in keys)), ["id"]
        )
        assert files_before < set(list_partition_files(target, 202601))
    expected = [
        (key, "new" if key in (11, 12, 19, 45) else "old", 202601 + key // 48)
        for key in range(50)
    ]
    assert (rows(target.read()), target.published().count()) == (expected, 56)

    february_files = list_partition_files(target, 202602)
    assert [
        compact_tables(warehouse, after_merges=count)["rewritten"]
        for count in (4, 3, 1)
    ] == [{}, {"facts": 1}, {}]
    assert (
        rows(target.read()),
        target.published().count(),
        list_partition_files(target, 202602),
    ) == (expected, 50, february_files)


def test_replace_by_key_does_not_read_existing_rows(table):
    with corrupt_data_pages(Path(table.warehouse.root).rglob("*.parquet")):
        for value in ("first", "second"):
            replace_by_key(
                table,
                create_df(SCHEMA, (1, value, 202603), (None, value, None)),
                ["id"],
            )
    assert rows(table.read(only={202601, None})) == [(None, "second", None)]
    assert compact(table) == {202601, 202603, None} and table.partitions() == {
        202602,
        202603,
        None,
    }


def test_pending_changes_block_loads_that_could_restore_stale_rows(table):
    replace_by_key(table, create_df(SCHEMA, (1, "moved", 202603)), ["id"])
    with pytest.raises(ValueError, match="must be compacted"):
        replace_from_period(table, create_df(SCHEMA), 202603)
    with pytest.raises(ValueError, match="another key"):
        replace_by_key(table, create_df(SCHEMA), ["value"])
    table.replace(create_df(SCHEMA, (1, "anew", 202601)))
    assert (rows(table.read()), table.pending_changes()) == ([(1, "anew", 202601)], [])


def test_merge_by_key_replaces_rows_only_in_selected_partitions(warehouse):
    target = warehouse.table("facts", "period")
    target.replace(
        create_df(
            SCHEMA,
            *(
                (key, "old", month)
                for key in (1, 2)
                for month in (202601, 202602, 202603)
            ),
        )
    )
    batch_df = create_df(SCHEMA, (1, "new", 202602))
    merge_by_key(
        target, batch_df, ["id"], lambda matched_df: batch_df, {202602, 202603}
    )
    for _ in range(2):
        assert rows(target.read().where("id = 1")) == [
            (1, "new", 202602),
            (1, "old", 202601),
        ]
        assert target.read().count() == 5
        compact(target)


def test_upsert_does_not_read_value_columns_or_shuffle_unmatched_keys(spark, warehouse):
    target = warehouse.table("notes")
    upsert(target, spark.range(5000).withColumn("body", F.hex("id")), ["id"])
    batch_df = create_df("id long, body string", (1, "1"), (2, "changed"), (-1, "new"))
    with written_frames() as written_dfs:
        assert upsert(target, batch_df, ["id"]) == {"inserted": 1, "updated": 1}
    assert (
        measure_max_shuffle_rows(written_dfs) <= 3
        and target.published().count() == 5002
    )
    assert "ReadSchema: struct<id:bigint,_fingerprint:binary>" in get_executed_plan(
        written_dfs[-1]
    )
    compact(target)
    assert upsert(target, batch_df, ["id"]) == {"inserted": 0, "updated": 0}


def test_filter_new_events_shuffles_only_candidate_fingerprints(spark, warehouse):
    target = warehouse.table("events")

    def append_new_events(batch_df) -> int:
        return target.append(
            filter_new_events(
                target, batch_df, {"key": F.upper("body")}, "batch", F.lit(True)
            )
        ).count()

    target.replace(
        create_df("body string, batch int", ("stored without a fingerprint", 1))
    )
    append_new_events(
        spark.range(5000).select(
            F.concat(F.lit("comment "), "id").alias("body"), F.lit(1).alias("batch")
        )
    )
    bodies = "COMMENT 7", "Stored without a fingerprint", "unseen"
    with written_frames() as written_dfs:
        assert (
            append_new_events(
                create_df("body string, batch int", *((body, 2) for body in bodies))
            )
            == 1
        )
    assert measure_max_shuffle_rows(written_dfs) <= 3 and target.read().columns == [
        "body",
        "batch",
    ]


def test_upsert_handles_empty_table_and_empty_batches(warehouse):
    target = warehouse.table("facts", "period")
    for batch in ([], [], [(1, "new", 202601)], []):
        assert upsert(target, create_df(SCHEMA, *batch), ["id"]) == {
            "inserted": len(batch),
            "updated": 0,
        }
    assert rows(target.read()) == [(1, "new", 202601)]


def test_empty_batch_does_not_purge_partitions(table):
    replace_present_periods(table, create_df(SCHEMA), retain_from=202609)
    assert (table.version(), table.read().count()) == (1, 3)


def test_upsert_ignores_older_versions(table):
    upsert(
        table,
        create_df(SCHEMA, (2, "older", 202601), (3, "newer", 202604)),
        ["id"],
        version="period",
    )
    assert column(table.read(), "value") == ["newer", "old", "old"]


def test_filter_new_events_keeps_duplicates_within_batch_and_skips_loaded_batches(
    warehouse,
):
    target = warehouse.table("events")

    def append_new_events(*records):
        target.append(
            filter_new_events(
                target,
                create_df("key string, batch int", *records),
                ["key"],
                "batch",
                filled("key"),
            )
        )

    append_new_events(("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 2))
    append_new_events((None, 2), ("a", 3), ("b", 3), (None, 3), ("a", 0))
    assert rows(target.read()) == [
        ("a", 1),
        ("a", 1),
        ("b", 3),
        (None, 1),
        (None, 2),
        (None, 3),
    ]


def test_refresh_late_attribute_rewrites_only_changed_partitions(table):
    january_files = list_partition_files(table, 202601)
    mapping_df = create_df("id int, value string", (1, "old"), (2, "new"))
    assert [
        refresh_late_attribute(table, mapping_df, ["id"], "value") for _ in range(2)
    ] == [2, 0]
    assert rows(table.read(), "id", "value") == [(1, "old"), (2, "new"), (3, None)]
    assert list_partition_files(table, 202601) == january_files
