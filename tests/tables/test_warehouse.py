"""Table writes are atomic, and intermediate files go to the shared checkpoint directory."""

from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from deskmill.errors import SchemaMismatch
from deskmill.tables.scratch import materialize, get_checkpoint_folder
from tests.support.frames import column, create_df, on, rows


def test_failed_write_leaves_existing_rows_readable(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("lost"))
            )
        )
    assert column(table.read(), "id") == [0, 1, 2]


def test_read_snapshot_is_isolated_from_later_writes(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (column(snapshot_df, "id"), column(table.read(), "id")) == ([0, 1], [10, 11])


def test_append_rejects_mismatched_schema(warehouse):
    table = warehouse.table("numbers")
    table.replace(create_df("id int", (1,)))
    with pytest.raises(SchemaMismatch):
        table.append(create_df("id string", ("1",)))


def test_second_concurrent_writer_fails_to_commit(warehouse):
    journal = warehouse.journal("runs", "job")
    base_entry = journal.current()
    journal.add({"writer": "first"}, after=base_entry)
    with pytest.raises(FileExistsError):
        journal.add({"writer": "second"}, after=base_entry)
    assert journal.current()["writer"] == "first"


def _publish_release(warehouse, should_replace=lambda partition: True, **ids_by_table):
    dfs_by_table = {
        warehouse.table(name): create_df("id int", (row_id,))
        for name, row_id in ids_by_table.items()
    }
    warehouse.publish_together(
        "daily",
        {
            table: (table.stage(df), should_replace)
            for table, df in dfs_by_table.items()
        },
    )


def _read_released_ids(warehouse):
    tables = warehouse.released("daily", "ab")
    return {
        name: column(table.read(), "id")
        for name, table in tables.items()
        if table.exists()
    }


def test_table_omitted_from_release_does_not_expose_aborted_write(warehouse, stop_at):
    _publish_release(warehouse, a=1, b=1)
    with stop_at("b"):
        _publish_release(warehouse, a=2, b=2)
    _publish_release(warehouse, b=3)
    assert _read_released_ids(warehouse) == {"a": [1], "b": [3]}


def test_table_added_in_aborted_release_is_not_visible(warehouse, stop_at):
    _publish_release(warehouse, a=1)
    with stop_at("a"):
        _publish_release(warehouse, b=2, a=2)
    assert _read_released_ids(warehouse) == {"a": [1]}


def test_release_fails_when_concurrent_release_commits_first(warehouse):
    def publish_concurrent_release(partition) -> bool:
        _publish_release(warehouse, a=3, b=3)
        return True

    _publish_release(warehouse, a=1, b=1)
    with pytest.raises(FileExistsError):
        _publish_release(warehouse, publish_concurrent_release, a=2)
    assert _read_released_ids(warehouse) == {"a": [3], "b": [3]}


def test_preserves_column_names_that_need_quoting(spark, warehouse):
    column_names = ["no. of calls", "a`b", "select"]
    table = warehouse.table("sheet")
    table.replace(
        spark.range(1).select(*(F.col("id").alias(name) for name in column_names))
    )
    assert (table.read().columns, rows(table.read())) == (column_names, [(0, 0, 0)])


def test_routes_rows_to_multiple_tables_in_one_pass(warehouse):
    source_df = create_df(
        "name string, day date",
        ("a", on("2026-01-01")),
        ("a", None),
        ("b", on("2026-01-02")),
    )
    for table, staged_write in warehouse.route_rows(
        source_df, F.col("name"), "abc", "day"
    ).items():
        table.publish(staged_write)
    assert warehouse.table("a").partitions() == {on("2026-01-01"), None}
    assert [rows(warehouse.table(name).read()) for name in "bc"] == [
        [("b", on("2026-01-02"))],
        [],
    ]


@pytest.mark.parametrize("route", ["elsewhere", None])
def test_routing_fails_on_unknown_or_null_target_table(warehouse, route):
    with pytest.raises(ValueError, match="not named"):
        warehouse.route_rows(
            create_df("name string", ("a",), (route,)), F.col("name"), ["a"]
        )


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="plain name"):
        warehouse.table("../elsewhere").replace(spark.range(1))


def test_materialize_writes_to_checkpoint_directory(spark):
    assert all(
        urlsplit(get_checkpoint_folder(spark)).path in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
