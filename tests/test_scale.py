"""Tests for the query plan properties the library relies on for large and skewed tables."""

import re
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from deskmill import catalog
from deskmill.functions.times import literal, from_origin_seconds, within
from deskmill.operators.joins import lookup
from deskmill.operators.windows import with_neighbour_times
from deskmill.plans.cases.records import latest_cases
from deskmill.plans.customers.portfolio import merge_portfolio_history
from deskmill.plans.surveys.contacts import append_landed_contacts
from deskmill.plans.surveys.quality import merge_survey_quality
from deskmill.plans.traffic.resolution import store_resolution
from deskmill.running import run_concurrently
from deskmill.sources.landing import Landing
from tests.support.feeds import write_feed_file, corrupt_data_pages
from tests.support.frames import at, column, create_df, on, rows, settings
from tests.support.plans import (
    get_final_plan,
    collect_plan_metric,
    get_executed_plan,
    written_frames,
)

MONITORED_QUERIES = (
    "caller_identity",
    "case_backlog_daily",
    "case_ingest",
    "case_status_durations",
    "case_tracking",
    "contact_traffic",
    "first_contact_resolution",
    "mail_response_times",
    "mail_subject_groups",
    "portfolio_history",
    "portfolio_owner_workload",
    "retention_effectiveness",
    "run_overlaps",
    "sla_compliance",
    "survey_case_screening",
    "survey_portfolio_match",
    "survey_quality",
)


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_uses_skew_join_after_grouping_by_join_key(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    events = spark.range(60_000, numPartitions=8).withColumns(
        {"key": key, "load": F.md5(F.hex("id"))}
    )
    with settings(
        spark_sql_autoBroadcastJoinThreshold="-1",
        spark_sql_adaptive_forceOptimizeSkewedJoin="false",
        spark_sql_adaptive_skewJoin_skewedPartitionThresholdInBytes="64k",
        spark_sql_adaptive_advisoryPartitionSizeInBytes="64k",
    ):
        assert "skew=true" in get_final_plan(
            lookup(events, events.groupBy("key").count(), ["key"])
        )


def test_duplicate_contacts_are_spread_across_partitions(spark):
    duplicates = spark.range(40_000).withColumns(
        {"caller": F.hash("id") % 1, "at": literal(at("2026-06-01 10:00"))}
    )
    with settings(
        spark_sql_shuffle_partitions="32",
        spark_sql_adaptive_coalescePartitions_enabled="false",
    ):
        result = with_neighbour_times(
            duplicates, ["caller"], "at", "id", block_rows=500
        )
        partition_counts = result.groupBy(F.spark_partition_id()).agg(
            F.count("next_at").alias("rows")
        )
        sizes = column(partition_counts, "rows")
    assert sum(sizes) == 39_999 and max(sizes) < 5_000


def test_resolution_reshuffles_only_contacts_of_skewed_callers(land, warehouse):
    phones = ["600000417" if i % 11 == 0 else str(i % 500) for i in range(1_100)]
    times = [at("2026-06-01") + timedelta(minutes=30 * i) for i in range(1_100)]
    landing = land(
        traffic=[
            {"phone": phone, "agent_start_at": ts}
            for phone, ts in zip(phones, times, strict=True)
        ]
    )
    with written_frames() as written_dfs:
        store_resolution(landing.read("traffic"), warehouse, 202606)
    next_times = (
        times[phones.index(p, i + 1)] if p in phones[i + 1 :] else None
        for i, p in enumerate(phones)
    )
    stored = rows(
        warehouse.table("first_contact_resolution").read(), "agent_start_at", "next_at"
    )
    assert stored == list(zip(times, next_times, strict=True))
    assert (
        sum(
            count
            for df in written_dfs
            for count in collect_plan_metric(df, "shuffleRecordsWritten")
        )
        < 1_400
    )


def test_first_contacts_deduplicate_hot_key_before_single_shuffle(
    land, warehouse, monkeypatch
):
    written_dfs = []
    original_save = DataFrameWriter.saveAsTable

    def capture_df_and_save(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_df_and_save)
    conn_ids = [*map(str, range(500)), "7", *["HOT"] * 500]
    traffic = land(traffic=[{"conn_id": conn} for conn in conn_ids]).read("traffic")
    stored = append_landed_contacts(traffic, warehouse, buckets=5).table.read()
    assert rows(stored, "connection", "line_no") == sorted(
        {(conn, conn_ids.index(conn) + 1) for conn in conn_ids}
    )
    assert 500 < sum(collect_plan_metric(*written_dfs, "shuffleRecordsWritten")) < 550


def test_latest_cases_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(
        latest_cases(Landing(spark, sample_dir).read("case_extracts")).select(
            "case_id", "status"
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "ReadSchema: struct<line_no:bigint,case_id:bigint,status:string>" in plan


def test_date_range_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_final_plan(
        Landing(spark, sample_dir)
        .read("traffic")
        .where(within("start_at", on("2026-06-30")))
    )
    assert "GreaterThanOrEqual(start_at,2026-06-30T00:00)" in plan


def test_filter_on_partition_column_prunes_partitions(warehouse):
    table = warehouse.table("facts", "period")
    table.replace(create_df("id int, period int", (1, 202601), (2, 202602)))
    assert re.search(
        r"PartitionFilters: \[.*period#\d+ = 202602",
        get_final_plan(table.read().where("period = 202602")),
    )


def test_neighbour_times_shuffle_count_is_independent_of_partition_count(spark):
    def count_shuffles(num_partitions: int) -> int:
        events = spark.range(10).withColumns(
            {"caller": F.hash("id"), "at": from_origin_seconds(F.col("id"))}
        )
        with settings(spark_sql_shuffle_partitions=str(num_partitions)):
            return get_executed_plan(
                with_neighbour_times(events, ["caller"], "at", "id")
            ).count("Exchange")

    assert count_shuffles(8) == count_shuffles(200)


def test_output_file_count_is_independent_of_task_count(spark, warehouse):
    facts = spark.range(0, 640, 1, 32).withColumn(
        "period", (202601 + F.col("id") % 2).cast("int")
    )
    staged = warehouse.table("facts", "period").stage(facts)
    (routed,) = warehouse.route_rows(
        facts, F.lit("facts"), ["facts"], "period"
    ).values()
    assert [len(output.read().inputFiles()) for output in (staged, routed)] == [2, 2]


def test_closed_portfolio_versions_are_never_rewritten(land, warehouse):
    segments = {1: "Micro", 2: "Pyme", 3: "Mayor"}
    snapshots = [
        {"snapshot_date": on(f"2026-0{m}-01"), "tax_id": "1", "segment": name}
        for m, name in segments.items()
    ]
    landing = land(portfolio_snapshots=snapshots)
    history = warehouse.table("portfolio_history")
    merge_portfolio_history(landing, warehouse, before=on("2026-03-01"))
    closed_files = history.read(only={202601}).inputFiles()
    merge_portfolio_history(landing, warehouse)
    assert (
        closed_files
        and set(closed_files) < set(history.read().inputFiles())
        and history.read().count() == 3
    )


def test_survey_merge_skips_already_processed_traffic(land, warehouse):
    answer = {"survey_id": 1, "conn_id": "A"}
    landing = land(
        traffic=[{"conn_id": "a", "business_result": "first"}], survey_answers=[answer]
    )
    merge_survey_quality(
        landing, warehouse, as_of=on("2026-06-30"), before=on("2026-07-01")
    )
    write_feed_file(
        landing.folder, "traffic", [{"conn_id": "a", "business_result": "second"}]
    )
    with corrupt_data_pages(
        [Path(landing.folder, "traffic.parquet", "part-0.parquet")]
    ):
        merge_survey_quality(
            Landing(landing.spark, landing.folder), warehouse, as_of=on("2026-07-01")
        )
    assert column(warehouse.table("survey_quality").read(), "outcome") == ["first"]


def test_job_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, monkeypatch
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        write_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    jobs = (
        partial(catalog.queries()[name], spark, sample_dir)
        for name in MONITORED_QUERIES
    )
    result_plans = [get_final_plan(result) for result in run_concurrently(spark, *jobs)]
    assert len(write_plans) > len(MONITORED_QUERIES)
    for plan in write_plans + result_plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython", plan
        )
