"""Refresh capacity reports: run statistics per schedule slot, and schedule collisions that need staggering."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, recode
from deskmill.functions.times import (
    MINUTE,
    format_minute_of_day,
    localize,
    minute_of_day,
    add_seconds,
    within,
)
from deskmill.operators.aggregates import exact_percentiles
from deskmill.operators.joins import lookup
from deskmill.operators.loads import read_range
from deskmill.plans import closing
from deskmill.plans.refresh.concurrency import (
    compute_concurrency_by_hour,
    filter_finished_runs,
)
from deskmill.plans.refresh.history import (
    COMPLETED,
    DATASETS_TABLE,
    HISTORY_TABLE,
    REPORT_ZONE,
    RUN_KEY,
    SCHEDULED,
    flatten_run_records,
    has_failed,
    get_latest_runs,
    merge_datasets,
    merge_runs,
    run_duration_seconds,
)
from deskmill.plans.refresh.schedules import (
    DEFAULT_RUN_SECONDS,
    UNKNOWN_ZONE,
    find_collisions,
    build_zone_mapping,
    match_weekly_schedule,
    build_occupancy_grid,
    compute_occupied_blocks,
    scheduled_runs,
    convert_slot_to_zone,
    parse_weekly_schedules,
)
from deskmill.running import Report, log, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

SCHEDULE_TABLE = "refresh_schedule"
OVERVIEW_TABLE = "refresh_overview"
DESK_ZONES = "Zona Local=America/Lima"
SLOT_KEY = ["dataset_id", "slot_time"]
DURATION_PERCENTILES = {"median_min": 0.5, "p90_min": 0.9, "max_min": 1.0}


def _compute_duration_percentiles(
    runs: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the duration percentiles of completed runs per key, in minutes, as a struct column."""
    completed = runs.where(F.col("status") == COMPLETED).withColumn(
        "seconds", run_duration_seconds()
    )
    minutes = (
        (F.col(name).cast("double") / MINUTE).alias(name)
        for name in DURATION_PERCENTILES
    )
    return exact_percentiles(completed, keys, "seconds", DURATION_PERCENTILES).select(
        *keys, F.struct(*minutes).alias(output_col)
    )


def compute_schedule_statistics(
    runs: DataFrame, schedules: DataFrame, day: date, zone: str = REPORT_ZONE
) -> DataFrame:
    """Compute run and failure counts, delay, durations and estimated local start and end per dataset and slot time.

    A slot with no completed runs, such as one that was just rescheduled, falls back to dataset-level
    durations and then to a default. The ``basis`` column records which was used.
    """
    scheduled = scheduled_runs(runs).select(*RUN_KEY, "status", "start_utc", "end_utc")
    matched = materialize(match_weekly_schedule(scheduled, schedules))
    # Delays take at most 1,200 distinct integer values, so the median needs little memory regardless of run count.
    slot_stats = matched.groupBy(*SLOT_KEY).agg(
        F.count("*").alias("runs"),
        F.count_if(has_failed()).alias("failures"),
        (F.median("delay_seconds") / MINUTE).alias("median_delay"),
    )
    slots = schedules.withColumn("minute", F.explode("minutes")).withColumn(
        "slot_time", format_minute_of_day(F.col("minute"))
    )
    enriched_slots = (
        slots.join(
            _compute_duration_percentiles(scheduled, ["dataset_id"], "of_dataset"),
            "dataset_id",
            "left",
        )
        .join(
            _compute_duration_percentiles(matched, SLOT_KEY, "of_slot"),
            SLOT_KEY,
            "left",
        )
        .join(slot_stats, SLOT_KEY, "left")
        .fillna(0, ["runs", "failures"])
    )
    basis = recode(
        [(filled("of_slot"), "SLOT"), (filled("of_dataset"), "DATASET")], "DEFAULT"
    )
    percentiles = F.coalesce("of_slot", "of_dataset")
    minutes = {
        name: F.coalesce(percentiles[name], F.lit(DEFAULT_RUN_SECONDS / MINUTE))
        for name in DURATION_PERCENTILES
    }
    scheduled_start = convert_slot_to_zone(
        day, F.lit(day.weekday()), F.col("minute"), zone
    )
    start = add_seconds(
        scheduled_start, (F.zeroifnull("median_delay") * MINUTE).cast("long")
    )
    end = add_seconds(start, (minutes["median_min"] * MINUTE).cast("long"))
    return enriched_slots.select(
        *SLOT_KEY,
        "runs",
        "failures",
        F.try_divide(F.col("failures") * 100, F.col("runs")).alias("failure_pct"),
        "median_delay",
        basis.alias("basis"),
        *(value.alias(name) for name, value in minutes.items()),
        format_minute_of_day(minute_of_day(start)).alias("estimated_start"),
        format_minute_of_day(minute_of_day(end)).alias("estimated_end"),
    )


def get_failed_runs(runs: DataFrame) -> DataFrame:
    """Return failed and cancelled runs with their errors, newest first. Expects flattened runs."""
    detail_cols = [
        "dataset_name",
        "refresh_type",
        "status",
        "start_local",
        "duration_min",
        "error_code",
        "error_text",
    ]
    return (
        runs.where(has_failed())
        .select(*RUN_KEY, *detail_cols)
        .orderBy(F.desc_nulls_last("start_local"), *RUN_KEY)
    )


def build_dataset_overview(
    history: DataFrame, recent_runs: DataFrame, schedules: DataFrame
) -> DataFrame:
    """Count stored, recent, archived (absent from the latest poll), failed and slot-matched runs per dataset."""
    with_last_poll = lookup(
        recent_runs,
        schedules.select("dataset_id", F.col("extract_no").alias("last_poll")),
        ["dataset_id"],
    )
    matched = match_weekly_schedule(scheduled_runs(recent_runs), schedules)
    count_dfs = [
        history.groupBy("dataset_id").agg(F.count("*").alias("stored_runs")),
        with_last_poll.groupBy("dataset_id").agg(
            F.count("*").alias("recent_runs"),
            F.count_if(F.col("extract_no") < F.col("last_poll")).alias("archived_runs"),
            F.count_if(has_failed()).alias("failures"),
            F.count_if(F.col("refresh_type") == SCHEDULED).alias("scheduled_runs"),
        ),
        matched.groupBy("dataset_id").agg(F.count("*").alias("matched")),
    ]
    for count_df in count_dfs:
        schedules = schedules.join(count_df, "dataset_id", "left")
    return schedules.fillna(0).select(
        "dataset_id",
        "stored_runs",
        "recent_runs",
        "archived_runs",
        "failures",
        F.col("zone").alias("zone_id"),
        F.col("state").alias("schedule_state"),
        F.col("matched").alias("matched_runs"),
        (F.col("scheduled_runs") - F.col("matched")).alias("unmatched_runs"),
    )


def build_refresh_reports(
    landing: Landing,
    warehouse: Warehouse,
    *,
    as_of: datetime,
    days: int = 60,
    zone: str = REPORT_ZONE,
    zones: str | None = None,
    since: date | None = None,
    before: date | None = None,
) -> Report:
    """Upsert the polls in a date range into the history, then rebuild all reports from the stored tables.

    Reports do not read the raw polls, so polls can be archived once merged. ``zones`` adds time zone mappings as
    ``name=Area/City;...``. The result includes the number of datasets whose time zone is still unmapped.
    """
    polls = landing.read("refresh_extracts").where(
        within("extracted_at", since, before)
    )
    day = as_of.date()
    zone_mapping = build_zone_mapping(landing, zones)
    run_concurrently(
        landing.spark,
        lambda: merge_runs(polls, warehouse, zone),
        lambda: merge_datasets(polls, warehouse),
    )
    history = warehouse.table(HISTORY_TABLE)
    runs = read_range(history, "start_utc", day - timedelta(days=days), None)
    schedules = materialize(
        parse_weekly_schedules(warehouse.table(DATASETS_TABLE).read(), zone_mapping)
    )
    statistics, blocks, concurrency = run_concurrently(
        landing.spark,
        lambda: compute_schedule_statistics(runs, schedules, day, zone),
        lambda: materialize(compute_occupied_blocks(runs, schedules, day, zone)),
        lambda: compute_concurrency_by_hour(filter_finished_runs(runs), zone),
    )
    reports = {
        SCHEDULE_TABLE: statistics,
        "refresh_occupancy": build_occupancy_grid(blocks),
        "refresh_collisions": find_collisions(blocks),
        "refresh_concurrency": concurrency,
        "refresh_failures": get_failed_runs(
            runs.withColumn("start_local", localize("start_utc", zone))
        ),
        OVERVIEW_TABLE: build_dataset_overview(history.read(), runs, schedules),
    }

    def write_report(name: str) -> int:
        return warehouse.table(name).replace(reports[name]).count()

    counts = run_concurrently(
        landing.spark, *(partial(write_report, name) for name in reports)
    )
    unknown_zone_count = schedules.where(F.col("state") == UNKNOWN_ZONE).count()
    if unknown_zone_count:
        log.warning(
            "%d datasets are left out of the slot reports because their zone is unknown",
            unknown_zone_count,
        )
    return log_report(
        "refresh_analytics",
        **dict(zip(reports, counts, strict=True)),
        unknown_zone=unknown_zone_count,
    )


def refresh_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run and failure counts, delay and durations per dataset and slot time for the last 60 days."""
    warehouse = Warehouse.scratch(spark)
    build_refresh_reports(Landing(spark, data_dir), warehouse, as_of=closing.AS_OF)
    return (
        warehouse.table(SCHEDULE_TABLE).read().drop("estimated_start", "estimated_end")
    )


def refresh_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed or cancelled run with its error, newest first."""
    return get_failed_runs(
        flatten_run_records(
            get_latest_runs(Landing(spark, data_dir).read("refresh_extracts"))
        )
    )


def refresh_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polls in two incremental batches and return each dataset's run counts and schedule state."""
    warehouse = Warehouse.scratch(spark)
    run_batch = partial(
        build_refresh_reports,
        Landing(spark, data_dir),
        warehouse,
        as_of=closing.AS_OF,
        zones=DESK_ZONES,
    )
    run_batch(before=closing.CLOSING_FROM)
    run_batch(since=closing.CLOSING_FROM)
    return warehouse.table(OVERVIEW_TABLE).read()
