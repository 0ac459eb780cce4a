"""Concurrency metrics based on the actual start and end times of refresh runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.times import localize
from deskmill.operators.aggregates import exact_percentiles
from deskmill.operators.intervals import count_overlaps, find_overlapping_labels
from deskmill.plans.refresh.history import (
    REPORT_ZONE,
    RUN_KEY,
    has_failed,
    get_latest_runs,
    run_duration_seconds,
)
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return runs that have both timestamps and end at or after their start."""
    finished = runs.where(F.col("start_utc") <= F.col("end_utc"))
    return finished.select(
        "workspace_id", *RUN_KEY, "dataset_name", "status", "start_utc", "end_utc"
    )


def _read_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        filter_finished_runs(
            get_latest_runs(Landing(spark, data_dir).read("refresh_extracts"))
        )
    )


def run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished run's overlap count and the dataset names of overlapping runs in the same workspace."""
    runs = _read_finished_runs(spark, data_dir)
    counts = count_overlaps(runs, "start_utc", "end_utc").select(*RUN_KEY, "overlaps")
    names = find_overlapping_labels(
        runs, RUN_KEY, "workspace_id", "dataset_name", "start_utc", "end_utc"
    )
    return counts.join(
        names.select(*RUN_KEY, F.array_join("labels", " | ").alias("neighbours")),
        RUN_KEY,
        "left",
    )


def compute_concurrency_by_hour(
    finished_runs: DataFrame, zone: str = REPORT_ZONE
) -> DataFrame:
    """Aggregate run and failure counts, overlaps and median duration in minutes by local start hour."""
    hour = F.hour(localize("start_utc", zone)).alias("local_hour")
    hourly_stats = (
        count_overlaps(finished_runs, "start_utc", "end_utc")
        .groupBy(hour)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(has_failed()).alias("failures"),
            F.avg("overlaps").alias("mean_overlap"),
            F.max("overlaps").alias("max_overlap"),
        )
    )
    durations = finished_runs.select(hour, run_duration_seconds().alias("seconds"))
    median_seconds = exact_percentiles(
        durations, ["local_hour"], "seconds", {"median": 0.5}
    )
    median_minutes = median_seconds.select(
        "local_hour", (F.col("median").cast("double") / 60).alias("median_min")
    )
    return hourly_stats.join(median_minutes, "local_hour")


def hourly_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, failure counts and concurrency metrics per local start hour."""
    return compute_concurrency_by_hour(_read_finished_runs(spark, data_dir))
