"""Build the run history and dataset tables from overlapping polls, each covering about four weeks of a dataset's runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true, join_or_null
from deskmill.functions.text import empty_to_null
from deskmill.functions.times import localize, to_period, seconds_between, within
from deskmill.operators.aggregates import latest_where
from deskmill.operators.loads import upsert
from deskmill.operators.ranking import deduplicate_by_key, number_rows
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

HISTORY_TABLE = "refresh_history"
DATASETS_TABLE = "refresh_datasets"
RUN_KEY = ["dataset_id", "run_id"]

REPORT_ZONE = "America/Lima"
COMPLETED = "Completed"
FAILURE_STATUSES = ("Failed", "Cancelled")
SCHEDULED = "Scheduled"

_ERRORS_SCHEMA = (
    "array<struct<errorCode: string, errorDescription: string, message: string>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_failed(status_col: str = "status") -> Column:
    """Return whether a run failed or was cancelled, since both leave its reports stale."""
    return is_true(F.col(status_col).isin(*FAILURE_STATUSES))


def run_duration_seconds() -> Column:
    """Return a run's exact duration in seconds, or null if it is still running."""
    return seconds_between("start_utc", "end_utc")


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each dataset, without the ``runs`` column."""
    return deduplicate_by_key(polls, ["dataset_id"], [F.desc("extract_no")]).drop(
        "runs"
    )


def get_latest_runs(polls: DataFrame) -> DataFrame:
    """Return the latest record for each run, with the workspace and dataset name from the same poll."""
    poll_cols = ["extract_no", "workspace_id", "dataset_id", "dataset_name"]
    exploded = polls.select(
        *poll_cols, F.posexplode("runs").alias("position", "run")
    ).select(*poll_cols, "position", "run.*")
    latest_first = [F.desc("extract_no"), F.desc("position")]
    return deduplicate_by_key(
        exploded.where(filled("run_id")), RUN_KEY, latest_first
    ).drop("position")


def flatten_run_records(runs: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Flatten runs into scalar columns: local start, duration in minutes, attempt count and error details.

    An error that is not a valid JSON object is kept verbatim in ``error_text``.
    """
    # Parse as a single-element array so that trailing content after the object is also treated as invalid.
    parsed_errors = F.from_json(
        F.concat(F.lit("["), "error_json", F.lit("]")),
        _ERRORS_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    error = F.when(F.size("errors") == 1, F.get("errors", 0))
    error_message = F.coalesce(
        empty_to_null(error["errorDescription"]), error["message"]
    )
    flat_cols = {
        "start_local": localize("start_utc", zone),
        "duration_min": (run_duration_seconds() / 60).cast("decimal(14,2)"),
        "attempts": F.nullifzero(F.array_size("attempts")),
        "error_code": error["errorCode"],
        "error_text": F.when(error.isNotNull(), error_message).otherwise(
            empty_to_null("error_json")
        ),
    }
    looks_like_object = F.col("error_json").rlike(r"(?s)\A\s*\{.*\}\s*\z")
    return (
        runs.withColumn("errors", F.when(looks_like_object, parsed_errors))
        .withColumns(flat_cols)
        .drop("errors", "error_json")
    )


def merge_runs(polls: DataFrame, warehouse: Warehouse, zone: str) -> dict[str, int]:
    """Upsert the runs from the given polls into the history table."""
    runs = flatten_run_records(get_latest_runs(polls), zone).withColumn(
        "period", to_period("start_utc")
    )
    return upsert(
        warehouse.table(HISTORY_TABLE, "period"), runs, RUN_KEY, version="extract_no"
    )


def merge_datasets(polls: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Upsert each dataset's name, reports and schedule from its latest poll."""
    return upsert(
        warehouse.table(DATASETS_TABLE),
        get_latest_polls(polls),
        ["dataset_id"],
        version="extract_no",
    )


def merge_refresh_history(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since_extract: int | None = None,
    before_extract: int | None = None,
    zone: str = REPORT_ZONE,
) -> Report:
    """Upsert a range of polls into the run history, retaining runs that the service no longer lists."""
    polls = landing.read("refresh_extracts").where(
        within("extract_no", since_extract, before_extract)
    )
    counts, _ = run_concurrently(
        landing.spark,
        lambda: merge_runs(polls, warehouse, zone),
        lambda: merge_datasets(polls, warehouse),
    )
    return log_report("refresh_history", **counts)


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the polls in two incremental batches and return the stored run history."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    midpoint = int(
        landing.read("refresh_extracts").agg(F.avg("extract_no")).first()[0] or 0
    )
    merge_refresh_history(landing, warehouse, before_extract=midpoint)
    merge_refresh_history(landing, warehouse, since_extract=midpoint)
    run_cols = [
        "refresh_type",
        "status",
        "start_utc",
        "end_utc",
        "start_local",
        "duration_min",
        "attempts",
    ]
    return (
        warehouse.table(HISTORY_TABLE)
        .read()
        .select(*RUN_KEY, *run_cols, "error_code", "error_text")
    )


def refresh_dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's reports, latest run and latest successful run, ranking failing datasets first."""
    polls = Landing(spark, data_dir).read("refresh_extracts")
    last_run = latest_where(F.lit(True), "start_utc", "run_id", "status")
    last_success = latest_where(
        F.col("status") == COMPLETED, "start_utc", "run_id", "end_utc"
    )
    run_summary = (
        get_latest_runs(polls)
        .groupBy("dataset_id")
        .agg(
            last_run["status"].alias("last_status"),
            last_run["start_utc"].alias("last_start_utc"),
            last_success["end_utc"].alias("last_ok_utc"),
        )
    )
    report_names = F.sort_array(
        F.array_distinct(F.filter("reports", lambda name: name != ""))
    )
    datasets = get_latest_polls(polls).select(
        "dataset_id",
        "dataset_name",
        F.zeroifnull(F.array_size("reports")).alias("report_count"),
        join_or_null(report_names, "; ").alias("report_names"),
    )
    sort_order = [
        F.desc(has_failed("last_status")),
        F.desc_nulls_last("last_start_utc"),
        "dataset_id",
    ]
    return number_rows(
        datasets.join(run_summary, "dataset_id", "left"), sort_order, "position"
    )


def workspace_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datasets, scheduled datasets, reports, runs and failures per workspace, including zero counts."""
    polls = Landing(spark, data_dir).read("refresh_extracts")
    runs_by_dataset = get_latest_runs(polls).groupBy("dataset_id")
    counts = runs_by_dataset.agg(
        F.count("*").alias("runs"), F.count_if(has_failed()).alias("failures")
    )
    datasets = (
        get_latest_polls(polls)
        .join(counts, "dataset_id", "left")
        .withColumn("reports", F.array_size("reports"))
    )
    return (
        datasets.fillna(0)
        .groupBy("workspace_id")
        .agg(
            F.count("*").alias("datasets"),
            F.count_if("schedule.enabled").alias("scheduled"),
            *(F.sum(name).alias(name) for name in ("reports", "runs", "failures")),
        )
    )
