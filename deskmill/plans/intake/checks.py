"""Freshness, completeness and schema checks for landed feeds."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.parsing import parse_period
from deskmill.operators.contracts import SMALLINT_RANGE, ColumnSpec
from deskmill.operators.quality import (
    check_data_freshness,
    check_feed_freshness,
    summarize_violations,
    require_valid,
    get_freshness_cutoff,
)
from deskmill.operators.sheets import check_headers, extract_file_headers
from deskmill.plans import closing
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.sources.schemas import SHEET_LAYOUTS

# The closing day, the day after it, and the Monday before it.
FRESHNESS_DAYS = (closing.RUN_DAY, date(2026, 7, 2), date(2026, 6, 29))

EXPECTED_SHEETS = ("ventas", "senales", "notas_credito", "contactos", "metas")
MAX_FILE_AGE = timedelta(minutes=150)
HEADER_CHECKED_SHEETS = ("ventas", "senales", "contactos")

TRAFFIC_COLUMNS = (
    ColumnSpec("period", parse=parse_period, required=True),
    ColumnSpec("start_at", required=True),
    ColumnSpec("media", allowed=("VOICE", "CHAT")),
    ColumnSpec("t_talk", bounds=(0, max(SMALLINT_RANGE))),
    ColumnSpec("phone", clean=F.rtrim, width=12),
    ColumnSpec("login_id", clean=F.rtrim, width=15),
    ColumnSpec("business_result", clean=F.rtrim, width=250),
)


def check_source_freshness(landing: Landing, report_dates: Sequence[date]) -> DataFrame:
    """Check each traffic feed and survey channel against the freshness cutoff for each report date."""

    def check_dataset(
        dataset: str,
        feed: str,
        source_column: str,
        time_column: str,
        weekdays_only: bool,
    ) -> DataFrame:
        cutoffs = {
            day: get_freshness_cutoff(day, weekdays_only) for day in report_dates
        }
        freshness = check_data_freshness(
            landing.read(feed), source_column, time_column, cutoffs
        )
        return freshness.select(F.lit(dataset).alias("dataset"), "*")

    traffic = check_dataset(
        "traffic", "traffic", "feed", "start_at", weekdays_only=False
    )
    return traffic.union(
        check_dataset(
            "surveys", "survey_answers", "channel", "answered_at", weekdays_only=True
        )
    )


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's latest record with its freshness cutoff on three dates around the closing day."""
    return check_source_freshness(Landing(spark, data_dir), FRESHNESS_DAYS)


def check_sheet_freshness(
    landing: Landing, as_of: datetime, max_age: timedelta = MAX_FILE_AGE
) -> DataFrame:
    """Classify landed sheet files as OK, STALE or EMPTY, and expected sheets with no readable file as MISSING."""
    files = landing.salvage("sheet_rows").rows.groupBy("sheet", "file_name")
    summary = files.agg(
        F.max("modified_at").alias("modified_at"),
        F.count_if(F.col("row_no") > 1).alias("data_rows"),
    )
    return check_feed_freshness(
        summary, "sheet", EXPECTED_SHEETS, as_of, max_age
    ).fillna("", ["file_name"])


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet file's freshness status on the morning of the closing day, showing which loads to skip."""
    return check_sheet_freshness(Landing(spark, data_dir), closing.LOADED_AT)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each file whose sheet is read by position."""
    rows = Landing(spark, data_dir).sheet_rows(*HEADER_CHECKED_SHEETS)
    return check_headers(
        extract_file_headers(rows),
        {sheet: SHEET_LAYOUTS[sheet] for sheet in HEADER_CHECKED_SHEETS},
    )


def value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic rows violating each null, type, range, width and allowed-value rule, with sample lines."""
    return summarize_violations(
        Landing(spark, data_dir).read("traffic"), TRAFFIC_COLUMNS
    )


def gate_traffic(landing: Landing) -> Report:
    """Fail if any landed traffic row violates a rule. Run this before loads that require valid input."""
    landing.check("traffic")
    require_valid(landing.read("traffic"), TRAFFIC_COLUMNS, "traffic")
    return log_report("traffic_gate", passed=True)
