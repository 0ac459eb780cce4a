"""Agent attendance: logged-in and productive hours compared with the scheduled shift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import clamp, is_true
from deskmill.functions.times import (
    CLOSING_HOUR,
    HOUR,
    OPENING_HOUR,
    format_minute_of_day,
    in_opening_hours,
)
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans.workforce.intervals import parse_valid_intervals, sum_state_seconds
from deskmill.plans.workforce.seats import join_seat_snapshot
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

DAILY_TABLE = "agent_attendance"
INTERVAL_TABLE = "agent_interval_hours"

PRODUCTIVE_STATES = (
    "t_talk",
    "t_hold",
    "t_acw",
    "t_waiting",
    "t_outbound",
    "t_consult",
    "t_training",
    "t_admin",
    "t_feedback",
)
MAX_PRODUCTIVE_HOURS = 8.6
# A one-hour meal break is deducted when the scheduled hours reach this threshold.
HOURS_WITH_BREAK = 8
# All hours count as opening hours for this unit.
ALWAYS_OPEN_UNIT = "USUARIOS"
IN_HOURS = "DH"
OUT_OF_HOURS = "FH"


def _is_always_open() -> Column:
    return is_true(F.upper("platform") == ALWAYS_OPEN_UNIT)


def scheduled_hours() -> Column:
    """Return the seat's scheduled shift hours within the row's band, excluding the meal break."""

    def shift_overlap(start_hour: int, end_hour: int) -> Column:
        return clamp(
            clamp("shift_to", start_hour, end_hour)
            - clamp("shift_from", start_hour, end_hour),
            0,
            24,
        )

    total = shift_overlap(0, 24)
    in_hours = shift_overlap(OPENING_HOUR, CLOSING_HOUR)
    hours = (
        F.when(_is_always_open(), total)
        .when(F.col("band") == IN_HOURS, in_hours)
        .otherwise(total - in_hours)
    )
    return hours - (hours >= HOURS_WITH_BREAK).cast("int")


def _hours_columns(
    login_seconds: Column, productive_seconds: Column
) -> Sequence[Column]:
    productive_hours = productive_seconds / HOUR
    return [
        (login_seconds / HOUR).alias("login_hours"),
        productive_hours.alias("productive_hours"),
        F.least(productive_hours, F.lit(MAX_PRODUCTIVE_HOURS)).alias("capped_hours"),
    ]


def compute_interval_hours(intervals: DataFrame, seat_days: DataFrame) -> DataFrame:
    """Compute seconds and hours per seat and interval, with band and shift. Deduplication keeps the first ingested row."""
    deduplicated = deduplicate_by_key(
        parse_valid_intervals(intervals),
        ["work_date", "minute", "seat_id"],
        ["line_no"],
    )
    seat_columns = ("employee_id", "platform", "shift_from", "shift_to")
    enriched = join_seat_snapshot(
        deduplicated, seat_days, "seat_id", "work_date", *seat_columns
    )
    band = F.when(
        _is_always_open() | in_opening_hours(F.floor(F.col("minute") / 60)), IN_HOURS
    ).otherwise(OUT_OF_HOURS)
    login_seconds = sum_state_seconds("t_login")
    productive_seconds = sum_state_seconds(*PRODUCTIVE_STATES)
    return enriched.select(
        "work_date",
        format_minute_of_day(F.col("minute")).alias("slot"),
        "seat_id",
        band.alias("band"),
        *seat_columns,
        login_seconds.alias("login_seconds"),
        productive_seconds.alias("productive_seconds"),
        *_hours_columns(login_seconds, productive_seconds),
    )


def aggregate_daily_hours(intervals: DataFrame) -> DataFrame:
    """Sum the output of ``compute_interval_hours`` per day, seat and band, and add the band's scheduled hours."""
    shift_columns = ("platform", "shift_from", "shift_to")
    grouped = intervals.groupBy(
        "work_date", "seat_id", "band", "employee_id", *shift_columns
    )
    daily_hours = grouped.agg(
        *_hours_columns(F.sum("login_seconds"), F.sum("productive_seconds"))
    )
    return daily_hours.withColumn("scheduled_hours", scheduled_hours()).drop(
        *shift_columns
    )


def load_agent_attendance(landing: Landing, warehouse: Warehouse) -> Report:
    """Overwrite the interval hours table and the daily attendance table, which includes scheduled hours."""
    intervals = compute_interval_hours(
        landing.read("agent_intervals"), landing.read("seat_days")
    )
    stored_intervals = warehouse.table(INTERVAL_TABLE).replace(intervals).read()
    daily_hours = (
        warehouse.table(DAILY_TABLE)
        .replace(aggregate_daily_hours(stored_intervals))
        .read()
    )
    return log_report(
        "agent_attendance",
        intervals=stored_intervals.count(),
        seat_days=daily_hours.count(),
    )


def agent_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged-in, productive and scheduled hours per day, seat and opening-hours band."""
    warehouse = Warehouse.scratch(spark)
    load_agent_attendance(Landing(spark, data_dir), warehouse)
    return warehouse.table(DAILY_TABLE).read()


def agent_interval_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged-in and productive hours per seat and half hour, with the agent and the opening-hours band."""
    landing = Landing(spark, data_dir)
    intervals = compute_interval_hours(
        landing.read("agent_intervals"), landing.read("seat_days")
    )
    return intervals.select(
        "work_date",
        "slot",
        "seat_id",
        "band",
        "employee_id",
        "login_hours",
        "productive_hours",
    )
