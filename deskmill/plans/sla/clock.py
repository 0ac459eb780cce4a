"""Business-time calculations for cases: standard SLA deadlines and elapsed working time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.business_time import BusinessTime
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.cases.records import (
    filter_to_calendar_range,
    latest_cases,
    resolved_or_closed_at,
)
from deskmill.sources.landing import Landing

# Standard SLA targets in hours: two working hours, one working day, one working week and two calendar days.
WORKING_TARGETS = {"working_2": 2, "working_9": 9, "working_45": 45}
CALENDAR_TARGETS = {"calendar_48": 48}


def sla_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's opening time snapped to business hours and its deadline for each standard target."""
    landing = Landing(spark, data_dir)
    business_time = BusinessTime(spark, load_working_calendar(landing))
    opened_cases = (
        latest_cases(landing.read("case_extracts"))
        .select("case_id", "opened_at")
        .dropna()
    )
    cases = filter_to_calendar_range(
        opened_cases, business_time.calendar.covers("opened_at"), "sla_due_dates"
    )
    cases = business_time.snap_business_start(cases, "opened_at", "start")
    for name, hours in WORKING_TARGETS.items():
        cases = business_time.working_due_time(cases, "start", F.lit(hours), name)
    for name, hours in CALENDAR_TARGETS.items():
        cases = business_time.calendar_due_time(cases, "start", F.lit(hours), name)
    deadlines = (
        F.col(f"{name}_at").alias(name) for name in WORKING_TARGETS | CALENDAR_TARGETS
    )
    return cases.select("case_id", "start_at", *deadlines)


def business_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed working minutes for each resolved or closed case."""
    landing = Landing(spark, data_dir)
    business_time = BusinessTime(spark, load_working_calendar(landing))
    latest = latest_cases(landing.read("case_extracts"))
    ended_cases = latest.select(
        "case_id", "opened_at", resolved_or_closed_at().alias("ended_at")
    ).dropna()
    in_calendar = business_time.calendar.covers(
        "opened_at"
    ) & business_time.calendar.covers("ended_at")
    cases = business_time.snap_business_start(
        filter_to_calendar_range(ended_cases, in_calendar, "business_minutes"),
        "opened_at",
        "start",
    )
    cases = business_time.snap_business_end(cases, "ended_at", "end")
    return business_time.business_minutes(cases, "start", "end", "minutes").select(
        "case_id", "start_at", "end_at", "minutes"
    )
