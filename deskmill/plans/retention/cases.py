"""Retention cases: the at-risk customer feed, agent notes and resolution times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true
from deskmill.functions.parsing import (
    parse_digits,
    parse_period,
    parse_twelve_hour_time,
)
from deskmill.functions.text import is_blank, match_key, without
from deskmill.functions.times import date_of, to_period
from deskmill.operators.business_time import (
    MINUTES_PER_DAY,
    BusinessTime,
    WorkingCalendar,
)
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans import closing
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.cases.records import filter_to_calendar_range, latest_cases
from deskmill.sources.landing import Landing

RETENTION_REASON = "RETENCIÓN"
TARGET_DAYS = (2, 15)

# The CRM adds a 12-hour timestamp and a user name to each note.
NOTE_TIME_PATTERN = r"(\d\d)-(\d\d)-(\d{4}) (\d\d)(:\d\d:\d\d) ([AP])M"
USER_PREFIX = "usr_"


def clean_retention_feed(
    landing: Landing, first_period: int = closing.FIRST_PERIOD
) -> DataFrame:
    """Deduplicate to the first row per month, customer, service, product and subreason, and extract its case reference."""
    feed = landing.sheet("retenciones").where(parse_period("period") >= first_period)
    deduplicated = deduplicate_by_key(
        feed, ["period", "tax_id", "service", "product", "subreason"], ["line_no"]
    )
    tax_id = without("tax_id", "NULL")
    return deduplicated.select(
        "line_no",
        parse_period("period").alias("period"),
        tax_id.alias("tax_id"),
        "service",
        "product",
        without("subreason", "NULL").alias("subreason"),
        parse_digits("at_risk").alias("at_risk"),
        F.coalesce(
            F.regexp_extract("states", r"\A[^{:]*\{([^:]*):", 1), F.lit("")
        ).alias("case_ref"),
        F.concat("period", tax_id, "service", "product").alias("row_key"),
    )


def retention_cases_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated retention feed with ``NULL`` placeholders removed."""
    return clean_retention_feed(Landing(spark, data_dir))


def explode_notes(landing: Landing) -> DataFrame:
    """Explode each case's note log into one row per note, extracting its timestamp and author."""
    entries = F.filter(F.split("notes", r"\*"), lambda entry: ~is_blank(entry))
    cases = latest_cases(landing.read("case_extracts"))
    notes = cases.select(
        "case_id", "opened_at", F.posexplode(entries).alias("index", "note")
    )
    with_timestamp = notes.withColumn(
        "stamp", F.regexp_extract("note", f"{NOTE_TIME_PATTERN}(?= {USER_PREFIX})", 0)
    )
    return with_timestamp.select(
        "case_id",
        (F.col("index") + 1).alias("note_no"),
        to_period("opened_at").alias("period"),
        "note",
        parse_twelve_hour_time("stamp", NOTE_TIME_PATTERN).alias("noted_at"),
        F.regexp_substr("note", F.lit(f"{USER_PREFIX}[a-z]{{5,6}}")).alias("user_name"),
    )


def retention_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case note with its timestamp and author."""
    return explode_notes(Landing(spark, data_dir))


def read_cases_within_calendar(
    landing: Landing, calendar: WorkingCalendar
) -> DataFrame:
    """Read retention cases whose ``opened_at`` and ``closed_at`` (if set) fall within the calendar range."""
    cases = latest_cases(landing.read("case_extracts")).where(
        match_key("reason") == RETENTION_REASON
    )
    in_range = calendar.covers("opened_at") & (
        F.isnull("closed_at") | calendar.covers("closed_at")
    )
    return filter_to_calendar_range(
        cases.select("case_id", "opened_at", "closed_at", "tax_id"),
        in_range,
        "retention handling",
    )


def resolution_days(landing: Landing) -> DataFrame:
    """Compute working days from start to close for each retention case, and flag whether each target was met."""
    business_time = BusinessTime(landing.spark, load_working_calendar(landing))
    with_start = business_time.snap_business_start(
        read_cases_within_calendar(landing, business_time.calendar),
        "opened_at",
        "start",
    )
    indexed = business_time.with_working_index(with_start, "closed_at", "closed_index")
    working_days = F.when(
        filled("closed_at"),
        F.greatest(F.col("closed_index") - F.col("start_index"), F.lit(0)),
    )
    return indexed.select(
        "case_id",
        to_period("opened_at").alias("period"),
        date_of("start_at").alias("start_on"),
        working_days.alias("working_days"),
        *(
            is_true(working_days <= target).alias(f"within_{target}")
            for target in TARGET_DAYS
        ),
    )


def retention_handling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retention case's resolution time in working days and whether it met the 2-day and 15-day targets."""
    return resolution_days(Landing(spark, data_dir))


def retention_handling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed business time of each closed retention case in minutes, hours and 24-hour days."""
    landing = Landing(spark, data_dir)
    business_time = BusinessTime(spark, load_working_calendar(landing))
    closed = read_cases_within_calendar(landing, business_time.calendar).where(
        filled("closed_at")
    )
    snapped = business_time.snap_business_end(
        business_time.snap_business_start(closed, "opened_at", "start"),
        "closed_at",
        "end",
    )
    return business_time.business_minutes(snapped, "start", "end", "minutes").select(
        "case_id",
        to_period("opened_at").alias("period"),
        "minutes",
        (F.col("minutes") / 60).alias("hours"),
        (F.col("minutes") / MINUTES_PER_DAY).alias("days"),
    )
