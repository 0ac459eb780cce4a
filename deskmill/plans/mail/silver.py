"""Silver layer: messages enriched with seat, coordinator, business unit, subject group and case numbers."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import recode
from deskmill.functions.text import matches, trim_to_null
from deskmill.functions.times import date_of
from deskmill.operators.aggregates import build_count_aggregates, most_frequent_value
from deskmill.operators.joins import join_asof
from deskmill.operators.loads import read_range, replace_range
from deskmill.plans import closing
from deskmill.plans.mail.bronze import BRONZE_TABLE, load_mail_bronze
from deskmill.plans.mail.case_links import with_case_numbers
from deskmill.plans.mail.subjects import with_subject_group
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

SILVER_TABLE = "mail_silver"

# The mailbox SM<n> at the desk's domain belongs to seat FIRST_SEAT + n.
DESK_DOMAIN = "mesa.example"
FIRST_SEAT = 51_030_000
WORKBOOK_PREFIX = "Registro_"


def extract_seat_number() -> Column:
    """Derive the seat number from a personal mailbox address, or null for a shared mailbox."""
    pattern = rf"(?i)\ASM(\d{{1,9}})@{re.escape(DESK_DOMAIN)}\z"
    return F.regexp_extract(F.trim("mailbox"), pattern, 1).try_cast("long") + FIRST_SEAT


def extract_coordinator() -> Column:
    """Extract the coordinator's name from the workbook file name."""
    name = F.regexp_replace("file_name", rf"(?i)\A{WORKBOOK_PREFIX}|\.[^.]*\z", "")
    return trim_to_null(F.replace(name, F.lit("_"), F.lit(" ")))


def resolve_seat_units(seat_days_df: DataFrame) -> DataFrame:
    """Return the business ``unit`` per ``seat_no`` and ``unit_date``, taking the most frequent value on conflict."""
    platform = trim_to_null("platform")
    capitalised = F.concat(
        F.substring(platform, 1, 1), F.lower(F.substr(platform, F.lit(2)))
    )
    upper = F.upper(platform)
    unit = recode(
        [(upper.contains("TRIADA"), "Triadas"), (upper == platform, capitalised)],
        platform,
    )
    seats_df = seat_days_df.where(matches(F.trim("seat_id"), r"\d+")).select(
        F.col("seat_id").try_cast("long").alias("seat_no"),
        F.col("snapshot_date").alias("unit_date"),
        unit.alias("unit"),
    )
    return most_frequent_value(seats_df.dropna(), ["seat_no", "unit_date"], "unit")


def seat_unit_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent business unit per seat and day, as the seat sheet may list several."""
    return resolve_seat_units(Landing(spark, data_dir).read("seat_days"))


def build_silver_messages(
    bronze_df: DataFrame, seat_days_df: DataFrame, extracts_df: DataFrame
) -> DataFrame:
    """Enrich bronze messages. The seat sheet has missing days, so the unit comes from an as-of join on the UTC date."""
    with_seat_df = bronze_df.withColumns(
        {"seat_no": extract_seat_number(), "coordinator": extract_coordinator()}
    )
    with_unit_df = join_asof(
        with_seat_df,
        resolve_seat_units(seat_days_df),
        ["seat_no"],
        date_of("sent_utc"),
        "unit_date",
    )
    return with_subject_group(with_case_numbers(with_unit_df, extracts_df))


def load_mail_silver(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
) -> Report:
    """Overwrite a UTC date range of the silver table with messages built from the bronze table."""
    bronze_df = read_range(warehouse.table(BRONZE_TABLE), "sent_utc", since, before)
    silver_df = build_silver_messages(
        bronze_df, landing.read("seat_days"), landing.read("case_extracts")
    )
    count_aggs = build_count_aggregates(
        without_seat=F.isnull("seat_no"), without_unit=F.isnull("unit")
    )
    write_result = replace_range(
        warehouse.table(SILVER_TABLE, "period"),
        silver_df,
        "sent_utc",
        since,
        before,
        **count_aggs,
    )
    return log_report("mail_silver_load", **write_result.figures)


def mail_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and a partial reload, and return each message's seat, coordinator and unit as of its sent date."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_mail_bronze(landing, warehouse)
    load_mail_silver(landing, warehouse)
    load_mail_silver(
        landing, warehouse, since=closing.REOPENED_FROM, before=closing.CLOSING_FROM
    )
    return (
        warehouse.table(SILVER_TABLE)
        .read()
        .select("line_no", "seat_no", "coordinator", "unit", "unit_date")
    )
