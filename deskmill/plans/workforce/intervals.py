"""Parse and load the telephony system's half-hourly agent state records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.parsing import date_from_parts, parse_clock
from deskmill.functions.text import trim_to_null
from deskmill.functions.times import date_key, to_period, within
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.loads import append_new_keys, filter_new_events
from deskmill.plans import closing
from deskmill.plans.workforce.seats import join_seat_snapshot
from deskmill.running import Report, log, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

TABLE = "agent_intervals"
FAULTS_TABLE = "agent_interval_faults"
INTERVAL_KEY = ("date_key", "slot", "login_id")


def sum_state_seconds(*states: str) -> Column:
    """Sum an interval's seconds across the given state columns, treating nulls as zero."""
    return sum(F.coalesce(F.col(state).cast("long"), F.lit(0)) for state in states)


def parse_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Add ``work_date``, ``minute`` of the day and ``seat_id``, dropping summary rows and invalid dates or times."""
    return with_non_null_columns(
        intervals,
        work_date=date_from_parts("yr", "mon", "dy"),
        minute=parse_clock(F.trim("slot")),
        seat_id=trim_to_null("login_id"),
    )


def derive_keys(intervals: DataFrame) -> DataFrame:
    """Add ``date_key``, pad ``slot`` to HH:mm, and derive ``work_date`` and ``period`` from the key (null if invalid)."""
    year, month, day = (F.col(name).cast("long") for name in ("yr", "mon", "dy"))
    slot = F.trim("slot")
    key = F.col("date_key").try_cast("int")
    keyed = intervals.withColumns(
        {
            "date_key": year * 10_000 + month * 100 + day,
            "slot": F.when(F.length(slot) == 4, F.concat(F.lit("0"), slot)).otherwise(
                slot
            ),
        }
    )
    work_date = date_from_parts(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )
    return keyed.withColumn("work_date", work_date).withColumn(
        "period", to_period("work_date")
    )


def append_agent_intervals(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
    validate_only: bool = False,
) -> Report:
    """Append new intervals from the reports ingested in a date range, adding the agent assigned to each seat.

    Reports overlap by up to a month, so deduplication against earlier intervals looks back only one month
    from the ingestion date. Older and undated intervals are treated as corrections and appended again.
    Truncated reports are skipped. Values of the wrong type load as null, with the raw text saved to the faults table.
    """
    landing.check("seat_days")
    landing.check_types("agent_intervals")
    raw_intervals, skipped = landing.salvage("agent_intervals")
    has_invalid_load_date = F.isnull("loaded_on") & filled("unreadable")
    batch = derive_keys(
        raw_intervals.where(within("loaded_on", since, before) | has_invalid_load_date)
    )
    counts = count_by_condition(
        batch, undated=F.isnull("work_date"), unreadable=filled("unreadable")
    )
    if counts["unreadable"]:
        log.warning(
            "%d agent intervals hold values of the wrong type", counts["unreadable"]
        )
    if validate_only:
        return log_report("agent_intervals_append", **counts, skipped_files=skipped)
    if counts["unreadable"]:
        malformed_rows = batch.where(filled("unreadable")).select(
            "line_no", "loaded_on", "unreadable"
        )
        append_new_keys(
            warehouse.table(FAULTS_TABLE), malformed_rows, malformed_rows.columns
        )
    table = warehouse.table(TABLE, "period")
    in_lookback_window = F.col("date_key") >= date_key(F.add_months("loaded_on", -1))
    loadable = batch.where(~has_invalid_load_date).drop("unreadable")
    new_intervals = filter_new_events(
        table, loadable, INTERVAL_KEY, "loaded_on", comparable=in_lookback_window
    )
    enriched = join_seat_snapshot(
        new_intervals,
        landing.read("seat_days"),
        F.trim("login_id"),
        "work_date",
        "employee_id",
    )
    appended_count = table.append(enriched).count()
    return log_report(
        "agent_intervals_append",
        appended=appended_count,
        unreadable=counts["unreadable"],
        skipped_files=skipped,
    )


def agent_intervals_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports from before the closing month, append the rest and return the stored intervals."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    append_agent_intervals(landing, warehouse, before=closing.CLOSING_FROM)
    append_agent_intervals(landing, warehouse, since=closing.CLOSING_FROM)
    return (
        warehouse.table(TABLE)
        .read()
        .select("line_no", "loaded_on", *INTERVAL_KEY, "t_login", "employee_id")
    )
