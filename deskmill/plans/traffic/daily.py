"""Daily traffic pipeline: export, load, first-contact resolution, surveys and retention.

The jobs serve different teams, so a failed job does not block the rest. They run on the data already stored.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.parsing import parse_period
from deskmill.functions.times import DAY, within
from deskmill.operators.quality import check_data_freshness, get_freshness_cutoff
from deskmill.periods import ALL_PERIODS, first_day, resolve_reload_period
from deskmill.plans import closing
from deskmill.plans.intake.transfers import export_latest_periods
from deskmill.plans.retention.mart import audit_retention_mart, load_retention_mart
from deskmill.plans.surveys import quality
from deskmill.plans.surveys.contacts import refresh_loaded_contacts
from deskmill.plans.traffic import resolution
from deskmill.plans.traffic.arrivals import report_stale_feeds
from deskmill.plans.traffic.feeds import ANSWERED, CLOSE_DAY
from deskmill.plans.traffic.load import (
    ANSWERED_TABLES,
    load_contact_traffic,
    read_stored_traffic,
    get_traffic_tables,
)
from deskmill.running import Report, only_warning, log_report, run_chain
from deskmill.sources.delimited import read_export
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

FRESHNESS_TABLE = "traffic_freshness"

# Lookback window the alert uses to find each feed's latest record.
ALERT_HORIZON = timedelta(days=35)


def alert_stale_feeds(landing: Landing, warehouse: Warehouse, *, as_of: date) -> Report:
    """Store each traffic feed's freshness and warn about feeds that stopped before the end of the previous day."""
    recent_traffic = landing.read("traffic").where(
        within("start_at", as_of - ALERT_HORIZON)
    )
    results = check_data_freshness(
        recent_traffic, "feed", "start_at", {as_of: get_freshness_cutoff(as_of)}
    )
    freshness = dict(
        warehouse.table(FRESHNESS_TABLE)
        .replace(results)
        .read()
        .select("source", "fresh")
        .collect()
    )
    return log_report("traffic_freshness", stale=report_stale_feeds(freshness, as_of))


def run_traffic_day(
    landing: Landing,
    warehouse: Warehouse,
    *,
    as_of: date,
    period: int | None = None,
    only: str | None = None,
    attempts: int = 2,
) -> Report:
    """Run the five jobs in order, or the one named by ``only``, reloading from ``period`` (default: the open months).

    The resolution and survey jobs read stored traffic. Stale feeds are reported before the load but do not block it.
    Each job is tried up to ``attempts`` times. If it still fails, the remaining jobs run and the pipeline then fails.
    """
    period = resolve_reload_period(period, CLOSE_DAY, as_of)

    def load_traffic() -> Report:
        alert = only_warning(
            "traffic_freshness",
            lambda: alert_stale_feeds(landing, warehouse, as_of=as_of),
        )
        return load_contact_traffic(landing, warehouse, period=period, as_of=as_of) | {
            "alert": alert
        }

    def flag_resolution() -> Report:
        return resolution.store_resolution(
            read_stored_traffic(warehouse, ANSWERED_TABLES), warehouse, period
        )

    def merge_surveys() -> Report:
        landing.check("survey_answers")
        answers = landing.read("survey_answers").where(
            within("loaded_on", first_day(period))
        )
        answered_tables = get_traffic_tables(warehouse, ANSWERED_TABLES)
        return quality.merge_answers(
            answers,
            landing,
            warehouse,
            as_of,
            lambda: refresh_loaded_contacts(answered_tables, warehouse),
        )

    def export_traffic() -> Report:
        return export_latest_periods(
            landing, warehouse, table="traffic", period_column="period"
        )

    jobs = {
        "latest_periods_export": export_traffic,
        "contact_traffic": load_traffic,
        "first_contact_resolution": flag_resolution,
        "survey_quality": merge_surveys,
        "retention_mart": lambda: load_retention_mart(
            landing, warehouse, period=period
        ),
    }
    return log_report("traffic_daily_run", **run_chain(jobs, only, attempts))


def audit_traffic_day(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Count stored rows and ``hit_rows`` (identified callers, resolved contacts, matched answers) per job and period.

    ``fresh`` is the freshness check result for the answered contacts feed.
    """

    def count_by_period(
        job: str, df: DataFrame, period: Column, hit_condition: Column | None = None
    ) -> DataFrame:
        hit_count = (
            F.lit(None).cast("long")
            if hit_condition is None
            else F.count_if(hit_condition)
        )
        grouped = df.groupBy(F.lit(job).alias("job"), period.alias("period"))
        return grouped.agg(F.count("*").alias("row_count"), hit_count.alias("hit_rows"))

    exported = read_export(
        landing.spark,
        warehouse.files("traffic_export"),
        landing.no_rows("traffic").schema,
    )
    flags = warehouse.table(resolution.TABLE).read()
    answers = warehouse.table(quality.TABLE).read()
    retention = audit_retention_mart(warehouse).groupBy(
        F.lit("retention_mart"), "period"
    )
    job_counts = [
        count_by_period("latest_periods_export", exported, parse_period("period")),
        count_by_period(
            "contact_traffic",
            read_stored_traffic(warehouse),
            F.col("period"),
            filled("customer_id"),
        ),
        count_by_period(
            "first_contact_resolution",
            flags,
            F.col("period"),
            flags.flags[resolution.HORIZONS.index(DAY)] == 1,
        ),
        count_by_period(
            "survey_quality", answers, F.col("month"), filled("contact_line_no")
        ),
        retention.agg(F.sum("row_count"), F.lit(None)),
    ]
    fresh_answered_feed = (
        warehouse.table(FRESHNESS_TABLE)
        .read()
        .where(F.col("fresh") & (F.col("source") == ANSWERED))
    )
    is_fresh = F.when(
        F.col("job") == "contact_traffic", not fresh_answered_feed.isEmpty()
    )
    return reduce(DataFrame.union, job_counts).withColumn("fresh", is_fresh)


def traffic_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for all periods, rerun it for the reopened months and return audit counts per job and period."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for period in (ALL_PERIODS, closing.REOPENED_PERIOD):
        run_traffic_day(landing, warehouse, as_of=closing.RUN_DAY, period=period)
    return audit_traffic_day(landing, warehouse)
