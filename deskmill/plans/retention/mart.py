"""Orchestrate the four retention mart loads as a single job."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.loads import replace_from_period
from deskmill.periods import ALL_PERIODS, validate_period
from deskmill.plans import closing
from deskmill.plans.retention.base import summarize_installed_base
from deskmill.plans.retention.cases import (
    clean_retention_feed,
    explode_notes,
    resolution_days,
)
from deskmill.running import Report, log_report, run_steps
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

LOADS = {
    "installed_base_summary": summarize_installed_base,
    "retention_cases_load": clean_retention_feed,
    "retention_notes": explode_notes,
    "retention_handling_days": resolution_days,
}


def load_retention_mart(
    landing: Landing,
    warehouse: Warehouse,
    *,
    period: int = ALL_PERIODS,
    only: str | None = None,
    start_at: str | None = None,
) -> Report:
    """Overwrite the retention tables in order from ``period`` onwards.

    Use ``only`` to run a single load, or ``start_at`` to resume from a failed one.
    """
    period = validate_period(period)

    def load_table(name: str) -> int:
        return replace_from_period(
            warehouse.table(name, "period"), LOADS[name](landing), period
        ).count()

    return log_report(
        "retention_mart",
        **run_steps(
            {name: partial(load_table, name) for name in LOADS}, start_at, only
        ),
    )


def audit_retention_mart(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows per table and period."""
    tables = (
        warehouse.table(name).read().select(F.lit(name).alias("table_name"), "period")
        for name in LOADS
    )
    return (
        reduce(DataFrame.union, tables)
        .groupBy("table_name", "period")
        .agg(F.count("*").alias("row_count"))
    )


def retention_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reload the reopened months, and return row counts per retention table and period."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for period in (ALL_PERIODS, closing.REOPENED_PERIOD):
        load_retention_mart(landing, warehouse, period=period)
    return audit_retention_mart(warehouse)
