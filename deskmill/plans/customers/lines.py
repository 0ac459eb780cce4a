"""The installed base: monthly deliveries of all fixed and mobile lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true, map_values
from deskmill.functions.times import format_period
from deskmill.operators.aggregates import latest_values
from deskmill.operators.comparison import count_surplus_by_column, diff_rows
from deskmill.operators.joins import flag_membership, semi_join
from deskmill.operators.loads import replace_present_periods, upsert
from deskmill.periods import ALL_PERIODS, validate_period
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

HISTORY_TABLE = "installed_base_history"
DELIVERIES_TABLE = "installed_base_deliveries"
QUARANTINE_TABLE = "installed_base_quarantine"
DIFFERENCES_TABLE = "installed_base_differences"
CURRENT_TABLES = {"FIJO": "fixed_lines", "MOVIL": "mobile_lines"}

LINE_COLUMNS = (
    "kind",
    "tax_id",
    "segment",
    "phone",
    "account",
    "product",
    "technology",
    "quantity",
)
TEXT_WIDTH = 100


def delivered_period() -> Column:
    """Return a delivery's reporting period (the month before its load date) as a string."""
    return format_period(F.add_months("loaded_on", -1))


def _exceeds_text_width() -> Column:
    return is_true(F.greatest(*map(F.length, LINE_COLUMNS)) > TEXT_WIDTH)


def _latest_deliveries_by_month(
    installed_base: DataFrame, period: int
) -> tuple[DataFrame, DataFrame]:
    """Return the latest delivery per kind and ``month``, and its rows whose period matches that month."""
    landed = installed_base.withColumn("month", delivered_period().cast("int"))
    if period != ALL_PERIODS:
        landed = landed.where(F.col("month") == period)
    deliveries = materialize(
        landed.groupBy("kind", "month").agg(F.max("loaded_on").alias("loaded_on"))
    )
    in_period_rows = landed.where(F.col("period") == delivered_period())
    return deliveries, semi_join(in_period_rows, deliveries, ["kind", "loaded_on"])


def monthly_lines(installed_base: DataFrame) -> DataFrame:
    """Return the rows that a full load would write to the history table, with a ``month`` column."""
    return _latest_deliveries_by_month(installed_base, ALL_PERIODS)[1].where(
        ~_exceeds_text_width()
    )


def _latest_deliveries_by_kind(warehouse: Warehouse) -> DataFrame:
    deliveries = warehouse.table(DELIVERIES_TABLE).read()
    return deliveries.groupBy("kind").agg(
        F.max("loaded_on").alias("loaded_on"), F.max("month").alias("month")
    )


def _publish_current_lines(warehouse: Warehouse) -> None:
    history = warehouse.table(HISTORY_TABLE, "month")
    latest_deliveries = _latest_deliveries_by_kind(warehouse)
    pruned_history = history.read(only=history.partitions_of(latest_deliveries))
    lines = semi_join(
        pruned_history.where(F.col("kind").isin(*CURRENT_TABLES)),
        latest_deliveries,
        ["kind", "loaded_on"],
    )
    drafts = warehouse.route_rows(
        lines.drop("month"), map_values("kind", CURRENT_TABLES), CURRENT_TABLES.values()
    )
    for table, draft in drafts.items():
        table.publish(draft)


def load_installed_base(
    landing: Landing, warehouse: Warehouse, *, period: int = ALL_PERIODS
) -> Report:
    """Load the latest delivery of each kind for one month or all months, and refresh the current lines.

    Rows with a mismatched period are dropped, and rows with values longer than ``TEXT_WIDTH`` are
    quarantined. A delivery overwrites its month even if all of its rows are filtered out.
    """
    landing.check("installed_base")
    deliveries, rows = _latest_deliveries_by_month(
        landing.read("installed_base"), validate_period(period)
    )
    too_long = _exceeds_text_width()

    def overwrite_periods(table_name: str, condition: Column) -> int:
        table = warehouse.table(table_name, "month")
        return replace_present_periods(
            table, rows.where(condition), ["kind"], deliveries
        ).count()

    written, quarantined = run_concurrently(
        landing.spark,
        lambda: overwrite_periods(HISTORY_TABLE, ~too_long),
        lambda: overwrite_periods(QUARANTINE_TABLE, too_long),
    )
    upsert(warehouse.table(DELIVERIES_TABLE), deliveries, ["kind", "month"])
    _publish_current_lines(warehouse)
    return log_report(
        "installed_base_history", written=written, quarantined=quarantined
    )


def installed_base_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full line history, flagging rows from each kind's latest delivery as current."""
    warehouse = Warehouse.scratch(spark)
    load_installed_base(Landing(spark, data_dir), warehouse)
    history = warehouse.table(HISTORY_TABLE).read().drop("month")
    return flag_membership(
        history,
        _latest_deliveries_by_kind(warehouse),
        ["kind", "loaded_on"],
        "is_current",
    )


def compare_last_deliveries(installed_base: DataFrame) -> DataFrame:
    """Return the lines whose occurrence counts differ between the two latest deliveries."""
    load_dates = latest_values(installed_base, "loaded_on", 2)
    old, new = (
        installed_base.where(F.col("loaded_on").isin(dates))
        for dates in (load_dates[1:], load_dates[:1])
    )
    return diff_rows(old.select(*LINE_COLUMNS), new.select(*LINE_COLUMNS))


def compare_deliveries(landing: Landing, warehouse: Warehouse) -> Report:
    """Write the diff of the two latest deliveries and report difference counts per column."""
    diff = warehouse.table(DIFFERENCES_TABLE).replace(
        compare_last_deliveries(landing.read("installed_base"))
    )
    surplus = {
        name: {"old": old, "new": new}
        for name, old, new in count_surplus_by_column(diff.read()).collect()
    }
    return log_report(
        "delivery_row_diff",
        **{name: surplus.get(name, {"old": 0, "new": 0}) for name in LINE_COLUMNS}
    )


def delivery_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric multiset difference between the rows of the two latest deliveries."""
    warehouse = Warehouse.scratch(spark)
    compare_deliveries(Landing(spark, data_dir), warehouse)
    return warehouse.table(DIFFERENCES_TABLE).read()


def delivery_column_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values in each of the two latest deliveries that are unmatched in the other."""
    return count_surplus_by_column(
        compare_last_deliveries(Landing(spark, data_dir).read("installed_base"))
    )
