"""Load the sales orders workbook into the sales funnel table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.identifiers import customer_number
from deskmill.functions.parsing import parse_sheet_date, parse_sheet_integer
from deskmill.functions.text import match_key
from deskmill.functions.times import to_period
from deskmill.operators.contracts import ColumnSpec, convert_columns, split_rejects
from deskmill.operators.joins import lookup_first
from deskmill.operators.loads import replace_range
from deskmill.operators.sheets import apply_corrections
from deskmill.plans import closing
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

FUNNEL_TABLE = "sales_funnel"
REJECTS_TABLE = "sales_rejects"
CORRECTIONS_TABLE = "corrections"

COMPLETED = "TERMINADO"

ORDER_COLUMNS = (
    ColumnSpec("order_no"),
    ColumnSpec("entered", parse=parse_sheet_date, required=True),
    ColumnSpec("enabled", parse=parse_sheet_date, on_error="null"),
    ColumnSpec("status", clean=lambda column: F.upper(F.trim(column))),
    ColumnSpec("units", parse=parse_sheet_integer),
    ColumnSpec("customer_no", source="tax_id", clean=customer_number),
    ColumnSpec("employee_id", clean=F.trim),
    ColumnSpec("supervisor"),
    ColumnSpec("service"),
)


def read_orders(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Return the typed orders and the rows rejected for an invalid entry date or unit count."""
    return split_rejects(convert_columns(landing.sheet("ventas"), ORDER_COLUMNS))


def build_funnel(
    orders: DataFrame, corrections: DataFrame, staff: DataFrame
) -> DataFrame:
    """Correct seller IDs and add the supervisor ID and evaluation date (``enabled`` if completed, else ``entered``)."""
    supervisors = staff.select(
        "line_no",
        match_key("name").alias("name"),
        F.col("employee_id").alias("supervisor_id"),
    )
    corrected = apply_corrections(orders, "employee_id", corrections)
    enriched = lookup_first(
        corrected,
        supervisors,
        {"name": match_key("supervisor")},
        [F.desc("line_no")],
        "supervisor_id",
    )
    evaluated_on = F.coalesce(
        F.when(F.col("status") == COMPLETED, F.col("enabled")), "entered"
    )
    return enriched.withColumn("evaluated_on", evaluated_on).withColumn(
        "period", to_period("evaluated_on")
    )


def load_sales_funnel(
    landing: Landing, warehouse: Warehouse, *, since: date | None = None
) -> Report:
    """Overwrite funnel rows evaluated on or after ``since`` (all by default) and store rejects with their reason."""
    orders, rejected = read_orders(landing)
    corrections = landing.sheet("correcciones")
    funnel = build_funnel(orders, corrections, landing.sheet("dotacion"))
    written_count, rejected_count, _ = run_concurrently(
        landing.spark,
        lambda: replace_range(
            warehouse.table(FUNNEL_TABLE, "period"), funnel, "evaluated_on", since
        ).count(),
        lambda: warehouse.table(REJECTS_TABLE).replace(rejected).count(),
        lambda: warehouse.table(CORRECTIONS_TABLE).replace(corrections),
    )
    return log_report(
        "sales_funnel_load", written=written_count, rejected=rejected_count
    )


def sales_funnel_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reload the reopened months and return the stored sales funnel."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_sales_funnel(landing, warehouse)
    load_sales_funnel(landing, warehouse, since=closing.REOPENED_FROM)
    order_columns = [
        "line_no",
        "order_no",
        "entered",
        "evaluated_on",
        "status",
        "units",
    ]
    return (
        warehouse.table(FUNNEL_TABLE)
        .read()
        .select(*order_columns, "customer_no", "employee_id", "supervisor_id")
    )
