"""Load the sales leads that agents submit by form and measure their conversion to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.identifiers import customer_number
from deskmill.functions.parsing import parse_sheet_date
from deskmill.functions.text import clean_text, empty_to_null
from deskmill.functions.times import to_period
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.contracts import ColumnSpec, convert_columns
from deskmill.operators.joins import join_latest_between
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.operators.sheets import apply_corrections, fix_swapped_columns
from deskmill.plans.sales.orders import COMPLETED, read_orders
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.sources.schemas import SHEET_LAYOUTS
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

LEADS_TABLE = "sales_leads"
REJECTS_TABLE = "sales_lead_rejects"
CONVERSION_TABLE = "sales_lead_conversion"

TAX_ID_PATTERN = r"\d{6,9}-?[\dkK]"
LEAD_COLUMNS = (
    ColumnSpec("entered", parse=parse_sheet_date, on_error="null"),
    ColumnSpec("employee_id", width=15),
    ColumnSpec("tax_id", width=15),
    ColumnSpec("customer", width=100),
    ColumnSpec("service", width=50),
    ColumnSpec("remark", width=800),
)


def read_leads(landing: Landing) -> DataFrame:
    """Read and clean leads. ``swapped`` flags a swapped tax ID and name; ``rejected_for`` names the invalid column."""
    submissions = landing.sheet("senales").withColumns(
        {name: clean_text(name) for name in SHEET_LAYOUTS["senales"]}
    )
    repaired = fix_swapped_columns(submissions, "tax_id", "customer", TAX_ID_PATTERN)
    corrected = apply_corrections(
        repaired, "employee_id", landing.sheet("correcciones")
    )
    leads = convert_columns(corrected, LEAD_COLUMNS, keep=["line_no", "swapped"])
    return leads.withColumn(
        "rejected_for", F.substring_index(F.get("errors", 0), ":", 1)
    ).drop("errors", "raw")


def load_sales_leads(landing: Landing, warehouse: Warehouse) -> Report:
    """Overwrite the leads table. Rows that exceed a column's length limit are rejected rather than truncated."""
    target_table = F.when(F.isnull("rejected_for"), LEADS_TABLE).otherwise(
        REJECTS_TABLE
    )
    drafts = warehouse.route_rows(
        read_leads(landing), target_table, [LEADS_TABLE, REJECTS_TABLE]
    )
    accepted, rejected = drafts.values()
    counts = count_by_condition(
        accepted.read().union(rejected.read()),
        swapped="swapped",
        rejected=filled("rejected_for"),
    )
    warehouse.table(REJECTS_TABLE).publish(rejected.without("swapped"))
    warehouse.table(LEADS_TABLE).publish(accepted.without("swapped", "rejected_for"))
    return log_report("sales_leads_load", **counts)


def sales_leads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load leads and return the accepted and rejected rows, each reject naming the column that is too long."""
    warehouse = Warehouse.scratch(spark)
    load_sales_leads(Landing(spark, data_dir), warehouse)
    accepted = warehouse.table(LEADS_TABLE).read()
    rejected = warehouse.table(REJECTS_TABLE).read()
    return accepted.unionByName(rejected, allowMissingColumns=True)


def deduplicate_leads(leads: DataFrame) -> DataFrame:
    """Keep the first lead per customer and day, preferring one with an agent. Leads with a null key are all kept."""
    keyed_leads = leads.select(
        "line_no",
        "employee_id",
        empty_to_null(customer_number()).alias("customer_no"),
        F.col("entered").alias("day"),
    )
    fallback_key = F.when(~filled("customer_no", "day"), F.col("line_no"))
    return deduplicate_by_key(
        keyed_leads,
        ["customer_no", "day", fallback_key],
        [F.isnull("employee_id"), "line_no"],
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Keep the last workbook row per order number. Orders without a number are all kept."""
    fallback_key = F.when(F.isnull("order_no"), F.col("line_no"))
    latest = deduplicate_by_key(orders, ["order_no", fallback_key], [F.desc("line_no")])
    return latest.select("customer_no", "entered", "status", "units")


def attribute_orders_to_leads(
    leads: DataFrame, orders: DataFrame, credit_days: int
) -> DataFrame:
    """Return each deduplicated lead with metrics for the orders attributed to it.

    Each order is attributed at most once, to the customer's latest lead in the ``credit_days`` up to its entry date.
    """
    entered = F.col("entered")
    is_completed = F.col("status") == COMPLETED
    lead_days = leads.select("customer_no", "day")
    attributed = join_latest_between(
        orders, lead_days, ["customer_no"], entered - credit_days, entered, "day"
    )
    order_metrics = attributed.groupBy("customer_no", "day").agg(
        F.count("*").alias("orders"),
        F.count_if(is_completed).alias("completed_orders"),
        F.sum(F.when(is_completed, F.col("units"))).alias("units_sold"),
        F.min(F.datediff(entered, "day")).alias("days_to_order"),
    )
    joined = leads.join(order_metrics, ["customer_no", "day"], "left")
    return joined.fillna(0, ["orders", "completed_orders", "units_sold"])


def load_lead_conversion(
    landing: Landing, warehouse: Warehouse, *, credit_days: int = 90
) -> Report:
    """Overwrite the conversion funnel from leads to completed orders, aggregated by agent and lead month.

    Leads without an agent or date are grouped under a null key. The report reconciles every input row: leads are
    rejected, duplicate or counted, and orders are rejected, duplicate, attributed or unattributed.
    """
    submissions = materialize(read_leads(landing))
    orders, rejected_orders = read_orders(landing)
    leads = materialize(deduplicate_leads(submissions.where(F.isnull("rejected_for"))))
    unique_orders = materialize(deduplicate_orders(orders))
    by_agent_month = attribute_orders_to_leads(
        leads, unique_orders, credit_days
    ).groupBy("employee_id", to_period("day").alias("period"))
    converted_count = F.count_if(F.col("orders") > 0)
    funnel = by_agent_month.agg(
        F.count("*").alias("leads"),
        converted_count.alias("converted_leads"),
        F.count_if(F.col("completed_orders") > 0).alias("won_leads"),
        *(
            F.sum(name).alias(name)
            for name in ("orders", "completed_orders", "units_sold")
        ),
        (converted_count / F.count("*")).alias("conversion_rate"),
        F.avg("days_to_order").alias("mean_days_to_order"),
    )
    stored = warehouse.table(CONVERSION_TABLE).replace(funnel).read()
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("leads", "converted_leads", "won_leads", "orders")
    )
    null_checks = {
        "without_agent": "employee_id",
        "without_date": "day",
        "without_customer": "customer_no",
    }
    (
        totals,
        submission_counts,
        lead_counts,
        accepted_count,
        rejected_count,
        unique_count,
    ) = run_concurrently(
        landing.spark,
        stored.agg(*sum_exprs).first,
        lambda: count_by_condition(submissions, rejected=filled("rejected_for")),
        lambda: count_by_condition(
            leads, **{name: F.isnull(column) for name, column in null_checks.items()}
        ),
        orders.count,
        rejected_orders.count,
        unique_orders.count,
    )
    lead_metrics = {
        "landed": submission_counts["rows"],
        "rejected": submission_counts["rejected"],
        "repeated": submission_counts["rows"]
        - submission_counts["rejected"]
        - lead_counts.pop("rows"),
        "counted": totals.leads,
        "converted": totals.converted_leads,
        "won": totals.won_leads,
    }
    order_metrics = {
        "landed": accepted_count + rejected_count,
        "rejected": rejected_count,
        "repeated": accepted_count - unique_count,
        "credited": totals.orders,
        "without_lead": unique_count - totals.orders,
    }
    return log_report(
        "sales_lead_conversion", leads=lead_metrics | lead_counts, orders=order_metrics
    )


def sales_lead_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead counts, conversions to orders and completed sales, and time to order per agent and month."""
    warehouse = Warehouse.scratch(spark)
    load_lead_conversion(Landing(spark, data_dir), warehouse)
    return warehouse.table(CONVERSION_TABLE).read()
