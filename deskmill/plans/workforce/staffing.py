"""Staffing versus demand: forecast ingestion and half-hourly staffing actuals."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import HALF_HOUR, floor_time, add_seconds
from deskmill.operators.loads import append_new_keys
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.operators.sheets import GridLayout, extract_grid_blocks
from deskmill.plans.traffic.feeds import is_abandoned, is_offered, queue
from deskmill.plans.workforce.intervals import parse_valid_intervals, sum_state_seconds
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing, cell
from deskmill.tables.warehouse import Warehouse

FORECAST_TABLE = "staffing_forecast"

# A forecast sheet has one block of 48 half-hour rows per weekday; FORECAST_CELLS lists the cells to extract.
FORECAST_GRID = GridLayout(first_row=3, blocks=7, block_rows=48)
FORECAST_CELLS = {
    "day_text": 2,
    "weekday": 3,
    "slot": 4,
    "unit": 5,
    "calls": 6,
    "handle_time": 8,
    "workload": 9,
    "agents": 12,
    "staff": 16,
}
# The fraction of paid time that planners expect to lose to absence and breaks.
SHRINKAGE = Decimal("0.15")


def append_staffing_forecast(landing: Landing, warehouse: Warehouse) -> Report:
    """Append new half-hourly rows from the landed forecast grids, leaving existing rows unchanged."""
    forecast_df = extract_grid_blocks(landing.data_rows("curva"), FORECAST_GRID).select(
        "line_no",
        "file_name",
        "block",
        "slot_no",
        *(cell(position).alias(name) for name, position in FORECAST_CELLS.items()),
        F.lit(SHRINKAGE).cast("decimal(3,2)").alias("shrinkage"),
    )
    # Planners reuse a file for the next week, so rows are keyed by content rather than line number.
    appended_df = append_new_keys(
        warehouse.table(FORECAST_TABLE),
        forecast_df,
        forecast_df.drop("line_no").columns,
    )
    return log_report("staffing_forecast_append", appended=appended_df.count())


def staffing_forecast_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staffing forecast into a scratch warehouse and return one row per half hour of each grid."""
    warehouse = Warehouse.scratch(spark)
    append_staffing_forecast(Landing(spark, data_dir), warehouse)
    return warehouse.table(FORECAST_TABLE).read()


def interval_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staffed seats, occupancy, and offered and abandoned contacts per half hour and queue."""
    landing = Landing(spark, data_dir)
    intervals_df = parse_valid_intervals(
        landing.read("agent_intervals").where(filled("pcrc"))
    )
    slots_df = intervals_df.withColumn(
        "slot_at", add_seconds("work_date", F.floor(F.col("minute") / 30) * HALF_HOUR)
    )
    occupancy = F.try_divide(
        F.sum(sum_state_seconds("t_talk", "t_hold", "t_acw")),
        F.sum(sum_state_seconds("t_login")),
    )
    staffing_df = (
        deduplicate_by_key(slots_df, ["slot_at", "seat_id"], ["line_no"])
        .groupBy("slot_at", queue().alias("queue"))
        .agg(F.count("*").alias("seats"), occupancy.alias("occupancy"))
    )
    demand_df = (
        landing.read("traffic")
        .where(is_offered() & filled("start_at", "pcrc"))
        .groupBy(
            floor_time("start_at", HALF_HOUR).alias("slot_at"), queue().alias("queue")
        )
        .agg(
            F.count("*").alias("offered"), F.count_if(is_abandoned()).alias("abandoned")
        )
    )
    return staffing_df.join(demand_df, ["slot_at", "queue"], "full").fillna(
        0, ["seats", "offered", "abandoned"]
    )
