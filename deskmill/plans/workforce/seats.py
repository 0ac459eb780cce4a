"""Daily seat assignment snapshots and the monthly staff list."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, filled
from deskmill.functions.parsing import parse_digits, parse_iso_date
from deskmill.functions.text import name_key, trim_to_null
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.joins import Lookup, lookup, lookup_first
from deskmill.operators.loads import replace_partitions, replace_present_periods
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

HISTORY_TABLE = "seat_history"
CURRENT_TABLE = "seats_current"

# Column width limits in the downstream systems that consume the roster.
COLUMN_WIDTHS = {"seat_id": 8, "seat_label": 30, "platform": 30, "agent_name": 100}
MAX_EMPLOYEE_ID_LENGTH = 18


def join_seat_snapshot(
    df: DataFrame,
    seat_days: DataFrame,
    seat_id: ColumnLike,
    day: ColumnLike,
    *columns: str,
    join: Lookup = lookup
) -> DataFrame:
    """Add ``columns`` from the seat snapshot dated exactly ``day``, using the last row for duplicate seats."""
    snapshots = seat_days.withColumn("seat_id", F.trim("seat_id"))
    return lookup_first(
        df,
        snapshots,
        {"seat_id": seat_id, "snapshot_date": day},
        [F.desc("line_no")],
        *columns,
        join=join,
    )


def join_staff_by_name(
    df: DataFrame,
    staff: DataFrame,
    name_col: ColumnLike,
    source_col: str,
    output_col: str,
) -> DataFrame:
    """Add a column from the last staff row with a matching name, ignoring differences in whitespace and case."""
    staff_lookup = staff.select(
        "line_no", name_key("name").alias("name"), F.col(source_col).alias(output_col)
    )
    return lookup_first(
        df, staff_lookup, {"name": name_key(name_col)}, [F.desc("line_no")], output_col
    )


def build_roster(seat_days: DataFrame, staff: DataFrame) -> DataFrame:
    """Clean the seat snapshots and add each employee's latest employment dates.

    Employee IDs are joined as numbers because the seat sheet drops leading zeros. For employees with no
    end date, ``employed_to`` defaults to the snapshot date.
    """
    employee_no = parse_digits(F.trim("employee_id"), MAX_EMPLOYEE_ID_LENGTH).alias(
        "employee_no"
    )
    seats = seat_days.where(filled("seat_id")).select(
        "line_no",
        "snapshot_date",
        *(F.trim(name).alias(name) for name in COLUMN_WIDTHS),
        trim_to_null("agent_tax_id").alias("agent_tax_id"),
        employee_no,
    )
    employment = staff.select(
        "*",
        employee_no,
        parse_iso_date("joined").alias("joined_on"),
        parse_iso_date("left").alias("employed_to"),
    )
    latest_first = [F.desc("period"), F.desc("line_no")]
    roster = lookup_first(
        seats,
        employment,
        ["employee_no"],
        latest_first,
        "employee_id",
        "joined_on",
        "employed_to",
    )
    return roster.withColumn(
        "employed_to", F.coalesce("employed_to", "snapshot_date")
    ).drop("employee_no")


def load_seat_roster(
    landing: Landing, warehouse: Warehouse, *, day: date | None = None
) -> Report:
    """Overwrite the seat history for ``day`` (default: all landed dates) and publish the latest snapshot as current."""
    history = warehouse.table(HISTORY_TABLE, "snapshot_date")
    roster = build_roster(landing.read("seat_days"), landing.sheet("dotacion"))
    if day is None:
        written = replace_present_periods(
            history, roster, delivered=landing.read("seat_days")
        )
    else:
        written = replace_partitions(history, roster, {day})
    counts = count_by_condition(
        written.read(),
        **{name: F.length(name) > width for name, width in COLUMN_WIDTHS.items()},
    )
    warehouse.table(CURRENT_TABLE).replace(
        history.read(only=sorted(history.partitions())[-1:])
    )
    return log_report("seat_roster", rows=counts.pop("rows"), over_width=counts)


def seat_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the seat history: one cleaned snapshot per day, with employment dates."""
    warehouse = Warehouse.scratch(spark)
    load_seat_roster(Landing(spark, data_dir), warehouse)
    return warehouse.table(HISTORY_TABLE).read()
