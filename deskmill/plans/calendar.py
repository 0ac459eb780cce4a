"""The service desk's working calendar and the date dimension shared by the reporting models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import date_key, date_of, is_weekend
from deskmill.operators.business_time import WorkingCalendar, build_business_calendar
from deskmill.operators.loads import append_new_keys
from deskmill.operators.quality import collect_rules
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

TABLE = "dim_date"
# Dates outside this range are likely typos and must not extend the dimension by centuries.
FIRST_YEAR = 2020
LAST_YEAR = 2035

# Display names for the Spanish-language reports.
MONTH_NAMES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def load_working_calendar(landing: Landing) -> WorkingCalendar:
    """Return the default calendar, with additional holidays from the ``holidays`` feed if present."""
    if not landing.has("holidays"):
        return WorkingCalendar()
    return WorkingCalendar(
        holidays=tuple(
            row.day for row in collect_rules(landing.read("holidays"), "holidays")
        )
    )


def extend_date_dimension(
    warehouse: Warehouse,
    df: DataFrame,
    time_col: str,
    calendar: WorkingCalendar,
    strays: bool = True,
) -> None:
    """Append missing dates so the dimension spans a contiguous range of full years covering ``time_col``.

    If ``strays`` is true, each date outside the supported years also gets a row, with a null working-day index, so
    that every fact has a matching dimension row.
    """
    table = warehouse.table(TABLE)
    calendar = replace(calendar, first_year=FIRST_YEAR, last_year=LAST_YEAR)
    years_df = df.where(calendar.covers(time_col)).select(
        F.year(time_col).alias("year")
    )
    if table.exists():
        years_df = years_df.union(
            table.read()
            .where(calendar.covers("calendar_date"))
            .select(F.year("calendar_date"))
        )
    min_year, max_year = years_df.agg(F.min("year"), F.max("year")).first()
    days_df = build_business_calendar(warehouse.spark, calendar).where(
        F.year("day").between(F.lit(min_year), F.lit(max_year))
    )
    if strays:
        out_of_range_df = (
            df.where(filled(time_col) & ~calendar.covers(time_col))
            .select(date_of(time_col).alias("day"))
            .distinct()
        )
        out_of_range_df = out_of_range_df.withColumn(
            "working", calendar.is_working_day(F.col("day"))
        )
        days_df = days_df.unionByName(out_of_range_df, allowMissingColumns=True)
    dimension_df = days_df.select(
        F.col("day").alias("calendar_date"),
        date_key("day").alias("date_key"),
        F.quarter("day").alias("quarter"),
        F.get(F.lit(MONTH_NAMES), F.month("day") - 1).alias("month_name"),
        F.get(F.lit(DAY_NAMES), F.weekday("day")).alias("day_name"),
        (F.weekday("day") + 1).alias("weekday"),
        F.weekofyear("day").alias("iso_week"),
        is_weekend("day").alias("weekend"),
        "working",
        "working_index",
    )
    append_new_keys(table, dimension_df, ["calendar_date"])


def read_date_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the date dimension with the working-day index rebased to its earliest date.

    The stored index is relative to a fixed date, so backfilling earlier years does not change existing rows.
    """
    dimension_df = warehouse.table(TABLE).read()
    index_offset = dimension_df.agg(
        F.min(F.col("working_index") - F.col("working").cast("int"))
    ).scalar()
    return dimension_df.withColumn(
        "working_index", F.col("working_index") - index_offset
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day of the years in which cases were opened, with names, week and working-day index."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    extend_date_dimension(
        warehouse,
        landing.read("case_extracts"),
        "opened_at",
        load_working_calendar(landing),
        strays=False,
    )
    return read_date_dimension(warehouse)
