"""Transfer tables to and from external systems using delimited files or JDBC."""

from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import matches
from deskmill.operators.aggregates import latest_values
from deskmill.running import Report, log_report
from deskmill.sources.database import Database, copy_table, read_database
from deskmill.sources.delimited import read_export, write_delimited
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import is_local, new_scratch_path
from deskmill.tables.warehouse import Warehouse

# Spark config key for the JDBC URL used by ``database_table_copy``.
DATABASE_URL_CONF_KEY = "spark.deskmill.database.url"


def export_latest_periods(
    landing: Landing,
    warehouse: Warehouse,
    *,
    table: str,
    periods: int = 2,
    period_column: str | None = None,
) -> Report:
    """Export a table's latest periods, or all rows if no period column is given, overwriting the previous export."""
    rows, selected_periods = landing.read(table), None
    if period_column:
        valid_rows = rows.where(matches(F.col(period_column).cast("string"), r"\d{6}"))
        selected_periods = latest_values(valid_rows, period_column, periods)
        rows = rows.where(F.col(period_column).isin(selected_periods))
    folder = warehouse.publish_files(f"{table}_export", partial(write_delimited, rows))
    return log_report(
        "latest_periods_export",
        periods=selected_periods,
        rows=rows.count(),
        folder=folder,
    )


def latest_periods_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the two latest traffic periods and read them back as a downstream loader would."""
    landing = Landing(spark, data_dir)
    export = export_latest_periods(
        landing, Warehouse.scratch(spark), table="traffic", period_column="period"
    )
    rows = read_export(spark, export["folder"], landing.read("traffic").schema)
    return rows.select(
        "line_no",
        "period",
        "feed",
        "conn_id",
        "agent_start_at",
        "phone",
        "t_talk",
        "business_result",
    )


def copy_to_database(
    landing: Landing, *, url: str, table: str, row_filter: str | None = None
) -> Report:
    """Copy a landed table, optionally filtered, to a database, overwriting the table of the same name."""
    row_count = copy_table(landing.read(table), Database(url), table, row_filter)
    return log_report("database_table_copy", table=table, rows=row_count)


def copy_from_database(
    warehouse: Warehouse,
    *,
    url: str,
    table: str,
    split_by: str | None = None,
    row_filter: str | None = None,
) -> Report:
    """Overwrite the same-named warehouse table from a database, partitioning the read on numeric ``split_by``."""
    rows = read_database(warehouse.spark, Database(url), table, split_by)
    copied = warehouse.table(table.rpartition(".")[2]).replace(
        rows.where(row_filter) if row_filter else rows
    )
    return log_report("database_table_import", table=table, rows=copied.count())


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database, accessible only from the local session's JVM."""
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_CONF_KEY} to a JDBC address that all executors can reach"
        )
    folder = urlsplit(new_scratch_path(spark)).path
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}.log")
    return f"jdbc:derby:{folder};create=true"


def database_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the survey answers to a database table and read them back."""
    url = spark.conf.get(DATABASE_URL_CONF_KEY, None) or create_embedded_database_url(
        spark
    )
    copy_to_database(Landing(spark, data_dir), url=url, table="survey_answers")
    return read_database(spark, Database(url), "survey_answers", split_by="line_no")
