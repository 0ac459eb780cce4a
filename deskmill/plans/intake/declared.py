"""Declarative, schema-driven loads for sales targets, commission bands, cancellations and staff lists."""

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from deskmill.errors import UnreadableInputError
from deskmill.operators.contracts import (
    convert_columns,
    column_spec_from_field,
    split_rejects,
)
from deskmill.operators.loads import replace_from_period
from deskmill.operators.quality import require_no_violations
from deskmill.periods import ALL_PERIODS, validate_period
from deskmill.running import Report, log_report
from deskmill.sources.delimited import read_delimited
from deskmill.sources.landing import Landing
from deskmill.sources.workbooks import read_workbooks
from deskmill.tables.warehouse import Table, Warehouse

STAFF_TABLE = "staff"
STAFF_COLUMNS = """
    period int NOT NULL, employee_id varchar(15) NOT NULL, seat_id varchar(8), name varchar(100),
    unit varchar(30), previous_unit varchar(30), joined date, `left` date"""


def plain_name(header: str) -> str:
    """Normalize a header to an ASCII snake_case column name such as ``senalizacion_total``, stripping accents."""
    unaccented = (
        unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    )
    return "_".join(re.findall(r"[a-z0-9]+", unaccented.lower()))


def read_text_columns(
    spark: SparkSession, folder: str, schema: StructType, sheet: str | None = None
) -> DataFrame:
    """Read the given columns from a folder's delimited files or workbook sheets; fail if any file lacks a column."""
    scan = (
        read_workbooks(spark, folder, sheet, schema)
        if sheet
        else read_delimited(spark, folder, schema)
    )
    if scan.skipped:
        raise UnreadableInputError(f"files in {folder} cannot be read: {scan.skipped}")
    return scan.rows.drop("unreadable")


def _write_converted_rows(
    converted: DataFrame, table: Table, period: int, strict: bool
) -> dict[str, int]:
    accepted, rejected = split_rejects(converted)
    if strict:
        require_no_violations(
            rejected.select("errors", "raw"),
            f"rows do not fit the columns of {table.name}",
        )
    rejects = table.warehouse.table(f"{table.name}_rejects").replace(rejected)
    written = (
        replace_from_period(table, accepted, period)
        if table.partition_by
        else table.replace(accepted)
    )
    return {"written": written.count(), "rejected": rejects.count()}


def load_declared_files(
    warehouse: Warehouse,
    *,
    folder: str,
    table: str,
    columns: str,
    sheet: str | None = None,
    period_column: str | None = None,
    period: int = ALL_PERIODS,
    strict: bool = False,
) -> Report:
    """Load a folder of delimited files, or one sheet of its workbooks, into a table defined by a DDL schema.

    ``columns`` declares the headers to read, e.g. ``Periodo int NOT NULL, Asesor varchar(100)``. The table is
    overwritten in full or, given an integer ``period_column``, from ``period`` onward. Invalid rows go to
    ``<table>_rejects``, or fail the load if ``strict`` is set. An unreadable file always fails the load.
    """
    period = validate_period(period)
    declared_schema = StructType.fromDDL(columns)
    string_schema = StructType(
        [StructField(name, StringType()) for name in declared_schema.names]
    )
    raw_rows = read_text_columns(warehouse.spark, folder, string_schema, sheet)
    rows = raw_rows.toDF(*map(plain_name, raw_rows.columns))
    contract = [
        column_spec_from_field(field, plain_name(field.name))
        for field in declared_schema
    ]
    converted = convert_columns(rows, contract, keep=rows.columns[len(contract) :])
    target = warehouse.table(
        table, plain_name(period_column) if period_column else None
    )
    return log_report(table, **_write_converted_rows(converted, target, period, strict))


def load_staff_list(
    landing: Landing, warehouse: Warehouse, *, period: int = ALL_PERIODS
) -> Report:
    """Cast the monthly staff list to its schema and overwrite partitions from ``period`` onward."""
    period = validate_period(period)
    contract = [
        column_spec_from_field(field, field.name)
        for field in StructType.fromDDL(STAFF_COLUMNS)
    ]
    converted = convert_columns(landing.sheet("dotacion"), contract)
    return log_report(
        "staff_list_load",
        **_write_converted_rows(
            converted, warehouse.table(STAFF_TABLE, "period"), period, strict=False
        ),
    )


def staff_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the monthly staff list with each employee's seat, unit and employment dates."""
    warehouse = Warehouse.scratch(spark)
    load_staff_list(Landing(spark, data_dir), warehouse)
    return (
        warehouse.table(STAFF_TABLE)
        .read()
        .withColumnsRenamed({"joined": "joined_on", "left": "left_on"})
    )
