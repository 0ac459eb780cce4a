"""Read multiple Excel workbooks into a single DataFrame."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

from deskmill.functions.columns import filled
from deskmill.functions.parsing import serial_to_timestamp
from deskmill.operators.joins import lookup
from deskmill.operators.ranking import number_rows
from deskmill.operators.sheets import header_positions, missing_header_names, value_at
from deskmill.sources import xlsx
from deskmill.sources.delimited import FileScan, build_file_scan
from deskmill.tables.scratch import materialize

MAX_ROWS_PER_SHEET = 1_048_576

# Pickle the parser by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)


def _read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )


def _scan_valid_workbooks(
    files: DataFrame, sheet: str | None, required_columns: Sequence[str]
) -> FileScan:
    """Return the rows of each readable workbook that has the sheet, with all required columns in its first row.

    Archives are not splittable, so the unit of work is one workbook, which the format limits to about a million
    rows per sheet. Each row includes its workbook's ``header_row`` and the ``positions`` of the required columns.
    """
    unpack = partial(xlsx.unpack_workbooks, sheet=sheet)
    raw_rows = materialize(
        files.select("path", "content").mapInArrow(
            unpack, from_arrow_schema(xlsx.ROW_SCHEMA)
        )
    )
    workbooks = raw_rows.groupBy("file_path").agg(
        F.max("problem").alias("problem"),
        F.min("row_no").alias("header_row"),
        F.min_by("cells", "row_no").alias("header"),
    )
    missing = missing_header_names("header", required_columns)
    header_error = F.when(
        F.size(missing) > 0,
        F.concat(F.lit("missing columns: "), F.array_join(missing, ", ")),
    )
    validated = materialize(
        workbooks.withColumn("problem", F.coalesce("problem", header_error))
    )
    skipped = dict(
        validated.where(filled("problem")).select("file_path", "problem").collect()
    )
    layouts = validated.where(F.isnull("problem")).select(
        "file_path", "header_row", header_positions("header", required_columns)
    )
    return build_file_scan(
        lookup(raw_rows, layouts, ["file_path"], how="inner"), skipped
    )


def _cast_cell(field: StructField, index: int) -> Column:
    """Cast a cell to its declared type. Text cells in numeric or date columns become null."""
    text = value_at("cells", index)
    number = F.when(value_at("kinds", index) != xlsx.TEXT, text)
    if isinstance(field.dataType, NumericType):
        direct_cast = number.try_cast(field.dataType)
        return F.coalesce(
            direct_cast, number.try_cast("double").try_cast(field.dataType)
        )
    if isinstance(field.dataType, DateType | TimestampNTZType):
        return serial_to_timestamp(number).cast(field.dataType)
    return text.try_cast(field.dataType)


def read_workbooks(
    spark: SparkSession, folder: str, sheet: str, schema: StructType
) -> FileScan:
    """Union the named sheet across workbooks, matching schema columns against each sheet's first row.

    Duplicate header names resolve to the first occurrence. Rows include ``file_path`` and ``sheet_row``.
    Workbooks that are corrupt, or are missing the sheet or a column, are skipped entirely.
    """
    rows, skipped = _scan_valid_workbooks(
        _read_workbook_files(spark, folder), sheet, schema.names
    )
    columns = (
        _cast_cell(field, index).alias(field.name) for index, field in enumerate(schema)
    )
    data_rows = rows.where(F.col("row_no") > F.col("header_row"))
    return FileScan(
        data_rows.select(*columns, "file_path", F.col("row_no").alias("sheet_row")),
        skipped,
    )


def read_sheet_rows(spark: SparkSession, folder: str) -> FileScan:
    """Read the first sheet of each ``<folder>/<layout>/*.xlsx`` workbook as the ``sheet_rows`` feed.

    All cells are returned as strings, with dates formatted as ``yyyy-MM-dd HH:mm:ss``. File
    modification time determines the arrival order of the workbooks.
    """

    def format_cell(value: Column, cell_type: Column) -> Column:
        return F.coalesce(
            F.when(cell_type == xlsx.DATE, serial_to_timestamp(value).cast("string")),
            value,
        )

    files = _read_workbook_files(spark, folder)
    rows, skipped = _scan_valid_workbooks(files, None, [])
    file_metadata = files.select(
        F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at")
    )
    enriched = lookup(
        rows,
        number_rows(file_metadata, ["modified_at", "file_path"], "file_no"),
        ["file_path"],
    )
    sheet_rows = enriched.select(
        ((F.col("file_no") - 1) * MAX_ROWS_PER_SHEET + F.col("row_no")).alias(
            "line_no"
        ),
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        F.element_at(F.split("file_path", "/"), -2).alias("sheet"),
        "row_no",
        F.col("modified_at").cast("timestamp_ntz"),
        F.zip_with("cells", "kinds", format_cell).alias("cells"),
    )
    return FileScan(sheet_rows, skipped)
