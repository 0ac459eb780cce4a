"""Clean case extracts: repair misencoded names, parse mixed timestamp formats and enforce column types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true, recode
from deskmill.functions.encoding import repair_text_encoding
from deskmill.functions.parsing import SERIAL_EPOCH, standardize_timestamp
from deskmill.functions.text import is_blank, normalize_nulls
from deskmill.functions.times import date_of
from deskmill.operators.contracts import (
    SMALLINT_RANGE,
    ColumnSpec,
    convert_columns,
    make_integer_parser,
)
from deskmill.operators.quality import require_no_violations
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

TYPED_TABLE = "case_columns"
REJECTS_TABLE = "case_column_rejects"


def _clean_quantity(cell: Column) -> Column:
    return normalize_nulls(F.trim(cell))


CASE_COLUMNS = (
    ColumnSpec("case_id", required=True),
    ColumnSpec(
        "qty_even",
        "quantity",
        _clean_quantity,
        make_integer_parser("half_even"),
        on_error="null",
    ),
    ColumnSpec(
        "qty_up",
        "quantity",
        _clean_quantity,
        make_integer_parser("half_up"),
        bounds=SMALLINT_RANGE,
    ),
    ColumnSpec(
        "qty_cut",
        "quantity",
        _clean_quantity,
        make_integer_parser("cut"),
        on_error="null",
    ),
    ColumnSpec("subject", code_page="replace", width=100, on_overflow="cut"),
    ColumnSpec("customer_name", width=100, on_overflow="null"),
    ColumnSpec("tax_id", width=12),
)


def text_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all extracted customer names with mojibake repaired, and log the number of repairs."""
    extracts_df = Landing(spark, data_dir).read("case_extracts")
    repaired_df = extracts_df.withColumn(
        "repaired", repair_text_encoding("customer_name")
    )
    names_df = repaired_df.select(
        "line_no",
        "repaired",
        is_true(F.col("repaired") != F.col("customer_name")).alias("changed"),
    )
    log_report("text_encoding_repair", repaired=names_df.where("changed").count())
    return names_df


def with_promised_time(extracts_df: DataFrame) -> DataFrame:
    """Parse ``promised_text`` into ``promised_at``, with an ``outcome`` of OK, EMPTY or INVALID."""
    promised_at = F.col("promised_at")
    is_empty = is_blank("promised_text") | (date_of(promised_at) == SERIAL_EPOCH)
    return (
        extracts_df.withColumn(
            "promised_at", standardize_timestamp(F.trim("promised_text"))
        )
        .withColumn(
            "outcome",
            recode([(is_empty, "EMPTY"), (promised_at.isNull(), "INVALID")], "OK"),
        )
        .withColumn("promised_at", F.when(F.col("outcome") == "OK", promised_at))
    )


def mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time promised to the customer for each extract row, parsed from mixed formats."""
    extracts_df = Landing(spark, data_dir).read("case_extracts")
    return with_promised_time(extracts_df).select("line_no", "promised_at", "outcome")


def load_case_columns(
    landing: Landing, warehouse: Warehouse, *, strict: bool = False
) -> Report:
    """Apply the column contract to the extracts and quarantine rejected rows. If ``strict``, fail on any reject."""
    converted_df = convert_columns(landing.read("case_extracts"), CASE_COLUMNS)
    is_rejected = F.size("errors") > 0
    if strict:
        require_no_violations(
            converted_df.where(is_rejected).select("line_no", "errors"),
            "case columns break their contract",
        )
    target_table = F.when(is_rejected, REJECTS_TABLE).otherwise(TYPED_TABLE)
    valid_draft, rejected_draft = warehouse.route_rows(
        converted_df, target_table, [TYPED_TABLE, REJECTS_TABLE]
    ).values()
    warehouse.table(REJECTS_TABLE).publish(rejected_draft)
    warehouse.table(TYPED_TABLE).publish(valid_draft.without("errors", "raw"))
    return log_report(
        "column_contract_load",
        loaded=valid_draft.count(),
        rejected=rejected_draft.count(),
    )


def column_contract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all converted extract rows: valid rows from the target table and rejected rows with their errors."""
    warehouse = Warehouse.scratch(spark)
    load_case_columns(Landing(spark, data_dir), warehouse)
    valid_df = (
        warehouse.table(TYPED_TABLE)
        .read()
        .withColumn("errors", F.array().cast("array<string>"))
    )
    return valid_df.unionByName(warehouse.table(REJECTS_TABLE).read().drop("raw")).drop(
        "case_id", "tax_id"
    )
