"""Load the four manually maintained watchlists of cases that need special attention."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.encoding import fit_code_page
from deskmill.functions.parsing import parse_iso_time, parse_sheet_integer
from deskmill.functions.times import date_of
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.joins import lookup
from deskmill.operators.quality import warn_on_violations
from deskmill.operators.sheets import (
    extract_file_headers,
    header_positions,
    missing_header_names,
    value_at,
)
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.constants import no_rows
from deskmill.tables.warehouse import Warehouse

# Maps each watchlist's sheet name (also its table name) to its flag column in the tracking table.
LIST_FLAGS = {
    "lista_gerencia": "on_management_list",
    "lista_escalamiento": "on_escalation_list",
    "lista_cierre": "on_closing_list",
    "lista_atencion": "on_care_list",
}
LIST_SCHEMA = "line_no bigint, list_name string, case_id bigint, listed_on date, root_cause string"
FILES_TABLE = "case_list_files"
HEADER_NAMES = ("Caso", "Fecha", "Causa Raiz")
CASE_ID_DIGITS = 15
ROOT_CAUSE_WIDTH = 255


def validate_watchlist_headers(landing: Landing) -> DataFrame:
    """Return each watchlist file's ``header`` and its ``missing`` required columns."""
    headers = extract_file_headers(landing.sheet_rows(*LIST_FLAGS))
    return headers.withColumn("missing", missing_header_names("header", HEADER_NAMES))


def read_watchlists(landing: Landing, headers: DataFrame) -> DataFrame:
    """Read watchlist entries from all files that have the three required columns, in any order."""
    valid_headers = headers.where(F.size("missing") == 0)
    column_positions = valid_headers.select(
        "sheet", "file_name", header_positions("header", HEADER_NAMES)
    )
    entries = lookup(
        landing.data_rows(*LIST_FLAGS),
        column_positions,
        ["sheet", "file_name"],
        how="inner",
    )
    case_id, listed_on, root_cause = (
        value_at("cells", index) for index in range(len(HEADER_NAMES))
    )
    return entries.select(
        "line_no",
        F.col("sheet").alias("list_name"),
        parse_sheet_integer(case_id, CASE_ID_DIGITS).alias("case_id"),
        date_of(parse_iso_time(listed_on)).alias("listed_on"),
        F.substring(fit_code_page(root_cause), 1, ROOT_CAUSE_WIDTH).alias("root_cause"),
    ).where(filled("case_id"))


def load_case_watchlists(landing: Landing, warehouse: Warehouse) -> Report:
    """Overwrite each watchlist table. A watchlist with no valid file is reported as failed and left unchanged."""
    files = (
        warehouse.table(FILES_TABLE).replace(validate_watchlist_headers(landing)).read()
    )
    is_valid = F.size("missing") == 0
    warn_on_violations(
        files.where(~is_valid).select("file_name", "missing"),
        "case lists lack columns and are skipped",
    )
    counts = count_by_condition(
        files,
        skipped=~is_valid,
        **{name: is_valid & (F.col("sheet") == name) for name in LIST_FLAGS}
    )
    failed_lists = [name for name in LIST_FLAGS if not counts[name]]
    drafts = warehouse.route_rows(
        read_watchlists(landing, files),
        F.col("list_name"),
        LIST_FLAGS.keys() - failed_lists,
    )
    for table, draft in drafts.items():
        table.publish(draft)
    return log_report(
        "case_watchlists", skipped_files=counts["skipped"], failed_lists=failed_lists
    )


def read_stored_watchlists(warehouse: Warehouse) -> DataFrame:
    """Union the stored watchlists, treating any that have never been loaded as empty."""
    empty_df = no_rows(warehouse.spark, LIST_SCHEMA)
    return reduce(
        DataFrame.unionByName,
        (warehouse.table(name).read(like=empty_df) for name in LIST_FLAGS),
    )


def case_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four watchlists and return their stored entries."""
    warehouse = Warehouse.scratch(spark)
    load_case_watchlists(Landing(spark, data_dir), warehouse)
    return read_stored_watchlists(warehouse)
