"""Load sheets with no declared schema by inferring column types from their data."""

import re
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.profiling import cast_to_inferred_type, infer_table_contract
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing, cell
from deskmill.tables.warehouse import Warehouse

PROFILE_TABLE = "sheet_profiles"


def inferred_table_name(sheet: str) -> str:
    """Build a unique table name for a sheet, escaping unsafe or ambiguous characters as their code points."""
    return "inferred_" + re.sub(
        r"[^a-z0-9_]|_(?=\d)", lambda match: f"_{ord(match[0])}x", sheet
    )


def load_inferred_tables(landing: Landing, warehouse: Warehouse) -> Report:
    """Profile every sheet, then overwrite one typed table per sheet, with columns ``cell_1``, ``cell_2`` and so on."""
    data_rows = landing.read("sheet_rows").where(F.col("row_no") > 1)
    profile = (
        warehouse.table(PROFILE_TABLE)
        .replace(infer_table_contract(data_rows, ["sheet"]))
        .read()
    )
    columns = defaultdict(list)
    for sheet, position, inferred_type in sorted(
        profile.select("sheet", "position", "inferred_type").collect()
    ):
        columns[sheet].append(
            cast_to_inferred_type(cell(position), inferred_type).alias(
                f"cell_{position}"
            )
        )

    def load_sheet(sheet: str) -> str:
        table = warehouse.table(inferred_table_name(sheet))
        table.replace(
            landing.data_rows(sheet).select("line_no", "file_name", *columns[sheet])
        )
        return table.name

    return log_report(
        "flat_file_profile",
        tables=run_concurrently(
            landing.spark, *(partial(load_sheet, sheet) for sheet in columns)
        ),
    )


def flat_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and width of each column position in every sheet."""
    warehouse = Warehouse.scratch(spark)
    load_inferred_tables(Landing(spark, data_dir), warehouse)
    return warehouse.table(PROFILE_TABLE).read()
