"""Load monthly sales targets and commission bands, and compute each agent's attainment and commission."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.parsing import parse_period, parse_sheet_integer
from deskmill.functions.text import blank_to_null
from deskmill.operators.contracts import (
    ColumnSpec,
    convert_columns,
    build_source_schema,
)
from deskmill.operators.joins import lookup
from deskmill.operators.quality import (
    check_schema,
    require_no_violations,
    require_unique,
)
from deskmill.plans.intake.declared import read_text_columns
from deskmill.plans.sales.orders import COMPLETED, FUNNEL_TABLE
from deskmill.running import Report, log_report, run_concurrently
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

RELEASE = "sales_targets"
TARGETS_TABLE = "sales_targets"
BANDS_TABLE = "commission_bands"
ATTAINMENT_TABLE = "sales_attainment"

_PERIOD_SPEC = ColumnSpec("period", parse=parse_period, required=True)
_amount_spec = partial(
    ColumnSpec, parse=parse_sheet_integer, required=True, bounds=(0, 999_999_999)
)

TARGET_COLUMNS = (
    _PERIOD_SPEC,
    ColumnSpec("employee_id", clean=blank_to_null, required=True),
    _amount_spec("target_units"),
)
BAND_COLUMNS = (
    _PERIOD_SPEC,
    _amount_spec("band"),
    _amount_spec("from_percent"),
    _amount_spec("pay_per_unit"),
)


def _parse_and_validate(
    sheet: DataFrame, contract: Sequence[ColumnSpec], name: str
) -> DataFrame:
    """Parse a sheet, failing on any invalid row or duplicate key (the first two columns) because pay depends on it."""
    check_schema(sheet.schema, build_source_schema(contract), name)
    converted = materialize(convert_columns(sheet, contract, keep=()))
    require_no_violations(
        converted.where(F.size("errors") > 0).select("errors", "raw"),
        f"rows do not fit {name}",
    )
    require_unique(converted, converted.columns[:2], name)
    return converted.drop("errors", "raw")


def store_targets(
    targets: DataFrame, bands: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Validate both raw sheets, then overwrite both typed tables together and return their row counts."""
    sheets = {
        TARGETS_TABLE: (targets, TARGET_COLUMNS),
        BANDS_TABLE: (bands, BAND_COLUMNS),
    }
    validated = run_concurrently(
        warehouse.spark,
        *(partial(_parse_and_validate, *args, name) for name, args in sheets.items()),
    )
    tables = map(warehouse.table, sheets)
    drafts = {
        table: table.stage(df, count=F.count("*"))
        for table, df in zip(tables, validated, strict=True)
    }
    warehouse.publish_together(
        RELEASE,
        {table: (draft, lambda partition: True) for table, draft in drafts.items()},
    )
    return {table.name: draft.figures["count"] for table, draft in drafts.items()}


def load_sales_targets(
    warehouse: Warehouse,
    *,
    targets: str,
    bands: str,
    targets_sheet: str | None = None,
    bands_sheet: str | None = None,
) -> Report:
    """Overwrite the targets and commission bands from two folders of delimited files, or workbooks if a sheet is named.

    Expected headers: period, employee_id, target_units for targets; period, band, from_percent, pay_per_unit for bands.
    """
    raw_targets = read_text_columns(
        warehouse.spark, targets, build_source_schema(TARGET_COLUMNS), targets_sheet
    )
    raw_bands = read_text_columns(
        warehouse.spark, bands, build_source_schema(BAND_COLUMNS), bands_sheet
    )
    return log_report(
        "sales_targets", **store_targets(raw_targets, raw_bands, warehouse)
    )


def target_attainment(
    funnel: DataFrame, targets: DataFrame, bands: DataFrame
) -> DataFrame:
    """Compute attainment, band and commission for each employee and month with a target or completed sales.

    The rate of the highest band reached applies to all units, and commission is zero below the first band. Band and
    commission are null when there is no target.
    """
    sales = funnel.where(F.col("status") == COMPLETED).select(
        "employee_id", "period", "units"
    )
    by_employee_month = sales.unionByName(targets, allowMissingColumns=True).groupBy(
        "employee_id", "period"
    )
    totals = by_employee_month.agg(
        F.max("target_units").alias("target_units"),
        F.zeroifnull(F.sum("units")).alias("sold_units"),
    )
    meets_threshold = 100 * F.col("sold_units") >= F.col("from_percent").cast(
        "long"
    ) * F.col("target_units")
    qualifying_bands = lookup(totals, bands, ["period"], where=meets_threshold).groupBy(
        totals.columns
    )
    pay_per_unit = F.zeroifnull(F.max_by("pay_per_unit", "band"))
    return qualifying_bands.agg(
        F.try_divide("sold_units", "target_units").alias("attainment"),
        F.when(filled("target_units"), F.zeroifnull(F.max("band"))).alias("band"),
        F.when(filled("target_units"), F.col("sold_units") * pay_per_unit).alias(
            "commission"
        ),
    )


def build_sales_attainment(warehouse: Warehouse) -> Report:
    """Rebuild the attainment table from the stored funnel, targets and bands."""
    targets, bands = (
        table.read()
        for table in warehouse.released(RELEASE, [TARGETS_TABLE, BANDS_TABLE]).values()
    )
    table = warehouse.table(ATTAINMENT_TABLE)
    attainment = target_attainment(warehouse.table(FUNNEL_TABLE).read(), targets, bands)
    draft = table.stage(
        attainment,
        without_target=F.count_if(F.isnull("band")),
        commission=F.sum("commission"),
    )
    table.publish(draft)
    return log_report("sales_target_attainment", **draft.figures)
