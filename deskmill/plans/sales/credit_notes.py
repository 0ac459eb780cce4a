"""Load credit notes from dashboard exports that end with total and filter-note footer rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true
from deskmill.functions.parsing import parse_double, parse_iso_date
from deskmill.functions.times import to_period
from deskmill.operators.contracts import ColumnSpec, convert_columns, split_rejects
from deskmill.operators.loads import replace_partitions
from deskmill.operators.quality import warn_on_violations
from deskmill.operators.sheets import apply_corrections, detect_footers
from deskmill.plans import closing
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing, cell
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Draft, Warehouse

SHEET = "notas_credito"
TABLE = "credit_notes"
REJECTS_TABLE = "credit_note_rejects"
FOOTERS_TABLE = "credit_note_footers"

# Markers in the first cell that identify a footer row.
TOTAL_LABEL = "Total"
FILTER_NOTE_START = "Filtros aplicad"

NOTE_COLUMNS = (
    ColumnSpec("tax_id", required=True),
    ColumnSpec("customer"),
    ColumnSpec("folio"),
    ColumnSpec("issued", parse=parse_iso_date, required=True),
    ColumnSpec("net", parse=parse_double),
    ColumnSpec("vat", parse=parse_double),
    ColumnSpec("total", parse=parse_double),
    ColumnSpec("agent"),
)


def trim_report_footer(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Return the report rows without footers, and the count of ``footer_rows`` removed per file."""
    is_empty = ~is_true(F.exists("cells", F.isnotnull))
    is_footer_candidate = (
        is_empty | (cell(1) == TOTAL_LABEL) | cell(1).startswith(FILTER_NOTE_START)
    )
    flagged_rows = materialize(
        detect_footers(landing.data_rows(SHEET), is_footer_candidate)
    )
    footer_counts = flagged_rows.groupBy("file_name").agg(
        F.count_if("is_footer").alias("footer_rows")
    )
    return (
        landing.sheet(SHEET).join(
            flagged_rows.where("is_footer"), "line_no", "left_anti"
        ),
        footer_counts,
    )


def _record_footers(warehouse: Warehouse, footer_counts: DataFrame) -> None:
    stored = warehouse.table(FOOTERS_TABLE).replace(footer_counts).read()
    warn_on_violations(
        stored.where(F.col("footer_rows") == 0).select("file_name"),
        "exports lack a footer and may be cut off",
    )


def load_credit_notes(
    landing: Landing,
    warehouse: Warehouse,
    *,
    year: int | None = None,
    month: int | None = None
) -> Report:
    """Overwrite one monthly partition of credit notes, or the whole table if no month is given."""
    if (year is None) != (month is None):
        raise ValueError("give both year and month, or neither")
    rows, footer_counts = trim_report_footer(landing)
    accepted, rejected = split_rejects(convert_columns(rows, NOTE_COLUMNS))
    corrected = apply_corrections(accepted, "agent", landing.sheet("correcciones"))
    notes = corrected.select(
        "line_no",
        to_period("issued").alias("period"),
        *(spec.target for spec in NOTE_COLUMNS)
    )

    def write_notes() -> Draft:
        table = warehouse.table(TABLE, "period")
        return (
            table.replace(notes)
            if year is None
            else replace_partitions(table, notes, {year * 100 + month})
        )

    notes_draft, rejects_draft, _ = run_concurrently(
        landing.spark,
        write_notes,
        lambda: warehouse.table(REJECTS_TABLE).replace(rejected),
        lambda: _record_footers(warehouse, footer_counts),
    )
    return log_report(
        "credit_notes_load", written=notes_draft.count(), rejected=rejects_draft.count()
    )


def credit_notes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reload the closing month and return the stored credit notes."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_credit_notes(landing, warehouse)
    load_credit_notes(
        landing,
        warehouse,
        year=closing.CLOSING_FROM.year,
        month=closing.CLOSING_FROM.month,
    )
    return warehouse.table(TABLE).read()
