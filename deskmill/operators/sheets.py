"""Operations on manually maintained spreadsheets: headers, footers, grids and corrections."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, filled, is_true, map_values, recode
from deskmill.functions.text import matches
from deskmill.operators.joins import update_from
from deskmill.operators.ranking import keep_top_n


def extract_file_headers(df: DataFrame) -> DataFrame:
    """Return the ``header`` per sheet and file: the cells of the earliest ingested row 1, or an empty array."""
    header = F.min(F.when(F.col("row_no") == 1, F.struct("line_no", "cells")))["cells"]
    return df.groupBy("sheet", "file_name").agg(
        F.coalesce(header, F.array()).alias("header")
    )


def missing_header_names(header: ColumnLike, names: Sequence[str]) -> Column:
    """Return the ``names`` missing from the header, preserving their order."""
    return F.array_except(F.lit(list(names)), header)


def header_positions(header: ColumnLike, names: Sequence[str]) -> Column:
    """Return a ``positions`` array with the 1-based position of each name's first occurrence in the header."""
    return F.array(
        *(F.array_position(header, name).cast("int") for name in names)
    ).alias("positions")


def value_at(cells: ColumnLike, index: int) -> Column:
    """Return the cell for the column at ``index`` in the names passed to ``header_positions``."""
    return F.get(cells, F.col("positions")[index] - 1)


def check_headers(
    headers: DataFrame, layouts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per file and column that is MISSING, EXTRA or MOVED relative to the sheet's declared layout."""
    expected_header = map_values(
        "sheet", {sheet: list(names) for sheet, names in layouts.items()}
    )
    column_name = F.explode(F.array_compact(F.array_union("declared", "header"))).alias(
        "column_name"
    )

    def find_position(array_col: str) -> Column:
        position = F.array_position(array_col, F.col("column_name")).cast("int")
        return F.when(position > 0, position)

    expected = find_position("declared")
    actual = find_position("header")
    mismatch_type = recode(
        [
            (actual.isNull(), "MISSING"),
            (expected.isNull(), "EXTRA"),
            (expected != actual, "MOVED"),
        ]
    )
    exploded = headers.withColumn("declared", expected_header).select("*", column_name)
    return exploded.select(
        "sheet",
        "file_name",
        "column_name",
        mismatch_type.alias("problem"),
        expected.alias("expected_position"),
        actual.alias("found_position"),
    ).where(filled("problem"))


def detect_footers(
    df: DataFrame, footer_condition: Column, max_rows: int = 10
) -> DataFrame:
    """Return ``file_name``, ``line_no`` and an ``is_footer`` flag for the last ``max_rows`` rows of each file.

    Only consecutive matching rows at the end of a file count as a footer; matching rows elsewhere are data.
    """
    reverse_order = [F.desc("row_no"), F.desc("line_no")]
    flagged = df.select(
        "file_name", "row_no", "line_no", is_true(footer_condition).alias("is_footer")
    )
    is_footer = F.bool_and("is_footer").over(
        Window.partitionBy("file_name").orderBy(*reverse_order)
    )
    trailing_rows = keep_top_n(flagged, ["file_name"], reverse_order, max_rows)
    return trailing_rows.select("file_name", "line_no", is_footer.alias("is_footer"))


@dataclass(frozen=True)
class GridLayout:
    """Vertically stacked blocks of equal size, separated by ``gap`` subtotal rows."""

    first_row: int
    blocks: int
    block_rows: int
    gap: int = 1


def extract_grid_blocks(df: DataFrame, grid: GridLayout) -> DataFrame:
    """Keep the rows inside the grid's blocks, adding 1-based ``block`` and ``slot_no`` columns."""
    offset = F.col("row_no").cast("long") - grid.first_row
    stride = grid.block_rows + grid.gap
    in_block = offset.between(0, grid.blocks * stride - 1) & (
        offset % stride < grid.block_rows
    )
    indices = {"block": F.floor(offset / stride) + 1, "slot_no": offset % stride + 1}
    return df.where(in_block).withColumns(
        {name: index.cast("int") for name, index in indices.items()}
    )


def fix_swapped_columns(
    df: DataFrame, id_col: str, name_col: str, id_pattern: str
) -> DataFrame:
    """Swap the ID and name where only the name matches ``id_pattern``, and flag those rows in ``swapped``."""
    is_swapped = is_true(matches(name_col, id_pattern)) & ~is_true(
        matches(id_col, id_pattern)
    )
    identifier, name = F.col(id_col), F.col(name_col)
    return df.withColumn("swapped", is_swapped).withColumns(
        {
            id_col: F.when(F.col("swapped"), name).otherwise(identifier),
            name_col: F.when(F.col("swapped"), identifier).otherwise(name),
        }
    )


def apply_corrections(
    df: DataFrame, column: str, corrections: DataFrame, scope: Column | None = None
) -> DataFrame:
    """Replace ``wrong`` values with their ``right`` values, without chaining, using the last ingested correction.

    ``scope`` restricts the corrections to a subset of rows, such as a date range.
    """
    join_key = F.col(column) if scope is None else F.when(scope, F.col(column))
    valid_corrections = corrections.where(filled("right"))
    return update_from(
        df,
        valid_corrections,
        {"wrong": join_key},
        [F.desc("line_no")],
        {column: "right"},
    )
