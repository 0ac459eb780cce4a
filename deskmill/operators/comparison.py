"""Compare two versions of a table, by key or as multisets of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true


def diff_by_key(
    base_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per unmatched key and one per changed value of a matched key.

    Both inputs must be unique by key. ``kind`` is ONLY_BASE, ONLY_NEW or CHANGED. Value comparisons
    are null-safe, and numbers within a column's absolute tolerance are treated as equal.
    """
    tolerances = tolerances or {}
    value_cols = [name for name in base_df.columns if name not in keys]
    base_row, new_row = F.col("_base"), F.col("_new")

    def build_diff_struct(
        name: str, kind: Column, base_value: Column, new_value: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            kind.alias("kind"),
            base_value.cast("string").alias("base_value"),
            new_value.cast("string").alias("new_value"),
        )

    def compare_column(name: str) -> Column:
        is_equal = base_row[name].eqNullSafe(new_row[name])
        if name in tolerances:
            is_equal |= is_true(
                F.abs(base_row[name].cast("double") - new_row[name]) <= tolerances[name]
            )
        return build_diff_struct(
            name, F.when(~is_equal, "CHANGED"), base_row[name], new_row[name]
        )

    unmatched_kind = F.when(new_row.isNull(), "ONLY_BASE").when(
        base_row.isNull(), "ONLY_NEW"
    )
    unmatched_diff = F.array(
        build_diff_struct("", unmatched_kind, F.lit(None), F.lit(None))
    )
    joined_df = base_df.select(*keys, F.struct(*value_cols).alias("_base")).join(
        new_df.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )
    diffs = F.when(unmatched_kind.isNotNull(), unmatched_diff).otherwise(
        F.array(*map(compare_column, value_cols))
    )
    return (
        joined_df.where(~base_row.eqNullSafe(new_row))
        .select(*keys, F.inline(diffs))
        .where(filled("kind"))
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between inputs, with ``old_count`` and ``new_count``."""
    combined_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    counts_df = combined_df.groupBy(*old_df.columns).agg(
        F.count_if(~F.col("_is_new")).alias("old_count"),
        F.count_if("_is_new").alias("new_count"),
    )
    return counts_df.where(F.col("old_count") != F.col("new_count"))


def count_surplus_by_column(diff_df: DataFrame) -> DataFrame:
    """Count each column's unmatched values on either side of a ``diff_rows`` result.

    This helps identify which columns cause the differences. Columns with no unmatched values are omitted.
    """
    value_cols = [
        name for name in diff_df.columns if name not in ("old_count", "new_count")
    ]
    count_delta = (F.col("new_count") - F.col("old_count")).alias("_growth")
    values_df = diff_df.select(
        count_delta, *(F.col(name).cast("string") for name in value_cols)
    )
    grouped = values_df.unpivot("_growth", value_cols, "column_name", "value").groupBy(
        "column_name", "value"
    )
    return (
        grouped.agg(F.sum("_growth").alias("net"))
        .where(F.col("net") != 0)
        .groupBy("column_name")
        .agg(
            F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("old_surplus"),
            F.sum(F.greatest("net", F.lit(0))).alias("new_surplus"),
        )
    )
