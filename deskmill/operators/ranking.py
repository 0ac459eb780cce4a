"""Top-N selection, deduplication and row numbering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, filled
from deskmill.tables.scratch import materialize


def keep_top_n(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Keep the first ``n`` rows per key. Null keys form their own group.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only a few rows
    per task. ``order_by`` should define a total order; otherwise ties are broken arbitrarily.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``."""
    return keep_top_n(df, keys, order_by, 1)


def keep_last_ingested(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the last ingested row per key, dropping rows with a null in any key column."""
    return deduplicate_by_key(df.where(filled(*keys)), keys, [F.desc("line_no")])


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers without a single-partition sort.

    A range-partitioned sort gives each partition a contiguous range of rows with consecutive local IDs.
    Per-partition row counts then determine the offset to add to those IDs.
    """
    id_columns = {
        "_stretch": F.spark_partition_id(),
        "_local_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        sorted_df.groupBy("_stretch").agg(F.min("_local_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = F.col("_local_id") + F.get(F.lit(offsets), F.col("_stretch"))
    return sorted_df.withColumn(output_col, row_number).drop(*id_columns)


def number_rows_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key, keeping all rows. Null keys form their own group.

    A ranking window would sort each key in a single task. Instead, rows are numbered globally with a range-partitioned
    sort, which can split a hot key across partitions, and each key's starting offset is then subtracted.
    """
    numbered = number_rows(df, [*keys, *order_by], "_position")
    groups = numbered.groupBy(*(F.col(key).alias(f"_own_{key}") for key in keys))
    offsets = groups.agg(F.min("_position").alias("_first"))
    joined = numbered.join(
        offsets, [F.col(key).eqNullSafe(F.col(f"_own_{key}")) for key in keys]
    )
    return joined.withColumn(output_col, F.col("_position") - F.col("_first") + 1).drop(
        "_position", *offsets.columns
    )
