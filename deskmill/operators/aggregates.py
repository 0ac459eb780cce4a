"""Aggregations that go beyond a single ``groupBy``."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, any_of, as_column, filled
from deskmill.functions.times import following_period
from deskmill.operators.joins import lookup
from deskmill.operators.ranking import deduplicate_by_key

# Percentiles use log-scale histogram buckets, each spanning about 3% of its values' magnitude.
_BLOCKS_PER_LOG_UNIT = 32


def build_count_aggregates(**conditions: ColumnLike) -> dict[str, Column]:
    """Build aggregates for total ``rows`` and a count per named condition, usable as observed metrics on a write."""
    return {
        "rows": F.count("*"),
        **{name: F.count_if(condition) for name, condition in conditions.items()},
    }


def compute_aggregates(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute the named aggregates over all rows in a single pass."""
    return (
        df.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .first()
        .asDict()
    )


def count_by_condition(df: DataFrame, **conditions: ColumnLike) -> dict[str, int]:
    """Count total ``rows`` and the rows matching each named condition in a single pass."""
    return compute_aggregates(df, **build_count_aggregates(**conditions))


def latest_values(df: DataFrame, column: ColumnLike, limit: int) -> list[Any]:
    """Return the ``limit`` largest distinct non-null values in descending order."""
    values_df = df.select(as_column(column).alias("value")).dropna().distinct()
    return [
        row.value for row in values_df.orderBy(F.desc("value")).limit(limit).collect()
    ]


def filter_latest_periods(
    df: DataFrame, column: str, num_periods: int = 1
) -> DataFrame:
    """Filter to the latest periods or dates in the data, using a literal predicate so Spark can prune the scan."""
    return df.where(F.col(column).isin(latest_values(df, column, num_periods)))


def latest_where(
    condition: Column, time_col: ColumnLike, *values: ColumnLike
) -> Column:
    """Aggregate to a struct of the latest row matching ``condition``, breaking ties by the largest values."""
    return F.max(F.when(condition, F.struct(time_col, *values)))


def most_frequent_value(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent value for each key, breaking ties by the smallest value."""
    counts_df = (
        df.where(filled(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_votes"))
    )
    return deduplicate_by_key(counts_df, keys, [F.desc("_votes"), column]).drop(
        "_votes"
    )


def build_unambiguous_mapping(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the keys that have exactly one distinct value, with that value and its row count (``sightings``)."""
    grouped = df.where(filled(key_col, value_col)).groupBy(key_col)
    summary_df = grouped.agg(
        F.min(value_col).alias("_least"),
        F.max(value_col).alias(value_col),
        F.count("*").alias("sightings"),
    )
    return summary_df.where(F.col("_least") == F.col(value_col)).drop("_least")


def concat_group(value_col: str, order_by: Sequence[str], separator: str) -> Column:
    """Concatenate a group's values into one string, sorted ascending by ``order_by`` with nulls first."""
    sorted_structs = F.sort_array(
        F.collect_list(
            F.struct(*order_by, F.col(value_col).cast("string").alias("_text"))
        )
    )
    return F.array_join(sorted_structs["_text"], separator)


def carry_forward_period(df: DataFrame, period: str = "period") -> DataFrame:
    """Copy the latest period's rows into the following month and flag the copies as ``carried``."""
    latest_period = df.agg(F.max(period)).scalar()
    carried_flags = F.when(
        F.col(period) == latest_period, F.lit([False, True])
    ).otherwise(F.lit([False]))
    output_period = F.when(F.col("carried"), following_period(period)).otherwise(
        F.col(period)
    )
    exploded_df = df.withColumn("_copies", carried_flags).withColumn(
        "carried", F.explode("_copies")
    )
    return exploded_df.withColumn(period, output_period).drop("_copies")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles of each key's non-null values, preserving decimal precision.

    Spark's ``percentile`` holds all distinct values of a key in one task's memory. This function
    first builds a histogram to find the narrow buckets containing the target ranks, then sorts
    only the values in those buckets.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT
    )
    values_df = df.where(filled(value_col)).select(
        *keys, value_col, bucket.alias("_block")
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_block")
    key_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = (
        values_df.groupBy(*keys, "_block")
        .agg(F.count("*").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(bucket_window) - F.col("_size"),
                "_total": F.sum("_size").over(key_window),
            }
        )
    )

    # Ranks are zero-based and may be fractional.
    target_ranks = {
        name: (F.col("_total") - 1) * F.lit(Decimal(str(quantile)))
        for name, quantile in quantiles.items()
    }
    start = F.col("_before")
    end = F.col("_before") + F.col("_size")
    target_buckets_df = histogram_df.where(
        any_of((rank > start - 1) & (rank < end) for rank in target_ranks.values())
    )
    candidates_df = lookup(
        values_df, target_buckets_df, [*keys, "_block"], how="inner", null_safe=True
    )
    counts_df = candidates_df.groupBy(*keys, "_before", "_total", value_col).count()
    ranked_df = counts_df.withColumn(
        "_upto",
        start
        + F.sum("count").over(Window.partitionBy(*keys, start).orderBy(value_col)),
    )

    def interpolate_at_rank(rank: Column) -> Column:
        lower = F.min(F.when(F.col("_upto") > F.floor(rank), F.col(value_col)))
        upper = F.min(F.when(F.col("_upto") > F.ceil(rank), F.col(value_col)))
        return lower + (upper - lower) * F.max(rank % 1).cast("decimal(6,6)")

    return ranked_df.groupBy(*keys).agg(
        *(interpolate_at_rank(rank).alias(name) for name, rank in target_ranks.items())
    )
