"""Overlap detection for time intervals without a pairwise self-join.

Two intervals overlap if each starts strictly before the other ends, so adjacent intervals do not.
Every interval must have non-null endpoints, with ``end >= start``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true
from deskmill.functions.times import DAY, MINUTE, time_bucket_index
from deskmill.operators.joins import lookup
from deskmill.operators.windows import with_running_totals


def count_overlaps(
    df: DataFrame, start: str, end: str, output_col: str = "overlaps"
) -> DataFrame:
    """Add the number of other intervals that overlap each interval.

    This is the number that started before its end minus the number that had ended by its start.
    Both are running totals over time, so the cost does not grow with concurrency.
    """
    is_instant = F.col(start) == F.col(end)
    endpoints = df.select(
        F.posexplode(F.array(start, end)).alias("is_end", "at"),
        is_instant.alias("instant"),
    )
    endpoint_counts = endpoints.groupBy("at").agg(
        F.count_if(F.col("is_end") == 0).alias("starts"),
        F.count_if(F.col("is_end") == 1).alias("ends"),
        F.count_if(F.col("instant") & (F.col("is_end") == 0)).alias("_instants"),
    )
    totals = with_running_totals(
        endpoint_counts, "at", {"started": "starts", "_ended": "ends"}
    )
    end_lookup = totals.select(
        "at", (F.col("started") - F.col("starts")).alias("_started")
    )
    start_lookup = totals.select("at", "_ended", "_instants")
    # A positive-length interval counts itself, so subtract one. For a zero-length interval, add back
    # all zero-length intervals at that timestamp, which were counted as ended but not as started.
    correction = F.when(is_instant, F.col("_instants")).otherwise(-1)
    joined_df = lookup(lookup(df, end_lookup, {"at": end}), start_lookup, {"at": start})
    overlap_count = F.col("_started") - F.col("_ended") + correction
    return joined_df.withColumn(output_col, overlap_count).drop(
        "_started", "_ended", "_instants"
    )


def _explode_time_bins(
    df: DataFrame, group: str, start: str, end: str, bin_seconds: int
) -> DataFrame:
    """Explode each interval into one row per ``_bin`` that it spans.

    Overlapping intervals share the bin of the later start, so intervals spanning more than two dates
    are expanded only for days on which an interval in their group starts. This limits row explosion
    when a mistyped end date is centuries away.
    """
    first_day = time_bucket_index(start, DAY)
    last_day = time_bucket_index(end, DAY)
    bins_per_day = DAY // bin_seconds
    bounds_df = df.withColumns(
        {
            "_first": time_bucket_index(start, bin_seconds),
            "_last": time_bucket_index(end, bin_seconds),
        }
    )
    is_long = last_day - first_day > 1
    day = F.col("_day")
    start_days = df.select(group, first_day.alias("_day")).distinct()
    daily_df = lookup(
        bounds_df.where(is_long),
        start_days,
        [group],
        "inner",
        where=day.between(first_day, last_day),
    )
    daily_ranges = daily_df.withColumns(
        {
            "_first": F.greatest("_first", day * bins_per_day),
            "_last": F.least("_last", (day + 1) * bins_per_day - 1),
        }
    )
    bin_ranges = bounds_df.where(~is_long).unionByName(daily_ranges.drop("_day"))
    return bin_ranges.withColumn("_bin", F.explode(F.sequence("_first", "_last"))).drop(
        "_first", "_last"
    )


def find_overlapping_labels(
    df: DataFrame,
    id_cols: Sequence[str],
    group: str,
    label: str,
    start: str,
    end: str,
    bin_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """For each interval, return the sorted distinct ``labels`` of other overlapping intervals in its group.

    Overlapping intervals with the same label are first merged within each time bin. This limits the
    join to a few matches per label regardless of concurrency, so the cost scales with output size.
    Intervals that overlap no other labelled interval are omitted. ``bin_seconds`` must divide a day evenly.
    """
    binned_df = _explode_time_bins(
        df.select(*id_cols, group, label, start, end), group, start, end, bin_seconds
    )
    interval_counts = (
        binned_df.where(filled(label)).groupBy(group, "_bin", label, start, end).count()
    )
    window = Window.partitionBy(group, "_bin", label).orderBy(start, end)
    overlaps_previous = is_true(
        F.col(start)
        < F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    merged_intervals = (
        interval_counts.withColumn("_opens", ~overlaps_previous)
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(group, "_bin", F.col(label).alias("_label"), "_span")
        .agg(
            F.min(start).alias("_from"),
            F.max(end).alias("_to"),
            F.sum("count").alias("_members"),
        )
    )
    overlaps = (F.col("_from") < F.col(end)) & (F.col("_to") > F.col(start))
    has_other_interval = ~F.col("_label").eqNullSafe(F.col(label)) | (
        F.col("_members") > 1
    )
    matched_df = lookup(
        binned_df,
        merged_intervals,
        [group, "_bin"],
        how="inner",
        where=overlaps & has_other_interval,
    )
    return matched_df.groupBy(*id_cols).agg(
        F.sort_array(F.collect_set("_label")).alias("labels")
    )
