"""Skew-tolerant window operations for keys that may be too large for a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import DAY, MINUTE, time_bucket_index
from deskmill.operators.joins import lookup
from deskmill.operators.skew import has_hot_key
from deskmill.tables.scratch import materialize

_SALTS_PER_PARTITION = 8


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_slice_seconds(df: DataFrame) -> int:
    """Return a time slice length, in seconds, that spreads one month of a single key over all shuffle partitions."""
    return min(max(30 * DAY // _get_shuffle_partitions(df), MINUTE), DAY)


def with_neighbour_times(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_number_col: str,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add ``previous_at`` and ``next_at``, the lag and lead of ``time_col`` within each key.

    A switchboard number can account for a large share of all contacts, so a hot key is never sorted in one task.
    Lag and lead are first computed within time slices. Only the first and last row of each slice enter the
    cross-slice window, so its size is bounded by the date range. Rows with the same timestamp are likewise
    split into blocks by ``row_number_col``, which is also the tiebreaker.
    All other keys need a single shuffle.
    """
    partition_levels = [
        [F.col(time_col), F.floor(F.col(row_number_col) / block_rows)],
        [time_bucket_index(time_col, _get_slice_seconds(df))],
        [],
    ]

    # Salt rows that already have both values to spread them evenly and keep them out of the unresolved rows' windows.
    salt = F.pmod(
        F.xxhash64(row_number_col),
        F.lit(_SALTS_PER_PARTITION * _get_shuffle_partitions(df)),
    )
    resolved_salt = F.when(filled("previous_at", "next_at"), salt)

    def fill_lag_lead(input_df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(
            time_col, row_number_col
        )
        return input_df.withColumns(
            {
                "previous_at": F.coalesce("previous_at", F.lag(time_col).over(window)),
                "next_at": F.coalesce("next_at", F.lead(time_col).over(window)),
            }
        )

    is_hot_key = has_hot_key(df, keys)
    initial_df = df.withColumns(dict.fromkeys(["previous_at", "next_at"], F.lit(None)))
    hot_key_df = initial_df.where(is_hot_key)
    for level_cols in partition_levels:
        hot_key_df = fill_lag_lead(hot_key_df, *level_cols, resolved_salt)
    return hot_key_df.unionByName(fill_lag_lead(initial_df.where(~is_hot_key)))


def with_running_totals(
    df: DataFrame, time_col: str, amount_cols: Mapping[str, str]
) -> DataFrame:
    """Add a running total for each ``output name: integer column`` pair. Timestamps must be distinct.

    Range partitioning gives partitions of similar size regardless of the timestamp distribution. Running sums are
    computed in parallel and offset by the preceding partitions' totals. Only those totals are collected, one per task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(time_col).withColumn("_block", F.spark_partition_id())
    )
    totals = {
        partition_id: sums
        for partition_id, *sums in partitioned_df.groupBy("_block")
        .sum(*amount_cols.values())
        .collect()
    }
    running_window = Window.partitionBy("_block").orderBy(time_col)
    running_totals = {}
    for i, (output_col, amount_col) in enumerate(amount_cols.items()):
        partition_sums = (
            totals[partition_id][i] or 0 if partition_id in totals else 0
            for partition_id in range(max(totals, default=0))
        )
        running_totals[output_col] = F.get(
            F.lit(list(accumulate(partition_sums, initial=0))), "_block"
        ) + F.sum(amount_col).over(running_window)
    return partitioned_df.withColumns(running_totals).drop("_block")


def with_next_event_time(
    df: DataFrame, keys: Sequence[str], time_col: str, is_event: Column, output_col: str
) -> DataFrame:
    """Add the time of the key's first event strictly after each row, or null if the row's key or time is null.

    Only distinct timestamps are sorted, within time slices. The cross-slice window has one row per key and slice.
    """
    event_time = F.min(F.when(is_event, F.col(time_col))).alias("_event")
    distinct_times_df = (
        df.where(filled(*keys, time_col)).groupBy(*keys, time_col).agg(event_time)
    )
    sliced_df = materialize(
        distinct_times_df.withColumn(
            "_slice", time_bucket_index(time_col, _get_slice_seconds(df))
        )
    )
    slice_summary_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.min("_event").alias("_event")
    )
    cross_slice_df = slice_summary_df.select(
        *keys,
        "_slice",
        _min_over_following_rows("_event", keys, "_slice").alias("_later"),
    )
    in_slice_df = sliced_df.withColumn(
        "_soon", _min_over_following_rows("_event", [*keys, "_slice"], time_col)
    )
    next_events_df = in_slice_df.join(cross_slice_df, [*keys, "_slice"])
    return lookup(
        df,
        next_events_df.select(
            *keys, time_col, F.coalesce("_soon", "_later").alias(output_col)
        ),
        [*keys, time_col],
    )


def find_value_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal values within each key (gaps and islands).

    Each run has a 1-based ``run_no``, its value, its start time and ``next_at``, the start time of the next run.
    Inputs must be non-null, with distinct timestamps per key. Runs are detected within time slices. A window over
    one row per slice then identifies runs that cross a slice boundary and counts the preceding runs.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    sliced_df = df.select(
        *keys,
        time_col,
        value_col,
        time_bucket_index(time_col, _get_slice_seconds(df)).alias("_slice"),
    )
    run_starts_df = sliced_df.withColumn(
        "_same", F.lag(value_col).over(slice_window).eqNullSafe(F.col(value_col))
    ).where(~F.col("_same"))
    run_cols = {
        "_turn": F.row_number().over(slice_window),
        "_next": F.lead(time_col).over(slice_window),
    }
    runs_df = materialize(run_starts_df.withColumns(run_cols))

    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    is_continuation = (
        F.lag(F.max_by(value_col, time_col))
        .over(cross_slice_window)
        .eqNullSafe(F.min_by(value_col, time_col))
    )
    slice_summary_df = runs_df.groupBy(*keys, "_slice").agg(
        is_continuation.cast("int").alias("_carried"),
        (F.count("*") - is_continuation.cast("int")).alias("_opened"),
        F.when(is_continuation, F.min("_next"))
        .otherwise(F.min(time_col))
        .alias("_first"),
    )
    prior_run_count = (
        F.sum("_opened").over(cross_slice_window) - F.col("_opened")
    ).alias("_before")
    slice_offsets_df = slice_summary_df.select(
        *keys,
        "_slice",
        "_carried",
        prior_run_count,
        _min_over_following_rows("_first", keys, "_slice").alias("_later"),
    )
    new_runs_df = runs_df.join(slice_offsets_df, [*keys, "_slice"]).where(
        F.col("_turn") > F.col("_carried")
    )
    run_no = (F.col("_before") + F.col("_turn") - F.col("_carried")).alias("run_no")
    return new_runs_df.select(
        *keys,
        run_no,
        value_col,
        time_col,
        F.coalesce("_next", "_later").alias("next_at"),
    )


def _min_over_following_rows(
    column: str, keys: Sequence[str], order_col: str
) -> Column:
    """Return the minimum over a key's following rows. Descending order makes this a single-pass running minimum."""
    descending_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min(column).over(descending_window)
