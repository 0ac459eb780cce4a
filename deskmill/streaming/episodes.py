"""Sessionize each caller's answered contacts into episodes, with a maximum gap of one day between contacts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true
from deskmill.functions.times import (
    DAY,
    floor_time,
    to_period,
    add_seconds,
    time_bucket_index,
)
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.loads import merge_by_key
from deskmill.periods import period_of_day
from deskmill.plans.traffic.feeds import caller_number, is_answered
from deskmill.running import Report
from deskmill.sources.landing import Landing
from deskmill.streaming.batches import (
    make_batch_bookmark,
    process_available_batches,
    is_batch_committed,
    get_affected_days,
)
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

EPISODES_TABLE = "recontact_episodes"
CALLER_KEY = ["number", "media"]
MAX_GAP_SECONDS = DAY


def _extract_contacts(traffic: DataFrame) -> DataFrame:
    answered = traffic.where(is_answered() & filled("media"))
    return with_non_null_columns(
        answered, number=caller_number(), at=floor_time("agent_start_at")
    ).select(*CALLER_KEY, "at")


def _build_partial_episodes(contacts: DataFrame) -> DataFrame:
    """Pre-aggregate by caller and time bucket. Buckets span the maximum gap, so each group belongs to one episode."""
    grouped = contacts.groupBy(
        *CALLER_KEY, time_bucket_index("at", MAX_GAP_SECONDS).alias("slice")
    )
    spans = grouped.agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.count("*").alias("contacts"),
    )
    return spans.drop("slice")


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each caller's full or partial episodes that overlap or are within the maximum gap of each other."""
    window = Window.partitionBy(*CALLER_KEY).orderBy("first_at", "last_at")
    cutoff = add_seconds(
        F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        MAX_GAP_SECONDS,
    )
    return (
        episodes.withColumn("opens", ~is_true(F.col("first_at") <= cutoff))
        .withColumn("episode", F.count_if("opens").over(window))
        .groupBy(*CALLER_KEY, "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("contacts").alias("contacts"),
        )
        .drop("episode")
    )


def _upsert_episodes(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Merge a batch into its callers' stored episodes, updating only the monthly partitions it can affect.

    Episodes that cross a month boundary are stored in the null partition, which every batch includes.
    """
    table = warehouse.table(EPISODES_TABLE, "period")
    if is_batch_committed(table, number):
        return
    period_column = {
        "period": F.when(
            to_period("first_at") == to_period("last_at"), to_period("last_at")
        )
    }
    partial_episodes = materialize(
        _build_partial_episodes(batch), warehouse.spark
    ).withColumns(period_column)
    months = {
        None,
        *map(
            period_of_day,
            get_affected_days(partial_episodes, "first_at", MAX_GAP_SECONDS // DAY),
        ),
    }

    def merge_with_existing(existing: DataFrame) -> DataFrame:
        return merge_episodes(existing.unionByName(partial_episodes)).withColumns(
            period_column
        )

    merge_by_key(
        table,
        partial_episodes,
        CALLER_KEY,
        merge_with_existing,
        months,
        make_batch_bookmark(number),
    )


def stream_recontact_episodes(
    landing: Landing, warehouse: Warehouse, *, files_per_batch: int | None = None
) -> Report:
    """Update each caller's episodes. A late-arriving contact can merge two existing episodes."""
    return process_available_batches(
        landing,
        {"traffic": _extract_contacts},
        warehouse,
        EPISODES_TABLE,
        _upsert_episodes,
        files_per_batch,
    )


def stored_episodes(warehouse: Warehouse) -> DataFrame:
    """Return one row per episode, including open ones, with its first and last timestamps and contact count."""
    return warehouse.table(EPISODES_TABLE).read().drop("period")
