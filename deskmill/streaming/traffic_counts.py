"""Half-hourly contact counts, recomputed as late and redelivered records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.text import is_blank
from deskmill.functions.times import HALF_HOUR, floor_time, to_period
from deskmill.operators.joins import semi_join
from deskmill.operators.loads import replace_by_key
from deskmill.running import Report
from deskmill.sources.landing import Landing
from deskmill.streaming.batches import (
    process_available_batches,
    read_days,
    get_affected_days,
)
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

RECORDS_TABLE = "stream_contact_records"
COUNTS_TABLE = "traffic_counts"
WINDOW_KEY = ["feed", "window_start"]
LONG_WAIT_SECONDS = 60


def _extract_contact_records(traffic: DataFrame) -> DataFrame:
    return traffic.where(filled("start_at") & ~is_blank("conn_id")).select(
        "feed",
        "conn_id",
        "start_at",
        "t_queue",
        floor_time("start_at", HALF_HOUR).alias("window_start"),
        to_period("start_at").alias("period"),
    )


def _recompute_window_counts(
    warehouse: Warehouse, batch: DataFrame, number: int
) -> None:
    """Recompute the half-hour windows affected by a batch. Records are deduplicated, so replays are idempotent."""
    records = warehouse.table(RECORDS_TABLE, "period")
    windows = materialize(records.append(batch).read().select(*WINDOW_KEY).distinct())
    days = get_affected_days(windows, "window_start")
    affected_rows = semi_join(
        read_days(records, "window_start", days), windows, WINDOW_KEY
    )
    contacts = affected_rows.groupBy(*WINDOW_KEY, "period", "conn_id", "start_at").agg(
        F.max("t_queue").alias("wait")
    )
    counts = contacts.groupBy(*WINDOW_KEY, "period").agg(
        F.count("*").alias("contacts"),
        F.count_if(F.col("wait") > LONG_WAIT_SECONDS).alias("long_waits"),
        F.max("wait").alias("max_wait"),
    )
    replace_by_key(
        warehouse.table(COUNTS_TABLE, "period"), counts, [*WINDOW_KEY, "period"]
    )


def stream_traffic_counts(
    landing: Landing, warehouse: Warehouse, *, files_per_batch: int | None = None
) -> Report:
    """Update the contact count, long-wait count and maximum wait per feed and half-hour window."""
    return process_available_batches(
        landing,
        {"traffic": _extract_contact_records},
        warehouse,
        COUNTS_TABLE,
        _recompute_window_counts,
        files_per_batch,
    )


def stored_traffic_counts(warehouse: Warehouse) -> DataFrame:
    """Return the counts as of the latest micro-batch, one row per feed and half-hour window."""
    return warehouse.table(COUNTS_TABLE).read().drop("period")
