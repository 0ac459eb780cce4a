"""Track the current status of each case from out-of-order change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import to_period
from deskmill.plans.cases.records import is_terminal_status, extract_status_changes
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.streaming.batches import (
    make_batch_bookmark,
    process_available_batches,
    is_batch_committed,
)
from deskmill.tables.warehouse import Warehouse

STATUS_TABLE = "case_status"


def aggregate_case_status(status_events: DataFrame) -> DataFrame:
    """Return each case's latest status, when it first reached a terminal status, and whether it is reopened.

    Only max and min aggregates are used, so stored results can be re-aggregated with new
    events, and neither ordering nor duplicates affect the result.
    """
    latest = F.max(F.struct("status_at", "status"))
    cases = status_events.groupBy("case_id").agg(
        latest["status"].alias("status"),
        latest["status_at"].alias("status_at"),
        F.min("first_ended_at").alias("first_ended_at"),
    )
    return cases.withColumns(
        {
            "reopened": filled("first_ended_at") & ~is_terminal_status(),
            "period": to_period("status_at"),
        }
    )


def _extract_status_events(case_log: DataFrame) -> DataFrame:
    changes = extract_status_changes(case_log).withColumnRenamed(
        "logged_at", "status_at"
    )
    return changes.withColumn(
        "first_ended_at", F.when(is_terminal_status(), F.col("status_at"))
    )


def _append_statuses(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    table = warehouse.table(STATUS_TABLE, "period")
    if not is_batch_committed(table, number):
        table.append(aggregate_case_status(batch), make_batch_bookmark(number))


def stream_case_status(
    landing: Landing, warehouse: Warehouse, *, files_per_batch: int | None = None
) -> Report:
    """Upsert the status of every case with newly landed changes. The table is the only state.

    Each batch appends one row per case without reading existing rows. ``stored_case_status`` merges them on read.
    """
    return process_available_batches(
        landing,
        {"case_log": _extract_status_events},
        warehouse,
        STATUS_TABLE,
        _append_statuses,
        files_per_batch,
    )


def compact_case_status(warehouse: Warehouse) -> Report:
    """Compact the appended rows into one row per case. Run only while the stream is stopped."""
    table = warehouse.table(STATUS_TABLE, "period")
    staged = table.stage(aggregate_case_status(table.read()), cases=F.count("*"))
    table.publish(staged)
    return log_report("case_status_compaction", **staged.figures)


def stored_case_status(warehouse: Warehouse) -> DataFrame:
    """Return one status row per case as of the latest micro-batch."""
    return aggregate_case_status(warehouse.table(STATUS_TABLE).read()).drop("period")
