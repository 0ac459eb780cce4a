"""Time in status: each case's consecutive status intervals, derived from the change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.times import literal, seconds_between
from deskmill.operators.windows import find_value_runs
from deskmill.plans import closing
from deskmill.plans.cases.records import is_terminal_status, extract_status_changes
from deskmill.sources.landing import Landing


def build_status_intervals(case_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per case and status interval up to ``as_of``.

    The last interval is measured up to ``as_of``, or has a null duration if its status is terminal.
    Timestamp ties within a case resolve to the maximum status, so duplicates and arrival order have no effect.
    """
    cutoff = literal(as_of)
    changes = extract_status_changes(case_log).where(F.col("logged_at") <= cutoff)
    deduplicated = changes.groupBy("case_id", "logged_at").agg(
        F.max("status").alias("status")
    )
    interval_end = F.coalesce("next_at", F.when(~is_terminal_status(), cutoff))
    return find_value_runs(deduplicated, ["case_id"], "logged_at", "status").select(
        "case_id",
        F.col("run_no").cast("int").alias("stay_no"),
        "status",
        F.col("logged_at").alias("entered_at"),
        F.col("next_at").alias("left_at"),
        seconds_between("logged_at", interval_end).cast("long").alias("stay_seconds"),
    )


def case_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's status intervals with their start time, end time and duration."""
    return build_status_intervals(
        Landing(spark, data_dir).read("case_log"), closing.AS_OF
    )
