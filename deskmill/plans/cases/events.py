"""Extract tags, latest comments and terminal status transitions from the case log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, map_values
from deskmill.functions.text import match_key, name_key
from deskmill.functions.times import to_period
from deskmill.operators.aggregates import latest_where
from deskmill.operators.joins import flag_membership
from deskmill.operators.loads import replace_range
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans import closing
from deskmill.plans.cases.records import (
    COMMENTS,
    HISTORY,
    STATUS_FIELD,
    filter_log_feed,
)
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Draft, Table, Warehouse

TAGS_TABLE = "comment_tags"
# Lookback window: comments can arrive up to this long after they were written.
RECOMPUTE_WINDOW = timedelta(days=5)

TAG = r"\[[^\[\]]+\]"
PENDING_TAG = r"\[P\d{3}\]"

# Maps each source status to its terminal state.
TERMINAL_STATES = {
    "RESUELTO": "resolved",
    "FINALIZADO": "finished",
    "CERRADO": "closed",
    "CANCELADO": "cancelled",
    "CANCELED": "cancelled",
    "RECHAZADO": "rejected",
}


def extract_tag_mentions(case_log: DataFrame) -> DataFrame:
    """Return one row per distinct bracketed ``tag`` in each comment."""
    comments = filter_log_feed(case_log, COMMENTS).where(filled("case_id", "logged_at"))
    tags = F.array_distinct(F.regexp_extract_all("body", F.lit(TAG), 0))
    return comments.select(
        "case_id", "logged_at", F.explode(tags).alias("tag"), "author", "loaded_at"
    )


def extract_tags(case_log: DataFrame) -> DataFrame:
    """Deduplicate tag mentions by case, time and tag, keeping the author and load time from the earliest batch."""
    deduplicated_df = deduplicate_by_key(
        extract_tag_mentions(case_log),
        ["case_id", "logged_at", "tag"],
        ["loaded_at", F.asc_nulls_last("author")],
    )
    return deduplicated_df.withColumnRenamed("loaded_at", "first_loaded_at")


def store_tags(
    case_log: DataFrame, warehouse: Warehouse, since: date | None = None
) -> Draft:
    """Overwrite the stored tags logged on or after ``since``, or all tags if it is None."""
    tags_df = extract_tags(case_log).withColumn("period", to_period("logged_at"))
    return replace_range(
        warehouse.table(TAGS_TABLE, "period"), tags_df, "logged_at", since
    )


def refresh_tags(comments: Table, warehouse: Warehouse) -> None:
    """Recompute tags for the comment table's monthly partitions that have changed since the last refresh."""
    table = warehouse.table(TAGS_TABLE, "period")
    version = comments.version()
    last_processed_version = table.marks().get(comments.name, 0)
    changed_months = comments.partitions_changed_since(last_processed_version)
    tags_df = extract_tags(comments.read(only=changed_months)).withColumn(
        "period", to_period("logged_at")
    )
    table.publish(
        table.stage(tags_df),
        lambda month: month in changed_months or not last_processed_version,
        {comments.name: version},
    )


def load_comment_tags(
    landing: Landing, warehouse: Warehouse, *, since: date | None = None
) -> Report:
    """Recompute and overwrite tags for comments written on or after ``since``, or for all comments if it is None."""
    return log_report(
        "comment_tags",
        written=store_tags(landing.read("case_log"), warehouse, since).count(),
    )


def comment_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tags of all case comments after a full load and a reload of the last five days."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_comment_tags(landing, warehouse)
    load_comment_tags(landing, warehouse, since=closing.RUN_DAY - RECOMPUTE_WINDOW)
    return warehouse.table(TAGS_TABLE).read().drop("period")


def latest_comments(case_log: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Return each case's latest comment, latest staff comment and latest pending reason code given by staff."""
    comments = filter_log_feed(case_log, COMMENTS).where(filled("case_id", "logged_at"))
    staff_names_df = staff_df.select(name_key("name").alias("name"))
    flagged_df = flag_membership(
        comments, staff_names_df, {"name": name_key("author")}, "by_staff"
    )
    with_code_df = flagged_df.withColumn(
        "code", F.array_max(F.regexp_extract_all("body", F.lit(PENDING_TAG), 0))
    )
    by_staff = F.col("by_staff")
    latest, latest_by_staff = (
        latest_where(condition, "logged_at", "author", "body")
        for condition in (F.lit(True), by_staff)
    )
    return with_code_df.groupBy("case_id").agg(
        latest["logged_at"].alias("last_comment_at"),
        latest["author"].alias("last_comment_by"),
        latest["body"].alias("last_comment"),
        latest_by_staff["logged_at"].alias("staff_comment_at"),
        latest_by_staff["author"].alias("staff_comment_by"),
        latest_by_staff["body"].alias("staff_comment"),
        latest_where(by_staff & filled("code"), "logged_at", "code")["code"].alias(
            "pending_code"
        ),
    )


def latest_transitions(case_log: DataFrame) -> DataFrame:
    """Return the time (``<state>_at``) and author (``<state>_by``) of the last transition per case and terminal state."""
    status_changes_df = filter_log_feed(case_log, HISTORY).where(
        match_key("field_name") == STATUS_FIELD.upper()
    )
    transitions_df = status_changes_df.withColumn(
        "state", map_values(match_key("new_value"), TERMINAL_STATES)
    )
    agg_exprs = []
    for state in dict.fromkeys(TERMINAL_STATES.values()):
        latest = latest_where(F.col("state") == state, "logged_at", "author")
        agg_exprs += [
            latest["logged_at"].alias(f"{state}_at"),
            latest["author"].alias(f"{state}_by"),
        ]
    return (
        transitions_df.where(filled("case_id", "logged_at", "state"))
        .groupBy("case_id")
        .agg(*agg_exprs)
    )


def case_latest_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and by whom each case was last resolved, finished, closed, cancelled and rejected."""
    return latest_transitions(Landing(spark, data_dir).read("case_log"))
