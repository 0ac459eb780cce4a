"""Mailbox dimension, which maps each mailbox to its agent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import is_blank
from deskmill.operators.dimensions import Dimension, merge_dimension
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans.mail.bronze import normalize_mailbox
from deskmill.plans.mail.index import (
    read_mail_from_line,
    get_message_index,
    parse_sent_time,
)
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

LAST_MESSAGES_TABLE = "mail_last_messages"


def get_mailbox_dimension(warehouse: Warehouse) -> Dimension:
    """Return the mailbox dimension. ``source`` records where each mailbox's ``agent`` came from."""
    return Dimension(
        warehouse.table("dim_mailbox"),
        "mailbox",
        "mailbox_key",
        unknown={"source": "UNKNOWN"},
    )


def _normalize_mailboxes(df: DataFrame) -> DataFrame:
    return df.where(~is_blank("mailbox")).withColumn("mailbox", normalize_mailbox())


def _update_last_messages(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Merge new lines into the table that stores the latest message per mailbox.

    A rebuild of the message index triggers a full refresh here too, because earlier lines may have changed.
    """
    table = warehouse.table(LAST_MESSAGES_TABLE)
    index_version = get_message_index(warehouse).marks().get("edition")
    next_line = (
        table.marks().get("next_line")
        if table.marks().get("edition") == index_version
        else None
    )
    message = F.struct(
        parse_sent_time().alias("sent_utc"),
        "line_no",
        F.col("agent_name").alias("agent"),
    ).alias("message")
    messages_df = _normalize_mailboxes(
        read_mail_from_line(landing, warehouse, next_line)
    ).select("mailbox", message, "line_no")
    if next_line is not None:
        messages_df = messages_df.union(table.read())
    latest_df = messages_df.groupBy("mailbox").agg(
        F.max("message").alias("message"), F.max("line_no").alias("line_no")
    )
    staged = table.stage(latest_df, next_line=F.max("line_no") + 1)
    table.publish(staged, marks={**staged.figures, "edition": index_version})
    return staged.read().select("mailbox", "message.*")


def merge_mailboxes(
    landing: Landing, warehouse: Warehouse, *, messages_only: bool = False
) -> Report:
    """Upsert each mailbox from its most recently checked sheet entry, falling back to its latest message."""
    candidates_df = _update_last_messages(landing, warehouse).withColumn(
        "source", F.lit("MESSAGE")
    )
    order_by = [F.desc("sent_utc"), F.desc("line_no")]
    if not messages_only:
        sheet_df = _normalize_mailboxes(landing.sheet("bandejas")).withColumn(
            "source", F.lit("SHEET")
        )
        candidates_df = candidates_df.unionByName(sheet_df, allowMissingColumns=True)
        order_by = [F.desc(F.col("source") == "SHEET"), F.desc("checked"), *order_by]
    members_df = deduplicate_by_key(candidates_df, ["mailbox"], order_by).select(
        "mailbox", "source", "agent"
    )
    return log_report(
        "mailbox_dimension_merge",
        **merge_dimension(get_mailbox_dimension(warehouse), members_df)
    )


def mailbox_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mailbox dimension from messages, merge in the mailbox sheet and return the result."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_mailboxes(landing, warehouse, messages_only=True)
    merge_mailboxes(landing, warehouse)
    return (
        get_mailbox_dimension(warehouse)
        .table.read()
        .select("mailbox", "mailbox_key", "source", "agent")
    )
