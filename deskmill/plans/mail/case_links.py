"""Link mail conversations to late-arriving cases, which are often opened long after the mail is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.text import matches
from deskmill.functions.times import to_period, within
from deskmill.operators.aggregates import concat_group
from deskmill.operators.joins import lookup
from deskmill.operators.loads import refresh_late_attribute
from deskmill.plans import closing
from deskmill.plans.cases.records import MAIL_CASE, latest_cases
from deskmill.plans.mail.index import parse_sent_time
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

CONVERSATION_ID_PATTERN = "[0-9A-Fa-f]{32}"


def _normalize_conversation_id(column: str) -> Column:
    return F.upper(F.trim(column))


def group_cases_by_conversation(extracts: DataFrame) -> DataFrame:
    """Concatenate case IDs into ``case_numbers`` per ``conversation``, ordered by opening time."""
    is_linked = (F.col("case_type") == MAIL_CASE) & matches(
        F.trim("to_address"), CONVERSATION_ID_PATTERN
    )
    conversations = (
        latest_cases(extracts)
        .where(is_linked)
        .groupBy(_normalize_conversation_id("to_address").alias("conversation"))
    )
    return conversations.agg(
        concat_group("case_id", ["opened_at", "case_id"], "; ").alias("case_numbers")
    )


def with_case_numbers(messages: DataFrame, extracts: DataFrame) -> DataFrame:
    """Add the ``case_numbers`` of each message's conversation, or null if it has no linked cases."""
    return lookup(
        messages,
        group_cases_by_conversation(extracts),
        {"conversation": _normalize_conversation_id("conversation_id")},
    )


def backfill_case_numbers(
    landing: Landing, warehouse: Warehouse, *, table: str
) -> Report:
    """Backfill case numbers in a stored mail table, rewriting only the monthly partitions that changed."""
    links = materialize(group_cases_by_conversation(landing.read("case_extracts")))
    join_keys = {"conversation": _normalize_conversation_id("conversation_id")}
    changed = refresh_late_attribute(
        warehouse.table(table, "period"), links, join_keys, "case_numbers"
    )
    return log_report("mail_case_backfill", table=table, changed=changed)


def mail_case_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's case numbers as stored before the closing month and after the backfill."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    mail_log = landing.read("mail_log")
    table = warehouse.table("mail_cases", "period")
    messages = mail_log.select(
        "line_no", "conversation_id", to_period(parse_sent_time()).alias("period")
    )
    earlier_extracts = landing.read("case_extracts").where(
        within("extracted_at", before=closing.CLOSING_FROM)
    )
    linked = with_case_numbers(messages, earlier_extracts)
    table.replace(linked.withColumn("previous_numbers", F.col("case_numbers")))
    backfill_case_numbers(landing, warehouse, table=table.name)
    changed = ~F.col("previous_numbers").eqNullSafe(F.col("case_numbers"))
    return table.read().select(
        "line_no", "previous_numbers", "case_numbers", changed.alias("changed")
    )
