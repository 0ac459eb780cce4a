"""Bronze mail layer: combined workbook rows, deduplicated by message ID, with parsed timestamps."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.parsing import parse_iso_time, parse_serial_time
from deskmill.functions.times import (
    HOUR,
    round_to_second,
    to_period,
    add_seconds,
    within,
)
from deskmill.operators.aggregates import compute_aggregates
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.joins import semi_join
from deskmill.operators.loads import stage_range
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans import closing
from deskmill.plans.mail.index import (
    update_index,
    read_indexed_messages,
    read_mail_from_line,
    get_message_index,
    parse_sent_time,
)
from deskmill.running import Report, log, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Draft, PartitionPredicate, Warehouse

BRONZE_TABLE = "mail_bronze"

# The service desk's UTC offset is fixed (no daylight saving time).
LOCAL_UTC_OFFSET = -5 * HOUR


def normalize_mailbox(mailbox: str = "mailbox") -> Column:
    """Trim and lowercase a mailbox to the canonical form used by the dimension."""
    return F.lower(F.trim(mailbox))


def utc_to_local_time(utc_column: str = "sent_utc") -> Column:
    """Convert a UTC timestamp to the service desk's local time."""
    return add_seconds(utc_column, LOCAL_UTC_OFFSET)


def deduplicate_messages(mail_log: DataFrame) -> DataFrame:
    """Drop empty workbook template rows and keep the first ingested row per message."""
    return deduplicate_by_key(
        mail_log.where(filled("mailbox")), ["message_id"], ["line_no"]
    )


def build_bronze_messages(mail_log: DataFrame) -> DataFrame:
    """Return deduplicated messages with a valid sent time; ``local_at`` is the workbook value, else derived from UTC."""
    return _with_time_columns(deduplicate_messages(mail_log))


def _with_time_columns(messages: DataFrame) -> DataFrame:
    local_at = F.coalesce(
        parse_serial_time("local_text"),
        parse_iso_time("local_text"),
        round_to_second(utc_to_local_time()),
    )
    parsed = with_non_null_columns(messages, sent_utc=parse_sent_time())
    return parsed.withColumns({"local_at": local_at, "period": to_period("sent_utc")})


def _stage_window(
    mail_log: DataFrame, warehouse: Warehouse, since: date | None, before: date | None
) -> tuple[Draft, PartitionPredicate, bool]:
    """Stage the indexed messages in a date window and report whether all of them still match the index.

    The scan is limited to their ``line_no`` range and filtered to the window before the join.
    """
    indexed = read_indexed_messages(warehouse, since, before)
    stats = compute_aggregates(
        indexed, first=F.min("line_no"), last=F.max("line_no"), count=F.count("*")
    )
    in_window = within("sent_utc", since, before)
    candidates = _with_time_columns(
        mail_log.where(
            F.col("line_no").between(stats["first"], stats["last"]) & filled("mailbox")
        )
    )
    messages = semi_join(
        candidates.where(in_window),
        indexed,
        ["line_no", "message_id", "sent_utc"],
        null_safe=True,
    )
    table = warehouse.table(BRONZE_TABLE, "period")
    draft, replace_predicate = stage_range(
        table, messages, "sent_utc", since, before, written=F.count_if(in_window)
    )
    return draft, replace_predicate, draft.figures["written"] == stats["count"]


def load_mail_bronze(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
    reindex: bool = False,
) -> Report:
    """Overwrite the bronze messages sent in a UTC date window and report counts of excluded source rows.

    New lines are added incrementally to the deduplication index. The index is rebuilt if no window is given, if the
    window's lines have changed since indexing, or if ``reindex`` is set (e.g. after correcting older lines in place).
    """
    rebuild_index = reindex or (since is None and before is None)
    first_line = (
        None if rebuild_index else get_message_index(warehouse).marks().get("next_line")
    )
    if first_line is not None:
        min_required_line = F.least(F.min("line_no"), F.lit(first_line))
        first_line = (
            read_indexed_messages(warehouse, since, before)
            .agg(min_required_line)
            .first()[0]
        )
    mail_log = read_mail_from_line(landing, warehouse, first_line)
    totals = update_index(mail_log, warehouse, rebuild_index)
    draft, replace_predicate, matches_index = _stage_window(
        mail_log, warehouse, since, before
    )
    if not matches_index:
        log.warning(
            "landed mail has changed since it was indexed, so all of it is indexed anew"
        )
        mail_log = landing.read("mail_log")
        totals = update_index(mail_log, warehouse, afresh=True)
        draft, replace_predicate, _ = _stage_window(mail_log, warehouse, since, before)
    warehouse.table(BRONZE_TABLE, "period").publish(draft, replace_predicate)
    excluded_counts = {
        name: totals[name] for name in ("template", "repeated", "unreadable")
    }
    return log_report("mail_bronze_load", **draft.figures, **excluded_counts)


def mail_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after a full load and a reload of the reopened month."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_mail_bronze(landing, warehouse)
    load_mail_bronze(
        landing, warehouse, since=closing.REOPENED_FROM, before=closing.CLOSING_FROM
    )
    bronze = warehouse.table(BRONZE_TABLE).read()
    return bronze.select(
        "line_no", "file_name", "mailbox", "message_id", "sent_utc", "local_at"
    )
