"""Incremental message deduplication index, so that loads do not have to deduplicate the full mail history.

The first occurrence of a message is kept, regardless of its workbook or age, so each raw line is classified only once,
on arrival. The index has one row per batch, file and message id, holding the status of that group's first line.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import recode
from deskmill.functions.parsing import parse_utc_instant
from deskmill.functions.times import to_period, within
from deskmill.operators.bloom import apply_bloom_filter
from deskmill.operators.joins import lookup
from deskmill.operators.loads import read_range
from deskmill.sources.landing import Landing
from deskmill.sources.ledger import skip_older_files
from deskmill.tables.warehouse import Table, Warehouse

INDEX_TABLE = "mail_index"

MESSAGE = "MESSAGE"
TEMPLATE = "TEMPLATE"
REPEATED = "REPEATED"
UNREADABLE = "UNREADABLE"


def parse_sent_time() -> Column:
    """Parse a workbook row's sent time as a UTC timestamp, or null if it is unparseable."""
    return parse_utc_instant("utc_text")


def get_message_index(warehouse: Warehouse) -> Table:
    """Return the index table. ``period`` is derived from ``sent_utc`` and is null unless ``fate`` is MESSAGE."""
    return warehouse.table(INDEX_TABLE, "period")


def read_indexed_messages(
    warehouse: Warehouse, since: date | None, before: date | None
) -> DataFrame:
    """Read the index rows for messages sent within a UTC date range."""
    return read_range(get_message_index(warehouse), "sent_utc", since, before).where(
        F.col("fate") == MESSAGE
    )


def read_mail_from_line(
    landing: Landing, warehouse: Warehouse, first_line: int | None
) -> DataFrame:
    """Read raw mail starting at ``first_line``, skipping files that are known to end before it."""
    pruned_landing = skip_older_files(
        landing, "mail_log", "line_no", first_line, warehouse
    )
    return pruned_landing.read("mail_log").where(within("line_no", first_line))


def line_count_aggregates() -> dict[str, Column]:
    """Return index aggregates that count each raw line under exactly one status.

    In non-template groups, every line after the first counts as a duplicate.
    """
    status = F.col("fate")
    duplicate_count = F.when(status == REPEATED, F.col("lines")).when(
        status != TEMPLATE, F.col("lines") - 1
    )
    return {
        "template": F.zeroifnull(F.sum(F.when(status == TEMPLATE, F.col("lines")))),
        "repeated": F.zeroifnull(F.sum(duplicate_count)),
        "unreadable": F.count_if(status == UNREADABLE),
        "messages": F.count_if(status == MESSAGE),
    }


def update_index(
    mail_log_df: DataFrame, warehouse: Warehouse, afresh: bool = False
) -> dict[str, int]:
    """Index new lines, or rebuild if ``afresh``, and return the ``line_count_aggregates`` totals for the whole index.

    The counts are observed while the new rows are written and added to the previously published totals.
    """
    index = get_message_index(warehouse)
    checkpoint = {} if afresh else index.marks()
    new_df = mail_log_df.where(within("line_no", checkpoint.get("next_line")))
    incremental = checkpoint.get("next_line") is not None
    if incremental and new_df.isEmpty():
        return checkpoint["totals"]
    classified_df = _classify_lines(new_df, index.read() if incremental else None)
    staged = index.stage(
        classified_df, next_line=F.max("last_line") + 1, **line_count_aggregates()
    )
    totals = {
        name: staged.figures[name] + checkpoint.get("totals", {}).get(name, 0)
        for name in line_count_aggregates()
    }
    state = {"next_line": staged.figures["next_line"], "totals": totals}
    index.publish(
        staged,
        lambda period: not incremental,
        state if incremental else state | {"edition": index.version() + 1},
    )
    return totals


def _classify_lines(new_df: DataFrame, index_df: DataFrame | None) -> DataFrame:
    """Group new lines by file and message id, and classify each group against the existing index.

    A Bloom filter of the new ids prefilters ``index_df``, so only possible matches are shuffled.
    """
    is_template = F.isnull("mailbox")
    keys = (
        "file_name",
        is_template.alias("template"),
        F.when(~is_template, F.col("message_id")).alias("message_id"),
    )
    grouped_df = new_df.groupBy(*keys).agg(
        F.min("line_no").alias("line_no"),
        F.max("line_no").alias("last_line"),
        F.count("*").alias("lines"),
        F.min_by(parse_sent_time(), "line_no").alias("sent_utc"),
    )
    is_duplicate = F.col("line_no") > F.min("line_no").over(
        Window.partitionBy("template", "message_id")
    )
    if index_df is not None:
        seen_df = index_df.where(F.col("fate").isin(MESSAGE, UNREADABLE)).select(
            "message_id", F.lit(True).alias("known")
        )
        grouped_df = lookup(
            grouped_df,
            apply_bloom_filter(seen_df, new_df, ["message_id"]),
            ["message_id"],
            null_safe=True,
        )
        is_duplicate |= F.isnotnull("known")
    status = recode(
        [
            (F.col("template"), TEMPLATE),
            (is_duplicate, REPEATED),
            (F.isnull("sent_utc"), UNREADABLE),
        ],
        MESSAGE,
    )
    classified_df = grouped_df.withColumn("fate", status).drop("template", "known")
    return classified_df.withColumn(
        "period", F.when(F.col("fate") == MESSAGE, to_period("sent_utc"))
    )
