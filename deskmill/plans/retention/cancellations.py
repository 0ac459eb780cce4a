"""Load the four line cancellation feeds: fraud, migration to fibre, other fixed lines and other mobile lines."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.identifiers import customer_id
from deskmill.functions.parsing import parse_period
from deskmill.operators.contracts import (
    ColumnSpec,
    convert_columns,
    build_source_schema,
    split_rejects,
)
from deskmill.operators.loads import replace_from_period
from deskmill.operators.quality import check_schema, require_no_violations
from deskmill.periods import ALL_PERIODS, validate_period
from deskmill.plans.intake.declared import read_text_columns
from deskmill.running import Report, log_report, run_steps
from deskmill.tables.warehouse import Warehouse

TABLES = {
    feed: f"cancellations_{feed.lower()}"
    for feed in ("FRAUDE", "ALTA_FO", "FIJO", "MOVIL")
}

FEED_COLUMNS = (
    ColumnSpec("period", parse=parse_period, required=True),
    ColumnSpec("customer_id", source="tax_id", clean=customer_id),
    *map(ColumnSpec, ("account", "phone", "product", "segment")),
)


def store_cancellations(
    read_feed: Callable[[str], DataFrame],
    warehouse: Warehouse,
    period: int = ALL_PERIODS,
    only: str | None = None,
    start_at: str | None = None,
) -> dict[str, int]:
    """Overwrite each feed's table from ``period`` onwards, including months absent from the feed, and count the rows written.

    A missing column or a period that is not six digits fails the feed and aborts the remaining feeds.
    """
    period = validate_period(period)

    def load_feed(feed: str) -> int:
        raw_df = read_feed(feed)
        check_schema(raw_df.schema, build_source_schema(FEED_COLUMNS), feed)
        valid_df, rejected_df = split_rejects(
            convert_columns(raw_df, FEED_COLUMNS, keep=())
        )
        require_no_violations(
            rejected_df.select("raw"),
            f"the feed {feed} has rows without a numeric period",
        )
        return replace_from_period(
            warehouse.table(TABLES[feed], "period"), valid_df, period
        ).count()

    return run_steps(
        {feed: partial(load_feed, feed) for feed in TABLES}, start_at, only
    )


def load_cancellation_feeds(
    warehouse: Warehouse,
    *,
    folder: str,
    period: int = ALL_PERIODS,
    only: str | None = None,
    start_at: str | None = None,
) -> Report:
    """Reload the cancellation tables in order from ``period`` onwards.

    Use ``only`` to load a single feed, or ``start_at`` to resume from a failed one. ``folder`` contains a subfolder of
    delimited files for each of FRAUDE, ALTA_FO, FIJO and MOVIL. Their headers are period, tax_id, account, phone,
    product and segment.
    """

    def read_feed(feed: str) -> DataFrame:
        return read_text_columns(
            warehouse.spark, f"{folder}/{feed}", build_source_schema(FEED_COLUMNS)
        )

    return log_report(
        "cancellation_feeds_load",
        **store_cancellations(read_feed, warehouse, period, only, start_at),
    )


def read_stored_cancellations(warehouse: Warehouse) -> DataFrame:
    """Union the four cancellation tables, adding a ``feed`` column that identifies the source."""
    tables = (
        warehouse.table(name).read().select(F.lit(feed).alias("feed"), "*")
        for feed, name in TABLES.items()
    )
    return reduce(DataFrame.unionByName, tables)
