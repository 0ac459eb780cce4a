"""Helpers for writing streaming micro-batches to warehouse tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import any_of
from deskmill.functions.times import date_of, literal
from deskmill.periods import period_of_day
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import short_lived_scratch
from deskmill.tables.warehouse import Table, Warehouse


def process_available_batches(
    landing: Landing,
    feed_transforms: Mapping[str, Callable[[DataFrame], DataFrame]],
    warehouse: Warehouse,
    stream_name: str,
    merge_batch: Callable[[Warehouse, DataFrame, int], None],
    files_per_batch: int | None = None,
) -> Report:
    """Call ``merge_batch`` with each micro-batch of the available files and its batch ID, then stop.

    ``feed_transforms`` maps each feed to its transform, and the results are unioned. A file with a missing column
    fails the stream before any of its batch is merged. A failed or interrupted batch is replayed with the same ID,
    so a repaired file is picked up. Scratch data is deleted after each batch.
    """
    raw_streams = {
        feed: landing.stream(feed, files_per_batch) for feed in feed_transforms
    }
    # A transform may filter out every row of an invalid file, so pass the file paths through as separate rows.
    source_paths = (
        df.select(F.lit(feed).alias("_feed"), "_metadata.file_path")
        for feed, df in raw_streams.items()
    )
    union_inputs = [
        *(transform(raw_streams[feed]) for feed, transform in feed_transforms.items()),
        *source_paths,
    ]

    def validate_and_merge(batch: DataFrame, batch_id: int) -> None:
        files = {
            feed: batch.where(F.col("_feed") == feed).select("file_path").distinct()
            for feed in feed_transforms
        }
        run_concurrently(
            warehouse.spark,
            *(
                partial(landing.check_files, feed, paths)
                for feed, paths in files.items()
            ),
        )
        with short_lived_scratch(warehouse.spark):
            merge_batch(
                warehouse,
                batch.where(F.isnull("_feed")).drop("_feed", "file_path"),
                batch_id,
            )

    stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), union_inputs
    )
    writer = stream.writeStream.foreachBatch(validate_and_merge).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=f"{warehouse.root}/streams/{stream_name}")
    query.awaitTermination()
    return log_report(
        stream_name,
        last_batch=query.lastProgress.batchId if query.lastProgress else None,
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch was already published to the table with ``make_batch_bookmark``."""
    return table.marks().get("batch", -1) >= batch_id


def make_batch_bookmark(batch_id: int) -> dict[str, int]:
    """Build the bookmark to publish together with a micro-batch's rows."""
    return {"batch": batch_id}


def get_affected_days(
    batch: DataFrame, time_column: str, margin_days: int = 0
) -> list[date]:
    """Return the sorted dates present in the batch, extended by ``margin_days`` on either side of each."""
    days = batch.select(date_of(time_column).alias("day")).distinct()
    expanded = days.select(
        F.explode(
            F.sequence(F.col("day") - margin_days, F.col("day") + margin_days)
        ).alias("day")
    )
    return sorted(
        {
            day
            for (day,) in expanded.where(
                F.year("day").between(date.min.year, date.max.year)
            ).collect()
        }
    )


def read_days(
    table: Table, time_column: str, days: Sequence[date], like: DataFrame | None = None
) -> DataFrame:
    """Read the rows for the sorted ``days``, pruning other months and pushing down one date range per month."""
    days_by_month = {
        period: list(month_days) for period, month_days in groupby(days, period_of_day)
    }
    day = date_of(time_column)
    in_ranges = any_of(
        day.between(literal(month_days[0]), literal(month_days[-1]))
        for month_days in days_by_month.values()
    )
    return table.read(like, only=days_by_month).where(
        in_ranges & day.isin(list(map(literal, days)))
    )
