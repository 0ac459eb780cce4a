"""Track a feed's processed files for incremental ingestion.

A ledger is a table with one row per processed file: its path, size, modification time and any job-specific metadata.
Committing it together with the job's output lets the next run skip those files without opening them, in any format.
"""

from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true
from deskmill.functions.times import literal, within
from deskmill.operators.aggregates import compute_aggregates
from deskmill.sources.delimited import FileScan
from deskmill.sources.landing import Landing
from deskmill.tables import filesystem
from deskmill.tables.warehouse import Table, Warehouse


class PendingFiles(NamedTuple):
    """A landing zone restricted to a feed's pending files, and the new files among them (``None`` if there are none)."""

    landing: Landing
    new_files: DataFrame | None


def find_pending_files(
    landing: Landing,
    feed: str,
    ledger: Table | None,
    reprocess_when: Column | None = None,
) -> PendingFiles:
    """Restrict a feed to new or modified files, plus those whose ledger entry matches ``reprocess_when``.

    Without a ledger, all files are treated as new. No file is opened.
    """
    files_df = landing.files(feed)
    pending_paths, new_files_df = None, files_df
    if ledger is not None and ledger.exists():
        joined_df = files_df.join(
            ledger.read().distinct().withColumn("_seen", F.lit(True)),
            files_df.columns,
            "left",
        )
        is_new = F.isnull("_seen")
        pending_path = F.when(
            is_new if reprocess_when is None else is_new | is_true(reprocess_when),
            F.col("file_path"),
        )
        stats = compute_aggregates(
            joined_df,
            listed=F.count("*"),
            new=F.count_if(is_new),
            due=F.collect_list(pending_path),
        )
        # Spark omits zero-byte files from the listing. If there are any, read the whole feed so they are reported.
        pending_paths = (
            sorted(set(stats["due"]))
            if stats["listed"] >= filesystem.count_input_files(files_df)
            else None
        )
        new_files_df = (
            joined_df.where(is_new).select(files_df.columns) if stats["new"] else None
        )
    return PendingFiles(
        Landing(
            landing.spark,
            landing.folder,
            {} if pending_paths is None else {feed: pending_paths},
        ),
        new_files_df,
    )


def skip_older_files(
    landing: Landing,
    feed: str,
    column: str,
    since: date | int | None,
    warehouse: Warehouse,
    update_ledger: bool = True,
) -> Landing:
    """Return a landing zone that skips the feed's files whose ``column`` values are all known to precede ``since``.

    Each new file's upper bound is recorded in the ledger ``<feed>_by_<column>`` unless ``update_ledger`` is false.
    This ledger holds no processing state, so jobs share it, and an append that conflicts with another job's is dropped.
    Files that are unreadable or contain a null in ``column`` are never pruned.
    """
    if filesystem.count_input_files(landing.files(feed)) <= 1:
        return landing
    ledger = warehouse.table(f"{feed}_by_{column}")
    pruned_landing, new_files_df = find_pending_files(
        landing, feed, ledger, F.isnull("reach") | within("reach", since)
    )
    if update_ledger and new_files_df is not None:
        pruned_landing.check_types(feed)
        with suppress(FileExistsError):
            ledger.append(
                _with_upper_bound(
                    new_files_df,
                    pruned_landing.salvage(feed, with_files=True),
                    column,
                    since,
                )
            )
    return pruned_landing


def _with_upper_bound(
    files_df: DataFrame, scan: FileScan, column: str, since: date | int | None
) -> DataFrame:
    """Add ``reach``, each file's upper bound for ``column``. Rows before ``since`` are not read, as it bounds them."""
    recent_by_file = scan.rows.where(F.isnull(column) | within(column, since)).groupBy(
        "file_path"
    )
    file_stats_df = recent_by_file.agg(
        F.max(column).alias("greatest"), F.bool_or(F.isnull(column)).alias("unvalued")
    )
    # Spark formats local URIs as file:/// in inputFiles() but as file:/ in the file_path column.
    skipped_uris = [uri.replace(":///", ":/", 1) for uri in scan.skipped]
    is_bound_unknown = is_true(F.col("unvalued")) | F.col("file_path").isin(
        skipped_uris
    )
    upper_bound = F.when(
        ~is_bound_unknown, F.coalesce("greatest", literal(since))
    ).cast(scan.rows.schema[column].dataType)
    return files_df.join(file_stats_df, "file_path", "left").select(
        *files_df.columns, upper_bound.alias("reach")
    )
