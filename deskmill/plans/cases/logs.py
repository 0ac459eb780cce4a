"""Load and deduplicate case field changes, comments and emails. The exports overlap and have no row id."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deskmill.errors import QualityError
from deskmill.functions.columns import ColumnLike, filled
from deskmill.functions.text import match_key, to_single_line, trim_to_null
from deskmill.functions.times import to_period, within
from deskmill.operators.bloom import apply_bloom_filter
from deskmill.operators.joins import flag_membership, lookup
from deskmill.operators.loads import split_reloaded_rows, filter_new_events
from deskmill.plans import closing
from deskmill.plans.cases.records import COMMENTS, HISTORY, MAILS, filter_log_feed
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.sources.ledger import skip_older_files
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

TABLES = {HISTORY: "case_history", COMMENTS: "case_comments", MAILS: "case_mails"}
BACKUP_TABLE = "case_comments_backup"


def _clean_feed_rows(df: DataFrame, feed: str) -> DataFrame:
    if feed == HISTORY:
        columns = {
            name: trim_to_null(name)
            for name in ("author", "field_name", "old_value", "new_value")
        }
    else:
        body = to_single_line("body")
        if feed == COMMENTS:
            body = F.replace(body, F.lit("[["), F.lit("["))
        columns = {"author": F.trim(to_single_line("author")), "body": body}
    cleaned = df.withColumns({**columns, "period": to_period("logged_at")})
    return cleaned.select(
        "feed", "case_id", "logged_at", *columns, "loaded_at", "period"
    )


def _event_key(feed: str) -> tuple[dict[str, ColumnLike], dict[str, ColumnLike]]:
    """Return a feed's deduplication key as required parts (nulls never match) and optional parts (null-safe)."""
    base_key = {"case_id": "case_id", "logged_at": "logged_at"}
    if feed == HISTORY:
        null_safe_parts = {name: F.upper(name) for name in ("old_value", "new_value")}
        return {**base_key, "field_name": F.upper("field_name")}, null_safe_parts
    if feed == COMMENTS:
        return {**base_key, "body": match_key("body")}, {}
    return base_key, {}


def read_delivered_batches(
    landing: Landing,
    warehouse: Warehouse,
    since: date | None,
    before: date | None = None,
) -> DataFrame:
    """Read the log rows delivered in a date range, skipping files known to be older.

    A merge scans its input several times, so the filtered rows are materialized when ``since`` is given.
    """
    recent_files = skip_older_files(landing, "case_log", "loaded_at", since, warehouse)
    batches = recent_files.read("case_log").where(within("loaded_at", since, before))
    return batches if since is None else materialize(batches)


def _find_orphans(
    case_log: DataFrame, cases: DataFrame, feeds: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the unmatched case ids, including null, and the ``known_<feed>`` and ``unknown_<feed>`` row counts.

    Materializing the ids lets Spark see how few there are, which avoids shuffling message bodies for the join.
    """
    events = case_log.where(F.col("feed").isin(*feeds))
    observation = Observation()
    counts_by_case = events.groupBy("case_id").agg(
        *(F.count_if(F.col("feed") == feed).alias(feed) for feed in feeds)
    )
    flagged = flag_membership(
        counts_by_case,
        apply_bloom_filter(cases, events, ["case_id"]),
        ["case_id"],
        "known",
    )
    count_exprs = (
        F.zeroifnull(F.sum(F.when(condition, F.col(feed)))).alias(f"{prefix}_{feed}")
        for prefix, condition in {
            "known": F.col("known"),
            "unknown": ~F.col("known"),
        }.items()
        for feed in feeds
    )
    orphans = materialize(
        flagged.observe(observation, *count_exprs)
        .where(~F.col("known"))
        .select("case_id")
    )
    return orphans, observation.get


def merge_log_feeds(
    case_log: DataFrame, cases: DataFrame, warehouse: Warehouse, feeds: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Append new events for known cases to each feed's table and return row counts by feed and outcome."""
    if not feeds:
        return {}
    tables = {feed: warehouse.table(TABLES[feed], "period") for feed in feeds}

    def find_new_events(feed: str) -> DataFrame:
        required, optional = _event_key(feed)
        cleaned = _clean_feed_rows(filter_log_feed(case_log, feed), feed)
        return filter_new_events(
            tables[feed],
            cleaned,
            required | optional,
            "loaded_at",
            comparable=filled(*required),
        )

    dedup_tasks = (partial(find_new_events, feed) for feed in feeds)
    (orphans, counts), *new_events = run_concurrently(
        warehouse.spark, partial(_find_orphans, case_log, cases, feeds), *dedup_tasks
    )

    def insert_events(feed: str, events: DataFrame) -> dict[str, int]:
        matched_events = lookup(
            events, orphans, ["case_id"], "left_anti", null_safe=True
        )
        draft = tables[feed].stage(matched_events, inserted=F.count("*"))
        tables[feed].publish(draft, lambda partition: False)
        inserted = draft.figures["inserted"]
        known = counts[f"known_{feed}"]
        unknown = counts[f"unknown_{feed}"]
        return {
            "inserted": inserted,
            "already_present": known - inserted,
            "unknown_case": unknown,
        }

    insert_tasks = (
        partial(insert_events, feed, events)
        for feed, events in zip(feeds, new_events, strict=True)
    )
    return dict(
        zip(feeds, run_concurrently(warehouse.spark, *insert_tasks), strict=True)
    )


def merge_case_history(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
) -> Report:
    """Insert new field changes from the batches delivered in a date range."""
    batches = read_delivered_batches(landing, warehouse, since, before)
    counts = merge_log_feeds(
        batches, landing.read("case_extracts"), warehouse, [HISTORY]
    )
    return log_report("case_history_merge", **counts[HISTORY])


def case_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, merge in the closing month and return the stored field changes."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_case_history(landing, warehouse, before=closing.CLOSING_FROM)
    merge_case_history(landing, warehouse, since=closing.CLOSING_FROM)
    return warehouse.table(TABLES[HISTORY]).read().drop("feed", "period")


def merge_case_messages(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
) -> Report:
    """Insert new comments and emails from the batches delivered in a date range into their respective tables."""
    batches = read_delivered_batches(landing, warehouse, since, before)
    counts = merge_log_feeds(
        batches, landing.read("case_extracts"), warehouse, [COMMENTS, MAILS]
    )
    return log_report(
        "case_messages_merge", comments=counts[COMMENTS], mails=counts[MAILS]
    )


def case_messages_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, merge in the rest and return the stored comments and emails."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_case_messages(landing, warehouse, before=closing.CLOSING_FROM)
    merge_case_messages(landing, warehouse, since=closing.CLOSING_FROM)
    return (
        warehouse.table(TABLES[COMMENTS])
        .read()
        .unionByName(warehouse.table(TABLES[MAILS]).read())
        .drop("period")
    )


def purge_reloaded_comments(warehouse: Warehouse, *, dry_run: bool = False) -> Report:
    """Back up and then delete duplicate comments inserted by later loads.

    Only monthly partitions that contain duplicates are rewritten, and only if the row counts reconcile.
    """
    table = warehouse.table(TABLES[COMMENTS], "period")
    backup = warehouse.table(BACKUP_TABLE)
    dedup_key, _ = _event_key(COMMENTS)
    _, duplicates = split_reloaded_rows(table.read(), dedup_key, "loaded_at")
    if dry_run:
        return log_report("comment_reload_purge", would_remove=duplicates.count())

    backup_draft = backup.stage(duplicates)
    checkpoint = {"comments_version": table.version()}
    # Skip the backup if an interrupted purge has already published it for this table version.
    if backup.marks() != checkpoint:
        backup.publish(backup_draft, lambda partition: False, checkpoint)
    months = table.partitions_of(backup_draft.read())
    affected_rows = table.read(only=months, fingerprints=True)
    deduplicated_draft = table.stage(
        split_reloaded_rows(affected_rows, dedup_key, "loaded_at")[0]
    )
    original_count = affected_rows.count()
    retained_count = deduplicated_draft.count()
    backup_count = backup_draft.count()
    if retained_count + backup_count != original_count:
        raise QualityError(
            f"of {original_count} comments, {retained_count} were kept and {backup_count} backed up"
        )
    table.publish(deduplicated_draft, lambda month: month in months)
    return log_report("comment_reload_purge", removed=backup_count, months=len(months))


def comment_reload_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all comment batches without deduplication, purge the duplicates and return the backup table."""
    warehouse = Warehouse.scratch(spark)
    comments = filter_log_feed(Landing(spark, data_dir).read("case_log"), COMMENTS)
    raw_comments = comments.select(
        "case_id", "logged_at", "author", "body", "loaded_at"
    )
    warehouse.table(TABLES[COMMENTS], "period").replace(
        raw_comments.withColumn("period", to_period("logged_at"))
    )
    purge_reloaded_comments(warehouse)
    return warehouse.table(BACKUP_TABLE).read().drop("period")
