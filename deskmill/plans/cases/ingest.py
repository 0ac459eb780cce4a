"""Incremental ingestion of the daily case extracts, which re-export a case whenever it changes."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.encoding import repair_text_encoding
from deskmill.functions.identifiers import strip_float_suffixes
from deskmill.functions.text import empty_to_null, match_key
from deskmill.functions.times import to_period, within
from deskmill.operators.aggregates import (
    build_count_aggregates,
    compute_aggregates,
    count_by_condition,
)
from deskmill.operators.joins import keep_latest_batch, lookup
from deskmill.operators.loads import append_new_keys, publish_upserts, upsert
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans import closing
from deskmill.plans.cases.cleaning import with_promised_time
from deskmill.running import Report, log, log_report, run_steps, run_concurrently
from deskmill.sources.delimited import FileScan
from deskmill.sources.landing import Landing
from deskmill.sources.ledger import skip_older_files
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Draft, Table, Warehouse

CASES_TABLE = "cases"
STAGING_TABLE = "case_staging"
QUARANTINE_TABLE = "case_quarantine"
DESCRIPTIONS_TABLE = "case_descriptions"

# Case feeds are delivered daily, so an older delivery means the export has failed.
MAX_DELIVERY_AGE = timedelta(hours=24)

TEXT_COLUMNS = ("status", "origin", "subject")
NUMBER_COLUMNS = ("quantity", "contact_phone", "contact_mobile")


def get_skip_reason(
    latest_delivery: datetime | None, as_of: datetime | None
) -> str | None:
    """Return EMPTY if the feed has no delivery, STALE if its latest is too old at ``as_of`` (if given), else None."""
    if latest_delivery is None:
        return "EMPTY"
    return (
        "STALE"
        if as_of is not None and latest_delivery < as_of - MAX_DELIVERY_AGE
        else None
    )


def skipped(job: str, reason: str) -> Report:
    """Log a warning for a skipped load and return a report with the reason."""
    log.warning("%s is skipped because its feed is %s", job, reason)
    return {"skipped": reason}


def _build_segment_lookup(portfolio: DataFrame) -> DataFrame:
    """Return the first listed ``segment`` per ``name``, materialized so Spark plans the join from its actual size."""
    # Monthly snapshots are mostly duplicates, and aggregating removes them without a sort.
    distinct_segments = portfolio.groupBy("customer_name", "segment").agg(
        F.min("line_no").alias("line_no")
    )
    normalized = distinct_segments.select(
        "line_no", match_key("customer_name").alias("name"), "segment"
    )
    return materialize(
        deduplicate_by_key(normalized, ["name"], ["line_no"]).select("name", "segment")
    )


def _cleaned_columns() -> dict[str, Column]:
    return {
        **{name: empty_to_null(name) for name in (*TEXT_COLUMNS, "segment")},
        **{name: empty_to_null(strip_float_suffixes(name)) for name in NUMBER_COLUMNS},
        "parent_case_id": F.nullifzero("parent_case_id"),
        "customer_name": repair_text_encoding("customer_name"),
        "period": to_period("opened_at"),
    }


def clean_cases(extracts: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Clean the rows of each case's latest extract and look up the segment by customer name."""
    latest, segments, columns = run_concurrently(
        extracts.sparkSession,
        lambda: keep_latest_batch(extracts, ["case_id"], "extracted_at"),
        lambda: _build_segment_lookup(portfolio),
        _cleaned_columns,
    )
    cleaned = lookup(
        latest, segments, {"name": match_key("customer_name")}
    ).withColumns(columns)
    return with_promised_time(cleaned).drop("outcome", "description")


def _salvage_extracts(
    landing: Landing, warehouse: Warehouse, since: date | None, note: bool = True
) -> FileScan:
    recent_files = skip_older_files(
        landing, "case_extracts", "extracted_at", since, warehouse, note
    )
    recent_files.check_types("case_extracts")
    return recent_files.salvage("case_extracts")


def ingest_cases(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
    as_of: datetime | None = None,
    validate_only: bool = False,
    start_at: str | None = None,
) -> Report:
    """Upsert the extracts for a date range into the case table, in two steps: ``stage`` and ``merge``.

    The load is skipped if the feed is missing, empty or stale at ``as_of``. Files with missing columns
    are skipped, as are extracts older than the high-water mark, which would overwrite newer case data.
    Rows with no id or opening time, or with a value of the wrong type, are quarantined.
    Existing cases are not read or rewritten: the staged files are published as the table's latest changes.
    """
    if not landing.has("case_extracts"):
        return skipped("case_ingest", "MISSING")
    extracts, skipped_files = _salvage_extracts(
        landing, warehouse, since, note=not validate_only
    )
    missing_timestamp = F.isnull("extracted_at")
    batch = extracts.where(within("extracted_at", since, before) | missing_timestamp)
    cases = warehouse.table(CASES_TABLE, "period")
    staging = warehouse.table(STAGING_TABLE, "period")
    watermark = cases.marks().get("extracted_at")
    is_current = (
        within("extracted_at", watermark and datetime.fromisoformat(watermark))
        | missing_timestamp
    )
    is_valid = filled("case_id", "opened_at", "extracted_at") & F.isnull("unreadable")
    metrics = compute_aggregates(
        batch,
        newest=F.max("extracted_at"),
        **build_count_aggregates(
            out_of_date=~is_current, invalid=is_current & ~is_valid
        ),
    )
    if reason := get_skip_reason(metrics.pop("newest"), as_of):
        return skipped("case_ingest", reason) | {"skipped_files": skipped_files}

    def quarantine_invalid_rows() -> None:
        quarantine = warehouse.table(QUARANTINE_TABLE)
        if metrics["invalid"] or not quarantine.exists():
            append_new_keys(
                quarantine,
                batch.where(is_current & ~is_valid),
                ["line_no", "unreadable"],
            )

    def stage_valid_rows() -> Draft:
        cleaned = clean_cases(
            batch.where(is_current & is_valid).drop("unreadable"),
            landing.read("portfolio_snapshots"),
        )
        return staging.stage(cleaned, newest=F.max("extracted_at").cast("string"))

    def stage_batch() -> None:
        draft, _ = run_concurrently(
            landing.spark, stage_valid_rows, quarantine_invalid_rows
        )
        staging.publish(draft, marks=draft.figures)

    if not validate_only:
        run_steps(
            {"stage": stage_batch, "merge": lambda: _merge_staged(cases, staging)},
            start_at,
        )
    return log_report("case_ingest", **metrics, skipped_files=skipped_files)


def _merge_staged(cases: Table, staging: Table) -> None:
    watermark = staging.marks()["newest"]
    publish_upserts(
        cases,
        staging.published(),
        ["case_id"],
        watermark and {"extracted_at": watermark},
    )


def read_stored_cases(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Read the case table, or return an empty DataFrame if every load so far was skipped."""
    table = warehouse.table(CASES_TABLE)
    if table.exists():
        return table.read()
    return clean_cases(
        landing.no_rows("case_extracts"), landing.no_rows("portfolio_snapshots")
    )


def case_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier extracts, merge in the closing month and return the case table."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest_cases(landing, warehouse, before=closing.CLOSING_FROM)
    ingest_cases(landing, warehouse, since=closing.CLOSING_FROM)
    base_columns = ["line_no", "case_id", "extracted_at", "opened_at", "parent_case_id"]
    return read_stored_cases(landing, warehouse).select(
        *base_columns, *TEXT_COLUMNS, *NUMBER_COLUMNS, "segment"
    )


def merge_case_descriptions(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
) -> Report:
    """Upsert each case's latest description into a separate table, as it is too long for the case table.

    Rows without a valid id or extraction time cannot be matched to a case; their count is logged as a warning.
    """
    extracts, skipped_files = _salvage_extracts(landing, warehouse, since)
    batch = extracts.where(
        within("extracted_at", since, before) | F.isnull("extracted_at")
    )
    is_valid = filled("case_id", "extracted_at")
    latest = (
        batch.where(is_valid)
        .groupBy("case_id")
        .agg(
            F.max_by("description", F.struct("extracted_at", "line_no")).alias(
                "description"
            ),
            F.min("extracted_at").alias("inserted_at"),
            F.max("extracted_at").alias("updated_at"),
        )
    )
    updates = latest.withColumn("period", to_period("inserted_at"))
    table = warehouse.table(DESCRIPTIONS_TABLE, "period")
    counts, invalid_count = run_concurrently(
        landing.spark,
        lambda: upsert(
            table,
            updates,
            ["case_id"],
            insert_only=["inserted_at", "period"],
            version="updated_at",
        ),
        lambda: count_by_condition(batch, unusable=~is_valid)["unusable"],
    )
    if invalid_count:
        log.warning(
            "%d descriptions are left out for lack of a readable id or extraction time",
            invalid_count,
        )
    return log_report("case_description_upsert", **counts, skipped_files=skipped_files)


def case_description_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's stored description with its first and last extraction times."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_case_descriptions(landing, warehouse, before=closing.CLOSING_FROM)
    merge_case_descriptions(landing, warehouse, since=closing.CLOSING_FROM)
    return warehouse.table(DESCRIPTIONS_TABLE).read().drop("period")
