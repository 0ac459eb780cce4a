"""Gold layer: one fact row per message, with date, mailbox, direction, subject group and unit dimensions."""

from collections.abc import Mapping, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.errors import QualityError
from deskmill.functions.columns import any_of
from deskmill.functions.times import date_key, within
from deskmill.operators.dimensions import (
    UNKNOWN_KEY,
    Dimension,
    build_fact,
    extend_dimension,
    join_dimension_members,
)
from deskmill.operators.loads import read_range, stage_range
from deskmill.periods import first_day, oldest_open_period
from deskmill.plans import closing
from deskmill.plans.calendar import load_working_calendar, extend_date_dimension
from deskmill.plans.mail.bronze import load_mail_bronze, normalize_mailbox
from deskmill.plans.mail.mailboxes import get_mailbox_dimension, merge_mailboxes
from deskmill.plans.mail.silver import SILVER_TABLE, load_mail_silver
from deskmill.plans.mail.subjects import SUBJECT_RULES
from deskmill.running import Report, log_report, run_steps, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.constants import create_single_row_df
from deskmill.tables.warehouse import Warehouse

FACT_TABLE = "fact_message"
RUNS_TABLE = "mail_runs"
AUDIT_COLUMNS = ("source_table", "process", "run_id", "loaded_at")

# Late-arriving mail for a month is expected through this day of the following month.
CLOSE_DAY = 7


def get_mail_dimensions(warehouse: Warehouse) -> list[Dimension]:
    """Return the dimensions that have surrogate keys: mailbox, direction, subject group and unit."""
    return [
        get_mailbox_dimension(warehouse),
        Dimension(warehouse.table("dim_direction"), "direction", "direction_key"),
        Dimension(warehouse.table("dim_subject"), "subject_group", "subject_key"),
        Dimension(warehouse.table("dim_unit"), "unit", "unit_key"),
    ]


def is_missing_audit_value() -> Column:
    """Check whether any audit column is null, which prevents tracing a fact to the run that loaded it."""
    return any_of(map(F.isnull, AUDIT_COLUMNS))


def is_missing_mandatory_key() -> Column:
    """Check whether the required mailbox or direction key is unknown. The other dimensions are optional."""
    return (F.col("mailbox_key") == UNKNOWN_KEY) | (
        F.col("direction_key") == UNKNOWN_KEY
    )


def build_message_facts(
    messages_df: DataFrame,
    dimensions: Sequence[Dimension],
    source_table: str,
    run_id: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Build one fact row per message, with dimension keys, ``passthrough_cols`` and audit columns."""
    facts_df = messages_df.withColumn("mailbox", normalize_mailbox()).select(
        "line_no",
        "file_name",
        "message_id",
        "sent_utc",
        "period",
        date_key("local_at").alias("date_key"),
        F.hour("local_at").alias("local_hour"),
        *(dimension.member for dimension in dimensions),
        *passthrough_cols,
        F.lit(1).alias("messages"),
    )
    audit_values = (
        F.lit(source_table),
        F.lit("mail_star"),
        F.lit(run_id),
        F.current_timestamp(),
    )
    return build_fact(facts_df, dimensions).withColumns(
        dict(zip(AUDIT_COLUMNS, audit_values, strict=True))
    )


def _fact_count_aggregates(in_range: Column) -> dict[str, Column]:
    """Return the counts to observe while writing facts.

    They are limited to ``in_range`` because a partially covered month is rewritten along with its other facts.
    """
    conditions = {
        "fact_rows": F.lit(True),
        "unaudited": is_missing_audit_value(),
        "unknown_keys": is_missing_mandatory_key(),
    }
    return {
        name: F.count_if(in_range & condition) for name, condition in conditions.items()
    }


def _reconcile(silver_rows: int, counts: Mapping[str, int]) -> Report:
    """Compare the fact counts with silver and return them with a verdict.

    A row count mismatch or missing audit values fail the check. Unknown mandatory keys are only reported.
    """
    metrics = {"silver_rows": silver_rows, **counts}
    if metrics["fact_rows"] != metrics["silver_rows"] or metrics["unaudited"]:
        return {**metrics, "verdict": "FAILED"}
    return {**metrics, "verdict": "UNKNOWN_KEYS" if metrics["unknown_keys"] else "OK"}


def _log_run(warehouse: Warehouse, metrics: Report) -> None:
    metric_cols = {
        name: F.lit(value).cast("long" if isinstance(value, int) else "string")
        for name, value in metrics.items()
    }
    run_df = create_single_row_df(
        warehouse.spark, F.current_timestamp().alias("ended_at")
    )
    warehouse.table(RUNS_TABLE).append(run_df.withColumns(metric_cols))


def load_mail_gold(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
) -> Report:
    """Update the dimensions, log the run, and overwrite a date range of facts if they reconcile with silver."""
    in_range = within("sent_utc", since, before)
    run_id = uuid4().hex
    silver_df = read_range(warehouse.table(SILVER_TABLE), "sent_utc", since, before)
    _, direction_dim, subject_dim, unit_dim = dimensions = get_mail_dimensions(
        warehouse
    )
    silver_rows, *_ = run_concurrently(
        landing.spark,
        silver_df.count,
        lambda: merge_mailboxes(landing, warehouse),
        lambda: extend_date_dimension(
            warehouse, silver_df, "local_at", load_working_calendar(landing)
        ),
        lambda: extend_dimension(direction_dim, silver_df),
        lambda: extend_dimension(
            subject_dim, silver_df, seeds=[rule.label for rule in SUBJECT_RULES]
        ),
        lambda: extend_dimension(unit_dim, silver_df),
    )
    table = warehouse.table(FACT_TABLE, "period")
    facts_df = build_message_facts(
        silver_df,
        dimensions,
        SILVER_TABLE,
        run_id,
        "agent_name",
        "conversation_id",
        "case_numbers",
    )
    staged, should_replace = stage_range(
        table, facts_df, "sent_utc", since, before, **_fact_count_aggregates(in_range)
    )
    metrics = {"run_id": run_id, **_reconcile(silver_rows, staged.figures)}
    _log_run(warehouse, metrics)
    if metrics["verdict"] == "FAILED":
        raise QualityError(f"the facts do not reconcile with silver: {metrics}")
    table.publish(staged, should_replace)
    return log_report("mail_gold_load", **metrics)


def load_mail_star(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since: date | None = None,
    before: date | None = None,
    start_at: str | None = None,
    reindex: bool = False,
) -> Report:
    """Reload a UTC date range through the bronze, silver and gold layers.

    By default the range starts with the current month, or with the previous month on or before ``CLOSE_DAY``.
    """
    date_range = {
        "since": since or first_day(oldest_open_period(date.today(), CLOSE_DAY)),
        "before": before,
    }
    layers = {
        "bronze": lambda: load_mail_bronze(
            landing, warehouse, **date_range, reindex=reindex
        ),
        "silver": lambda: load_mail_silver(landing, warehouse, **date_range),
        "gold": lambda: load_mail_gold(landing, warehouse, **date_range),
    }
    return log_report("mail_star", **run_steps(layers, start_at))


def mail_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and an overlapping reload, and return the facts joined to their dimension members."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_mail_star(landing, warehouse, since=date.min, before=closing.CLOSING_FROM)
    load_mail_star(landing, warehouse, since=closing.REOPENED_FROM)
    dimensions = get_mail_dimensions(warehouse)
    dimension_cols = (
        name for dimension in dimensions for name in (dimension.key, dimension.member)
    )
    facts_df = join_dimension_members(warehouse.table(FACT_TABLE).read(), dimensions)
    return facts_df.select("line_no", "date_key", "local_hour", *dimension_cols)
