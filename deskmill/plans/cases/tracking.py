"""Build the tracking table: one denormalized row per case, used to follow up on open cases."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true
from deskmill.functions.text import match_key
from deskmill.functions.times import literal
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.business_time import BusinessTime, WorkingCalendar
from deskmill.operators.quality import require_unique
from deskmill.plans import closing
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.cases.attribution import (
    assign_reporting_view,
    attribute_owner,
    is_queue_assignment,
)
from deskmill.plans.cases.classification import CaseGroups, case_groups, classify_cases
from deskmill.plans.cases.events import (
    TAGS_TABLE,
    TERMINAL_STATES,
    latest_comments,
    latest_transitions,
    refresh_tags,
    store_tags,
)
from deskmill.plans.cases.families import inherit_from_parent
from deskmill.plans.cases.records import (
    HISTORY,
    effective_close,
    general_status,
    is_terminal_status,
    latest_cases,
    filter_log_feed,
    resolved_or_closed_at,
)
from deskmill.plans.cases.watchlists import (
    LIST_FLAGS,
    validate_watchlist_headers,
    read_watchlists,
)
from deskmill.running import Report, log, log_report, run_steps, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Table, Warehouse

TRACKING_TABLE = "case_tracking"
CURRENT_TABLE = "case_current"
COMMENTS_TABLE = "case_latest_comments"
TRANSITIONS_TABLE = "case_latest_transitions"
MILESTONES_TABLE = "case_milestones"
PARENTS_TABLE = "case_parents"
OWNERS_TABLE = "case_owners"
UNITS_TABLE = "case_units"

CASE_COLUMNS = (
    "case_id",
    "parent_case_id",
    "case_type",
    "origin",
    "business_line",
    "reason",
    "subject",
    "status",
    "opened_at",
    "resolved_at",
    "closed_at",
    "modified_at",
    "owner_name",
    "created_by",
    "tax_id",
    "customer_name",
)
MILESTONE_COLUMNS = (
    "feed",
    "case_id",
    "logged_at",
    "author",
    "field_name",
    "new_value",
)
# Staff are expected to comment again within this many working days.
FOLLOW_UP_DAYS = 2


@dataclass(frozen=True)
class CaseSources:
    """Inputs to the tracking table, read from either the landing zone or the warehouse."""

    extracts: DataFrame
    case_log: DataFrame
    watchlists: DataFrame
    staff: DataFrame
    portfolio: DataFrame
    calendar: WorkingCalendar
    groups: CaseGroups
    stored_comments: Table | None = None


def with_case_ageing(
    cases: DataFrame,
    as_of: datetime,
    calendar: WorkingCalendar,
    follow_up_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Add status, age and idle time columns to cases already joined with ``latest_comments``.

    ``breach_days`` is the number of days since ``follow_up_on``, the due date of the next staff
    comment, and is negative before that date.
    """
    now = literal(as_of)
    staff_comment_at = F.col("staff_comment_at")
    business_time = BusinessTime(cases.sparkSession, calendar)
    follow_up_start = F.when(calendar.covers(staff_comment_at), staff_comment_at)
    return business_time.add_working_days(
        cases, follow_up_start, follow_up_days, "follow_up_on"
    ).withColumns(
        {
            "general_status": general_status(),
            "effective_close": effective_close(as_of),
            "days_open": F.datediff(
                F.coalesce(resolved_or_closed_at(), now), "opened_at"
            ),
            "idle_days": F.datediff(now, staff_comment_at),
            "breach_days": F.datediff(now, "follow_up_on"),
            "staff_last": F.when(
                filled("last_comment_at"),
                is_true(staff_comment_at >= F.col("last_comment_at")),
            ),
        }
    )


def _store_inputs(sources: CaseSources, warehouse: Warehouse) -> None:
    """Write the input tables, scanning field changes once for terminal states and relevant queue assignments."""
    is_milestone = match_key("new_value").isin(*TERMINAL_STATES) | is_queue_assignment()
    inputs = {
        CURRENT_TABLE: latest_cases(sources.extracts).select(*CASE_COLUMNS),
        COMMENTS_TABLE: latest_comments(sources.case_log, sources.staff),
        MILESTONES_TABLE: filter_log_feed(sources.case_log, HISTORY)
        .where(is_milestone)
        .select(*MILESTONE_COLUMNS),
    }
    if sources.stored_comments and sources.stored_comments.exists():
        write_tags = partial(refresh_tags, sources.stored_comments, warehouse)
    else:
        write_tags = partial(store_tags, sources.case_log, warehouse)
    run_concurrently(
        warehouse.spark,
        write_tags,
        *(partial(warehouse.table(name).replace, df) for name, df in inputs.items())
    )


def _store_attribution(sources: CaseSources, warehouse: Warehouse) -> None:
    cases = warehouse.table(CURRENT_TABLE).read()
    tags = warehouse.table(TAGS_TABLE).read()
    milestones = warehouse.table(MILESTONES_TABLE).read()
    attributions = {
        TRANSITIONS_TABLE: latest_transitions(milestones),
        OWNERS_TABLE: attribute_owner(
            cases, milestones, tags, sources.staff, sources.portfolio
        ),
        UNITS_TABLE: assign_reporting_view(cases, milestones, sources.staff),
        PARENTS_TABLE: inherit_from_parent(cases),
    }
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse.table(name).replace, df)
            for name, df in attributions.items()
        )
    )


def _count_cases(cases: DataFrame) -> Report:
    """Count cases and warn if any lack a follow-up date because their staff comment is outside the calendar range."""
    counts = count_by_condition(
        cases, outside_calendar=filled("staff_comment_at") & F.isnull("follow_up_on")
    )
    if counts["outside_calendar"]:
        log.warning(
            "%d cases have no follow-up day: their comment is outside the calendar",
            counts["outside_calendar"],
        )
    return {"cases": counts.pop("rows"), **counts}


def _store_tracking(
    sources: CaseSources, warehouse: Warehouse, as_of: datetime
) -> Report:
    watchlist_flags = (
        F.bool_or(F.col("list_name") == name).alias(flag)
        for name, flag in LIST_FLAGS.items()
    )
    transitions = warehouse.table(TRANSITIONS_TABLE).read()
    detail_dfs = [
        warehouse.table(COMMENTS_TABLE).read(),
        transitions.select(
            "case_id", *(name for name in transitions.columns if name.endswith("_by"))
        ),
        warehouse.table(PARENTS_TABLE)
        .read()
        .withColumnRenamed("origin", "inherited_origin"),
        warehouse.table(OWNERS_TABLE)
        .read()
        .toDF("case_id", "responsible_rule", "responsible_id"),
        warehouse.table(UNITS_TABLE).read(),
        sources.watchlists.groupBy("case_id").agg(*watchlist_flags),
    ]
    cases = warehouse.table(CURRENT_TABLE).read()
    for detail_df in detail_dfs:
        cases = cases.join(detail_df, "case_id", "left")
    cases = classify_cases(cases, "inherited_origin", sources.portfolio, sources.groups)
    table = warehouse.table(TRACKING_TABLE)
    draft = table.stage(
        with_case_ageing(
            cases.fillna(False, list(LIST_FLAGS.values())), as_of, sources.calendar
        )
    )
    require_unique(draft.read(), ["case_id"], TRACKING_TABLE)
    table.publish(draft)
    return _count_cases(draft.read())


def tracking_stages(
    sources: CaseSources, warehouse: Warehouse, as_of: datetime
) -> Mapping[str, Callable]:
    """Return the three pipeline stages, keyed by name.

    Each log is aggregated once to one row per case, which avoids key skew in the final stage.
    """
    return {
        "inputs": partial(_store_inputs, sources, warehouse),
        "attribution": partial(_store_attribution, sources, warehouse),
        "tracking": partial(_store_tracking, sources, warehouse, as_of),
    }


def build_case_tracking(
    landing: Landing,
    warehouse: Warehouse,
    *,
    as_of: datetime,
    start_at: str | None = None
) -> Report:
    """Rebuild the tracking table from the landing zone in three stages: inputs, attribution and tracking."""
    sources = CaseSources(
        extracts=landing.read("case_extracts"),
        case_log=landing.read("case_log"),
        watchlists=read_watchlists(landing, validate_watchlist_headers(landing)),
        staff=landing.sheet("dotacion"),
        portfolio=landing.read("portfolio_snapshots"),
        calendar=load_working_calendar(landing),
        groups=case_groups(landing),
    )
    stage_results = run_steps(tracking_stages(sources, warehouse, as_of), start_at)
    return log_report(
        "case_tracking", stages=list(stage_results), **stage_results["tracking"]
    )


def case_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tracking table and return each case's status, age, last staff comment time and pending reason."""
    warehouse = Warehouse.scratch(spark)
    build_case_tracking(Landing(spark, data_dir), warehouse, as_of=closing.AS_OF)
    age_columns = [
        "general_status",
        "effective_close",
        "days_open",
        "staff_comment_at",
        "idle_days",
        "staff_last",
    ]
    return (
        warehouse.table(TRACKING_TABLE)
        .read()
        .select("case_id", *age_columns, "pending_code")
    )


def case_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open case with the due date of its next staff comment and the number of days overdue."""
    landing = Landing(spark, data_dir)
    open_cases = latest_cases(landing.read("case_extracts")).where(
        ~is_terminal_status()
    )
    comments = latest_comments(landing.read("case_log"), landing.sheet("dotacion"))
    cases_with_age = with_case_ageing(
        open_cases.join(comments, "case_id", "left"),
        closing.AS_OF,
        load_working_calendar(landing),
    )
    columns = [
        "case_id",
        "status",
        "staff_comment_at",
        "staff_comment_by",
        "follow_up_on",
        "breach_days",
    ]
    follow_ups = materialize(cases_with_age.select(columns))
    log_report("case_follow_up", **_count_cases(follow_ups))
    return follow_ups
