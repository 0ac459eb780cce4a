"""Daily pipeline: ingest the case feeds, extract credit notes, and rebuild tracking and SLA compliance."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.aggregates import compute_aggregates
from deskmill.plans import closing
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.cases import logs
from deskmill.plans.cases.classification import case_groups
from deskmill.plans.cases.descriptions import mine_stored_descriptions
from deskmill.plans.cases.ingest import (
    ingest_cases,
    merge_case_descriptions,
    get_skip_reason,
    skipped,
    read_stored_cases,
)
from deskmill.plans.cases.records import COMMENTS, HISTORY
from deskmill.plans.cases.tracking import TRACKING_TABLE, CaseSources, tracking_stages
from deskmill.plans.cases.watchlists import load_case_watchlists, read_stored_watchlists
from deskmill.plans.sla.compliance import COMPLIANCE_TABLE, build_compliance_stages
from deskmill.running import Report, only_warning, log_report, run_steps
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse


def _ingest_extracts(
    landing: Landing, warehouse: Warehouse, since: date | None, as_of: datetime
) -> Report:
    report = ingest_cases(landing, warehouse, since=since, as_of=as_of)
    if "skipped" in report:
        return report
    return {
        **report,
        "descriptions": merge_case_descriptions(landing, warehouse, since=since),
    }


def _ingest_logs(
    landing: Landing, warehouse: Warehouse, since: date | None, as_of: datetime
) -> Report:
    if not landing.has("case_log"):
        return skipped("case_log", "MISSING")
    batches_df = logs.read_delivered_batches(landing, warehouse, since)
    latest_load_exprs = {
        feed: F.max(F.when(F.col("feed") == feed, F.col("loaded_at")))
        for feed in logs.TABLES
    }
    skip_reasons = {
        feed: get_skip_reason(last_loaded_at, as_of)
        for feed, last_loaded_at in compute_aggregates(
            batches_df, **latest_load_exprs
        ).items()
    }
    fresh_feeds = [feed for feed, reason in skip_reasons.items() if not reason]
    merge_results = logs.merge_log_feeds(
        batches_df, read_stored_cases(landing, warehouse), warehouse, fresh_feeds
    )
    return {
        name: (
            merge_results[feed]
            if feed in fresh_feeds
            else skipped(name, skip_reasons[feed])
        )
        for feed, name in logs.TABLES.items()
    }


def _rebuild_tracking(
    landing: Landing, warehouse: Warehouse, as_of: datetime
) -> list[str]:
    feed_dfs = (
        warehouse.table(logs.TABLES[feed]).read(like=landing.no_rows("case_log"))
        for feed in (HISTORY, COMMENTS)
    )
    sources = CaseSources(
        extracts=read_stored_cases(landing, warehouse),
        case_log=reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs
        ),
        watchlists=read_stored_watchlists(warehouse),
        staff=landing.sheet("dotacion"),
        portfolio=landing.read("portfolio_snapshots"),
        calendar=load_working_calendar(landing),
        groups=case_groups(landing),
        stored_comments=warehouse.table(logs.TABLES[COMMENTS]),
    )
    return list(run_steps(tracking_stages(sources, warehouse, as_of)))


def _rebuild_compliance(
    landing: Landing, warehouse: Warehouse, as_of: datetime
) -> Report:
    return run_steps(
        build_compliance_stages(
            read_stored_cases(landing, warehouse), landing, warehouse, as_of
        )
    )


def run_case_day(
    landing: Landing,
    warehouse: Warehouse,
    *,
    as_of: datetime,
    since: date | None = None
) -> Report:
    """Load the case feeds delivered on or after ``since``, skipping stale ones, and rebuild both reporting tables.

    Progress is checkpointed after each step, so rerunning with the same ``as_of`` resumes an interrupted
    run. Neither table depends on the credit notes, so a failure to extract them only logs a warning.
    """
    steps = {
        "extracts": partial(_ingest_extracts, landing, warehouse, since, as_of),
        "logs": partial(_ingest_logs, landing, warehouse, since, as_of),
        "credit_notes": partial(
            only_warning, "credit_notes", partial(mine_stored_descriptions, warehouse)
        ),
        "watchlists": partial(load_case_watchlists, landing, warehouse),
        "tracking": partial(_rebuild_tracking, landing, warehouse, as_of),
        "compliance": partial(_rebuild_compliance, landing, warehouse, as_of),
    }
    journal = warehouse.journal("runs", "case_daily_run")
    step_names = list(steps)

    def run_and_checkpoint(name: str, step: Callable[[], Any]) -> Any:
        result = step()
        pending = step_names[step_names.index(name) + 1 :]
        journal.add(
            {"as_of": as_of.isoformat(), "pending": pending}, after=journal.current()
        )
        return result

    checkpoint = journal.current()
    resume_at = (
        checkpoint["pending"][0]
        if checkpoint.get("as_of") == as_of.isoformat() and checkpoint["pending"]
        else None
    )
    results = run_steps(
        {name: partial(run_and_checkpoint, name, step) for name, step in steps.items()},
        resume_at,
    )
    return log_report("case_daily_run", **results)


def case_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the full tracking table joined with each case's SLA compliance result."""
    warehouse = Warehouse.scratch(spark)
    run_case_day(Landing(spark, data_dir), warehouse, as_of=closing.AS_OF)
    tracking_df = warehouse.table(TRACKING_TABLE).read()
    compliance_df = warehouse.table(COMPLIANCE_TABLE).read()
    sla_results_df = compliance_df.select(
        "case_id", "sla_hours", "sla_mode", "due_at", "handling_minutes", "compliance"
    )
    return tracking_df.join(sla_results_df, "case_id", "left")
