"""Build the survey quality table of scored and enriched answers."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import map_values, recode
from deskmill.functions.identifiers import customer_id
from deskmill.functions.text import is_blank
from deskmill.functions.times import classify_opening_hours, date_of, to_period, within
from deskmill.operators.aggregates import compute_aggregates, count_by_condition
from deskmill.operators.joins import semi_join, lookup
from deskmill.operators.loads import upsert
from deskmill.operators.quality import check_data_freshness, get_freshness_cutoff
from deskmill.plans import closing
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.customers.portfolio import deduplicate_customers
from deskmill.plans.surveys.answers import get_latest_answers, score_surveys
from deskmill.plans.surveys.contacts import (
    get_first_contacts,
    deduplicate_by_connection,
    append_landed_contacts,
    read_unprocessed_traffic,
)
from deskmill.plans.surveys.matching import with_agent_tenure
from deskmill.plans.traffic.feeds import connection
from deskmill.running import Report, log, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.buckets import BucketedTable
from deskmill.tables.warehouse import Warehouse

TABLE = "survey_quality"

# Weights applied to the overall score for premium and non-premium customers.
PREMIUM_WEIGHTS = {"SI": Decimal("0.6"), "NO": Decimal("0.4")}


def with_interaction(answers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join each answer to the first contact with its connection id and add the ``outcome`` the agent recorded."""
    first_contacts = deduplicate_by_connection(contacts).withColumnRenamed(
        "line_no", "contact_line_no"
    )
    matched = lookup(answers, first_contacts, {"connection": connection()})
    result = F.col("business_result")
    outcome = recode(
        [(result.isNull(), "No encontrados"), (is_blank(result), "NO TIPIFICADOS")],
        result,
    )
    return matched.withColumn("outcome", outcome).drop("business_result")


def with_weighted_score(scored: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Weight the overall score by the customer's service class in the month of the contact."""
    customers = deduplicate_customers(
        portfolio.withColumn("month", to_period("snapshot_date")), "month"
    )
    join_keys = {"customer_id": customer_id(), "month": to_period("event_at")}
    weighted = (
        F.col("global_score") * map_values(F.upper("premium"), PREMIUM_WEIGHTS)
    ).cast("decimal(2,1)")
    return lookup(
        scored, customers.select(*join_keys, "premium"), join_keys
    ).withColumn("weighted_score", weighted)


def _select_connections(answers: DataFrame) -> DataFrame:
    return answers.select(connection().alias("connection"))


def _find_stale_channels(answers: DataFrame, as_of: date) -> list[str]:
    freshness = check_data_freshness(
        answers,
        "channel",
        "answered_at",
        {as_of: get_freshness_cutoff(as_of, weekdays_only=True)},
    )
    stale = sorted(row.source for row in freshness.where(~F.col("fresh")).collect())
    if stale:
        log.warning("the newest answers of %s are out of date on %s", stale, as_of)
    return stale


def merge_survey_quality(
    landing: Landing,
    warehouse: Warehouse,
    *,
    as_of: date,
    since: date | None = None,
    before: date | None = None,
    validate_only: bool = False,
    buckets: int | None = None,
) -> Report:
    """Score the answers loaded in a date range and upsert them into the quality table by survey id.

    Raw traffic is ingested incrementally into a table of first contacts. ``buckets`` is fixed by the first merge.
    """
    landing.check("survey_answers")
    raw_answers = landing.read("survey_answers").where(
        within("loaded_on", since, before)
    )

    def refresh_contacts() -> BucketedTable:
        return append_landed_contacts(
            read_unprocessed_traffic(landing, warehouse), warehouse, buckets
        )

    if not validate_only:
        return merge_answers(raw_answers, landing, warehouse, as_of, refresh_contacts)
    landing.check("traffic")
    contacts = semi_join(
        get_first_contacts(landing.read("traffic")),
        _select_connections(raw_answers),
        ["connection"],
    )
    counts = count_by_condition(
        with_interaction(get_latest_answers(raw_answers), contacts),
        unmatched=F.isnull("contact_line_no"),
    )
    return log_report(
        "survey_quality", stale=_find_stale_channels(raw_answers, as_of), **counts
    )


def merge_answers(
    raw_answers: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    as_of: date,
    refresh_contacts: Callable[[], BucketedTable],
) -> Report:
    """Join answers to the first contacts updated by ``refresh_contacts`` and upsert them into the quality table."""

    def enrich_answers() -> DataFrame:
        first_month = compute_aggregates(
            raw_answers, month=F.trunc(F.min(date_of("event_at")), "month")
        )["month"]
        portfolio = landing.read("portfolio_snapshots").where(
            within("snapshot_date", first_month)
        )
        weighted = with_weighted_score(
            score_surveys(get_latest_answers(raw_answers)), portfolio
        )
        hours_band = classify_opening_hours(
            "event_at", F.hour("event_at"), load_working_calendar(landing).is_holiday
        )
        enriched = with_agent_tenure(weighted, landing.sheet("dotacion"))
        return enriched.withColumns(
            {"hours_band": hours_band, "month": to_period("event_at")}
        )

    contacts, answers, stale = run_concurrently(
        landing.spark,
        refresh_contacts,
        enrich_answers,
        lambda: _find_stale_channels(raw_answers, as_of),
    )
    with contacts.rows_of(_select_connections(raw_answers)) as surveyed_contacts:
        updates = with_interaction(answers, surveyed_contacts)
        counts = upsert(
            warehouse.table(TABLE, "month"), updates, ["survey_id"], version="line_no"
        )
    return log_report("survey_quality", stale=stale, **counts)


def survey_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and a closing-month merge, then return each stored answer's scores, contact and outcome."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_survey_quality(
        landing, warehouse, as_of=closing.CLOSING_FROM, before=closing.CLOSING_FROM
    )
    merge_survey_quality(
        landing, warehouse, as_of=closing.RUN_DAY, since=closing.CLOSING_FROM
    )
    score_cols = ["global_score", "agent_score", "nps_score", "solved"]
    return (
        warehouse.table(TABLE)
        .read()
        .select(
            "survey_id", *score_cols, "contact_line_no", "outcome", "weighted_score"
        )
    )


def survey_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net satisfaction, net promoter score and resolution rate by month, channel and agent tenure band.

    A net score is the share of promoters minus the share of detractors, and ranges from -1 to 1.
    """
    landing = Landing(spark, data_dir)
    answers = with_agent_tenure(
        get_latest_answers(landing.read("survey_answers")), landing.sheet("dotacion")
    )
    grouped = score_surveys(answers).groupBy(
        to_period("event_at").alias("period"), "channel", "tenure_band"
    )
    return grouped.agg(
        F.count("*").alias("answers"),
        F.avg("global_score").alias("net_satisfaction"),
        F.avg("agent_score").alias("net_agent_satisfaction"),
        F.avg("nps_score").alias("net_promoter"),
        F.avg("solved").alias("solved_share"),
    )
