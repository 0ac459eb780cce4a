"""Match survey answers to agents, contacts, portfolio rows and the customer's previous score."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, recode
from deskmill.functions.identifiers import (
    keyed_customer_id,
    repair_numeric_id,
    subscriber_number,
)
from deskmill.functions.parsing import parse_iso_date, parse_month, parse_period
from deskmill.functions.text import trim_to_null
from deskmill.functions.times import MINUTE, date_of, to_period, time_bucket_index
from deskmill.operators.aggregates import filter_latest_periods
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.joins import (
    join_any_key,
    join_exact_or_latest,
    join_latest_between,
    semi_join,
    key_columns,
    lookup,
)
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans.surveys.answers import (
    WEB,
    answer_seat,
    get_latest_answers,
    recommendation_score,
)
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

# Tenure bands by exclusive upper bound in days. New agents from another unit get the transfer band instead.
TENURE_BANDS = {30: "OJT", 90: "NUEVO", 180: "REGULAR"}
TRANSFER_BAND = "TRASLADO"
VETERAN_BAND = "ANTIGUO"

# Lookback window for web scores, in full months before the month of the answer.
EARLIER_MONTHS = 3


def tenure_band(tenure_days: Column, changed_unit: Column) -> Column:
    """Return the band for an agent's tenure in days, or null if the tenure is unknown."""
    is_transfer = (tenure_days < min(TENURE_BANDS)) & changed_unit
    band_rules = [(tenure_days < limit, band) for limit, band in TENURE_BANDS.items()]
    return recode(
        [
            (is_transfer, TRANSFER_BAND),
            *band_rules,
            (tenure_days.isNotNull(), VETERAN_BAND),
        ]
    )


def with_agent_tenure(answers: DataFrame, staff: DataFrame) -> DataFrame:
    """Add the agent and their tenure by joining on seat to that month's staff list, falling back to the latest one."""
    roster = staff.select(
        "line_no",
        "seat_id",
        "employee_id",
        parse_period("period").alias("period"),
        parse_iso_date("joined").alias("joined_on"),
        (F.upper("unit") != F.upper("previous_unit")).alias("changed_unit"),
    ).where(filled("period"))
    seat_key = {"seat_id": answer_seat()}
    agent_cols = ("employee_id", "joined_on", "changed_unit")
    matched = join_exact_or_latest(
        answers,
        roster,
        seat_key,
        to_period("event_at"),
        [F.desc("line_no")],
        *agent_cols,
    )
    tenure_days = F.datediff("event_at", "joined_on")
    tenure_cols = {
        "tenure_days": tenure_days,
        "tenure_band": tenure_band(tenure_days, F.col("changed_unit")),
    }
    return (
        matched.withColumns(tenure_cols)
        .withColumnRenamed("matched_by", "matched")
        .drop("joined_on", "changed_unit")
    )


def survey_agent_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent, tenure in days and tenure band for each answer."""
    landing = Landing(spark, data_dir)
    answers = with_agent_tenure(
        get_latest_answers(landing.read("survey_answers")), landing.sheet("dotacion")
    )
    return answers.select(
        "survey_id", "matched", "employee_id", "tenure_days", "tenure_band"
    )


def survey_previous_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join voice and chat answers to the customer's latest web score from that month or the previous three."""
    latest = get_latest_answers(Landing(spark, data_dir).read("survey_answers"))
    keys = (
        keyed_customer_id().alias("customer_id"),
        date_of("answered_at").alias("day"),
    )
    answers = materialize(
        latest.select("survey_id", "channel", "answered_at", "nps", *keys)
    )
    is_web = F.col("channel") == WEB
    scored = answers.where(is_web & recommendation_score().isNotNull())
    latest_per_day = deduplicate_by_key(
        scored, ["customer_id", "day"], [F.desc("answered_at"), F.desc("survey_id")]
    )
    web_cols = (
        F.col(name).alias(f"web_{name}")
        for name in ("day", "survey_id", "answered_at", "nps")
    )
    web_scores = latest_per_day.select("customer_id", *web_cols)
    non_web_answers = answers.where(~is_web)
    lookback_start = F.add_months(F.trunc("day", "month"), -EARLIER_MONTHS)
    matched = join_latest_between(
        non_web_answers,
        web_scores,
        ["customer_id"],
        lookback_start,
        F.col("day"),
        "web_day",
    )
    return matched.select("survey_id", "web_survey_id", "web_answered_at", "web_nps")


def survey_portfolio_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each answer to a row in that month's portfolio by customer id, falling back to customer name."""
    landing = Landing(spark, data_dir)
    customer_keys = {
        "id": keyed_customer_id(),
        "name": F.upper(trim_to_null("customer_name")),
    }
    portfolio = landing.read("portfolio_snapshots").withColumns(
        {
            **customer_keys,
            "month": to_period("snapshot_date"),
            "portfolio_line_no": F.col("line_no"),
        }
    )
    join_keys = {
        name.upper(): {name: key, "month": to_period("event_at")}
        for name, key in customer_keys.items()
    }
    portfolio_cols = ("portfolio_line_no", "owner_name", "supervisor_name")
    answers = get_latest_answers(landing.read("survey_answers"))
    matched = join_any_key(
        answers,
        portfolio,
        join_keys,
        [F.desc("snapshot_date"), F.desc("line_no")],
        *portfolio_cols,
    )
    return matched.select("survey_id", "matched_by", *portfolio_cols)


def _phone_minute_join_keys(time_col: str) -> dict[str, Column]:
    return {
        "number": subscriber_number(repair_numeric_id("phone")),
        "minute": time_bucket_index(time_col, MINUTE),
    }


def survey_contact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each answer to a contact by phone number and minute, and count the candidate matches."""
    landing = Landing(spark, data_dir)
    latest = get_latest_answers(landing.read("survey_answers"))
    join_keys = ["number", "minute"]
    answers = latest.select(
        "survey_id", *key_columns(_phone_minute_join_keys("event_at"))
    )
    # Few contacts have a survey answer, so filter with a semi join before aggregating.
    traffic = semi_join(
        with_non_null_columns(
            landing.read("traffic"), **_phone_minute_join_keys("start_at")
        ),
        answers,
        join_keys,
    )
    first_contact = F.min(
        F.struct(F.col("line_no").alias("contact_line_no"), "feed", "media")
    ).alias("first")
    contacts = traffic.groupBy(*join_keys).agg(
        F.count("*").alias("matches"), first_contact
    )
    return (
        lookup(answers, contacts, join_keys)
        .select("survey_id", "matches", "first.*")
        .fillna(0, ["matches"])
    )


def survey_low_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who gave a non-promoter score in the latest web campaign in the data."""
    latest = get_latest_answers(Landing(spark, data_dir).read("survey_answers")).where(
        F.col("channel") == WEB
    )
    web_scores = latest.select(
        keyed_customer_id().alias("customer_id"),
        parse_month("period").alias("period"),
        "nps",
    )
    low_scores = filter_latest_periods(web_scores, "period").where(
        filled("customer_id") & (recommendation_score() < 1)
    )
    return low_scores.groupBy("customer_id", "period").agg(
        F.count("*").alias("low_answers"), F.min("nps").alias("lowest_nps")
    )
