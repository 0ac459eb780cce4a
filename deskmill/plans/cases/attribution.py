"""Attribute each case to a responsible employee and a reporting unit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, recode
from deskmill.functions.identifiers import customer_id
from deskmill.functions.text import contains_any, name_key
from deskmill.functions.times import format_period
from deskmill.operators.aggregates import latest_where
from deskmill.operators.joins import lookup
from deskmill.operators.quality import require_unique
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans.cases.events import extract_tag_mentions
from deskmill.plans.cases.records import (
    TERMINAL_STATUSES,
    HISTORY,
    STATUS_FIELD,
    is_terminal_status,
    latest_cases,
    filter_log_feed,
)
from deskmill.plans.customers.portfolio import deduplicate_customers
from deskmill.plans.workforce.seats import join_staff_by_name
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

MAIL_ORIGIN = "Correo"

# Campaign cases have a tag in the subject. Maps each tag prefix to its reporting unit.
CAMPAIGN_UNITS = {
    "[TERM": "Seguimiento termómetro",
    "[PROMO": "Abordaje carterizado",
    "[TENTADO": "Seguimiento tentados",
    "[BAJA POR MORA": "Seguimiento baja por mora",
}
# Tag suffixes that identify survey follow-up cases.
FOLLOW_UP_TAGS = ("007]", "008]", "009]", "011]", "012]", "013]")
USERS_UNIT = "Usuarios"
SPECIALIST_QUEUE = "COLA ESPECIALISTA"
RETENTION_QUEUE = "COLA RETENCIÓN"


def is_queue_assignment() -> Column:
    """Return whether a field change assigns a case to a queue that affects its reporting unit."""
    return F.upper(F.trim("new_value")).isin(SPECIALIST_QUEUE, RETENTION_QUEUE)


def _get_latest_signers(tags_df: DataFrame, staff_df: DataFrame) -> DataFrame:
    """Return each case's ``signer``: the last employee whose id tags a comment from a month they were on staff."""
    tag = F.concat(F.lit("["), "employee_id", F.lit("]")).alias("tag")
    signatures_df = staff_df.select(
        tag, "period", F.col("employee_id").alias("signer")
    ).distinct()
    signed_df = lookup(
        tags_df,
        signatures_df,
        {"tag": "tag", "period": format_period("logged_at")},
        how="inner",
    )
    return deduplicate_by_key(
        signed_df, ["case_id"], [F.desc("logged_at"), F.desc("signer")]
    ).select("case_id", "signer")


def _get_terminal_status_authors(case_log: DataFrame) -> DataFrame:
    """Return each case's ``ended_by``: a map from terminal status to the author who last set it."""
    is_terminal_change = (
        (F.col("field_name") == STATUS_FIELD)
        & is_terminal_status("new_value")
        & filled("logged_at")
    )
    latest_authors = (
        latest_where(F.col("new_value") == status, "logged_at", "author")["author"]
        for status in TERMINAL_STATUSES
    )
    ended_by = F.map_from_arrays(F.lit(TERMINAL_STATUSES), F.array(*latest_authors))
    return (
        filter_log_feed(case_log, HISTORY)
        .where(is_terminal_change)
        .groupBy("case_id")
        .agg(ended_by.alias("ended_by"))
    )


def attribute_owner(
    cases_df: DataFrame,
    case_log: DataFrame,
    tags_df: DataFrame,
    staff_df: DataFrame,
    portfolio_df: DataFrame,
) -> DataFrame:
    """Return each case's responsible ``employee_id`` and the attribution ``rule`` that matched.

    An employee who signs a comment with their id takes precedence. Otherwise, a case in a terminal status is
    attributed to whoever set that status. An open case is attributed to its owner or, if it arrived by email
    and is still in a queue, to the customer's account manager.
    """
    staff_df = staff_df.where(filled("employee_id"))
    managers_df = join_staff_by_name(
        deduplicate_customers(portfolio_df),
        staff_df,
        "owner_name",
        "employee_id",
        "manager",
    )
    enriched_df = cases_df.join(
        _get_latest_signers(tags_df, staff_df), "case_id", "left"
    )
    enriched_df = enriched_df.join(
        _get_terminal_status_authors(case_log), "case_id", "left"
    )
    is_terminal = is_terminal_status()
    actor_name = F.when(is_terminal, F.try_element_at("ended_by", "status")).otherwise(
        F.col("owner_name")
    )
    manager_join_key = F.when(
        ~is_terminal & (F.col("origin") == MAIL_ORIGIN), customer_id()
    )
    enriched_df = join_staff_by_name(
        enriched_df, staff_df, actor_name, "employee_id", "actor"
    )
    enriched_df = lookup(
        enriched_df,
        managers_df.select("customer_id", "manager"),
        {"customer_id": manager_join_key},
    )
    rules = {
        "signer": F.lit("COMMENT"),
        "actor": F.when(is_terminal, "TRANSITION").otherwise("OWNER"),
        "manager": F.lit("PORTFOLIO"),
    }
    rule = recode(
        (
            (filled(candidate_col), rule_name)
            for candidate_col, rule_name in rules.items()
        ),
        "EXTERNAL",
    )
    return enriched_df.select(
        "case_id", rule.alias("rule"), F.coalesce(*rules).alias("employee_id")
    )


def case_owner_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee responsible for each case, raising an error if ``case_id`` is not unique."""
    landing = Landing(spark, data_dir)
    cases_df = latest_cases(landing.read("case_extracts"))
    case_log = landing.read("case_log")
    staff_df = landing.sheet("dotacion")
    portfolio_df = landing.read("portfolio_snapshots")
    owners_df = materialize(
        attribute_owner(
            cases_df, case_log, extract_tag_mentions(case_log), staff_df, portfolio_df
        )
    )
    require_unique(owners_df, ["case_id"], "case_owner_attribution")
    return owners_df


def case_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee who created each case and the last one to change, comment on or email about it."""
    landing = Landing(spark, data_dir)
    staff_df = landing.sheet("dotacion").where(filled("employee_id"))
    cases_df = latest_cases(landing.read("case_extracts"))
    creators_df = join_staff_by_name(
        cases_df, staff_df, "created_by", "employee_id", "creator_id"
    )
    events_df = landing.read("case_log").where(filled("case_id", "logged_at"))
    authors_df = events_df.groupBy("case_id", "author").agg(
        F.max("logged_at").alias("last_action_at")
    )
    actors_df = join_staff_by_name(
        authors_df, staff_df, "author", "employee_id", "last_actor_id"
    ).where(filled("last_actor_id"))
    latest_actors_df = deduplicate_by_key(
        actors_df, ["case_id"], [F.desc("last_action_at"), F.desc("last_actor_id")]
    )
    return creators_df.join(latest_actors_df, "case_id", "left").select(
        "case_id", "creator_id", "last_actor_id", "last_action_at"
    )


def assign_reporting_view(
    cases_df: DataFrame, case_log: DataFrame, staff_df: DataFrame
) -> DataFrame:
    """Derive each case's ``reporting_unit`` from campaign tags, queue history and the owner's and creator's units."""
    queue = F.upper(F.trim("new_value"))
    assignments_df = filter_log_feed(case_log, HISTORY).where(is_queue_assignment())
    queue_flags_df = assignments_df.groupBy("case_id").agg(
        F.bool_or(queue == SPECIALIST_QUEUE).alias("escalated"),
        F.bool_or(queue == RETENTION_QUEUE).alias("at_risk"),
    )
    enriched_df = join_staff_by_name(
        cases_df.join(queue_flags_df, "case_id", "left"),
        staff_df,
        "owner_name",
        "unit",
        "owner_unit",
    )
    enriched_df = join_staff_by_name(
        enriched_df, staff_df, "created_by", "unit", "creator_unit"
    )
    subject = F.upper("subject")
    owner_unit = F.col("owner_unit")
    creator_unit = F.col("creator_unit")
    follow_up_unit = F.concat(
        F.lit("Seguimiento de encuestas "),
        F.coalesce(owner_unit, creator_unit, F.lit("Otros")),
    )
    unit = recode(
        [
            *((subject.contains(tag), name) for tag, name in CAMPAIGN_UNITS.items()),
            (F.upper(owner_unit) == USERS_UNIT.upper(), USERS_UNIT),
            (
                F.col("escalated") & (name_key("owner_name") == SPECIALIST_QUEUE),
                "Especialista",
            ),
            (contains_any(subject, FOLLOW_UP_TAGS), follow_up_unit),
            (owner_unit.isNotNull(), owner_unit),
            (F.col("at_risk"), "Isla de Retención"),
            (creator_unit.isNotNull(), creator_unit),
        ],
        "Externo",
    )
    return enriched_df.select("case_id", unit.alias("reporting_unit"))


def case_reporting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting unit for each case."""
    landing = Landing(spark, data_dir)
    cases_df = latest_cases(landing.read("case_extracts"))
    return assign_reporting_view(
        cases_df, landing.read("case_log"), landing.sheet("dotacion")
    )
