"""Apply survey exclusion rules to finished cases using mail, staff, closing code and portfolio data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true, matching_labels
from deskmill.functions.identifiers import customer_id
from deskmill.functions.text import trim_to_null
from deskmill.functions.times import date_of, to_period
from deskmill.operators.aggregates import build_count_aggregates
from deskmill.operators.joins import flag_membership, lookup, lookup_first
from deskmill.operators.ranking import number_rows_by_key
from deskmill.plans.cases.attribution import attribute_owner
from deskmill.plans.cases.events import extract_tag_mentions
from deskmill.plans.cases.records import (
    TERMINAL_STATUS_GROUPS,
    latest_cases,
    resolved_or_closed_at,
)
from deskmill.plans.customers.portfolio import current_customers, get_latest_roster
from deskmill.plans.mail.subjects import INTRODUCTION, with_subject_group
from deskmill.plans.workforce.seats import build_roster
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

SCREENING_TABLE = "survey_screening"

# Maps each flag column to its survey exclusion reason, using the quality team's wording and order.
EXCLUSION_REASONS = {
    "introduction": "PRESENTACION SM",
    "other_unit": "PROGRAMA RESPONSABLE DIFERENTE A CARTERIZADOS",
    "closing_code": "NO AMERITA CIERRE ASEGURADO",
    "unidentified_manager": "SM SIN RUT",
    "trainee_manager": "CONEXION OJT",
}


def _read_finished_cases(landing: Landing) -> DataFrame:
    cases = latest_cases(landing.read("case_extracts")).withColumn(
        "ended_at", resolved_or_closed_at()
    )
    finished = cases.where(
        F.col("status").isin(*TERMINAL_STATUS_GROUPS["Finalizado"]) & filled("ended_at")
    )
    return finished.select(
        "case_id",
        "ended_at",
        "opened_at",
        "status",
        "owner_name",
        "origin",
        "tax_id",
        "to_address",
    )


def _with_introduction_flag(cases: DataFrame, mail_log: DataFrame) -> DataFrame:
    """Flag cases created by an account manager's introduction email, since they are not customer requests."""
    introductions = with_subject_group(mail_log).where(
        F.col("subject_group") == INTRODUCTION
    )
    conversations = introductions.select(
        F.upper(trim_to_null("conversation_id")).alias("conversation")
    )
    return flag_membership(
        cases,
        conversations,
        {"conversation": F.upper(F.trim("to_address"))},
        "introduction",
    )


def _with_handling_flags(
    cases: DataFrame, landing: Landing, closing_codes: Sequence[str], unit: str
) -> DataFrame:
    """Flag cases whose owner is outside ``unit``, and cases with a comment tagged with one of ``closing_codes``."""
    case_log = landing.read("case_log")
    staff = landing.sheet("dotacion")
    tags = extract_tag_mentions(case_log)
    owners = attribute_owner(
        cases, case_log, tags, staff, landing.read("portfolio_snapshots")
    )
    owner_units = lookup_first(
        owners, staff, ["employee_id"], [F.desc("line_no")], "unit"
    )
    unit_flags = owner_units.select(
        "case_id",
        (~is_true(F.upper("unit").contains(unit.upper()))).alias("other_unit"),
    )
    closing_tags = tags.where(
        F.col("tag").isin([f"[{code}]" for code in closing_codes])
    )
    return flag_membership(
        cases.join(unit_flags, "case_id"), closing_tags, ["case_id"], "closing_code"
    )


def _with_account_manager_flags(
    cases: DataFrame, landing: Landing, trainee_days: int
) -> DataFrame:
    """Flag cases where the customer's current seat has no identified agent, or had a trainee on the opening date."""
    seat_days = landing.read("seat_days")
    seats = current_customers(landing.read("portfolio_snapshots")).select(
        "customer_id", "owner_seat"
    )
    with_seat = lookup(
        cases.withColumn("customer_id", customer_id()), seats, ["customer_id"]
    )
    seat_key = {"seat_id": "owner_seat"}
    with_agent = lookup_first(
        with_seat,
        get_latest_roster(seat_days),
        seat_key,
        [F.desc("line_no")],
        "agent_tax_id",
    )
    roster = build_roster(seat_days, landing.sheet("dotacion"))
    trainees = roster.where(
        F.datediff("snapshot_date", "joined_on").between(0, trainee_days - 1)
    )
    flagged = flag_membership(
        with_agent,
        trainees,
        seat_key | {"snapshot_date": date_of("opened_at")},
        "trainee_manager",
    )
    return flagged.withColumn("unidentified_manager", F.isnull("agent_tax_id"))


def screen_cases(
    landing: Landing, closing_codes: Sequence[str], unit: str, trainee_days: int
) -> DataFrame:
    """Return finished cases with all their exclusion ``reasons``, ranking eligible cases per customer and month."""
    cases = _with_handling_flags(
        materialize(_read_finished_cases(landing)), landing, closing_codes, unit
    )
    cases = _with_account_manager_flags(
        _with_introduction_flag(cases, landing.read("mail_log")), landing, trainee_days
    )
    reasons = matching_labels(
        {label: F.col(name) for name, label in EXCLUSION_REASONS.items()}
    )
    flagged = materialize(
        cases.select("case_id", "customer_id", "ended_at", reasons.alias("reasons"))
    )
    flagged = flagged.withColumn("period", to_period("ended_at"))
    is_eligible = (F.size("reasons") == 0) & filled("customer_id")
    ranked = number_rows_by_key(
        flagged.where(is_eligible),
        ["customer_id", "period"],
        ["ended_at", "case_id"],
        "customer_rank",
    )
    screened = ranked.unionByName(flagged.where(~is_eligible), allowMissingColumns=True)
    return screened.withColumn("customer_rank", F.col("customer_rank").cast("int"))


def build_survey_screening(
    landing: Landing,
    warehouse: Warehouse,
    *,
    closing_codes: str = "1173,1174",
    unit: str = "carterizado",
    trainee_days: int = 30,
) -> Report:
    """Overwrite the screening table, including excluded cases, and report the exclusion count for each reason.

    ``closing_codes`` is a comma-separated list. ``unit`` is a substring of the surveyed unit's name.
    """
    screened = screen_cases(
        landing, [code.strip() for code in closing_codes.split(",")], unit, trainee_days
    )
    table = warehouse.table(SCREENING_TABLE, "period")
    counts = build_count_aggregates(
        **{
            name: F.array_contains("reasons", label)
            for name, label in EXCLUSION_REASONS.items()
        }
    )
    staged = table.stage(screened, **counts)
    table.publish(staged)
    exclusion_counts = {
        label: staged.figures[name] for name, label in EXCLUSION_REASONS.items()
    }
    return log_report(
        "survey_case_screening", cases=staged.figures["rows"], excluded=exclusion_counts
    )


def survey_case_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the screening table: exclusion reasons per case and eligible ranks per customer and month."""
    warehouse = Warehouse.scratch(spark)
    build_survey_screening(Landing(spark, data_dir), warehouse)
    return warehouse.table(SCREENING_TABLE).read().drop("period")
