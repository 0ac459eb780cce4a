"""Build the SLA compliance table by evaluating each case against its deadline."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import clamp, is_true, recode
from deskmill.functions.times import date_of
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.business_time import BusinessTime, WorkingCalendar
from deskmill.plans import closing
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.cases.records import (
    effective_close,
    is_terminal_status,
    latest_cases,
)
from deskmill.plans.sla.rules import RULE_KEYS, WORKING_TIME, clean_rules, with_targets
from deskmill.running import Report, log_report, run_steps
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

RULES_TABLE = "sla_rules"
DEADLINES_TABLE = "sla_deadlines"
QUARANTINE_TABLE = "sla_quarantine"
COMPLIANCE_TABLE = "sla_compliance"

# Targets above this limit are treated as data entry errors and produce no deadline.
MAX_TARGET_HOURS = 2000


def _select_sla_cases(extracts: DataFrame, as_of: datetime) -> DataFrame:
    cases = latest_cases(extracts)
    return cases.select(
        "case_id",
        "status",
        *RULE_KEYS,
        "opened_at",
        effective_close(as_of).alias("ended_at"),
    )


def _is_within_calendar(calendar: WorkingCalendar) -> Column:
    return calendar.covers("opened_at") & calendar.covers("ended_at")


def with_deadlines(cases: DataFrame, business_time: BusinessTime) -> DataFrame:
    """Add the ``start`` and ``due`` business-time columns to cases with targets; they are null outside the calendar."""
    target_hours = F.when(
        F.col("sla_hours").between(0, MAX_TARGET_HOURS), F.col("sla_hours")
    )
    cases = cases.withColumn(
        "start_at",
        F.when(business_time.calendar.covers("opened_at"), F.col("opened_at")),
    )
    cases = business_time.snap_business_start(cases, "start_at", "start")
    cases = business_time.working_due_time(
        cases,
        "start",
        F.when(F.col("sla_mode") == WORKING_TIME, target_hours),
        "working",
    )
    cases = business_time.calendar_due_time(cases, "start", target_hours, "due")
    due_columns = {
        f"due_{suffix}": F.coalesce(f"working_{suffix}", f"due_{suffix}")
        for suffix in ("at", "index")
    }
    return cases.withColumns(due_columns).drop("working_at", "working_index")


def with_working_minutes(cases: DataFrame, business_time: BusinessTime) -> DataFrame:
    """Add handling time and overdue time, in working minutes, to cases with deadlines.

    An end time on a non-working day rolls to the next working day, but a case that ended on time is never overdue.
    """
    cases = business_time.snap_business_end(cases, "ended_at", "end")
    cases = business_time.business_minutes(cases, "start", "end", "handling_minutes")
    cases = business_time.business_minutes(cases, "due", "end", "overdue_minutes")
    overdue_minutes = F.when(F.col("ended_at") <= F.col("due_at"), 0).otherwise(
        F.col("overdue_minutes")
    )
    return cases.withColumn("overdue_minutes", overdue_minutes).drop(
        "start_index", "due_index", "end_index"
    )


def with_sla_status(cases: DataFrame) -> DataFrame:
    """Add the compliance statuses, labels and bands used as reporting dimensions to cases with deadlines."""
    is_late = is_true(F.col("ended_at") > F.col("due_at"))
    is_terminal = is_terminal_status()
    is_same_day = date_of("start_at") == date_of("ended_at")
    return cases.withColumns(
        {
            "compliance": recode(
                [(is_late, "NO CUMPLE"), (is_terminal | F.isnull("due_at"), "CUMPLE")],
                "DENTRO DE PLAZO",
            ),
            "deadline_status": recode(
                [
                    (is_terminal & is_late, "ATENDIDO FUERA DE PLAZO"),
                    (is_terminal, "ATENDIDO DENTRO DE PLAZO"),
                    (is_late, "VENCIDO"),
                ],
                "DENTRO DE PLAZO",
            ),
            "attended": recode(
                [(~is_terminal, "No atendido"), (is_same_day, "Atendido mismo dia")],
                "Atendido diferente dia",
            ),
            "handling_hours": (F.col("handling_minutes") / 60).cast("decimal(10,2)"),
            "overdue_hours": (F.col("overdue_minutes") / 60).cast("decimal(10,2)"),
            "due_week": F.least(F.ceil(F.dayofmonth("due_at") / 7), F.lit(4)).cast(
                "int"
            ),
            "age_band": clamp(F.datediff("ended_at", "opened_at") + 1, 1, 9),
        }
    )


def build_compliance_stages(
    extracts: DataFrame, landing: Landing, warehouse: Warehouse, as_of: datetime
) -> Mapping[str, Callable[[], Report]]:
    """Return the rules, deadlines and compliance stages. The deadlines stage quarantines cases outside the calendar."""
    business_time = BusinessTime(landing.spark, load_working_calendar(landing))

    def write_rules() -> Report:
        return {
            "rules": warehouse.table(RULES_TABLE)
            .replace(clean_rules(landing.read("sla_rules")))
            .count()
        }

    def write_deadlines() -> Report:
        target_table = F.when(
            _is_within_calendar(business_time.calendar), DEADLINES_TABLE
        ).otherwise(QUARANTINE_TABLE)
        cases_with_targets = with_targets(
            _select_sla_cases(extracts, as_of), warehouse.table(RULES_TABLE).read()
        )
        cases = with_deadlines(cases_with_targets, business_time)
        for table, draft in warehouse.route_rows(
            cases, target_table, [DEADLINES_TABLE, QUARANTINE_TABLE]
        ).items():
            table.publish(draft)
        return {"outside_calendar": warehouse.table(QUARANTINE_TABLE).read().count()}

    def write_compliance() -> Report:
        compliance = with_sla_status(
            with_working_minutes(warehouse.table(DEADLINES_TABLE).read(), business_time)
        )
        return {"cases": warehouse.table(COMPLIANCE_TABLE).replace(compliance).count()}

    return {
        "rules": write_rules,
        "deadlines": write_deadlines,
        "compliance": write_compliance,
    }


def build_sla_compliance(
    landing: Landing,
    warehouse: Warehouse,
    *,
    as_of: datetime,
    validate_only: bool = False,
    only: str | None = None,
) -> Report:
    """Rebuild the compliance table, or run a single stage (rules, deadlines or compliance)."""
    landing.check("case_extracts", "sla_rules")
    extracts = landing.read("case_extracts")
    if validate_only:
        outside_calendar = ~_is_within_calendar(load_working_calendar(landing))
        return log_report(
            "sla_compliance",
            **count_by_condition(
                _select_sla_cases(extracts, as_of), outside_calendar=outside_calendar
            ),
        )
    stages = build_compliance_stages(extracts, landing, warehouse, as_of)
    return log_report("sla_compliance", **run_steps(stages, only=only))


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compliance table and return each case's target, deadline, working minutes and compliance status."""
    warehouse = Warehouse.scratch(spark)
    build_sla_compliance(Landing(spark, data_dir), warehouse, as_of=closing.AS_OF)
    deadline_columns = ["case_id", "ended_at", "sla_hours", "sla_mode", "due_at"]
    compliance_columns = ["handling_minutes", "compliance", "due_week", "age_band"]
    return (
        warehouse.table(COMPLIANCE_TABLE)
        .read()
        .select(*deadline_columns, *compliance_columns)
    )


def sla_deadline_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's deadline status with its total and overdue working time."""
    warehouse = Warehouse.scratch(spark)
    build_sla_compliance(Landing(spark, data_dir), warehouse, as_of=closing.AS_OF)
    detail_columns = [
        "deadline_status",
        "attended",
        "handling_hours",
        "overdue_minutes",
        "overdue_hours",
    ]
    return warehouse.table(COMPLIANCE_TABLE).read().select("case_id", *detail_columns)
