"""Select the customers that the dialler will survey about a closed case."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true, recode
from deskmill.functions.identifiers import (
    COUNTRY_CODE,
    customer_id,
    strip_float_suffixes,
    zero_pad,
)
from deskmill.functions.text import blank_to_null
from deskmill.functions.times import within
from deskmill.operators.aggregates import count_by_condition
from deskmill.operators.joins import flag_membership, lookup
from deskmill.operators.loads import append_daily_snapshot
from deskmill.operators.ranking import deduplicate_by_key
from deskmill.plans import closing
from deskmill.plans.cases.records import (
    TERMINAL_STATUS_GROUPS,
    latest_cases,
    resolved_or_closed_at,
)
from deskmill.plans.customers.portfolio import current_customers
from deskmill.plans.mail.silver import DESK_DOMAIN
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.delimited import write_delimited
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

HISTORY_TABLE = "survey_audience"
EXPORT = "survey_call_list"
EXPORTED_ID_WIDTH = 10


def preferred_phone() -> Column:
    """Return the contact's mobile number, or else their landline, in the international format the dialler requires."""
    number = F.coalesce(blank_to_null("contact_mobile"), blank_to_null("contact_phone"))
    return F.concat(F.lit(COUNTRY_CODE), strip_float_suffixes(number))


def exclusion_reason() -> Column:
    """Return the first matching exclusion reason, using the quality team's labels, or null if the case is eligible."""
    return recode(
        [
            (F.col("already_asked"), "CLIENTE ENCUESTADO"),
            (F.isnull("sub_segment"), "NO SE ENCUENTRA EN CARTERA"),
            (F.upper("sub_segment").contains("TRIADA"), "CLIENTE DE TRIADA"),
            (
                F.upper("contact_email").endswith(f"@{DESK_DOMAIN}".upper()),
                "CORREO INTERNO",
            ),
            (F.col("is_parent"), "CASO PADRE"),
            (F.upper("subject").contains("PRUEBA"), "CASOS DE PRUEBA CALIDAD"),
            (F.isnull("phone"), "SIN IV"),
        ]
    )


def select_audience(landing: Landing, since: date, before: date) -> DataFrame:
    """Return cases finished in a date range with their ``exclusion``; each customer's first eligible is ``selected``."""
    cases = latest_cases(landing.read("case_extracts"))
    finished = cases.where(
        F.col("status").isin(*TERMINAL_STATUS_GROUPS["Finalizado"])
        & within(resolved_or_closed_at(), since, before)
    )
    finished = finished.withColumns(
        {
            "customer_id": customer_id(),
            "ended_at": resolved_or_closed_at(),
            "phone": preferred_phone(),
        }
    )
    answers = landing.read("survey_answers").where(within("answered_at", since, before))
    portfolio = current_customers(landing.read("portfolio_snapshots")).select(
        "customer_id", "sub_segment"
    )

    enriched = flag_membership(
        finished, cases, {"parent_case_id": "case_id"}, "is_parent"
    )
    enriched = flag_membership(
        enriched,
        answers.withColumn("customer_id", customer_id()),
        ["customer_id"],
        "already_asked",
    )
    enriched = lookup(enriched, portfolio, ["customer_id"]).withColumn(
        "exclusion", exclusion_reason()
    )
    candidates = materialize(
        enriched.select("case_id", "customer_id", "ended_at", "phone", "exclusion")
    )
    selected = deduplicate_by_key(
        candidates.where(F.isnull("exclusion")),
        ["customer_id"],
        ["ended_at", "case_id"],
    )
    flagged = candidates.join(
        selected.select("case_id", F.lit(True).alias("selected")), "case_id", "left"
    )
    return flagged.withColumn("selected", is_true(F.col("selected")))


def export_survey_audience(
    landing: Landing, warehouse: Warehouse, *, since: date, before: date, run_date: date
) -> Report:
    """Snapshot the audience for a date range under ``run_date``, and export the call list with a dated archive copy."""
    history = warehouse.table(HISTORY_TABLE, "run_date")
    audience = append_daily_snapshot(
        history, select_audience(landing, since, before), run_date
    ).read()
    padded_id = zero_pad("customer_id", EXPORTED_ID_WIDTH).alias("customer_id")
    write_call_list = partial(
        write_delimited,
        audience.where("selected").select("case_id", padded_id, "phone", "ended_at"),
    )
    export, archive, counts = run_concurrently(
        landing.spark,
        lambda: warehouse.publish_files(EXPORT, write_call_list),
        lambda: warehouse.publish_files(f"{EXPORT}_{run_date:%Y%m%d}", write_call_list),
        lambda: count_by_condition(audience, selected="selected"),
    )
    return log_report(
        "survey_audience",
        cases=counts["rows"],
        selected=counts["selected"],
        export=export,
        archive=archive,
    )


def survey_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases finished in the closing month with their exclusion reason and selection flag."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    export_survey_audience(
        landing,
        warehouse,
        since=closing.CLOSING_FROM,
        before=closing.RUN_DAY,
        run_date=closing.RUN_DAY,
    )
    return warehouse.table(HISTORY_TABLE).read().drop("run_date")
