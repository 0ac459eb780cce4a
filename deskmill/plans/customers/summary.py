"""Customer service metrics, aggregated to one row per customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.identifiers import customer_id
from deskmill.operators.aggregates import filter_latest_periods
from deskmill.plans.cases.records import latest_cases, resolved_or_closed_at
from deskmill.plans.customers.portfolio import current_customers
from deskmill.plans.traffic.feeds import is_abandoned
from deskmill.sources.landing import Landing

COUNT_COLUMNS = ["lines", "contacts", "abandoned", "cases", "open_cases"]


def _aggregate_by_customer(df: DataFrame, *measures: Column) -> DataFrame:
    return (
        df.where(filled("tax_id"))
        .groupBy(customer_id().alias("customer_id"))
        .agg(*measures)
    )


def customer_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines, contacts, cases and the latest NPS score for each customer in the latest portfolio.

    Each source is pre-aggregated to one row per customer, so all joins share the same partitioning
    and high-volume customers do not cause join skew.
    """
    landing = Landing(spark, data_dir)
    nps_answers = landing.read("survey_answers").where(
        filled("answered_at") & F.col("nps").between(0, 10)
    )
    sources = [
        _aggregate_by_customer(
            filter_latest_periods(landing.read("installed_base"), "loaded_on"),
            F.count_distinct("account").alias("lines"),
        ),
        _aggregate_by_customer(
            landing.read("traffic"),
            F.count("*").alias("contacts"),
            F.count_if(is_abandoned()).alias("abandoned"),
            F.max("start_at").alias("last_contact_at"),
        ),
        _aggregate_by_customer(
            latest_cases(landing.read("case_extracts")),
            F.count("*").alias("cases"),
            F.count_if(resolved_or_closed_at().isNull()).alias("open_cases"),
        ),
        _aggregate_by_customer(
            nps_answers,
            F.max_by("nps", F.struct("answered_at", "line_no")).alias("last_nps"),
        ),
    ]
    summary = current_customers(landing.read("portfolio_snapshots")).select(
        "customer_id", "segment"
    )
    for source in sources:
        summary = summary.join(source, "customer_id", "left")
    return summary.fillna(0, COUNT_COLUMNS)
