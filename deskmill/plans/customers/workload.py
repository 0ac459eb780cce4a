"""Account manager workload: contacts and cases attributed to the customer's owner as of the event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.identifiers import customer_id
from deskmill.functions.times import date_of, to_period
from deskmill.operators.joins import join_valid_at
from deskmill.plans.cases.records import latest_cases
from deskmill.plans.customers.portfolio import HISTORY_TABLE, merge_portfolio_history
from deskmill.plans.traffic.feeds import is_abandoned
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse


def owner_workload(
    traffic: DataFrame, cases: DataFrame, history: DataFrame
) -> DataFrame:
    """Count customers, contacts, abandoned contacts and cases per month and owner seat, excluding undated events.

    ``in_portfolio`` is false when no customer version is valid on the event date. Events are pre-aggregated by customer
    and day before the point-in-time join, which limits skew: each customer contributes at most one row per day.
    """
    contacts = traffic.select(
        "tax_id", F.col("start_at").alias("at"), "feed", F.lit(True).alias("is_contact")
    )
    case_events = cases.select(
        "tax_id", F.col("opened_at").alias("at"), F.lit(False).alias("is_contact")
    )
    count_conditions = {
        "contacts": F.col("is_contact"),
        "abandoned": is_abandoned(),
        "cases": ~F.col("is_contact"),
    }
    daily_counts = (
        contacts.unionByName(case_events, allowMissingColumns=True)
        .where(filled("at"))
        .groupBy(customer_id().alias("customer_id"), date_of("at").alias("day"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    versions = history.select(
        "customer_id",
        "valid_from",
        "valid_to",
        "owner_seat",
        F.lit(True).alias("owned"),
    )
    attributed = join_valid_at(daily_counts, versions, ["customer_id"], F.col("day"))
    by_seat = attributed.groupBy(
        to_period("day").alias("period"),
        filled("owned").alias("in_portfolio"),
        "owner_seat",
    )
    return by_seat.agg(
        F.count_distinct("customer_id").alias("customers"),
        *(F.sum(name).alias(name) for name in count_conditions)
    )


def portfolio_owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly contact and case totals, attributed to the customer's owner seat as of each event date."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_portfolio_history(landing, warehouse)
    cases = latest_cases(landing.read("case_extracts"))
    return owner_workload(
        landing.read("traffic"), cases, warehouse.table(HISTORY_TABLE).read()
    )
