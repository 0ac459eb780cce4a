"""Retention effectiveness: whether customers who requested cancellation still had their lines a month later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.identifiers import customer_id
from deskmill.functions.times import following_period, to_period, previous_period
from deskmill.operators.joins import semi_join, lookup, lookup_first
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.customers.lines import monthly_lines
from deskmill.plans.retention.cases import read_cases_within_calendar, explode_notes
from deskmill.sources.landing import Landing


def accounts_at_risk(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Count ``accounts`` and those ``lost`` a month later for each ``customer_id`` and ``period`` in ``requests``.

    Customers without accounts and periods with no data for the next month are omitted. Months are compared by grouping
    at account level, which spreads large customers across tasks and avoids skew.
    """
    # Emit each line twice: for its own month, and for the previous month to mark it as retained.
    months = F.posexplode(F.array("month", previous_period("month"))).alias(
        "later", "period"
    )
    account_months = lines.where(filled("account")).select(
        customer_id().alias("customer_id"), "account", months
    )
    measurable = semi_join(requests, lines, {"month": following_period("period")})
    accounts = semi_join(account_months, measurable, ["customer_id", "period"]).groupBy(
        "customer_id", "period", "account"
    )
    at_risk = accounts.agg(
        F.min("later").alias("first"), F.max("later").alias("last")
    ).where(F.col("first") == 0)
    lost_count = F.count_if(F.col("last") == 0).alias("lost")
    return at_risk.groupBy("customer_id", "period").agg(
        F.count("*").alias("accounts"), lost_count
    )


def retention_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts and the share of measured cases with no lost accounts, by month and first note author."""
    landing = Landing(spark, data_dir)
    cases = read_cases_within_calendar(landing, load_working_calendar(landing))
    requests = cases.select(
        "case_id",
        to_period("opened_at").alias("period"),
        customer_id().alias("customer_id"),
    )
    agent_notes = explode_notes(landing).where(filled("user_name"))
    with_agent = lookup_first(
        requests,
        agent_notes,
        ["case_id"],
        [F.asc_nulls_last("noted_at"), "note_no"],
        "user_name",
    )
    account_counts = accounts_at_risk(
        requests, monthly_lines(landing.read("installed_base"))
    )
    totals = (
        lookup(with_agent, account_counts, ["customer_id", "period"])
        .groupBy("period", "user_name")
        .agg(
            F.count("*").alias("cases"),
            F.count("accounts").alias("measured_cases"),
            F.count_if(F.col("lost") == 0).alias("retained_cases"),
            F.zeroifnull(F.sum("accounts")).alias("accounts_at_risk"),
            F.zeroifnull(F.sum("lost")).alias("accounts_lost"),
        )
    )
    return totals.withColumn(
        "effectiveness", F.try_divide("retained_cases", "measured_cases")
    )
