"""Hourly contact volume forecast per queue for the coming weeks, used to derive the staffing curve."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import HOUR, floor_time, add_seconds, within
from deskmill.operators.joins import lookup
from deskmill.plans import closing
from deskmill.plans.traffic.feeds import is_offered, queue
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize
from deskmill.tables.warehouse import Warehouse

FORECAST_TABLE = "contact_forecast"

HOURS_PER_WEEK = 7 * 24
# Weight of the desk-wide prior, as a pseudo-count of contacts per queue and hour of the week.
PRIOR_CONTACTS = 50


def count_hourly_contacts(traffic_df: DataFrame) -> DataFrame:
    """Count offered contacts per queue and hour as ``actual``. Hours with no contacts are omitted."""
    offered_df = traffic_df.where(is_offered() & filled("start_at", "pcrc"))
    by_queue_hour = offered_df.groupBy(
        queue().alias("queue"), floor_time("start_at", HOUR).alias("hour_start")
    )
    return by_queue_hour.agg(F.count("*").alias("actual"))


def forecast_contacts(hourly_df: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Forecast hourly contacts for ``weeks`` weeks from ``first_day``, alongside the ``actual`` counts.

    The forecast for each hour of the week is the queue's historical mean, shrunk towards the queue's
    share of the desk-wide mean (a gamma prior on a Poisson rate). High-volume queues keep their own
    pattern, while low-volume queues are less sensitive to noise. All prior history is used. Weeks with
    no contacts in any queue are treated as missing data and do not lower the means.
    """
    hour_of_week = {"week_hour": F.weekday("hour_start") * 24 + F.hour("hour_start")}
    history_df = hourly_df.where(within("hour_start", before=first_day)).withColumns(
        hour_of_week
    )
    days_back = F.datediff(F.lit(first_day), "hour_start") - 1
    recorded_days = (
        (F.count_distinct(F.floor(days_back / 7)) - 1) * 7 + F.max(days_back) % 7 + 1
    )
    history_days, total_contacts = history_df.agg(
        F.zeroifnull(recorded_days), F.sum("actual")
    ).first()

    queue_shares_df = history_df.groupBy("queue").agg(
        F.try_divide(F.sum("actual"), F.lit(total_contacts)).alias("share")
    )
    horizon_df = queue_shares_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(weeks * HOURS_PER_WEEK - 1)))
    )
    grid_df = horizon_df.withColumn(
        "hour_start", add_seconds(F.lit(first_day), F.col("step") * HOUR)
    ).withColumns(hour_of_week)
    queue_totals_df = history_df.groupBy("queue", "week_hour").agg(
        F.sum("actual").alias("own")
    )
    desk_totals_df = history_df.groupBy("week_hour").agg(F.sum("actual").alias("desk"))
    joined_df = lookup(
        grid_df.join(queue_totals_df, ["queue", "week_hour"], "left"),
        desk_totals_df,
        ["week_hour"],
    ).fillna(0)

    # Count this weekday's occurrences in the history. It last occurred 7, 6, ... 1 days before first_day.
    weekday_count = F.floor((history_days + F.floor(F.col("step") / 24) % 7) / 7)
    expected = F.col("desk") * F.col("share")
    rate = F.try_divide(
        expected * (F.col("own") + PRIOR_CONTACTS) / (expected + PRIOR_CONTACTS),
        weekday_count,
    )
    forecast_df = joined_df.select("queue", "hour_start", rate.alias("forecast"))
    with_actuals_df = forecast_df.join(
        hourly_df, ["queue", "hour_start"], "left"
    ).fillna(0)
    return with_actuals_df.select("queue", "hour_start", "actual", "forecast")


def build_contact_forecast(
    landing: Landing, warehouse: Warehouse, *, first_day: date, weeks: int = 4
) -> Report:
    """Overwrite the forecast table and report each queue's RMSE against the actuals received so far."""
    forecast_df = forecast_contacts(
        materialize(count_hourly_contacts(landing.read("traffic"))), first_day, weeks
    )
    stored_df = warehouse.table(FORECAST_TABLE).replace(forecast_df).read()
    rmse_df = stored_df.groupBy("queue").agg(
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2)))
    )
    return log_report(
        "contact_volume_forecast", error_per_queue=dict(rmse_df.collect())
    )


def contact_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly forecast and actual contacts per queue for the first four weeks of the closing month."""
    warehouse = Warehouse.scratch(spark)
    build_contact_forecast(
        Landing(spark, data_dir), warehouse, first_day=closing.CLOSING_FROM
    )
    return warehouse.table(FORECAST_TABLE).read()
