"""Traffic metrics: contact volumes by time bucket, distinct callers and talk time percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import (
    bucket_label,
    classify_opening_hours,
    date_of,
    to_period,
    reporting_half_hour,
)
from deskmill.operators.filters import with_non_null_columns
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.traffic.feeds import caller_number, is_answered, queue
from deskmill.sources.landing import Landing

# 2^14 HyperLogLog registers give a standard error of 0.8% at 16 kB per sketch.
SKETCH_BITS = 14
# The rank error of an approximate percentile is at most 1/10,000 of the group's row count.
PERCENTILE_ACCURACY = 10_000
TALK_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def traffic_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contact count, talk time and mean wait per day, half hour and feed, with the opening-hours band."""
    landing = Landing(spark, data_dir)
    traffic = landing.read("traffic").where(filled("start_at"))
    buckets = traffic.groupBy(
        date_of("start_at").alias("contact_date"),
        reporting_half_hour("start_at").alias("first_minute"),
        "feed",
    ).agg(
        F.count("*").alias("contacts"),
        F.sum("t_talk").alias("talk_seconds"),
        F.avg("t_queue").alias("mean_queue"),
    )
    first_minute = F.col("first_minute")
    band = classify_opening_hours(
        "contact_date",
        F.floor(first_minute / 60),
        load_working_calendar(landing).is_holiday,
    )
    return buckets.select(
        "contact_date",
        bucket_label(first_minute, 30).alias("half_hour"),
        "feed",
        band.alias("band"),
        "contacts",
        "talk_seconds",
        "mean_queue",
    )


def distinct_callers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers per feed and month, per feed and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the rollup levels.
    """
    traffic = Landing(spark, data_dir).read("traffic").where(filled("start_at"))
    grouped = with_non_null_columns(traffic, number=caller_number()).groupBy(
        "feed", to_period("start_at").alias("period")
    )
    sketches = grouped.agg(
        F.count("*").alias("contacts"),
        F.hll_sketch_agg("number", SKETCH_BITS).alias("sketch"),
    )
    return sketches.rollup("feed", "period").agg(
        F.sum("contacts").alias("contacts"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("callers"),
    )


def handling_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of talk time per month, queue and media type."""
    traffic = Landing(spark, data_dir).read("traffic")
    answered = traffic.where(
        is_answered() & filled("start_at") & (F.col("t_talk") >= 0)
    )
    talk_times = answered.select(
        to_period("start_at").alias("period"), queue().alias("queue"), "media", "t_talk"
    )
    estimates = F.percentile_approx(
        "t_talk", list(TALK_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = (
        estimates[index].alias(name) for index, name in enumerate(TALK_PERCENTILES)
    )
    return (
        talk_times.fillna("-")
        .groupBy("period", "queue", "media")
        .agg(F.count("*").alias("contacts"), *percentiles)
    )
