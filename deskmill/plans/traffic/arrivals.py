"""Check that every telephony feed arrived for each month before a reload overwrites those months."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskmill.errors import QualityError
from deskmill.functions.columns import filled, is_true, recode
from deskmill.functions.parsing import parse_period
from deskmill.functions.times import date_of, within
from deskmill.operators.quality import get_freshness_cutoff
from deskmill.periods import resolve_reload_period
from deskmill.plans import closing
from deskmill.plans.traffic.feeds import CLOSE_DAY, EXPECTED_FEEDS, route_traffic
from deskmill.running import Report, log, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

MISSING = "MISSING"


def count_deliveries(traffic: DataFrame) -> DataFrame:
    """Count delivered and loadable rows per feed and period, and collect their distinct start dates as ``days``."""
    return (
        route_traffic(traffic)
        .groupBy("feed", parse_period("period").alias("period"))
        .agg(
            F.count("*").alias("delivered"),
            F.count_if(F.isnull("problem")).alias("loadable"),
            F.collect_set(date_of("start_at")).alias("days"),
        )
    )


def evaluate_arrivals(deliveries: DataFrame, feeds: Column) -> DataFrame:
    """Return a status per period for each of ``feeds``; ``silent_days`` counts days when only other feeds have rows."""
    period_stats = deliveries.groupBy("period").agg(
        F.collect_list(
            F.struct("feed", "delivered", "loadable", F.size("days").alias("days"))
        ).alias("arrived"),
        F.size(F.array_distinct(F.flatten(F.collect_list("days"))))
        .cast("long")
        .alias("days"),
    )
    period_feeds = period_stats.withColumn("feeds", feeds).withColumn(
        "feed", F.explode("feeds")
    )
    feed_stats = period_feeds.withColumn(
        "own",
        F.get(
            F.filter("arrived", lambda arrival: arrival.feed.eqNullSafe(F.col("feed"))),
            0,
        ),
    )
    delivered = F.zeroifnull("own.delivered")
    loadable = F.zeroifnull("own.loadable")
    missing_days = F.when(filled("period"), F.col("days") - F.zeroifnull("own.days"))
    status_rules = [
        (F.isnull("period"), "BAD PERIOD"),
        (~is_true(F.col("feed").isin(*EXPECTED_FEEDS)), "UNEXPECTED"),
        (loadable == 0, MISSING),
        (missing_days > 0, "GAPS"),
    ]
    return feed_stats.where(filled("period") | filled("own")).select(
        "feed",
        "period",
        delivered.alias("delivered_rows"),
        loadable.alias("loadable_rows"),
        (delivered - loadable).alias("quarantined_rows"),
        missing_days.alias("silent_days"),
        recode(status_rules, "OK").alias("status"),
    )


def expected_feed() -> Column:
    """Return the row's feed if it is in ``EXPECTED_FEEDS``, otherwise null."""
    return F.when(F.col("feed").isin(*EXPECTED_FEEDS), F.col("feed"))


def collect_feed_stats(routed: DataFrame, **metrics: Column) -> list[Row]:
    """Collect ``loadable`` row counts and ``metrics`` by period and feed, grouping unexpected feeds under null."""
    grouped = routed.groupBy(
        expected_feed().alias("feed"), parse_period("period").alias("period")
    )
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return grouped.agg(
        F.count_if(F.isnull("problem")).alias("loadable"), *metric_cols
    ).collect()


def require_feeds(feed_stats: Sequence[Row], period: int, strict: bool) -> dict:
    """Return loadable row counts per feed and the feeds missing from any month, from ``period`` onward.

    Missing feeds log a warning, or raise ``QualityError`` if ``strict`` is set.
    """
    counts = {
        (row.feed, row.period): row.loadable
        for row in feed_stats
        if row.period is not None and row.period >= period
    }
    months = {month for _, month in counts}
    totals = {
        feed: sum(counts.get((feed, month), 0) for month in months)
        for feed in EXPECTED_FEEDS
    }
    gaps = (
        f"{feed} {month}"
        for feed in totals
        for month in months
        if totals[feed] and not counts.get((feed, month))
    )
    if missing := [feed for feed in totals if not totals[feed]] + sorted(gaps):
        if strict:
            raise QualityError(f"traffic feeds are missing: {missing}")
        log.warning(
            "traffic feeds are missing, and a reload empties their months: %s", missing
        )
    return {"rows_per_feed": totals, "missing": missing}


def is_recent(as_of: date) -> Column:
    """Return whether a record shows its feed was still active at the end of the day before ``as_of``."""
    return within("start_at", get_freshness_cutoff(as_of), as_of)


def report_stale_feeds(freshness: Mapping[str, bool], as_of: date) -> list[str]:
    """Warn about and return stale feeds, including expected feeds that have no freshness result."""
    if stale := [
        feed
        for feed in dict.fromkeys([*EXPECTED_FEEDS, *freshness])
        if not freshness.get(feed)
    ]:
        log.warning(
            "the newest records of these traffic feeds are from before %s: %s",
            get_freshness_cutoff(as_of),
            stale,
        )
    return stale


def check_traffic_arrivals(
    landing: Landing, *, period: int | None = None, strict: bool = False
) -> Report:
    """Count loadable rows per expected feed from ``period`` onward. Warn about missing feeds, or raise if ``strict``.

    An unreadable file or a missing column always raises an error.
    """
    period = resolve_reload_period(period, CLOSE_DAY)
    landing.check("traffic")
    traffic = landing.read("traffic").where(F.col("period") >= f"{period:06d}")
    return log_report(
        "traffic_feed_arrivals",
        **require_feeds(collect_feed_stats(route_traffic(traffic)), period, strict),
    )


def traffic_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered, loadable and quarantined row counts, days without data and a status per feed and month."""
    landing = Landing(spark, data_dir)
    check_traffic_arrivals(landing, period=closing.REOPENED_PERIOD)
    deliveries = materialize(count_deliveries(landing.read("traffic")))
    observed_feeds = deliveries.agg(F.collect_set("feed")).scalar()
    return evaluate_arrivals(
        deliveries, F.array_union(F.lit(list(EXPECTED_FEEDS)), observed_feeds)
    )
