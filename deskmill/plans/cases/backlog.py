"""Daily backlog of open cases."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.text import blank_to_null
from deskmill.functions.times import date_of
from deskmill.plans import closing
from deskmill.plans.cases.records import latest_cases, resolved_or_closed_at
from deskmill.sources.landing import Landing

AGED_FROM_DAYS = 8
DELTA_COLUMNS = ("opened", "ended", "aged", "start_days")


def _build_delta_struct(day: Column, **deltas: Column | int) -> Column:
    return F.struct(
        day.alias("day"),
        *(F.lit(deltas.get(name, 0)).cast("long").alias(name) for name in DELTA_COLUMNS)
    )


def daily_backlog(cases_df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute inflow, outflow, backlog size and age of open cases per day and business line.

    To avoid exploding a case into one row per open day, each case emits deltas when it opens, reaches
    the aging threshold and ends. Running sums of the deltas give the daily metrics. Mean age is derived
    from the running sum of the open cases' start days.
    """
    start, end = F.col("start"), F.col("end")
    intervals_df = cases_df.where(filled("opened_at")).select(
        F.coalesce(blank_to_null("business_line"), F.lit("-")).alias("business_line"),
        date_of("opened_at").alias("start"),
        F.when(
            resolved_or_closed_at().isNotNull(),
            date_of(F.greatest(resolved_or_closed_at(), "opened_at")),
        ).alias("end"),
    )
    aged_flag = (end.isNull() | (end > start + AGED_FROM_DAYS)).cast("int")
    deltas = F.array(
        _build_delta_struct(start, opened=1, start_days=F.unix_date(start)),
        _build_delta_struct(start + AGED_FROM_DAYS, aged=aged_flag),
        _build_delta_struct(
            end, ended=1, aged=-aged_flag, start_days=-F.unix_date(start)
        ),
    )
    # Clamp out-of-range deltas to the day before or after the report range, so the
    # report's length bounds the number of days collected per business line.
    lower_bound = F.lit(first_day - timedelta(days=1))
    upper_bound = F.lit(last_day + timedelta(days=1))
    deltas_df = (
        intervals_df.select("business_line", F.inline(deltas))
        .groupBy(
            "business_line",
            F.greatest(F.least("day", upper_bound), lower_bound).alias("day"),
        )
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in DELTA_COLUMNS)).alias("sums")
        )
    )
    deltas_by_day = F.map_from_entries(F.collect_list(F.struct("day", "sums")))
    business_lines_df = deltas_df.groupBy("business_line").agg(
        deltas_by_day.alias("days")
    )
    date_spine_df = business_lines_df.withColumn(
        "report_date", F.explode(F.sequence(lower_bound, F.lit(last_day)))
    )
    daily_df = date_spine_df.withColumn("sums", F.try_element_at("days", "report_date"))

    running_window = Window.partitionBy("business_line").orderBy("report_date")
    backlog = F.sum(F.col("opened") - F.col("ended")).over(running_window)
    total_days_open = backlog * F.unix_date("report_date") - F.sum("start_days").over(
        running_window
    )
    metrics = {
        "backlog": backlog,
        "aged": F.sum("aged").over(running_window),
        "mean_age_days": F.try_divide(total_days_open, backlog),
    }
    report_df = (
        daily_df.select("report_date", "business_line", "sums.*")
        .fillna(0)
        .withColumns(metrics)
    )
    return report_df.where(F.col("report_date") > lower_bound).select(
        "report_date", "business_line", "opened", "ended", *metrics
    )


def case_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opened, ended, open and aged case counts per business line for each day of the half year."""
    cases_df = latest_cases(Landing(spark, data_dir).read("case_extracts"))
    return daily_backlog(cases_df, closing.FIRST_DAY, closing.LAST_DAY)
