"""The installed base summed per month, and the lines that it loses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, map_values, recode
from deskmill.functions.identifiers import customer_id
from deskmill.functions.parsing import parse_digits, parse_period
from deskmill.functions.times import following_period
from deskmill.operators.aggregates import carry_forward_period
from deskmill.operators.joins import keep_latest_batch, lookup
from deskmill.plans.customers.lines import delivered_period
from deskmill.plans.customers.portfolio import deduplicate_customers
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

# Segment names arrive with corrupted accented characters, so they are matched by prefix.
SEGMENTS = {"Micro": "MICRO", "Mediana": "MEDIANA", "Peque": "PEQUEÑA"}
# Reporting names for fixed-line products; fibre broadband is reported as FO instead.
FIXED_PRODUCTS = {"BAF": "CO", "TV": "TV", "MTV": "TV", "VOZ": "STB"}
# Service classes with an account manager; all others are handled by the shared service desks.
MANAGED_MARKS = (1, 4)


def _fixed_product() -> Column:
    is_fibre = (F.col("product") == "BAF") & (F.col("technology") == "FIBER")
    return F.when(is_fibre, "FO").otherwise(map_values("product", FIXED_PRODUCTS))


def read_reported_lines(landing: Landing) -> DataFrame:
    """Read rows whose period matches their delivery period, keeping the latest batch per kind and month."""
    reported = landing.read("installed_base").where(
        F.col("period") == delivered_period()
    )
    return keep_latest_batch(reported, ["kind", "period"], "loaded_on").withColumn(
        "period", parse_period("period")
    )


def summarize_installed_base(landing: Landing) -> DataFrame:
    """Count lines by month, kind, segment, product and service, using each month's latest batch.

    The current month has no batch yet, so the latest month is carried forward to fill it.
    """
    service_classes = deduplicate_customers(landing.read("portfolio_snapshots")).select(
        "customer_id", "mark"
    )
    lines = lookup(
        read_reported_lines(landing), service_classes, {"customer_id": customer_id()}
    )
    is_fixed = F.col("kind") == "FIJO"
    summary = lines.groupBy(
        "period",
        "kind",
        recode(
            (F.col("segment").startswith(prefix), name)
            for prefix, name in SEGMENTS.items()
        ).alias("segment"),
        F.when(is_fixed, _fixed_product()).otherwise(F.col("product")).alias("product"),
        F.when(F.col("mark").isin(*MANAGED_MARKS), "CARTERIZADOS")
        .otherwise("TRIADAS")
        .alias("service"),
    ).agg(
        F.sum(
            F.when(is_fixed, F.coalesce(parse_digits("quantity"), F.lit(0))).otherwise(
                1
            )
        ).alias("lines")
    )
    return carry_forward_period(materialize(summary))


def installed_base_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fixed and mobile lines by month, segment, product and service, carrying the latest month forward."""
    return summarize_installed_base(Landing(spark, data_dir))


def line_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening, cancelled, added and closing account counts and the cancellation rate by month, kind and product.

    A month is reported only if its kind has data for both that month and the previous one.
    """
    lines = read_reported_lines(Landing(spark, data_dir)).where(filled("account"))
    # Emit each line twice: for its own month's closing count and for the next month's opening count.
    months = F.posexplode(F.array("period", following_period("period"))).alias(
        "from_last_month", "period"
    )
    accounts = (
        lines.select("kind", "product", "account", months)
        .groupBy("period", "kind", "product", "account")
        .agg(
            (F.max("from_last_month") == 1).alias("was_there"),
            (F.min("from_last_month") == 0).alias("is_there"),
        )
    )
    in_previous_month = F.col("was_there")
    in_current_month = F.col("is_there")
    product_counts = accounts.groupBy("period", "kind", "product").agg(
        F.count_if(in_previous_month).alias("opening"),
        F.count_if(in_previous_month & ~in_current_month).alias("cancelled"),
        F.count_if(~in_previous_month).alias("added"),
        F.count_if(in_current_month).alias("closing"),
    )
    kind_window = Window.partitionBy("period", "kind")
    has_both_months = (F.sum("opening").over(kind_window) > 0) & (
        F.sum("closing").over(kind_window) > 0
    )
    comparable_counts = (
        product_counts.withColumn("comparable", has_both_months)
        .where("comparable")
        .drop("comparable")
    )
    return comparable_counts.withColumn(
        "cancellation_rate", F.try_divide("cancelled", "opening")
    )
