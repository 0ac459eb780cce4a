"""Mail volume, bounce and active agent measures at any grain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true
from deskmill.functions.times import to_period
from deskmill.operators.dimensions import join_dimension_members
from deskmill.plans.mail.bronze import (
    build_bronze_messages,
    utc_to_local_time,
    normalize_mailbox,
)
from deskmill.plans.mail.star import FACT_TABLE, get_mail_dimensions
from deskmill.plans.mail.subjects import BOUNCE, INBOUND, OUTBOUND, with_subject_group
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse


def aggregate_message_measures(
    messages_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Roll up message measures over ``group_cols``, including subtotals and a grand total.

    Messages are pre-aggregated per agent so that the rollup and its distinct counts process few rows.
    """
    is_bounce = is_true(F.col("subject_group") == BOUNCE).alias("bounce")
    loaded_at_aggs = (
        [F.max("loaded_at").alias("loaded_at")]
        if "loaded_at" in messages_df.columns
        else []
    )
    counts_df = messages_df.groupBy(
        *group_cols, "agent_name", "direction", is_bounce
    ).agg(F.count("*").alias("count"), *loaded_at_aggs)
    is_inbound = F.col("direction") == INBOUND
    conditions = {
        "messages": F.lit(True),
        "inbound": is_inbound,
        "outbound": F.col("direction") == OUTBOUND,
        "bounces": F.col("bounce"),
        "real_inbound": is_inbound & ~F.col("bounce"),
    }
    sums = {
        name: F.sum(F.when(condition, F.col("count")).otherwise(0))
        for name, condition in conditions.items()
    }
    agent_count = F.count_distinct("agent_name")
    return counts_df.rollup(*group_cols).agg(
        *(total.alias(name) for name, total in sums.items()),
        F.try_divide(sums["bounces"], sums["inbound"]).alias("bounce_rate"),
        agent_count.alias("agents"),
        F.try_divide(sums["messages"], agent_count).alias("messages_per_agent"),
        *loaded_at_aggs,
    )


def aggregate_star_measures(
    warehouse: Warehouse, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate measures and the latest load time from the star schema by any fact or dimension columns."""
    return aggregate_message_measures(
        join_dimension_members(
            warehouse.table(FACT_TABLE).read(), get_mail_dimensions(warehouse)
        ),
        group_cols,
    )


def mail_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mail measures per local month and mailbox, with monthly subtotals and a grand total."""
    messages_df = with_subject_group(
        build_bronze_messages(Landing(spark, data_dir).read("mail_log"))
    )
    keyed_df = messages_df.withColumns(
        {"period": to_period(utc_to_local_time()), "mailbox": normalize_mailbox()}
    )
    return aggregate_message_measures(keyed_df, ["period", "mailbox"])
