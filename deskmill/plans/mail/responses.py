"""Reply counts and response times for inbound mail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true
from deskmill.functions.text import trim_to_null
from deskmill.functions.times import DAY, MINUTE, to_period, seconds_between
from deskmill.operators.aggregates import exact_percentiles
from deskmill.operators.windows import with_next_event_time
from deskmill.plans.mail.bronze import build_bronze_messages, normalize_mailbox
from deskmill.plans.mail.subjects import BOUNCE, INBOUND, OUTBOUND, with_subject_group
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

WAIT_PERCENTILES = {"median_min": 0.5, "p90_min": 0.9}


def compute_response_times(messages_df: DataFrame) -> DataFrame:
    """Compute the response time of each inbound message, excluding bounces.

    ``wait`` is the number of seconds until the next outbound message in the same mailbox and thread.
    """
    is_request = (F.col("direction") == INBOUND) & ~is_true(
        F.col("subject_group") == BOUNCE
    )
    threaded_df = with_subject_group(messages_df).select(
        to_period("local_at").alias("period"),
        normalize_mailbox().alias("mailbox"),
        F.lower(trim_to_null("conversation_id")).alias("thread"),
        "sent_utc",
        is_request.alias("is_request"),
        (F.col("direction") == OUTBOUND).alias("is_reply"),
    )
    with_reply_df = with_next_event_time(
        materialize(threaded_df),
        ["mailbox", "thread"],
        "sent_utc",
        F.col("is_reply"),
        "reply",
    )
    return with_reply_df.where("is_request").select(
        "period", "mailbox", seconds_between("sent_utc", "reply").alias("wait")
    )


def mail_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response metrics per month and mailbox.

    Includes request counts (total, answered and answered within a day) and median and p90 response times in minutes.
    """
    responses_df = materialize(
        compute_response_times(
            build_bronze_messages(Landing(spark, data_dir).read("mail_log"))
        )
    )
    keys = ["period", "mailbox"]
    counts_df = responses_df.groupBy(keys).agg(
        F.count("*").alias("requests"),
        F.count("wait").alias("answered"),
        F.count_if(F.col("wait") <= DAY).alias("within_day"),
    )
    metrics_df = counts_df.join(
        exact_percentiles(responses_df, keys, "wait", WAIT_PERCENTILES), keys, "left"
    )
    return metrics_df.withColumns(
        {name: F.col(name).cast("double") / MINUTE for name in WAIT_PERCENTILES}
    )
