"""Join low-score survey answers to their originating contacts, regardless of which arrives first."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.times import (
    DAY,
    HOUR,
    to_period,
    seconds_between,
    time_bucket_index,
)
from deskmill.plans.surveys.answers import five_point_score
from deskmill.plans.traffic.feeds import connection, is_answered
from deskmill.running import Report
from deskmill.sources.landing import Landing
from deskmill.streaming.batches import (
    make_batch_bookmark,
    process_available_batches,
    is_batch_committed,
    read_days,
    get_affected_days,
)
from deskmill.tables.warehouse import Warehouse

JOIN_STATE_TABLE = "stream_follow_up_sides"
PAIRS_TABLE = "survey_follow_ups"

# Maximum time from the start of a contact to a matching survey answer.
MAX_DELAY_SECONDS = 72 * HOUR


def join_answers_to_contacts(answers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join answers to contacts with the same connection ID that started up to 72 hours earlier.

    Phone switches reuse connection IDs, so the join key includes a time bucket and each answer is
    compared only with contacts in the same or the previous bucket.
    """
    time_bucket = time_bucket_index("at", MAX_DELAY_SECONDS)
    bucketed_answers = answers.withColumn(
        "slice", F.explode(F.array(time_bucket, time_bucket - 1))
    ).alias("answer")
    bucketed_contacts = contacts.withColumn("slice", time_bucket).alias("contact")
    delay = seconds_between("contact.at", "answer.at")
    return (
        bucketed_answers.join(bucketed_contacts, ["connection", "slice"])
        .where(delay.between(0, MAX_DELAY_SECONDS))
        .select(
            F.col("answer.line_no").alias("survey_line_no"),
            F.col("contact.line_no").alias("contact_line_no"),
            "answer.r_global",
            "contact.login_id",
            "contact.business_result",
            delay.cast("long").alias("delay_seconds"),
        )
    )


def _append_pairs(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Append the answer-contact pairs completed by this batch."""
    join_state = warehouse.table(JOIN_STATE_TABLE, "period")
    pairs = warehouse.table(PAIRS_TABLE)
    if is_batch_committed(join_state, number):
        return
    staged = join_state.stage(batch)
    # The join state is published last, so the stored state never includes the batch being joined.
    if not is_batch_committed(pairs, number):
        incoming = staged.read()
        is_answer = filled("r_global")
        existing = read_days(
            join_state,
            "at",
            get_affected_days(incoming, "at", math.ceil(MAX_DELAY_SECONDS / DAY)),
            like=incoming,
        )
        new_answer_pairs = join_answers_to_contacts(
            incoming.where(is_answer), existing.unionByName(incoming).where(~is_answer)
        )
        new_contact_pairs = join_answers_to_contacts(
            existing.where(is_answer), incoming.where(~is_answer)
        )
        pairs.append(
            new_answer_pairs.unionByName(new_contact_pairs), make_batch_bookmark(number)
        )
    join_state.publish(staged, lambda month: False, make_batch_bookmark(number))


def _prepare_join_input(df: DataFrame, time_column: str, *columns: str) -> DataFrame:
    keyed = df.select(
        "line_no",
        connection().alias("connection"),
        F.col(time_column).alias("at"),
        *columns
    )
    return keyed.where(filled("connection", "at")).withColumn("period", to_period("at"))


def _extract_low_score_answers(answers: DataFrame) -> DataFrame:
    return _prepare_join_input(
        answers.where(five_point_score("r_global") < 0), "answered_at", "r_global"
    )


def _extract_answered_contacts(traffic: DataFrame) -> DataFrame:
    return _prepare_join_input(
        traffic.where(is_answered()), "start_at", "login_id", "business_result"
    )


def stream_survey_follow_ups(
    landing: Landing, warehouse: Warehouse, *, files_per_batch: int | None = None
) -> Report:
    """Append each new pair of a low-score survey answer and its answered contact exactly once."""
    feed_transforms = {
        "survey_answers": _extract_low_score_answers,
        "traffic": _extract_answered_contacts,
    }
    return process_available_batches(
        landing, feed_transforms, warehouse, PAIRS_TABLE, _append_pairs, files_per_batch
    )


def stored_follow_ups(warehouse: Warehouse) -> DataFrame:
    """Return all pairs matched so far, with the delay in seconds from contact to answer."""
    return warehouse.table(PAIRS_TABLE).read()
