"""Monthly scorecard per employee, aggregated across their seat assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.identifiers import extract_seat_id, zero_pad
from deskmill.functions.text import matches
from deskmill.functions.times import date_of, to_period
from deskmill.operators.joins import join_asof
from deskmill.operators.ranking import keep_last_ingested
from deskmill.plans.surveys.answers import (
    answer_seat,
    five_point_score,
    get_latest_answers,
)
from deskmill.plans.traffic.feeds import is_answered
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

EMPLOYEE_ID_LENGTH = 8


def _aggregate_seat_activity(traffic: DataFrame, answers: DataFrame) -> DataFrame:
    """Aggregate contact and survey answer totals per seat and day."""
    talk_seconds = F.when(F.col("t_talk") >= 0, F.col("t_talk"))
    score = five_point_score("r_agent")
    contact_totals = (
        traffic.where(is_answered())
        .groupBy(
            extract_seat_id().alias("seat_id"), date_of("agent_start_at").alias("day")
        )
        .agg(
            F.count("*").alias("contacts"),
            F.sum(talk_seconds).alias("talk_seconds"),
            F.count(talk_seconds).alias("talks"),
        )
    )
    survey_totals = answers.groupBy(
        answer_seat().alias("seat_id"), date_of("event_at").alias("day")
    ).agg(
        F.count("*").alias("answers"),
        F.sum(score).alias("net_score"),
        F.count(score).alias("scores"),
    )
    return contact_totals.unionByName(survey_totals, allowMissingColumns=True).fillna(0)


def _get_seat_occupants(seat_days: DataFrame) -> DataFrame:
    """Return the employee assigned to each seat per snapshot date, ignoring rows without a valid employee ID."""
    valid_rows = seat_days.where(
        matches("employee_id", rf"\d{{1,{EMPLOYEE_ID_LENGTH}}}")
    )
    deduplicated = keep_last_ingested(
        valid_rows.withColumn("seat_id", F.trim("seat_id")), "seat_id", "snapshot_date"
    )
    return deduplicated.select(
        "seat_id",
        "snapshot_date",
        zero_pad("employee_id", EMPLOYEE_ID_LENGTH).alias("employee_id"),
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact and survey answer counts, mean talk time and net satisfaction per employee and month.

    An as-of join attributes activity to the seat's last known occupant on that date.
    """
    landing = Landing(spark, data_dir)
    activity = materialize(
        _aggregate_seat_activity(
            landing.read("traffic"), get_latest_answers(landing.read("survey_answers"))
        )
    )
    attributed = join_asof(
        activity,
        _get_seat_occupants(landing.read("seat_days")),
        ["seat_id"],
        F.col("day"),
        "snapshot_date",
    )
    grouped = attributed.where(filled("employee_id")).groupBy(
        "employee_id", to_period("day").alias("period")
    )
    return grouped.agg(
        F.sum("contacts").alias("contacts"),
        F.sum("answers").alias("answers"),
        F.try_divide(F.sum("talk_seconds"), F.sum("talks")).alias("mean_talk"),
        F.try_divide(F.sum("net_score"), F.sum("scores")).alias("net_satisfaction"),
    )
