"""Tests for wall-clock arithmetic, time bucket labels and reporting periods."""

import pytest
from pyspark.sql import functions as F

from deskmill.functions.times import (
    HALF_HOUR,
    bucket_label,
    classify_opening_hours,
    floor_time,
    following_period,
    reporting_half_hour,
)
from deskmill.operators.business_time import WorkingCalendar
from deskmill.periods import oldest_open_period, resolve_reload_period
from tests.support.frames import evaluate_column_function, at, on, settings


def _apply_to_timestamps(function, texts):
    return {
        str(timestamp): value
        for timestamp, value in evaluate_column_function(
            function, map(at, texts), "timestamp_ntz"
        ).items()
    }


def test_first_half_hour_bucket_includes_minute_thirty():
    expected = {
        "2026-01-05 10:30:59": "10:00:00 - 10:30:00",
        "2026-01-05 23:31:00": "23:30:00 - 00:00:00",
    }
    assert (
        _apply_to_timestamps(
            lambda timestamp: bucket_label(reporting_half_hour(timestamp), 30), expected
        )
        == expected
    )


def test_holiday_takes_precedence_over_weekend():
    expected = {
        "2028-01-01 10:00:00": "Horario Inhábil",
        "2026-01-03 10:00:00": "Fin de semana",
        "2026-01-05 17:59:00": "Horario Hábil",
        "2026-01-05 18:00:00": "Horario Inhábil",
    }
    is_holiday = WorkingCalendar().is_holiday
    assert (
        _apply_to_timestamps(
            lambda timestamp: classify_opening_hours(
                timestamp, F.hour(timestamp), is_holiday
            ),
            expected,
        )
        == expected
    )


def test_floor_time_ignores_session_timezone_dst_gap():
    expected = {
        "2026-09-06 00:45:10": at("2026-09-06 00:30"),
        "1969-12-31 23:59:59.500000": at("1969-12-31 23:30"),
    }
    with settings(spark_sql_session_timeZone="America/Santiago"):
        assert (
            _apply_to_timestamps(
                lambda timestamp: floor_time(timestamp, HALF_HOUR), expected
            )
            == expected
        )


def test_following_period_rolls_over_at_year_end():
    assert evaluate_column_function(following_period, [202611, 202612], "int") == {
        202611: 202612,
        202612: 202701,
    }


def test_previous_period_stays_open_through_close_day():
    assert [
        oldest_open_period(on(day), close_day=4) for day in ("2026-01-04", "2026-01-05")
    ] == [202512, 202601]


@pytest.mark.parametrize("period", [2026, 202613, 20260501])
def test_rejects_malformed_period(period):
    with pytest.raises(ValueError, match="yyyyMM"):
        resolve_reload_period(period, close_day=4)
