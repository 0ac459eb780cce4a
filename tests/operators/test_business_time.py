"""Tests for business-hours calculations. 5 January 2026 is a Monday, and Friday 1 May is a holiday."""

from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from deskmill.operators.business_time import (
    BusinessTime,
    WorkingCalendar,
    build_business_calendar,
)
from tests.support.frames import at, create_df, on, rows


@pytest.fixture(scope="module")
def clock(spark) -> BusinessTime:
    return BusinessTime(spark)


def _shift_times(operation, times) -> dict[str, str]:
    shifted_df = operation(
        create_df("time timestamp_ntz", *((at(time),) for time in times)),
        "time",
        "moved",
    )
    return {
        f"{time:%F %R}": f"{result:%F %R}"
        for time, result in rows(shifted_df, "time", "moved_at")
    }


def test_start_times_snap_forward_to_business_hours(clock):
    expected = {
        "2026-01-05 08:29": "2026-01-05 09:00",
        "2026-01-05 08:30": "2026-01-05 08:30",
        "2026-01-09 18:00": "2026-01-12 09:00",
        "2026-04-30 18:10": "2026-05-04 09:00",
    }
    assert _shift_times(clock.snap_business_start, expected) == expected


def test_end_times_snap_backward_overnight_and_forward_on_non_working_days(clock):
    expected = {
        "2026-01-12 08:00": "2026-01-09 18:00",
        "2026-01-13 08:00": "2026-01-12 18:00",
        "2026-01-12 23:00": "2026-01-12 18:00",
        "2026-01-10 12:00": "2026-01-12 18:00",
        "2026-05-04 08:00": "2026-05-04 18:00",
    }
    assert _shift_times(clock.snap_business_end, expected) == expected


def test_working_due_time(clock):
    expected = [
        (at("2026-01-05 08:30"), 9, at("2026-01-06 08:30")),
        (at("2026-01-05 09:00"), 9, at("2026-01-06 09:00")),
        (at("2026-01-05 17:00"), 2, at("2026-01-06 10:00")),
        (at("2026-01-09 08:30"), 9, at("2026-01-12 09:00")),
        (at("2026-01-09 10:00:30"), 0, at("2026-01-09 10:00:30")),
        (at("2026-01-09 11:00"), None, None),
    ]
    cases_df = create_df(
        "opened timestamp_ntz, hours int", *(case[:2] for case in expected)
    )
    due_df = clock.working_due_time(
        clock.snap_business_start(cases_df, "opened", "start"),
        "start",
        F.col("hours"),
        "due",
    )
    assert rows(due_df, "opened", "hours", "due_at") == expected


def test_business_minutes(clock):
    expected = [
        (at("2026-01-05 10:00:59"), at("2026-01-05 11:00"), 60),
        (at("2026-01-05 17:00"), at("2026-01-06 10:00"), 150),
        (at("2026-01-06 10:00"), at("2026-01-05 10:00"), 0),
        (at("2026-01-09 17:00"), at("2026-01-12 17:00"), 570),
        (at("2026-01-12 10:00"), None, None),
    ]
    intervals_df = create_df(
        "began timestamp_ntz, ended timestamp_ntz",
        *(interval[:2] for interval in expected),
    )
    snapped_df = clock.snap_business_end(
        clock.snap_business_start(intervals_df, "began", "start"), "ended", "end"
    )
    assert (
        rows(
            clock.business_minutes(snapped_df, "start", "end", "minutes"),
            "began",
            "ended",
            "minutes",
        )
        == expected
    )


def test_timestamp_outside_calendar_raises(clock):
    with pytest.raises(Exception, match="outside the working calendar"):
        _shift_times(clock.snap_business_start, ["1999-01-04 10:00"])


def test_calendar_finds_next_working_day_after_long_closure(spark):
    holidays = tuple(on("2026-08-01") + timedelta(days=n) for n in range(31))
    days = rows(
        build_business_calendar(spark, WorkingCalendar(2026, 2026, holidays=holidays))
    )
    assert [index for _, _, index, _ in days] == list(
        accumulate(int(is_working) for _, is_working, _, _ in days)
    )
    assert {day: next_working_day for day, _, _, next_working_day in days}[
        on("2026-07-31")
    ] == on("2026-09-01")
