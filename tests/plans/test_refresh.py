"""Tests for refresh runs and schedules. 28 June 2026 is a Sunday."""

from datetime import timedelta
from functools import partial
from pathlib import Path

from deskmill.plans.refresh.analytics import build_refresh_reports
from deskmill.plans.refresh.history import flatten_run_records, merge_refresh_history
from deskmill.plans.refresh.schedules import schedule_local_slots, schedule_run_match
from tests.support.frames import at, create_df, rows


def make_poll(
    days: list[str], times: list[str], *start_times: str, **run_overrides
) -> dict:
    run_fields = {"refresh_type": "Scheduled", "status": "Completed", **run_overrides}
    runs = [
        {
            "run_id": run_id,
            "start_utc": at(start),
            "end_utc": at(start) + timedelta(minutes=20),
            **run_fields,
        }
        for run_id, start in enumerate(start_times, 1)
    ]
    return {
        "schedule": {"enabled": True, "days": days, "times": times, "zone": "UTC"},
        "runs": runs,
    }


def test_slot_matching_wraps_around_week_and_prefers_earlier_slot_on_tie(spark, land):
    start_times = ["2026-06-28 23:58", "2026-06-28 23:55", "2026-06-29 00:02"]
    start_times += ["2026-06-29 00:19:00.9", "2026-06-29 00:19:01"]
    landing = land(
        refresh_extracts=[make_poll(["Monday"], ["00:00", "00:04"], *start_times)]
    )
    matched = rows(
        schedule_run_match(spark, landing.folder),
        "run_id",
        "slot_weekday",
        "slot_time",
        "delay_seconds",
    )
    assert matched == [
        (1, 1, "00:00", -120),
        (3, 1, "00:00", 120),
        (4, 1, "00:04", 900),
    ]


def test_slot_can_shift_to_previous_day_in_report_timezone(spark, land):
    landing = land(refresh_extracts=[make_poll(["Tuesday"], ["02:00"])])
    assert rows(schedule_local_slots(spark, landing.folder)) == [
        (1, 2, "02:00", 1, "21:00")
    ]


def test_rescheduled_slot_falls_back_to_dataset_durations(land, warehouse):
    landing = land(
        refresh_extracts=[make_poll(["Monday"], ["04:30"], "2026-06-29 05:00")]
    )
    assert build_refresh_reports(landing, warehouse, as_of=at("2026-07-01 12:00")) == {
        "refresh_schedule": 1,
        "refresh_occupancy": 96,
        "refresh_collisions": 0,
        "refresh_concurrency": 1,
        "refresh_failures": 0,
        "refresh_overview": 1,
        "unknown_zone": 0,
    }
    schedule = rows(
        warehouse.table("refresh_schedule").read(),
        "runs",
        "basis",
        "estimated_start",
        "estimated_end",
    )
    assert schedule == [(0, "DATASET", "23:30", "23:50")]


def test_history_merge_retains_runs_missing_from_later_polls(land, warehouse, stop_at):
    in_progress_poll = make_poll(
        [], [], "2026-06-01 05:00", "2026-06-02 05:00", status="Unknown"
    )
    landing = land(
        refresh_extracts=[in_progress_poll, make_poll([], [], "2026-06-01 05:00")]
    )
    merge_refresh_history(landing, warehouse, before_extract=2)
    with stop_at("refresh_history"):
        merge_refresh_history(landing, warehouse, since_extract=2)
    assert [
        merge_refresh_history(landing, warehouse, since_extract=2)["updated"]
        for _ in range(2)
    ] == [1, 0]
    assert rows(warehouse.table("refresh_history").read(), "run_id", "status") == [
        (1, "Completed"),
        (2, "Unknown"),
    ]


def test_error_payload_is_parsed_only_if_valid_json_object():
    expected = {
        '{"errorCode": "A", "errorDescription": "", "message": "m"}': ("A", "m"),
        " {} ": (None, None),
        "": (None, None),
        **{
            text: (None, text)
            for text in (
                '{"errorCode": "Cut',
                "{'errorCode': 'A'}",
                "[{}]",
                "{},{}",
                "{} x}",
                "7",
            )
        },
    }
    schema = "sent string, error_json string, start_utc timestamp_ntz, end_utc timestamp_ntz, attempts array<int>"
    flattened_df = flatten_run_records(
        create_df(schema, *((text, text, None, None, None) for text in expected))
    )
    assert {
        payload: (code, text)
        for payload, code, text in rows(
            flattened_df, "sent", "error_code", "error_text"
        )
    } == expected


def test_reports_retain_historical_runs_and_count_unmapped_timezones(land, warehouse):
    old_poll = make_poll(["Monday"], ["05:00"], "2026-05-04 10:00", status="Failed")
    old_poll["schedule"]["zone"] = "Zona Local"
    build_reports = partial(
        build_refresh_reports, warehouse=warehouse, as_of=at("2026-07-01 12:00")
    )
    first_result = build_reports(land(refresh_extracts=[old_poll]))
    assert (first_result["refresh_failures"], first_result["unknown_zone"]) == (1, 1)

    later_landing = land(refresh_extracts=[{**old_poll, "extract_no": 2, "runs": []}])
    Path(later_landing.folder, "zones.csv").write_text(
        "name;zone_id\nZona Local;America/Lima\n"
    )
    assert build_reports(later_landing) == first_result | {"unknown_zone": 0}
    assert rows(warehouse.table("refresh_overview").read()) == [
        (1, 1, 1, 1, 1, "America/Lima", "ACTIVE", 1, 0)
    ]
