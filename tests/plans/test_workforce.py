"""Tests for the seat roster, agent interval, attendance and staffing jobs."""

from deskmill.plans.workforce.attendance import load_agent_attendance
from deskmill.plans.workforce.intervals import append_agent_intervals
from deskmill.plans.workforce.seats import load_seat_roster
from deskmill.plans.workforce.staffing import append_staffing_forecast
from tests.support.feeds import sheet
from tests.support.frames import column, on, rows


def make_seat(day: str, label: str) -> dict:
    return {"snapshot_date": on(day), "seat_id": "1", "seat_label": label}


def make_interval(loaded_on: str, month: int | None, **overrides) -> dict:
    return {
        "loaded_on": on(loaded_on),
        "yr": 2026,
        "mon": month,
        "dy": 1,
        "slot": "9:00",
        "login_id": "1",
        **overrides,
    }


def test_seat_roster_rerun_overwrites_only_requested_day(land, warehouse):
    load_seat_roster(
        land(
            seat_days=[make_seat("2026-06-01", "old"), make_seat("2026-06-02", "old")]
        ),
        warehouse,
    )
    corrected = land(
        seat_days=[make_seat("2026-06-01", "n" * 31), make_seat("2026-06-02", "new")]
    )
    result = load_seat_roster(corrected, warehouse, day=on("2026-06-01"))
    assert result["over_width"] == {
        "seat_id": 0,
        "seat_label": 1,
        "platform": 0,
        "agent_name": 0,
    }
    assert column(warehouse.table("seat_history").read(), "seat_label") == [
        "n" * 31,
        "old",
    ]
    assert column(warehouse.table("seats_current").read(), "snapshot_date") == [
        on("2026-06-02")
    ]


def test_interval_append_is_idempotent_after_restart(land, warehouse, stop_at):
    intervals = [
        make_interval(day, month)
        for day in ("2026-06-02", "2026-06-03")
        for month in (6, 1, None)
    ]
    landing = land(agent_intervals=intervals)
    append_agent_intervals(landing, warehouse, before=on("2026-06-03"))
    with stop_at("agent_intervals"):
        append_agent_intervals(landing, warehouse)
    assert [
        append_agent_intervals(landing, warehouse)["appended"] for _ in range(2)
    ] == [2, 0]
    assert column(warehouse.table("agent_intervals").read(), "line_no") == [
        1,
        2,
        3,
        5,
        6,
    ]


def test_attendance_deducts_break_from_long_shift(land, warehouse):
    landing = land(
        agent_intervals=[
            make_interval("2026-06-02", 6, t_login=1800, t_talk=900),
            make_interval("2026-06-02", 6, slot="18:00"),
        ],
        seat_days=[{**make_seat("2026-06-01", "a"), "shift_from": 10, "shift_to": 20}],
    )
    assert load_agent_attendance(landing, warehouse) == {"intervals": 2, "seat_days": 2}
    actual = rows(
        warehouse.table("agent_attendance").read(),
        "band",
        "productive_hours",
        "scheduled_hours",
    )
    assert actual == [("DH", 0.25, 7), ("FH", 0, 2)]


def test_reused_forecast_file_appends_new_rows_once_and_keeps_existing_rows(
    land, warehouse
):
    for week in ("first", "second", "second"):
        append_staffing_forecast(
            land(sheet_rows=sheet("curva", [], [None, week])), warehouse
        )
    assert rows(warehouse.table("staffing_forecast").read(), "slot_no", "day_text") == [
        (1, "first"),
        (1, "second"),
    ]
