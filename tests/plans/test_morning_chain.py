"""Tests for the daily job chain: export, traffic, first-contact resolution, surveys and retention."""

import logging

import pytest

from deskmill.errors import JobsFailed
from deskmill.periods import ALL_PERIODS
from deskmill.plans.traffic import daily
from deskmill.plans.traffic.daily import audit_traffic_day, run_traffic_day
from deskmill.running import run_chain
from deskmill.sources.landing import Landing
from tests.plans.test_traffic import make_call
from tests.support.feeds import write_feed_file
from tests.support.frames import column, on, rows

TODAY = on("2026-07-01")


def fail(*arguments, **options):
    raise OSError("out of order")


def test_chain_retries_jobs_and_continues_after_persistent_failure(caplog):
    flaky_attempts = iter([fail, lambda: "second time"])
    jobs = {
        "broken": fail,
        "flaky": lambda: next(flaky_attempts)(),
        "sound": lambda: "done",
    }
    with caplog.at_level(logging.INFO, "deskmill"), pytest.raises(
        JobsFailed, match="broken"
    ) as exc_info:
        run_chain(jobs, attempts=2)
    assert list(exc_info.value.errors) == ["broken"]
    assert exc_info.value.results == {"flaky": "second time", "sound": "done"}
    assert (
        "broken failed in attempt 2 of 2" in caplog.text
        and "flaky succeeded in attempt 2" in caplog.text
    )
    assert run_chain(jobs, only="sound") == {"sound": "done"}


def test_downstream_jobs_read_only_stored_traffic_even_if_load_fails(
    land, warehouse, monkeypatch
):
    answers = [
        {"survey_id": survey_id, "conn_id": conn_id}
        for survey_id, conn_id in enumerate(["stored", "unrouted", "late"])
    ]
    traffic = [
        make_call("2026-06-30 17:00", conn_id="stored"),
        make_call("2026-06-30 17:05", conn_id="unrouted", media="FAX"),
    ]
    landing = land(
        traffic=[*traffic, make_call("2026-06-30 16:59", feed="NUEVO")],
        survey_answers=answers,
    )

    def run_daily_jobs(**options) -> dict:
        return run_traffic_day(
            Landing(landing.spark, landing.folder), warehouse, as_of=TODAY, **options
        )

    stale_feeds = run_daily_jobs(period=ALL_PERIODS)["contact_traffic"]["alert"][
        "stale"
    ]
    assert {"NUEVO", "ABANDONO"} < set(stale_feeds) and "ATENDIDA" not in stale_feeds
    assert rows(audit_traffic_day(landing, warehouse)) == [
        ("contact_traffic", 202606, 2, 0, True),
        ("first_contact_resolution", 202606, 1, 1, None),
        ("latest_periods_export", 202606, 3, None, None),
        ("survey_quality", None, 3, 1, None),
    ]

    write_feed_file(
        landing.folder, "traffic", [make_call("2026-04-01 10:00", conn_id="late")]
    )
    monkeypatch.setattr(daily, "alert_stale_feeds", fail)
    assert run_daily_jobs(period=202604, only="contact_traffic")["contact_traffic"][
        "alert"
    ] == {"failed": "out of order"}
    for name in (
        "export_latest_periods",
        "load_contact_traffic",
        "load_retention_mart",
    ):
        monkeypatch.setattr(daily, name, fail)
    with pytest.raises(JobsFailed) as exc_info:
        run_daily_jobs(period=202604)
    assert list(exc_info.value.results) == [
        "first_contact_resolution",
        "survey_quality",
    ]
    assert column(warehouse.table("first_contact_resolution").read(), "line_no") == [
        1,
        4,
    ]
    assert column(warehouse.table("survey_quality").read(), "contact_line_no") == [
        1,
        4,
        None,
    ]
