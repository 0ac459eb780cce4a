"""Tests that daily loads and their lookups scale with the daily batch size. All case comments are synthetic."""

from datetime import timedelta

from pyspark.sql import DataFrame

from deskmill.periods import ALL_PERIODS
from deskmill.plans.cases.ingest import ingest_cases
from deskmill.plans.cases.logs import merge_case_messages
from deskmill.plans.surveys.quality import merge_survey_quality, with_weighted_score
from deskmill.plans.traffic.load import load_contact_traffic, read_stored_traffic
from tests.support.frames import at, column, on, rows
from tests.support.plans import (
    measure_max_shuffle_rows,
    get_executed_plan,
    written_frames,
)


def make_old_portfolio(num_customers: int) -> list[dict]:
    return [
        {"snapshot_date": on("2026-01-01"), "tax_id": str(i)}
        for i in range(num_customers)
    ]


def test_log_merge_scans_cases_once_and_joins_bodies_only_to_unmatched_ids(
    land, warehouse
):
    common_fields = {"logged_at": at("2026-06-26 10:00"), "body": "text"}
    comments = [{"case_id": case_id, **common_fields} for case_id in (1, 2, 7, 7, None)]
    mails = [
        {"case_id": case_id, "feed": "correo", **common_fields} for case_id in (1, 8)
    ]
    landing = land(
        case_log=comments + mails,
        case_extracts=[{"case_id": case_id} for case_id in (1, 1, 2, None)],
    )
    with written_frames() as written_dfs:
        counts = merge_case_messages(landing, warehouse)
    assert counts == {
        "comments": {"inserted": 2, "already_present": 0, "unknown_case": 3},
        "mails": {"inserted": 1, "already_present": 0, "unknown_case": 1},
    }
    assert column(warehouse.table("case_comments").read(), "case_id") == [1, 2]
    (case_join_df,) = (
        df
        for df in written_dfs
        if any("case_extracts" in file for file in df.inputFiles())
    )
    assert "body" not in get_executed_plan(case_join_df)


def test_batch_without_invalid_cases_skips_quarantine_write(land, warehouse):
    case_id_by_day = {"2026-06-29": None, "2026-06-30": 1, "2026-07-01": None}
    landing = land(
        case_extracts=[
            {"case_id": case_id, "extracted_at": at(f"{day} 06:00")}
            for day, case_id in case_id_by_day.items()
        ]
    )
    quarantine = warehouse.table("case_quarantine")
    versions = []
    for day in map(on, case_id_by_day):
        ingest_cases(landing, warehouse, since=day, before=day + timedelta(days=1))
        versions.append(quarantine.version())
    assert versions == [1, 1, 2] and column(quarantine.read(), "line_no") == [1, 3]


def test_traffic_reload_does_not_shuffle_old_seat_or_portfolio_snapshots(
    land, warehouse
):
    seat = {
        "seat_id": "51030001",
        "snapshot_date": on("2026-05-31"),
        "employee_id": "00000007",
    }
    old_seats = [
        {"seat_id": str(i), "snapshot_date": on("2026-05-30")} for i in range(300)
    ]
    effective_snapshot = {
        "snapshot_date": on("2026-05-01"),
        "tax_id": "71",
        "segment": "Micro",
    }
    # The second call belongs to the June period, but its agent_start_at is still in May.
    calls = [
        {"period": "202601", "start_at": at("2026-01-05 10:00")},
        {
            "start_at": at("2026-06-01 00:00"),
            "agent_start_at": at("2026-05-31 23:59"),
            "login_id": "51030001",
        },
    ]
    landing = land(
        traffic=[{"tax_id": "7-1", **call} for call in calls],
        seat_days=[*old_seats, seat],
        portfolio_snapshots=[*make_old_portfolio(300), effective_snapshot],
    )
    load_contact_traffic(landing, warehouse, period=ALL_PERIODS)
    with written_frames() as written_dfs:
        load_contact_traffic(landing, warehouse, period=202606)
    stored = rows(read_stored_traffic(warehouse), "period", "segment", "employee_id")
    assert stored == [(202601, "", None), (202606, "Micro", "00000007")]
    assert measure_max_shuffle_rows(written_dfs) < 10


def test_survey_merge_prunes_portfolio_snapshots_before_first_survey_month(
    land, warehouse, monkeypatch
):
    premium_snapshot = {
        "snapshot_date": on("2026-06-01"),
        "tax_id": "71",
        "premium": "SI",
    }
    answers = [
        {"survey_id": 1, "tax_id": "7-1", "event_at": at("2026-06-20 10:00")},
        {"survey_id": 2, "tax_id": "71"},
    ]
    landing = land(
        survey_answers=answers,
        portfolio_snapshots=[*make_old_portfolio(300), premium_snapshot],
    )
    lookup_dates = []

    def spy_weighted_score(scored_df: DataFrame, portfolio_df: DataFrame) -> DataFrame:
        lookup_dates.extend(column(portfolio_df, "snapshot_date"))
        return with_weighted_score(scored_df, portfolio_df)

    monkeypatch.setattr(
        "deskmill.plans.surveys.quality.with_weighted_score", spy_weighted_score
    )
    merge_survey_quality(landing, warehouse, as_of=on("2026-07-01"))
    assert rows(warehouse.table("survey_quality").read(), "survey_id", "premium") == [
        (1, "SI"),
        (2, None),
    ]
    assert lookup_dates == [on("2026-06-01")]
