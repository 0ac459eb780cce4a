"""Tests for the customer satisfaction survey jobs."""

from pathlib import Path

import pytest

from deskmill.errors import QualityError
from deskmill.plans.surveys.audience import export_survey_audience
from deskmill.plans.surveys.quality import merge_survey_quality
from deskmill.plans.surveys.screening import EXCLUSION_REASONS, build_survey_screening
from deskmill.plans.surveys.staging import stage_survey_answers
from tests.support.feeds import sheet
from tests.support.frames import at, on, rows


def answer(period: str, loaded_on: str, **overrides) -> dict:
    return {"period": period, "loaded_on": on(loaded_on), **overrides}


def test_batch_overwrites_only_its_channel_and_invalid_batch_is_skipped(
    land, warehouse
):
    staging_table = warehouse.table("survey_staging")
    first = [
        answer("202601", "2026-06-15"),
        *(answer("202606", "2026-06-15", channel=name) for name in ("VOZ", "WEB")),
    ]
    stage_survey_answers(land(survey_answers=first), warehouse, retain_from=202601)
    landing = land(
        survey_answers=[
            answer("202606", "2026-07-01"),
            answer("202613", "2026-07-01", channel="WEB"),
        ]
    )
    with pytest.raises(QualityError):
        stage_survey_answers(landing, warehouse, retain_from=202602, strict=True)
    assert staging_table.read().count() == 3

    result = stage_survey_answers(landing, warehouse, retain_from=202602)
    assert (result["quarantined"], result["void_batches"]) == (1, ["WEB 2026-07-01"])
    assert rows(staging_table.read(), "channel", "loaded_on") == [
        ("VOZ", on("2026-07-01")),
        ("WEB", on("2026-06-15")),
    ]


def test_quality_merge_reports_stale_channels_and_is_idempotent(land, warehouse):
    event_at = at("2026-06-27 10:00")
    landing = land(
        survey_answers=[
            {
                "survey_id": 1,
                "event_at": event_at,
                "answered_at": event_at,
                "agent_id": "5.0",
                "nps": 7,
            }
        ],
        sheet_rows=sheet(
            "dotacion", ["202605", "7", "5", "Ana", "Triadas", "Usuarios", "2026-06-01"]
        ),
    )
    results = [
        merge_survey_quality(landing, warehouse, as_of=on(day))
        for day in ("2026-06-29", "2026-06-30")
    ]
    assert results == [
        {"stale": [], "inserted": 1, "updated": 0},
        {"stale": ["VOZ"], "inserted": 0, "updated": 0},
    ]
    actual = rows(
        warehouse.table("survey_quality").read(),
        "employee_id",
        "tenure_band",
        "hours_band",
        "nps_label",
    )
    assert actual == [("7", "TRASLADO", "Fin de semana", "NEUTRO")]


def test_call_list_is_exported_archived_and_recorded_once_per_run_date(land, warehouse):
    closed = {
        "status": "Cerrado",
        "closed_at": at("2026-06-02 10:00"),
        "tax_id": "12-k",
        "contact_phone": "212.0",
    }
    landing = land(
        case_extracts=[{"case_id": 1, **closed}, {"case_id": 2, **closed}],
        portfolio_snapshots=[
            {"snapshot_date": on("2026-06-01"), "tax_id": "12K", "sub_segment": "Oro"}
        ],
    )
    june_range = {"since": on("2026-06-01"), "before": on("2026-07-01")}
    for day in ("2026-07-01", "2026-07-02", "2026-07-02"):
        export_survey_audience(landing, warehouse, **june_range, run_date=on(day))
    assert warehouse.table("survey_audience").read().count() == 4
    for name in ("survey_call_list", "survey_call_list_20260701"):
        content = b"".join(
            path.read_bytes() for path in Path(warehouse.files(name)).glob("*.csv")
        )
        assert (
            content
            == b"case_id;customer_id;phone;ended_at\r\n1;000000012K;56212;2026-06-02 10:00:00.000000\r\n"
        )


def test_screening_lists_all_exclusion_reasons_and_ranks_eligible_cases(
    land, warehouse
):
    def make_case(case_id: int, opened_at: str, closed_at: str, **overrides) -> dict:
        defaults = {
            "status": "Cerrado",
            "tax_id": "1-k",
            "opened_at": at(opened_at),
            "closed_at": at(closed_at),
        }
        return {"case_id": case_id, **defaults, **overrides}

    def make_seat(day: str) -> dict:
        return {
            "snapshot_date": on(day),
            "seat_id": "5",
            "employee_id": "7",
            "agent_tax_id": "9",
        }

    bodies = {1: "[7]", 2: "[7] [1173]", 3: "[7]", 4: "[7] [99]"}
    landing = land(
        case_extracts=[
            make_case(1, "2026-05-11", "2026-06-20"),
            make_case(2, "2026-05-11", "2026-06-10"),
            make_case(3, "2026-05-11", "2026-05-20"),
            make_case(4, "2026-05-10", "2026-06-01", to_address=" AB "),
            make_case(5, "2026-05-11", "2026-06-01", tax_id=None),
        ],
        case_log=[
            {"case_id": key, "logged_at": at("2026-05-12"), "body": body}
            for key, body in bodies.items()
        ],
        mail_log=[{"subject": "Presentación", "conversation_id": "ab"}],
        portfolio_snapshots=[
            {"snapshot_date": on("2026-06-01"), "tax_id": "1K", "owner_seat": "5"}
        ],
        seat_days=[make_seat("2026-05-10"), make_seat("2026-05-11")],
        sheet_rows=sheet(
            "dotacion", ["202605", "7", "5", "Ana", "Triadas Norte", None, "2026-05-01"]
        ),
    )
    result = build_survey_screening(
        landing, warehouse, closing_codes="98, 99", unit="triada", trainee_days=10
    )
    assert result == {
        "cases": 5,
        "excluded": dict.fromkeys(EXCLUSION_REASONS.values(), 1),
    }
    assert rows(
        warehouse.table("survey_screening").read(),
        "case_id",
        "reasons",
        "customer_rank",
    ) == [
        (1, [], 2),
        (2, [], 1),
        (3, [], 1),
        (4, ["PRESENTACION SM", "NO AMERITA CIERRE ASEGURADO", "CONEXION OJT"], None),
        (5, ["PROGRAMA RESPONSABLE DIFERENTE A CARTERIZADOS", "SM SIN RUT"], None),
    ]
