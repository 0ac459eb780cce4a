"""Tests for the case and SLA jobs. All case comments are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deskmill import plans
from deskmill.errors import QualityError, StepFailed
from deskmill.plans.cases.cleaning import load_case_columns
from deskmill.plans.cases.daily import run_case_day
from deskmill.plans.cases.ingest import ingest_cases, merge_case_descriptions
from deskmill.plans.cases.logs import merge_case_history, purge_reloaded_comments
from deskmill.plans.cases.tracking import build_case_tracking
from deskmill.plans.cases.watchlists import load_case_watchlists, read_stored_watchlists
from deskmill.plans.sla.clock import sla_due_dates
from deskmill.plans.sla.compliance import build_sla_compliance
from deskmill.sources.landing import Landing
from tests.support.feeds import corrupt_data_pages, sheet
from tests.support.frames import at, column, on, rows

NOON = at("2026-07-01 12:00")


def make_case_extract(
    case_id: int | None, day: str = "2026-07-01", **overrides
) -> dict:
    return {"case_id": case_id, "extracted_at": at(f"{day} 06:00"), **overrides}


def comment(body: str | None, day: str = "2026-07-01", **overrides) -> dict:
    return {
        "case_id": 1,
        "logged_at": at("2026-06-26 10:00"),
        "body": body,
        "loaded_at": at(f"{day} 06:00"),
        **overrides,
    }


def test_ingest_skips_missing_empty_or_stale_extract(spark, land, warehouse, tmp_path):
    landings = [
        Landing(spark, str(tmp_path)),
        land(),
        land(case_extracts=[make_case_extract(1, "2026-06-29")]),
    ]
    reasons = [
        ingest_cases(landing, warehouse, as_of=NOON)["skipped"] for landing in landings
    ]
    assert reasons == ["MISSING", "EMPTY", "STALE"]
    assert not warehouse.table("cases").exists()


def test_ingest_cleans_quarantines_resumes_and_ignores_outdated_extracts(
    land, warehouse, stop_at
):
    mojibake_extract = make_case_extract(
        1, status="Nuevo", customer_name="DISEÃ‘O", promised_text="2/7/2026"
    )
    landing = land(case_extracts=[mojibake_extract, make_case_extract(None)])
    with stop_at("cases") as exc_info:
        ingest_cases(landing, warehouse)
    ingest_cases(landing, warehouse, start_at=exc_info.value.step)
    ingest_cases(landing, warehouse)
    assert (
        ingest_cases(
            land(case_extracts=[make_case_extract(1, "2026-06-30", status="Viejo")]),
            warehouse,
        )["out_of_date"]
        == 1
    )
    stored = rows(
        warehouse.table("cases").read(), "status", "customer_name", "promised_at"
    )
    assert stored == [("Nuevo", "DISEÑO", at("2026-07-02"))]
    assert column(warehouse.table("case_quarantine").read(), "line_no") == [2]


def test_history_merge_rerun_inserts_only_changes_for_late_arriving_cases(
    land, warehouse
):
    change = {"feed": "historial", "field_name": "Estado"}
    undated_change = comment(None, **change, logged_at=None)
    orphan_change = comment(None, **change, case_id=2)
    log = [
        comment(None, "2026-06-30", **change),
        comment(None, **change),
        undated_change,
        orphan_change,
    ]
    landing = land(case_log=log, case_extracts=[make_case_extract(1)])
    assert merge_case_history(landing, warehouse) == {
        "inserted": 2,
        "already_present": 1,
        "unknown_case": 1,
    }
    assert merge_case_history(landing, warehouse) == {
        "inserted": 0,
        "already_present": 3,
        "unknown_case": 1,
    }
    late_case_landing = land(
        case_log=log, case_extracts=[make_case_extract(1), make_case_extract(2)]
    )
    assert merge_case_history(late_case_landing, warehouse) == {
        "inserted": 1,
        "already_present": 3,
        "unknown_case": 0,
    }


def test_description_merge_reports_insert_and_update_counts(land, warehouse):
    landing = land(
        case_extracts=[
            make_case_extract(1, "2026-05-01", description="a"),
            make_case_extract(1),
            make_case_extract(2),
        ]
    )
    merge_case_descriptions(landing, warehouse, before=on("2026-06-01"))
    results = [
        merge_case_descriptions(landing, warehouse, since=on("2026-06-01"))
        for _ in range(2)
    ]
    assert results == [
        {"inserted": count, "updated": count, "skipped_files": {}} for count in (1, 0)
    ]


def test_purge_backs_up_comments_once_before_deleting(land, warehouse, stop_at):
    duplicates = [
        comment("hola", "2026-06-27"),
        comment("hola", "2026-06-27"),
        comment("HOLA "),
    ]
    comments = warehouse.table("case_comments", "period")
    backup = warehouse.table("case_comments_backup")
    comments.replace(
        land(case_log=duplicates).read("case_log").withColumn("period", F.lit(202606))
    )
    assert purge_reloaded_comments(warehouse, dry_run=True) == {"would_remove": 1}
    assert not backup.exists()
    with stop_at(comments.name):
        purge_reloaded_comments(warehouse)
    assert (comments.read().count(), backup.read().count()) == (3, 1)
    assert [purge_reloaded_comments(warehouse)["removed"] for _ in range(2)] == [1, 0]
    assert (column(comments.read(), "body"), column(backup.read(), "body")) == (
        ["hola", "hola"],
        ["HOLA "],
    )


def test_watchlist_without_valid_file_keeps_existing_table(land, warehouse):
    def land_watchlists(case_id: str, closing_header: list[str]) -> Landing:
        management_rows = sheet(
            "lista_gerencia", [case_id], header=["Caso", "Fecha", "Causa Raiz"]
        )
        return land(
            sheet_rows=management_rows
            + sheet("lista_cierre", [case_id], header=closing_header)
        )

    load_case_watchlists(
        land_watchlists("1.0", ["Caso", "Causa Raiz", "Fecha"]), warehouse
    )
    result = load_case_watchlists(land_watchlists("2", ["Caso", "Fecha"]), warehouse)
    assert result["skipped_files"] == 1 and "lista_cierre" in result["failed_lists"]
    file_checks = rows(
        warehouse.table("case_list_files").read(), "file_name", "missing"
    )
    assert file_checks == [
        ("lista_cierre.xlsx", ["Causa Raiz"]),
        ("lista_gerencia.xlsx", []),
    ]
    assert rows(read_stored_watchlists(warehouse), "list_name", "case_id") == [
        ("lista_cierre", 1),
        ("lista_gerencia", 2),
    ]


def test_strict_load_writes_nothing_on_contract_violation(land, warehouse):
    with pytest.raises(QualityError, match="quantity:range"):
        load_case_columns(
            land(case_extracts=[make_case_extract(1, quantity="32767.5")]),
            warehouse,
            strict=True,
        )
    assert not Path(warehouse.root).exists()


def test_tracking_is_not_published_with_duplicate_cases(land, warehouse):
    landing = land(case_extracts=[make_case_extract(1)])
    build_case_tracking(landing, warehouse, as_of=NOON)
    owners = warehouse.table("case_owners")
    owners.append(owners.read())
    with pytest.raises(StepFailed) as exc_info:
        build_case_tracking(landing, warehouse, as_of=NOON, start_at="tracking")
    assert isinstance(exc_info.value.__cause__, QualityError)
    assert warehouse.table("case_tracking").read().count() == 1


def test_cases_outside_the_calendar_are_quarantined(land, warehouse):
    landing = land(
        case_extracts=[
            make_case_extract(1),
            make_case_extract(2, opened_at=at("1900-01-01")),
        ]
    )
    assert build_sla_compliance(landing, warehouse, as_of=NOON, only="rules") == {
        "rules": {"rules": 0}
    }
    assert not warehouse.table("sla_compliance").exists()
    build_sla_compliance(landing, warehouse, as_of=NOON)
    assert column(warehouse.table("sla_quarantine").read(), "case_id") == [2]
    assert rows(warehouse.table("sla_compliance").read(), "case_id", "due_at") == [
        (1, at("2026-06-02 10:00"))
    ]


def test_holiday_file_shifts_sla_due_dates(spark, land):
    landing = land(case_extracts=[make_case_extract(1)])
    Path(landing.folder, "holidays.csv").write_text(
        "name;day\nfiesta;2026-06-01\nold;1999-01-04\nundated;\n"
    )
    due_dates = rows(sla_due_dates(spark, landing.folder), "start_at", "working_2")
    assert due_dates == [(at("2026-06-02 09:00"), at("2026-06-02 11:00"))]


def test_daily_run_skips_stale_feed_and_resumes_after_failure(land, warehouse, stop_at):
    staff = sheet("dotacion", ["202606", "7", "1", "Ana Paz", "Usuarios"])
    landing = land(
        case_extracts=[
            make_case_extract(
                1, status="Nuevo", owner_name="ana paz", parent_case_id=2
            ),
            make_case_extract(2, origin="Chat", case_type="Caso Agrupador"),
        ],
        case_log=[
            comment("[7] [P012]", author="Ana Paz"),
            comment("old", "2026-06-20", feed="correo"),
        ],
        sheet_rows=staff
        + sheet("lista_cierre", ["1"], header=["Caso", "Fecha", "Causa Raiz"]),
    )
    with stop_at("case_comments"):
        run_case_day(landing, warehouse, as_of=NOON)
    result = run_case_day(landing, warehouse, as_of=NOON)
    assert "extracts" not in result
    assert result["logs"]["case_mails"] == {"skipped": "STALE"}
    tracking_row = warehouse.table("case_tracking").read().where("case_id = 1").first()
    assert (
        tracking_row.responsible_id,
        tracking_row.reporting_unit,
        tracking_row.inherited_origin,
    ) == ("7", "Usuarios", "Chat")
    assert (
        tracking_row.pending_code,
        tracking_row.follow_up_on,
        tracking_row.breach_days,
    ) == ("[P012]", on("2026-06-30"), 1)
    assert column(warehouse.table("case_tracking").read(), "reported_type") == [
        "-",
        "Caso Agrupador padre",
    ]
    assert (tracking_row.on_closing_list, tracking_row.on_care_list) == (True, False)
    assert column(warehouse.table("sla_compliance").read(), "compliance") == [
        "NO CUMPLE",
        "NO CUMPLE",
    ]


def test_daily_run_parses_stored_descriptions_and_retags_only_changed_partitions(
    land, warehouse
):
    may_comment = comment("[a]", "2026-06-30", logged_at=at("2026-05-04"))
    credit_note_case = make_case_extract(
        1, "2026-06-30", description="<1001> FOLIO NC [7]"
    )
    run_case_day(
        land(case_extracts=[credit_note_case], case_log=[may_comment]),
        warehouse,
        as_of=at("2026-06-30 12:00"),
    )
    tags = warehouse.table("comment_tags")
    may_files = tags.read().inputFiles()
    result = run_case_day(
        land(case_extracts=[make_case_extract(2)], case_log=[comment("[b]")]),
        warehouse,
        as_of=NOON,
    )
    assert result["credit_notes"] == {"folios": 1, "causes": 1}
    assert rows(warehouse.table("credit_note_folios").read()) == [(1, 1, "7")]
    assert column(tags.read(), "tag") == ["[a]", "[b]"] and set(may_files) < set(
        tags.read().inputFiles()
    )


def test_tracking_counts_staff_comments_outside_the_calendar(land, warehouse):
    out_of_range_comment = comment("hola", author="Ana", logged_at=at("1999-01-04"))
    landing = land(
        case_extracts=[make_case_extract(1)],
        case_log=[out_of_range_comment],
        sheet_rows=sheet("dotacion", ["1", "7", "1", "Ana"]),
    )
    assert build_case_tracking(landing, warehouse, as_of=NOON)["outside_calendar"] == 1


def test_incremental_ingest_writes_once_without_scanning_stored_cases(land, warehouse):
    landing = land(
        case_extracts=[
            *(make_case_extract(case_id, "2026-06-30") for case_id in range(50)),
            make_case_extract(7, status="Nuevo"),
        ]
    )
    ingest_cases(landing, warehouse, before=on("2026-07-01"))
    with corrupt_data_pages(Path(warehouse.root).glob("data/*/*/period=*/*.parquet")):
        ingest_cases(landing, warehouse, since=on("2026-07-01"))
        ingest_cases(landing, warehouse, since=on("2026-07-01"), start_at="merge")
    cases = warehouse.table("cases")
    assert (cases.published().count(), column(cases.read(), "status")) == (
        51,
        ["Nuevo", *[None] * 49],
    )
    assert len(list(Path(warehouse.root).glob("data/*/*/period=*/*.parquet"))) == 2


def test_credit_note_extraction_failure_only_logs_warning(
    land, warehouse, monkeypatch, caplog
):
    monkeypatch.setattr(
        "deskmill.plans.cases.daily.mine_stored_descriptions", lambda warehouse: 1 / 0
    )
    result = run_case_day(
        land(case_extracts=[make_case_extract(1)]), warehouse, as_of=NOON
    )
    assert (
        result["credit_notes"] == {"failed": "division by zero"}
        and "credit_notes failed" in caplog.text
    )
    assert [
        warehouse.table(name).read().count()
        for name in ("case_tracking", "sla_compliance")
    ] == [1, 1]
