"""Tests for the portfolio, contact and installed-base jobs."""

from datetime import date

import pytest

from deskmill.errors import QualityError
from deskmill.plans.customers.contacts import (
    load_contact_directory,
    merge_contact_history,
)
from deskmill.plans.customers.lines import compare_deliveries, load_installed_base
from deskmill.plans.customers.portfolio import (
    compare_portfolio_snapshots,
    merge_portfolio_history,
    publish_current_portfolio,
)
from deskmill.plans.customers.workload import portfolio_owner_workload
from tests.support.feeds import sheet
from tests.support.frames import at, column, on, rows

SEAT = {
    "snapshot_date": on("2026-06-30"),
    "seat_id": "1",
    "agent_name": "Ana",
    "employee_id": "7",
}


def listed(month: int, tax_id: str, **overrides) -> dict:
    return {
        "snapshot_date": date(2026, month, 1),
        "tax_id": tax_id,
        "owner_seat": "1",
        "segment": "Micro",
        **overrides,
    }


def line(period: str, loaded_on: str, kind: str = "FIJO", **overrides) -> dict:
    return {"period": period, "kind": kind, "loaded_on": on(loaded_on), **overrides}


def test_strict_mode_keeps_existing_portfolio_on_quality_error(land, warehouse):
    publish_current_portfolio(
        land(portfolio_snapshots=[listed(5, "1")], seat_days=[SEAT]),
        warehouse,
        strict=True,
    )
    invalid_landing = land(
        portfolio_snapshots=[listed(6, "2"), listed(6, "3", owner_seat="9")],
        seat_days=[SEAT],
    )
    with pytest.raises(QualityError, match="NO_OWNER"):
        publish_current_portfolio(invalid_landing, warehouse, strict=True)
    assert rows(
        warehouse.table("portfolio_current").read(), "customer_id", "owner_name"
    ) == [("1", "ANA")]
    assert publish_current_portfolio(invalid_landing, warehouse) == {
        "published": 1,
        "quarantined": {"NO_OWNER": 1},
    }


def test_portfolio_history_merge_counts_changes_and_is_atomic_and_idempotent(
    land, warehouse, stop_at
):
    may_snapshot = [listed(5, tax_id) for tax_id in ("stays", "changes", "leaves")]
    june_snapshot = [listed(6, tax_id) for tax_id in ("stays", "returns", "joins")] + [
        listed(6, "changes", segment="Mediana")
    ]
    landing = land(
        portfolio_snapshots=[listed(4, "returns"), *may_snapshot, *june_snapshot]
    )
    history = warehouse.table("portfolio_history")
    merge_portfolio_history(landing, warehouse, before=on("2026-06-01"))
    initial_rows = rows(history.read())
    with stop_at(history.name):
        merge_portfolio_history(landing, warehouse)
    assert rows(history.read()) == initial_rows

    counts = merge_portfolio_history(landing, warehouse)
    assert counts == dict.fromkeys(
        ["snapshots", "new", "returning", "changed", "unchanged", "removed"], 1
    )
    merged_rows = rows(history.read())
    assert merge_portfolio_history(landing, warehouse) == {"snapshots": 0}
    assert rows(history.read()) == merged_rows


def test_snapshot_comparison_reports_row_counts_and_column_differences(land, warehouse):
    base_snapshot = [listed(5, "1", mark=1), listed(5, "2", mark=1), listed(5, "gone")]
    new_snapshot = [listed(6, "1", mark=2, segment=None), listed(6, "2", mark=3)]
    result = compare_portfolio_snapshots(
        land(portfolio_snapshots=base_snapshot + new_snapshot), warehouse
    )
    assert (result["base_rows"], result["new_rows"], result["shared_keys"]) == (3, 2, 2)
    assert {name: count for name, count in result["differences"].items() if count} == {
        "segment": 1,
        "mark": 1,
    }


def test_contact_load_publishes_phones_and_rejects(land, warehouse):
    cells = [
        ["a", "1", "Ana", None, "91.0", "92"],
        ["b", "2", "Luz", None, "91"],
        ["c", *[None] * 6, "30/2/2026"],
    ]
    landing = land(sheet_rows=sheet("contactos", *cells))
    results = [load_contact_directory(landing, warehouse) for _ in range(2)]
    assert results == [{"contacts": 2, "phones": 2, "rejected": 1}] * 2
    assert column(warehouse.table("contact_rejects").read(), "errors") == [
        ["created:type"]
    ]


def test_contact_history_merge_key_is_case_sensitive(land, warehouse):
    landing = land(
        sheet_rows=sheet("cambios", ["h1q", "k"], ["h1Q", "k"], ["h1q", None])
    )
    assert merge_contact_history(landing, warehouse, before_line=3) == {
        "inserted": 1,
        "updated": 0,
    }
    assert merge_contact_history(landing, warehouse, since_line=3) == {
        "inserted": 1,
        "updated": 1,
    }
    assert merge_contact_history(landing, warehouse, since_line=3) == {
        "inserted": 0,
        "updated": 0,
    }


def test_delivery_overwrites_only_its_kind_and_period_even_if_fully_quarantined(
    land, warehouse
):
    initial_lines = [
        line("202604", "2026-05-01"),
        line("202605", "2026-06-01"),
        line("202605", "2026-06-01", "MOVIL"),
    ]
    load_installed_base(land(installed_base=initial_lines), warehouse)
    reload_landing = land(
        installed_base=[
            line("202605", "2026-06-08", account="x" * 101),
            line("202603", "2026-04-01"),
        ]
    )
    for _ in range(2):
        assert (
            load_installed_base(reload_landing, warehouse, period=202605)["quarantined"]
            == 1
        )
    history_df = warehouse.table("installed_base_history").read()
    assert rows(history_df, "period", "kind") == [
        ("202604", "FIJO"),
        ("202605", "MOVIL"),
    ]
    assert [
        warehouse.table(name).read().count() for name in ("fixed_lines", "mobile_lines")
    ] == [0, 1]


def test_delivery_comparison_identifies_changed_column(land, warehouse):
    deliveries = [
        line("202605", "2026-06-01", product="TV"),
        line("202606", "2026-07-01", product="BAF"),
    ]
    differences = compare_deliveries(land(installed_base=deliveries), warehouse)
    assert (differences["product"], differences["kind"]) == (
        {"old": 1, "new": 1},
        {"old": 0, "new": 0},
    )


def test_workload_joins_portfolio_version_on_inclusive_validity_range(spark, land):
    assignments = [
        ("2026-02-01", "1", "A"),
        ("2026-03-01", "2", None),
        ("2026-04-01", "1", "B"),
    ]
    snapshots = [
        {"snapshot_date": on(day), "tax_id": tax_id, "owner_seat": seat}
        for day, tax_id, seat in assignments
    ]
    times = ["01-31 23:59", "02-01 00:00", "02-28 23:59", "03-01 00:00", "12-31 10:00"]
    traffic = [
        {"tax_id": "1", "start_at": at(f"2026-{time}"), "feed": "ABANDONO"}
        for time in times
    ]
    cases = [{"case_id": 1, "tax_id": "2", "opened_at": at("2026-03-31 23:00")}]
    landing = land(
        portfolio_snapshots=snapshots,
        traffic=[*traffic, {"tax_id": "1"}],
        case_extracts=cases * 2,
    )
    assert rows(portfolio_owner_workload(spark, landing.folder)) == [
        (202601, False, None, 1, 1, 1, 0),
        (202602, True, "A", 1, 2, 2, 0),
        (202603, False, None, 1, 1, 1, 0),
        (202603, True, None, 1, 0, 0, 1),
        (202612, True, "B", 1, 1, 1, 0),
    ]
