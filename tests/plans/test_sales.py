"""Tests for the sales, credit note and retention jobs."""

import re

import pytest

from deskmill.errors import QualityError
from deskmill.plans.retention.mart import (
    LOADS,
    audit_retention_mart,
    load_retention_mart,
)
from deskmill.plans.sales.credit_notes import load_credit_notes
from deskmill.plans.sales.leads import load_sales_leads
from deskmill.plans.sales.orders import load_sales_funnel
from deskmill.plans.sales.targets import build_sales_attainment, load_sales_targets
from deskmill.sources.landing import Landing
from tests.support.feeds import sheet
from tests.support.frames import column, on, rows


def test_funnel_reloads_from_start_date_and_recovers_from_failure(
    land, warehouse, stop_at
):
    def land_orders(label: str) -> Landing:
        return land(
            sheet_rows=sheet(
                "ventas", [label, "9/5/2026"], [label, "10/5/2026"], [label, "ayer"]
            )
        )

    assert load_sales_funnel(land_orders("old"), warehouse) == {
        "written": 2,
        "rejected": 1,
    }
    with stop_at("sales_funnel"):
        load_sales_funnel(land_orders("new"), warehouse, since=on("2026-05-10"))
    assert column(warehouse.table("sales_funnel").read(), "order_no") == ["old", "old"]
    load_sales_funnel(land_orders("new"), warehouse, since=on("2026-05-10"))
    assert rows(warehouse.table("sales_funnel").read(), "line_no", "order_no") == [
        (2, "old"),
        (3, "new"),
    ]
    assert column(warehouse.table("sales_rejects").read(), "errors") == [
        ["entered:type"]
    ]


def test_leads_load_reports_swapped_and_rejected_rows(land, warehouse):
    form_rows = sheet(
        "senales",
        ["1/6/2026", "7", "Acme", "1234567-k"],
        ["1/6/2026", "7", "1" * 16, "x" * 101],
    )
    assert load_sales_leads(land(sheet_rows=form_rows), warehouse) == {
        "rows": 2,
        "swapped": 1,
        "rejected": 1,
    }
    assert rows(warehouse.table("sales_leads").read(), "tax_id", "customer") == [
        ("1234567-k", "Acme")
    ]
    assert column(warehouse.table("sales_lead_rejects").read(), "rejected_for") == [
        "tax_id"
    ]


def test_credit_notes_reload_one_month_and_warn_on_missing_footer(
    land, warehouse, caplog
):
    def make_notes(label: str) -> list[list]:
        return [["1", label, "f", "2026-05-31"], ["1", label, "f", "2026-06-01"]]

    with_footer = sheet(
        "notas_credito",
        *make_notes("old"),
        ["Total"],
        None,
        ["Filtros aplicados: mes"],
        file="a.xlsx",
    )
    assert load_credit_notes(land(sheet_rows=with_footer), warehouse) == {
        "written": 2,
        "rejected": 0,
    }
    assert rows(warehouse.table("credit_note_footers").read()) == [("a.xlsx", 3)]
    truncated_landing = land(
        sheet_rows=sheet("notas_credito", *make_notes("new"), file="b.xlsx")
    )
    load_credit_notes(truncated_landing, warehouse, year=2026, month=6)
    assert rows(warehouse.table("credit_notes").read(), "period", "customer") == [
        (202605, "old"),
        (202606, "new"),
    ]
    assert re.findall(r"lack a footer.*?(\w+\.xlsx)", caplog.text) == ["b.xlsx"]


def test_retention_mart_resumes_from_failed_step(land, warehouse, stop_at):
    landing = land(
        installed_base=[
            {"period": "202605", "kind": "MOVIL", "loaded_on": on("2026-06-01")}
        ],
        sheet_rows=sheet("retenciones", ["202606"]),
        case_extracts=[{"case_id": 1, "reason": "Retención", "notes": "a*b"}],
    )
    with stop_at("retention_notes") as exc_info:
        load_retention_mart(landing, warehouse)
    assert [warehouse.table(name).exists() for name in LOADS] == [
        True,
        True,
        False,
        False,
    ]
    assert (
        list(load_retention_mart(landing, warehouse, start_at=exc_info.value.step))
        == list(LOADS)[2:]
    )
    load_retention_mart(land(), warehouse, period=202606, only="retention_cases_load")
    assert rows(audit_retention_mart(warehouse)) == [
        ("installed_base_summary", 202605, 1),
        ("installed_base_summary", 202606, 1),
        ("retention_handling_days", 202606, 1),
        ("retention_notes", 202606, 2),
    ]


def test_commission_uses_highest_band_reached_in_stored_sheets(
    land, warehouse, tmp_path
):
    def load_sheets(**sheets: str) -> dict:
        for name, text in sheets.items():
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / "sheet.csv").write_text(text)
        return load_sales_targets(
            warehouse, targets=str(tmp_path / "targets"), bands=str(tmp_path / "bands")
        )

    targets = "employee_id;period;target_units\na;202606;10\nb;202606;10\nc;202606;10\nd;202606;10\n"
    bands = "period,band,from_percent,pay_per_unit\n202606,1,70,5\n202606,2,110,8\n"
    assert load_sheets(targets=targets, bands=bands) == {
        "sales_targets": 4,
        "commission_bands": 2,
    }
    errors = {
        "missing": "period,band\n",
        "do not fit": f"{bands}202606,3,x,9\n",
        "repeats": f"{bands}202606,2,1,1\n",
    }
    for message, invalid_bands in errors.items():
        with pytest.raises(QualityError, match=message):
            load_sheets(targets=targets.replace(";10", ";1"), bands=invalid_bands)

    sales = [
        ("a", "TERMINADO", "7"),
        ("a", "ANULADO", "9"),
        ("b", "terminado", "11"),
        ("c", "TERMINADO", "6"),
    ]
    sales.append((None, "TERMINADO", "7"))
    orders = (
        ["1", "2/6/2026", None, "1", status, units, employee_id]
        for employee_id, status, units in sales
    )
    load_sales_funnel(land(sheet_rows=sheet("ventas", *orders)), warehouse)
    assert build_sales_attainment(warehouse) == {"without_target": 1, "commission": 123}
    assert rows(
        warehouse.table("sales_attainment").read().drop("period", "target_units")
    ) == [
        ("a", 7, 0.7, 1, 35),
        ("b", 11, 1.1, 2, 88),
        ("c", 6, 0.6, 0, 0),
        ("d", 0, 0.0, 0, 0),
        (None, 7, None, None, None),
    ]
