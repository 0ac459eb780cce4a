"""Tests for the cancellation feeds and customer retention effectiveness. All input files are synthetic."""

import pytest

from deskmill.errors import StepFailed
from deskmill.plans.retention.cancellations import (
    TABLES,
    load_cancellation_feeds,
    read_stored_cancellations,
)
from deskmill.plans.retention.effectiveness import retention_effectiveness
from tests.support.frames import at, on, rows

HEADER = "period;tax_id;account;phone;product;segment\n"


def test_feeds_reload_from_period_and_stop_at_first_invalid_feed(warehouse, tmp_path):
    def write_feed_csv(feed: str, text: str) -> None:
        (tmp_path / "in" / feed).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / feed / "bajas.csv").write_text(text)

    folder = str(tmp_path / "in")
    for feed in TABLES:
        write_feed_csv(
            feed,
            HEADER
            + "202604;1.000-k;a;;;\n" * 2 * (feed == "FRAUDE")
            + "202606;;b;;;\n",
        )
    assert load_cancellation_feeds(warehouse, folder=folder) == {
        "FRAUDE": 3,
        "ALTA_FO": 1,
        "FIJO": 1,
        "MOVIL": 1,
    }

    write_feed_csv("FRAUDE", HEADER + "202601;;too early;;;\n202605;;c;;;\n")
    write_feed_csv("ALTA_FO", HEADER + "mayo;;d;;;\n")
    write_feed_csv("FIJO", "period;account\n202605;e\n")
    for options, expected_step, expected_error in (
        ({}, "ALTA_FO", "numeric period"),
        ({"only": "FIJO"}, "FIJO", "missing columns"),
    ):
        with pytest.raises(StepFailed) as exc_info:
            load_cancellation_feeds(warehouse, folder=folder, period=202605, **options)
        assert exc_info.value.step == expected_step and expected_error in str(
            exc_info.value.__cause__
        )
    assert rows(
        read_stored_cancellations(warehouse), "feed", "period", "customer_id", "account"
    ) == [
        ("ALTA_FO", 202606, None, "b"),
        ("FIJO", 202606, None, "b"),
        *[("FRAUDE", 202604, "1000K", "a")] * 2,
        ("FRAUDE", 202605, None, "c"),
        ("MOVIL", 202606, None, "b"),
    ]


def test_case_is_retained_if_all_accounts_remain_next_month(spark, land):
    def make_mobile_line(
        period: str, loaded_on: str, tax_id: str, account: str
    ) -> dict:
        return {
            "period": period,
            "loaded_on": on(loaded_on),
            "kind": "MOVIL",
            "tax_id": tax_id,
            "account": account,
        }

    def make_retention_case(case_id: int, tax_id: str, day: str = "2025-12-10") -> dict:
        notes = "usr_undate*02-01-2026 10:00:00 AM usr_second*01-01-2026 10:00:00 AM usr_first"
        return {
            "case_id": case_id,
            "reason": "Retención",
            "tax_id": tax_id,
            "opened_at": at(day),
            "notes": notes,
        }

    december_lines = [
        make_mobile_line("202512", "2026-01-02", *account_key)
        for account_key in (("1", "a"), ("1", "a"), ("1", "b"), ("2-k", "c"))
    ]
    january_lines = [
        make_mobile_line("202601", "2026-02-02", *account_key)
        for account_key in (("1", "a"), ("2K", "b"), ("2K", "c"), ("3", "d"))
    ]
    cases = [
        make_retention_case(1, "1"),
        make_retention_case(2, "1"),
        make_retention_case(3, "2k"),
        make_retention_case(4, "3"),
        make_retention_case(5, "3", "2026-01-05"),
    ]
    landing = land(installed_base=december_lines + january_lines, case_extracts=cases)
    assert rows(retention_effectiveness(spark, landing.folder)) == [
        (202512, "usr_first", 4, 3, 1, 5, 2, pytest.approx(1 / 3)),
        (202601, "usr_first", 1, 0, 0, 0, 0, None),
    ]
