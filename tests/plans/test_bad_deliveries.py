"""Tests that unreadable input files never cause loss of stored data. The malformed files are synthetic."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskmill.errors import UnreadableInputError
from deskmill.plans.cases.ingest import ingest_cases
from deskmill.plans.customers.contacts import load_contact_directory
from deskmill.plans.customers.lines import load_installed_base
from deskmill.plans.sla.compliance import build_sla_compliance
from deskmill.plans.traffic.load import load_contact_traffic
from deskmill.plans.traffic.resolution import load_first_contact_resolution
from deskmill.plans.workforce.intervals import append_agent_intervals
from deskmill.sources.landing import Landing
from tests.support.feeds import format_feed_csv
from tests.support.frames import create_arrow_table, at, column, rows

NOW = at("2026-07-01 12:00")
JOBS = {
    "traffic": ("traffic", partial(load_contact_traffic, period=202605)),
    "traffic, validated": (
        "traffic",
        partial(load_contact_traffic, period=202605, validate_only=True),
    ),
    "resolution": ("traffic", partial(load_first_contact_resolution, period=202605)),
    "resolution, validated": (
        "traffic",
        partial(load_first_contact_resolution, period=202605, validate_only=True),
    ),
    "installed base": ("installed_base", load_installed_base),
    "compliance": ("case_extracts", partial(build_sla_compliance, as_of=NOW)),
    "compliance, validated": (
        "case_extracts",
        partial(build_sla_compliance, as_of=NOW, validate_only=True),
    ),
}


@pytest.fixture
def land_text(spark, land, tmp_path):
    """Return a factory for landing zones with one feed's files replaced, e.g. ``land_text("traffic.csv", a="...")``."""

    def create_landing_zone(feed_path: str, **files: str) -> Landing:
        feed = Path(Path(feed_path).parts[0])
        landing_dir = shutil.copytree(
            land().folder,
            tmp_path / "in",
            ignore=shutil.ignore_patterns(f"{feed.stem}.*"),
        )
        (landing_dir / feed_path).mkdir(parents=True)
        for stem, content in files.items():
            (landing_dir / feed_path / f"{stem}{feed.suffix}").write_text(content)
        return Landing(spark, str(landing_dir))

    return create_landing_zone


@pytest.mark.parametrize("fault", ["missing columns", "wrong type"])
@pytest.mark.parametrize("name", JOBS)
def test_overwrite_job_fails_on_malformed_input_before_writing(
    land_text, warehouse, name, fault
):
    feed, job = JOBS[name]
    wrong_type_csv = format_feed_csv(
        feed, dict.fromkeys(("t_talk", "loaded_on", "closed_at"), "abc")
    )
    landing = land_text(
        f"{feed}.csv",
        good=format_feed_csv(feed, {}),
        bad=wrong_type_csv if fault == "wrong type" else "tax_id\n1\n",
    )
    with pytest.raises(UnreadableInputError, match=fault):
        job(landing, warehouse)
    assert not Path(warehouse.root).exists()


def test_corrupt_workbook_fails_only_its_own_sheet_load(land_text, warehouse):
    landing = land_text("sheet_rows.xlsx/contactos", broken="no archive")
    with pytest.raises(UnreadableInputError, match="corrupt workbook"):
        load_contact_directory(landing, warehouse)
    assert not Path(warehouse.root).exists()
    assert landing.sheet("ventas").count() == 0


def test_parquet_file_with_missing_columns_is_rejected(land):
    landing = land(traffic=[{"t_ring": 5}])
    pq.write_table(
        create_arrow_table("line_no long", [{"line_no": 2}]),
        Path(landing.folder, "traffic.parquet", "z.parquet"),
    )
    with pytest.raises(UnreadableInputError, match="z.parquet.*missing columns: feed"):
        landing.read("traffic")
    assert rows(landing.salvage("traffic").rows, "line_no", "t_ring") == [(1, 5)]


def test_unparseable_interval_values_are_preserved_and_reported(land_text, warehouse):
    overrides = [
        {"t_break": 5},
        {"t_break": "5;extra"},
        {"t_login": "18x0"},
        {"loaded_on": "ayer"},
    ]
    records = (
        {"line_no": line_no, "loaded_on": "2026-06-02", **fields}
        for line_no, fields in enumerate(overrides, 1)
    )
    landing = land_text(
        "agent_intervals.txt",
        day=format_feed_csv("agent_intervals", *records),
        other="a;b\n",
    )
    assert (
        append_agent_intervals(landing, warehouse, validate_only=True)["unreadable"]
        == 3
    )
    result, _ = (append_agent_intervals(landing, warehouse) for _ in range(2))
    assert (
        result["appended"],
        result["unreadable"],
        *result["skipped_files"].values(),
    ) == (3, 3, "wrong header")
    error_rows = rows(
        warehouse.table("agent_interval_faults").read(), "line_no", "unreadable"
    )
    assert error_rows == [
        (2, '{"t_break":"5;extra"}'),
        (3, '{"t_login":"18x0"}'),
        (4, '{"loaded_on":"ayer"}'),
    ]


def test_case_with_unparseable_timestamp_is_quarantined(land_text, warehouse):
    defaults = {"extracted_at": "2026-07-01 06:00:00", "opened_at": "2026-06-01T10:00"}
    overrides = [{}, {"closed_at": "31/02"}, {"extracted_at": "?"}]
    records = (
        {"line_no": line_no, "case_id": line_no, **defaults, **fields}
        for line_no, fields in enumerate(overrides, 1)
    )
    result = ingest_cases(
        land_text(
            "case_extracts.csv",
            day=format_feed_csv("case_extracts", *records),
            old="x\n",
        ),
        warehouse,
    )
    assert (result["invalid"], len(result["skipped_files"])) == (2, 1)
    assert column(warehouse.table("cases").read(), "case_id") == [1]
    quarantined_rows = rows(
        warehouse.table("case_quarantine").read(), "case_id", "unreadable"
    )
    assert quarantined_rows == [
        (2, '{"closed_at":"31/02"}'),
        (3, '{"extracted_at":"?"}'),
    ]
