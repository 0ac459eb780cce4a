"""Tests for landing feed validation, profiling and exports."""

from decimal import Decimal
from pathlib import Path

import pytest

from deskmill.errors import QualityError
from deskmill.plans.cases.ingest import ingest_cases
from deskmill.plans.intake.checks import gate_traffic
from deskmill.plans.intake.declared import load_declared_files, staff_list_load
from deskmill.plans.intake.profiling import inferred_table_name, load_inferred_tables
from deskmill.plans.intake.transfers import export_latest_periods
from deskmill.plans.sla.compliance import build_sla_compliance
from deskmill.plans.surveys.quality import merge_survey_quality
from deskmill.plans.traffic.load import load_contact_traffic
from deskmill.plans.traffic.resolution import load_first_contact_resolution
from deskmill.plans.workforce.intervals import append_agent_intervals
from deskmill.sources.delimited import read_export
from deskmill.sources.landing import Landing
from tests.support.feeds import sheet
from tests.support.frames import at, column, on, rows


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (load_contact_traffic, {}),
        (load_first_contact_resolution, {}),
        (append_agent_intervals, {}),
        (ingest_cases, {}),
        (build_sla_compliance, {"as_of": at("2026-07-01 12:00")}),
        (merge_survey_quality, {"as_of": on("2026-07-01")}),
    ],
)
def test_validate_only_run_writes_nothing(spark, sample_dir, warehouse, job, options):
    assert job(Landing(spark, sample_dir), warehouse, validate_only=True, **options)
    assert not Path(warehouse.root).exists()


def test_traffic_quality_gate_raises_on_rule_violation(land):
    valid_call = {"start_at": at("2026-06-01 10:00"), "t_talk": 0}
    assert gate_traffic(land(traffic=[valid_call])) == {"passed": True}
    with pytest.raises(QualityError, match="t_talk_range"):
        gate_traffic(land(traffic=[valid_call, {**valid_call, "t_talk": -1}]))


def test_sheet_loads_into_table_with_inferred_schema(land, warehouse):
    cells = [
        [" 1", "3000000000", "1", "TRUE", "2026-01-01", "1"],
        ["", "-1", "1.5", "false", "2026-01-01 10:00:00", "x"],
    ]
    (table_name,) = load_inferred_tables(
        land(sheet_rows=sheet("../Año 1", *cells)), warehouse
    )["tables"]
    types = [
        dtype
        for _, dtype in warehouse.table(table_name)
        .read()
        .drop("line_no", "file_name")
        .dtypes
    ]
    assert types == ["int", "bigint", "double", "boolean", "timestamp_ntz", "string"]


def test_inferred_table_names_do_not_collide():
    sheet_names = ["a b", "a_b", "a_32xb", "A b", "a-b"]
    assert len(set(map(inferred_table_name, sheet_names))) == len(sheet_names)


def test_rerun_overwrites_export(spark, land, warehouse):
    landing = land(
        traffic=[
            {"period": period}
            for period in ("202601", "202603", "202603", "202604", "NULL", None)
        ]
    )
    result = export_latest_periods(
        landing, warehouse, table="traffic", period_column="period"
    )
    assert (result["periods"], result["rows"]) == (["202604", "202603"], 3)
    export_latest_periods(landing, warehouse, table="traffic")
    assert (
        read_export(
            spark, warehouse.files("traffic_export"), landing.read("traffic").schema
        ).count()
        == 6
    )


def test_declared_files_are_cast_validated_and_reloaded_from_period(
    warehouse, tmp_path_factory
):
    def load_targets(*lines: str, **options) -> dict:
        folder = tmp_path_factory.mktemp("targets")
        (folder / "targets.csv").write_text("\n".join(lines), encoding="cp1252")
        schema_ddl = "Periodo int NOT NULL, `Cód. asesor` varchar(3), Meta decimal(5,1), Desde date"
        return load_declared_files(
            warehouse,
            folder=str(folder),
            table="targets",
            columns=schema_ddl,
            period_column="Periodo",
            **options
        )

    header = "Cód. asesor;Periodo;Meta;Desde"
    load_targets(header, " a ;202605.0;1.5;2/5/2026", "b;202606;NULL;46100")
    result = load_targets(header, "c;202606;;", "long;202606;x;", "d;;;", period=202606)
    assert result == {"written": 1, "rejected": 2}
    errors = column(warehouse.table("targets_rejects").read(), "errors")
    assert errors == [["cod_asesor:width", "meta:type"], ["periodo:null"]]
    for lines, options in (
        ([header, "e;junio;;"], {"strict": True}),
        (["Otra cosa", "1"], {}),
    ):
        with pytest.raises(QualityError):
            load_targets(*lines, **options)
    stored = rows(warehouse.table("targets").read().drop("file_path"))
    assert stored == [
        (202605, "a", Decimal("1.5"), on("2026-05-02")),
        (202606, "c", None, None),
    ]


def test_staff_list_load_drops_rows_that_violate_schema(spark, land):
    cells = [
        [
            "202606",
            " 07 ",
            "51030001",
            "Ana",
            "Triadas",
            "NULL",
            "2025-11-16",
            "3/6/2026 18:00",
        ],
        ["202606", "8"],
        ["202606", "8"],
        ["202606", ""],
        ["junio", "9"],
        ["202606", "9", None, None, None, None, "2025-02-30"],
        None,
    ]
    assert rows(
        staff_list_load(spark, land(sheet_rows=sheet("dotacion", *cells)).folder)
    ) == [
        (
            2,
            202606,
            "07",
            "51030001",
            "Ana",
            "Triadas",
            None,
            on("2025-11-16"),
            on("2026-06-03"),
        ),
        (3, 202606, "8", *[None] * 6),
        (4, 202606, "8", *[None] * 6),
    ]
