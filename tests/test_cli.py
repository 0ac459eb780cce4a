"""Tests for the command-line interface."""

import json

import pytest

from deskmill.cli import build_parser, run
from tests.support.frames import at


def test_job_accepts_options_and_prints_report(spark, land, warehouse, capsys):
    landing = land(
        case_log=[
            {"case_id": 1, "logged_at": at(f"2026-06-{day}"), "body": "[A]"}
            for day in (10, 20)
        ]
    )
    path_args = ["--landing", landing.folder, "--warehouse", warehouse.root]
    run(
        spark,
        build_parser().parse_args(
            ["job", "load_comment_tags", *path_args, "--since", "2026-06-15"]
        ),
    )
    assert json.loads(capsys.readouterr().out) == {"written": 1}


def test_query_writes_result_to_output_directory(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    run(
        spark,
        build_parser().parse_args(
            [
                "query",
                "value_violations",
                "--landing",
                sample_dir,
                "--output",
                output_dir,
            ]
        ),
    )
    assert spark.read.parquet(output_dir).count() == 8


def test_option_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["job", "build_case_tracking", "--landing", "in", "--warehouse", "out"]
        )
    assert "required: --as-of" in capsys.readouterr().err
