"""Parquet footers are validated on executors, and jobs only open files they have not already processed."""

import os
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskmill.errors import SchemaMismatch, UnreadableInputError
from deskmill.plans.cases.ingest import ingest_cases
from deskmill.sources.landing import Landing
from deskmill.sources.ledger import find_pending_files, skip_older_files
from deskmill.sources.schemas import FEED_SCHEMAS
from deskmill.tables import filesystem
from tests.support.feeds import write_feed_file, format_feed_csv, corrupt_entire_files
from tests.support.frames import create_arrow_table, column, rows


@pytest.fixture
def opened_outside_tasks(monkeypatch) -> list[str]:
    opened_files = []
    read_layouts = filesystem.parquet_layouts
    monkeypatch.setattr(
        filesystem,
        "parquet_layouts",
        lambda spark, files: opened_files.extend(files) or read_layouts(spark, files),
    )
    return opened_files


def test_footer_scan_returns_one_sample_file_per_schema(
    spark, tmp_path, opened_outside_tasks
):
    write_feed_file(tmp_path, "sla_rules", [{}])
    folder = tmp_path / "sla_rules.parquet"
    for index in range(1, 3000):
        os.link(folder / "part-0.parquet", folder / f"part-{index}.parquet")
    mismatched_schema = FEED_SCHEMAS["sla_rules"].replace("decimal(6,2)", "string")
    pq.write_table(
        create_arrow_table(mismatched_schema, [{}]), folder / "a [1] 100%.parquet"
    )
    landing = Landing(spark, str(tmp_path))
    with pytest.raises(SchemaMismatch, match="sla is string"):
        landing.check("sla_rules")
    assert (opened_outside_tasks, len(landing._parquet_examples["sla_rules"])) == (
        [],
        2,
    )


def test_validates_files_on_hadoop_only_filesystems(
    spark, tmp_path, opened_outside_tasks
):
    write_feed_file(tmp_path, "sla_rules", [{}])
    pq.write_table(
        create_arrow_table("line_no long", [{}]),
        tmp_path / "sla_rules.parquet" / "narrow.parquet",
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.desk.link./in", tmp_path.as_uri()
    )
    valid_df, skipped_files = Landing(spark, "viewfs://desk/in").salvage("sla_rules")
    assert (valid_df.count(), [Path(file).name for file in skipped_files]) == (
        1,
        ["narrow.parquet"],
    )
    assert len(opened_outside_tasks) == 2


def test_reads_partition_column_from_directory_name(spark, land, tmp_path):
    traffic_df = land(traffic=[{"period": "202605"}, {"period": "202606"}]).read(
        "traffic"
    )
    traffic_df.write.partitionBy("period").parquet(str(tmp_path / "traffic.parquet"))
    assert rows(Landing(spark, str(tmp_path)).read("traffic")) == rows(traffic_df)


def test_reads_only_new_or_modified_files_and_rejects_empty_files(
    spark, tmp_path, warehouse
):
    landing = Landing(spark, str(tmp_path))
    ledger = warehouse.table("seen")
    folder = tmp_path / "sla_rules.parquet"

    def ingest_pending_files() -> list[int]:
        pending = find_pending_files(landing, "sla_rules", ledger)
        if pending.new_files is not None:
            ledger.append(pending.new_files)
        return column(pending.landing.read("sla_rules"), "line_no")

    for expected in ([1], [2], [3]):
        write_feed_file(tmp_path, "sla_rules", [{}])
        assert ingest_pending_files() == expected
    assert ingest_pending_files() == []
    pq.write_table(
        create_arrow_table(FEED_SCHEMAS["sla_rules"], [{"line_no": 1}, {"line_no": 9}]),
        folder / "part-0.parquet",
    )
    shutil.copy2(
        folder / "part-1.parquet", folder / "moved in with an old time.parquet"
    )
    assert ingest_pending_files() == [1, 2, 9]
    (folder / "cut.parquet").touch()
    with pytest.raises(UnreadableInputError, match="cut.parquet.*empty file"):
        ingest_pending_files()


def test_incremental_load_skips_older_csv_files_but_reports_invalid_files_again(
    land, warehouse
):
    landing = land()
    shutil.rmtree(Path(landing.folder, "case_extracts.parquet"))
    (folder := Path(landing.folder, "case_extracts.csv")).mkdir()
    (folder / "faulty.csv").write_text("case_id\n9\n")

    def run_daily_load(day: int) -> dict:
        row = {
            "line_no": day,
            "case_id": day,
            "extracted_at": f"2026-06-0{day} 06:00:00",
            "opened_at": "2026-06-01",
        }
        (folder / f"{day}.csv").write_text(format_feed_csv("case_extracts", row))
        return ingest_cases(
            Landing(landing.spark, landing.folder), warehouse, since=date(2026, 6, day)
        )

    run_daily_load(1)
    with corrupt_entire_files([folder / "1.csv"]):
        assert [Path(file).name for file in run_daily_load(2)["skipped_files"]] == [
            "faulty.csv"
        ]
    assert column(warehouse.table("cases").read(), "case_id") == [1, 2]


def test_single_new_parquet_file_with_missing_columns_is_not_skipped_as_old(
    land, warehouse
):
    landing = land(mail_log=[{}])
    write_feed_file(landing.folder, "mail_log", [{}])
    skip_older_files(landing, "mail_log", "line_no", None, warehouse)
    pq.write_table(
        create_arrow_table("line_no long", [{}]),
        Path(landing.folder, "mail_log.parquet", "a b.parquet"),
    )
    for since in (3, 4):
        with pytest.raises(UnreadableInputError, match="missing columns"):
            skip_older_files(landing, "mail_log", "line_no", since, warehouse).read(
                "mail_log"
            )
