"""Tests for stream restarts, mid-batch failures, and late or duplicate records."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskmill.streaming.case_status import (
    compact_case_status,
    stored_case_status,
    stream_case_status,
)
from deskmill.streaming.episodes import stored_episodes, stream_recontact_episodes
from deskmill.streaming.follow_ups import stored_follow_ups, stream_survey_follow_ups
from deskmill.streaming.traffic_counts import (
    stored_traffic_counts,
    stream_traffic_counts,
)
from deskmill.tables.warehouse import Table
from tests.support.feeds import write_feed_file, corrupt_data_pages
from tests.support.frames import at, rows


def test_traffic_counts_handle_late_and_duplicate_records(land, warehouse, stop_at):
    def make_record(conn_id: str, timestamp: str, queue_time: int | None) -> dict:
        return {"conn_id": conn_id, "start_at": at(timestamp), "t_queue": queue_time}

    landing = land(
        traffic=[
            make_record("a", "2026-06-01 10:30", 5),
            make_record(" ", "2026-06-01 10:30", 99),
        ]
    )
    stream_traffic_counts(landing, warehouse)
    write_feed_file(
        landing.folder,
        "traffic",
        [
            make_record("a", "2026-06-01 10:30", 61),
            make_record("b", "2026-01-01 10:29:59", None),
        ],
    )
    with stop_at("traffic_counts"):
        stream_traffic_counts(landing, warehouse)
    stream_traffic_counts(landing, warehouse)
    assert rows(stored_traffic_counts(warehouse).drop("feed")) == [
        (at("2026-01-01 10:00"), 1, 0, None),
        (at("2026-06-01 10:30"), 1, 1, 61),
    ]


def test_late_contact_merges_episodes_and_batch_replay_is_idempotent(
    land, warehouse, monkeypatch
):
    def make_contact(timestamp: str) -> dict:
        return {"phone": "56912345678", "agent_start_at": at(timestamp)}

    landing = land(
        traffic=[
            make_contact("2026-05-31 10:00"),
            make_contact("2026-06-02 10:00:00.9"),
            make_contact("2026-01-01 10:00"),
        ]
    )
    stream_recontact_episodes(landing, warehouse)
    assert stored_episodes(warehouse).count() == 3

    write_feed_file(landing.folder, "traffic", [make_contact("2026-06-01 10:00")])
    original_publish = Table.publish

    def publish_then_fail(*args) -> None:
        original_publish(*args)
        raise InterruptedError("stopped after publishing")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after"
    ):
        patch.setattr(Table, "publish", publish_then_fail)
        stream_recontact_episodes(landing, warehouse)
    stream_recontact_episodes(landing, warehouse)
    assert rows(stored_episodes(warehouse), "first_at", "last_at", "contacts") == [
        (at("2026-01-01 10:00"), at("2026-01-01 10:00"), 1),
        (at("2026-05-31 10:00"), at("2026-06-02 10:00"), 3),
    ]


def test_out_of_order_change_does_not_overwrite_newer_status(land, warehouse):
    def make_status_change(status: str, day: str) -> dict:
        return {
            "feed": "historial",
            "case_id": 1,
            "field_name": "Estado",
            "new_value": status,
            "logged_at": at(day),
        }

    landing = land(case_log=[make_status_change("Nuevo", "2026-04-01")])
    write_feed_file(
        landing.folder, "case_log", [make_status_change("En curso", "2026-06-01")]
    )
    stream_case_status(landing, warehouse, files_per_batch=1)
    write_feed_file(
        landing.folder, "case_log", [make_status_change("Cerrado", "2026-05-01")]
    )
    stream_case_status(landing, warehouse)
    assert rows(stored_case_status(warehouse)) == [
        (1, "En curso", at("2026-06-01"), at("2026-05-01"), True)
    ]
    assert compact_case_status(warehouse) == {"cases": 1}
    assert rows(warehouse.table("case_status").read().drop("period")) == rows(
        stored_case_status(warehouse)
    )


def test_join_writes_each_pair_once_regardless_of_arrival_order(
    land, warehouse, stop_at
):
    def make_contact(conn_id: str) -> dict:
        return {"conn_id": conn_id, "start_at": at("2026-05-30 10:00")}

    def make_answer(conn_id: str, timestamp: str) -> dict:
        return {"conn_id": conn_id, "r_global": 1, "answered_at": at(timestamp)}

    landing = land(
        traffic=[make_contact("a")],
        survey_answers=[make_answer("B", "2026-06-02 10:00")],
    )
    stream_survey_follow_ups(landing, warehouse)
    write_feed_file(landing.folder, "traffic", [make_contact("b")])
    write_feed_file(
        landing.folder,
        "survey_answers",
        [
            make_answer("a", "2026-05-30 10:00"),
            make_answer("b", "2026-06-02 10:00:00.1"),
        ],
    )
    with stop_at("stream_follow_up_sides"):
        stream_survey_follow_ups(landing, warehouse)
    stream_survey_follow_ups(landing, warehouse)
    pairs = rows(
        stored_follow_ups(warehouse),
        "survey_line_no",
        "contact_line_no",
        "delay_seconds",
    )
    assert pairs == [(1, 2, 72 * 3600), (2, 1, 0)]


parametrize_streams = pytest.mark.parametrize(
    ("stream", "stored"),
    [
        (stream_traffic_counts, stored_traffic_counts),
        (stream_recontact_episodes, stored_episodes),
        (stream_survey_follow_ups, stored_follow_ups),
        (stream_case_status, stored_case_status),
    ],
)


def write_daily_feeds(folder: str, *days: str) -> None:
    for timestamp in (at(f"2026-{day} 10:00") for day in days):
        contact = {
            "conn_id": "a",
            "phone": "912345678",
            "start_at": timestamp,
            "agent_start_at": timestamp,
        }
        status_change = {
            "feed": "historial",
            "field_name": "Estado",
            "new_value": "Nuevo",
            "logged_at": timestamp,
        }
        write_feed_file(folder, "traffic", [contact])
        write_feed_file(
            folder,
            "survey_answers",
            [{"conn_id": "a", "r_global": 1, "answered_at": timestamp}],
        )
        write_feed_file(
            folder, "case_log", [{"case_id": timestamp.toordinal(), **status_change}]
        )


@parametrize_streams
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    land, warehouse, stream, stored
):
    landing = land()
    write_daily_feeds(landing.folder, "01-10", "03-10", "04-10", "06-10")
    stream(landing, warehouse)
    write_daily_feeds(landing.folder, "01-20", "06-20")
    with corrupt_data_pages(
        Path(warehouse.root).glob("data/*/*/period=20260[34]/*.parquet")
    ):
        stream(landing, warehouse)
    assert stored(warehouse).count() == 6


@parametrize_streams
def test_stream_fails_on_missing_columns_and_recovers_after_file_is_fixed(
    land, warehouse, stream, stored
):
    landing = land()
    write_daily_feeds(landing.folder, "01-10", "03-10")
    files = [
        Path(landing.folder, f"{feed}.parquet", "part-2.parquet")
        for feed in ("traffic", "case_log")
    ]
    original_tables = {file: pq.read_table(file) for file in files}
    for file, table in original_tables.items():
        pq.write_table(table.select(["feed"]), file)
    with pytest.raises(Exception, match="part-2.parquet.*missing columns"):
        stream(landing, warehouse)
    assert not Path(warehouse.root, "tables").exists()
    for file, table in original_tables.items():
        pq.write_table(table, file)
    stream(landing, warehouse)
    assert stored(warehouse).count() == 2
