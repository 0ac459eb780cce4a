"""Tests for the bronze, silver and gold mail layers. All messages are synthetic."""

from pathlib import Path
from deskmill.operators.business_time import WorkingCalendar
from deskmill.plans.calendar import extend_date_dimension, read_date_dimension
from deskmill.plans.mail.bronze import load_mail_bronze
from deskmill.plans.mail.mailboxes import (
    get_mailbox_dimension,
    mailbox_dimension_merge,
    merge_mailboxes,
)
from deskmill.plans.mail.measures import aggregate_star_measures
from deskmill.plans.mail.reconciliation import audit_mail_layers
from deskmill.plans.mail.silver import load_mail_silver
from deskmill.plans.mail.star import load_mail_star
from deskmill.plans.mail.subjects import SUBJECT_RULES
from deskmill.sources.landing import Landing
from tests.support.comparison import run_sql
from tests.support.feeds import write_feed_file, corrupt_data_pages, sheet
from tests.support.frames import at, column, create_df, on, rows
from tests.support.plans import (
    measure_max_shuffle_rows,
    get_executed_plan,
    written_frames,
)

DIMENSION_ATTRIBUTES = {
    "mailbox_key": "mailbox",
    "direction_key": "direction",
    "subject_key": "subject_group",
    "unit_key": "unit",
}


def make_message(message_id: str, day: str, **overrides) -> dict:
    return {"message_id": message_id, "utc_text": f"{day}T15:00:00Z", **overrides}


def test_bronze_load_accounts_for_every_row_and_reloads_date_range(land, warehouse):
    messages = [
        make_message("a", "2026-05-31"),
        make_message("b", "2026-06-01"),
        make_message("a", "2026-06-02"),
        make_message("c", "x"),
    ]
    counts = load_mail_bronze(land(mail_log=[*messages, {"mailbox": None}]), warehouse)
    assert counts == {"written": 2, "template": 1, "repeated": 1, "unreadable": 1}
    load_mail_bronze(land(), warehouse, since=on("2026-05-01"), before=on("2026-06-01"))
    assert load_mail_silver(land(), warehouse) == {
        "rows": 1,
        "without_seat": 0,
        "without_unit": 1,
    }
    assert rows(warehouse.table("mail_silver").read(), "message_id", "coordinator") == [
        ("b", "ANA PAZ")
    ]


def test_reload_and_audit_do_not_scan_or_shuffle_old_raw_mail(land, warehouse):
    old_messages = [
        make_message(f"old {i}", "2026-04-10", agent_name="Luz") for i in range(500)
    ]
    landing = land(
        mail_log=[
            *old_messages,
            make_message("unreadable", "x"),
            make_message(None, "2026-04-11"),
        ]
    )
    load_mail_star(landing, warehouse, since=on("2026-01-01"))
    new_batch = [
        make_message(message_id, "2026-06-01", file_name="b")
        for message_id in ("old 7", "unreadable", None, "new", "new")
    ]
    write_feed_file(
        landing.folder,
        "mail_log",
        [*new_batch, make_message("new", "2026-06-02"), {"mailbox": None}],
    )
    landing = Landing(landing.spark, landing.folder)
    with corrupt_data_pages(
        [Path(landing.folder, "mail_log.parquet", "part-0.parquet")]
    ), written_frames() as written_dfs:
        result = load_mail_star(landing, warehouse, since=on("2026-06-01"))
    assert result["bronze"] == {
        "written": 1,
        "template": 1,
        "repeated": 5,
        "unreadable": 1,
    }
    assert measure_max_shuffle_rows(written_dfs[:2]) < 10

    with written_frames() as written_dfs:
        assert audit_mail_layers(landing, warehouse)["failed"] == 0
    assert "message_id" not in get_executed_plan(written_dfs[0])
    counts = rows(
        warehouse.table("mail_audit").read(),
        "raw_rows",
        "template_rows",
        "repeated_rows",
        "fact_rows",
    )
    assert counts == [(5, 0, 4, 1), (504, 1, 1, 501)]


def test_rows_modified_in_place_are_reindexed(land, warehouse):
    def load_and_get_ids(*messages: dict, **options) -> list[str]:
        load_mail_bronze(
            land(mail_log=list(messages)), warehouse, since=on("2026-06-01"), **options
        )
        return column(warehouse.table("mail_bronze").read(), "message_id")

    assert load_and_get_ids(
        make_message("a", "2026-06-01"), make_message("b", "x")
    ) == ["a"]
    assert load_and_get_ids(
        make_message("c", "2026-06-01"), make_message("b", "x")
    ) == ["c"]
    assert load_and_get_ids(
        make_message("c", "2026-06-01"), make_message("b", "2026-06-02"), reindex=True
    ) == ["b", "c"]


def test_star_schema_load_resumes_from_failed_layer_and_logs_each_run(
    land, warehouse, stop_at
):
    landing = land(
        mail_log=[
            make_message("a", "2026-06-01"),
            make_message("b", "2026-06-01", direction=" "),
        ]
    )
    with stop_at("fact_message") as exc_info:
        load_mail_star(landing, warehouse, since=on("2026-06-01"))
    assert list(
        load_mail_star(
            landing, warehouse, since=on("2026-06-01"), start_at=exc_info.value.step
        )
    ) == ["gold"]
    assert (
        rows(warehouse.table("mail_runs").read(), "fact_rows", "verdict")
        == [(2, "UNKNOWN_KEYS")] * 2
    )
    assert {rule.label for rule in SUBJECT_RULES} < set(
        column(warehouse.table("dim_subject").read(), "subject_group")
    )
    daily_measures_df = aggregate_star_measures(warehouse, ["date_key"]).where(
        "loaded_at IS NOT NULL"
    )
    assert rows(daily_measures_df, "date_key", "messages", "inbound") == [
        (20260601, 2, 1),
        (None, 2, 1),
    ]
    assert [audit_mail_layers(landing, warehouse)["failed"] for _ in range(2)] == [1, 1]
    assert warehouse.table("mail_audit").read().select("run_id").distinct().count() == 2


def test_mailbox_surrogate_keys_are_stable_when_agents_change(land, warehouse):
    messages = [
        make_message("a", "2026-06-02", agent_name="Luz"),
        make_message("b", "2026-06-01", agent_name="Earlier"),
    ]
    merge_mailboxes(
        land(mail_log=[*messages, make_message("c", "x", mailbox="Gone@mesa.example")]),
        warehouse,
    )
    dimension = get_mailbox_dimension(warehouse).table
    assert column(dimension.read(), "agent") == ["Luz", None, None]
    initial_keys = dict(rows(dimension.read(), "mailbox", "mailbox_key"))

    mailbox_sheet = sheet(
        "bandejas",
        [" sm1@MESA.example", "Ana", "2"],
        ["sm1@mesa.example", "Old", "1"],
        ["a@mesa.example"],
    )
    landing = land(mail_log=messages, sheet_rows=mailbox_sheet)
    results = [merge_mailboxes(landing, warehouse) for _ in range(2)]
    assert results == [{"inserted": 1, "updated": 1}, {"inserted": 0, "updated": 0}]
    assert (
        initial_keys.items()
        < dict(rows(dimension.read(), "mailbox", "mailbox_key")).items()
    )
    assert rows(dimension.read(), "mailbox", "source", "agent") == [
        ("", "UNKNOWN", None),
        ("a@mesa.example", "SHEET", None),
        ("gone@mesa.example", "MESSAGE", None),
        ("sm1@mesa.example", "SHEET", "Ana"),
    ]


def test_mailboxes_from_both_sources_get_unique_surrogate_keys(spark, damaged_dir):
    source_mailboxes = run_sql(
        """SELECT lower(trim(mailbox, ' ')) AS mailbox FROM mail_log UNION SELECT ''
        UNION SELECT lower(trim(cells[1], ' ')) FROM sheet_rows WHERE sheet = 'bandejas' AND row_no > 1""",
        damaged_dir,
    )
    dimension_rows = rows(
        mailbox_dimension_merge(spark, damaged_dir), "mailbox_key", "mailbox"
    )
    assert sorted(mailbox for _, mailbox in dimension_rows) == sorted(
        set(source_mailboxes["mailbox"].to_pylist()) - {None}
    )
    assert dimension_rows[0] == (0, "") and len(dict(dimension_rows)) == len(
        dimension_rows
    )


def test_date_dimension_backfills_without_gaps(warehouse):
    for timestamp in ("2026-06-01", "2026-01-01", "2024-03-01", "1900-01-01"):
        timestamps_df = create_df("time timestamp_ntz", (at(timestamp),))
        extend_date_dimension(
            warehouse, timestamps_df, "time", WorkingCalendar(), strays=False
        )
    date_rows = rows(read_date_dimension(warehouse), "calendar_date", "working_index")
    assert len(date_rows) == 366 + 365 + 365
    assert date_rows[:2] == [(on("2024-01-01"), 0), (on("2024-01-02"), 1)]


def test_date_dimension_adds_single_row_for_outlier_date(warehouse):
    timestamps_df = create_df(
        "at timestamp_ntz", (at("2026-06-01"),), (at("1999-12-31 23:00"),)
    )
    for _ in range(2):
        extend_date_dimension(warehouse, timestamps_df, "at", WorkingCalendar())
    dates_df = read_date_dimension(warehouse)
    assert dates_df.count() == 366
    assert rows(dates_df.where("date_key < 20260102"), "date_key", "working_index") == [
        (19991231, None),
        (20260101, 0),
    ]
