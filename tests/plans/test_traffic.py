"""Tests for the contact traffic and first-contact resolution jobs."""

import math
import shutil
from pathlib import Path
from random import Random

import pytest

from deskmill.errors import QualityError, SchemaMismatch
from deskmill.periods import ALL_PERIODS
from deskmill.plans.traffic.arrivals import traffic_feed_arrivals
from deskmill.plans.traffic.load import (
    ALL_TABLES,
    load_contact_traffic,
    read_stored_traffic,
)
from deskmill.plans.traffic.resolution import (
    flag_contacts,
    load_first_contact_resolution,
)
from deskmill.plans.traffic.volumes import (
    distinct_callers_approx,
    handling_percentiles_approx,
)
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse
from tests.support.comparison import run_sql
from tests.support.feeds import (
    write_feed_file,
    corrupt_data_pages,
    sheet,
    format_feed_csv,
    corrupt_entire_files,
)
from tests.support.frames import at, column, create_df, sort_rows, on, rows
from tests.support.plans import collect_plan_metric, written_frames


def make_call(time: str, **overrides) -> dict:
    start = at(time)
    return {
        "period": f"{start:%Y%m}",
        "start_at": start,
        "agent_start_at": start,
        "phone": "912345678",
        **overrides,
    }


def test_traffic_is_routed_enriched_and_reloaded(land, warehouse, stop_at):
    lookups = {
        "sheet_rows": sheet("contactos", ["c", "100-K", "Ana", None, "912345678.0"]),
        "portfolio_snapshots": [
            {"snapshot_date": on("2026-04-01"), "tax_id": "100K", "segment": "Micro"}
        ],
    }
    traffic = [
        make_call("2026-04-06 10:30:59", ani="912345678"),
        make_call("2026-05-04 10:00", feed="ABANDONO"),
        make_call("2026-06-01 10:00", feed="NUEVO"),
        make_call("2026-06-01 10:00", period="NULL"),
        make_call("2026-06-01 10:00", media="FAX"),
    ]
    load_contact_traffic(
        land(traffic=traffic, **lookups), warehouse, period=ALL_PERIODS
    )
    enriched_columns = (
        "customer_id",
        "id_source",
        "segment",
        "authorised",
        "half_hour_bucket",
        "hours_band",
    )
    expected = [
        ("100K", "contact", "Micro", True, "10:00:00 - 10:30:00", "Horario Hábil")
    ]
    assert (
        rows(warehouse.table("traffic_inbound").read(), *enriched_columns) == expected
    )
    assert column(warehouse.table("traffic_quarantine").read(), "problem") == [
        "BAD_PERIOD",
        "NO_ROUTE",
    ]

    corrected = land(
        traffic=[make_call("2026-06-02 10:00", feed="TRANSFER")], **lookups
    )
    with stop_at("traffic_inbound"):
        load_contact_traffic(corrected, warehouse, period=202605)
    assert column(read_stored_traffic(warehouse), "target") == [
        "ABANDONO",
        "INBOUND",
        "NUEVO",
    ]
    load_contact_traffic(corrected, warehouse, period=202605)
    assert rows(read_stored_traffic(warehouse), "period", "target") == [
        (202604, "INBOUND"),
        (202606, "TRANSFER"),
    ]


def test_contacts_are_shuffled_once_without_broadcast_joins(land, warehouse):
    # Large, incompressible synthetic payloads make the join keys a negligible share of the shuffle size.
    payloads = [Random(seed).randbytes(5_000).hex() for seed in range(40)]
    common_fields = {"login_id": "51030001", "ani": "912345678"}
    landing = land(
        traffic=[
            make_call(
                "2026-06-01 10:00",
                business_result=payload,
                tax_id="7-1" if i % 2 else None,
                **common_fields,
            )
            for i, payload in enumerate(payloads)
        ],
        sheet_rows=sheet("contactos", ["c", "100-K", "Ana", None, "912345678.0"]),
        portfolio_snapshots=[
            {"snapshot_date": on("2026-06-01"), "tax_id": tax_id, "segment": segment}
            for tax_id, segment in {"100K": "Micro", "71": "Pyme"}.items()
        ],
        seat_days=[
            {
                "seat_id": "51030001",
                "snapshot_date": on("2026-06-01"),
                "employee_id": "00000007",
            }
        ],
    )
    with written_frames() as written_dfs:
        load_contact_traffic(landing, warehouse, period=ALL_PERIODS)
    grouped = read_stored_traffic(warehouse).groupBy(
        "customer_id", "id_source", "segment", "authorised", "employee_id"
    )
    assert rows(grouped.count()) == [
        ("100K", "contact", "Micro", True, "00000007", 20),
        ("71", "own", "Pyme", True, "00000007", 20),
    ]
    shuffle_bytes = sum(
        size
        for df in written_dfs
        for size in collect_plan_metric(df, "shuffleBytesWritten")
    )
    assert shuffle_bytes < 1.5 * sum(map(len, payloads))


def test_publish_failure_at_any_table_leaves_all_tables_unchanged(
    land, warehouse, stop_at, monkeypatch
):
    load_contact_traffic(
        land(traffic=[make_call("2026-05-04 10:00", feed="ABANDONO")]),
        warehouse,
        period=ALL_PERIODS,
    )
    original_publish = Warehouse.publish_together

    def fail_before_each_table(self, release, changes):
        assert {table.name for table in changes} > set(ALL_TABLES)
        for table in changes:
            with stop_at(table.name):
                original_publish(self, release, changes)
            assert column(read_stored_traffic(warehouse), "target") == ["ABANDONO"]

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish_together", fail_before_each_table)
        load_contact_traffic(
            land(traffic=[make_call("2026-05-04 10:00")]), warehouse, period=202605
        )
    load_contact_traffic(
        land(traffic=[make_call("2026-06-04 10:00", feed="CLEARED")]),
        warehouse,
        period=202606,
    )
    assert rows(read_stored_traffic(warehouse), "period", "target") == [
        (202605, "ABANDONO"),
        (202606, "CLEARED"),
    ]


def test_reload_identifies_previous_callers_without_reading_their_raw_rows(
    land, warehouse
):
    landing = land(traffic=[make_call("2026-04-06 10:00", tax_id="7-1")])
    load_contact_traffic(landing, warehouse, period=ALL_PERIODS)
    write_feed_file(landing.folder, "traffic", [make_call("2026-06-01 10:00")])
    with corrupt_data_pages(
        [Path(landing.folder, "traffic.parquet", "part-0.parquet")]
    ):
        load_contact_traffic(
            Landing(landing.spark, landing.folder), warehouse, period=202606
        )
    identified = rows(
        read_stored_traffic(warehouse), "period", "customer_id", "id_source"
    )
    assert identified == [(202604, "71", "own"), (202606, "71", "unique")]


def test_late_arriving_rows_identify_callers_and_are_reported_until_their_month_is_reloaded(
    land, warehouse, stop_at
):
    landing = land(
        traffic=[
            make_call("2026-04-01 10:00", phone="1"),
            make_call("2026-04-01 10:00", period="NULL"),
        ]
    )

    def load(period: int) -> dict:
        return load_contact_traffic(
            Landing(landing.spark, landing.folder), warehouse, period=period
        )

    load(ALL_PERIODS)
    late_calls = [
        make_call("2026-04-06 10:00", tax_id="7-1"),
        make_call("2026-04-07 10:00", media="FAX"),
    ]
    write_feed_file(
        landing.folder, "traffic", [*late_calls, make_call("2026-06-01 10:00")]
    )
    with stop_at("traffic_files"):
        load(202606)
    assert [
        (result["late_rows"], result["quarantined"])
        for result in (load(202606), load(202606))
    ] == [
        ({202604: 1}, 1),
        ({202604: 1}, 0),
    ]
    identified = rows(
        read_stored_traffic(warehouse), "line_no", "customer_id", "id_source"
    )
    assert identified == [(1, None, None), (5, "71", "unique")]
    assert load(202604)["late_rows"] == {} and column(
        read_stored_traffic(warehouse), "line_no"
    ) == [1, 3, 5]
    assert column(warehouse.table("traffic_quarantine").read(), "problem") == [
        "BAD_PERIOD",
        "NO_ROUTE",
    ]


def test_reload_skips_processed_csv_and_installed_base_files(land, warehouse):
    def make_mobile_line(phone: str, tax_id: str, day: str) -> dict:
        return {"kind": "MOVIL", "phone": phone, "tax_id": tax_id, "loaded_on": on(day)}

    def make_row(line_no: int, period: str, phone: str) -> dict:
        return {
            "line_no": line_no,
            "feed": "ABANDONO",
            "period": period,
            "phone": phone,
        }

    landing = land(installed_base=[make_mobile_line("1", "11", "2026-05-01")])
    shutil.rmtree(Path(landing.folder, "traffic.parquet"))
    (folder := Path(landing.folder, "traffic.csv")).mkdir()
    (folder / "april.csv").write_text(
        format_feed_csv("traffic", make_row(1, "202604", "1"), make_row(2, "NULL", "1"))
    )
    load_contact_traffic(landing, warehouse, period=ALL_PERIODS)
    (folder / "june.csv").write_text(
        format_feed_csv(
            "traffic", make_row(3, "202606", "1"), make_row(4, "202606", "2")
        )
    )
    write_feed_file(
        landing.folder, "installed_base", [make_mobile_line("2", "22", "2026-02-01")]
    )
    with corrupt_entire_files(
        [
            folder / "april.csv",
            Path(landing.folder, "installed_base.parquet", "part-0.parquet"),
        ]
    ):
        load_contact_traffic(
            Landing(landing.spark, landing.folder), warehouse, period=202606
        )
    assert rows(read_stored_traffic(warehouse), "line_no", "customer_id") == [
        (1, "11"),
        (3, "11"),
        (4, "22"),
    ]


def test_feed_ending_before_previous_day_cutoff_is_reported_stale(
    land, warehouse, caplog
):
    landing = land(
        traffic=[
            make_call("2026-06-30 17:00"),
            make_call("2026-06-30 16:59:59", feed="ABANDONO"),
        ]
    )
    result = load_contact_traffic(
        landing, warehouse, as_of=on("2026-07-01"), validate_only=True
    )
    assert (result["period"], result["due"], result["stale"][:2]) == (
        202606,
        2,
        ["ABANDONO", "TRANSFER"],
    )
    assert "from before 2026-06-30 17:00:00" in caplog.text


def test_missing_feed_is_reported_and_fails_strict_load(spark, land, warehouse, caplog):
    june = [
        make_call("2026-06-01 10:00"),
        make_call("2026-06-02 10:00", media="FAX"),
        make_call("2026-06-02 10:00", feed="ABANDONO"),
    ]
    landing = land(
        traffic=[
            make_call("2026-05-04 10:00"),
            *june,
            make_call("2026-06-01 10:00", feed="X", period="6"),
        ]
    )
    result = load_contact_traffic(landing, warehouse, period=202605, validate_only=True)
    assert [
        result["rows_per_feed"][feed] for feed in ("ATENDIDA", "ABANDONO", "TRANSFER")
    ] == [2, 1, 0]
    assert {"TRANSFER", "ABANDONO 202605"} < set(
        result["missing"]
    ) and "ABANDONO 202605" in caplog.text
    with pytest.raises(QualityError, match="missing"):
        load_contact_traffic(landing, warehouse, period=202605, strict=True)
    assert not Path(warehouse.root).exists()
    assert rows(
        traffic_feed_arrivals(spark, landing.folder).where(
            "feed IN ('ATENDIDA', 'ABANDONO', 'X')"
        )
    ) == [
        ("ABANDONO", 202605, 0, 0, 0, 1, "MISSING"),
        ("ABANDONO", 202606, 1, 1, 0, 1, "GAPS"),
        ("ATENDIDA", 202605, 1, 1, 0, 0, "OK"),
        ("ATENDIDA", 202606, 2, 1, 1, 0, "OK"),
        ("X", 202605, 0, 0, 0, 1, "UNEXPECTED"),
        ("X", 202606, 0, 0, 0, 2, "UNEXPECTED"),
        ("X", None, 1, 0, 1, None, "BAD PERIOD"),
    ]


def test_gap_equal_to_resolution_window_counts_as_unresolved(land):
    times = ["2026-06-01 10:00:00.9", "2026-06-01 10:30:00.1", "2026-06-01 11:00:01"]
    flagged_df = flag_contacts(
        land(traffic=[make_call(time) for time in times]).read("traffic")
    )
    expected = [(1, [0] * 14, 1800), (2, [1] + [0] * 13, 3600), (3, [1] * 14, None)]
    assert rows(flagged_df, "line_no", "flags", "broken_seconds") == expected


@pytest.mark.parametrize(
    ("first", "second", "linked"),
    [
        ({"phone": None}, {"phone": None}, True),
        ({"phone": ""}, {"phone": None}, False),
        ({"phone": "abc"}, {"phone": "ABC "}, True),
        ({}, {"phone": "+56912345678"}, True),
        ({}, {"media": "CHAT", "interaction_type": "INBOUND_WSP"}, False),
    ],
)
def test_repeat_caller_matching(land, first, second, linked):
    landing = land(
        traffic=[
            make_call("2026-06-01 10:00", **first),
            make_call("2026-06-01 10:05", **second),
        ]
    )
    assert column(flag_contacts(landing.read("traffic")), "broken_seconds") == [
        1800 if linked else None,
        None,
    ]


def test_resolution_load_raises_on_target_schema_mismatch(land, warehouse):
    warehouse.table("first_contact_resolution").replace(
        create_df("line_no string", ("x",))
    )
    with pytest.raises(SchemaMismatch):
        load_first_contact_resolution(land(), warehouse, period=ALL_PERIODS)


def test_approx_distinct_callers_are_within_five_percent(spark, damaged_dir):
    exact_table = run_sql(
        r"""SELECT feed, strftime(start_at, '%Y%m')::INT AS month, count(*), count(DISTINCT number)
        FROM (SELECT *, right(trim(phone, ' '), 9) AS number FROM traffic)
        WHERE start_at IS NOT NULL AND regexp_full_match(number, '\d{9}') GROUP BY ROLLUP (feed, month)""",
        damaged_dir,
    )
    exact_rows = sort_rows(tuple(row.values()) for row in exact_table.to_pylist())
    expected = [
        (*key, pytest.approx(callers, rel=0.05, abs=2)) for *key, callers in exact_rows
    ]
    assert rows(distinct_callers_approx(spark, damaged_dir)) == expected


def test_talk_time_percentile_rank_error_is_within_half_a_percent(spark, damaged_dir):
    exact_table = run_sql(
        """SELECT strftime(start_at, '%Y%m')::INT, coalesce(upper(pcrc), '-'), coalesce(media, '-'),
            list(t_talk ORDER BY t_talk)
        FROM traffic WHERE feed = 'ATENDIDA' AND start_at IS NOT NULL AND t_talk >= 0 GROUP BY ALL""",
        damaged_dir,
    )
    exact_rows = sort_rows(tuple(row.values()) for row in exact_table.to_pylist())
    for actual, (*key, times) in zip(
        rows(handling_percentiles_approx(spark, damaged_dir)), exact_rows, strict=True
    ):
        assert actual[:4] == (*key, len(times))
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[4:], strict=True):
            min_rank = math.floor((quantile - 0.005) * len(times))
            max_rank = math.ceil((quantile + 0.005) * len(times))
            assert estimate in times[max(min_rank - 1, 0) : max_rank]
