"""Tests for join and lookup operators."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from deskmill.operators.joins import (
    anti_join,
    flag_membership,
    join_any_key,
    join_asof,
    join_valid_at,
    semi_join,
    lookup_first,
    update_from,
)
from tests.support.frames import column, create_df, on, rows


def test_lookup_first_uses_first_duplicate_and_does_not_match_null_keys():
    events_df = create_df("id int, key string", (1, "a"), (2, None), (3, "z"))
    lookup_df = create_df(
        "key string, rank int, label string",
        ("a", 2, "second"),
        ("a", 1, "first"),
        (None, 1, "null"),
    )
    joined_df = lookup_first(events_df, lookup_df, ["key"], ["rank"], "label")
    assert rows(joined_df) == [(1, "a", "first"), (2, None, None), (3, "z", None)]


def test_membership_joins_handle_null_keys():
    events_df = create_df("key int", (1,), (2,), (None,))
    members_df = create_df("key int", (1,), (1,), (None,))
    assert column(anti_join(events_df, members_df, ["key"]), "key") == [2, None]
    assert column(semi_join(events_df, members_df, ["key"], null_safe=True), "key") == [
        1,
        None,
    ]
    assert rows(flag_membership(events_df, members_df, ["key"], "member")) == [
        (1, True),
        (2, False),
        (None, False),
    ]


def test_update_from_keeps_values_when_source_is_null_or_missing():
    target_df = create_df("key int, name string", (1, "old"), (2, "old"), (3, "old"))
    source_df = create_df("key int, name string", (1, "new"), (2, None))
    assert column(
        update_from(target_df, source_df, ["key"], ["name"], {"name": "name"}), "name"
    ) == ["new", "old", "old"]


def test_join_valid_at_uses_inclusive_bounds():
    history_df = create_df(
        "key int, valid_from date, valid_to date, label string",
        (1, on("2026-01-01"), on("2026-01-31"), "closed"),
        (1, on("2026-03-01"), None, "open"),
    )
    days = ["2025-12-31", "2026-01-01", "2026-01-31", "2026-02-01", "2030-01-01"]
    joined_df = join_valid_at(
        create_df("day date, key int", *((on(day), 1) for day in days)),
        history_df,
        ["key"],
        F.col("day"),
    )
    assert [label for _, _, label in rows(joined_df)] == [
        None,
        "closed",
        "closed",
        None,
        "open",
    ]


def test_join_asof_matches_brute_force():
    rng = random.Random(3)
    keys = ["a", "b", "c", None]
    days = [None, *(on("2026-01-01") + timedelta(days=n) for n in range(20))]
    snapshots = {
        (rng.choice(keys), rng.choice(days)): rng.choice([None, 1, 2])
        for _ in range(15)
    }
    events = [(event_id, rng.choice(keys), rng.choice(days)) for event_id in range(200)]

    def find_latest_snapshot(key, as_of):
        dates = [
            day
            for snapshot_key, day in snapshots
            if key and as_of and day and snapshot_key == key and day <= as_of
        ]
        return (max(dates), snapshots[key, max(dates)]) if dates else (None, None)

    snapshots_df = create_df(
        "key string, taken date, value int",
        *((*key_and_date, value) for key_and_date, value in snapshots.items())
    )
    joined_df = join_asof(
        create_df("id int, key string, day date", *events),
        snapshots_df,
        ["key"],
        F.col("day"),
        "taken",
    )
    assert rows(joined_df) == [
        (*event, *find_latest_snapshot(*event[1:])) for event in events
    ]


def test_join_any_key_prioritizes_key_order_over_rank():
    lookup_df = create_df(
        "id int, name string, rank int", (1, "other", 9), (2, "ana", 1)
    )
    events_df = create_df("id int, name string", (1, "ana"), (5, "ana"), (6, None))
    joined_df = join_any_key(
        events_df, lookup_df, {"ID": ["id"], "NAME": ["name"]}, ["rank"], "rank"
    )
    assert rows(joined_df, "id", "matched_by", "rank") == [
        (1, "ID", 9),
        (5, "NAME", 1),
        (6, None, None),
    ]
