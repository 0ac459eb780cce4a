"""Tests that window calculations distributed across tasks match their sequential equivalents."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from deskmill.operators.ranking import number_rows
from deskmill.operators.windows import (
    with_neighbour_times,
    with_next_event_time,
    with_running_totals,
    find_value_runs,
)
from tests.support.frames import at, create_df, sort_rows, rows, settings

START = at("2026-01-01")


@pytest.mark.parametrize(
    ("partitions", "seconds"), [(8, 900), (8, 900_000), (400, 3), (400, 90_000)]
)
def test_neighbour_times_are_independent_of_partitioning(partitions, seconds):
    rng = random.Random(seconds)
    keys = ["a", "a", "a", "b", None]
    events = [
        (n, rng.choice(keys), START + timedelta(seconds=rng.randrange(seconds)))
        for n in range(300)
    ]
    expected = []
    for key in ("a", "b", None):
        sorted_events = sorted(
            (event for event in events if event[1] == key),
            key=lambda event: (event[2], event[0]),
        )
        times = [None, *(time for _, _, time in sorted_events), None]
        expected += [
            (*event, times[i], times[i + 2]) for i, event in enumerate(sorted_events)
        ]
    with settings(spark_sql_shuffle_partitions=str(partitions)):
        result_df = with_neighbour_times(
            create_df("id int, key string, at timestamp_ntz", *events),
            ["key"],
            "at",
            "id",
            40,
        )
    assert rows(result_df) == sort_rows(expected)


def test_running_totals_accumulate_across_partitions():
    records = [(START + timedelta(minutes=n * n), n % 5 - 2) for n in range(60)]
    with settings(spark_sql_adaptive_coalescePartitions_enabled="false"):
        totals_df = with_running_totals(
            create_df("at timestamp_ntz, amount int", *records),
            "at",
            {"total": "amount"},
        )
    assert [total for _, _, total in rows(totals_df)] == list(
        accumulate(amount for _, amount in records)
    )


def test_next_event_time_is_found_across_time_buckets():
    rng = random.Random(1)
    times = [START + timedelta(hours=5 * rng.randrange(200)) for _ in range(400)]
    events = [
        (rng.choice(["a", "b", None]), time, rng.random() < 0.1) for time in times
    ]

    def find_next_marked_time(key, time):
        later_times = (
            ts
            for event_key, ts, is_marked in events
            if is_marked and key and event_key == key and ts > time
        )
        return min(later_times, default=None)

    events_df = create_df("key string, at timestamp_ntz, marked boolean", *events)
    result_df = with_next_event_time(events_df, ["key"], "at", F.col("marked"), "next")
    assert rows(result_df) == sort_rows(
        (*event, find_next_marked_time(*event[:2])) for event in events
    )


def test_value_runs_span_time_buckets():
    rng, events, expected = random.Random(2), [], []
    for key in (1, 2):
        times = [
            START + timedelta(hours=hours)
            for hours in sorted(rng.sample(range(1500), 200))
        ]
        key_events = [(key, rng.choice("aaaab"), time) for time in times]
        first_events = [
            next(run) for _, run in groupby(key_events, lambda event: event[1])
        ]
        end_times = [time for _, _, time in first_events[1:]] + [None]
        events += key_events
        expected += [
            (key, run_no, *first[1:], end)
            for run_no, (first, end) in enumerate(zip(first_events, end_times), 1)
        ]
    events_df = create_df("key int, value string, at timestamp_ntz", *events)
    assert rows(find_value_runs(events_df, ["key"], "at", "value")) == expected


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark_sql_adaptive_coalescePartitions_enabled="false"):
        numbered_df = number_rows(spark.range(500), [F.desc("id")], "position")
    assert rows(numbered_df) == [(value, 500 - value) for value in range(500)]


def test_number_rows_handles_empty_input(spark):
    assert rows(number_rows(spark.range(0), ["id"], "position")) == []
