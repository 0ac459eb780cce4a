"""Tests comparing interval overlap operators with a brute-force pairwise search."""

import random
from datetime import timedelta

import pytest

from deskmill.operators.intervals import count_overlaps, find_overlapping_labels
from tests.support.frames import at, create_df, rows

SCHEMA = "id int, team int, label string, began timestamp_ntz, ended timestamp_ntz"


@pytest.fixture(params=[1, 2])
def intervals(request) -> list[tuple]:
    """Generate intervals on a 10-minute grid so many are adjacent, equal or empty, plus one spanning centuries."""
    rng, records = random.Random(request.param), []
    for interval_id in range(150):
        start = at("2026-01-01 21:00") + timedelta(minutes=10 * rng.randrange(60))
        duration = timedelta(minutes=rng.choice([0, 0, 10, 10, 20, 70]))
        records.append(
            (
                interval_id,
                rng.randrange(3),
                rng.choice(["a", "b", "c", None]),
                start,
                start + duration,
            )
        )
    return [*records, (150, 0, "stuck", at("2026-01-01 23:00"), at("2300-01-01"))]


def find_overlapping_intervals(interval: tuple, intervals: list[tuple]) -> list[tuple]:
    return [
        other
        for other in intervals
        if other is not interval and other[3] < interval[4] and other[4] > interval[3]
    ]


def test_overlap_counts_match_brute_force(intervals):
    counts_df = count_overlaps(create_df(SCHEMA, *intervals), "began", "ended")
    assert rows(counts_df, "id", "overlaps") == [
        (row[0], len(find_overlapping_intervals(row, intervals))) for row in intervals
    ]


def test_overlapping_labels_match_brute_force(intervals):
    labels_by_id = dict(
        rows(
            find_overlapping_labels(
                create_df(SCHEMA, *intervals), ["id"], "team", "label", "began", "ended"
            )
        )
    )
    for row in intervals:
        expected = {
            other[2]
            for other in find_overlapping_intervals(row, intervals)
            if other[1] == row[1]
        } - {None}
        assert labels_by_id.get(row[0], []) == sorted(expected)
