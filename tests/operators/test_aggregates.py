"""Tests for the aggregation operators."""

import random
from decimal import Decimal

import numpy as np
import pytest

from deskmill.operators.aggregates import (
    carry_forward_period,
    exact_percentiles,
    filter_latest_periods,
    most_frequent_value,
)
from tests.support.frames import column, create_df, rows


def test_exact_percentiles_match_numpy_quantiles():
    rng = random.Random(5)
    groups = {
        "spread": [rng.randrange(-(10**7), 10**7) for _ in range(301)],
        "crowded": [rng.randrange(1000, 1010) for _ in range(200)],
        "pair": [0, 1000],
        None: [7],
    }
    input_rows = [
        (key, Decimal(value)) for key, values in groups.items() for value in values
    ] + [("nulls", None)]
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    result = rows(
        exact_percentiles(
            create_df("key string, value decimal(18,6)", *input_rows),
            ["key"],
            "value",
            quantiles,
        )
    )
    expected = {
        key: pytest.approx(np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    }
    assert {
        key: list(map(float, percentiles)) for key, *percentiles in result
    } == expected


def test_most_frequent_value_breaks_ties_by_smallest_value():
    votes = create_df(
        "key int, vote string",
        (1, "b"),
        (1, "a"),
        (1, None),
        (1, None),
        (2, "z"),
        (2, "z"),
        (2, "a"),
    )
    assert rows(most_frequent_value(votes, ["key"], "vote")) == [(1, "a"), (2, "z")]


def test_carries_latest_period_forward_across_year_boundary():
    result_df = carry_forward_period(
        create_df("period int, lines int", (202611, 1), (202612, 2))
    )
    assert rows(result_df) == [
        (202611, 1, False),
        (202612, 2, False),
        (202701, 2, True),
    ]


def test_filter_latest_periods_counts_only_periods_present_in_data():
    periods = create_df(
        "period int", (202601,), (202605,), (202605,), (202412,), (None,)
    )
    assert column(filter_latest_periods(periods, "period", 2), "period") == [
        202601,
        202605,
        202605,
    ]
