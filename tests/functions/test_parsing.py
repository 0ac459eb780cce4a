"""Tests for parsing numbers, dates and timestamps from strings."""

import pytest

from deskmill.functions.parsing import (
    parse_clock,
    parse_digits,
    parse_double,
    parse_iso_date,
    parse_month,
    parse_sheet_date,
    parse_sheet_integer,
    parse_utc_instant,
    standardize_timestamp,
)
from tests.support.frames import evaluate_column_function, at, on


def test_parses_supported_timestamp_formats():
    expected = {
        "01/02/2026": at("2026-02-01"),
        "1.2.2026T9:05:07.25": at("2026-02-01 09:05:07.25"),
        "2026-2-1  23:59": at("2026-02-01 23:59"),
        "23-10-2026 12:05 a. m.": at("2026-10-23 00:05"),
        "23-10-2026 12:05p. m.": at("2026-10-23 12:05"),
        "23-10-2026 2:31 pM": at("2026-10-23 14:31"),
        "05-mar-99": at("2099-03-05"),
        "46100.999999": at("2026-03-20"),
    }
    assert evaluate_column_function(standardize_timestamp, expected) == expected


def test_unsupported_formats_and_invalid_timestamps_return_null():
    texts = [
        "32-10-2026 9:08",
        "23-10-2026 13:00 pM",
        "23-10-2026 0:10 am",
        "10/23/26",
        "2026-10-23 2:31 pm",
    ]
    texts += [
        "2026/10/23",
        "1-1-2026 24:00",
        "1-1-2026 1:00:00.1234",
        "31-FEB-26",
        "05-XYZ-26",
        "4610",
        "",
        None,
    ]
    assert evaluate_column_function(standardize_timestamp, texts) == dict.fromkeys(
        texts
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (parse_digits, {"007": 7, "1234567890": None, " 1": None, "-1": None}),
        (parse_sheet_integer, {"12.0": 12, "12.5": None, ".0": None}),
        (parse_double, {"-1.50": -1.5, "1e3": None, "NaN": None, "1.": None}),
        (parse_month, {"202612": 202612, "202613": None, "000001": None}),
        (
            parse_clock,
            {"9:05": 545, "23:59": 1439, "24:00": None, "9:5": None, "Total": None},
        ),
        (
            parse_sheet_date,
            {
                "2026-02-28 00:00:00": on("2026-02-28"),
                "1/2/2026": on("2026-02-01"),
                "30/2/2026": None,
            },
        ),
        (parse_iso_date, {"2026-02-30": None, "0000-01-01": None, "2026-2-1": None}),
        (
            parse_utc_instant,
            {
                "2026-03-31T23:59:59.9999999-03:00": at("2026-04-01 02:59:59.999999"),
                "2026-03-31T10:00:00Z": at("2026-03-31 10:00"),
                "2026-03-31T10:00:00": None,
                "2026-03-31T10:00:00+25:00": None,
            },
        ),
    ],
)
def test_strict_parsers(function, expected):
    assert evaluate_column_function(function, expected) == expected
