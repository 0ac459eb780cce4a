"""Tests for normalizing phone numbers, tax IDs and seat IDs. All values are synthetic."""

import pytest

from deskmill.functions.identifiers import (
    customer_id,
    customer_number,
    keyed_customer_id,
    keypad_customer_id,
    normalize_phone,
    repair_numeric_id,
    subscriber_number,
    zero_pad,
)
from tests.support.frames import evaluate_column_function


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            normalize_phone,
            {
                "+56912345678": "912345678",
                "56212345678": "212345678",
                "0912345678": "912345678",
            },
        ),
        (
            normalize_phone,
            {
                "0212345678": "0212345678",
                "56 912345678": "56 912345678",
                "": "",
                None: None,
            },
        ),
        (
            subscriber_number,
            {"tel 912345678": "912345678", "12345678": None, "912345678 ": None},
        ),
        (customer_id, {"10.000.001-k": "10000001K", " .-": None, "sin": "SIN"}),
        (keyed_customer_id, {"sin rut": None, "1-k": "1K"}),
        (keypad_customer_id, {"100-k": "1001"}),
        (customer_number, {"100.200-3": "100200", "-": ""}),
        (repair_numeric_id, {" 1.0.0 ": "1.0", "10": "10"}),
        (lambda text: zero_pad(text, 3), {"7": "007", "1234": "1234"}),
    ],
)
def test_normalizes_identifiers(function, expected):
    assert evaluate_column_function(function, expected) == expected
