"""Tests for column contracts, data quality checks and spreadsheet cleanup."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.errors import QualityError, SchemaMismatch
from deskmill.operators.classification import TextRule, classify_text
from deskmill.operators.contracts import (
    ColumnSpec,
    convert_columns,
    split_rejects,
    make_integer_parser,
)
from deskmill.operators.quality import check_schema, require_unique
from deskmill.operators.sheets import apply_corrections, detect_footers
from tests.support.frames import evaluate_column_function, column, create_df, rows


def test_column_policies_reject_or_repair_invalid_values():
    contract = [
        ColumnSpec("strict", "text", width=2, code_page="reject", allowed=["ok"]),
        ColumnSpec("cut", "text", width=2, on_overflow="cut", code_page="replace"),
        ColumnSpec("nulled", "text", width=2, on_overflow="null"),
    ]
    input_df = create_df("line_no int, text string", (1, "ok"), (2, "łab"))
    accepted_df, rejected_df = split_rejects(convert_columns(input_df, contract))
    errors = ["text:allowed", "text:code_page", "text:width"]
    assert rows(accepted_df) == [(1, "ok", "ok", "ok")]
    assert rows(rejected_df) == [(2, "łab", "?a", None, errors, '{"text":"łab"}')]


@pytest.mark.parametrize(
    ("rounding", "expected"),
    [("half_even", [2, -4]), ("half_up", [3, -4]), ("cut", [2, -3])],
)
def test_rounding_modes(rounding, expected):
    assert evaluate_column_function(
        make_integer_parser(rounding), ["2.5", "-3.5"]
    ) == dict(zip(["2.5", "-3.5"], expected, strict=True))


@pytest.mark.parametrize(
    ("found", "complaint"),
    [
        ("a int", "b is missing"),
        ("a int, b int", "b is int"),
        ("b date, a int", "order"),
    ],
)
def test_schema_mismatch_error_describes_difference(found, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        check_schema(
            StructType.fromDDL(found),
            StructType.fromDDL("a int, b date"),
            "feed",
            ordered=True,
        )


def test_duplicate_key_raises_quality_error():
    with pytest.raises(QualityError, match="'id': 7, 'copies': 2"):
        require_unique(create_df("id int", (7,), (7,), (8,)), ["id"], "table")


def test_footer_is_limited_to_last_ten_trailing_marked_rows():
    records = [
        ("f", row_no, row_no, is_marked)
        for row_no, is_marked in enumerate([True, False, *[True] * 12])
    ]
    report_df = create_df(
        "file_name string, row_no int, line_no int, mark boolean", *records
    )
    assert column(
        detect_footers(report_df, F.col("mark")).where("is_footer"), "line_no"
    ) == list(range(4, 14))
    assert column(
        detect_footers(report_df.where("row_no < 3"), F.col("mark")).where("is_footer"),
        "line_no",
    ) == [2]


def test_corrections_apply_once_and_only_in_scope():
    corrections = [(1, "a", "x"), (2, "a", "b"), (3, "a", None), (4, "b", "c")]
    corrections_df = create_df("line_no int, wrong string, right string", *corrections)
    names_df = create_df("year int, name string", (2025, "a"), (2026, "a"))
    assert rows(
        apply_corrections(names_df, "name", corrections_df, scope=F.col("year") > 2025)
    ) == [(2025, "a"), (2026, "b")]


def test_word_and_item_rules_ignore_partial_matches():
    rules = [
        TextRule("word", "text", ("promo",), "word"),
        TextRule("item", "text", ("a@b.example",), "item"),
    ]
    expected = {
        "¡PROMÓ!": "word",
        "promos": None,
        "_promo": None,
        "x; A@B.example ": "item",
        "xa@b.example": None,
    }
    assert (
        dict(
            rows(
                classify_text(create_df("text string", *zip(expected)), rules, "label")
            )
        )
        == expected
    )
