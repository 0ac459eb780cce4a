"""Tests for text cleaning and matching."""

import unicodedata

import pytest

from deskmill.functions.text import (
    blank_to_null,
    clean_text,
    fold,
    match_key,
    matches,
    name_key,
    normalize_line_ends,
    normalize_nulls,
)
from tests.support.frames import evaluate_column_function


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (match_key, {"año ": "AÑO", " a": " A", "": "", None: None}),
        (name_key, {" ana paz ": "ANA PAZ"}),
        (clean_text, {"\ta\r\nb ": "a  b", "\n": None}),
        (
            normalize_nulls,
            {"nan": None, "NULL": None, "": None, "null": "null", " ": " "},
        ),
        (normalize_line_ends, {"a\r\nb\rc\n": "a\nb\nc\n"}),
        (blank_to_null, {"  ": None, " a": " a", "\t": "\t"}),
        (
            lambda text: matches(text, r"\d+"),
            {"12": True, "12\n": False, "١٢": False, None: None},
        ),
    ],
)
def test_text_cleaning(function, expected):
    assert evaluate_column_function(function, expected) == expected


def test_fold_matches_unicode_decomposition_for_latin_text():
    texts = [
        "PRESENTACIÓN",
        "presentación",
        "notiﬁcación",
        "ＰＲＯＭＯ ½",
        "İstanbul 😀",
        "𝐏rueba",
        "",
        "plain",
    ]
    texts.append("".join(map(chr, range(0xC0, 0x180))))

    def reference_fold(text: str) -> str:
        return "".join(
            char
            for char in unicodedata.normalize("NFKD", text)
            if not unicodedata.combining(char)
        ).lower()

    assert evaluate_column_function(fold, [*texts, None]) == {
        **{text: reference_fold(text) for text in texts},
        None: None,
    }
