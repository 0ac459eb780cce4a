"""Tests for Windows-1252 encoding and mojibake repair. The corrupted strings are synthetic."""

import logging
import unicodedata
from itertools import product

from deskmill.functions.encoding import fit_code_page, repair_text_encoding
from deskmill.plans.cases.cleaning import text_encoding_repair
from tests.support.frames import evaluate_column_function, rows

UNDEFINED_CP1252_CHARS = "\x81\x8d\x8f\x90\x9d"


def reference_repair(text: str) -> str:
    """Apply the three repair passes character by character, as a reference implementation."""
    decoded, position = "", 0
    while position < len(text):
        chunk = text[position : position + (2 if text[position] in "ÃÂ" else 1)]
        raw = b"".join(
            char.encode("cp1252", "ignore") or char.encode("latin-1", "ignore")
            for char in chunk
        )
        decoded += raw.decode() if len(raw) == 2 and 0x80 <= raw[1] <= 0xBF else chunk
        position += len(chunk)
    repaired = ""
    for position, char in enumerate(decoded):
        if char in UNDEFINED_CP1252_CHARS and decoded[:position].endswith("A"):
            letter = bytes([0xC3, ord(char)]).decode()
            has_base_letter = decoded[: position - 1].endswith(
                unicodedata.normalize("NFD", letter)[0]
            )
            repaired = repaired[: -2 if has_base_letter else -1] + letter
        else:
            repaired += char
    return "".join(char for char in repaired if char not in UNDEFINED_CP1252_CHARS)


def test_repairs_common_mojibake():
    expected = {
        "DISEÃ‘O": "DISEÑO",
        "FA\x81BRICA": "FÁBRICA",
        "ASESORIA\x8dAS": "ASESORÍAS",
        "AÑO": "AÑO",
        "ADMINISTRACIÃ?N": "ADMINISTRACIÃ?N",
        None: None,
    }
    assert evaluate_column_function(repair_text_encoding, expected) == expected


def test_repair_matches_reference_for_short_strings(spark, land, caplog):
    texts = [
        "".join(chars) for chars in product("ÃÂAI±‘\x81\x8d\x90\x91\n😀", repeat=4)
    ] + ["", "Ã"]
    landing = land(case_extracts=[{"customer_name": text} for text in [*texts, None]])
    expected = [
        (line, reference_repair(text), reference_repair(text) != text)
        for line, text in enumerate(texts, 1)
    ]
    with caplog.at_level(logging.INFO, "deskmill"):
        assert rows(text_encoding_repair(spark, landing.folder)) == [
            *expected,
            (len(texts) + 1, None, False),
        ]
    assert f"'repaired': {sum(changed for _, _, changed in expected)}" in caplog.text


def test_replaces_each_unencodable_character_with_question_mark():
    assert evaluate_column_function(fit_code_page, ["ñ€😀\x81ł"]) == {
        "ñ€😀\x81ł": "ñ€???"
    }
