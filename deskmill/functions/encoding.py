"""Conversion and repair of Windows-1252 text, which Spark cannot encode or decode natively."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, as_column

# Windows-1252 matches Latin-1 except for bytes 0x80 to 0x9F: 27 are printable characters, five are undefined.
_CP1252_CHAR_BY_BYTE = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
CP1252_SPECIAL_CHARS = "".join(_CP1252_CHAR_BY_BYTE.values())
CP1252_SPECIAL_BYTES = "".join(
    byte for byte, char in _CP1252_CHAR_BY_BYTE.items() if char
)
CP1252_UNDEFINED_BYTES = "".join(
    byte for byte, char in _CP1252_CHAR_BY_BYTE.items() if not char
)

_NON_CP1252_PATTERN = rf"[^\x00-\x7f\xa0-\xff{CP1252_SPECIAL_CHARS}]"


def has_non_cp1252_chars(text: ColumnLike) -> Column:
    """Check whether a string contains a character that Windows-1252 cannot encode."""
    return as_column(text).rlike(_NON_CP1252_PATTERN)


def fit_code_page(text: ColumnLike) -> Column:
    """Replace each character that Windows-1252 cannot encode with a question mark."""
    return F.regexp_replace(text, _NON_CP1252_PATTERN, "?")


def latin1_to_windows(text: ColumnLike) -> Column:
    """Fix Windows-1252 text that was decoded as Latin-1; undefined bytes keep their Latin-1 code points."""
    return F.translate(text, CP1252_SPECIAL_BYTES, CP1252_SPECIAL_CHARS)


def windows_to_latin1(text: ColumnLike) -> Column:
    """Remap a string so that encoding it as Latin-1 produces its Windows-1252 bytes."""
    return F.translate(fit_code_page(text), CP1252_SPECIAL_CHARS, CP1252_SPECIAL_BYTES)


def _decode_mojibake_pair(piece: Column) -> Column:
    """Recover the character from a misdecoded two-byte UTF-8 sequence; return other input unchanged."""
    second_byte = F.ascii(
        F.translate(
            F.substring(piece, 2, 1), CP1252_SPECIAL_CHARS, CP1252_SPECIAL_BYTES
        )
    )
    offset = F.when(piece.startswith("Â"), 0).when(piece.startswith("Ã"), 0x40)
    return F.coalesce(
        F.when(second_byte.between(0x80, 0xBF), F.char(second_byte + offset)), piece
    )


def repair_text_encoding(text: ColumnLike) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Windows-1252; valid text is unchanged.

    Intact pairs such as ``Ã±`` are decoded first. If a downstream system also stripped the accent
    from ``Ã``, an ``A`` and an undefined byte remain, sometimes preceded by an unaccented letter typed
    as a manual correction. Any undefined bytes left after these repairs are meaningless and are removed.
    """
    segments = F.regexp_extract_all(text, F.lit("(?s)[ÃÂ].?|[^ÃÂ]+"), 0)
    repaired = F.array_join(F.transform(segments, _decode_mojibake_pair), "")
    for undefined_byte in CP1252_UNDEFINED_BYTES:
        letter = bytes([0xC3, ord(undefined_byte)]).decode()
        base_letter = unicodedata.normalize("NFD", letter)[0]
        repaired = F.regexp_replace(
            repaired, f"{base_letter}?A{undefined_byte}", letter
        )
    value = as_column(text)
    return F.when(
        value.rlike(f"[ÃÂ{CP1252_UNDEFINED_BYTES}]"),
        F.translate(repaired, CP1252_UNDEFINED_BYTES, ""),
    ).otherwise(value)
