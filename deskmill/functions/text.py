"""String cleaning and comparison.

Source systems define string equality differently, so every comparison uses an explicit normalized key:
``match_key`` for database strings, ``name_key`` for personal names and ``fold`` for free text.
"""

import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, any_of, as_column

NO_BREAK_SPACE = "\u00a0"

# Placeholders that export tools write for missing values.
NULL_MARKERS = ("", "nan", "None", "NULL")


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def contains_any(text: ColumnLike, phrases: Iterable[str]) -> Column:
    return any_of(as_column(text).contains(phrase) for phrase in phrases)


def is_blank(text: ColumnLike) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def blank_to_null(text: ColumnLike) -> Column:
    """Convert blank strings to null without trimming other values."""
    return F.when(F.trim(text) != "", as_column(text))


def empty_to_null(text: ColumnLike) -> Column:
    value = as_column(text)
    return F.when(value != "", value)


def trim_to_null(text: ColumnLike) -> Column:
    """Trim leading and trailing spaces; return null if the result is empty."""
    return empty_to_null(F.trim(text))


def normalize_nulls(text: ColumnLike, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Convert strings that exactly match one of ``markers`` to null."""
    value = as_column(text)
    return F.when(~value.isin(*markers), value)


def without(text: ColumnLike, substring: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return F.replace(text, F.lit(substring))


def to_single_line(text: ColumnLike) -> Column:
    """Replace each tab and line-break character with a space."""
    return F.regexp_replace(text, r"[\t\r\n]", " ")


def normalize_line_ends(text: ColumnLike) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def clean_text(text: ColumnLike) -> Column:
    """Normalize a form field to a single trimmed line; return null if the result is empty."""
    return trim_to_null(to_single_line(text))


def match_key(text: ColumnLike) -> Column:
    """Build an accent-sensitive comparison key that ignores case and trailing spaces."""
    return F.upper(F.rtrim(text))


def name_key(text: ColumnLike) -> Column:
    """Build a comparison key for names by normalizing non-breaking spaces, trimming and uppercasing."""
    return F.upper(F.trim(F.replace(text, F.lit(NO_BREAK_SPACE), F.lit(" "))))


@cache
def _latin_decompositions() -> dict[str, str]:
    """Return the NFKD decompositions that contain ASCII: accented letters, ligatures and full-width forms."""
    decomposable = filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    decompositions = {
        character: unicodedata.normalize("NFKD", character)
        for character in decomposable
    }
    return {
        character: parts
        for character, parts in decompositions.items()
        if any(map(str.isascii, parts))
    }


def fold(text: ColumnLike) -> Column:
    """Lowercase Latin text and strip accents, whether precomposed or combining.

    Spark has no Unicode normalization, so each distinct non-ASCII character in a string is looked
    up in a decomposition table.
    """
    decompositions = _latin_decompositions()
    characters = F.lit("".join(decompositions))
    expansions = F.split(F.lit("\t".join(decompositions.values())), "\t")

    def decompose_char(acc: Column, character: Column) -> Column:
        parts = F.get(expansions, F.instr(characters, character) - 1)
        return F.replace(acc, character, F.coalesce(parts, character))

    non_ascii_chars = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[^\x00-\x7f]"), 0)
    )
    unaccented = F.regexp_replace(
        F.aggregate(non_ascii_chars, as_column(text), decompose_char), r"\p{M}", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.lower(F.when(is_ascii, as_column(text)).otherwise(unaccented))
