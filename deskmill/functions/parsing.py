"""Parsers for numbers, dates and timestamps. Malformed input returns null instead of raising an error.

Spark's casts are more lenient than the feed formats (``1e3``, ``2026``, padded strings), so each parser
validates the format first and relies on the cast only for calendar validation.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, as_column, map_values
from deskmill.functions.text import matches
from deskmill.functions.times import DAY, HOUR, literal, add_seconds

# Day 0 of spreadsheet serial dates, which is also what a spreadsheet shows for an empty date cell.
SERIAL_EPOCH = date(1899, 12, 30)
MONTH_ABBREVIATIONS = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]
FLAG_VALUES = {"TRUE": 1, "1": 1, "FALSE": 0, "0": 0}

NUMBER_PATTERN = r"-?\d+(\.\d+)?"
HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_DAY_FIRST_DATE = rf"(\d\d?)[-/.](\d\d?)[-/.]({_YEAR})"
_MINUTES_SECONDS = r":\d\d(?::\d\d(?:\.\d{1,3})?)?"


def _cast_if_matches(text: ColumnLike, pattern: str, dtype: str) -> Column:
    return F.when(matches(text, pattern), as_column(text).try_cast(dtype))


def _reformat_if_matches(text: ColumnLike, pattern: str, template: str) -> Column:
    """Rearrange the capture groups of a string that fully matches ``pattern``; otherwise return null."""
    return F.when(
        matches(text, pattern), F.regexp_replace(text, rf"\A{pattern}\z", template)
    )


def parse_digits(text: ColumnLike, max_digits: int = 9) -> Column:
    """Parse an unsigned integer as ``int``, or as ``bigint`` if ``max_digits`` exceeds nine."""
    return _cast_if_matches(
        text, rf"\d{{1,{max_digits}}}", "int" if max_digits <= 9 else "bigint"
    )


def parse_sheet_integer(text: ColumnLike, max_digits: int = 9) -> Column:
    """Parse like ``parse_digits``, also accepting spreadsheet values such as ``12.0``."""
    return parse_digits(F.regexp_replace(text, r"\.0\z", ""), max_digits)


def parse_integer(text: ColumnLike, dtype: str = "bigint") -> Column:
    """Parse a signed integer that fits in ``dtype``."""
    return _cast_if_matches(text, r"-?\d+", dtype)


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a decimal with up to nine digits on either side of the decimal point."""
    return _cast_if_matches(text, r"-?\d{1,9}(\.\d{1,9})?", "decimal(18,9)")


def parse_double(text: ColumnLike) -> Column:
    """Parse a double with no exponent, plus sign or padding."""
    return _cast_if_matches(text, NUMBER_PATTERN, "double")


def parse_flag(text: ColumnLike) -> Column:
    """Parse a boolean flag as 1 or 0."""
    return map_values(F.upper(text), FLAG_VALUES)


def parse_period(text: ColumnLike) -> Column:
    """Parse a six-digit period as an integer without validating the year or month."""
    return _cast_if_matches(text, r"\d{6}", "int")


def parse_month(text: ColumnLike) -> Column:
    """Parse a valid yyyyMM period as an integer."""
    return _cast_if_matches(text, rf"{_YEAR}(0[1-9]|1[0-2])", "int")


def parse_clock(text: ColumnLike) -> Column:
    """Parse H:mm or HH:mm as minutes since midnight."""
    minutes = F.substring_index(text, ":", 1).cast("int") * 60 + F.substring_index(
        text, ":", -1
    ).cast("int")
    return F.when(matches(text, rf"\d:[0-5]\d|{HOUR_MINUTE_PATTERN}"), minutes)


def date_from_parts(year: ColumnLike, month: ColumnLike, day: ColumnLike) -> Column:
    """Build a date from year, month and day; return null if it is invalid."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(as_column(year).between(1, 9999), midnight.cast("date"))


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a yyyy-MM-dd date."""
    return _cast_if_matches(text, _ISO_DATE, "date")


def parse_iso_time(text: ColumnLike) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp."""
    return _cast_if_matches(text, rf"{_ISO_DATE} \d\d:\d\d:\d\d", "timestamp_ntz")


def parse_day_first_date(text: ColumnLike) -> Column:
    """Parse a d/M/yyyy date."""
    return _reformat_if_matches(
        text, rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$2-$1"
    ).try_cast("date")


def parse_sheet_date(text: ColumnLike) -> Column:
    """Parse a spreadsheet date exported as ``yyyy-MM-dd 00:00:00`` or entered manually as d/M/yyyy."""
    return F.coalesce(
        _cast_if_matches(text, rf"{_ISO_DATE} 00:00:00", "date"),
        parse_day_first_date(text),
    )


def serial_to_timestamp(serial: ColumnLike) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the second; time-only values fall on day 0."""
    days = as_column(serial).try_cast("decimal(27,20)")
    in_range = (days >= (date.min - SERIAL_EPOCH).days) & (
        days < (date.max - SERIAL_EPOCH).days + 1
    )
    return add_seconds(
        F.lit(SERIAL_EPOCH), F.when(in_range, F.round(days * DAY).cast("long"))
    )


def parse_serial_time(text: ColumnLike) -> Column:
    """Parse a spreadsheet serial date, requiring five integer digits to distinguish it from other numbers."""
    return F.when(matches(text, r"\d{5}(\.\d+)?"), serial_to_timestamp(text))


def parse_utc_instant(text: ColumnLike) -> Column:
    """Parse an ISO timestamp ending in Z or an offset and convert it to UTC, truncated to microseconds."""
    instant = _cast_if_matches(
        text,
        rf"{_ISO_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)",
        "timestamp_ltz",
    )
    return literal(datetime(1970, 1, 1)) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(instant)


def parse_twelve_hour_time(text: ColumnLike, pattern: str) -> Column:
    """Parse a 12-hour timestamp; ``pattern`` must capture day, month, year, hour, the rest of the time and A or P."""
    hour = F.regexp_extract(text, pattern, 4).try_cast("int")
    is_pm = F.upper(F.regexp_extract(text, pattern, 6)) == "P"
    base_timestamp = _reformat_if_matches(text, pattern, "$3-$2-$1 0$5").try_cast(
        "timestamp_ntz"
    )
    hour_24 = F.when(hour.between(1, 12), hour % 12 + F.when(is_pm, 12).otherwise(0))
    return add_seconds(base_timestamp, hour_24 * HOUR)


def _parse_month_name_date(text: ColumnLike) -> Column:
    """Convert dd-MON-yy to a year-first date string, assuming the year is 20yy."""
    month = F.array_position(
        F.lit(MONTH_ABBREVIATIONS), F.upper(F.substring(text, 4, 3))
    )
    iso = F.format_string(
        "20%s-%d-%s", F.substring(text, 8, 2), month, F.substring(text, 1, 2)
    )
    return F.when(matches(text, r"\d\d-[A-Za-z]{3}-\d\d"), iso)


def standardize_timestamp(text: ColumnLike) -> Column:
    """Parse a timestamp in any supported format.

    Supports year-first and day-first dates with an optional time, day-first timestamps with a
    Spanish or English a.m./p.m. marker, dates with a month abbreviation and spreadsheet serial dates.
    """
    time_pattern = rf"(?:(?: +|T)(\d\d?{_MINUTES_SECONDS}))?"
    am_pm_pattern = rf"{_DAY_FIRST_DATE}(?: +|T)(\d\d?)({_MINUTES_SECONDS}) *([AaPp])\.?[ \xa0]*[Mm]\.?"
    iso = F.coalesce(
        _reformat_if_matches(text, rf"({_YEAR}-\d\d?-\d\d?){time_pattern}", "$1 $2"),
        _reformat_if_matches(text, _DAY_FIRST_DATE + time_pattern, "$3-$2-$1 $4"),
        _parse_month_name_date(text),
    )
    return F.coalesce(
        iso.try_cast("timestamp_ntz"),
        parse_twelve_hour_time(text, am_pm_pattern),
        parse_serial_time(text),
    )
