"""Arithmetic and formatting for wall-clock timestamps.

The feeds contain ``timestamp_ntz`` values. ``date_trunc``, ``date_format`` and ``unix_timestamp``
would apply the session time zone and shift timestamps that fall in a daylight-saving gap,
so these helpers use interval arithmetic and are independent of the session time zone.
"""

from collections.abc import Callable
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, all_of, as_column, recode

MINUTE = 60
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

OPENING_HOUR = 9
CLOSING_HOUR = 18

# A Monday earlier than any real timestamp, so offsets are positive and weekly buckets start on Monday.
_ORIGIN = datetime(1, 1, 1)


def literal(value: datetime | date | int | None) -> Column:
    """Create a literal column; unlike ``lit``, this never applies a time zone to dates or timestamps."""
    if not isinstance(value, date):
        return F.lit(value)
    return F.lit(value.isoformat()).cast(
        "timestamp_ntz" if isinstance(value, datetime) else "date"
    )


def within(
    column: ColumnLike,
    since: date | int | None = None,
    before: date | int | None = None,
) -> Column:
    """Build a filter for the half-open range ``[since, before)`` that supports pushdown; None means unbounded."""
    bounds = []
    if since is not None:
        bounds.append(as_column(column) >= literal(since))
    if before is not None:
        bounds.append(as_column(column) < literal(before))
    return all_of(bounds)


def date_of(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast("date")


def to_period(timestamp: ColumnLike) -> Column:
    """Return the month of a date or timestamp as a yyyyMM integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def format_period(timestamp: ColumnLike) -> Column:
    """Format a date or timestamp as the yyyyMM string used in feeds and spreadsheets."""
    return F.lpad(to_period(timestamp).cast("string"), 6, "0")


def following_period(period: ColumnLike) -> Column:
    """Return the month after a yyyyMM period."""
    value = as_column(period)
    return F.when(value % 100 == 12, value - 11 + 100).otherwise(value + 1)


def previous_period(period: ColumnLike) -> Column:
    """Return the month before a yyyyMM period."""
    value = as_column(period)
    return F.when(value % 100 == 1, value + 11 - 100).otherwise(value - 1)


def date_key(timestamp: ColumnLike) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer."""
    return to_period(timestamp) * 100 + F.dayofmonth(timestamp)


def add_seconds(timestamp: ColumnLike, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp; dates are treated as midnight."""
    return (
        as_column(timestamp).cast("timestamp_ntz")
        + F.expr("INTERVAL 1 SECOND") * seconds
    )


def to_origin_seconds(timestamp: ColumnLike) -> Column:
    """Convert a timestamp to seconds since a fixed Monday midnight, truncating fractional seconds."""
    return (as_column(timestamp) - literal(_ORIGIN)).cast("long")


def from_origin_seconds(seconds: Column) -> Column:
    """Convert the result of ``to_origin_seconds`` back to a timestamp."""
    return add_seconds(literal(_ORIGIN), seconds)


def time_bucket_index(timestamp: ColumnLike, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.floor(to_origin_seconds(timestamp) / bucket_seconds)


def floor_time(timestamp: ColumnLike, bucket_seconds: int = 1) -> Column:
    """Round a timestamp down to a multiple of ``bucket_seconds``."""
    return from_origin_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def round_to_second(timestamp: ColumnLike) -> Column:
    """Round a timestamp to the nearest second, rounding half up."""
    return floor_time(as_column(timestamp) + F.expr("INTERVAL 0.5 SECOND"))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def minute_of_day(timestamp: ColumnLike) -> Column:
    """Return the whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def format_minute_of_day(minutes: Column) -> Column:
    """Format minutes since midnight as HH:mm; 24:00 wraps to 00:00."""
    hour, minute = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (F.floor(minutes / 60) % 24, minutes % 60)
    )
    return F.concat(hour, F.lit(":"), minute)


def localize(
    timestamp: ColumnLike, to_zone: Column | str, from_zone: Column | str = "UTC"
) -> Column:
    """Convert a wall-clock timestamp from one time zone to another."""
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), timestamp)


def reporting_half_hour(timestamp: ColumnLike) -> Column:
    """Return the start minute of the half-hour bucket; as in telephony reports, minute 30 is in the first half."""
    return F.hour(timestamp) * 60 + F.when(F.minute(timestamp) > 30, 30).otherwise(0)


def bucket_label(start_minute: Column, bucket_minutes: int) -> Column:
    """Format a fixed-width intraday bucket as a label such as ``10:30:00 - 11:00:00``."""
    boundaries = [
        f"{start // 60 % 24:02d}:{start % 60:02d}:00"
        for start in range(0, DAY // MINUTE + 1, bucket_minutes)
    ]
    labels = F.split(
        F.lit(",".join(f"{start} - {end}" for start, end in pairwise(boundaries))), ","
    )
    return F.get(labels, (start_minute / bucket_minutes).cast("int"))


def is_weekend(day: ColumnLike) -> Column:
    return F.weekday(day) >= 5


def in_opening_hours(hour: Column) -> Column:
    return (hour >= OPENING_HOUR) & (hour < CLOSING_HOUR)


def classify_opening_hours(
    day: ColumnLike, hour: Column, is_holiday: Callable[[ColumnLike], Column]
) -> Column:
    """Classify a date and hour as business hours, out of hours or weekend; holidays are out of hours."""
    return recode(
        [
            (is_holiday(day), "Horario Inhábil"),
            (is_weekend(day), "Fin de semana"),
            (in_opening_hours(hour), "Horario Hábil"),
            (hour.isNotNull(), "Horario Inhábil"),
        ]
    )
