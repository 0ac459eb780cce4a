"""Monthly reporting periods, encoded as yyyyMM integers. Tables are reloaded by period."""

from datetime import date, timedelta

ALL_PERIODS = 0


def period_of_day(day: date) -> int:
    return day.year * 100 + day.month


def validate_period(period: int) -> int:
    """Validate a user-supplied period. A typo such as 2026 would sort before every month and cause a full reload."""
    if period != ALL_PERIODS and not (
        1000 <= period // 100 <= 9999 and 1 <= period % 100 <= 12
    ):
        raise ValueError(
            f"{period} is not a month written yyyyMM; {ALL_PERIODS} stands for all months"
        )
    return period


def first_day(period: int) -> date | None:
    """Return the first day of a period, or None for ``ALL_PERIODS``."""
    return None if period == ALL_PERIODS else date(period // 100, period % 100, 1)


def oldest_open_period(today: date, close_day: int) -> int:
    """Return the oldest period that accepts late-arriving rows: last month through ``close_day``, then this month."""
    if today.day <= close_day:
        return period_of_day(today.replace(day=1) - timedelta(days=1))
    return period_of_day(today)


def resolve_reload_period(
    period: int | None, close_day: int, today: date | None = None
) -> int:
    """Return the first period to reload: ``period`` if given, otherwise today's ``oldest_open_period``."""
    return (
        oldest_open_period(today or date.today(), close_day)
        if period is None
        else validate_period(period)
    )
