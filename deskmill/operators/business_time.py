"""Working-day arithmetic, due times and elapsed business minutes.

Each calendar row has a cumulative working-day index, so adding or counting working days takes
only lookups and arithmetic instead of iterating over dates.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, filled, is_true, recode
from deskmill.functions.times import (
    CLOSING_HOUR,
    DAY,
    HOUR,
    MINUTE,
    OPENING_HOUR,
    date_of,
    is_weekend,
    minute_of_day,
    add_seconds,
    time_bucket_index,
)

MINUTES_PER_DAY = 24 * 60

# Annually recurring public holidays, as (month, day).
YEARLY_HOLIDAYS = ((1, 1), (5, 1), (5, 21))


@dataclass(frozen=True)
class WorkingCalendar:
    """Calendar configuration: year range, holidays and business hours in minutes since midnight.

    Timestamps from ``early_start`` onward count without adjustment, while deadlines resume at
    ``opening``. By default, a day therefore has 570 minutes of elapsed time but counts 540 minutes
    toward a deadline.
    """

    first_year: int = 2021
    last_year: int = 2033
    yearly_holidays: tuple[tuple[int, int], ...] = YEARLY_HOLIDAYS
    holidays: tuple[date, ...] = ()
    early_start: int = 8 * 60 + 30
    opening: int = OPENING_HOUR * 60
    closing: int = CLOSING_HOUR * 60

    def covers(self, timestamp: ColumnLike) -> Column:
        """Return whether a timestamp is within the calendar's year range, or false if it is null."""
        return is_true(F.year(timestamp).between(self.first_year, self.last_year))

    def is_holiday(self, day: ColumnLike) -> Column:
        month_and_day = F.month(day) * 100 + F.dayofmonth(day)
        is_yearly = month_and_day.isin(
            [month * 100 + day_of_month for month, day_of_month in self.yearly_holidays]
        )
        return is_yearly | date_of(day).isin(list(self.holidays))

    def is_working_day(self, day: Column) -> Column:
        return ~is_weekend(day) & ~self.is_holiday(day)


def build_business_calendar(
    spark: SparkSession, calendar: WorkingCalendar
) -> DataFrame:
    """Return one row per ``day`` with ``working``, a cumulative ``working_index`` and ``next_working_day``.

    The range is padded by a year on each side for adjusted or due times that fall outside it. The
    index is the cumulative weekday count minus weekday holidays, which avoids a window function.
    """
    years = range(calendar.first_year - 1, calendar.last_year + 2)
    start = date(years[0], 1, 1)
    end = date(years[-1], 12, 31)
    holidays = {
        date(year, *day) for year in years for day in calendar.yearly_holidays
    } | set(calendar.holidays)
    weekday_holidays = F.lit(
        [
            day.isoformat()
            for day in sorted(holidays)
            if day >= start and day.weekday() < 5
        ]
    )

    day = F.col("day")
    monday_offset = F.col("id") + start.weekday()
    weekday_count = (
        F.floor(monday_offset / 7) * 5
        + F.least(monday_offset % 7 + 1, F.lit(5))
        - min(start.weekday(), 5)
    )
    holiday_count = F.size(
        F.filter(weekday_holidays.cast("array<date>"), lambda holiday: holiday <= day)
    )

    def find_next_working_day(within_days: int) -> Column:
        return F.get(
            F.filter(F.sequence(day + 1, day + within_days), calendar.is_working_day), 0
        )

    days_df = spark.range((end - start).days + 1, numPartitions=1)
    return days_df.withColumn(
        "day", F.date_add(F.lit(start), F.col("id").cast("int"))
    ).select(
        "day",
        calendar.is_working_day(day).alias("working"),
        (weekday_count - holiday_count).cast("int").alias("working_index"),
        # The full-year search runs only if none of the next four days is a working day.
        F.coalesce(find_next_working_day(4), find_next_working_day(366)).alias(
            "next_working_day"
        ),
    )


def _business_time_columns(
    prefix: str, timestamp: Column, index: Column, rolls_over: Column
) -> dict[str, Column]:
    return {
        f"{prefix}_at": timestamp,
        f"{prefix}_index": index + rolls_over.cast("int"),
    }


class BusinessTime:
    """Business-time operations on DataFrames. Times outside the calendar raise instead of returning null.

    A business timestamp is a pair of columns: ``<prefix>_at``, a timestamp on a working day, and
    ``<prefix>_index``, its working-day index. Storing the index avoids another calendar lookup.
    The calendar has at most 366 rows per year regardless of data volume, so it is always broadcast.
    """

    def __init__(self, spark: SparkSession, calendar: WorkingCalendar | None = None):
        self.calendar = config = calendar or WorkingCalendar()
        days_df = build_business_calendar(spark, config).select(
            "day",
            "working",
            F.col("working_index").alias("index"),
            add_seconds("day", config.early_start * MINUTE).alias("early_start"),
            add_seconds("day", config.opening * MINUTE).alias("opening"),
            add_seconds("day", config.closing * MINUTE).alias("closing"),
            add_seconds("next_working_day", config.opening * MINUTE).alias(
                "next_opening"
            ),
            add_seconds("next_working_day", config.closing * MINUTE).alias(
                "next_closing"
            ),
        )
        self._by_day = days_df.select("day", F.struct("*")).toDF("_key", "_day")
        self._by_index = (
            days_df.where("working")
            .select("index", F.struct("day", "opening"))
            .toDF("_key", "_day")
        )

    @staticmethod
    def _looked_up(
        df: DataFrame,
        days_df: DataFrame,
        join_key: Column,
        columns: Mapping[str, Column],
    ) -> DataFrame:
        """Join the calendar on ``join_key`` and add columns derived from the matching ``_day`` struct."""
        joined_df = df.withColumn("_key", join_key).join(
            F.broadcast(days_df), "_key", "left"
        )
        guard = F.when(
            filled("_key") & F.isnull("_day"),
            F.raise_error("a time lies outside the working calendar"),
        )
        guarded_cols = {
            name: guard.otherwise(column) for name, column in columns.items()
        }
        return joined_df.withColumns(guarded_cols).drop("_key", "_day")

    def with_working_index(
        self, df: DataFrame, timestamp: ColumnLike, output_col: str
    ) -> DataFrame:
        """Add the cumulative count of working days up to and including the timestamp's date."""
        return self._looked_up(
            df, self._by_day, date_of(timestamp), {output_col: F.col("_day.index")}
        )

    def add_working_days(
        self, df: DataFrame, timestamp: ColumnLike, num_days: int, output_col: str
    ) -> DataFrame:
        """Add the date that is ``num_days`` working days after the timestamp's date."""
        indexed = self.with_working_index(df, timestamp, output_col)
        return self._looked_up(
            indexed,
            self._by_index,
            F.col(output_col) + num_days,
            {output_col: F.col("_day.day")},
        )

    def snap_business_start(
        self, df: DataFrame, time_col: str, prefix: str
    ) -> DataFrame:
        """Add a business timestamp, rolling times outside business hours forward to the next opening."""
        day, timestamp = F.col("_day"), F.col(time_col)
        rolls_over = ~day["working"] | (timestamp >= day["closing"])
        snapped = recode(
            [
                (rolls_over, day["next_opening"]),
                (timestamp < day["early_start"], day["opening"]),
            ],
            timestamp,
        )
        return self._looked_up(
            df,
            self._by_day,
            date_of(time_col),
            _business_time_columns(prefix, snapped, day["index"], rolls_over),
        )

    def snap_business_end(self, df: DataFrame, time_col: str, prefix: str) -> DataFrame:
        """Add a business timestamp, rolling overnight times back to the previous closing.

        If the result is on a non-working day, it rolls forward to the next working day's closing.
        """
        day = F.col("_day")
        is_early = minute_of_day(time_col) < self.calendar.early_start
        effective_date = date_of(time_col) - F.when(~is_early, 0).when(
            F.weekday(time_col) == 0, 3
        ).otherwise(1)
        snapped = F.when(day["working"], F.least(time_col, day["closing"])).otherwise(
            day["next_closing"]
        )
        return self._looked_up(
            df,
            self._by_day,
            effective_date,
            _business_time_columns(prefix, snapped, day["index"], ~day["working"]),
        )

    def working_due_time(
        self, df: DataFrame, start_prefix: str, hours: Column, prefix: str
    ) -> DataFrame:
        """Add the business timestamp that is ``hours`` business hours after the start.

        Time that exceeds the first day carries over to the next opening. Adding whole working days
        preserves the time of day unless a non-working day is crossed. The remainder is added last.
        """
        start_time = F.col(f"{start_prefix}_at")
        workday_minutes = self.calendar.closing - self.calendar.opening
        minutes = F.floor(hours * 60).cast("int")
        minutes_to_close = self.calendar.closing - minute_of_day(start_time)
        minutes_to_add = F.when(
            minutes > minutes_to_close, minutes - minutes_to_close
        ).otherwise(minutes)
        offsets_df = df.withColumns(
            {"_spills": minutes > minutes_to_close, "_minutes": minutes_to_add}
        )

        rolls_over = F.col("_spills")
        whole_days = (F.col("_minutes") / workday_minutes).cast("int")
        preserves_time = ~rolls_over & (
            F.datediff("_day.day", start_time) == whole_days
        )
        base_time = F.when(
            preserves_time, add_seconds(start_time, whole_days * DAY)
        ).otherwise(F.col("_day.opening"))
        due_time = add_seconds(base_time, F.col("_minutes") % workday_minutes * MINUTE)
        due_cols = _business_time_columns(
            prefix, due_time, F.col(f"{start_prefix}_index") + whole_days, rolls_over
        )
        return self._looked_up(
            offsets_df, self._by_index, due_cols[f"{prefix}_index"], due_cols
        ).drop("_spills", "_minutes")

    def calendar_due_time(
        self, df: DataFrame, start_prefix: str, hours: Column, prefix: str
    ) -> DataFrame:
        """Add a business timestamp ``floor(hours)`` clock hours after the start, rolled forward into business hours."""
        due_df = df.withColumn(
            f"{prefix}_at",
            add_seconds(f"{start_prefix}_at", F.floor(hours).cast("long") * HOUR),
        )
        return self.snap_business_start(due_df, f"{prefix}_at", prefix)

    def business_minutes(
        self, df: DataFrame, start_prefix: str, end_prefix: str, output_col: str
    ) -> DataFrame:
        """Add the business minutes between two business timestamps, clamped to a minimum of zero.

        Elapsed time is split into 24-hour periods. Periods starting on a non-working day are
        subtracted in full; for the rest, only the overnight gap is subtracted. The last gap is added
        back unless the end's time of day is earlier than the start's.
        """
        start_col = f"{start_prefix}_at"
        end_col = f"{end_prefix}_at"
        duration_cols = {
            "_elapsed": time_bucket_index(end_col, MINUTE)
            - time_bucket_index(start_col, MINUTE),
            "_days": F.datediff(end_col, start_col),
        }
        elapsed, days = map(F.col, duration_cols)
        periods = F.floor(elapsed / MINUTES_PER_DAY) + 1
        # The last period starts on the end date, which is a working day, or on the day before.
        workdays = (
            F.col(f"{end_prefix}_index")
            - F.col(f"{start_prefix}_index")
            + (periods - days)
        )
        overnight_gap = MINUTES_PER_DAY - (
            self.calendar.closing - self.calendar.early_start
        )
        excluded = F.when(elapsed < 0, 0).otherwise(
            overnight_gap * workdays + MINUTES_PER_DAY * (periods - workdays)
        )
        correction = F.when(
            add_seconds(start_col, days.cast("long") * DAY) > F.col(end_col), 0
        ).otherwise(overnight_gap)
        minutes = F.when(
            elapsed.isNotNull(), F.greatest(elapsed - excluded + correction, F.lit(0))
        )
        return (
            df.withColumns(duration_cols)
            .withColumn(output_col, minutes)
            .drop(*duration_cols)
        )
