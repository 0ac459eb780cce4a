"""Parse weekly refresh schedules, match runs to schedule slots and detect expected collisions."""

from collections.abc import Mapping
from datetime import date, timedelta
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, is_true, map_values, recode
from deskmill.functions.parsing import HOUR_MINUTE_PATTERN, parse_clock
from deskmill.functions.text import matches
from deskmill.functions.times import (
    DAY,
    MINUTE,
    WEEK,
    format_minute_of_day,
    localize,
    minute_of_day,
    add_seconds,
    to_origin_seconds,
)
from deskmill.operators.aggregates import concat_group, exact_percentiles
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.joins import lookup
from deskmill.operators.quality import collect_rules
from deskmill.plans import closing
from deskmill.plans.refresh.history import (
    COMPLETED,
    REPORT_ZONE,
    SCHEDULED,
    get_latest_polls,
    get_latest_runs,
    run_duration_seconds,
)
from deskmill.sources.landing import Landing

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# The service uses Windows time zone IDs; this maps the ones in use to their IANA names.
WINDOWS_ZONES = {
    "UTC": "UTC",
    "SA Pacific Standard Time": "America/Bogota",
    "Pacific SA Standard Time": "America/Santiago",
    "Romance Standard Time": "Europe/Madrid",
}
UNKNOWN_ZONE = "UNKNOWN ZONE"

# A run matches a slot if it starts less than 5 minutes early and at most 15 minutes late.
MIN_DELAY_SECONDS = -5 * MINUTE + 1
MAX_DELAY_SECONDS = 15 * MINUTE

BLOCK_SECONDS = 15 * MINUTE
BLOCKS_PER_DAY = DAY // BLOCK_SECONDS
MIN_RUN_SECONDS = MINUTE
DEFAULT_RUN_SECONDS = 5 * MINUTE


def build_zone_mapping(
    landing: Landing, overrides: str | None = None
) -> dict[str, str]:
    """Merge the default time zone mapping, the optional ``zones`` feed and ``overrides`` given as ``name=Area/City;...``."""
    zones = dict(WINDOWS_ZONES)
    if landing.has("zones"):
        zones.update(collect_rules(landing.read("zones"), "zones"))
    for entry in filter(str.strip, (overrides or "").split(";")):
        name, _, zone = entry.partition("=")
        zones[name.strip()] = zone.strip()
    if (
        unknown := set(zones.values())
        - set(WINDOWS_ZONES.values())
        - available_timezones()
    ):
        raise ValueError(f"no such time zones: {sorted(unknown)}")
    return zones


def read_schedules(landing: Landing) -> DataFrame:
    return parse_weekly_schedules(
        landing.read("refresh_extracts"), build_zone_mapping(landing)
    )


def parse_weekly_schedules(
    polls: DataFrame, zones: Mapping[str, str] = WINDOWS_ZONES
) -> DataFrame:
    """Parse each dataset's latest schedule into IANA ``zone``, distinct ``weekdays`` (0-based) and ``minutes``, and ``state``."""
    weekdays = F.transform(
        "schedule.days", lambda name: F.array_position(F.lit(WEEKDAYS), name) - 1
    )
    valid_times = F.filter(
        "schedule.times", lambda time: matches(time, HOUR_MINUTE_PATTERN)
    )
    schedules = get_latest_polls(polls).select(
        "workspace_id",
        "dataset_id",
        "extract_no",
        "schedule",
        "schedule.enabled",
        map_values("schedule.zone", zones).alias("zone"),
        F.array_distinct(F.filter(weekdays, lambda weekday: weekday >= 0)).alias(
            "weekdays"
        ),
        F.array_distinct(F.transform(valid_times, parse_clock)).alias("minutes"),
    )
    state_rules = [
        (F.isnull("schedule"), "NO SCHEDULE"),
        (F.isnull("zone"), UNKNOWN_ZONE),
        (
            ~is_true((F.array_size("weekdays") > 0) & (F.array_size("minutes") > 0)),
            "NO SLOTS",
        ),
        (F.col("enabled"), "ACTIVE"),
    ]
    return schedules.withColumn("state", recode(state_rules, "DISABLED")).drop(
        "schedule"
    )


def scheduled_runs(runs: DataFrame) -> DataFrame:
    """Return runs triggered by a schedule, excluding on-demand runs."""
    return runs.where(F.col("refresh_type") == SCHEDULED)


def match_weekly_schedule(runs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return runs that match a schedule slot, adding ``slot_weekday``, ``slot_time`` and ``delay_seconds``.

    Each run is joined to its schedule once and the nearest slot is selected from the schedule's
    arrays, which avoids a join fan-out of one row per slot.
    """
    start_seconds = F.col("started")

    def compute_delay(minute: Column) -> Column:
        return (
            start_seconds - minute * MINUTE - MIN_DELAY_SECONDS
        ) % DAY + MIN_DELAY_SECONDS

    def get_slot_weekday(delay: Column) -> Column:
        return F.floor((start_seconds - delay) % WEEK / DAY)

    def matches_schedule(delay: Column) -> Column:
        return (delay <= MAX_DELAY_SECONDS) & F.array_contains(
            "weekdays", get_slot_weekday(delay)
        )

    def to_sort_key(delay: Column) -> Column:
        return F.struct(F.abs(delay), delay < 0, delay.alias("delay"))

    known_zone_schedules = schedules.where(filled("zone")).select(
        "dataset_id", "zone", "weekdays", "minutes"
    )
    joined = lookup(runs, known_zone_schedules, ["dataset_id"], how="inner")
    localized = with_non_null_columns(
        joined, started=to_origin_seconds(localize("start_utc", F.col("zone")))
    )
    candidate_delays = F.filter(F.transform("minutes", compute_delay), matches_schedule)
    matched = with_non_null_columns(
        localized,
        delay=F.array_min(F.transform(candidate_delays, to_sort_key))["delay"],
    )
    delay = F.col("delay")
    return matched.select(
        *runs.columns,
        (get_slot_weekday(delay) + 1).cast("int").alias("slot_weekday"),
        format_minute_of_day(F.floor((start_seconds - delay) % DAY / MINUTE)).alias(
            "slot_time"
        ),
        delay.cast("int").alias("delay_seconds"),
    )


def schedule_run_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match scheduled runs to their weekly schedule and return each match's slot and start delay."""
    landing = Landing(spark, data_dir)
    runs = scheduled_runs(get_latest_runs(landing.read("refresh_extracts")))
    matched = match_weekly_schedule(runs, read_schedules(landing))
    return matched.select(
        "dataset_id", "run_id", "slot_weekday", "slot_time", "delay_seconds"
    )


def convert_slot_to_zone(
    day: date, weekday: Column, minute: Column, zone: str
) -> Column:
    """Return a slot's timestamp in the week of ``day``, converted from the schedule's time zone to ``zone``."""
    monday = F.lit(day - timedelta(days=day.weekday()))
    return localize(
        add_seconds(monday, weekday * DAY + minute * MINUTE),
        zone,
        from_zone=F.col("zone"),
    )


def explode_active_slots(schedules: DataFrame) -> DataFrame:
    """Explode enabled schedules with a known time zone into one row per ``weekday`` and ``minute``."""
    active = schedules.where(F.col("enabled") & filled("zone"))
    return active.withColumn("weekday", F.explode("weekdays")).withColumn(
        "minute", F.explode("minutes")
    )


def schedule_local_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active slot in both its own time zone and the report time zone, where the weekday may differ."""
    slots = explode_active_slots(read_schedules(Landing(spark, data_dir)))
    localized = slots.withColumn(
        "local",
        convert_slot_to_zone(
            closing.RUN_DAY, F.col("weekday"), F.col("minute"), REPORT_ZONE
        ),
    )
    return localized.select(
        "dataset_id",
        (F.col("weekday") + 1).cast("int").alias("slot_weekday"),
        format_minute_of_day(F.col("minute")).alias("slot_time"),
        (F.weekday("local") + 1).alias("local_weekday"),
        format_minute_of_day(minute_of_day("local")).alias("local_time"),
    )


def compute_occupied_blocks(
    runs: DataFrame, schedules: DataFrame, day: date, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return one row per dataset and 15-minute block of the week (``weekday``, ``block``) in which it is expected to run.

    A slot's duration is estimated as the 90th percentile of its dataset's completed scheduled runs.
    """
    completed = (
        scheduled_runs(runs)
        .where(F.col("status") == COMPLETED)
        .withColumn("seconds", run_duration_seconds())
    )
    p90_durations = exact_percentiles(
        completed, ["dataset_id"], "seconds", {"usual": 0.9}
    )
    duration = F.greatest(
        F.coalesce(F.round("usual").cast("long"), F.lit(DEFAULT_RUN_SECONDS)),
        F.lit(MIN_RUN_SECONDS),
    )
    slots = explode_active_slots(schedules.join(p90_durations, "dataset_id", "left"))
    start = to_origin_seconds(
        convert_slot_to_zone(day, F.col("weekday"), F.col("minute"), zone)
    )
    block_ids = F.sequence(
        F.floor(start / BLOCK_SECONDS),
        F.floor((start + F.least(duration, F.lit(WEEK)) - 1) / BLOCK_SECONDS),
    )
    blocks = slots.select(
        "workspace_id", "dataset_id", F.explode(block_ids).alias("number")
    )
    return blocks.select(
        "workspace_id",
        "dataset_id",
        (F.floor(F.col("number") / BLOCKS_PER_DAY) % 7 + 1)
        .cast("int")
        .alias("weekday"),
        (F.col("number") % BLOCKS_PER_DAY).alias("block"),
    ).distinct()


def _block_start() -> Column:
    return format_minute_of_day(F.col("block") * (BLOCK_SECONDS // MINUTE)).alias(
        "block_start"
    )


def build_occupancy_grid(blocks: DataFrame) -> DataFrame:
    """Count datasets in each of the day's 96 blocks of 15 minutes, pivoted to one column per weekday."""
    all_blocks = blocks.sparkSession.range(BLOCKS_PER_DAY, numPartitions=1).toDF(
        "block"
    )
    weekday_counts = (
        F.count_if(F.col("weekday") == day).alias(name[:3].lower())
        for day, name in enumerate(WEEKDAYS, 1)
    )
    grid = (
        blocks.unionByName(all_blocks, allowMissingColumns=True)
        .groupBy("block")
        .agg(*weekday_counts)
    )
    return grid.select(_block_start(), *grid.columns[1:])


def find_collisions(blocks: DataFrame) -> DataFrame:
    """Return each set of two or more datasets sharing a workspace and 15-minute block, with the affected weekdays."""
    dataset_groups = blocks.groupBy("workspace_id", "weekday", "block").agg(
        concat_group("dataset_id", ["dataset_id"], " | ").alias("dataset_ids"),
        F.count("*").cast("int").alias("datasets"),
    )
    collisions = dataset_groups.where(F.col("datasets") > 1).groupBy(
        "workspace_id", _block_start(), "dataset_ids", "datasets"
    )
    return collisions.agg(F.sort_array(F.collect_list("weekday")).alias("weekdays"))


def _compute_closing_week_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = Landing(spark, data_dir)
    return compute_occupied_blocks(
        get_latest_runs(landing.read("refresh_extracts")),
        read_schedules(landing),
        closing.RUN_DAY,
    )


def schedule_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the datasets expected to refresh in each 15-minute block of the week, in the report time zone."""
    return build_occupancy_grid(_compute_closing_week_blocks(spark, data_dir))


def schedule_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute blocks in which datasets in the same workspace are expected to refresh concurrently."""
    return find_collisions(_compute_closing_week_blocks(spark, data_dir))
