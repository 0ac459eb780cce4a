"""First-contact resolution: a contact is resolved at a horizon if the caller makes no repeat contact within it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.functions.columns import filled, is_true, recode
from deskmill.functions.identifiers import normalize_phone, extract_seat_id
from deskmill.functions.text import is_blank, match_key
from deskmill.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    to_period,
    to_origin_seconds,
    within,
)
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.loads import make_reload_predicate
from deskmill.operators.quality import check_schema, require_no_violations
from deskmill.operators.windows import with_neighbour_times
from deskmill.periods import ALL_PERIODS, first_day, resolve_reload_period
from deskmill.plans import closing
from deskmill.plans.traffic.feeds import (
    CLOSE_DAY,
    is_answered,
    is_inbound_call,
    is_inbound_chat,
    queue,
    service,
)
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

HORIZONS = (
    HALF_HOUR,
    *(hours * HOUR for hours in (1, 2, 3, 4, 6, 8, 10, 12, 24, 48, 72)),
    7 * DAY,
    15 * DAY,
)
RATE_HORIZONS = {"rate_30m": HALF_HOUR, "rate_24h": DAY, "rate_7d": 7 * DAY}

# The services that are measured on each channel.
CALL_SERVICES = ("TRIADAS", "CARTERIZADOS", "USUARIOS")
CHAT_SERVICES = ("TRIADAS", "CARTERIZADOS")

TABLE = "first_contact_resolution"
TABLE_SCHEMA = """
    line_no bigint, channel string, service string, agent_start_at timestamp_ntz, next_at timestamp_ntz,
    flags array<int>, broken_seconds int, caller string, seat_id string, period int"""


def _gap(time_col: str) -> Column:
    """Return the seconds until the next contact, with both timestamps truncated to whole seconds."""
    return to_origin_seconds("next_at") - to_origin_seconds(time_col)


def with_recontact_flags(
    contacts: DataFrame, time_col: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Use ``next_at`` to add ``flags`` (1 if resolved, per horizon) and the shortest horizon with a repeat contact."""
    recontact_conditions = [F.col("_gap") <= horizon for horizon in horizons]
    flags = F.array(
        *(
            F.when(has_recontact, 0).otherwise(1)
            for has_recontact in recontact_conditions
        )
    )
    resolution_columns = {
        "flags": flags,
        "broken_seconds": recode(zip(recontact_conditions, horizons, strict=True)),
    }
    return (
        contacts.withColumn("_gap", _gap(time_col))
        .withColumns(resolution_columns)
        .drop("_gap")
    )


def flag_contacts(traffic: DataFrame) -> DataFrame:
    """Add resolution flags to answered calls and chats of measured services. Callers without a number count as one caller."""
    channel = recode(
        [
            (is_inbound_call() & F.col("service").isin(*CALL_SERVICES), "LLAMADAS"),
            (is_inbound_chat() & F.col("service").isin(*CHAT_SERVICES), "WHATSAPP"),
        ]
    )
    answered = traffic.where(is_answered() & filled("agent_start_at")).drop("service")
    contacts = (
        with_non_null_columns(answered, service=service())
        .select(
            "line_no",
            channel.alias("channel"),
            "service",
            "agent_start_at",
            match_key(normalize_phone("phone")).alias("caller"),
            extract_seat_id().alias("seat_id"),
        )
        .where(filled("channel"))
    )
    sequenced = with_neighbour_times(
        contacts, ["caller", "channel", "service"], "agent_start_at", "line_no"
    )
    flagged = with_recontact_flags(sequenced.drop("previous_at"), "agent_start_at")
    return flagged.withColumn("period", to_period("agent_start_at"))


def load_first_contact_resolution(
    landing: Landing,
    warehouse: Warehouse,
    *,
    period: int | None = None,
    validate_only: bool = False
) -> Report:
    """Overwrite the resolution flags from ``period`` onward (default: this month, plus last month through day 4)."""
    period = resolve_reload_period(period, CLOSE_DAY)
    landing.check("traffic")
    return store_resolution(landing.read("traffic"), warehouse, period, validate_only)


def store_resolution(
    traffic: DataFrame, warehouse: Warehouse, period: int, validate_only: bool = False
) -> Report:
    """Compute resolution flags for raw or stored traffic and overwrite the partitions from ``period`` onward."""
    table = warehouse.table(TABLE, "period")
    flagged = flag_contacts(traffic.where(within("agent_start_at", first_day(period))))
    check_schema(
        table.read(like=flagged).schema, StructType.fromDDL(TABLE_SCHEMA), TABLE
    )
    draft = None if validate_only else table.stage(flagged, laid_out=True)
    result = draft.read() if draft else flagged
    is_incomplete = (
        F.isnull("channel") | F.isnull("flags") | F.exists("flags", F.isnull)
    )
    require_no_violations(
        result.where(is_incomplete).select("line_no"),
        "contacts lack a channel or a flag",
    )
    if draft:
        table.publish(draft, make_reload_predicate(period))
    return log_report(
        "first_contact_resolution", period=period, contacts=result.count()
    )


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and a reload, then return each contact's resolution flags for all fourteen horizons."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for period in (ALL_PERIODS, closing.REOPENED_PERIOD):
        load_first_contact_resolution(landing, warehouse, period=period)
    return warehouse.table(TABLE).read().drop("caller", "seat_id", "period")


def resolution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution rates at three horizons per month, queue and seat, with subtotals."""
    traffic = (
        Landing(spark, data_dir)
        .read("traffic")
        .where(filled("agent_start_at", "pcrc", "login_id"))
    )
    contacts = traffic.where(is_answered() & ~is_blank("phone")).select(
        "line_no",
        "agent_start_at",
        "media",
        normalize_phone("phone").alias("caller"),
        queue().alias("queue"),
        extract_seat_id().alias("seat_id"),
    )
    sequenced = with_neighbour_times(
        contacts, ["caller", "media", "queue"], "agent_start_at", "line_no"
    )
    resolved_counts = (
        F.count_if(~is_true(F.col("gap") <= seconds)).alias(name)
        for name, seconds in RATE_HORIZONS.items()
    )
    seat_counts = (
        sequenced.withColumn("gap", _gap("agent_start_at"))
        .groupBy(to_period("agent_start_at").alias("period"), "queue", "seat_id")
        .agg(F.count("*").alias("contacts"), *resolved_counts)
    )
    rates = ((F.sum(name) / F.sum("contacts")).alias(name) for name in RATE_HORIZONS)
    totals = seat_counts.rollup("period", "queue", "seat_id").agg(
        F.sum("contacts").alias("contacts"), *rates
    )
    return totals.where(filled("period"))
