"""Daily traffic load: transform seven raw call and chat feeds into eight enriched reporting tables."""

from collections import Counter
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, map_values
from deskmill.functions.identifiers import (
    NUMBER_LENGTH,
    normalize_phone,
    extract_seat_id,
)
from deskmill.functions.parsing import parse_period
from deskmill.functions.text import blank_to_null
from deskmill.functions.times import (
    bucket_label,
    classify_opening_hours,
    date_of,
    reporting_half_hour,
    within,
)
from deskmill.operators.bloom import apply_bloom_filter
from deskmill.operators.joins import Lookup
from deskmill.operators.loads import make_reload_predicate
from deskmill.operators.shares import SHARE_COLUMN, Shares
from deskmill.periods import ALL_PERIODS, resolve_reload_period
from deskmill.plans import closing
from deskmill.plans.calendar import load_working_calendar
from deskmill.plans.traffic.arrivals import (
    expected_feed,
    is_recent,
    report_stale_feeds,
    require_feeds,
    collect_feed_stats,
)
from deskmill.plans.traffic.feeds import ANSWERED, CLOSE_DAY, route_traffic, service
from deskmill.plans.traffic.identity import (
    repartition_and_identify,
    get_number_owners,
    resolve_identity,
)
from deskmill.plans.traffic.memory import RELEASE, CallerState
from deskmill.plans.traffic.segments import build_segment_enricher
from deskmill.plans.workforce.seats import join_seat_snapshot
from deskmill.running import Report, log, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.sources.ledger import PendingFiles
from deskmill.tables.warehouse import StagedChanges, Draft, Table, Warehouse

TARGETS = (
    "INBOUND",
    "CHAT",
    "ABANDONO",
    "TRANSFER",
    "OUTBOUND",
    "CLEARED",
    "CALLBACK",
    "CROSS_INBOUND",
)
TABLES = {target: f"traffic_{target.lower()}" for target in TARGETS}
# Catch-all table for undeclared feeds, so that no contacts are dropped.
OTHER_FEEDS_TABLE = "traffic_other"
ALL_TABLES = (*TABLES.values(), OTHER_FEEDS_TABLE)
QUARANTINE_TABLE = "traffic_quarantine"
# Tables that hold contacts answered by an agent.
ANSWERED_TABLES = (TABLES["INBOUND"], TABLES["CHAT"])


def _number() -> Column:
    """Return the other party's normalized phone number. The dialler pads numbers and may leave ``phone`` blank."""
    dialled_number = normalize_phone(
        F.coalesce(blank_to_null("phone"), blank_to_null("ani"))
    )
    is_outbound = F.col("feed") == "OUTBOUND"
    return F.when(is_outbound, F.substring(dialled_number, 1, NUMBER_LENGTH)).otherwise(
        normalize_phone("phone")
    )


def identify_callers(
    contacts: DataFrame,
    evidence: DataFrame,
    history: DataFrame,
    authorised_contacts: DataFrame,
    line_owners: DataFrame,
) -> DataFrame:
    """Add ``customer_id`` and ``id_source`` using the full history, Bloom-filtered to unresolved numbers before the shuffle."""
    unresolved = evidence.where("has_gap")
    relevant_history = apply_bloom_filter(
        history.where(filled("greatest")), unresolved, ["number"]
    )
    all_evidence = evidence.unionByName(
        relevant_history.withColumn("has_gap", F.lit(False))
    )
    owners = get_number_owners(
        authorised_contacts, apply_bloom_filter(line_owners, unresolved, ["number"])
    )
    return resolve_identity(contacts, all_evidence, owners).withColumnRenamed(
        "source", "id_source"
    )


def build_traffic_enricher(
    landing: Landing, since: date | None = None
) -> Callable[[DataFrame, Lookup, Lookup], DataFrame]:
    """Build a transform that adds segments, number, service, time buckets and that day's employee to identified contacts.

    Pass ``since`` to prune older seat and portfolio snapshots; no contact may predate it. The transform takes the
    contacts and two lookup functions: one for joins on the customer and one for joins on keys from the raw rows.
    """
    portfolio = landing.read("portfolio_snapshots")
    with_segments = build_segment_enricher(
        F.col("customer_id"), portfolio, landing.sheet("contactos"), since
    )
    seat_days = landing.read("seat_days").where(within("snapshot_date", since))
    handled_by_agent = F.col("feed").isin(ANSWERED, "CROSS_INBOUND")
    contact_at = F.when(handled_by_agent, F.col("agent_start_at")).otherwise(
        F.col("start_at")
    )
    derived_columns = {
        "number": _number(),
        "service": service(),
        "contact_date": date_of("contact_at"),
        "hour_bucket": bucket_label(F.hour("contact_at") * 60, 60),
        "half_hour_bucket": bucket_label(reporting_half_hour("contact_at"), 30),
        "hours_band": classify_opening_hours(
            "contact_at",
            F.hour("contact_at"),
            load_working_calendar(landing).is_holiday,
        ),
        "period": parse_period("period"),
    }

    def enrich(
        identified: DataFrame, customer_lookup: Lookup, raw_key_lookup: Lookup
    ) -> DataFrame:
        segmented = with_segments(identified, customer_lookup, raw_key_lookup)
        enriched = segmented.withColumn("contact_at", contact_at).withColumns(
            derived_columns
        )
        contact_date = date_of(contact_at)
        return join_seat_snapshot(
            enriched,
            seat_days,
            extract_seat_id(),
            contact_date,
            "employee_id",
            join=raw_key_lookup,
        )

    return enrich


def _scan_arrivals(
    memory: CallerState, landing: Landing, as_of: date
) -> tuple[PendingFiles, DataFrame, list[Row]]:
    """Return the pending traffic files, their routed rows, and validation and reporting stats from a single scan."""
    pending_files = memory.arrivals(landing, "traffic")
    routed = route_traffic(pending_files.landing.read("traffic"))
    feed_stats = collect_feed_stats(
        routed,
        new=F.count_if(within("line_no", memory.next_line) & F.isnull("problem")),
        rejected=F.count_if(filled("problem") & memory.is_news()),
        recent=F.count_if(is_recent(as_of)),
        last_line=F.max("line_no"),
        first_day=F.min(date_of(F.least("start_at", "agent_start_at"))),
    )
    return pending_files, routed, feed_stats


def _count_late_rows(memory: CallerState, census: list[Row]) -> dict[int, int]:
    new_row_counts = sum((Counter({row.period: row.new}) for row in census), Counter())
    if late_counts := memory.late_rows(new_row_counts):
        log.warning(
            "closed months have late traffic rows, which are not stored until they are reloaded: %s",
            late_counts,
        )
    return late_counts


def _stage_quarantine(
    memory: CallerState, routed: DataFrame, expected: int
) -> StagedChanges:
    table = memory.warehouse.table(QUARANTINE_TABLE, "month")
    rejected = routed.where(memory.is_news() & filled("problem")).withColumn(
        "month", parse_period("period")
    )
    return {
        table: (
            (
                table.stage(rejected)
                if expected
                else Draft(table.warehouse, rejected.schema, [])
            ),
            memory.renews,
        )
    }


def _plan_partitions(spark: SparkSession, census: list[Row]) -> Shares:
    """Plan partitions that co-locate rows by month and feed, so the tables can be written without another shuffle."""
    group_sizes = {f"{row.period:06d}{row.feed or ''}": row.loadable for row in census}
    return Shares.of_groups(
        spark,
        F.concat_ws("", "period", expected_feed()),
        dict(sorted(group_sizes.items())),
        "line_no",
    )


def _stage_contacts(
    memory: CallerState,
    landing: Landing,
    routed: DataFrame,
    deliveries: PendingFiles,
    census: list[Row],
    late: dict,
) -> StagedChanges:
    """Merge new data into the caller state, then stage the reloaded months of all traffic tables in one pass."""
    last_line = max(
        (row.last_line for row in census if row.last_line is not None), default=None
    )
    reload_stats = [
        row for row in census if row.loadable and row.period >= memory.period
    ]
    since = min(filter(None, (row.first_day for row in reload_stats)), default=None)
    (evidence, evidence_changes), (line_owners, owner_changes), enrich = (
        run_concurrently(
            landing.spark,
            lambda: memory.fold_traffic(
                routed.where(memory.is_news()), last_line, late
            ),
            lambda: memory.fold_lines(deliveries),
            lambda: build_traffic_enricher(landing, since),
        )
    )
    rows_to_load = routed.where(
        F.isnull("problem") & (F.col("period") >= f"{memory.period:06d}")
    ).drop("problem")
    id_sources = (
        evidence,
        memory.earlier_evidence(evidence),
        landing.sheet("contactos"),
        line_owners,
    )
    partition_plan = _plan_partitions(landing.spark, reload_stats)
    assigned = partition_plan.assign(rows_to_load)
    identified, customers = repartition_and_identify(
        assigned, partition_plan, lambda df: identify_callers(df, *id_sources)
    )
    contacts = enrich(
        identified,
        partition_plan.lookup_for(customers),
        partition_plan.lookup_for(assigned),
    ).drop(SHARE_COLUMN)
    table_name = F.coalesce(map_values("target", TABLES), F.lit(OTHER_FEEDS_TABLE))
    drafts = memory.warehouse.route_rows(
        contacts, table_name, ALL_TABLES, "period", laid_out=True
    )
    traffic_changes = {
        table: (draft, make_reload_predicate(memory.period))
        for table, draft in drafts.items()
    }
    return traffic_changes | evidence_changes | owner_changes


def load_contact_traffic(
    landing: Landing,
    warehouse: Warehouse,
    *,
    period: int | None = None,
    as_of: date | None = None,
    validate_only: bool = False,
    strict: bool = False,
) -> Report:
    """Overwrite all traffic tables together from ``period`` onward (default: this month, plus last month through day 4).

    Rows with an invalid period or no route are quarantined. A feed missing from the reloaded months logs a warning,
    or fails the load if ``strict``. A stale feed, whose data stops before the end of yesterday, only logs a warning.

    Only new files and files containing a reloaded month are read. Late-arriving rows for an earlier month are used
    for caller identification immediately and reported until that month is reloaded. A full load rereads every file.
    """
    as_of = as_of or date.today()
    period = resolve_reload_period(period, CLOSE_DAY, as_of)
    state = CallerState(warehouse, period)
    (traffic_files, routed, feed_stats), installed_base_files, _ = run_concurrently(
        landing.spark,
        lambda: _scan_arrivals(state, landing, as_of),
        lambda: state.arrivals(landing, "installed_base"),
        lambda: landing.check("seat_days", "portfolio_snapshots", sheets=["contactos"]),
    )
    metrics = {
        "period": period,
        "due": sum(
            row.loadable for row in feed_stats if row.loadable and row.period >= period
        ),
        "quarantined": sum(row.rejected for row in feed_stats),
        "stale": report_stale_feeds(
            {row.feed: True for row in feed_stats if row.recent}, as_of
        ),
        "late_rows": _count_late_rows(state, feed_stats),
        **require_feeds(feed_stats, period, strict),
    }
    if validate_only:
        return log_report("contact_traffic", **metrics)

    staged = run_concurrently(
        landing.spark,
        partial(
            _stage_contacts,
            state,
            landing,
            routed,
            installed_base_files,
            feed_stats,
            metrics["late_rows"],
        ),
        partial(_stage_quarantine, state, routed, metrics["quarantined"]),
        partial(state.note_files, "traffic", traffic_files),
        partial(state.note_files, "installed_base", installed_base_files),
    )
    warehouse.publish_together(
        RELEASE,
        {table: change for changes in staged for table, change in changes.items()},
    )
    return log_report("contact_traffic", **metrics)


def get_traffic_tables(
    warehouse: Warehouse, names: tuple[str, ...] = ALL_TABLES
) -> list[Table]:
    """Return the named traffic tables (all by default) as of the last completed load."""
    return list(warehouse.released(RELEASE, names).values())


def read_stored_traffic(
    warehouse: Warehouse, names: tuple[str, ...] = ALL_TABLES
) -> DataFrame:
    """Union the tables from ``get_traffic_tables``; ``target`` identifies each row's source table."""
    return reduce(
        DataFrame.unionByName,
        (table.read() for table in get_traffic_tables(warehouse, names)),
    )


def contact_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reload the reopened periods and return the stored traffic."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for period in (ALL_PERIODS, closing.REOPENED_PERIOD):
        load_contact_traffic(landing, warehouse, period=period)
    columns = [
        "line_no",
        "period",
        "target",
        "number",
        "service",
        "contact_date",
        "employee_id",
    ]
    return read_stored_traffic(warehouse).select(*columns)
