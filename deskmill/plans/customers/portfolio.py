"""Managed customer portfolio: current staff assignments and their SCD Type 2 history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import recode
from deskmill.functions.identifiers import customer_id
from deskmill.functions.text import trim_to_null
from deskmill.functions.times import within
from deskmill.operators.aggregates import filter_latest_periods, latest_values
from deskmill.operators.comparison import diff_by_key
from deskmill.operators.history import (
    Scd2Config,
    apply_scd2,
    classify_membership,
    merge_scd2,
    collect_snapshot_dates,
)
from deskmill.operators.joins import flag_membership, lookup_first, update_from
from deskmill.operators.quality import find_duplicate_keys, require_no_violations
from deskmill.operators.ranking import keep_last_ingested
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

CURRENT_TABLE = "portfolio_current"
QUARANTINE_TABLE = "portfolio_quarantine"
HISTORY_TABLE = "portfolio_history"
PARITY_TABLE = "portfolio_parity"

# Join keys for each role's name column, as {roster column: portfolio column}.
ROLES = {
    "owner_name": {"seat_id": "owner_seat"},
    "backup_name": {"seat_id": "backup_seat"},
    "third_name": {"seat_id": "third_seat"},
    "supervisor_name": {"agent_tax_id": "supervisor_tax_id"},
}
SCD2_CONFIG = Scd2Config(
    key="customer_id",
    tracked=(
        "segment",
        "sub_segment",
        "owner_seat",
        "owner_name",
        "supervisor_name",
        "premium",
    ),
    overwritten=("premium",),
)
PARITY_COLUMNS = (
    "customer_name",
    "segment",
    "sub_segment",
    "owner_seat",
    "premium",
    "mark",
)
PARITY_TOLERANCES = {"mark": 1}


def deduplicate_customers(portfolio: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the last ingested portfolio row per ``customer_id`` and any ``extra_keys``."""
    return keep_last_ingested(
        portfolio.withColumn("customer_id", customer_id()), "customer_id", *extra_keys
    )


def current_customers(portfolio: DataFrame) -> DataFrame:
    """Return one row per customer from the latest snapshot."""
    return deduplicate_customers(filter_latest_periods(portfolio, "snapshot_date"))


def get_latest_roster(seat_days: DataFrame) -> DataFrame:
    """Return the staff in the latest seat snapshot, normalized to match the portfolio."""
    return filter_latest_periods(seat_days, "snapshot_date").select(
        "line_no",
        trim_to_null("seat_id").alias("seat_id"),
        trim_to_null("agent_tax_id").alias("agent_tax_id"),
        F.upper(trim_to_null("agent_name")).alias("agent_name"),
        trim_to_null("employee_id").alias("owner_employee_id"),
    )


def enrich_roles(snapshot: DataFrame, seat_days: DataFrame) -> DataFrame:
    """Update the four staff names and add the owner's employee ID from matching rows in the latest roster."""
    roster = get_latest_roster(seat_days)
    latest_first = [F.desc("line_no")]
    for name_column, join_keys in ROLES.items():
        snapshot = update_from(
            snapshot, roster, join_keys, latest_first, {name_column: "agent_name"}
        )
    return lookup_first(
        snapshot, roster, ROLES["owner_name"], latest_first, "owner_employee_id"
    )


def check_portfolio(portfolio: DataFrame, seat_days: DataFrame) -> DataFrame:
    """Enrich the latest snapshot with staff details and record each row's first validation failure in ``problem``."""
    snapshot = filter_latest_periods(portfolio, "snapshot_date").withColumns(
        {
            "customer_id": customer_id(),
            "sub_segment": F.replace("sub_segment", F.lit("Triadas"), F.lit("Triada")),
        }
    )
    duplicate_keys = find_duplicate_keys(snapshot, ["customer_id"])
    enriched = flag_membership(
        enrich_roles(snapshot, seat_days), duplicate_keys, ["customer_id"], "repeated"
    )
    problem = recode(
        [
            (F.isnull("customer_id"), "NO_ID"),
            (F.col("repeated"), "DUPLICATE"),
            (F.isnull("owner_employee_id"), "NO_OWNER"),
            (F.isnull("owner_name"), "NO_NAME"),
        ]
    )
    return enriched.withColumn("problem", problem).drop("repeated")


def publish_current_portfolio(
    landing: Landing, warehouse: Warehouse, *, strict: bool = False
) -> Report:
    """Overwrite the current portfolio with valid rows and quarantine the rest; ``strict`` fails on any invalid row."""
    validated = check_portfolio(
        landing.read("portfolio_snapshots"), landing.read("seat_days")
    )
    current = warehouse.table(CURRENT_TABLE)
    quarantine = warehouse.table(QUARANTINE_TABLE)
    route = F.when(F.isnull("problem"), CURRENT_TABLE).otherwise(QUARANTINE_TABLE)
    drafts = warehouse.route_rows(validated, route, [CURRENT_TABLE, QUARANTINE_TABLE])
    invalid_rows = drafts[quarantine].read()
    if strict:
        require_no_violations(
            invalid_rows.select("line_no", "problem"),
            "the portfolio has unassigned or repeated customers",
        )
    quarantine.publish(drafts[quarantine])
    current.publish(drafts[current].without("problem"))
    counts = dict(invalid_rows.groupBy("problem").count().collect())
    return log_report(
        "portfolio_current", published=current.read().count(), quarantined=counts
    )


def portfolio_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest portfolio's published and quarantined rows, with staff details and any validation failure."""
    warehouse = Warehouse.scratch(spark)
    publish_current_portfolio(Landing(spark, data_dir), warehouse)
    published = warehouse.table(CURRENT_TABLE).read()
    quarantined = warehouse.table(QUARANTINE_TABLE).read()
    rows = published.unionByName(quarantined, allowMissingColumns=True)
    return rows.select(
        "line_no", "customer_id", "sub_segment", *ROLES, "owner_employee_id", "problem"
    )


def merge_portfolio_history(
    landing: Landing, warehouse: Warehouse, *, before: date | None = None
) -> Report:
    """Merge snapshots newer than the watermark into the history, and count customer movements in the latest one."""
    table = warehouse.table(HISTORY_TABLE, "closed_in")
    portfolio = landing.read("portfolio_snapshots").where(
        within("snapshot_date", before=before)
    )
    watermark = table.marks().get("applied_through", "")
    dates = [
        day for day in collect_snapshot_dates(portfolio) if day.isoformat() > watermark
    ]
    if dates or not table.exists():
        snapshots = deduplicate_customers(
            portfolio.where(F.col("snapshot_date").isin(dates)), "snapshot_date"
        )
        merge_scd2(
            table,
            snapshots,
            dates,
            SCD2_CONFIG,
            {"applied_through": dates[-1].isoformat()} if dates else None,
        )
    if not dates:
        return log_report("portfolio_history", snapshots=0)
    movements = (
        classify_membership(table.read(), "customer_id", dates[-1])
        .groupBy("movement")
        .count()
    )
    counts = dict.fromkeys(
        ("new", "returning", "changed", "unchanged", "removed"), 0
    ) | dict(movements.collect())
    return log_report("portfolio_history", snapshots=len(dates), **counts)


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 history after loading the earlier snapshots and incrementally merging the latest one."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for latest_date in latest_values(
        landing.read("portfolio_snapshots"), "snapshot_date", 1
    ):
        merge_portfolio_history(landing, warehouse, before=latest_date)
    merge_portfolio_history(landing, warehouse)
    return warehouse.table(HISTORY_TABLE).read().drop("closed_in")


def portfolio_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as new, returning, changed, unchanged or removed as of the latest snapshot."""
    portfolio = Landing(spark, data_dir).read("portfolio_snapshots")
    dates = collect_snapshot_dates(portfolio)
    history = apply_scd2(
        None, deduplicate_customers(portfolio, "snapshot_date"), dates, SCD2_CONFIG
    )
    return classify_membership(history, "customer_id", max(dates, default=date.max))


def save_table_snapshot(
    warehouse: Warehouse, table_name: str, label: str, df: DataFrame
) -> DataFrame:
    """Save a labelled table snapshot for later comparison and return the stored copy."""
    return warehouse.table(f"{table_name}_snapshot_{label}").replace(df).read()


def compare_portfolio_snapshots(landing: Landing, warehouse: Warehouse) -> Report:
    """Save the two latest snapshots as 'base' and 'new', and diff the stored copies by customer."""
    portfolio = landing.read("portfolio_snapshots")
    dates = latest_values(portfolio, "snapshot_date", 2)

    def save_snapshot(label: str, snapshot_dates: list[date]) -> DataFrame:
        customers = deduplicate_customers(
            portfolio.where(F.col("snapshot_date").isin(snapshot_dates))
        )
        return save_table_snapshot(
            warehouse,
            "portfolio",
            label,
            customers.select("customer_id", *PARITY_COLUMNS),
        )

    base, new = run_concurrently(
        landing.spark,
        lambda: save_snapshot("base", dates[1:]),
        lambda: save_snapshot("new", dates[:1]),
    )
    differences = warehouse.table(PARITY_TABLE).replace(
        diff_by_key(base, new, ["customer_id"], PARITY_TOLERANCES)
    )
    group_key = F.when(F.col("kind") == "CHANGED", F.col("column_name")).otherwise(
        F.col("kind")
    )
    counts = dict(differences.read().groupBy(group_key).count().collect())
    base_count = base.count()
    return log_report(
        "snapshot_parity",
        base_rows=base_count,
        new_rows=new.count(),
        shared_keys=base_count - counts.get("ONLY_BASE", 0),
        differences={name: counts.get(name, 0) for name in PARITY_COLUMNS},
    )


def snapshot_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers missing from either of the two latest portfolio snapshots, and the values that differ."""
    warehouse = Warehouse.scratch(spark)
    compare_portfolio_snapshots(Landing(spark, data_dir), warehouse)
    return warehouse.table(PARITY_TABLE).read()
