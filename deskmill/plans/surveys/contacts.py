"""Store the first answered contact per connection, bucketed to avoid a shuffle when joining survey answers."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.times import within
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.skew import has_hot_key
from deskmill.plans.traffic.feeds import connection, is_answered
from deskmill.running import Report, log_report
from deskmill.sources.landing import Landing
from deskmill.sources.ledger import skip_older_files
from deskmill.tables.buckets import BucketedTable
from deskmill.tables.warehouse import Draft, Table, Warehouse

LANDED_CONTACTS_TABLE = "survey_landed_contacts"
LOADED_CONTACTS_TABLE = "survey_loaded_contacts"


def deduplicate_by_connection(contacts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the ``line_no`` and ``business_result`` of the first ingested contact for each ``connection``."""
    agg_exprs = F.min("line_no").alias("line_no"), F.min_by(
        "business_result", "line_no"
    ).alias("business_result")
    return contacts.groupBy("connection", *extra_keys).agg(*agg_exprs)


def _filter_answered_with_connection(traffic: DataFrame) -> DataFrame:
    return with_non_null_columns(traffic.where(is_answered()), connection=connection())


def get_first_contacts(traffic: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the first answered contact for each connection, using ``deduplicate_by_connection``."""
    return deduplicate_by_connection(
        _filter_answered_with_connection(traffic), *extra_keys
    )


def _stage_first_contacts(
    contacts: BucketedTable, traffic: DataFrame, *extra_keys: str
) -> Draft:
    """Stage first contacts. Most connections have one contact, so only hot keys are pre-aggregated before bucketing."""
    is_hot_key = has_hot_key(_filter_answered_with_connection(traffic), [connection()])
    pre_aggregated = get_first_contacts(traffic.where(is_hot_key), *extra_keys)
    non_skewed = _filter_answered_with_connection(traffic.where(~is_hot_key)).select(
        pre_aggregated.columns
    )
    return contacts.stage(
        non_skewed.union(pre_aggregated),
        lambda bucketed: deduplicate_by_connection(bucketed, *extra_keys),
    )


def read_unprocessed_traffic(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Validate and read the traffic files that may contain rows not yet processed by ``append_landed_contacts``."""
    next_line = warehouse.table(LANDED_CONTACTS_TABLE).marks().get("next_line")
    pruned_landing = skip_older_files(
        landing, "traffic", "line_no", next_line, warehouse
    )
    pruned_landing.check("traffic")
    return pruned_landing.read("traffic")


def append_landed_contacts(
    traffic: DataFrame, warehouse: Warehouse, buckets: int | None = None
) -> BucketedTable:
    """Append the first contacts from the raw rows ingested since the previous run.

    A connection that reappears in a later batch is stored again, but lookups prefer the row with the lower line number.
    """
    contacts = BucketedTable.of(
        warehouse.table(LANDED_CONTACTS_TABLE), "connection", buckets
    )
    new_traffic = traffic.where(
        within("line_no", contacts.table.marks().get("next_line"))
    )
    last_line = new_traffic.agg(F.max("line_no")).first()[0]
    if last_line is not None or not contacts.table.exists():
        watermarks = {} if last_line is None else {"next_line": last_line + 1}
        contacts.publish(
            _stage_first_contacts(contacts, new_traffic),
            lambda partition: False,
            watermarks,
        )
    return contacts


def compact_survey_contacts(warehouse: Warehouse) -> Report:
    """Compact the contacts appended by the daily merges into one file per bucket and one row per connection."""
    contacts = BucketedTable.of(warehouse.table(LANDED_CONTACTS_TABLE), "connection")
    draft = contacts.stage(deduplicate_by_connection(contacts.table.read()))
    contacts.publish(draft, lambda partition: True, {})
    return log_report("survey_contacts_compaction", connections=draft.count())


def refresh_loaded_contacts(
    traffic_tables: Collection[Table], warehouse: Warehouse
) -> BucketedTable:
    """Recompute first contacts for the monthly partitions changed in any given traffic table since the last refresh."""
    contacts = BucketedTable.of(
        warehouse.table(LOADED_CONTACTS_TABLE, "period"), "connection"
    )
    watermarks = contacts.table.marks()
    changed_months = {
        month
        for table in traffic_tables
        for month in table.partitions_changed_since(watermarks.get(table.name, 0))
    }
    changed_traffic = reduce(
        DataFrame.unionByName,
        (table.read(only=changed_months) for table in traffic_tables),
    )
    versions = {table.name: table.version() for table in traffic_tables}
    contacts.publish(
        _stage_first_contacts(contacts, changed_traffic, "period"),
        lambda month: month in changed_months,
        versions,
    )
    return contacts
