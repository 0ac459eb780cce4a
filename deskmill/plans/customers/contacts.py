"""Authorised customer contacts, their phone numbers and their change history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.identifiers import (
    NUMBER_LENGTH,
    keyed_customer_id,
    repair_numeric_id,
    strip_float_suffixes,
)
from deskmill.functions.parsing import parse_day_first_date, parse_flag
from deskmill.functions.text import is_blank, matches, trim_to_null
from deskmill.functions.times import to_period, within
from deskmill.operators.contracts import ColumnSpec, convert_columns, split_rejects
from deskmill.operators.graphs import connected_components
from deskmill.operators.joins import lookup
from deskmill.operators.loads import upsert
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

CONTACTS_TABLE = "contacts"
REJECTS_TABLE = "contact_rejects"
PHONES_TABLE = "contact_phones"
HISTORY_TABLE = "contact_history"

# A number shared by more customers than this is treated as a placeholder, such as an accountant's or 999999999.
MAX_CUSTOMERS_PER_PHONE = 10


def _clean_phone(cell: Column) -> Column:
    return strip_float_suffixes(trim_to_null(cell))


CONTACT_COLUMNS = (
    ColumnSpec("contact_id", clean=trim_to_null),
    ColumnSpec("tax_id", clean=trim_to_null),
    ColumnSpec("name", clean=trim_to_null, width=50),
    ColumnSpec("role", clean=trim_to_null, width=100, on_overflow="cut"),
    ColumnSpec("phone", clean=_clean_phone),
    ColumnSpec("mobile", clean=_clean_phone),
    ColumnSpec("legal_rep", clean=trim_to_null, parse=parse_flag, on_error="null"),
    ColumnSpec("created", clean=trim_to_null, parse=parse_day_first_date),
)


def extract_phone_numbers(contacts: DataFrame) -> DataFrame:
    """Return ``tax_id`` and ``number`` for each non-blank phone or mobile value in the contacts sheet."""
    exploded = contacts.select(
        "tax_id", F.explode(F.array("phone", "mobile")).alias("cell")
    )
    return exploded.select(
        "tax_id", strip_float_suffixes(F.trim("cell")).alias("number")
    ).where(~is_blank("number"))


def distinct_phones(contacts: DataFrame) -> DataFrame:
    """Return the distinct landline and mobile numbers of the loaded contacts as ``phone``."""
    return (
        contacts.select(F.explode(F.array("phone", "mobile")).alias("phone"))
        .dropna()
        .distinct()
    )


def load_contact_directory(landing: Landing, warehouse: Warehouse) -> Report:
    """Overwrite the tables of typed contacts, distinct phone numbers and rejected rows."""
    accepted, rejected = split_rejects(
        convert_columns(landing.sheet("contactos"), CONTACT_COLUMNS)
    )
    contacts, rejects = run_concurrently(
        landing.spark,
        lambda: warehouse.table(CONTACTS_TABLE).replace(accepted).read(),
        lambda: warehouse.table(REJECTS_TABLE).replace(rejected).read(),
    )
    phones = warehouse.table(PHONES_TABLE).replace(distinct_phones(contacts)).read()
    return log_report(
        "contact_directory",
        contacts=contacts.count(),
        phones=phones.count(),
        rejected=rejects.count(),
    )


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the authorised contacts, trimmed and typed, excluding rejected rows."""
    warehouse = Warehouse.scratch(spark)
    load_contact_directory(Landing(spark, data_dir), warehouse)
    return warehouse.table(CONTACTS_TABLE).read()


def phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct landline and mobile numbers of all authorised contacts that pass validation."""
    accepted, _ = split_rejects(
        convert_columns(Landing(spark, data_dir).sheet("contactos"), CONTACT_COLUMNS)
    )
    return distinct_phones(accepted)


def merge_contact_history(
    landing: Landing,
    warehouse: Warehouse,
    *,
    since_line: int | None = None,
    before_line: int | None = None,
) -> Report:
    """Upsert exported contact changes into the history table. The merge key, ``history_id``, is case-sensitive."""
    raw_changes = landing.sheet("cambios", "file_name", "modified_at", "row_no")
    changes = raw_changes.where(within("line_no", since_line, before_line))
    version = landing.sheet_arrival().alias("version")
    latest_record = F.max(
        F.struct(version, "contact_id", "field", "old_value", "new_value", "file_name")
    )
    changes_by_id = changes.where(filled("history_id")).groupBy("history_id")
    first_seen_columns = {
        "first_file": F.min_by("file_name", "line_no"),
        "period": to_period(F.min("modified_at")),
    }
    latest = changes_by_id.agg(
        latest_record.alias("last"),
        *(expr.alias(name) for name, expr in first_seen_columns.items()),
    )
    updates = latest.select(
        "history_id", "last.*", *first_seen_columns
    ).withColumnRenamed("file_name", "last_file")
    table = warehouse.table(HISTORY_TABLE, "period")
    counts = upsert(
        table,
        updates,
        ["history_id"],
        insert_only=list(first_seen_columns),
        version="version",
    )
    return log_report("contact_history_upsert", **counts)


def contact_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier and then the later half of the landed changes and return the contact history."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    midpoint = int(landing.sheet("cambios").agg(F.avg("line_no")).first()[0] or 0)
    merge_contact_history(landing, warehouse, before_line=midpoint)
    merge_contact_history(landing, warehouse, since_line=midpoint)
    history = warehouse.table(HISTORY_TABLE).read()
    return history.select(
        "history_id",
        "contact_id",
        "field",
        "old_value",
        "new_value",
        "first_file",
        "last_file",
    )


def group_by_shared_phones(
    contacts: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_PHONE
) -> DataFrame:
    """Group customers linked by a shared contact number, directly or transitively.

    Each customer gets an edge only to the minimum customer id for that number, which yields the
    same connected components as linking every pair.
    """
    customers = contacts.withColumn("customer_id", keyed_customer_id()).where(
        filled("customer_id")
    )
    exploded = customers.select(
        "customer_id", F.explode(F.array("phone", "mobile")).alias("cell")
    )
    phones = exploded.select("customer_id", repair_numeric_id("cell").alias("number"))
    valid_phones = phones.where(matches("number", rf"\d{{{NUMBER_LENGTH}}}")).distinct()
    phone_stats = valid_phones.groupBy("number").agg(
        F.min("customer_id").alias("anchor"), F.count("*").alias("customers")
    )
    edges = lookup(
        valid_phones,
        phone_stats.where(F.col("customers").between(2, max_customers)),
        ["number"],
        how="inner",
    )
    components = connected_components(edges, "customer_id", "anchor")
    group_sizes = components.groupBy("component").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        customers.select("customer_id")
        .distinct()
        .join(components, F.col("customer_id") == F.col("node"), "left")
    )
    customer_groups = members.select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    return lookup(customer_groups, group_sizes, {"component": "group_id"}).fillna(
        1, ["group_size"]
    )


def customer_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared contact numbers, using each group's minimum customer id as its id."""
    return group_by_shared_phones(Landing(spark, data_dir).sheet("contactos"))
