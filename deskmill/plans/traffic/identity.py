"""Customer identity resolution for contacts where the caller did not enter a tax id."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmill.functions.columns import filled, recode
from deskmill.functions.identifiers import keyed_customer_id, normalize_phone
from deskmill.functions.parsing import parse_period
from deskmill.functions.text import is_blank
from deskmill.functions.times import date_of
from deskmill.operators.aggregates import build_unambiguous_mapping
from deskmill.operators.filters import with_non_null_columns
from deskmill.operators.joins import lookup
from deskmill.operators.shares import SHARE_COLUMN, Shares
from deskmill.plans.customers.contacts import extract_phone_numbers
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

REGISTERS = ("contact", "mobile", "fixed")
LINE_REGISTERS = {"MOVIL": "mobile", "FIJO": "fixed"}


def get_line_owners(installed_base: DataFrame) -> DataFrame:
    """Return each installed line's ``number`` with its customer id in the ``mobile`` or ``fixed`` column."""
    owner_cols = (
        F.when(F.col("kind") == kind, F.col("id")).alias(name)
        for kind, name in LINE_REGISTERS.items()
    )
    return installed_base.withColumn("id", keyed_customer_id()).select(
        F.col("phone").alias("number"), *owner_cols
    )


def get_number_owners(contacts: DataFrame, line_owners: DataFrame) -> DataFrame:
    """Return the max customer id per ``number`` from each source: authorised contacts, mobile lines and fixed lines."""
    contact_numbers = extract_phone_numbers(contacts).select(
        "number", keyed_customer_id().alias("contact")
    )
    combined = contact_numbers.unionByName(line_owners, allowMissingColumns=True)
    return combined.groupBy("number").agg(
        *(F.max(name).alias(name) for name in REGISTERS)
    )


def _caller_keys() -> dict[str, Column]:
    return {
        "customer_id": keyed_customer_id(),
        "_number": normalize_phone("phone"),
        "_day": date_of("start_at"),
    }


def aggregate_caller_evidence(traffic: DataFrame) -> DataFrame:
    """Return the max and min entered customer id, and whether any is null, per ``period``, ``number`` and ``day``."""
    callers = traffic.where(~is_blank("phone")).withColumns(_caller_keys())
    group_keys = (
        parse_period("period").alias("period"),
        F.col("_number").alias("number"),
        F.col("_day").alias("day"),
    )
    return callers.groupBy(*group_keys).agg(
        F.max("customer_id").alias("greatest"),
        F.min("customer_id").alias("least"),
        F.bool_or(F.isnull("customer_id")).alias("has_gap"),
    )


def _infer_customer_ids(evidence: DataFrame, owners: DataFrame) -> DataFrame:
    """Infer a ``customer_id`` and its ``source`` for each number and day that has a contact with no id.

    There is one row per number and day, so window partitions are bounded by the day count, even for a hot key
    such as a switchboard. ``evidence`` is similarly bounded, so all steps can share one shuffle by number.
    """
    partitioned = evidence.withColumnsRenamed(
        {"number": "_number", "day": "_day"}
    ).repartition("_number")
    daily_ids = partitioned.groupBy("_number", "_day").agg(
        F.max("greatest").alias("same_day"),
        F.min("least").alias("least"),
        F.bool_or("has_gap").alias("has_gap"),
    )
    window = Window.partitionBy("_number")
    id_ranges = daily_ids.withColumns(
        {
            "greatest": F.max("same_day").over(window),
            "least": F.min("least").over(window),
        }
    )
    ids_by_source = {
        "contact": F.col("contact"),
        "same_day": F.when(filled("_day"), F.col("same_day")),
        "unique": F.when(F.col("least") == F.col("greatest"), F.col("greatest")),
        "any": F.col("greatest"),
        "mobile": F.col("mobile"),
        "fixed": F.col("fixed"),
    }
    candidates = id_ranges.where("has_gap").join(
        owners.withColumnRenamed("number", "_number"), "_number", "left"
    )
    return candidates.select(
        "_number",
        "_day",
        F.coalesce(*ids_by_source.values()).alias("customer_id"),
        recode(
            (candidate_id.isNotNull(), source)
            for source, candidate_id in ids_by_source.items()
        ).alias("source"),
    )


def resolve_identity(
    traffic: DataFrame, evidence: DataFrame, owners: DataFrame
) -> DataFrame:
    """Add ``customer_id`` and its ``source`` to each contact.

    In priority order: the id the caller entered; an authorised contact with that number; ids entered from that
    number on the same day, then on any day (see ``aggregate_caller_evidence``); the owner of the mobile or
    fixed line. Only contacts with a phone number and no id are shuffled.
    """
    inferred_ids = _infer_customer_ids(evidence, owners)
    contacts = traffic.withColumns(_caller_keys())
    needs_lookup = F.isnull("customer_id") & ~is_blank("phone")
    passthrough = contacts.where(~needs_lookup).withColumn(
        "source", F.when(filled("customer_id"), "own")
    )
    enriched = lookup(
        contacts.where(needs_lookup).drop("customer_id"),
        inferred_ids,
        ["_number", "_day"],
        null_safe=True,
    )
    return passthrough.unionByName(enriched).drop("_number", "_day")


def repartition_and_identify(
    traffic: DataFrame, partitioner: Shares, resolve: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Repartition contacts and add the ``customer_id`` and ``id_source`` from ``resolve`` within each partition.

    ``resolve`` receives one unidentified contact per number and day. The second returned DataFrame lists the
    customers and days in each partition without scanning the repartitioned rows.
    """
    entered_id = keyed_customer_id()
    lookup_keys = {
        "phone": F.when(entered_id.isNull(), F.col("phone")),
        "start_at": date_of("start_at"),
    }
    unidentified = partitioner.ask(
        traffic.where(entered_id.isNull()), lookup_keys
    ).withColumn("tax_id", F.lit(None).cast("string"))
    inferred_ids = materialize(resolve(unidentified).drop("tax_id")).where(
        filled("customer_id")
    )
    id_cols = {
        "customer_id": F.coalesce(entered_id, "customer_id"),
        "id_source": F.nvl2(entered_id, F.lit("own"), "id_source"),
    }
    identified = partitioner.answer(
        partitioner.deal(traffic), inferred_ids, lookup_keys
    ).withColumns(id_cols)
    customer_days = traffic.select(
        SHARE_COLUMN,
        entered_id.alias("customer_id"),
        lookup_keys["start_at"].alias("start_at"),
    )
    return identified, customer_days.union(
        inferred_ids.select(F.explode(SHARE_COLUMN), "customer_id", "start_at")
    )


def caller_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's customer id, using six fallback sources when the caller did not enter one."""
    landing = Landing(spark, data_dir)
    traffic = landing.read("traffic")
    owners = get_number_owners(
        landing.sheet("contactos"), get_line_owners(landing.read("installed_base"))
    )
    return resolve_identity(traffic, aggregate_caller_evidence(traffic), owners).select(
        "line_no", "customer_id", "source"
    )


def unambiguous_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone numbers that map to exactly one entered customer id, with their occurrence counts."""
    traffic = Landing(spark, data_dir).read("traffic").where(~is_blank("phone"))
    identified = with_non_null_columns(
        traffic, number=normalize_phone("phone"), customer_id=keyed_customer_id()
    )
    return build_unambiguous_mapping(identified, "number", "customer_id")
