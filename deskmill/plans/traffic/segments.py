"""Enrich contacts with their commercial segment and whether the caller is authorised to act for a customer."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import recode
from deskmill.functions.identifiers import keypad_customer_id
from deskmill.functions.times import date_of, within
from deskmill.operators.history import collect_snapshot_dates, snapshot_date_asof
from deskmill.operators.joins import Lookup, flag_membership, lookup
from deskmill.operators.ranking import keep_last_ingested
from deskmill.plans.customers.contacts import extract_phone_numbers
from deskmill.plans.traffic.feeds import service
from deskmill.sources.landing import Landing

# Pooled desks serve customers outside the portfolio, so their segment is derived from the virtual queue.
POOLED_SERVICE = "TRIADAS"
POOLED_QUEUES = {"TRIADAS_NO_CARTERIZADOS": "PYME", "TRIADAS_MICRO": "MICRO"}
UNKNOWN_POOLED_QUEUE = "REVISAR"


def build_segment_enricher(
    tax_id: Column,
    portfolio: DataFrame,
    authorised_contacts: DataFrame,
    since: date | None = None,
) -> Callable[..., DataFrame]:
    """Build a transform that adds the portfolio ``segment`` as of the contact date, ``queue_segment`` and ``authorised``.

    Pass ``since`` to prune snapshots superseded by that date; no contact may predate it. The transform takes the
    traffic and two lookup functions, for customers and phone numbers. Both default to plain joins.
    """
    snapshot_dates = collect_snapshot_dates(portfolio)
    cutoff_date = max(
        (day for day in snapshot_dates if since and day <= since), default=None
    )
    snapshots = portfolio.where(within("snapshot_date", cutoff_date)).withColumn(
        "customer", keypad_customer_id()
    )
    deduplicated = keep_last_ingested(snapshots, "customer", "snapshot_date")
    join_keys = {
        "customer": keypad_customer_id(tax_id),
        "snapshot_date": snapshot_date_asof(date_of("start_at"), snapshot_dates),
    }
    customers = deduplicated.select(*join_keys, "segment")
    authorised_numbers = extract_phone_numbers(authorised_contacts)
    pooled_segment = recode(
        (
            (F.upper("virtual_queue").contains(name), segment)
            for name, segment in POOLED_QUEUES.items()
        ),
        UNKNOWN_POOLED_QUEUE,
    )
    segment = F.coalesce("segment", F.lit(""))
    segments = {
        "segment": segment,
        "queue_segment": F.when(service() == POOLED_SERVICE, pooled_segment).otherwise(
            segment
        ),
    }

    def with_segments(
        traffic: DataFrame,
        customer_lookup: Lookup = lookup,
        number_lookup: Lookup = lookup,
    ) -> DataFrame:
        segmented = customer_lookup(traffic, customers, join_keys).withColumns(segments)
        return flag_membership(
            segmented,
            authorised_numbers,
            {"number": "ani"},
            "authorised",
            number_lookup,
        )

    return with_segments


def traffic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's point-in-time portfolio segment, queue segment and authorised-caller flag."""
    landing = Landing(spark, data_dir)
    portfolio = landing.read("portfolio_snapshots")
    authorised_contacts = landing.sheet("contactos")
    segmented = landing.read("traffic").transform(
        build_segment_enricher(F.col("tax_id"), portfolio, authorised_contacts)
    )
    return segmented.select("line_no", "segment", "queue_segment", "authorised")
