"""Constants and column expressions for classifying and normalizing telephony feed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import recode
from deskmill.functions.identifiers import subscriber_number
from deskmill.functions.parsing import parse_period
from deskmill.functions.text import blank_to_null

ANSWERED = "ATENDIDA"
ABANDONED = "ABANDONO"
EXPECTED_FEEDS = (
    ANSWERED,
    ABANDONED,
    "TRANSFER",
    "OUTBOUND",
    "CLEARED",
    "CALLBACK",
    "CROSS_INBOUND",
)

# Late records for a month can arrive through this day of the following month.
CLOSE_DAY = 4

# Maps queue name prefixes to services.
SERVICES = {
    "TRIADA": "TRIADAS",
    "RETENCION": "RETENCIONES",
    "PYMES CAR": "CARTERIZADOS",
    "PLAT USUA": "USUARIOS",
}


def is_answered() -> Column:
    return F.col("feed") == ANSWERED


def is_abandoned() -> Column:
    return F.col("feed") == ABANDONED


def is_offered() -> Column:
    """Return whether a contact reached a queue and was either answered or abandoned."""
    return F.col("feed").isin(ANSWERED, ABANDONED)


def is_inbound_call() -> Column:
    return (F.col("media") == "VOICE") & (F.col("interaction_type") == "INBOUND")


def is_inbound_chat() -> Column:
    return (F.col("media") == "CHAT") & (F.col("interaction_type") == "INBOUND_WSP")


def route_traffic(traffic: DataFrame) -> DataFrame:
    """Add each row's ``target`` table and, for rows that cannot be loaded, the rejection reason as ``problem``."""
    answered_target = F.when(is_inbound_call(), "INBOUND").when(
        is_inbound_chat(), "CHAT"
    )
    rejection_reason = recode(
        [
            (parse_period("period").isNull(), "BAD_PERIOD"),
            (F.isnull("target"), "NO_ROUTE"),
        ]
    )
    routed = traffic.withColumn(
        "target", F.when(is_answered(), answered_target).otherwise(F.col("feed"))
    )
    return routed.withColumn("problem", rejection_reason)


def queue() -> Column:
    """Return the service queue name, normalized to uppercase for reporting."""
    return F.upper("pcrc")


def service() -> Column:
    """Return the service a queue belongs to, or null for unmapped queues."""
    return recode(
        (queue().startswith(prefix), name) for prefix, name in SERVICES.items()
    )


def caller_number() -> Column:
    """Return the caller's nine-digit subscriber number, or null if it is withheld or malformed."""
    return subscriber_number(F.trim("phone"))


def connection() -> Column:
    """Return the normalized connection id used as the join key between contacts and survey answers."""
    return F.upper(blank_to_null("conn_id"))
