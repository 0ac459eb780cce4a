"""Rule-based classification of mail by subject and addresses."""

from pyspark.sql import DataFrame, SparkSession

from deskmill.operators.classification import TextRule, classify_text
from deskmill.sources.landing import Landing

INBOUND = "Entrada"
OUTBOUND = "Salida"
BOUNCE = "REBOTE"
INTRODUCTION = "PRESENTACIÓN"

# Subject phrases that mail servers use in bounce messages.
BOUNCE_PHRASES = (
    "delivery status notification",
    "notificacion de estado de entrega",
    "no entregable:",
    "undelivered mail returned to sender",
)

# The first matching rule determines the group.
SUBJECT_RULES = (
    TextRule("SEGUIMIENTO COBRANZA", "contact", ("cobranzas@pagos.example",)),
    TextRule(BOUNCE, "subject", BOUNCE_PHRASES),
    TextRule(
        "SEGUIMIENTO TÉCNICA",
        "contact",
        ("tecnica@mesa.example",),
        "item",
        {"direction": INBOUND},
    ),
    TextRule(
        "SEGUIMIENTO VENTAS",
        "contact",
        ("ventas@mesa.example",),
        "item",
        {"direction": INBOUND},
    ),
    TextRule(INTRODUCTION, "subject", ("presentacion",), "word"),
    TextRule("PRUEBA", "subject", ("prueba",)),
    TextRule("PROMO", "subject", ("promo",)),
)


def with_subject_group(messages_df: DataFrame) -> DataFrame:
    """Add ``subject_group`` from the first matching rule, or null if none matches."""
    return classify_text(messages_df, SUBJECT_RULES, "subject_group")


def mail_subject_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject group of each mail workbook row, or null if no rule matches."""
    return with_subject_group(Landing(spark, data_dir).read("mail_log")).select(
        "line_no", "subject_group"
    )
