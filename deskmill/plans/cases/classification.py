"""Classify cases for reporting by business line, product, intake channel and the unit serving the customer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.errors import QualityError
from deskmill.functions.columns import filled, is_true, map_values, recode
from deskmill.functions.identifiers import customer_id
from deskmill.functions.text import is_blank, match_key
from deskmill.operators.joins import lookup
from deskmill.operators.quality import collect_rules
from deskmill.plans.cases.families import inherit_from_parent
from deskmill.plans.cases.records import latest_cases
from deskmill.plans.customers.portfolio import current_customers
from deskmill.sources.landing import Landing
from deskmill.tables.scratch import materialize

# Maps attribute -> uppercase source value -> label.
CaseGroups = Mapping[str, Mapping[str, str]]

# Line group and product type are derived from the business line; channel is derived from the origin.
DEFAULT_GROUPS: CaseGroups = {
    "line_group": {
        "MÓVILES": "Móviles",
        "MÓVIL": "Móviles",
        "FIJA": "Fija",
        "VOZ FIJA": "Fija",
        "SERVICIOS MULTIMEDIA (TV)": "Fija",
    },
    "product_type": {"DATOS": "DATOS", "SERVICIOS MULTIMEDIA (TV)": "TV"},
    "channel": {
        "LLAMADA": "Llamada",
        "LLAMADA ENTRANTE": "Llamada",
        "LLAMADA SALIENTE": "Llamada",
        "CALL CENTER": "Llamada",
        "CHAT": "Chat/WhatsApp",
        "WHATSAPP": "Chat/WhatsApp",
    },
}
# The creator of cases that the CRM opens automatically for incoming email.
AUTOMATED_MAILBOX = "BUZÓN AUTOMÁTICO"


def case_groups(landing: Landing) -> CaseGroups:
    """Return the default group mappings, extended or overridden by the ``case_groups`` feed if present."""
    groups = {attribute: dict(labels) for attribute, labels in DEFAULT_GROUPS.items()}
    if landing.has("case_groups"):
        rules_df = landing.read("case_groups").select(
            "attribute", match_key("value"), "label"
        )
        for attribute, value, label in collect_rules(rules_df, "case_groups"):
            if attribute not in groups:
                raise QualityError(
                    f"case_groups names {attribute!r}; the attributes are {list(groups)}"
                )
            groups[attribute][value] = label
    return groups


def classify_cases(
    cases_df: DataFrame,
    origin_col: str,
    portfolio_df: DataFrame,
    groups: CaseGroups = DEFAULT_GROUPS,
) -> DataFrame:
    """Add ``line_group``, ``product_type``, ``channel`` and, from the latest portfolio, ``in_portfolio`` and its unit."""

    def map_label(attribute: str, source_col: str, default: str) -> Column:
        return F.coalesce(
            map_values(match_key(source_col), groups[attribute]), F.lit(default)
        )

    customers_df = current_customers(portfolio_df).select(
        "customer_id", "sub_segment", F.lit(True).alias("listed")
    )
    is_automated = match_key("created_by") == AUTOMATED_MAILBOX
    unit_rules = [
        (F.upper("sub_segment").contains("TRIADA"), "Triadas"),
        (filled("sub_segment"), "Carterizados"),
    ]
    classification_cols = {
        "line_group": F.when(
            ~is_blank("business_line"),
            map_label("line_group", "business_line", "Otros"),
        ),
        "product_type": F.when(
            filled("business_line"), map_label("product_type", "business_line", "VOZ")
        ),
        "channel": F.when(is_automated, "Email2case").otherwise(
            map_label("channel", origin_col, "Correo")
        ),
        "in_portfolio": is_true(F.col("listed")),
        "portfolio_unit": recode(unit_rules, "Externo"),
    }
    return (
        lookup(cases_df, customers_df, {"customer_id": customer_id()})
        .withColumns(classification_cols)
        .drop("sub_segment", "listed")
    )


def case_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's line group, product type, intake channel and the portfolio unit serving its customer."""
    landing = Landing(spark, data_dir)
    input_cols = [
        "parent_case_id",
        "case_type",
        "origin",
        "business_line",
        "created_by",
        "tax_id",
    ]
    cases_df = materialize(
        latest_cases(landing.read("case_extracts")).select("case_id", *input_cols)
    )
    inherited_df = cases_df.drop("origin").join(
        inherit_from_parent(cases_df).select("case_id", "origin"), "case_id"
    )
    portfolio_df = landing.read("portfolio_snapshots")
    return classify_cases(
        inherited_df, "origin", portfolio_df, case_groups(landing)
    ).drop(*input_cols)
