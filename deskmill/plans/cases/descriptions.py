"""Extract credit-note numbers and causes from the template that agents fill in as the case description."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import filled
from deskmill.functions.text import NO_BREAK_SPACE, empty_to_null
from deskmill.plans.cases.ingest import DESCRIPTIONS_TABLE
from deskmill.plans.cases.records import latest_cases
from deskmill.running import Report, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.constants import no_rows
from deskmill.tables.warehouse import Warehouse

FOLIOS_TABLE = "credit_note_folios"
CAUSES_TABLE = "credit_note_causes"

# Regex patterns for the template labels, and the leading digit of each <code> category.
FOLIO_LABEL = "FOLIO[ _]NC"
DETAIL_LABEL = "DETALLE DE LA NC"
REASON_CODES = "3"
AREA_CODES = "2"
ROOT_CAUSE_LENGTH = 4


def _normalize_descriptions(cases_df: DataFrame) -> DataFrame:
    """Return each description as ``text``, normalizing the punctuation that agents use inconsistently."""
    stripped = F.regexp_replace("description", r"[-?:\t]", "")
    text = F.replace(
        F.replace(stripped, F.lit(";"), F.lit(",")), F.lit(NO_BREAK_SPACE), F.lit(" ")
    )
    return cases_df.select("case_id", text.alias("text"))


def extract_after_label(text_col: str, label: str) -> Column:
    """Return the rest of the line after the first case-insensitive match of ``label``, or null if there is none."""
    return F.get(
        F.regexp_extract_all(text_col, F.lit(rf"(?iu){label}([^\r\n]*)"), 1), 0
    )


def extract_folios(cases_df: DataFrame) -> DataFrame:
    """Return one row per credit-note number listed after the folio label, in brackets or with an underscore."""
    folio_text = F.replace(
        extract_after_label("text", FOLIO_LABEL), F.lit("]["), F.lit("],[")
    )
    candidates = F.filter(
        F.split(folio_text, " "), lambda word: word.contains("_") | word.contains("[")
    )
    tokens = F.split(F.translate(F.array_join(candidates, ","), "[]", ""), ",")
    folios = F.filter(
        tokens, lambda token: (token != "") & ~F.upper(token).contains("FOLIO")
    )
    folios_df = _normalize_descriptions(cases_df).select(
        "case_id", F.posexplode(folios).alias("folio_no", "folio")
    )
    return folios_df.withColumn("folio_no", F.col("folio_no") + 1)


def extract_causes(cases_df: DataFrame) -> DataFrame:
    """Extract the root cause, reason, responsible area and detail line from cases that follow the template."""
    codes_df = _normalize_descriptions(cases_df).withColumn(
        "codes", F.regexp_extract_all("text", F.lit("<([^<>]*)>"), 1)
    )
    second_code = F.get("codes", 1)
    causes_df = codes_df.select(
        "case_id",
        empty_to_null(F.get("codes", 0)).alias("root_cause"),
        F.when(second_code.startswith(REASON_CODES), second_code).alias("cause_reason"),
        F.get(F.filter("codes", lambda code: code.startswith(AREA_CODES)), 0).alias(
            "area"
        ),
        F.trim(extract_after_label("text", DETAIL_LABEL)).alias("detail"),
    )
    return causes_df.where(
        (F.length("root_cause") == ROOT_CAUSE_LENGTH) | filled("detail")
    )


def mine_stored_descriptions(warehouse: Warehouse) -> Report:
    """Rebuild the folio and cause tables from the stored descriptions, which are retained longer than the extracts."""
    cases_df = warehouse.table(DESCRIPTIONS_TABLE).read(
        like=no_rows(warehouse.spark, "case_id long, description string")
    )
    folio_count, cause_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(FOLIOS_TABLE).replace(extract_folios(cases_df)).count(),
        lambda: warehouse.table(CAUSES_TABLE).replace(extract_causes(cases_df)).count(),
    )
    return log_report("credit_notes", folios=folio_count, causes=cause_count)


def load_credit_note_folios(landing: Landing, warehouse: Warehouse) -> Report:
    """Overwrite the folio table with the credit-note numbers listed in case descriptions."""
    written = warehouse.table(FOLIOS_TABLE).replace(
        extract_folios(latest_cases(landing.read("case_extracts")))
    )
    return log_report("credit_note_folios", folios=written.count())


def credit_note_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per credit-note number found in case descriptions."""
    warehouse = Warehouse.scratch(spark)
    load_credit_note_folios(Landing(spark, data_dir), warehouse)
    return warehouse.table(FOLIOS_TABLE).read()


def load_credit_note_causes(landing: Landing, warehouse: Warehouse) -> Report:
    """Overwrite the cause table with the credit-note causes given in case descriptions."""
    written = warehouse.table(CAUSES_TABLE).replace(
        extract_causes(latest_cases(landing.read("case_extracts")))
    )
    return log_report("credit_note_causes", cases=written.count())


def credit_note_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cause codes and detail line from credit-note case descriptions."""
    warehouse = Warehouse.scratch(spark)
    load_credit_note_causes(Landing(spark, data_dir), warehouse)
    return warehouse.table(CAUSES_TABLE).read()
