"""Stage survey answers. Each month arrives as a partial batch and later in full, so batches overwrite their months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import is_true
from deskmill.functions.parsing import parse_month
from deskmill.functions.text import normalize_nulls
from deskmill.functions.times import within
from deskmill.operators.joins import keep_latest_batch
from deskmill.operators.loads import append_new_keys, replace_present_periods
from deskmill.operators.quality import require_no_violations
from deskmill.plans import closing
from deskmill.running import Report, log, log_report, run_concurrently
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

TABLE = "survey_staging"
QUARANTINE_TABLE = "survey_quarantine"

# Columns where the export tool writes a placeholder string instead of null.
MARKED_COLUMNS = ("tax_id", "agent_id", "verbatim")
# The day after the closing month's partial batch is delivered.
AFTER_INTERIM_DELIVERY = date(2026, 6, 20)


def stage_survey_answers(
    landing: Landing,
    warehouse: Warehouse,
    *,
    retain_from: int,
    since: date | None = None,
    before: date | None = None,
    strict: bool = False,
) -> Report:
    """Stage the batches loaded in a date range and purge periods before ``retain_from``.

    A batch overwrites its channel's rows in each period for which it has valid rows. Rows with an invalid
    or expired period are quarantined. With ``strict``, they raise an error before anything is overwritten.
    """
    batches = landing.read("survey_answers").where(within("loaded_on", since, before))
    is_valid = is_true(parse_month("period") >= retain_from)
    if strict:
        require_no_violations(
            batches.where(~is_valid).select("line_no", "period"),
            "answers have a bad period",
        )
    cleaned = batches.where(is_valid).withColumns(
        {
            "period": parse_month("period"),
            **{name: normalize_nulls(name) for name in MARKED_COLUMNS},
        }
    )
    latest = keep_latest_batch(cleaned, ["channel", "period"], "loaded_on")
    invalid_batches = (
        batches.groupBy("channel", "loaded_on")
        .agg(F.bool_or(is_valid).alias("useful"))
        .where(~F.col("useful"))
    )
    table = warehouse.table(TABLE, "period")
    written, quarantined, invalid_batch_ids = run_concurrently(
        landing.spark,
        lambda: replace_present_periods(
            table, latest, ["channel"], cleaned, retain_from
        ).count(),
        lambda: append_new_keys(
            warehouse.table(QUARANTINE_TABLE), batches.where(~is_valid), ["line_no"]
        ).count(),
        lambda: sorted(
            f"{batch.channel} {batch.loaded_on}" for batch in invalid_batches.collect()
        ),
    )
    if invalid_batch_ids:
        log.warning(
            "batches without valid rows replaced nothing: %s", invalid_batch_ids
        )
    return log_report(
        "survey_staging_reload",
        written=written,
        quarantined=quarantined,
        void_batches=invalid_batch_ids,
    )


def survey_staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the answers from the latest batch with valid rows for each channel and month."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stage_survey_answers(
        landing,
        warehouse,
        retain_from=closing.FIRST_PERIOD,
        before=AFTER_INTERIM_DELIVERY,
    )
    stage_survey_answers(
        landing,
        warehouse,
        retain_from=closing.FIRST_PERIOD,
        since=AFTER_INTERIM_DELIVERY,
    )
    batch_cols = ["line_no", "channel", "period", "loaded_on"]
    return (
        warehouse.table(TABLE)
        .read()
        .select(*batch_cols, "survey_id", "tax_id", "agent_id", "nps", "verbatim")
    )
