"""Row count reconciliation from raw mail to facts, so coordinators can see how their workbooks were processed."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.operators.dimensions import UNKNOWN_KEY
from deskmill.operators.quality import require_no_violations
from deskmill.plans.mail.index import line_count_aggregates, get_message_index
from deskmill.plans.mail.star import (
    FACT_TABLE,
    is_missing_audit_value,
    is_missing_mandatory_key,
    load_mail_star,
)
from deskmill.running import Report, log, log_report
from deskmill.sources.landing import Landing
from deskmill.tables.warehouse import Warehouse

AUDIT_TABLE = "mail_audit"


def reconcile_layers(
    mail_log_df: DataFrame, index_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Reconcile each file's raw row count with its template, duplicate, unreadable and fact row counts.

    Raw rows are only counted here, as they were classified during indexing. The verdict is OK if the four counts sum to
    the raw count and no fact has an unknown mailbox or direction. Counts will not match while mail is pending load.
    """
    raw_counts_df = mail_log_df.groupBy("file_name").agg(F.count("*").alias("raw_rows"))
    index_counts_df = index_df.groupBy("file_name").agg(
        *(
            count.alias(f"{name}_rows")
            for name, count in line_count_aggregates().items()
        )
    )
    fact_counts_df = facts_df.groupBy("file_name").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(is_missing_mandatory_key()).alias("unknown_key_rows"),
        F.count_if(F.col("unit_key") == UNKNOWN_KEY).alias("unknown_unit_rows"),
        F.count_if(is_missing_audit_value()).alias("unaudited_rows"),
    )
    accounted_rows = (
        F.col("template_rows")
        + F.col("repeated_rows")
        + F.col("unreadable_rows")
        + F.col("fact_rows")
    )
    is_reconciled = (accounted_rows == F.col("raw_rows")) & (
        F.col("unknown_key_rows") == 0
    )
    joined_df = (
        raw_counts_df.join(index_counts_df.drop("messages_rows"), "file_name", "left")
        .join(fact_counts_df, "file_name", "left")
        .fillna(0)
    )
    return joined_df.withColumn(
        "verdict", F.when(is_reconciled, "OK").otherwise("FAILED")
    )


def audit_mail_layers(landing: Landing, warehouse: Warehouse) -> Report:
    """Reconcile the raw mail with the stored facts and append the results to the audit table."""
    facts_df = warehouse.table(FACT_TABLE).read()
    audit_table = warehouse.table(AUDIT_TABLE)
    run_id = uuid4().hex
    reconciliation_df = reconcile_layers(
        landing.read("mail_log"), get_message_index(warehouse).read(), facts_df
    )
    staged = audit_table.stage(
        reconciliation_df.withColumn("run_id", F.lit(run_id)),
        files=F.count("*"),
        failed=F.count_if(F.col("verdict") != "OK"),
        unaudited=F.sum("unaudited_rows"),
        unplaced=F.sum("unknown_unit_rows"),
    )
    metrics = dict(staged.figures)
    if metrics.pop("unaudited"):
        require_no_violations(
            facts_df.where(is_missing_audit_value()).select("line_no"),
            "facts lack their audit values",
        )
    if unknown_unit_count := metrics.pop("unplaced"):
        log.warning(
            "%d facts have no business unit; run %s of %s has them by file",
            unknown_unit_count,
            run_id,
            AUDIT_TABLE,
        )
    audit_table.publish(staged.without("unaudited_rows"), lambda partition: False)
    return log_report("mail_layer_reconciliation", run_id=run_id, **metrics)


def mail_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the mail star schema and return each workbook's reconciliation against the fact table."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_mail_star(landing, warehouse, since=date.min)
    audit_mail_layers(landing, warehouse)
    return warehouse.table(AUDIT_TABLE).read().drop("run_id")
