"""Pre-load and post-load data quality checks. Most return a report; failing the load is a separate call."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.errors import QualityError, SchemaMismatch
from deskmill.functions.columns import any_of, is_true, matching_labels, recode
from deskmill.functions.times import literal, within
from deskmill.operators.contracts import ColumnSpec, flag_violations
from deskmill.operators.ranking import keep_top_n
from deskmill.running import log
from deskmill.tables.constants import create_single_column_df

MAX_EXAMPLES = 5
MAX_RULES = 10_000
END_OF_REPORTING_DAY = time(17)


def check_schema(
    actual: StructType, expected: StructType, name: str, ordered: bool = False
) -> None:
    """Raise ``SchemaMismatch`` if expected columns are missing, of the wrong type or, if ``ordered``, out of order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if (
        ordered
        and not errors
        and [column for column in actual_types if column in expected.names]
        != expected.names
    ):
        errors.append(f"columns are not in the order {expected.names}")
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``QualityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_EXAMPLES)
    if examples:
        raise QualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def warn_on_violations(violations: DataFrame, message: str) -> None:
    """Run ``require_no_violations``, but log a warning instead of failing the load."""
    try:
        require_no_violations(violations, message)
    except QualityError as error:
        log.warning("%s", error)


def collect_rules(rules: DataFrame, name: str) -> list[Row]:
    """Collect the sorted, distinct rows without nulls for inlining in query plans. Fail if over ``MAX_RULES``."""
    rule_rows = rules.dropna().distinct().take(MAX_RULES + 1)
    if len(rule_rows) > MAX_RULES:
        raise QualityError(f"{name} has more than {MAX_RULES} different rows")
    return sorted(rule_rows)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with their row counts in ``copies``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    )


def require_unique(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise ``QualityError`` if there are duplicate keys."""
    require_no_violations(find_duplicate_keys(df, keys), f"{name} repeats a key")


def summarize_violations(
    df: DataFrame, contract: Sequence[ColumnSpec], row_id: str = "line_no"
) -> DataFrame:
    """Return one row per contract ``rule``, with its ``violations`` count and lowest row IDs as ``sample_lines``."""
    flags = flag_violations(df, contract, row_id)
    rules = [name for name in flags.columns if name != row_id]
    counts = flags.agg(*(F.count_if(rule).alias(rule) for rule in rules)).unpivot(
        [], rules, "rule", "violations"
    )
    violated_rule = F.explode(
        matching_labels({rule: F.col(rule) for rule in rules})
    ).alias("rule")
    violations = flags.where(any_of(map(F.col, rules))).select(row_id, violated_rule)
    samples = keep_top_n(violations, ["rule"], [row_id], MAX_EXAMPLES).groupBy("rule")
    report = counts.join(
        samples.agg(F.sort_array(F.collect_list(row_id)).alias("sample_lines")),
        "rule",
        "left",
    )
    return report.withColumn("sample_lines", F.coalesce("sample_lines", F.array()))


def require_valid(
    df: DataFrame, contract: Sequence[ColumnSpec], name: str, row_id: str = "line_no"
) -> None:
    """Raise ``QualityError`` if any row violates the contract."""
    require_no_violations(
        summarize_violations(df, contract, row_id).where(F.col("violations") > 0),
        f"{name} breaks its rules",
    )


def get_freshness_cutoff(as_of: date, weekdays_only: bool = False) -> datetime:
    """Return the end of the reporting day before ``as_of``. On Mondays, weekday-only sources use Friday."""
    days_back = 3 if weekdays_only and as_of.weekday() == 0 else 1
    return datetime.combine(as_of - timedelta(days=days_back), END_OF_REPORTING_DAY)


def check_data_freshness(
    df: DataFrame, source: str, event_time: str, required: Mapping[date, datetime]
) -> DataFrame:
    """Report whether each source's latest record before each as-of date meets that date's freshness cutoff."""
    checks = (
        F.struct(
            F.lit(as_of).alias("as_of"),
            F.max(F.when(within(event_time, before=as_of), F.col(event_time))).alias(
                "latest_at"
            ),
            literal(required_at).alias("required_at"),
        )
        for as_of, required_at in required.items()
    )
    checks_by_source = df.groupBy(F.col(source).alias("source")).agg(
        F.array(*checks).alias("checks")
    )
    is_fresh = is_true(F.col("latest_at") >= F.col("required_at"))
    return checks_by_source.select("source", F.inline("checks")).withColumn(
        "fresh", is_fresh
    )


def check_feed_freshness(
    files: DataFrame,
    feed_col: str,
    expected_feeds: Sequence[str],
    as_of: datetime,
    max_age: timedelta,
) -> DataFrame:
    """Assign each landed file a ``status`` of OK, STALE or EMPTY, and add a MISSING row for each feed with no files.

    ``files`` has one row per file, with its feed, ``modified_at`` and ``data_rows`` count.
    """
    is_stale = within("modified_at", before=as_of - max_age)
    is_empty = F.col("data_rows") == 0
    file_statuses = files.withColumn(
        "status", recode([(is_stale, "STALE"), (is_empty, "EMPTY")], "OK")
    )
    expected_df = create_single_column_df(files.sparkSession, feed_col, expected_feeds)
    missing_feeds = expected_df.join(
        files.select(feed_col).distinct(), feed_col, "left_anti"
    )
    missing_statuses = missing_feeds.withColumns(
        {"data_rows": F.lit(0), "status": F.lit("MISSING")}
    )
    return file_statuses.unionByName(missing_statuses, allowMissingColumns=True)
