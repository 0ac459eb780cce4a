"""Feeds are read consistently across all supported landing formats."""

import pytest
from pyspark.sql import functions as F

from deskmill.errors import QualityError, SchemaMismatch
from deskmill.functions.text import empty_to_null, normalize_line_ends
from deskmill.operators.quality import MAX_RULES
from deskmill.plans.calendar import load_working_calendar
from deskmill.sources.delimited import write_delimited
from deskmill.sources.landing import Landing
from tests.support.comparison import differences
from tests.support.feeds import sheet
from tests.support.frames import rows


@pytest.mark.parametrize(
    ("feed", "kind"),
    [
        ("traffic", "csv"),
        ("case_extracts", "csv"),
        ("agent_intervals", "txt"),
        ("refresh_extracts", "json"),
    ],
)
def test_feed_round_trips_through_text_formats(spark, sample_dir, tmp_path, feed, kind):
    source_df = Landing(spark, sample_dir).read(feed)
    folder = str(tmp_path / f"{feed}.{kind}")
    if kind == "json":
        source_df.write.json(folder)
    else:
        string_columns = [name for name, dtype in source_df.dtypes if dtype == "string"]
        source_df = source_df.withColumns(
            {name: normalize_line_ends(empty_to_null(name)) for name in string_columns}
        )
        write_delimited(source_df, folder)
    assert (
        differences(
            Landing(spark, str(tmp_path)).read(feed).toArrow(), source_df.toArrow()
        )
        == ""
    )


def test_rejects_feed_with_mismatched_column_type(spark, sample_dir, tmp_path):
    rules_df = Landing(spark, sample_dir).read("sla_rules")
    rules_df.withColumn("sla", F.col("sla").cast("string")).write.parquet(
        str(tmp_path / "sla_rules.parquet")
    )
    with pytest.raises(SchemaMismatch, match="sla is string"):
        Landing(spark, str(tmp_path)).check("sla_rules")


def test_short_sheet_rows_are_padded_with_nulls(land):
    landing = land(sheet_rows=sheet("correcciones", ["a"], None))
    assert rows(landing.sheet("correcciones")) == [(2, "a", None), (3, None, None)]


def test_rejects_rule_table_exceeding_max_rules(spark, tmp_path):
    holidays_df = spark.range(MAX_RULES + 1).selectExpr(
        "date_from_unix_date(id) AS day"
    )
    holidays_df.write.parquet(f"{tmp_path}/holidays.parquet")
    with pytest.raises(QualityError, match="holidays has more than"):
        load_working_calendar(Landing(spark, str(tmp_path)))
