"""Tests for per-key row numbering on skewed data."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from deskmill.operators.ranking import number_rows_by_key
from tests.support.frames import column, create_df, settings
from tests.support.plans import written_frames


def test_number_rows_by_key_matches_row_number_and_splits_hot_key_across_tasks(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 7).otherwise(
        F.nullifzero(F.col("id") % 100)
    )
    events_df = spark.range(9000).withColumns(
        {"key": skewed_key, "score": F.hash("id") % 10}
    )
    with settings(
        spark_sql_shuffle_partitions="12", spark_sql_adaptive_enabled="false"
    ), written_frames() as written_dfs:
        numbered_df = number_rows_by_key(
            events_df, ["key"], [F.desc("score"), "id"], "ordinal"
        )
        assert max(column(written_dfs[0].groupBy("_stretch").count(), "count")) < 1500
    ranked_df = numbered_df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id")),
    )
    assert (
        numbered_df.columns == [*events_df.columns, "ordinal"]
        and ranked_df.where("ordinal = rank").count() == 9000
    )
    assert number_rows_by_key(create_df("key int"), ["key"], [], "ordinal").count() == 0
