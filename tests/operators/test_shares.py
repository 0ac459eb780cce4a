"""Tests for size-bounded partitioning (shares) and partition-preserving lookups."""

from pyspark.sql import functions as F

from deskmill.operators.joins import lookup
from deskmill.operators.shares import SHARE_COLUMN, Shares
from tests.support.frames import create_df, rows


def test_partitioned_lookup_matches_plain_lookup_with_duplicates_and_nulls(spark):
    records = [
        (i % 7 or None, "ab"[i % 2], [1, 1, 1, 2, 3, None][i % 6]) for i in range(60)
    ]
    events_df = create_df(
        "line_no bigint, kind string, key int",
        *records,
        (1, "unforeseen", 2),
        (2, None, 1),
    )
    lookup_df = create_df(
        "key int, name string", (1, "hot"), (2, "cold"), (4, "unused"), (None, "nobody")
    )
    shares = Shares.of_groups(spark, F.col("kind"), {"a": 30, "b": 30}, "line_no")
    assigned_df = shares.assign(events_df)
    joined_df = shares.lookup_for(assigned_df)(
        shares.deal(assigned_df), lookup_df, ["key"]
    )
    assert rows(joined_df.drop(SHARE_COLUMN)) == rows(
        lookup(events_df, lookup_df, ["key"])
    )


def test_splits_large_group_into_bounded_partitions_and_colocates_small_group(
    spark, monkeypatch
):
    monkeypatch.setattr("deskmill.operators.shares.SHARE_ROWS", 1_000)
    group_key = F.when(F.col("id") % 1_000 == 0, "small").otherwise("large")
    shares = Shares.of_groups(spark, group_key, {"small": 20, "large": 19_980}, "id")
    partitioned_df = shares.deal(shares.assign(spark.range(20_000)))
    sizes = rows(partitioned_df.groupBy(group_key, F.spark_partition_id()).count())
    assert (
        sum(size for *_, size in sizes) == 20_000
        and max(size for *_, size in sizes) < 1_500
    )
    assert [size for group, _, size in sizes if group == "small"] == [20]
