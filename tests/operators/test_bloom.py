"""Tests for the Bloom filter that prunes stored rows before a shuffle, and for fingerprints of long keys."""

import pytest
from pyspark.sql import functions as F

from deskmill.operators.bloom import fingerprint, apply_bloom_filter
from tests.support.frames import at, column, create_df
from tests.support.plans import collect_plan_metric


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1 << 21, 0), (250, 200), (1, 19_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, words, most_strangers
):
    stored_df = spark.range(20_000).select(F.nullifzero("id").alias("key"))
    batch_df = stored_df.where("key IS NULL OR key % 20 = 0").select(
        F.col("key").cast("int")
    )
    filtered_df = apply_bloom_filter(stored_df, batch_df, ["key"], words)
    filtered_keys = set(column(filtered_df, "key"))
    batch_keys = set(column(batch_df, "key"))
    assert (
        filtered_keys >= batch_keys
        and len(filtered_keys - batch_keys) <= most_strangers
    )
    assert max(collect_plan_metric(filtered_df, "shuffleRecordsWritten")) <= 1000


def test_fingerprint_distinguishes_nulls_column_boundaries_and_microseconds():
    base_time = at("2026-06-01 10:00")
    later_time = at("2026-06-01 10:00:00.000001")
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("null", None),
    ]
    records = [
        (*pair, time) for pair in pairs for time in (base_time, later_time, None)
    ]
    df = create_df("one string, other string, at timestamp_ntz", *records, *records)
    assert len(
        set(column(df.select(fingerprint(*df.columns).alias("print")), "print"))
    ) == len(records)
