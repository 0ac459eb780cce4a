"""Helpers for inspecting Spark physical plans and execution metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.frames import settings


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def collect_plan_metric(df: DataFrame, metric_name: str) -> list[int]:
    """Execute ``df`` with AQE and auto-broadcast disabled, and return the metric from each plan node that has it."""

    def iter_metric_values(node) -> Iterator[int]:
        if node.metrics().contains(metric_name):
            yield node.metrics().apply(metric_name).value()
        for index in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(index))

    with settings(
        spark_sql_adaptive_enabled="false", spark_sql_autoBroadcastJoinThreshold="-1"
    ):
        replanned_df = df.select("*")
        replanned_df.collect()
    return list(iter_metric_values(replanned_df._jdf.queryExecution().executedPlan()))


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet inside the ``with`` block."""
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        captured_dfs.append(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield captured_dfs


def measure_max_shuffle_rows(dfs: list[DataFrame]) -> int:
    """Recompute the DataFrames and return the maximum number of rows written by any single shuffle."""
    return max(
        row_count
        for df in dfs
        for row_count in collect_plan_metric(df, "shuffleRecordsWritten")
    )
