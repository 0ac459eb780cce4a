"""Shared fixtures: the Spark session, sample feeds and a factory for small landing zones."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskmill.session import build_session
from deskmill.sources.landing import Landing
from deskmill.sources.schemas import FEED_SCHEMAS
from deskmill.tables.warehouse import Table, Warehouse
from tests.support.damage import write_corrupted_copy
from tests.support.feeds import write_feed_file


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(sample_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(Path(sample_dir), folder)
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def land(spark, tmp_path_factory) -> Callable[..., Landing]:
    """Return a factory: ``land(traffic=[{...}])`` creates a landing zone with those rows and all other feeds empty."""

    def build_landing_zone(**feeds: list[dict]) -> Landing:
        folder = tmp_path_factory.mktemp("landing")
        for feed in FEED_SCHEMAS:
            write_feed_file(folder, feed, feeds.get(feed, []))
        return Landing(spark, str(folder))

    return build_landing_zone


@pytest.fixture
def stop_at(monkeypatch) -> Callable:
    """``with stop_at(table_name)`` injects a failure just before that table is committed and asserts the job raises."""

    @contextmanager
    def inject_failure(table_name: str) -> Iterator[pytest.ExceptionInfo]:
        original_publish = Table.publish

        def publish_or_fail(table: Table, *args, **kwargs) -> int:
            if table.name == table_name:
                raise InterruptedError(f"stopped before publishing {table_name}")
            return original_publish(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped before|step .* failed"
        ) as exc_info:
            patch.setattr(Table, "publish", publish_or_fail)
            yield exc_info

    return inject_failure
