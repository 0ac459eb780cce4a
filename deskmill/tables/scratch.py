"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deskmill.tables import filesystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary folder if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared scratch path, deleted when the application or enclosing ``short_lived_scratch`` exits."""
    if parent := _scoped_scratch_folder.get():
        return f"{parent}/{uuid4().hex}"
    return (
        f"{filesystem.make_temporary_folder(spark, get_checkpoint_folder(spark))}/work"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote inside the context. Required in long-running loops."""
    with filesystem.temporary_folder(spark, get_checkpoint_folder(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared scratch storage.

    Unlike a cache, the copy survives executor loss, and Parquet gives downstream plans column
    pruning and accurate size statistics for join selection. The result is read back with
    ``read_session``, which defaults to the DataFrame's own session.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
