"""Shared DataFrame helpers: size-bounded Arrow batches, materialization, and joining results back to documents."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from deskmill.tables.scratch import materialize

BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]

# Maps each session with a store() in progress to its active thread count and the config value to restore.
_active_stores: dict[SparkSession, tuple[int, str]] = {}
_active_stores_lock = Lock()


class PortableBroadcast:
    """Broadcasts an object along with its class definition, since executors cannot import this package."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return cloudpickle.loads(self._pickled.value)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes so that task memory does not grow with text length."""
    spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_batch_columns(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Sequence], columns_ddl: str
) -> DataFrame:
    """Add or replace the columns declared in ``columns_ddl``. ``compute`` returns their values for one batch."""
    added_schema = StructType.fromDDL(columns_ddl)
    output_names = df.drop(*added_schema.names).columns + added_schema.names
    # Spark parses the names of columns passed to Python, so temporarily alias any with dots or other special characters.
    df = df.toDF(
        *(
            name if name.isidentifier() else f"column {i}"
            for i, name in enumerate(df.columns)
        )
    )
    base_schema = df.drop(*added_schema.names).schema
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def append_columns(batches: Batches) -> Batches:
        for batch in batches:
            new_columns = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(batch), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.select(base_schema.names).columns, *new_columns],
                names=base_schema.names + added_schema.names,
            )

    return map_batches(
        df, append_columns, StructType(base_schema.fields + added_schema.fields)
    ).toDF(*output_names)


def map_buckets(
    packed_df: DataFrame,
    buckets: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket in its own task, so that task size is independent of the session config."""
    return (
        packed_df.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


def get_batch_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return a batch's ``text`` column as UTF-8 bytes, replacing nulls with empty bytes."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory and let Spark clean up its shuffle files, which are not reused."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. The config is session-wide, so only the last thread to exit restores it."""
    with _active_stores_lock:
        ref_count, original_value = _active_stores.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        _active_stores[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _active_stores_lock:
            ref_count, original_value = _active_stores.pop(spark)
            if ref_count > 1:
                _active_stores[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows with the same ``doc_id``."""
    return F.xxhash64("text")


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, dropping rows with a null id or text."""
    return docs.select(
        F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text"
    ).dropna()


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on whichever of ``doc_id`` and ``text_hash`` it has, replacing columns of the same name.

    ``results`` must have at most one row per join key. It is the build side of a hash join, so texts are never sorted.
    """
    candidate_keys = {"doc_id": F.col("doc_id"), "text_hash": text_hash()}
    join_keys = {
        name: key for name, key in candidate_keys.items() if name in results.columns
    }
    value_cols = [name for name in results.columns if name not in join_keys]
    keyed_docs = docs.drop(*value_cols).select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in join_keys.items()),
    )
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"findings.{name}"))
        for name in join_keys
    ]
    joined = keyed_docs.alias("rows").join(
        results.alias("findings").hint("shuffle_hash"), conditions, "left"
    )
    return joined.select("row.*", *value_cols)
