"""Validate the columns of Parquet files from their footers before reading any rows.

Spark silently reads a missing column as nulls. To detect this at scale, footers are read on the executors and grouped
by schema. The driver collects one row per schema, listing only the files that cannot be used.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.tables import filesystem

MAX_CONCURRENT_FOOTER_READS = 8

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class SchemaGroup(NamedTuple):
    """Files sharing a schema: an ``example`` path, the file count, any ``missing`` columns and the affected paths."""

    example: str
    files: int
    missing: list[str]
    unusable: list[str]


def parquet_layouts(files_df: DataFrame, required: Sequence[str]) -> list[SchemaGroup]:
    """Group the files in ``file_path`` by schema. Partition columns (``<column>=<value>`` folders) count as present.

    Falls back to Hadoop for files that Arrow cannot open, such as those on a file system only Hadoop supports.
    """
    spark = files_df.sparkSession
    footers_df = _read_footers(
        files_df.select("file_path").coalesce(spark.sparkContext.defaultParallelism)
    )
    not_in_footer = F.array_except(F.lit(list(required)), "columns")
    missing = F.filter(
        not_in_footer,
        lambda name: ~F.col("file_path").contains(
            F.concat(F.lit("/"), name, F.lit("="))
        ),
    )
    flagged_path = F.when(
        F.isnull("layout") | (F.size("missing") > 0), F.col("file_path")
    )
    by_schema = footers_df.withColumn("missing", missing).groupBy("layout", "missing")
    groups = []
    for schema, missing_columns, *aggregates in by_schema.agg(
        F.min("file_path"), F.count("*"), F.collect_list(flagged_path)
    ).collect():
        example, file_count, flagged_paths = aggregates
        groups += (
            [SchemaGroup(example, file_count, missing_columns, flagged_paths)]
            if schema
            else group_files_by_schema(spark, flagged_paths, required)
        )
    return groups


def group_files_by_schema(
    spark: SparkSession, uris: Sequence[str], required: Sequence[str]
) -> list[SchemaGroup]:
    """Group files by schema like ``parquet_layouts``, but read the footers on the driver through Hadoop."""
    groups = []
    for columns, files in filesystem.parquet_layouts(spark, uris):
        missing_columns = [
            name
            for name in required
            if name not in columns and f"/{name}=" not in files[0]
        ]
        groups.append(
            SchemaGroup(
                files[0], len(files), missing_columns, files if missing_columns else []
            )
        )
    return groups


def find_files_missing_columns(groups: Sequence[SchemaGroup]) -> dict[str, str]:
    """Map each file that is missing a required column to a skip reason."""
    return {
        path: f"missing columns: {', '.join(group.missing)}"
        for group in groups
        for path in group.unusable
    }


def _read_footers(files_df: DataFrame) -> DataFrame:
    """Add each file's serialized schema (``layout``) and column names (``columns``); both are null if unreadable."""

    def add_schema_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_cache = {}

        def read_footer(uri: str) -> tuple[str | None, list[str] | None]:
            uri_parts = urlsplit(uri)
            cache_key = (uri_parts.scheme, uri_parts.netloc)
            path = unquote(uri_parts.path)
            try:
                if cache_key not in fs_cache:
                    scheme = _ARROW_SCHEMES.get(uri_parts.scheme, uri_parts.scheme)
                    fs, fs_path = FileSystem.from_uri(
                        f"{scheme}://{uri_parts.netloc}{uri_parts.path}"
                    )
                    fs_cache[cache_key] = fs, fs_path.removesuffix(path)
                if not (fs_and_prefix := fs_cache[cache_key]):
                    return None, None
                schema = pq.read_metadata(
                    fs_and_prefix[1] + path, filesystem=fs_and_prefix[0]
                ).schema
            except (OSError, pa.ArrowException):
                fs_cache[cache_key] = None
                return None, None
            leaf_columns = [
                (leaf.path, leaf.physical_type, str(leaf.logical_type))
                for leaf in schema
            ]
            return repr(leaf_columns), schema.to_arrow_schema().names

        with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
            for batch in batches:
                schemas, column_names = zip(
                    *pool.map(read_footer, batch["file_path"].to_pylist())
                )
                enriched_batch = batch.append_column(
                    "layout", pa.array(schemas, pa.string())
                )
                yield enriched_batch.append_column(
                    "columns", pa.array(column_names, pa.list_(pa.string()))
                )

    return files_df.mapInArrow(
        add_schema_columns, "file_path string, layout string, columns array<string>"
    )
