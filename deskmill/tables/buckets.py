"""Tables bucketed by key, so joins and aggregations on that key do not shuffle the stored rows.

Spark only supports bucketing through its catalog. The warehouse manifest still defines which folders make up a table;
they are registered in the catalog as a uniquely named external table for the duration of a single step.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.tables import filesystem
from deskmill.tables.warehouse import COMPRESSION, Draft, PartitionPredicate, Table

# Matches the bucket ID that Spark embeds in file names.
_BUCKET_ID_PATTERN = r"_(\d+)(?:\..*)?$"


@dataclass(frozen=True)
class BucketedTable:
    """A table in which every load is hash-partitioned by ``key`` into the same number of ``buckets``."""

    table: Table
    key: str
    buckets: int

    @classmethod
    def of(
        cls, table: Table, key: str, num_buckets: int | None = None
    ) -> "BucketedTable":
        """Wrap a table. The first load fixes the bucket count: ``num_buckets``, or else the shuffle partition count."""
        default_buckets = int(
            table.warehouse.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(
            table, key, table.marks().get("buckets") or num_buckets or default_buckets
        )

    def stage(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Draft:
        """Write rows as one file per bucket and partition, without publishing them.

        ``transform`` is applied after repartitioning, so it can group by the key without another shuffle.
        """
        table = self.table
        folder = self.table.new_folder()
        rows = transform(rows.repartition(self.buckets, self.key))
        writer = (
            rows.write.option("compression", COMPRESSION)
            .bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        with _temporary_table_name(table.warehouse.spark) as name:
            writer.saveAsTable(
                name,
                "parquet",
                partitionBy=table.partition_by,
                path=self._address(folder),
            )
        return table.draft_at(
            folder, rows.drop(*filter(None, [table.partition_by])).schema
        )

    def publish(
        self,
        staged: Draft,
        should_replace: PartitionPredicate,
        marks: Mapping[str, Any],
    ) -> None:
        self.table.publish(staged, should_replace, {**marks, "buckets": self.buckets})

    @contextmanager
    def rows_of(self, lookup_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the stored rows whose key is in ``lookup_df``, still partitioned by key. Valid only inside the context.

        Only the lookup keys are shuffled. Buckets that none of them hash to are pruned, so their files are not opened.
        """
        spark = self.table.warehouse.spark
        published = self.table.published()
        keys = lookup_df.select(
            F.col(self.key).cast(published.schema[self.key].dataType)
        ).dropna()
        bucket_ids = (
            keys.select(F.pmod(F.hash(self.key), F.lit(self.buckets)))
            .distinct()
            .collect()
        )
        file_bucket = F.regexp_extract(
            "_metadata.file_name", _BUCKET_ID_PATTERN, 1
        ).cast("int")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({published.schema.toNullable().toDDL()}, _folder int) USING parquet
                PARTITIONED BY (_folder) CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS
                LOCATION {_quote_sql_string(self._address(""))}"""
            )
            if published.folders:
                paths = enumerate(
                    _quote_sql_string(self._address(folder))
                    for folder in published.folders
                )
                partitions = " ".join(
                    f"PARTITION (_folder = {index}) LOCATION {path}"
                    for index, path in paths
                )
                spark.sql(f"ALTER TABLE {name} ADD {partitions}")
            rows = (
                spark.table(name)
                .where(file_bucket.isin([bucket_id for (bucket_id,) in bucket_ids]))
                .drop("_folder")
            )
            yield rows.join(keys.distinct(), self.key, "left_semi")

    def _address(self, folder: str) -> str:
        warehouse = self.table.warehouse
        return f"{filesystem.resolve_absolute_path(warehouse.spark, warehouse.root)}/data/{folder}"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    name = f"deskmill_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
