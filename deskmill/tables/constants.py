"""Constant DataFrames built in the JVM. ``createDataFrame`` would start Python workers and lose size statistics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(*columns)


def create_single_column_df(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame with one row per value."""
    return create_single_row_df(
        spark, F.explode(F.lit(list(values))).alias(column_name)
    )
