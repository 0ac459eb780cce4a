"""Filters that avoid recomputing expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import filled


def with_non_null_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and keep only the rows where all of them are non-null.

    With a plain filter, predicate pushdown would evaluate each expression at least twice. Spark
    cannot push the filter below a generator, so the columns are inlined from a single-element array.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(row))).where(filled(*columns))
