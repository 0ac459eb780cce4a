"""Small frames in, plain values out."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def on(text: str) -> date:
    return date.fromisoformat(text)


def create_arrow_table(schema: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def create_df(schema: str, *values: tuple) -> DataFrame:
    fields = StructType.fromDDL(schema)
    table = create_arrow_table(
        schema, (dict(zip(fields.names, row, strict=True)) for row in values)
    )
    return SparkSession.active().createDataFrame(table, fields)


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Tuples sorted with None last."""
    return sorted(
        values,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def evaluate_column_function(
    function: Callable[[Column], Column], inputs: Iterable, dtype: str = "string"
) -> dict:
    """What a column function gives for each input. The shuffle makes it run as generated code, as on real tables."""
    values = create_df(f"value {dtype}", *((value,) for value in inputs)).repartition(2)
    return dict(values.select("value", function(F.col("value"))).collect())


@contextmanager
def settings(**changes: str) -> Iterator[None]:
    """Change session settings for a while; a name's dots are written as underscores."""
    conf = SparkSession.active().conf
    changed = {name.replace("_", "."): value for name, value in changes.items()}
    before = {name: conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)
