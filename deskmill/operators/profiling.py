"""Column type inference for files without a schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import map_values, recode
from deskmill.functions.parsing import (
    parse_double,
    parse_integer,
    parse_iso_date,
    parse_iso_time,
)
from deskmill.functions.text import blank_to_null

# Parsers for trimmed cell values, ordered from the narrowest type to the widest.
TYPE_PARSERS = {
    "int": lambda text: parse_integer(text, "int"),
    "bigint": parse_integer,
    "float": parse_double,
    "boolean": lambda text: map_values(F.lower(text), {"true": True, "false": False}),
    "datetime": lambda text: F.coalesce(
        parse_iso_time(text), parse_iso_date(text).cast("timestamp_ntz")
    ),
}

WIDTH_MARGIN = 10
MAX_BOUNDED_TEXT_WIDTH = 2000
UNBOUNDED_WIDTH = -1
DEFAULT_TEXT_WIDTH = 60


def infer_table_contract(
    df: DataFrame, keys: Sequence[str], cells_col: str = "cells"
) -> DataFrame:
    """Infer the narrowest type that fits all values, plus a width for text, per key and cell ``position``."""
    values = df.select(
        *keys, F.posexplode(cells_col).alias("index", "cell")
    ).withColumn("cell", blank_to_null("cell"))
    profile = values.groupBy(*keys, (F.col("index") + 1).alias("position")).agg(
        F.count("cell").alias("filled"),
        F.max(F.length("cell")).alias("max_length"),
        *(
            F.count(parser(F.trim("cell"))).alias(f"_{name}")
            for name, parser in TYPE_PARSERS.items()
        ),
    )
    value_count = F.col("filled")
    max_length = F.col("max_length")
    type_cases = [(F.col(f"_{name}") == value_count, name) for name in TYPE_PARSERS]
    inferred_type = recode([(value_count == 0, "text"), *type_cases], "text")
    width = recode(
        [
            (value_count == 0, DEFAULT_TEXT_WIDTH),
            (max_length > MAX_BOUNDED_TEXT_WIDTH, UNBOUNDED_WIDTH),
        ],
        max_length + WIDTH_MARGIN,
    )
    return profile.select(
        *keys,
        "position",
        "filled",
        "max_length",
        inferred_type.alias("inferred_type"),
        F.when(inferred_type == "text", width).alias("width"),
    )


def cast_to_inferred_type(cell: Column, inferred_type: str) -> Column:
    """Cast a cell to its column's inferred type. Blank cells become null."""
    return (
        blank_to_null(cell)
        if inferred_type == "text"
        else TYPE_PARSERS[inferred_type](F.trim(cell))
    )
