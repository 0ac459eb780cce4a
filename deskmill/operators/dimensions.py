"""Star-schema dimensions with stable surrogate keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.text import is_blank
from deskmill.operators.joins import anti_join, lookup
from deskmill.operators.loads import upsert
from deskmill.tables.constants import create_single_column_df, create_single_row_df
from deskmill.tables.warehouse import Table

UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps the string natural key ``member`` to the numeric surrogate ``key``.

    Its unknown member has key 0, an empty name and the attribute values in ``unknown``.
    """

    table: Table
    member: str
    key: str
    unknown: Mapping[str, Any] = field(default_factory=dict)


def _assign_surrogate_keys(dimension: Dimension, members_df: DataFrame) -> DataFrame:
    """Assign surrogate keys above the current maximum, adding the unknown member on the initial load.

    Keys are generated per partition, so they have gaps but require no global sort.
    """
    is_initial_load = not dimension.table.exists()
    max_key = (
        UNKNOWN_KEY
        if is_initial_load
        else dimension.table.read().agg(F.max(dimension.key)).first()[0]
    )
    sorted_df = members_df.sortWithinPartitions(dimension.member)
    keyed_df = sorted_df.withColumn(
        dimension.key, F.monotonically_increasing_id() + max_key + 1
    )
    if not is_initial_load:
        return keyed_df
    defaults = {dimension.member: "", dimension.key: UNKNOWN_KEY, **dimension.unknown}
    unknown_cols = (
        F.lit(defaults.get(col.name)).cast(col.dataType).alias(col.name)
        for col in keyed_df.schema
    )
    return keyed_df.unionByName(
        create_single_row_df(members_df.sparkSession, *unknown_cols)
    )


def extend_dimension(
    dimension: Dimension, df: DataFrame, seeds: Sequence[str] = ()
) -> None:
    """Append new, non-blank members from ``df`` and ``seeds`` to the dimension."""
    values_df = df.select(dimension.member)
    if seeds:
        values_df = values_df.union(
            create_single_column_df(df.sparkSession, dimension.member, seeds)
        )
    members_df = values_df.where(~is_blank(dimension.member)).distinct()
    new_members_df = anti_join(
        members_df, dimension.table.read(like=members_df), [dimension.member]
    )
    dimension.table.append(_assign_surrogate_keys(dimension, new_members_df))


def merge_dimension(dimension: Dimension, members_df: DataFrame) -> dict[str, int]:
    """Upsert members, preserving existing surrogate keys. ``members_df`` must have one row per member."""
    source_df = _assign_surrogate_keys(dimension, members_df)
    return upsert(
        dimension.table, source_df, [dimension.member], insert_only=[dimension.key]
    )


def build_fact(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Replace each member column with its surrogate key, using ``UNKNOWN_KEY`` for unmatched members."""
    for dimension in dimensions:
        keys_df = dimension.table.read().select(dimension.member, dimension.key)
        df = (
            lookup(df, keys_df, [dimension.member])
            .fillna(UNKNOWN_KEY, [dimension.key])
            .drop(dimension.member)
        )
    return df


def join_dimension_members(
    fact_df: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Join each dimension's member column by surrogate key, returning null for the unknown member."""
    for dimension in dimensions:
        members_df = dimension.table.read().where(F.col(dimension.key) != UNKNOWN_KEY)
        fact_df = lookup(
            fact_df, members_df.select(dimension.key, dimension.member), [dimension.key]
        )
    return fact_df
