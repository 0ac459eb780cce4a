"""Building blocks for conditions and ordered rule lists."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
Rules = Iterable[tuple[Column, Any]]


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def filled(*columns: ColumnLike) -> Column:
    """Check that all given columns are non-null; unlike ``dropna``, this supports predicate pushdown."""
    return all_of(map(F.isnotnull, columns))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def recode(rules: Rules, default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching ``(condition, value)`` rule."""
    first_rule, *remaining_rules = rules
    return reduce(
        lambda acc, rule: acc.when(*rule), remaining_rules, F.when(*first_rule)
    ).otherwise(default)


def map_values(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Look up values in a small literal map; unmapped values become null."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)),
        column,
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in the given order."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.array_except(
        labels.cast("array<string>"), F.array(F.lit(None).cast("string"))
    )


def clamp(column: ColumnLike, low: int, high: int) -> Column:
    """Clamp a number to ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def join_or_null(items: ColumnLike, separator: str) -> Column:
    """Join array elements into a string; return null for an empty array."""
    return F.when(F.size(items) > 0, F.array_join(items, separator))
