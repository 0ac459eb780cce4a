"""Data skew detection: finds the hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike

_SLOTS_PER_PARTITION = 64
# A hash slot is hot above this multiple of the mean slot size, i.e. one eighth of an average shuffle partition.
_SKEW_FACTOR = 8


def has_hot_key(df: DataFrame, keys: Sequence[ColumnLike]) -> Column:
    """Return a non-nullable predicate that matches all rows with a hot key, including null, and a few false positives.

    Rows are counted per hash slot, so the data shuffled and collected does not grow with key cardinality.
    """
    num_slots = _SLOTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slot = F.pmod(F.xxhash64(*keys), F.lit(num_slots))
    slot_counts = dict(df.groupBy(slot).count().collect())
    threshold = _SKEW_FACTOR * sum(slot_counts.values()) / num_slots
    return slot.isin(
        [slot_id for slot_id, row_count in slot_counts.items() if row_count > threshold]
    )
