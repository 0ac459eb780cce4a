"""Multiple lookup joins on a wide DataFrame with a single shuffle of its rows.

Each join to a table that is too large to broadcast shuffles and sorts the rows with all their columns. To avoid that,
the rows are repartitioned once into "shares": partitions of bounded size. Only their distinct keys are joined to each
lookup table, and the matches are shuffled back to the partitions that contain those keys. A partition never receives
more matches than it has rows, regardless of table size or key skew.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.functions.columns import map_values
from deskmill.operators.joins import Keys, Lookup, key_columns, key_expressions

SHARE_COLUMN = "_share"
SHARE_ROWS = 200_000

# Adjacent rows tend to have the same keys and compress well together, so they are assigned in contiguous runs.
_RUNS_PER_SHARE = 100


@dataclass(frozen=True)
class Shares:
    """A split into ``count`` partitions of roughly equal size, where ``number`` computes a row's partition ID."""

    count: int
    number: Column

    @classmethod
    def of_groups(
        cls,
        spark: SparkSession,
        group: Column,
        group_sizes: Mapping[str, int],
        row_number: str,
    ) -> "Shares":
        """Pack a few groups of known size consecutively into partitions of up to roughly ``SHARE_ROWS`` rows.

        Large groups are split by ``row_number`` and small ones are co-located, so writing by group produces few files.
        """
        if not (total_rows := sum(group_sizes.values())):
            return cls(1, F.lit(0))
        num_partitions = max(
            ceil(total_rows / SHARE_ROWS),
            min(total_rows, spark.sparkContext.defaultParallelism),
        )
        rows_per_partition = ceil(total_rows / num_partitions)
        group_offsets = dict(
            zip(group_sizes, accumulate(group_sizes.values(), initial=0), strict=False)
        )
        run_index = F.floor(
            F.col(row_number) / ceil(rows_per_partition / _RUNS_PER_SHARE)
        )
        position = map_values(group, group_offsets) + F.pmod(
            F.xxhash64(run_index), map_values(group, group_sizes)
        )
        return cls(
            num_partitions,
            F.coalesce(F.floor(position / rows_per_partition).cast("int"), F.lit(0)),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's partition ID as ``SHARE_COLUMN``, which the other methods require."""
        return df.withColumn(SHARE_COLUMN, self.number)

    def deal(self, assigned: DataFrame) -> DataFrame:
        """Repartition rows by their assigned partition ID."""
        return assigned.repartitionById(self.count, SHARE_COLUMN)

    def ask(self, assigned: DataFrame, on: Keys) -> DataFrame:
        """Return one row per join key, with an array of the IDs of the partitions that contain it."""
        return (
            assigned.select(SHARE_COLUMN, *key_columns(on))
            .groupBy(*on)
            .agg(F.collect_set(SHARE_COLUMN).alias(SHARE_COLUMN))
        )

    def answer(self, partitioned: DataFrame, matches: DataFrame, on: Keys) -> DataFrame:
        """Join the enriched output of ``ask`` to the partitioned rows, null-safely and without reshuffling them."""
        keys = {SHARE_COLUMN: F.col(SHARE_COLUMN), **key_expressions(on)}
        aliases = {name: f"_entry_{name}" for name in keys}
        right = self.deal(
            matches.withColumn(SHARE_COLUMN, F.explode(SHARE_COLUMN))
        ).withColumnsRenamed(aliases)
        same_partition = keys.pop(SHARE_COLUMN) == F.col(aliases[SHARE_COLUMN])
        same_key = (key.eqNullSafe(F.col(aliases[name])) for name, key in keys.items())
        return partitioned.join(
            right.hint("shuffle_hash"), [same_partition, *same_key], "left"
        ).drop(*aliases.values())

    def lookup_for(self, assigned: DataFrame) -> Lookup:
        """Return a ``lookup`` for partitioned rows. Keys come from ``assigned``, the same rows before the shuffle."""

        def partitioned_lookup(
            partitioned: DataFrame, table: DataFrame, on: Keys
        ) -> DataFrame:
            return self.answer(
                partitioned, self.ask(assigned, on).join(table, list(on)), on
            )

        return partitioned_lookup
