"""Incremental state that lets the traffic load avoid rereading processed files.

A contact from any month, or any installed base extract, may identify the owner of a phone number. Both sources are
stored as min/max aggregates, so new data can be merged in incrementally.
"""

from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.functions.parsing import parse_period
from deskmill.functions.times import within
from deskmill.periods import ALL_PERIODS
from deskmill.plans.traffic.identity import aggregate_caller_evidence, get_line_owners
from deskmill.sources.landing import Landing
from deskmill.sources.ledger import PendingFiles, find_pending_files
from deskmill.tables.warehouse import StagedChanges, Table, Warehouse

RELEASE = "traffic"
EVIDENCE_TABLE = "traffic_caller_evidence"
OWNERS_TABLE = "traffic_line_owners"
FILE_LEDGER_TABLES = {
    "traffic": "traffic_files",
    "installed_base": "traffic_installed_base_files",
}


@dataclass(frozen=True)
class CallerState:
    """Persisted state at the start of a load from ``period`` onward. A full load discards and rebuilds it."""

    warehouse: Warehouse
    period: int

    @cached_property
    def _tables(self) -> dict[str, Table]:
        tables = self.warehouse.released(
            RELEASE, [EVIDENCE_TABLE, OWNERS_TABLE, *FILE_LEDGER_TABLES.values()]
        )
        return tables | {
            EVIDENCE_TABLE: replace(tables[EVIDENCE_TABLE], partition_by="period")
        }

    @cached_property
    def _marks(self) -> dict[str, Any]:
        return (
            {} if self.period == ALL_PERIODS else self._tables[EVIDENCE_TABLE].marks()
        )

    @property
    def next_line(self) -> int | None:
        """The exclusive high-water mark of processed line numbers, or None if no lines have been processed."""
        return self._marks.get("next_line")

    def renews(self, month: int | None) -> bool:
        """Return whether the load recomputes ``month`` instead of appending its new rows."""
        return self.next_line is None or (month is not None and month >= self.period)

    def is_news(self) -> Column:
        """Match raw rows that are unprocessed or in a reloaded month, in a form that allows predicate pushdown."""
        in_reloaded_month = (F.col("period") >= f"{self.period:06d}") & parse_period(
            "period"
        ).isNotNull()
        return within("line_no", self.next_line) | in_reloaded_month

    def arrivals(self, landing: Landing, feed: str) -> PendingFiles:
        """Find and validate the feed's files that are unprocessed or contain traffic for a reloaded month."""
        ledger = (
            None if self.next_line is None else self._tables[FILE_LEDGER_TABLES[feed]]
        )
        needs_reload = (
            F.col("last_period") >= self.period if feed == "traffic" else None
        )
        pending_files = find_pending_files(landing, feed, ledger, needs_reload)
        pending_files.landing.check(feed)
        return pending_files

    def late_rows(self, new_row_counts: Counter) -> dict[int, int]:
        """Count the loadable rows received for each closed month since its last load, including ``new_row_counts``."""
        backlog = (
            Counter(
                {
                    int(month): count
                    for month, count in self._marks.get("late_rows", {}).items()
                }
            )
            + new_row_counts
        )
        return {
            month: count
            for month, count in sorted(backlog.items())
            if not self.renews(month)
        }

    def fold_traffic(
        self, batch: DataFrame, last_line: int | None, late_counts: dict[int, int]
    ) -> tuple[DataFrame, StagedChanges]:
        """Stage the caller evidence for ``batch``; ``earlier_evidence`` provides the remaining history."""
        table = self._tables[EVIDENCE_TABLE]
        draft = table.stage(aggregate_caller_evidence(batch), laid_out=True)
        watermarks = [
            line
            for line in (self.next_line, None if last_line is None else last_line + 1)
            if line is not None
        ]
        metadata = {
            "next_line": max(watermarks, default=None),
            "late_rows": late_counts,
        }
        return draft.read(), {table: (draft, self.renews, metadata)}

    def earlier_evidence(self, schema_template: DataFrame) -> DataFrame:
        table = self._tables[EVIDENCE_TABLE]
        return table.read(
            schema_template,
            {month for month in table.partitions() if not self.renews(month)},
        )

    def fold_lines(
        self, pending_files: PendingFiles
    ) -> tuple[DataFrame, StagedChanges]:
        """Return the owners of all numbers ever seen in the installed base, staging a rewrite only if there are new files."""
        table = self._tables[OWNERS_TABLE]
        if pending_files.new_files is None:
            return table.read(), {}
        owners = get_line_owners(pending_files.landing.read("installed_base"))
        if self.next_line is not None:
            owners = owners.unionByName(table.read(like=owners))
        draft = table.stage(
            owners.groupBy("number").agg(
                *(F.max(name).alias(name) for name in owners.columns[1:])
            )
        )
        return draft.read(), {table: (draft, lambda partition: True)}

    def note_files(self, feed: str, pending_files: PendingFiles) -> StagedChanges:
        """Stage ledger entries for a feed's new files. Traffic entries also record the latest month in each file."""
        files = pending_files.new_files
        table = self._tables[FILE_LEDGER_TABLES[feed]]
        if files is None:
            return {}
        if feed == "traffic":
            file_periods = (
                pending_files.landing.read(feed, with_files=True)
                .select("file_path", "period")
                .distinct()
            )
            last_periods = file_periods.groupBy("file_path").agg(
                F.max(parse_period("period")).alias("last_period")
            )
            files = files.join(last_periods, "file_path", "left")
        return {table: (table.stage(files), lambda partition: self.next_line is None)}
