"""Table maintenance deferred from the daily loads to off-peak hours."""

from deskmill.operators.loads import compact
from deskmill.running import Report, log_report
from deskmill.tables import filesystem
from deskmill.tables.warehouse import Warehouse


def compact_tables(
    warehouse: Warehouse, *, table: str | None = None, after_merges: int = 1
) -> Report:
    """Compact appended changes in one table or all tables, skipping any with fewer than ``after_merges`` pending merges.

    Query results are unchanged, but reads no longer need to resolve the latest row per key. The report gives the number
    of partitions rewritten per table.
    """
    names = (
        [table]
        if table
        else filesystem.list_names(warehouse.spark, f"{warehouse.root}/tables")
    )
    states = {name: warehouse.journal("tables", name).current() for name in names}
    tables = (
        warehouse.table(name, state.get("partition_by"))
        for name, state in states.items()
    )
    tables_to_compact = (
        target
        for target in tables
        if len(target.pending_changes()) >= max(after_merges, 1)
    )
    return log_report(
        "compaction",
        rewritten={target.name: len(compact(target)) for target in tables_to_compact},
    )
