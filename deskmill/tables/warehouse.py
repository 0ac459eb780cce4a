"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, so each load writes to its own folder and then commits
a versioned manifest listing the folders that make up the table::

    <root>/data/load_id=<id>/table_id=<name>/[period=202605/]part-*.parquet
    <root>/tables/<name>/00000007.json

Readers use the latest manifest. A load that fails midway commits nothing, and reloading one month
writes only that partition. An upsert only adds a folder, whose rows supersede earlier rows with
the same key (merge-on-read). Files are never deleted. Each table supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from deskmill.errors import SchemaMismatch
from deskmill.running import run_concurrently
from deskmill.tables import filesystem
from deskmill.tables.changes import (
    FINGERPRINT_COLUMN,
    LOAD_ID_COLUMN,
    TOMBSTONE_COLUMN,
    get_latest_records,
)
from deskmill.tables.constants import no_rows
from deskmill.tables.scratch import new_scratch_path

Partition = int | date | None
PartitionPredicate = Callable[[Partition], bool]
StagedChanges = dict[
    "Table",
    tuple["Draft", PartitionPredicate]
    | tuple["Draft", PartitionPredicate, Mapping[str, Any]],
]

# Data files are never deleted, so every reload increases disk usage.
COMPRESSION = "zstd"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CommitLog:
    """A folder of JSON manifests, versioned consecutively from 1. The highest version is current."""

    spark: SparkSession
    folder: str

    def version(self) -> int:
        return filesystem.count_glob_matches(self.spark, self.folder, "*.json")

    def current(self) -> dict[str, Any]:
        """Return the latest manifest, or an empty dict if there are no commits."""
        return self.at(self.version())

    def at(self, version: int) -> dict[str, Any]:
        return (
            json.loads(
                filesystem.read_text(self.spark, f"{self.folder}/{version:08d}.json")
            )
            if version
            else {}
        )

    def add(self, manifest: Mapping[str, Any], after: Mapping[str, Any]) -> int:
        """Commit and return the version following the manifest ``after``; fail if another writer already committed it."""
        version = after.get("version", 0) + 1
        text = json.dumps({**manifest, "version": version}, indent=1)
        filesystem.create_text_file(
            self.spark, f"{self.folder}/{version:08d}.json", text
        )
        return version


@dataclass(frozen=True)
class Draft:
    """Staged data that can be validated before commit. ``figures`` holds the metrics observed during the write."""

    warehouse: "Warehouse"
    schema: StructType
    folders: list[str]
    figures: Mapping[str, Any] = field(default_factory=dict)

    def read(self) -> DataFrame:
        if not self.folders:
            return no_rows(self.warehouse.spark, self.schema)
        base_path = f"{self.warehouse.root}/data"
        reader = self.warehouse.spark.read.schema(self.schema).option(
            "basePath", base_path
        )
        quoted_columns = (f"`{name.replace('`', '``')}`" for name in self.schema.names)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in self.folders)
        ).selectExpr(*quoted_columns)

    def count(self) -> int:
        return self.read().count() if self.folders else 0

    def without(self, *columns: str) -> "Draft":
        """Drop columns written only for validation or metrics from the read schema."""
        return replace(
            self,
            schema=StructType(
                [column for column in self.schema if column.name not in columns]
            ),
        )

    def showing(self, columns_ddl: str) -> "Draft":
        """Add columns to the read schema. They are null for files that lack them."""
        return replace(
            self, schema=StructType([*self.schema, *StructType.fromDDL(columns_ddl)])
        )

    def loads(self) -> set[str]:
        return set(map(_parse_load_id, self.folders))


@dataclass(frozen=True)
class Table:
    """A stored table, optionally partitioned by one integer or date column and optionally ``pinned`` to a version."""

    warehouse: "Warehouse"
    name: str
    partition_by: str | None = None
    pinned: int | None = None

    @property
    def _journal(self) -> CommitLog:
        return self.warehouse.journal("tables", self.name)

    def _state(self) -> dict[str, Any]:
        return self._journal.at(self.version())

    def version(self) -> int:
        """Return the pinned version if set, otherwise the latest committed version."""
        return self._journal.version() if self.pinned is None else self.pinned

    def exists(self) -> bool:
        return self.version() > 0

    def marks(self) -> dict[str, Any]:
        """Return the metadata committed with the data, such as the last batch applied."""
        return self._state().get("marks", {})

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions from the manifest, without scanning data."""
        return {
            _parse_partition_value(folder)
            for folder in self._state().get("folders", [])
        }

    def partitions_changed_since(self, version: int) -> set[Partition]:
        """Return the partitions with rows added or removed since ``version``."""
        old_folders, current_folders = (
            set(manifest.get("folders", []))
            for manifest in (self._journal.at(version), self._state())
        )
        return set(map(_parse_partition_value, old_folders ^ current_folders))

    def pending_changes(self) -> list[str]:
        """Return the IDs of the loads upserted since the last compaction, oldest first."""
        return self.marks().get("changes", [])

    def published(self) -> Draft:
        """Return all committed rows, including those superseded by later changes."""
        manifest = self._state()
        return Draft(
            self.warehouse, StructType.fromJson(manifest["schema"]), manifest["folders"]
        )

    def read(
        self,
        like: DataFrame | None = None,
        only: Collection[Partition] | None = None,
        fingerprints: bool = False,
    ) -> DataFrame:
        """Read a snapshot, optionally pruned to the partitions in ``only``. Later loads do not affect the result.

        If the table has never been loaded, return an empty DataFrame with the schema of ``like``, or raise without it.
        """
        manifest = self._state()
        if not manifest:
            if like is None:
                raise FileNotFoundError(
                    f"table {self.name!r} has not been loaded into {self.warehouse.root}"
                )
            return no_rows(self.warehouse.spark, like.schema)
        folders = [
            folder
            for folder in manifest["folders"]
            if only is None or _parse_partition_value(folder) in only
        ]
        snapshot = Draft(
            self.warehouse, StructType.fromJson(manifest["schema"]), folders
        ).without(TOMBSTONE_COLUMN, FINGERPRINT_COLUMN)
        projected = (
            snapshot.showing(f"{FINGERPRINT_COLUMN} binary")
            if fingerprints
            else snapshot
        )
        if not (load_ids := manifest["marks"].get("changes")):
            return projected.read()
        with_metadata = projected.showing(
            f"{TOMBSTONE_COLUMN} boolean, {LOAD_ID_COLUMN} string"
        )
        changes = replace(
            with_metadata,
            folders=[
                folder
                for folder in manifest["folders"]
                if _parse_load_id(folder) in load_ids
            ],
        )
        return get_latest_records(
            with_metadata.read(), changes.read(), manifest["marks"]["key"], load_ids
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``rows``, or ``{None}`` for an unpartitioned table."""
        if self.partition_by is None:
            return {None}
        return {row[0] for row in rows.select(self.partition_by).distinct().collect()}

    def new_folder(self) -> str:
        return f"{LOAD_ID_COLUMN}={uuid4().hex}/table_id={_validate_name(self.name)}"

    def stage(
        self, rows: DataFrame, /, laid_out: bool = False, **metrics: Column
    ) -> Draft:
        """Write rows to a new folder without committing them. The file count scales with the data size.

        ``metrics`` are aggregates stored in ``Draft.figures``. They are observed in the write tasks, once per task.
        Set ``laid_out`` to skip rebalancing evenly shuffled rows; each task then writes one file per partition.
        """
        folder = self.new_folder()
        observation = Observation()
        balanced_df = (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by and not laid_out
            else rows
        )
        if metrics:
            balanced_df = balanced_df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        writer = (
            balanced_df.write.partitionBy(self.partition_by)
            if self.partition_by
            else balanced_df.write
        )
        writer.option("compression", COMPRESSION).parquet(
            f"{self.warehouse.root}/data/{folder}"
        )
        return replace(
            self.draft_at(folder, rows.schema),
            figures=observation.get if metrics else {},
        )

    def draft_at(self, folder: str, schema: StructType) -> Draft:
        """Build a draft from the files written to ``folder`` under the data directory."""
        names = filesystem.list_names(
            self.warehouse.spark, f"{self.warehouse.root}/data/{folder}"
        )
        if self.partition_by is None:
            return Draft(self.warehouse, schema, [folder] if names else [])
        partitions = [
            name for name in names if name.startswith(f"{self.partition_by}=")
        ]
        return Draft(
            self.warehouse, schema, [f"{folder}/{name}" for name in partitions]
        )

    def publish(
        self,
        draft: Draft,
        replace_where: PartitionPredicate = lambda partition: True,
        marks: Mapping[str, Any] | None = None,
    ) -> int:
        """Atomically commit a draft, overwriting partitions matching ``replace_where`` (default: all); return the version."""
        base_manifest = self._state()
        retained_folders = [
            folder
            for folder in base_manifest.get("folders", [])
            if not replace_where(_parse_partition_value(folder))
        ]
        base_metadata = dict(base_manifest.get("marks", {}))
        if (
            base_metadata.pop("changes", None)
            and retained_folders
            and "changes" not in (marks or {})
        ):
            raise ValueError(
                f"table {self.name!r} must be compacted before it takes a load that is not by key"
            )
        if retained_folders:
            existing_layout = (
                _get_column_types(StructType.fromJson(base_manifest["schema"])),
                base_manifest["partition_by"],
            )
            if existing_layout != (_get_column_types(draft.schema), self.partition_by):
                raise SchemaMismatch(
                    f"{draft.schema.simpleString()} does not fit table {self.name!r}: {existing_layout}"
                )
        manifest = {
            "schema": draft.schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": list(dict.fromkeys(retained_folders + draft.folders)),
            "marks": {**base_metadata, **(marks or {})},
        }
        return self._journal.add(
            manifest,
            after=base_manifest if self.pinned is None else self._journal.current(),
        )

    def replace(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> Draft:
        """Overwrite the whole table."""
        draft = self.stage(rows)
        self.publish(draft, marks=marks)
        return draft

    def append(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> Draft:
        """Append rows without modifying existing data."""
        draft = self.stage(rows)
        self.publish(draft, lambda partition: False, marks)
        return draft


@dataclass(frozen=True)
class Warehouse:
    """A root folder for tables and published files, such as exports and models."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table, which may not exist yet. Only writers need to set ``partition_by``."""
        return Table(self, name, partition_by)

    def journal(self, kind: str, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{kind}/{_validate_name(name)}")

    def route_rows(
        self,
        rows: DataFrame,
        target_table: Column,
        table_names: Iterable[str],
        partition_by: str | None = None,
        laid_out: bool = False,
    ) -> dict[Table, Draft]:
        """Stage several tables in one pass; ``target_table`` evaluates to each row's destination table name.

        Set ``laid_out`` to skip the shuffle when rows are evenly distributed, with few tables and partitions per task.
        """
        load_folder = f"load_id={uuid4().hex}"
        partition_columns = ["table_id", partition_by] if partition_by else ["table_id"]
        routed_df = rows.withColumn("table_id", target_table)
        balanced_df = (
            routed_df.hint("rebalance", *partition_columns)
            if partition_by and not laid_out
            else routed_df
        )
        balanced_df.write.partitionBy(*partition_columns).option(
            "compression", COMPRESSION
        ).parquet(f"{self.root}/data/{load_folder}")
        tables = [self.table(name, partition_by) for name in table_names]
        output_names = filesystem.list_names(
            self.spark, f"{self.root}/data/{load_folder}"
        )
        written_tables = {
            name.partition("=")[2]
            for name in output_names
            if name.startswith("table_id=")
        }
        if unexpected_tables := written_tables - {table.name for table in tables}:
            raise ValueError(
                f"rows were routed to tables that were not named: {sorted(unexpected_tables)}"
            )
        return {
            table: table.draft_at(f"{load_folder}/table_id={table.name}", rows.schema)
            for table in tables
        }

    def released(self, release: str, table_names: Iterable[str]) -> dict[str, Table]:
        """Return tables pinned to the versions recorded by the release's last successful ``publish_together``."""
        versions = self.journal("releases", release).current().get("tables", {})
        return {
            name: Table(self, name, pinned=versions.get(name)) for name in table_names
        }

    def publish_together(self, release: str, changes: StagedChanges) -> None:
        """Commit each table's staged change, then record all new versions in one release manifest.

        Each change builds on the released version, so commits from a failed attempt are ignored. Unchanged tables
        keep their released version. If two attempts run concurrently, the one that finishes last fails.
        """
        commit_log = self.journal("releases", release)
        manifest = commit_log.current()
        released_versions = manifest.get("tables", {})
        if untracked_versions := {
            table.name: table.version()
            for table in changes
            if table.name not in released_versions
        }:
            manifest = commit_log.at(
                commit_log.add(
                    {"tables": released_versions | untracked_versions}, after=manifest
                )
            )
        commit_tasks = {
            table.name: partial(
                replace(table, pinned=manifest["tables"].get(table.name)).publish,
                *change,
            )
            for table, change in changes.items()
        }
        new_versions = run_concurrently(self.spark, *commit_tasks.values())
        commit_log.add(
            {
                "tables": manifest["tables"]
                | dict(zip(commit_tasks, new_versions, strict=True))
            },
            after=manifest,
        )

    def publish_files(self, name: str, write: Callable[[str], Any]) -> str:
        """Call ``write`` with a new folder path, then commit that folder as the latest version of ``name``."""
        commit_log = self.journal("files", name)
        folder = uuid4().hex
        write(f"{commit_log.folder}/{folder}")
        commit_log.add({"folder": folder}, after=commit_log.current())
        return f"{commit_log.folder}/{folder}"

    def files(self, name: str) -> str:
        """Return the path of the latest folder published under ``name``."""
        commit_log = self.journal("files", name)
        manifest = commit_log.current()
        if not manifest:
            raise FileNotFoundError(
                f"no files named {name!r} have been published in {self.root}"
            )
        return f"{commit_log.folder}/{manifest['folder']}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in schema
        if column.name not in (TOMBSTONE_COLUMN, FINGERPRINT_COLUMN)
    }


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix(f"{LOAD_ID_COLUMN}=")


def _parse_partition_value(entry: str) -> Partition:
    column, value = re.findall(r"(\w+)=([^/]*)", entry)[-1]
    if column == "table_id" or value == _NULL_PARTITION:
        return None
    return int(value) if value.lstrip("-").isdigit() else date.fromisoformat(value)
