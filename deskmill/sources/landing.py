"""Read and validate raw feeds in the landing zone."""

from collections.abc import Mapping, Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmill.errors import UnreadableInputError
from deskmill.functions.columns import filled
from deskmill.operators.quality import MAX_EXAMPLES, check_schema
from deskmill.sources.delimited import (
    FileScan,
    find_empty_files,
    read_delimited,
    read_flat_file,
    build_file_scan,
)
from deskmill.sources.footers import (
    group_files_by_schema,
    parquet_layouts,
    find_files_missing_columns,
)
from deskmill.sources.schemas import FEED_SCHEMAS, OPTIONAL_FEED_SCHEMAS, SHEET_LAYOUTS
from deskmill.sources.workbooks import read_sheet_rows
from deskmill.tables import filesystem
from deskmill.tables.constants import no_rows
from deskmill.tables.scratch import materialize

TEXT_READERS = {"csv": read_delimited, "txt": read_flat_file}
FORMATS = ("parquet", *TEXT_READERS, "json", "xlsx")


def cell(position: int) -> Column:
    """Return the cell at a 1-based position in a sheet row, or null if the row is too short."""
    return F.get("cells", position - 1)


class Landing:
    """Reads each feed with its declared schema from the file or folder ``<folder>/<feed>.<format>``.

    The format is ``parquet``, ``csv`` (quoted, with semicolons or commas), ``txt`` (unquoted, with
    semicolons) or ``json`` (one record per line). ``sheet_rows`` can also be ``xlsx``: a folder with
    one subfolder of workbooks per sheet.

    Overwriting stored rows with a partial delivery would lose data, so reading fails if any file or value
    is unreadable. Append-only jobs can call ``salvage`` instead and report what they skipped.
    ``only`` restricts the given feeds to specific file URIs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        only: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._only = only or {}
        self._scans: dict[str, FileScan] = {}
        self._parquet_examples: dict[str, list[str]] = {}
        self._readable: set[str] = set()
        self._checked: set[str] = set()

    def _format(self, feed: str) -> str | None:
        available_formats = (
            fmt
            for fmt in FORMATS
            if filesystem.exists(self.spark, f"{self.folder}/{feed}.{fmt}")
        )
        return next(available_formats, None)

    def has(self, feed: str) -> bool:
        """Return whether a feed exists in any supported format."""
        return self._format(feed) is not None

    def _path(self, feed: str) -> str:
        if not (fmt := self._format(feed)) or (fmt == "xlsx" and feed != "sheet_rows"):
            raise FileNotFoundError(f"feed {feed!r} has not landed in {self.folder}")
        return f"{self.folder}/{feed}.{fmt}"

    def files(self, feed: str) -> DataFrame:
        """List the path, size and modification time of a feed's current files without opening them."""
        recursive = self._format(feed) not in ("parquet", "json")
        files_df = self.spark.read.load(
            self._path(feed), "binaryFile", recursiveFileLookup=recursive
        )
        return files_df.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )

    def read(self, feed: str, with_files: bool = False) -> DataFrame:
        """Read a feed, raising on unreadable input. The file listing is cached so all job steps see the same files."""
        df, skipped = self.salvage(feed, with_files)
        _raise_on_skipped_files(feed, skipped)
        if feed not in self._readable and self._format(feed) in TEXT_READERS:
            if (
                examples := df.where(filled("unreadable"))
                .select("unreadable")
                .take(MAX_EXAMPLES)
            ):
                raise UnreadableInputError(
                    f"{feed} has values of the wrong type: {[text for (text,) in examples]}"
                )
        self._readable.add(feed)
        return df.drop("unreadable")

    def salvage(self, feed: str, with_files: bool = False) -> FileScan:
        """Read a feed permissively, reporting skipped files and recording values that fail to cast in ``unreadable``."""
        if feed not in self._scans:
            df, skipped = self._open(feed)
            if "unreadable" not in df.columns:
                df = df.withColumn("unreadable", F.lit(None).cast("string"))
            self._scans[feed] = FileScan(df, skipped)
        df, skipped = self._scans[feed]
        if with_files and "file_path" not in df.columns:
            df = df.select("*", "_metadata.file_path")
        return FileScan(df if with_files else df.drop("file_path"), skipped)

    def _open(self, feed: str) -> FileScan:
        fmt = self._format(feed)
        schema = _get_feed_schema(feed)
        paths = [self._path(feed)]
        if feed in self._only:
            paths = list(map(filesystem.literal_path, self._only[feed]))
        if not paths:
            return FileScan(self._load([], fmt, schema), {})
        if fmt == "parquet":
            return self._open_parquet(feed, paths, schema)
        if fmt == "json":
            return FileScan(self._load(paths, "json", schema), {})
        if fmt == "xlsx":
            return read_sheet_rows(self.spark, self._path(feed))
        # Materialize so that the text is not re-parsed by every step and the casts are not inlined into every filter.
        df, skipped = TEXT_READERS[fmt](self.spark, paths, schema)
        return FileScan(materialize(df), skipped)

    def _load(self, paths: list[str], fmt: str, schema: StructType) -> DataFrame:
        if not paths:
            return no_rows(self.spark, f"{schema.toDDL()}, file_path string")
        return self.spark.read.load(
            paths, fmt, schema, basePath=self.folder, mode="FAILFAST"
        ).selectExpr(schema.names)

    def _open_parquet(
        self, feed: str, paths: list[str], schema: StructType
    ) -> FileScan:
        """Read Parquet files, skipping any that are empty or missing columns. A single file is checked on the driver."""
        df = self._load(paths, "parquet", schema)
        if (file_count := filesystem.count_input_files(df)) <= 1:
            groups, empty_files = (
                group_files_by_schema(self.spark, df.inputFiles(), schema.names),
                {},
            )
        else:
            files_df = self.spark.read.load(
                paths, "binaryFile", basePath=self.folder
            ).select("_metadata.file_path")
            groups = parquet_layouts(files_df, schema.names)
            all_listed = sum(group.files for group in groups) >= file_count
            empty_files = (
                {}
                if all_listed
                else find_empty_files(df, [uri for (uri,) in files_df.collect()])
            )
        self._parquet_examples[feed] = [
            filesystem.literal_path(group.example)
            for group in groups
            if not group.missing
        ]
        if skipped := find_files_missing_columns(groups) | empty_files:
            skipped_paths = {urlsplit(uri).path for uri in skipped}
            valid_paths = [
                filesystem.literal_path(uri)
                for uri in df.inputFiles()
                if urlsplit(uri).path not in skipped_paths
            ]
            df = self._load(valid_paths, "parquet", schema)
        return build_file_scan(df, skipped)

    def no_rows(self, feed: str) -> DataFrame:
        """Return an empty DataFrame with the feed's schema."""
        return no_rows(self.spark, FEED_SCHEMAS[feed])

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet feed as a file stream. Callers should validate each micro-batch with ``check_files``."""
        reader = self.spark.readStream.schema(FEED_SCHEMAS[feed]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A glob pattern lets the path match either a folder or a single file.
        return reader.parquet(f"{self.folder}/{{{feed}.parquet}}")

    def check_files(self, feed: str, files_df: DataFrame) -> None:
        """Raise if any Parquet file in ``file_path`` is missing one of the feed's columns."""
        _raise_on_skipped_files(
            feed,
            find_files_missing_columns(
                parquet_layouts(files_df, _get_feed_schema(feed).names)
            ),
        )

    def check(self, *feeds: str, sheets: Sequence[str] = ()) -> None:
        """Validate every file's columns and types up front, so that a job fails fast rather than partway through."""
        for feed in feeds:
            self.read(feed)
            self.check_types(feed)
        if sheets:
            self.sheet_rows(*sheets)
            self.check_types("sheet_rows")

    def check_types(self, feed: str) -> None:
        """Raise on a type mismatch in a non-skipped Parquet or JSON file; ``salvage`` cannot recover such files."""
        if feed in self._checked:
            return
        df = self.salvage(feed).rows
        for path in self._parquet_examples.get(feed, []):
            actual_schema = self.spark.read.parquet(path).schema
            check_schema(
                actual_schema,
                StructType(
                    [field for field in df.schema if field.name in actual_schema.names]
                ),
                feed,
            )
        if self._format(feed) == "json":
            df.write.format("noop").mode("append").save()
        self._checked.add(feed)

    def sheet_rows(self, *sheets: str) -> DataFrame:
        """Return all rows of the given sheets across all files, ignoring unreadable workbooks of other sheets."""
        df, skipped = self.salvage("sheet_rows")
        if skipped and self._format("sheet_rows") == "xlsx":
            skipped_for_sheets = {
                path: reason
                for path, reason in skipped.items()
                if path.split("/")[-2] in sheets
            }
            _raise_on_skipped_files("sheet_rows", skipped_for_sheets)
        else:
            df = self.read("sheet_rows")
        return df.drop("unreadable").where(F.col("sheet").isin(*sheets))

    def sheet_arrival(self) -> Column:
        """Return an arrival-order sort key for sheet rows that is stable when other files are added or removed.

        ``line_no`` is not stable for workbooks, because it is reassigned from the files currently present.
        """
        if self._format("sheet_rows") == "xlsx":
            sort_keys = (
                F.col("modified_at"),
                F.col("file_name"),
                F.col("row_no").cast("long"),
            )
        else:
            sort_keys = (
                F.lit(None).cast("timestamp_ntz"),
                F.lit(None).cast("string"),
                F.col("line_no"),
            )
        return F.struct(
            *(
                key.alias(name)
                for key, name in zip(sort_keys, ("modified_at", "file_name", "line"))
            )
        )

    def data_rows(self, *sheets: str) -> DataFrame:
        """Return the non-header rows of the given sheets across all files, with cells in a single array column."""
        return self.sheet_rows(*sheets).where(F.col("row_no") > 1)

    def sheet(self, name: str, *lineage_columns: str) -> DataFrame:
        """Return a sheet's data rows with ``line_no``, any ``lineage_columns`` and one string column per cell."""
        cells = (
            cell(position).alias(column)
            for position, column in enumerate(SHEET_LAYOUTS[name], 1)
        )
        return self.data_rows(name).select("line_no", *lineage_columns, *cells)


def _get_feed_schema(feed: str) -> StructType:
    return StructType.fromDDL((FEED_SCHEMAS | OPTIONAL_FEED_SCHEMAS)[feed])


def _raise_on_skipped_files(feed: str, skipped: dict[str, str]) -> None:
    if skipped:
        raise UnreadableInputError(
            f"{len(skipped)} files of {feed} cannot be read: {sorted(skipped.items())[:MAX_EXAMPLES]}"
        )
