"""Read and write delimited text files: quoted extracts, unquoted reports, mixed encodings and exports."""

import csv
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deskmill.functions.columns import any_of, recode
from deskmill.functions.encoding import latin1_to_windows, windows_to_latin1
from deskmill.functions.text import empty_to_null, is_blank, normalize_line_ends
from deskmill.operators.joins import lookup
from deskmill.running import log
from deskmill.sources.records import join_quoted_lines
from deskmill.tables.constants import no_rows
from deskmill.tables.filesystem import literal_path
from deskmill.tables.scratch import materialize

# Quotes inside a field are escaped by doubling; whitespace and microseconds must be preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"
LATIN_1 = "iso-8859-1"
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Most readers cannot split a multiline CSV file, so cap the number of rows per export file.
MAX_ROWS_PER_EXPORT_FILE = 1_000_000


class FileScan(NamedTuple):
    """The rows from valid files and a mapping of skipped file paths to skip reasons."""

    rows: DataFrame
    skipped: dict[str, str]


def build_file_scan(rows: DataFrame, skipped: dict[str, str]) -> FileScan:
    """Build a ``FileScan``, logging a warning per skipped file in case the caller uses only the rows."""
    for path, reason in skipped.items():
        log.warning("skipped %s: %s", path, reason)
    return FileScan(rows, skipped)


def _read_lines(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Recursively read all lines in a folder. ``position`` orders each file's first split and is null elsewhere."""
    in_first_split = F.col("_metadata.file_block_start") == 0
    return spark.read.text(folder, recursiveFileLookup=True).select(
        F.col("_metadata.file_path"),
        F.col("value").alias("line"),
        F.when(in_first_split, F.monotonically_increasing_id()).alias("position"),
    )


def _decode_line(is_utf8: Column) -> Column:
    """Return ``line`` unchanged where ``is_utf8`` is true; otherwise decode it as Windows-1252."""
    return F.when(is_utf8, F.col("line")).otherwise(
        latin1_to_windows(F.decode(F.col("line").cast("binary"), LATIN_1))
    )


def find_empty_files(df: DataFrame, non_empty_uris: Sequence[str]) -> dict[str, str]:
    """Map each input file of ``df`` that is not in ``non_empty_uris`` to a skip reason."""
    non_empty_paths = {urlsplit(uri).path for uri in non_empty_uris}
    return {
        uri: "empty file"
        for uri in df.inputFiles()
        if urlsplit(uri).path not in non_empty_paths
    }


def _quoted_column(header: str) -> Column:
    """Reference a column by its exact name, backtick-quoted because it may contain dots."""
    return F.col(f"`{header.replace('`', '``')}`")


def _transform_string_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = (
        name for name, dtype in rows.dtypes if dtype == "string" and name != "file_path"
    )
    return rows.withColumns(
        {name: transform(_quoted_column(name)) for name in string_columns}
    )


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``. Invalid values become null and are preserved as JSON in ``unreadable``."""
    casts = {
        field.name: _quoted_column(field.name).try_cast(field.dataType)
        for field in schema
    }
    non_string_columns = (
        field.name for field in schema if field.dataType != StringType()
    )
    cast_failures = {
        name: ~is_blank(_quoted_column(name)) & casts[name].isNull()
        for name in non_string_columns
    }
    raw_values = F.struct(
        *(
            F.when(failed, _quoted_column(name)).alias(name)
            for name, failed in cast_failures.items()
        )
    )
    unreadable = F.when(any_of(cast_failures.values()), F.to_json(raw_values)).alias(
        "unreadable"
    )
    return raw_df.select(
        *(value.alias(name) for name, value in casts.items()), "file_path", unreadable
    )


def _read_csv(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType,
    encoding: str,
    **options: str | bool,
) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, **{"multiLine": True, **options}, mode="FAILFAST"
    )
    df = reader.csv(
        list(paths), encoding=LATIN_1 if encoding == WINDOWS_1252 else encoding
    )
    df = df.select("*", "_metadata.file_path")
    return (
        _transform_string_columns(df, latin1_to_windows)
        if encoding == WINDOWS_1252
        else df
    )


class _Layout(NamedTuple):
    """CSV properties that files must share to be read in one scan. ``multi_line`` allows line breaks in fields."""

    encoding: str
    separator: str
    header: tuple[str, ...]
    multi_line: bool

    @classmethod
    def of(
        cls, file_info: Row, separators: str, expected_columns: Sequence[str]
    ) -> "_Layout":
        """Infer a file's layout, choosing the separator that yields the most expected columns in its header."""
        encoding = UTF_8 if file_info.is_utf8 else WINDOWS_1252
        header_line = file_info.first_line.decode(encoding, "replace")
        headers = {
            sep: tuple(next(csv.reader([header_line], delimiter=sep)))
            for sep in separators
        }
        candidates = (
            cls(encoding, sep, header, file_info.multi_line)
            for sep, header in headers.items()
        )
        return max(
            candidates,
            key=lambda layout: len(set(layout.header) & set(expected_columns)),
        )

    def read(
        self, spark: SparkSession, uris: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read the schema's columns as strings, using the first occurrence of a duplicate header name."""
        fields = [
            StructField(f"_{position}", StringType())
            for position in range(len(self.header))
        ]
        for name in schema.names:
            fields[self.header.index(name)] = StructField(name, StringType())
        paths = list(map(literal_path, uris))
        if self.multi_line:
            df = self._read_joined_lines(spark, paths, StructType(fields))
        else:
            df = _read_csv(
                spark,
                paths,
                StructType(fields),
                self.encoding,
                sep=self.separator,
                multiLine=False,
            )
        return df.select(*map(_quoted_column, schema.names), "file_path")

    def _read_joined_lines(
        self, spark: SparkSession, paths: list[str], schema: StructType
    ) -> DataFrame:
        lines_df = spark.read.text(paths).select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_block_length").alias("split_bytes"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
        records_df = join_quoted_lines(
            lines_df.withColumn("line", _decode_line(F.lit(self.encoding == UTF_8))),
            self.separator,
        )
        options = {
            **CSV_OPTIONS,
            "header": False,
            "sep": self.separator,
            "mode": "FAILFAST",
        }
        return records_df.select(
            F.inline(F.array(F.from_csv("record", schema.toDDL(), options))),
            "file_path",
        )


def read_delimited(
    spark: SparkSession,
    folder: str | list[str],
    schema: StructType,
    separators: str = ";,",
    keep_empty: bool = False,
) -> FileScan:
    """Read and union all quoted files under a folder, matching schema columns by header name.

    The separator and column order are inferred from each file's header, and the encoding (UTF-8 or
    Windows-1252) from its bytes. Files missing a schema column are skipped. Line breaks inside fields
    are normalized to LF. Empty fields become null, or empty strings with ``keep_empty``; tokens such as
    ``NA`` remain strings. Values that fail to cast become null and are recorded in ``unreadable``.
    Only one header per file is collected to the driver, and large files are read in parallel even if
    they have multiline fields.
    """
    lines_df = _read_lines(spark, folder)
    first_line = F.min_by("line", "position").cast("binary").alias("first_line")
    is_utf8 = F.bool_and(F.is_valid_utf8("line")).alias("is_utf8")
    multi_line = F.bool_or(F.regexp_count("line", F.lit('"')) % 2 == 1).alias(
        "multi_line"
    )
    file_infos = (
        lines_df.groupBy("file_path").agg(first_line, is_utf8, multi_line).collect()
    )
    skipped = find_empty_files(
        lines_df, [file_info.file_path for file_info in file_infos]
    )
    paths_by_layout = defaultdict(list)
    for file_info in file_infos:
        layout = _Layout.of(file_info, separators, schema.names)
        if missing_columns := [
            name for name in schema.names if name not in layout.header
        ]:
            skipped[file_info.file_path] = (
                f"missing columns: {', '.join(missing_columns)}"
            )
        else:
            paths_by_layout[layout].append(file_info.file_path)

    empty_df = no_rows(
        spark,
        StructType(
            [StructField(name, StringType()) for name in (*schema.names, "file_path")]
        ),
    )
    layout_dfs = [
        layout.read(spark, paths, schema) for layout, paths in paths_by_layout.items()
    ]
    df = reduce(DataFrame.unionByName, layout_dfs, empty_df)
    empty_value = F.lit("" if keep_empty else None)
    df = _transform_string_columns(
        df,
        lambda text: F.coalesce(normalize_line_ends(empty_to_null(text)), empty_value),
    )
    return build_file_scan(_cast_to_schema(df, schema), skipped)


def read_flat_file(
    spark: SparkSession,
    folder: str | list[str],
    schema: StructType,
    separator: str = ";",
) -> FileScan:
    """Read and union unquoted files whose header exactly matches the schema's columns.

    Extra separators stay in the last column, and empty fields become null. Values that fail to cast
    become null and are recorded in ``unreadable``. A file with a mismatched header or a short row is
    skipped entirely, because the report was truncated or its format changed.
    """
    header = separator.join(schema.names)
    num_columns = len(schema)
    fields = F.split("line", rf"\Q{separator}\E", num_columns)
    lines_df = (
        _read_lines(spark, folder)
        .where(F.col("line") != "")
        .withColumn("line", _decode_line(F.is_valid_utf8("line")))
    )
    header_mismatch = F.min_by("line", "position") != header
    skip_reason = recode(
        [
            (header_mismatch, "wrong header"),
            (F.min(F.size(fields)) < num_columns, "short row"),
        ]
    )
    validation_results = dict(lines_df.groupBy("file_path").agg(skip_reason).collect())
    invalid_files = {
        path: reason for path, reason in validation_results.items() if reason
    }
    records_df = lines_df.where(
        (F.col("line") != header) & ~F.col("file_path").isin(list(invalid_files))
    )
    columns = (
        empty_to_null(F.get("fields", index)).alias(name)
        for index, name in enumerate(schema.names)
    )
    df = _cast_to_schema(
        records_df.withColumn("fields", fields).select(*columns, "file_path"), schema
    )
    return build_file_scan(
        df, {**find_empty_files(lines_df, list(validation_results)), **invalid_files}
    )


def read_mixed_encoding_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode files of mixed encodings into ``file_path``, ``encoding`` and ``line``.

    A file is read as UTF-8 if every line is valid UTF-8, and as Windows-1252 otherwise. The encoding
    is detected by aggregating over the file's lines, so large files are still read in splits.
    """
    lines_df = _read_lines(spark, folder).drop("position")
    encodings_df = materialize(
        lines_df.groupBy("file_path").agg(
            F.bool_and(F.is_valid_utf8("line")).alias("is_utf8")
        )
    )
    is_utf8 = F.col("is_utf8")
    return lookup(lines_df, encodings_df, ["file_path"]).select(
        "file_path",
        F.when(is_utf8, UTF_8).otherwise(WINDOWS_1252).alias("encoding"),
        _decode_line(is_utf8).alias("line"),
    )


def read_mixed_encoding_csv(
    spark: SparkSession, folder: str, columns: dict[str, str], separator: str = ";"
) -> DataFrame:
    """Parse unquoted files of mixed encodings into string columns; ``columns`` maps header names to output names."""
    records_df = read_mixed_encoding_lines(spark, folder).where(
        ~F.col("line").isin("", separator.join(columns))
    )
    fields = (
        empty_to_null(F.get("fields", index)).alias(name)
        for index, name in enumerate(columns.values())
    )
    parsed_df = records_df.withColumn(
        "fields", F.split("line", rf"\Q{separator}\E", len(columns))
    )
    return parsed_df.select(*fields, "encoding", "file_path")


def write_delimited(
    rows: DataFrame, folder: str, separator: str = ";", encoding: str = UTF_8
) -> None:
    """Export rows to a new folder, preserving column order, with a header in each file and CRLF line endings."""
    if encoding == WINDOWS_1252:
        rows = _transform_string_columns(rows, windows_to_latin1)
        encoding = LATIN_1
    writer = rows.write.options(
        **CSV_OPTIONS,
        timestampNTZFormat=EXPORT_TIME_FORMAT,
        maxRecordsPerFile=MAX_ROWS_PER_EXPORT_FILE,
    )
    writer.csv(folder, sep=separator, lineSep="\r\n", encoding=encoding, emptyValue="")


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    separator: str = ";",
    encoding: str = UTF_8,
) -> DataFrame:
    """Read the output of ``write_delimited``. Values round-trip unchanged, except that empty strings become null."""
    df = _read_csv(
        spark,
        [folder],
        schema,
        encoding,
        sep=separator,
        timestampNTZFormat=EXPORT_TIME_FORMAT,
    )
    return df.drop("file_path")
