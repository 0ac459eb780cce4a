"""The ``warc`` Spark data source: read web archives with predicate pushdown on header columns, and append to them."""

import json
import math
import operator
import zlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from deskmill.llm.frames import BATCH_BYTES, Batches
from deskmill.llm.warc_records import (
    Header,
    WarcError,
    find_split_offsets,
    gzip_member,
    read_records,
    serialize_record,
    open_split,
    split_http,
)

# Header fields exposed as top-level columns. All others go in the ``headers`` map, keyed by lowercase name.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
REQUIRED_COLUMNS = ("record_type", "record_id", "date")
PARTITION_BYTES = 128 << 20
MAX_CONCURRENT_RENAMES = 32
SCHEMA = pa.schema(
    {
        **dict.fromkeys(FIELDS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)

_FILTER_OPERATORS: dict[type, Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, values: value in values,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_NULL_FILTERS = (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)


class WarcSource(ds.DataSource):
    """Data source for a ``.warc`` or ``.warc.gz`` file, or a directory of them, on any PyArrow filesystem.

    Read options: ``payloads`` (false reads headers only), ``partition_bytes``, ``min_partitions`` and ``cuts`` (the
    offsets from ``plan_splits`` at which files are split across tasks).

    Write options: ``file_bytes`` and ``level`` (gzip compression level; 0 writes uncompressed files).

    Load a new DataFrame for each set of predicates, or use ``archives.read_warc``, whose DataFrames are safe to reuse.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """An input split covering the records that begin in ``[start, stop)`` of a file of ``size`` bytes."""

    path: str
    start: int
    stop: int
    size: int

    def __str__(self) -> str:
        is_whole_file = self.stop - self.start == self.size
        return (
            self.path
            if is_whole_file
            else f"{self.path}, bytes {self.start} to {self.stop}"
        )


def plan_splits(
    spark: SparkSession, address: str, threshold_bytes: int, min_split_bytes: int
) -> str:
    """Return a JSON mapping from path to split offsets for each file larger than ``threshold_bytes``.

    Spark tasks scan the record headers and pick offsets at least ``min_split_bytes`` apart. Splitting a file never
    changes which records are read.
    """

    def scan_split_offsets(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _opened(address, path, path) as file:
                yield pa.record_batch(
                    {
                        "path": [path],
                        "cuts": pa.array(
                            [find_split_offsets(file, min_split_bytes)],
                            pa.list_(pa.int64()),
                        ),
                    }
                )

    if not (
        large_paths := [
            file.path for file in _list_archives(address) if file.size > threshold_bytes
        ]
    ):
        return "{}"
    paths_df = spark.createDataFrame(pa.table({"path": large_paths})).repartition(
        len(large_paths)
    )
    return json.dumps(
        dict(
            paths_df.mapInArrow(
                scan_split_offsets, "path string, cuts array<long>"
            ).collect()
        )
    )


def _list_archives(address: str) -> list[fs.FileInfo]:
    filesystem, path = fs.FileSystem.from_uri(address)
    if (path_info := filesystem.get_file_info(path)).is_file:
        return [path_info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
    ]


@contextmanager
def _opened(address: str, path: str, name: object) -> Iterator[pa.NativeFile]:
    """Open ``path`` on the filesystem of ``address``, re-raising corruption errors with ``name`` as a prefix."""
    try:
        with fs.FileSystem.from_uri(address)[0].open_input_file(path) as file:
            yield file
    except (WarcError, EOFError, zlib.error) as error:
        raise WarcError(f"{name}: {error}") from error


class WarcReader(ds.DataSourceReader):
    """Parses each record's header and reads its block only if the header matches the pushed-down predicates."""

    def __init__(self, options: Mapping[str, str], columns: list[str]):
        self._path = options["path"]
        self._schema = pa.schema(SCHEMA.field(name) for name in columns)
        self._payloads = options.get("payloads", "true").lower() == "true" and {
            "payload",
            "http_headers",
        } & {*columns}
        self._partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self._cuts = json.loads(options.get("cuts", "{}"))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._predicates: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down predicates on header columns. Spark re-evaluates every filter, so its null semantics apply."""
        self._predicates = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return filters

    def partitions(self) -> list[ds.InputPartition]:
        """Assign files, or splits of very large ones, round-robin and largest first to balance partition sizes."""
        files = _list_archives(self._path)
        splits = sorted(
            chain.from_iterable(map(self._ranges, files)),
            key=lambda split: (split.start - split.stop, split),
        )
        target_partitions = max(
            self._min_partitions,
            math.ceil(sum(file.size for file in files) / self._partition_bytes),
        )
        num_partitions = max(1, min(target_partitions, len(splits)))
        return [
            ds.InputPartition(splits[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: ds.InputPartition) -> Batches:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self, file: fs.FileInfo) -> Iterator[FileRange]:
        for start, stop in pairwise([0, *self._cuts.get(file.path, []), file.size]):
            yield FileRange(file.path, start, stop, file.size)

    def _rows(self, split: FileRange) -> Iterator[dict]:
        with _opened(self._path, split.path, split) as file:
            for header, read_block in read_records(
                open_split(file, split.start, split.stop)
            ):
                row = _header_columns(header) | {"file": split.path}
                if all(
                    _evaluate_predicate(predicate, row)
                    for predicate in self._predicates
                ):
                    yield (
                        row | _block_columns(row["content_type"], read_block())
                        if self._payloads
                        else row
                    )


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes temporary ``.open`` files, which readers ignore, and renames only those from committed task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 << 20))
        self._level = int(options.get("level", 3))

    def write(self, batches: Batches) -> WrittenFiles:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(output_dir)
        records = (self._record(row) for batch in batches for row in batch.to_pylist())
        filenames = []
        for first_record in records:
            filenames.append(f"{uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                f"{output_dir}/{filenames[-1]}.open", None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WrittenFiles(filenames)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        filesystem.create_dir(output_dir)
        paths = [
            f"{output_dir}/{name}" for message in messages for name in message.names
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda path: filesystem.move(f"{path}.open", path), paths))

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Delete the uncommitted files created by this write's tasks."""
        filesystem, output_dir = fs.FileSystem.from_uri(self._path)
        temp_paths = [
            f"{output_dir}/{name}.open"
            for message in messages
            if message
            for name in message.names
        ]
        for file in filesystem.get_file_info(temp_paths):
            if file.is_file:
                filesystem.delete_file(file.path)

    def _record(self, row: dict) -> bytes:
        if missing := [
            column for column in REQUIRED_COLUMNS if row.get(column) is None
        ]:
            raise ValueError(f"a record needs {', '.join(missing)}")
        fields = [(field, row.get(column)) for column, field in FIELDS.items()] + (
            row.get("headers") or []
        )
        http = row.get("http_headers")
        block = (b"" if http is None else f"{http}\r\n\r\n".encode("latin-1")) + (
            row.get("payload") or b""
        )
        record = serialize_record(
            {name: value for name, value in fields if value is not None}, block
        )
        return gzip_member(record, self._level) if self._level else record


def _header_columns(header: Header) -> dict:
    extra_headers = dict(header)
    columns = {
        column: extra_headers.pop(field.lower(), None)
        for column, field in FIELDS.items()
    }
    return columns | {
        "content_length": int(extra_headers.pop("content-length")),
        "headers": extra_headers,
    }


def _block_columns(content_type: str | None, block: bytes) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, payload = split_http(block)
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _is_header_predicate(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_predicate(predicate.child)
    return isinstance(
        predicate, (*_FILTER_OPERATORS, *_NULL_FILTERS)
    ) and predicate.attribute[0] in (*FIELDS, "content_length")


def _evaluate_predicate(predicate: ds.Filter, row: dict) -> bool:
    if isinstance(predicate, ds.Not):
        return not _evaluate_predicate(predicate.child, row)
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if isinstance(predicate, _NULL_FILTERS):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return value is not None and _FILTER_OPERATORS[type(predicate)](
        value, predicate.value
    )
