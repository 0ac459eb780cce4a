"""Helpers for writing small test feeds to a landing zone. All people, customers and numbers are fictional."""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from deskmill.sources.schemas import FEED_SCHEMAS, SHEET_LAYOUTS
from tests.support.frames import create_arrow_table, at, on

# Defaults for the columns each feed always populates. Tests can override them.
DEFAULTS = {
    "traffic": {
        "feed": "ATENDIDA",
        "period": "202606",
        "media": "VOICE",
        "interaction_type": "INBOUND",
        "pcrc": "TRIADA NORTE",
    },
    "case_extracts": {
        "extracted_at": at("2026-07-01 06:00"),
        "opened_at": at("2026-06-01 10:00"),
    },
    "case_log": {"feed": "comentario", "loaded_at": at("2026-07-01 06:00")},
    "mail_log": {
        "file_name": "Registro_ANA_PAZ.xlsx",
        "mailbox": "SM1@mesa.example",
        "direction": "Entrada",
    },
    "survey_answers": {"channel": "VOZ", "loaded_on": on("2026-07-01")},
    "refresh_extracts": {
        "extracted_at": at("2026-07-01 06:00"),
        "workspace_id": 1,
        "dataset_id": 1,
    },
    "sheet_rows": {"modified_at": at("2026-07-01 05:00")},
}


def write_feed_file(folder: str | Path, feed: str, records: list[dict]) -> None:
    """Append a Parquet file to a feed, continuing the row numbering from its existing files."""
    feed_dir = Path(folder) / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    row_counts = [pq.read_metadata(path).num_rows for path in feed_dir.iterdir()]
    numbered_records = enumerate(records, sum(row_counts) + 1)
    rows = (
        {"line_no": line_no, "extract_no": line_no, **DEFAULTS.get(feed, {}), **record}
        for line_no, record in numbered_records
    )
    pq.write_table(
        create_arrow_table(FEED_SCHEMAS[feed], rows),
        feed_dir / f"part-{len(row_counts)}.parquet",
    )


def format_feed_csv(feed: str, *records: dict) -> str:
    """Format records as semicolon-delimited CSV with the feed's header."""
    column_names = StructType.fromDDL(FEED_SCHEMAS[feed]).names
    lines = [
        column_names,
        *([str(record.get(name, "")) for name in column_names] for record in records),
    ]
    return "".join(";".join(line) + "\n" for line in lines)


def sheet(
    name: str,
    *data_rows: list | None,
    file: str | None = None,
    header: list | None = None,
) -> list[dict]:
    """Build one file's ``sheet_rows`` records: a header (the declared layout by default), then the data rows."""
    all_rows = [header or list(SHEET_LAYOUTS.get(name, ())), *data_rows]
    metadata = {"sheet": name, "file_name": file or f"{name}.xlsx"}
    return [
        {**metadata, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(all_rows, 1)
    ]


def corrupt_data_pages(files: Iterable[Path]) -> AbstractContextManager:
    """Temporarily corrupt Parquet data pages so that reading rows fails while the footers stay readable."""

    def overwrite_pages(content: bytes) -> bytes:
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        return (
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )

    return _temporarily_corrupt(files, overwrite_pages)


def corrupt_entire_files(files: Iterable[Path]) -> AbstractContextManager:
    """Temporarily corrupt entire files so that even reading a header or footer fails."""
    return _temporarily_corrupt(files, lambda content: b"\xff" * len(content))


@contextmanager
def _temporarily_corrupt(
    files: Iterable[Path], damage: Callable[[bytes], bytes]
) -> Iterator[None]:
    """Corrupt files and then restore them, preserving size and mtime so they are not detected as new files."""

    def overwrite(file: Path, content: bytes) -> None:
        original_stat = file.stat()
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        overwrite(file, damage(content))
        # Remove Hadoop's checksum file, or footer reads would also fail with a checksum error.
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    yield
    for file, content in original_contents.items():
        overwrite(file, content)
