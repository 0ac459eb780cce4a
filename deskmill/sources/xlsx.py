"""Streaming parser for one sheet of an .xlsx archive. This is the only code that runs in Python workers."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

TEXT = "text"
NUMBER = "number"
DATE = "date"
# Number format IDs that the .xlsx specification reserves for date formats.
BUILT_IN_DATE_FORMATS = ("14", "15", "16", "17", "22")

ROWS_PER_BATCH = 10_000
ROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("kinds", pa.list_(pa.string())),
        ("problem", pa.string()),
    ]
)


def _iter_elements(archive: ZipFile, part_path: str, tag: str) -> Iterator[Element]:
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _text(item: Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference, e.g. 0 for A7 and 26 for AA7."""
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _resolve_part_paths(archive: ZipFile, sheet: str | None) -> dict[str, str]:
    """Resolve the archive paths of ``sharedStrings``, ``styles`` and the requested ``sheet`` (the first if None)."""
    paths_by_id, part_paths = {}, {}
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        paths_by_id[rel.get("Id")] = part_paths[
            rel.get("Type", "").rpartition("/")[2]
        ] = path
    for entry in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        if sheet in (None, entry.get("name")):
            attributes = {
                name.rpartition("}")[2]: value for name, value in entry.items()
            }
            return {**part_paths, "sheet": paths_by_id[attributes["id"]]}
    return part_paths


def _read_date_styles(archive: ZipFile, part_path: str) -> set[str]:
    """Return the indexes of date-formatted cell styles. Only the style distinguishes a date from a number."""
    styles = ElementTree.fromstring(archive.read(part_path))
    date_format_ids = set(BUILT_IN_DATE_FORMATS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode", "")
        )
        if re.search("[dDyY]", without_literals):
            date_format_ids.add(custom_format.get("numFmtId"))
    indexed_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in indexed_styles
        if style.get("numFmtId") in date_format_ids
    }


def _parse_cells(
    row: Element, shared_strings: list[str], date_styles: set[str]
) -> dict[str, list]:
    """Return a row's cell values and types by position. Formula cells return their last calculated value."""
    cells, cell_types = [], []
    for cell in row.iterfind("{*}c"):
        padding = _column_index(cell.get("r")) - len(cells) if cell.get("r") else 0
        storage_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        cell_type = TEXT
        if storage_type == "n":
            cell_type = DATE if cell.get("s") in date_styles else NUMBER
        elif storage_type == "s" and value:
            value = shared_strings[int(value)]
        elif storage_type == "inlineStr":
            value = "".join(map(_text, cell.iterfind("{*}is")))
        cells += [None] * padding + [value or None]
        cell_types += [TEXT] * padding + [cell_type]
    return {"cells": cells, "kinds": cell_types}


def _iter_sheet_rows(content: bytes, sheet: str | None) -> Iterator[dict]:
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            part_paths = _resolve_part_paths(archive, sheet)
            if "sheet" not in part_paths:
                yield {"problem": f"no sheet named {sheet}"}
                return
            strings_path = part_paths.get("sharedStrings")
            styles_path = part_paths.get("styles")
            shared_strings = (
                [_text(item) for item in _iter_elements(archive, strings_path, "si")]
                if strings_path
                else []
            )
            date_styles = (
                _read_date_styles(archive, styles_path) if styles_path else set()
            )
            row_no = 0
            for row in _iter_elements(archive, part_paths["sheet"], "row"):
                row_no = int(row.get("r", row_no + 1))
                yield {
                    "row_no": row_no,
                    **_parse_cells(row, shared_strings, date_styles),
                }
            if row_no == 0:
                yield {"problem": "empty sheet"}
    except (
        BadZipFile,
        zlib.error,
        EOFError,
        ElementTree.ParseError,
        LookupError,
        ValueError,
    ) as error:
        yield {"problem": f"corrupt workbook: {error}"}


def unpack_workbooks(
    files: Iterator[pa.RecordBatch], sheet: str | None
) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``path`` and ``content`` into batches of sheet rows. Errors yield a row with ``problem`` set."""
    for batch in files:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for rows in batched(
                _iter_sheet_rows(content.as_py(), sheet), ROWS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": path, **row} for row in rows], ROW_SCHEMA
                )
