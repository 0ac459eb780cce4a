"""Tests for Excel ingestion, using workbooks built from raw XML."""

import os
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql.types import StructType

from deskmill.operators.quality import check_schema
from deskmill.plans.customers.contacts import merge_contact_history
from deskmill.plans.intake.declared import load_declared_files
from deskmill.plans.sales.orders import load_sales_funnel
from deskmill.sources.landing import Landing
from deskmill.sources.schemas import FEED_SCHEMAS
from deskmill.sources.workbooks import read_workbooks
from tests.support.frames import at, column, on, rows

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 1 is a built-in date format and 2 a custom one; 3 is numeric, with date format characters only in a label.
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts><numFmt numFmtId="164" formatCode="dd/mm/yy"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def write_workbook(path: Path, sheet_data: str, sheet_name: str = "Datos") -> None:
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets><sheet name="{sheet_name}" r:id="x"/></sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships><Relationship Id="x" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/data.xml"/>'
            f'<Relationship Id="s" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="texts.xml"/>'
            f'<Relationship Id="f" Type="{RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/></Relationships>',
        )
        archive.writestr("xl/styles.xml", STYLES_XML)
        archive.writestr(
            "xl/texts.xml",
            f"<sst {MAIN_XMLNS}><si><r><t> ri</t></r><r><t>ch &amp; ñ</t></r></si></sst>",
        )
        archive.writestr(
            "xl/data.xml",
            f"<worksheet {MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        )


def make_text_row_xml(*values: str) -> str:
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)
        + "</row>"
    )


def test_reads_all_cell_types_and_reports_invalid_workbooks(spark, tmp_path):
    header = make_text_row_xml("name", "amount", "name", "day")
    write_workbook(
        tmp_path / "good.xlsx",
        header
        + '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2"><f>1+1.5</f><v>2.5</v></c><c r="D2"><v>46100</v></c></row>'
        + '<row r="5"><c r="B5" t="str"><v>7</v></c></row>',
    )
    write_workbook(tmp_path / "no_sheet.xlsx", header, sheet_name="Otra")
    write_workbook(
        tmp_path / "no_column.xlsx",
        make_text_row_xml("name", "day") + make_text_row_xml("a"),
    )
    write_workbook(tmp_path / "no_rows.xlsx", "")
    write_workbook(
        tmp_path / "cut_off.xlsx", header + make_text_row_xml("lost") + "<row>"
    )
    (tmp_path / "no_archive.xlsx").write_text("made-up garbage")

    scan = read_workbooks(
        spark,
        str(tmp_path),
        "Datos",
        StructType.fromDDL("name string, amount double, day date"),
    )
    expected = [(2, " rich & ñ", 2.5, on("2026-03-19")), (5, None, None, None)]
    assert rows(scan.rows, "sheet_row", "name", "amount", "day") == expected
    assert {
        Path(path).stem: reason.partition(":")[0]
        for path, reason in scan.skipped.items()
    } == {
        "no_sheet": "no sheet named Datos",
        "no_column": "missing columns",
        "no_rows": "empty sheet",
        "cut_off": "corrupt workbook",
        "no_archive": "corrupt workbook",
    }


def test_job_reads_workbooks_directly_from_landing_zone(spark, tmp_path, warehouse):
    folder = tmp_path / "sheet_rows.xlsx" / "ventas"
    folder.mkdir(parents=True)
    for name, units, mtime in (("a año.xlsx", 5, 2_000), ("b.xlsx", 46100, 1_000)):
        date_cells = '<c r="B2" s="1"><v>46100</v></c><c s="2"><v>46101</v></c>'
        write_workbook(
            folder / name,
            make_text_row_xml("order_no")
            + f'<row>{date_cells}<c r="F2" s="3"><v>{units}</v></c></row>',
        )
        os.utime(folder / name, (mtime, mtime))
    landing = Landing(spark, str(tmp_path))
    check_schema(
        landing.read("sheet_rows").schema,
        StructType.fromDDL(FEED_SCHEMAS["sheet_rows"]),
        "sheet_rows",
        ordered=True,
    )
    assert [
        name for _, name in rows(landing.data_rows("ventas"), "line_no", "file_name")
    ] == ["b.xlsx", "a año.xlsx"]

    load_sales_funnel(landing, warehouse)
    loaded_rows = rows(
        warehouse.table("sales_funnel").read(), "units", "entered", "enabled"
    )
    assert loaded_rows == [
        (units, on("2026-03-19"), on("2026-03-20")) for units in (5, 46100)
    ]


def test_declared_sheet_load_overwrites_table(tmp_path, warehouse):
    band_row = "<row><c><v>46100</v></c><c><v>7</v></c></row>"
    write_workbook(
        tmp_path / "bands.xlsx", make_text_row_xml("Desde", "Comisión") + band_row
    )
    for _ in range(2):
        load_declared_files(
            warehouse,
            folder=str(tmp_path),
            table="bands",
            columns="`Comisión` int, Desde date",
            sheet="Datos",
        )
    assert rows(warehouse.table("bands").read(), "sheet_row", "comision", "desde") == [
        (2, 7, on("2026-03-19"))
    ]


def test_date_cells_handle_edge_case_serial_numbers(spark, tmp_path):
    serials = ("4.1666666666666664E-2", "366", "100000.5", "1E+30")
    rows_xml = "".join(f'<row><c s="1"><v>{serial}</v></c></row>' for serial in serials)
    write_workbook(tmp_path / "times.xlsx", make_text_row_xml("at") + rows_xml)
    scan = read_workbooks(
        spark, str(tmp_path), "Datos", StructType.fromDDL("at timestamp_ntz")
    )
    assert column(scan.rows, "at") == [
        at("1899-12-30 01:00"),
        at("1900-12-31"),
        at("2173-10-14 12:00"),
        None,
    ]


def test_merge_prefers_newer_workbook_regardless_of_row_number(
    spark, tmp_path, warehouse
):
    def merge_workbook(name: str, mtime: int, *change_rows: str) -> int:
        path = tmp_path / name / "sheet_rows.xlsx" / "cambios" / f"{name}.xlsx"
        path.parent.mkdir(parents=True, exist_ok=True)
        write_workbook(path, make_text_row_xml("history_id") + "".join(change_rows))
        os.utime(path, (mtime, mtime))
        return merge_contact_history(Landing(spark, str(tmp_path / name)), warehouse)[
            "updated"
        ]

    older_args = (
        "older",
        1_000,
        make_text_row_xml("h0", "c0"),
        make_text_row_xml("h1", "old"),
    )
    assert [
        merge_workbook(*older_args),
        merge_workbook("newer", 2_000, make_text_row_xml("h1", "new")),
        merge_workbook(*older_args),
    ] == [0, 1, 0]
    stored_rows = rows(
        warehouse.table("contact_history").read(),
        "contact_id",
        "first_file",
        "last_file",
    )
    assert stored_rows == [
        ("c0", "older.xlsx", "older.xlsx"),
        ("new", "older.xlsx", "newer.xlsx"),
    ]
