"""Build and read small workbooks without the library's own reader and writer."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

CALL_HEADER = [
    "Acct Id Acc",
    "Call Time",
    "Created By Qcc",
    "Call Action Type Qcc",
    "Call Result Type Qcc",
]
QUEUE_HEADER = ["Acct Number", "Days Delinquent", "Current Date", "Associate"]
GC_HEADER = ["Acct Id Acc", "Days Dlq Acf", "Current Date"]
TITLE_ROWS = [["Contact listing"], ["Printed", "today"], []]


def _sheet_xml(rows: list[list] | str) -> str:
    if isinstance(rows, str):
        return rows
    xml = []
    for row_number, row in enumerate(rows, 1):
        xml.append(f'<row r="{row_number}">')
        for column, value in enumerate(row):
            address = f"{chr(65 + column)}{row_number}"
            if isinstance(value, str):
                text = escape(value, {"\r": "&#13;"})
                xml.append(f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>')
            elif value is not None:
                xml.append(f'<c r="{address}"><v>{value}</v></c>')
        xml.append("</row>")
    return "".join(xml)


def _relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{entries}</Relationships>"


def build_workbook(
    sheets: dict[str, list[list] | str],
    shared: str = "",
    formats: tuple[int | str, ...] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX workbook from rows or raw sheet XML. ``formats`` maps to style IDs from 1.

    Worksheet files in the archive are numbered in reverse tab order.
    """
    members = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    format_ids = [
        code if isinstance(code, int) else 164 + index
        for index, code in enumerate(formats)
    ]
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in [0, *format_ids])
    extra_rels = [("styles", "/xl/styles.xml"), ("sharedStrings", "sharedStrings.xml")]
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            [("worksheet", m) for m in members] + extra_rels
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{tabs}</sheets></workbook>"
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{custom_formats}</numFmts>'
            f"<cellXfs>{styles}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared}</sst>',
    }
    for member, rows in zip(members, sheets.values()):
        data = f"<sheetData>{_sheet_xml(rows)}</sheetData>"
        parts[f"xl/{member}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}">{data}</worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_call_workbook(*calls: list) -> bytes:
    """Build a call log workbook with the standard title rows and header."""
    return build_workbook({"Calls": [*TITLE_ROWS, CALL_HEADER, *calls]})


def build_queue_workbook(*rows: list) -> bytes:
    """Build a queue workbook with a single ``Mid In`` sheet."""
    return build_workbook({"Mid In": [QUEUE_HEADER, *rows]})


def read_workbook(content: bytes | None) -> list[tuple[str, dict[int, list]]] | None:
    """Return each sheet's name and non-blank rows by index, or ``None`` for non-ZIP content."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(member: str, tag: str) -> list:
        if f"xl/{member}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{member}")).getElementsByTagName(
            tag
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            t.data for elem in node.getElementsByTagName(tag) for t in elem.childNodes
        )

    def map_attributes(nodes: list, key_attr: str, value_attr: str) -> dict[str, str]:
        return {
            node.getAttribute(key_attr): node.getAttribute(value_attr) for node in nodes
        }

    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    format_codes = map_attributes(
        read_elements("styles.xml", "numFmt"), "numFmtId", "formatCode"
    ) | {"14": "yy"}
    styles = read_elements("styles.xml", "cellXfs")[0].childNodes
    is_date = [
        "yy" in format_codes.get(style.getAttribute("numFmtId"), "") for style in styles
    ]
    from_1904 = 'date1904="1"' in archive.read("xl/workbook.xml").decode()
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def decode_cell(cell) -> str | None:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type:
            bool_text = "TRUE" if raw_value == "1" else "FALSE"
            return {
                "inlineStr": get_text(cell, "t"),
                "str": raw_value,
                "b": bool_text,
                "e": None,
            }[cell_type]
        if raw_value and is_date[int(cell.getAttribute("s") or 0)]:
            return str(epoch + timedelta(seconds=round(Decimal(raw_value) * 86400)))
        return raw_value and f"{Decimal(raw_value).normalize():f}"

    targets = map_attributes(
        read_elements("_rels/workbook.xml.rels", "Relationship"), "Id", "Target"
    )
    sheets = []
    for rel_id, name in map_attributes(
        read_elements("workbook.xml", "sheet"), "r:id", "name"
    ).items():
        rows = {}
        for cell in read_elements(targets[rel_id], "c"):
            column_letter, row_number = re.fullmatch(
                r"([A-Z])(\d+)", cell.getAttribute("r")
            ).groups()
            if value := decode_cell(cell):
                row = rows.setdefault(int(row_number) - 1, [])
                row += [None] * (ord(column_letter) - 65 - len(row)) + [value]
        sheets.append((name, rows))
    return sheets
