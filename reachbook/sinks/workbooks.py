"""Write single-sheet ``.xlsx`` workbooks. Spark expressions render the XML; tasks only zip it."""

from __future__ import annotations

import zipfile
from collections.abc import Iterable
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    col,
    concat,
    concat_ws,
    datediff,
    expr,
    floor,
    format_string,
    get,
    hour,
    lit,
    minute,
    regexp_replace,
    replace,
    second,
    split,
    transform,
    when,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from reachbook.sinks.files import write_files

# A sheet is limited to 2^20 rows, including the header.
MAX_SHEET_DATA_ROWS = 1_048_575

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_DATE_STYLE, _TIME_STYLE = 1, 2

# Package parts that are identical in every single-sheet workbook (ECMA-376).
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts count="2">'
        '<numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
        '<numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="3"><xf numFmtId="0" xfId="0"/>'
        '<xf numFmtId="164" xfId="0" applyNumberFormat="1"/>'
        '<xf numFmtId="165" xfId="0" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}
_SHEET_START = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetFormatPr defaultColWidth="22" defaultRowHeight="15"/>'

# Characters that are illegal in XML. Workbooks escape them as _xHHHH_.
_ILLEGAL_XML_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"
_NEEDS_ESCAPING_PATTERN = r"[\x00-\x1f&<>_\x{fffe}\x{ffff}]|^ | $"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def _concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; the result is null if any column is null."""
    return concat(*[lit(part) for part in parts])


def _escape_xml(text: Column) -> Column:
    def escape_illegal_char(character: Column) -> Column:
        hex_escape = format_string("_x%04X_", F.ascii(character))
        return when(character.rlike(_ILLEGAL_XML_PATTERN), hex_escape).otherwise(
            character
        )

    escaped = regexp_replace(text, "_(?=x[0-9a-fA-F]{4})", "_x005F_")
    for character, entity in _XML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    fully_escaped = array_join(transform(split(escaped, ""), escape_illegal_char), "")
    return when(text.rlike(_ILLEGAL_XML_PATTERN), fully_escaped).otherwise(escaped)


def _text_cell(text: Column) -> Column:
    """Render the XML that follows a text cell's reference, or null if the cell is blank.

    Inline strings are never evaluated as formulas.
    """
    escaped = _concat('<t xml:space="preserve">', _escape_xml(text))
    content = when(text.rlike(_NEEDS_ESCAPING_PATTERN), escaped).when(
        text != "", _concat("<t>", text)
    )
    return _concat(' t="inlineStr"><is>', content, "</t></is></c>")


def _number_cell(number: Column, style: int = 0) -> Column:
    return _concat(f' s="{style}"><v>', number.cast("string"), "</v></c>")


def _time_cell(timestamp: Column, style: int) -> Column:
    """Render a timestamp as an Excel serial date, truncated to whole seconds.

    Timestamps before March 1900 have no reliable serial date and are written as text.
    """
    seconds = hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
    days = datediff(timestamp, lit("1899-12-30"))
    as_text = _concat(
        ' t="inlineStr"><is><t>',
        timestamp.cast("string").substr(1, 19),
        "</t></is></c>",
    )
    return when(days > 60, _number_cell(days + seconds / 86400, style)).otherwise(
        as_text
    )


def _add_cell_reference(cell: Column, col_idx: Column, row_idx: Column) -> Column:
    """Prefix a cell's XML with a reference such as ``AB12``.

    Spark constant-folds the column letters when ``col_idx`` is a literal.
    """
    letters = []
    for _ in range(3):
        letters.insert(0, when(col_idx >= 0, char(col_idx % 26 + ord("A"))))
        col_idx = floor(col_idx / 26) - 1
    return _concat(
        '<c r="', concat_ws("", *letters), (row_idx + 1).cast("string"), '"', cell
    )


def _text_cells(values: Column, row_idx: Column) -> Column:
    cells = transform(
        values,
        lambda text, col_idx: _add_cell_reference(_text_cell(text), col_idx, row_idx),
    )
    return array_join(cells, "")


def typed_cells(values: Column, kinds: Column) -> Column:
    """Render a row's cell XML from a grid's ``cells`` and ``kinds``, restoring original types."""

    def render_cell(text: Column, col_idx: Column) -> Column:
        kind = when(text != "", get(kinds, col_idx))
        boolean_cell = _concat(
            ' t="b"><v>', (text == "TRUE").cast("int").cast("string"), "</v></c>"
        )
        cell = (
            when(kind == "number", _number_cell(text))
            .when(kind == "time", _time_cell(text.cast("timestamp_ntz"), _TIME_STYLE))
            .when(kind == "truth", boolean_cell)
            .otherwise(_text_cell(text))
        )
        return _add_cell_reference(cell, col_idx, col("row_idx"))

    return array_join(transform(values, render_cell), "")


def table_cells(df: DataFrame, columns: Iterable[str]) -> Column:
    """Render a row's cell XML from DataFrame columns.

    Integer, date and ``timestamp_ntz`` columns keep their type; all others are written as text.
    """
    cells = []
    for col_idx, name in enumerate(columns):
        value = col(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            cell = _number_cell(value)
        elif isinstance(data_type, DateType):
            cell = _time_cell(value.cast("timestamp_ntz"), _DATE_STYLE)
        elif isinstance(data_type, TimestampNTZType):
            cell = _time_cell(value, _TIME_STYLE)
        else:
            cell = _text_cell(value.cast("string"))
        cells.append(_add_cell_reference(cell, lit(col_idx), col("row_idx")))
    return concat_ws("", *cells)


def _serialize_workbook(sheet_rows: Iterable[bytes], target: BinaryIO) -> None:
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, content in _FIXED_PARTS.items():
            archive.writestr(name, _XML_DECLARATION + content)
        with archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f"{_XML_DECLARATION}{_SHEET_START}<sheetData>".encode())
            for chunk in sheet_rows:
                sheet.write(chunk)
            sheet.write(b"</sheetData></worksheet>")


def paginate(
    df: DataFrame, position_col: str, rows_per_file: int = MAX_SHEET_DATA_ROWS
) -> DataFrame:
    """Add ``file_no`` and ``row_idx``, derived from a contiguous, zero-based ``position_col``."""
    if not 0 < rows_per_file <= MAX_SHEET_DATA_ROWS:
        raise ValueError(
            f"A sheet holds 1 to {MAX_SHEET_DATA_ROWS} data rows, not {rows_per_file}"
        )
    return df.withColumns(
        {
            "file_no": expr(f"int({position_col} div {rows_per_file})"),
            "row_idx": expr(f"int({position_col} % {rows_per_file} + 1)"),
        }
    )


def write_workbooks(
    df: DataFrame, folder: str, cells: Column, header: Column, in_order: bool = False
) -> DataFrame:
    """Write one workbook per ``path`` under ``folder``, placing rows by one-based ``row_idx``.

    A row with ``row_idx`` 0 is a placeholder: it adds no data but ensures its workbook is created.

    Args:
        cells: the cell XML from :func:`table_cells` or :func:`typed_cells`.
        header: the header values for sheet row 0, evaluated on each workbook's first row.
        in_order: whether each workbook's rows are already contiguous and sorted in one partition.

    Returns:
        The ``path`` of each written workbook.
    """
    row_idx = col("row_idx")
    row_number = (row_idx + 1).cast("string")
    row_xml = when(row_idx > 0, _concat('<row r="', row_number, '">', cells, "</row>"))
    header_xml = when(
        row_idx <= 1, _concat('<row r="1">', _text_cells(header, lit(0)), "</row>")
    )
    sort_columns = None if in_order else ["row_idx"]
    return write_files(
        df, folder, sort_columns, row_xml, header_xml, _serialize_workbook
    )
