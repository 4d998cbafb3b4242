"""Parse a workbook's bytes into rows of string cells. Runs on executors.

Spark has no spreadsheet data source, so this is the only ingestion step implemented in Python.
It only extracts cell values; headers, layouts, casting and validation are left to Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Rows = Iterator[tuple[int, list[str | None]]]

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Non-field tokens in a custom format: quoted literals, colours, locales and escaped characters.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_COMPOUND_FILE_SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
_CHUNK_BYTES = 16 * 1024


class _Number(str):
    kind = "number"


class _Time(str):
    kind = "time"


class _Boolean(str):
    kind = "truth"


def get_cell_kind(text: str | None) -> str | None:
    """Return the original type of a cell from :func:`read_sheets`.

    The result is ``number``, ``time`` or ``truth`` (boolean), or ``None`` for text and blank cells.
    """
    return getattr(text, "kind", None)


def read_sheets(content: bytes) -> Iterator[tuple[str, Rows]]:
    """Yield each sheet's name and its ``(row index, cells)`` pairs, in tab order.

    Blank cells are ``None`` and trailing blanks are dropped. Corrupt content raises an error,
    possibly after some rows have been yielded.
    """
    if content.startswith(_COMPOUND_FILE_SIGNATURE):
        return _read_binary_sheets(content)
    archive = zipfile.ZipFile(io.BytesIO(content))
    if corrupt_member := archive.testzip():
        raise zipfile.BadZipFile(f"{corrupt_member} is damaged")
    if "xl/workbook.bin" in archive.namelist():
        return _read_binary_sheets(content)
    return _Workbook(archive).sheets()


class _Workbook:
    """An Office Open XML workbook."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self.archive = archive
        workbook_part = dict(self._links("").values())["officeDocument"]
        self.book, self.links = self._parse(workbook_part), self._links(workbook_part)
        self.namespace = self.book.tag.removesuffix("workbook")
        self.value_tag = f"{self.namespace}v"
        parts = dict(self.links.values())
        shared_strings = (
            self._children(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self.strings = [_extract_text(item) for item in shared_strings]
        self.date_styles = _find_date_styles(self._parse(parts.get("styles")))
        settings = self.book.findall("{*}workbookPr")
        self.from_1904 = any(
            entry.get("date1904") in ("1", "true") for entry in settings
        )

    def sheets(self) -> Iterator[tuple[str, Rows]]:
        for sheet in self.book.find("{*}sheets"):
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            yield _unescape(sheet.get("name")), self._rows(self.links[rel_id][1])

    def _parse(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self.archive.read(part))
            if part
            else Element("absent")
        )

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target archive member."""
        folder, name = posixpath.split(part)
        relationships = {}
        for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(posixpath.join(folder, rel.get("Target")))
            relationships[rel.get("Id")] = posixpath.basename(
                rel.get("Type")
            ), target.lstrip("/")
        return relationships

    def _children(self, part: str, parent_path: str) -> Iterator[Element]:
        """Stream an element's children, removing them from the tree to keep memory use bounded."""
        builder = ElementTree.TreeBuilder()
        tree = builder.start("tree", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as source:
            while chunk := source.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in tree.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from tree.findall(f"{parent_path}/*")

    def _rows(self, part: str) -> Rows:
        cell_tag = f"{self.namespace}c"
        col_indexes = _ColumnIndexCache()
        row_number = 0
        for row in self._children(part, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            col_idx = -1
            values = {}
            for cell in row.findall(cell_tag):
                cell_ref = cell.get("r")
                col_idx = (
                    col_indexes[cell_ref.rstrip("0123456789")]
                    if cell_ref
                    else col_idx + 1
                )
                if text := self._text(cell):
                    values[col_idx] = text
            yield row_number - 1, list(
                map(values.get, range(max(values, default=-1) + 1))
            )

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell))
        raw_value = cell.findtext(self.value_tag)
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "str":
            return _unescape(raw_value)
        if cell_type == "b":
            return _format_value(raw_value in ("1", "true"))
        if cell_type == "d":
            return _format_value(datetime.fromisoformat(raw_value.removesuffix("Z")))
        if cell.get("s", "0") in self.date_styles and (
            timestamp := self._time(float(raw_value))
        ):
            return _format_value(timestamp)
        return (
            _Number(int(raw_value))
            if raw_value.isdigit()
            else _format_value(float(raw_value))
        )

    def _time(self, serial: float) -> datetime | None:
        """Convert an Excel serial date to a datetime, or return ``None`` if it is out of range."""
        if self.from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # The 1900 date system incorrectly treats 1900 as a leap year.
            epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        try:
            return epoch + timedelta(seconds=(serial * 86400 + 0.5) // 1)
        except OverflowError:
            return None


def _read_binary_sheets(content: bytes) -> Iterator[tuple[str, Rows]]:
    """Read ``.xls`` or ``.xlsb`` with pandas, which raises an error naming any missing engine."""
    import pandas as pd

    def iter_rows(pdf: pd.DataFrame) -> Rows:
        for row_idx, row in enumerate(pdf.itertuples(index=False)):
            cells = [
                None if pd.isna(value) else _format_value(value) or None
                for value in row
            ]
            while cells and cells[-1] is None:
                cells.pop()
            yield row_idx, cells

    sheets = pd.read_excel(
        io.BytesIO(content), sheet_name=None, header=None, dtype=object, na_filter=False
    )
    return ((name, iter_rows(pdf)) for name, pdf in sheets.items())


def _format_value(value: object) -> str:
    if isinstance(value, datetime):
        return _Time(value.isoformat(" ", "seconds"))
    if isinstance(value, float):
        return _Number(format(Decimal(repr(value + 0.0)).normalize(), "f"))
    if isinstance(value, bool):
        return _Boolean(str(value).upper())
    return _Number(value) if isinstance(value, int) else str(value)


def _extract_text(item: Element) -> str:
    """Extract the text of a plain or rich string, ignoring formatting and phonetic guides."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(child.findtext("{*}t", ""))
    return _unescape("".join(fragments))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match.group(1), 16)), text)


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of date and time styles, as strings to match a cell's ``s`` attribute."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        fields = _FORMAT_DECORATION.sub("", custom_format.get("formatCode", "").lower())
        is_date[int(custom_format.get("numFmtId"))] = any(
            letter in fields for letter in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


class _ColumnIndexCache(dict):
    """A memoized mapping from column letters to zero-based indexes."""

    def __missing__(self, letters: str) -> int:
        if not re.fullmatch("[A-Z]{1,3}", letters):
            raise ValueError(f"{letters} is not a column")
        prefix_value = self[letters[:-1]] + 1 if len(letters) > 1 else 0
        self[letters] = prefix_value * 26 + ord(letters[-1]) - ord("A")
        return self[letters]
