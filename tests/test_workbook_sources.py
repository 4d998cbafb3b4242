"""Tests for workbook decoding. The corrupt files used here are synthetic."""

import io
import zipfile
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reachbook.sources import workbooks
from reachbook.sources.landing import read_files, read_uploads
from reachbook.sources.xlsx import read_sheets
from tests.compare import assert_rows, collect_sorted_rows
from tests.plain_uploads import is_workbook_name
from tests.workbooks import build_workbook, read_workbook

COMPOUND_FILE_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")


def decode_sheets(content):
    return [(name, list(rows)) for name, rows in read_sheets(content)]


def decode_single_row(cells, **options):
    ((_, [(_, row)]),) = decode_sheets(
        build_workbook({"s": f"<row>{cells}</row>"}, **options)
    )
    return row


def test_decodes_cell_types():
    shared_strings = "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>guide</t></rPh></si>"
    shared_strings += "<si><t/></si>"
    cells = {
        '<c t="s"><v>0</v></c>': "rich",
        '<c t="s"><v>1</v></c>': None,
        '<c t="inlineStr"><is><t> N/A </t></is></c>': " N/A ",
        '<c t="str"><f>A1</f><v>a_x000D_b_x005F_x0041_</v></c>': "a\rb_x0041_",
        '<c t="e"><v>#N/A</v></c>': None,
        '<c s="0"/>': None,
        '<c t="b"><v>1</v></c>': "TRUE",
        '<c t="b"><v>0</v></c>': "FALSE",
        '<c t="d"><v>2024-02-01T07:08:09Z</v></c>': "2024-02-01 07:08:09",
        "<c><f>1+1</f><v>2</v></c>": "2",
    }
    assert decode_single_row("".join(cells), shared=shared_strings) == list(
        cells.values()
    )


@pytest.mark.parametrize(
    "stored, text",
    [
        ("1.23456789E+9", "1234567890"),
        ("12.50", "12.5"),
        ("100.0", "100"),
        ("1E-7", "0.0000001"),
    ]
    + [("-0", "0"), ("-3", "-3"), ("1.1000000000000001", "1.1"), ("9" * 20, "9" * 20)],
)
def test_numbers_decode_as_plain_decimals(stored, text):
    assert decode_single_row(f"<c><v>{stored}</v></c>") == [text]


@pytest.mark.parametrize(
    "number_format, serial, from_1904, text",
    [
        (14, "45323", False, "2024-02-01 00:00:00"),
        (14, "43861", True, "2024-02-01 00:00:00"),
        (22, "45323.9999999", False, "2024-02-02 00:00:00"),
        (14, "59", False, "1900-02-28 00:00:00"),
        (14, "61", False, "1900-03-01 00:00:00"),
        ("[$-409]d\\-mmm;@", "45323.5", False, "2024-02-01 12:00:00"),
        ('0" days"', "45", False, "45"),
        ("[Red]0.0\\d", "45", False, "45"),
        (14, "1234567890", False, "1234567890"),
    ],
)
def test_dates_respect_number_format_and_date_system(
    number_format, serial, from_1904, text
):
    cell = f'<c s="1"><v>{serial}</v></c>'
    assert decode_single_row(cell, formats=(number_format,), from_1904=from_1904) == [
        text
    ]


def test_decodes_sparse_blank_and_long_sheets_in_tab_order():
    long_sheet = [[f"row {number}"] for number in range(3000)]
    sparse = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert decode_sheets(
        build_workbook({"z": sparse, "blank": [], "a": long_sheet})
    ) == [
        ("z", [(2, [None] * 27 + ["1", "2"]), (3, ["3"])]),
        ("blank", []),
        ("a", list(enumerate(long_sheet))),
    ]


@pytest.mark.parametrize("kind", ["xls", "xlsb"])
def test_binary_formats_are_delegated_to_pandas(monkeypatch, kind):
    sheet = [["007", 12.0, True, datetime(2024, 2, 1)], ["", float("nan"), 1.5, ""]]
    monkeypatch.setattr(
        pd, "read_excel", lambda *_, **__: {"s": pd.DataFrame(sheet, dtype=object)}
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("xl/workbook.bin", b"")
    rows = [(0, ["007", "12", "TRUE", "2024-02-01 00:00:00"]), (1, [None, None, "1.5"])]
    assert decode_sheets(
        COMPOUND_FILE_SIGNATURE if kind == "xls" else buffer.getvalue()
    ) == [("s", rows)]


def test_corrupt_files_yield_no_rows_and_do_not_fail_scan(frame):
    valid = build_workbook({"s": [["kept"]]})
    corrupt = [
        build_workbook({"fine": [["lost"]] * 12_000, "broken": "<row>"}),
        build_workbook({"s": '<row><c t="s"><v>5</v></c></row>'}),
        build_workbook({}),
        valid.replace(b"kept", b"flip"),
        *(valid[:-30], b"a,b\n1,2\n", COMPOUND_FILE_SIGNATURE, b"", None),
    ]
    contents = list(enumerate([valid, *corrupt]))
    files = frame("file_id long, content binary", contents).selectExpr(
        "*", "'a.xls' AS file_path"
    )
    assert collect_sorted_rows(workbooks.scan_all_sheets(files)) == [
        (0, 0, "s", 0, ["kept"])
    ]
    assert collect_sorted_rows(workbooks.find_unreadable_files(files), "file_id") == [
        (n,) for n, _ in contents[1:]
    ]


def test_scans_match_reference_reader(spark, data_dir):
    all_sheet_rows = []
    first_sheet_rows = []
    unreadable = []
    for file in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist():
        sheets, has_excel_extension = read_workbook(file["content"]), is_workbook_name(
            file["file_path"]
        )
        if sheets is None and has_excel_extension:
            unreadable.append((file["file_id"], file["file_path"]))
        for sheet_index, (name, rows) in enumerate(sheets or []):
            if has_excel_extension:
                all_sheet_rows += [
                    (file["file_id"], sheet_index, name, *row) for row in rows.items()
                ]
            if file["slot"] == "calls" and sheet_index == 0:
                first_sheet_rows += [
                    (file["file_id"], name, *row, not has_excel_extension)
                    for row in rows.items()
                ]
    assert_rows(workbooks.run_multi_sheet_scan(spark, data_dir), all_sheet_rows)
    assert_rows(workbooks.run_workbook_scan(spark, data_dir), first_sheet_rows)
    assert_rows(
        workbooks.run_unreadable_workbooks(spark, data_dir).drop("problem"), unreadable
    )


def test_unknown_extension_requires_format_option(frame):
    rows = [(1, "calls.bak", build_workbook({"blank": [], "second": [["not read"]]}))]
    files = frame("file_id long, file_path string, content binary", rows)
    with pytest.raises(ValueError, match="calls.bak"):
        workbooks.scan_first_sheet(files)
    with pytest.raises(NotImplementedError, match="csv"):
        workbooks.scan_first_sheet(files, "csv")
    assert collect_sorted_rows(workbooks.scan_first_sheet(files, " Excel ")) == []


def test_decode_batches_logs_per_file_warnings(caplog):
    batch = pa.record_batch(
        {"warning": [None, "a.bak"], "uri": [None, None], "content": [b"", b""]}
    )
    assert len(list(workbooks.decode_batches(iter([batch])))) == 2
    assert caplog.messages == ["a.bak"]


def test_workbooks_are_read_from_folders(spark, tmp_path):
    root = tmp_path / "in box [1]"
    for name in (
        "17/A b%.XLSX",
        "north/feb 1/a.xlsx",
        "north/feb 1/notes.txt",
        "top.xlsx",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(build_workbook({"s": [[name]]}))
    files = read_files(spark, str(root))
    cells = workbooks.scan_all_sheets(files).join(files, "file_id")
    drop_ids = dict(collect_sorted_rows(cells.selectExpr("cells[0]", "drop_id")))
    assert (drop_ids.pop("17/A b%.XLSX"), drop_ids.pop("top.xlsx")) == (17, 0)
    assert list(drop_ids) == ["north/feb 1/a.xlsx"]
    assert (
        collect_sorted_rows(files.where("branch = 'north'"), "drop_id")
        == [tuple(drop_ids.values())] * 2
    )


def test_read_files_includes_hidden_and_empty_files(spark, tmp_path):
    for name in ("old.xlsx", "_new.xlsx", ".at 09:30.xlsx"):
        (tmp_path / name).write_bytes(build_workbook({"s": [[name]]}))
    (tmp_path / "empty.xlsx").touch()
    files = read_files(spark, str(tmp_path))
    cells = workbooks.scan_all_sheets(files).selectExpr("cells[0]")
    assert_rows(cells, [("old.xlsx",), ("_new.xlsx",), (".at 09:30.xlsx",)])
    ((path,),) = collect_sorted_rows(
        workbooks.find_unreadable_files(files), "file_path"
    )
    assert path.endswith(f"{tmp_path}/empty.xlsx")


def test_uploads_are_read_from_a_table(spark, awkward, awkward_dir):
    table_path = f"{awkward_dir}/landing_files.parquet"
    uploads_with_slot = [row for row in awkward["landing_files"] if row[3]]
    assert_rows(read_uploads(spark, table_path, table_path), uploads_with_slot)
