"""Test that reruns process only changed inputs and leave no stale files in output directories."""

import os
import re
import zipfile

import pytest

from reachbook.plans import daily_reports as daily
from reachbook.plans import scrub_tables, scrub_uploads
from reachbook.plans.uploads import (
    DEFAULT_READ_OPTIONS,
    ReadOptions,
    select_files,
    get_latest_uploads,
)
from reachbook.sources.landing import read_uploads
from reachbook.sources.tables import get_known_layouts, read_table
from tests.compare import assert_rows, collect_sorted_rows
from tests.test_uploads import CALL_ROW, QUEUE_ROW, upload
from tests.workbooks import (
    CALL_HEADER,
    build_workbook,
    build_call_workbook,
    build_queue_workbook,
)


def names(directory):
    return sorted(path.name for path in directory.iterdir())


def pairs(*drop_ids):
    workbooks = {
        "calls": build_call_workbook(CALL_ROW),
        "queue": build_queue_workbook(QUEUE_ROW),
    }
    return [
        upload(10 * n + i, n, *item)
        for n in drop_ids
        for i, item in enumerate(workbooks.items())
    ]


def test_incremental_run_updates_only_changed_drops(
    spark, frame, tmp_path, monkeypatch
):
    def publish(day, files, layouts):
        monkeypatch.setattr(daily, "default_header", lambda: day)
        return daily.publish_uploads(
            frame("landing_files", files), layouts, str(tmp_path)
        )

    publish("mon", pairs(1, 2, 3), get_known_layouts(spark))
    (tmp_path / "2/my_RPC_Summary.csv").touch()
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("1/*")}
    new_uploads = [
        upload(98, 2, "queue", build_queue_workbook(["001", 35, "soon", "GC-Bo"])),
        upload(99, 3, "queue", build_queue_workbook([*QUEUE_ROW[:3], "Someone Else"])),
    ]
    ledger = publish("tue", pairs(1, 2, 3) + new_uploads, get_known_layouts(spark))
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("1/*")
    } == original_mtimes
    assert names(tmp_path / "2") == ["my_RPC_Summary.csv"]
    assert names(tmp_path / "3") == ["tue_Queue_Summary.csv", "tue_RPC_Summary.csv"]
    assert len(list(tmp_path.glob("_superseded/*/*/mon_*.csv"))) == 6
    fatal_findings = ledger.read("findings").filter("severity = 'fatal'")
    assert collect_sorted_rows(fatal_findings, "drop_id", "detail") == [
        (2, "first in row 2: soon")
    ]

    strict_layouts = frame(
        "bucket_layouts", [("Mid In", "Account", "Days Delinquent", "Current Date")]
    )
    publish("tue", pairs(1), strict_layouts)
    assert names(tmp_path / "1") == []


def test_rerun_reads_files_only_for_pending_drops(spark, tmp_path):
    for _, drop_id, _, slot, name, _, content in pairs(1, 2):
        path = tmp_path / slot / str(drop_id) / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (10**9, 10**9))
    input_dirs = [str(tmp_path / slot) for slot in ("calls", "queue")]
    output_dir = str(tmp_path / "out")
    daily.publish_uploads(
        read_uploads(spark, *input_dirs), get_known_layouts(spark), output_dir
    )

    (tmp_path / "queue/2/_newest.xlsx").touch()
    files_df = read_uploads(spark, *input_dirs)
    for skipped_path in [
        *tmp_path.glob("*/1/upload.xlsx"),
        tmp_path / "queue/2/upload.xlsx",
    ]:
        skipped_path.unlink()
    ledger = daily.publish_uploads(files_df, get_known_layouts(spark), output_dir)
    assert collect_sorted_rows(ledger.read("drops"), "drop_id", "status") == [
        (1, "published"),
        (2, "rejected"),
    ]
    assert collect_sorted_rows(ledger.read("findings"), "finding") == [("unreadable",)]


def test_slot_filter_is_pushed_down_to_content_scan(spark, small_dir, capsys):
    files_df = read_table(spark, small_dir, "landing_files")
    latest_uploads = get_latest_uploads(files_df, DEFAULT_READ_OPTIONS, ["calls"])
    select_files(files_df, latest_uploads, ["calls"]).explain("formatted")
    (scan,) = re.findall(
        r"PushedFilters: .*\nReadSchema: .*content", capsys.readouterr().out
    )
    assert "EqualTo(slot,calls)" in scan


def test_read_options_reject_non_excel_format():
    with pytest.raises(NotImplementedError, match="csv"):
        ReadOptions(call_format="csv")


def test_scrub_resumes_by_group_and_removes_rejected_drop_output(
    spark, frame, tmp_path
):
    def run_scrub(files):
        tables = frame("landing_files", files), get_known_layouts(spark)
        return scrub_uploads.scrub_uploads(*tables, str(tmp_path), group_size=1)

    run_scrub(pairs(1, 2))
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("1/*")}
    result = run_scrub(
        [
            *pairs(1, 2),
            upload(99, 2, "queue", build_queue_workbook(["001", 1, "Ann's day"])),
        ]
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("1/*")
    } == original_mtimes
    assert names(tmp_path / "2") == [] and collect_sorted_rows(result, "drop_id") == [
        (1,),
        (1,),
    ]
    findings = scrub_uploads.open_scrub_ledger(spark, str(tmp_path)).read("findings")
    assert collect_sorted_rows(findings, "finding", "detail") == [("bad_date", None)]


def test_scrub_preserves_cell_types(spark, frame, tmp_path):
    def build_string_cells(*values):
        return "".join(
            f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values
        )

    call_cells = f'<c><v>17</v></c><c s="1"><v>45323.5</v></c>{build_string_cells("Bo", "TP", "007")}'
    sheet_xml = (
        f'<row r="4">{build_string_cells(*CALL_HEADER, "Balance", "Paid")}</row>'
    )
    sheet_xml += f'<row>{call_cells}<c><v>12.5</v></c><c t="b"><v>1</v></c></row>'
    files = [
        upload(1, 1, "calls", build_workbook({"Calls": sheet_xml}, formats=(22,))),
        pairs(1)[1],
    ]
    scrub_uploads.scrub_uploads(
        frame("landing_files", files), get_known_layouts(spark), str(tmp_path)
    )
    output_xml = zipfile.Path(
        tmp_path / "1/calls-0.xlsx", "xl/worksheets/sheet1.xml"
    ).read_text()
    assert re.findall(r'<c r=".2" \w="(\w+)">(?:<is><t>|<v>)([^<]*)', output_xml) == [
        *(("inlineStr", "Acct 1"), ("2", "45323.5"), ("inlineStr", "Bo-Agent 1")),
        *(("inlineStr", "TP"), ("inlineStr", "007"), ("0", "12.5"), ("b", "1")),
    ]


def test_scrub_interrupted_between_tables_resumes_in_same_directory(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_on_call_log(df, path, write=scrub_tables.write_table):
        if "call_log" in path:
            raise InterruptedError
        return write(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scrub_tables, "write_table", fail_on_call_log)
        scrub_tables.run_pseudonymize_agents(spark, awkward_dir, str(tmp_path))
    resumed_df = scrub_tables.run_pseudonymize_agents(spark, awkward_dir, str(tmp_path))
    assert_rows(resumed_df, scrub_tables.run_pseudonymize_agents(spark, awkward_dir))
