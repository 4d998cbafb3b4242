"""Test landing-folder jobs against a reference implementation that reads one drop at a time."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from reachbook.catalog import load_sql_definitions
from reachbook.plans import daily_reports as daily
from reachbook.plans.ingest import (
    RejectedDropsError,
    ingest_call_logs,
    ingest_queue_workbooks,
    run_drop_validation,
    run_ingest_call_logs,
    run_ingest_queue_workbooks,
    validate_drops,
)
from reachbook.plans.scrub_uploads import run_scrub_datasets, scrub_uploads
from reachbook.sources.tables import get_known_layouts
from reachbook.streaming.landing import run_stream_landing_reports
from tests.awkward import write_tables
from tests.compare import assert_rows, evaluate_sql, collect_sorted_rows
from tests.plain_uploads import load_reference_drops
from tests.streams import append_table_file
from tests.workbooks import (
    CALL_HEADER,
    QUEUE_HEADER,
    TITLE_ROWS,
    build_workbook,
    build_call_workbook,
    build_queue_workbook,
    read_workbook,
)

REPORTS = {
    "RPC_Summary": "bucket_summary",
    "Queue_Summary": "queue_summary",
    "Agent_Summary": "agent_summary",
}
# A sample call and the queue row for the same account.
CALL_ROW = ["001", "2024-02-01 09:00:00", "GC-Bo", "THC", "PP"]
QUEUE_ROW = ["001", 35, "02/01/24", "GC-Bo"]


def upload(file_id, drop_id, slot, content, name="upload.xlsx"):
    return file_id, drop_id, "north", slot, name, datetime(2024, 2, 1), content


def reference_reports(drops, folder):
    """Compute the expected reports for accepted drops using the SQL definitions."""
    accepted = [drop for drop in drops if not drop.fatal]
    queue = [(row[0], *row[4:]) for drop in accepted for row in drop.queue]
    calls = [(row[0], *row[3:]) for drop in accepted for row in drop.calls]
    indexed_tables = [
        [(position, *row) for position, row in enumerate(rows)]
        for rows in (queue, calls)
    ]
    data_dir = write_tables(
        folder, dict(zip(["queue_entries", "call_log"], indexed_tables))
    )
    definitions = load_sql_definitions()
    return {
        name: evaluate_sql(definitions[query], data_dir)
        for name, query in REPORTS.items()
    }


def test_edge_case_uploads_cover_all_finding_types(awkward_dir):
    finding_types = {
        finding[2]
        for drop in load_reference_drops(awkward_dir)
        for finding in drop.findings()
    }
    assert len(finding_types) == 9


def test_ingest_call_logs(spark, data_dir):
    expected = [row for drop in load_reference_drops(data_dir) for row in drop.calls]
    assert_rows(run_ingest_call_logs(spark, data_dir), expected)


def test_ingest_queue_workbooks(spark, data_dir):
    expected = [row for drop in load_reference_drops(data_dir) for row in drop.queue]
    assert_rows(run_ingest_queue_workbooks(spark, data_dir), expected)


def test_drop_validation(spark, data_dir):
    expected = [
        finding
        for drop in load_reference_drops(data_dir)
        for finding in drop.findings()
    ]
    assert_rows(run_drop_validation(spark, data_dir), expected)


def test_scrub_datasets_returns_and_writes_pseudonymized_rows(
    spark, data_dir, tmp_path
):
    drops = [
        drop for drop in load_reference_drops(data_dir, header_row=3) if not drop.fatal
    ]
    expected = [row for drop in drops for row in drop.scrubbed()]
    assert_rows(run_scrub_datasets(spark, data_dir, str(tmp_path)), expected)

    assert len(list(tmp_path.glob("*/*.xlsx"))) == 2 * len(drops) > 0
    for drop in drops:
        ((_, queue),) = read_workbook(
            (tmp_path / f"{drop.drop_id}/queue-0.xlsx").read_bytes()
        )
        ((_, calls),) = read_workbook(
            (tmp_path / f"{drop.drop_id}/calls-0.xlsx").read_bytes()
        )
        assert queue.pop(0) == ["Acct_Num", "Delinq", "Date", "Associate", "Bucket"]
        assert list(queue.values()) == [
            [
                account,
                None if days is None else str(days),
                day and f"{day} 00:00:00",
                name,
                bucket,
            ]
            for _, _, slot, account, name, bucket, days, day, *_ in drop.scrubbed()
            if slot == "queue"
        ]
        header = calls.pop(0)
        assert list(calls) == list(range(1, len(drop.calls) + 1))
        records = [
            dict(zip(header, row + [None] * len(header))) for row in calls.values()
        ]
        assert [(row["Acct Id Acc"], row["Created By Qcc"]) for row in records] == [
            row[3:5] for row in drop.scrubbed() if row[2] == "calls"
        ]


def test_newer_invalid_upload_retracts_streamed_reports(spark, tmp_path):
    pointer = tmp_path / "out/published/7/CURRENT"
    append_table_file(tmp_path, "bucket_layouts", [])
    calls = build_call_workbook(CALL_ROW)
    queue = build_queue_workbook(QUEUE_ROW)
    valid_uploads = [upload(1, 7, "calls", calls), upload(2, 7, "queue", queue)]
    append_table_file(tmp_path, "landing_files", valid_uploads)
    run_stream_landing_reports(spark, str(tmp_path), str(tmp_path / "out"))
    assert pointer.read_text().startswith("published ")

    append_table_file(tmp_path, "landing_files", [upload(3, 7, "queue", b"")])
    result = run_stream_landing_reports(spark, str(tmp_path), str(tmp_path / "out"))
    assert pointer.read_text() == "rejected\n"
    assert_rows(result, [(7, "rejected", 3, 0, 0, 0, 0, 0)])


def test_reingesting_drop_replaces_its_rows_and_quarantine(frame, tmp_path):
    first_batch = [
        upload(n, n, "calls", build_call_workbook(CALL_ROW, CALL_ROW))
        for n in (1, 2, 3)
    ]
    first_batch.append(upload(4, 4, "calls", None))
    ingest_call_logs(frame("landing_files", first_batch), str(tmp_path))
    second_batch = [
        upload(5, 1, "calls", build_call_workbook(CALL_ROW)),
        upload(
            6, 2, "calls", build_workbook({"Calls": [CALL_HEADER[1:]]}), "short.xlsx"
        ),
        upload(7, 4, "calls", build_call_workbook()),
    ]
    store = ingest_call_logs(frame("landing_files", second_batch), str(tmp_path))
    assert collect_sorted_rows(store.read("rows"), "drop_id", "file_id") == [
        (1, 5),
        (3, 3),
        (3, 3),
    ]
    quarantine = collect_sorted_rows(
        store.read("findings"), "drop_id", "file_path", "finding", "subject"
    )
    assert quarantine == [(2, "short.xlsx", "missing_column", "Acct Id Acc")]


def test_queue_ingest_reports_unexpected_extensions_fallback_dates_and_missing_columns(
    spark, frame, tmp_path, caplog
):
    files = [
        upload(
            1,
            1,
            "queue",
            build_queue_workbook(QUEUE_ROW, ["002", 3, "Feb 1, 2024"]),
            "queue.bak",
        ),
        upload(
            2, 2, "queue", build_workbook({"60 Day": [QUEUE_HEADER[:2], QUEUE_ROW[:2]]})
        ),
    ]
    uploads = frame("landing_files", files)
    store = ingest_queue_workbooks(uploads, get_known_layouts(spark), str(tmp_path))
    assert collect_sorted_rows(store.read("rows"), "acct_num") == [("001",), ("002",)]
    assert collect_sorted_rows(
        store.read("findings"), "drop_id", "finding", "subject", "detail"
    ) == [
        (1, "fallback_date", "Mid In", "first in row 3: Feb 1, 2024"),
        (1, "odd_extension", "", None),
        (
            2,
            "missing_column",
            "60 Day",
            'Current Date; found ["Acct Number","Days Delinquent"]',
        ),
    ]
    assert "odd_extension" in caplog.text and "queue.bak" in caplog.text


def test_strict_validation_fails_only_on_fatal_findings(spark, frame, tmp_path):
    files = [
        upload(1, 1, "calls", build_call_workbook()),
        upload(2, 1, "queue", build_queue_workbook()),
    ]
    layouts = get_known_layouts(spark)
    findings = validate_drops(
        frame("landing_files", files), layouts, str(tmp_path), strict=True
    )
    assert collect_sorted_rows(findings, "finding") == [
        ("empty_bucket",),
        ("roster_mismatch",),
    ]
    with pytest.raises(RejectedDropsError, match="1 fatal"):
        validate_drops(
            frame("landing_files", files[:1]), layouts, str(tmp_path), strict=True
        )


def test_rerun_processes_only_unfinished_drops(spark, frame, tmp_path, monkeypatch):
    files = [upload(2 * n, n, "calls", build_call_workbook(CALL_ROW)) for n in (1, 2)]
    files += [
        upload(2 * n + 1, n, "queue", build_queue_workbook(QUEUE_ROW)) for n in (1, 2)
    ]

    def publish():
        tables = frame("landing_files", files), get_known_layouts(spark)
        return daily.publish_uploads(*tables, str(tmp_path), header="", group_size=1)

    def fail_on_second_drop(*args, write=daily.write_csv_reports):
        write(*args)
        for path in tmp_path.glob("2/*"):
            path.write_text("half a rep")
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "write_csv_reports", fail_on_second_drop)
        publish()
    published_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob("1/*")}
    ledger = publish()

    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("1/*")
    } == published_mtimes
    assert {path.name for path in tmp_path.glob("2/*")} == {
        f"_{name}.csv" for name in REPORTS
    }
    assert all(
        (tmp_path / "2" / path.name).read_text() == path.read_text()
        for path in published_mtimes
    )
    expected = [(drop_id, report) for drop_id in (1, 2) for report in REPORTS]
    assert_rows(ledger.read("reports").select("drop_id", "report"), expected)


def test_scrubbing_preserves_other_columns_and_pseudonymizes_duplicate_columns(
    spark, frame, tmp_path
):
    sheet = [
        *TITLE_ROWS,
        [*CALL_HEADER, "Remark", "Acct Id Acc"],
        [*CALL_ROW, "rang twice", "001"],
    ]
    files = [
        upload(1, 1, "calls", build_workbook({"Calls": sheet})),
        upload(
            2, 1, "queue", build_queue_workbook(["002", 1, "2/1/24", None], QUEUE_ROW)
        ),
    ]
    scrub_uploads(
        frame("landing_files", files), get_known_layouts(spark), str(tmp_path)
    )
    ((_, rows),) = read_workbook((tmp_path / "1/calls-0.xlsx").read_bytes())
    scrubbed = [
        "Acct 1",
        CALL_ROW[1],
        "GC-Agent 1",
        "THC",
        "PP",
        "rang twice",
        "Acct 1",
    ]
    assert rows == {0: sheet[3], 1: scrubbed}
