"""Tests for jobs that write named files: backfill, workbook export and report archiving."""

import csv
import re
import zipfile
from datetime import date, datetime
from xml.dom import minidom

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr, lit

from reachbook.catalog import load_sql_definitions
from reachbook.operators.reports import run_queue_summary
from reachbook.plans import backfill
from reachbook.plans.exports import (
    archive_owner_reports,
    export_calls,
    load_report_archive,
    read_exported_calls,
)
from reachbook.sinks.files import write_files
from reachbook.sinks.workbooks import _serialize_workbook
from reachbook.sources.report_archive import COLUMN_TYPES
from reachbook.sources.tables import read_tables
from reachbook.storage.folders import materialize
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.settings import NO_BROADCAST_CONF, override_spark_conf
from tests.workbooks import CALL_HEADER, read_workbook

INPUT_TABLES = ("queue_entries", "call_log", "export_batches")


def read_csv(path):
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def test_task_retry_leaves_no_partial_files(frame, tmp_path):
    def fail_on_first_attempt(chunks, output_file):
        for chunk in chunks:
            output_file.write(chunk)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("This failure is staged by the test")

    df = frame("path string, n int", [("a/x.txt", 2), ("b.txt", 3), ("a/x.txt", 1)])
    paths_df = write_files(
        df, str(tmp_path), ["n"], expr("string(n)"), lit("n="), fail_on_first_attempt
    )
    contents = {
        path: (tmp_path / path).read_text() for (path,) in collect_sorted_rows(paths_df)
    }
    assert contents == {"a/x.txt": "n=12", "b.txt": "n=3"}
    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == 2


def test_interrupted_backfill_resumes_and_output_matches_manifest(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = read_tables(spark, awkward_dir, *INPUT_TABLES)
    written_groups = []

    def interrupt_second_group(*args, write=backfill.write_csv_reports):
        written_groups.append(
            [tmp_path / path for (path,) in collect_sorted_rows(write(*args))]
        )
        if len(written_groups) == 2:
            written_groups[1][0].write_text("half a rep")
            raise InterruptedError

    monkeypatch.setattr(backfill, "write_csv_reports", interrupt_second_group)
    with pytest.raises(InterruptedError):
        backfill.reports_backfill(*tables, str(tmp_path), group_size=12)
    manifest_df = backfill.reports_backfill(*tables, str(tmp_path), group_size=12)

    assert len(written_groups) == 3 and written_groups[2] == written_groups[1]
    assert_matches_sql(
        manifest_df.drop("path"),
        load_sql_definitions()["reports_backfill"],
        awkward_dir,
    )
    assert len(list(tmp_path.rglob("*.csv"))) == manifest_df.filter("written").count()
    for entry in manifest_df.filter("written").collect():
        path = tmp_path / entry.path
        assert path.parent == tmp_path / str(entry.batch_id)
        rows = read_csv(path)
        sort_keys = [
            list(map(row.get, ("Bucket", "Associate", "Agent", "Date"))) for row in rows
        ]
        assert sort_keys == sorted(sort_keys) and len(rows) == entry.row_count
        assert (
            sum(int(row["Outbound_RPC"]) + int(row["Inbound_RPC"]) for row in rows)
            == entry.contacts
        )


def test_backfill_preserves_headers_that_are_valid_in_filenames(frame, tmp_path):
    headers = ["run 09:30", "x" * 237, "back\\slash", "", "_", "é [1]*"]
    day = date(2024, 2, 1)
    queue_df = frame(
        "queue_entries", [(n, n, "b", "1", 0, day, None) for n in range(len(headers))]
    )
    batches = [
        (n, day, datetime(2024, 2, 1), header) for n, header in enumerate(headers)
    ]
    tables = queue_df, frame("call_log", []), frame("export_batches", batches)
    manifest_df = backfill.reports_backfill(*tables, str(tmp_path)).filter("written")
    files = [(int(path.parent.name), path.name) for path in tmp_path.glob("[0-9]/*")]
    assert_rows(manifest_df.select("batch_id", "file_name"), files)
    assert_rows(
        files, [(n, f"{header}_RPC_Summary.csv") for n, header in enumerate(headers)]
    )


def test_backfill_raises_on_missing_column_before_writing(spark, awkward_dir, tmp_path):
    queue_df, calls_df, batches_df = read_tables(spark, awkward_dir, *INPUT_TABLES)
    with pytest.raises(ValueError, match="agent"):
        backfill.reports_backfill(
            queue_df, calls_df.drop("agent"), batches_df, str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_large_sheets_use_zip64(tmp_path, monkeypatch):
    # Lower the 2 GiB ZIP64 threshold so a small sheet exceeds it.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10_000)
    with open(tmp_path / "large.xlsx", "wb") as output_file:
        _serialize_workbook([b"<row/>" * 1000] * 5, output_file)
    with zipfile.ZipFile(tmp_path / "large.xlsx") as archive:
        assert archive.read("xl/worksheets/sheet1.xml").count(b"<row/>") == 5000


def test_export_splits_workbooks_at_row_limit_and_overwrites_on_rerun(
    spark, frame, tmp_path
):
    call_time = datetime(2024, 3, 10, 2, 30, 59)
    call_time_with_micros = call_time.replace(microsecond=999_999)
    calls = [
        (9 - n, 5, f"00{n}", call_time_with_micros, "=A1", "", "PP") for n in range(5)
    ]
    export_calls(
        frame("call_log", [*calls, (10, 5, *[None] * 5)]),
        str(tmp_path),
        rows_per_file=4,
    )

    first_file = tmp_path / "5/calls-0.xlsx"
    rows = [[f"00{n}", str(call_time), "=A1", None, "PP"] for n in (4, 3, 2, 1)]
    assert read_workbook(first_file.read_bytes()) == [
        ("Sheet1", dict(enumerate([CALL_HEADER, *rows])))
    ]
    with zipfile.ZipFile(first_file) as archive:
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    declared_parts = parts["[Content_Types].xml"].getElementsByTagName("Override")
    assert {part.getAttribute("PartName")[1:] for part in declared_parts} < parts.keys()
    last_file_df = read_exported_calls(spark, str(tmp_path)).filter("file_no = 1")
    assert collect_sorted_rows(last_file_df, "row_idx", "acct_id") == [
        (1, "000"),
        (2, None),
    ]

    export_calls(frame("call_log", calls[:1]), str(tmp_path), rows_per_file=4)
    assert [path.name for path in (tmp_path / "5").iterdir()] == ["calls-0.xlsx"]
    assert len(list(tmp_path.glob("_superseded/*/5/calls-1.xlsx"))) == 1
    expected = [(5, 0, 1, "000", call_time, "=A1", None, "PP")]
    assert collect_sorted_rows(read_exported_calls(spark, str(tmp_path))) == expected

    # Truncate the workbook to simulate corruption.
    first_file.write_bytes(first_file.read_bytes()[:100])
    with pytest.raises(SparkRuntimeException, match="Batch 5 workbook 0"):
        read_exported_calls(spark, str(tmp_path)).collect()


def test_export_shuffles_calls_once(frame, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.collect()
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr("reachbook.sinks.files.materialize", explain_and_materialize)
    calls = [(n * 2**15, 5, str(n), None, None, "T", "PP") for n in range(10)]
    export_calls(frame("call_log", calls), str(tmp_path), rows_per_file=4)
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        final_plan.count("Exchange hashpartitioning") == final_plan.count("Sort [") == 1
    )
    assert len(list(tmp_path.glob("5/*.xlsx"))) == 3


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_export_splits_duplicate_positions_across_files(
    spark, frame, tmp_path, settings
):
    positions = [
        -(2**63),
        -1,
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        2,
        2**16,
        2**16 + 9,
        2**17,
        2**41,
        2**63 - 1,
    ]
    valid_calls = [
        (pos, batch, str(pos), None, str(n))
        for batch in (1, 2)
        for n, pos in enumerate(positions)
    ]
    null_key_calls = [(None, 1, "x", None, "x"), (3, None, "x", None, "x")]
    calls_df = frame(
        "call_log", [(*call, "T", "PP") for call in valid_calls[::-1] + null_key_calls]
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "2", **settings}):
        export_calls(calls_df, str(tmp_path), rows_per_file=4)

    columns = ["batch_id", "file_no", "row_idx", "acct_id", "agent"]
    exported_rows = collect_sorted_rows(
        read_exported_calls(spark, str(tmp_path)), *columns
    )
    # The call with a null position is not exported, but still consumes its batch's first row number.
    numbered_calls = [
        (batch, int(n) + (batch == 1), account)
        for _, batch, account, _, n in valid_calls
    ]
    expected_locations = [
        (batch, n // 4, n % 4 + 1, account) for batch, n, account in numbered_calls
    ]
    assert_rows([row[:4] for row in exported_rows], expected_locations)
    assert_rows(
        [row[3:] for row in exported_rows],
        [(account, n) for _, _, account, _, n in valid_calls],
    )
    for path in tmp_path.glob("*/*.xlsx"):
        with zipfile.ZipFile(path) as archive:
            row_numbers = re.findall(
                rb'<row r="(\d)"', archive.read("xl/worksheets/sheet1.xml")
            )
        assert row_numbers and row_numbers == sorted(set(row_numbers))


def test_archived_reports_round_trip(spark, awkward_dir, tmp_path):
    report_df = run_queue_summary(spark, awkward_dir)
    archive_dir = str(tmp_path / "archive")
    archive_owner_reports(report_df, archive_dir)
    loaded_df = load_report_archive(spark, archive_dir, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == []
    assert loaded_df.dtypes == report_df.dtypes
    assert_rows(loaded_df, report_df)


def test_multipart_reports_are_directories_of_sorted_part_files(
    spark, awkward_dir, tmp_path
):
    report_df = run_queue_summary(spark, awkward_dir)
    archive_dir = tmp_path / "archive"
    archive_owner_reports(report_df, str(archive_dir), lines_per_part=25)
    for report_dir in archive_dir.glob("*.csv"):
        parts = [read_csv(part) for part in sorted(report_dir.iterdir())]
        sort_keys = [list(row.values())[:3] for part in parts for row in part]
        assert all(len(part) == 25 for part in parts[:-1]) and sort_keys == sorted(
            sort_keys
        )
    assert_rows(
        load_report_archive(spark, str(archive_dir), str(tmp_path / "quarantine")),
        report_df,
    )


def test_archive_overwrites_existing_report_regardless_of_size_and_layout(
    spark, frame, tmp_path
):
    schema = ", ".join(["batch_id bigint", *map(" ".join, COLUMN_TYPES.items())])
    for row_count, lines_per_part in [(6, 2), (3, 2), (1, None), (6, 2)]:
        rows = [
            (7, "b", f"{n} of {row_count}", date(2024, 2, 1), *[1] * 29)
            for n in range(row_count)
        ]
        archive_owner_reports(frame(schema, rows), str(tmp_path / "in"), lines_per_part)
        loaded_df = load_report_archive(
            spark, str(tmp_path / "in"), str(tmp_path / "quarantine")
        )
        assert_rows(loaded_df, frame(schema, rows))


def test_malformed_archive_lines_are_quarantined(spark, tmp_path):
    # These reports are synthetic, and the malformed content is deliberate.
    header = ",".join(COLUMN_TYPES)
    line = "Mid In,Ann,2024-02-01," + ",".join(["1"] * 29)
    malformed_lines = [
        line[:-2],
        f"{line},1",
        f"{line[:-1]}x",
        line.replace("02-01", "02-30"),
    ]
    files = {
        "1_Queue_Summary.csv": "\n".join([header, line, *malformed_lines]),
        "2_Queue_Summary.csv": "\n".join([header.replace("HD_", "XX_"), line]),
        "3_Queue_Summary.csv": line,
        "4_Queue_Summary.csv": "\r\n".join(
            [header, line, header, line.replace("Ann", "Bo"), ""]
        ),
        "old_Queue_Summary.csv": "\n".join([header, line]),
        "5_Agent_Summary.csv": "another report",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    loaded_df = load_report_archive(
        spark, str(tmp_path / "in"), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(loaded_df, "batch_id", "Associate") == [
        (1, "Ann"),
        (4, "Ann"),
        (4, "Bo"),
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    expected_reasons = [("1", "bad_line")] * 4 + [("2", "bad_header")] * 2
    expected_reasons += [("3", "bad_header"), ("o", "bad_file_name")]
    assert_rows(
        quarantined_df.selectExpr("left(file_name, 1)", "reason"), expected_reasons
    )
    bad_line_rows = (
        quarantined_df.filter("reason = 'bad_line'").select("line").collect()
    )
    assert {row.line.strip() for row in bad_line_rows} == set(malformed_lines)
