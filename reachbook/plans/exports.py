"""Export calls as workbooks for spreadsheet users, and import archived reports from CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract

from reachbook.functions.cells import get_cell
from reachbook.functions.dates import parse_time
from reachbook.functions.text import string_array_literal
from reachbook.operators.numbering import number_by_position
from reachbook.schemas import BATCH_KEY, CALL_HEADERS
from reachbook.session import get_shuffle_partitions
from reachbook.sinks.csv_reports import write_csv_reports
from reachbook.sinks.files import supersede_stale_files, has_written_files
from reachbook.sinks.workbooks import (
    MAX_SHEET_DATA_ROWS,
    paginate,
    table_cells,
    write_workbooks,
)
from reachbook.sources.listing import list_files
from reachbook.sources.report_archive import REPORT_NAME, read_report_archive
from reachbook.sources.tables import read_table
from reachbook.sources.workbooks import decode_workbooks
from reachbook.storage.folders import materialize, create_scratch_folder, write_table

_WORKBOOK_NAME = r"calls-([0-9]+)\.xlsx\z"


def export_calls(
    calls: DataFrame, output: str, rows_per_file: int = MAX_SHEET_DATA_ROWS
) -> None:
    """Write each batch's calls, in source order, to ``<output>/<batch_id>/calls-<n>.xlsx``.

    Each workbook is filled to ``rows_per_file`` before rolling over, and is written by its own
    task. A rerun overwrites its batches' files and supersedes any higher-numbered files left over
    from a batch that has shrunk.
    """
    numbered = number_by_position(
        calls, ["src_pos"], "position", BATCH_KEY, page_size=rows_per_file
    )
    path = expr("batch_id || '/calls-' || file_no || '.xlsx'")
    paginated = paginate(numbered, "position", rows_per_file).withColumn("path", path)
    cells = table_cells(calls, CALL_HEADERS)
    header = string_array_literal(CALL_HEADERS.values())
    is_rerun = has_written_files(calls.sparkSession, output)
    written_files = write_workbooks(paginated, output, cells, header, in_order=True)
    if is_rerun:
        folders = written_files.selectExpr(
            "substring_index(path, '/', 1) AS path"
        ).distinct()
        supersede_stale_files(
            folders,
            output,
            written_files,
            lambda name: name.rlike(f"^{_WORKBOOK_NAME}"),
        )


def read_exported_calls(spark: SparkSession, output: str) -> DataFrame:
    """Read the calls from exported workbooks, including their ``file_no`` and ``row_idx``.

    Evaluating the result raises an error if any workbook is corrupt.
    """
    path_pattern = f"^(-?[0-9]+)/{_WORKBOOK_NAME}"
    workbooks = list_files(spark, output).filter(col("path").rlike(path_pattern))
    files = workbooks.select(
        regexp_extract("path", path_pattern, 1).cast("bigint").alias("batch_id"),
        regexp_extract("path", path_pattern, 2).cast("int").alias("file_no"),
        col("path").alias("file_path"),
        lit(None).cast("binary").alias("content"),
        "uri",
    )
    repartitioned = files.repartition(get_shuffle_partitions(spark), "uri")
    sheet_rows = decode_workbooks(
        repartitioned, keep=("batch_id", "file_no"), keep_blank_rows=True
    )
    error_expr = (
        "raise_error(concat_ws(' ', 'Batch', batch_id, 'workbook', file_no, problem))"
    )
    fields = [
        get_cell("cells", index).alias(field)
        for index, field in enumerate(CALL_HEADERS)
    ]
    return (
        sheet_rows.filter(f"if(problem IS NULL, row_idx > 0, {error_expr})")
        .select("batch_id", "file_no", "row_idx", *fields)
        .withColumn("call_ts", parse_time(col("call_ts")))
    )


def archive_owner_reports(
    report: DataFrame, folder: str, lines_per_part: int | None = None
) -> None:
    """Write a per-owner report of many batches as ``<folder>/<batch_id>_Queue_Summary.csv``."""
    layout = {name: name for name in report.columns if name != "batch_id"}
    rows = report.selectExpr(
        "*", "string(batch_id) AS stem", f"'{REPORT_NAME}' AS report"
    )
    sort_keys = ["Bucket", "Associate", "Date"]
    write_csv_reports(
        materialize(rows, "report"),
        folder,
        {REPORT_NAME: layout},
        sort_keys,
        lines_per_part,
    )


def load_report_archive(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Load the archived per-owner reports, writing malformed rows to ``quarantine_path``."""
    valid_rows, rejected_rows = read_report_archive(spark, folder)
    write_table(rejected_rows, quarantine_path)
    return valid_rows


def run_workbook_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the call log as one series of workbooks per batch, and return the files' contents."""
    output = output or create_scratch_folder(spark, "export")
    export_calls(read_table(spark, data_dir, "call_log"), output)
    return read_exported_calls(spark, output)
