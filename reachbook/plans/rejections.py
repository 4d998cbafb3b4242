"""Report why drops were rejected, so senders can fix them, and recover drops where possible.

Recovery tolerates three common upload errors: a call log with the wrong file extension, extra
cells beside its table, and the two files uploaded to each other's slots.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from reachbook.concurrency import execute_concurrently
from reachbook.functions.cells import values
from reachbook.functions.paths import has_extension
from reachbook.operators.skew import lookup_join
from reachbook.plans.daily_reports import (
    REPORT_COUNTS_SCHEMA,
    ReportFolder,
    publish_drops,
    get_report_tables,
)
from reachbook.plans.uploads import (
    SLOTS,
    DEFAULT_READ_OPTIONS,
    ParsedDrops,
    ReadOptions,
    decode_uploads,
    get_latest_uploads,
    read_call_slot,
    read_drops,
    read_queue_slot,
    get_rejected_drops,
)
from reachbook.schemas import DROP_KEY
from reachbook.sources.landing import is_single_pair, read_uploads
from reachbook.sources.tables import get_known_layouts, read_tables
from reachbook.storage.folders import (
    materialize,
    require_paths,
    create_scratch_folder,
    scratch_scope,
)
from reachbook.storage.store import Store, Table

RECOVERY_TABLES = {
    "drops": Table(
        f"drop_id bigint, outcome string, call_file_id bigint, queue_file_id bigint, {REPORT_COUNTS_SCHEMA}",
        key=DROP_KEY,
    ),
    **get_report_tables(),
}
_LOCATION_COLUMNS = ("drop_id", "slot", "file_id", "sheet_idx", "sheet_name")


def get_rejection_details(
    files: DataFrame, layouts: DataFrame, reading: ReadOptions = DEFAULT_READ_OPTIONS
) -> DataFrame:
    """Return each fatal error with its file, sheet, row, and ``expected`` and ``found`` values.

    The result has one row per missing required header and per unparseable date in a sheet.
    """
    grid = decode_uploads(files, get_latest_uploads(files, reading))
    calls, queue = execute_concurrently(
        files.sparkSession,
        lambda: read_call_slot(grid, reading),
        lambda: read_queue_slot(grid, layouts, reading),
    )
    sheets = calls.sheets.unionByName(
        queue.sheets.withColumn("header_idx", expr("if(sheet_idx IS NULL, NULL, 0)")),
        allowMissingColumns=True,
    )
    file_finding = (
        when(isnull("file_id"), "missing_file")
        .when(isnotnull("problem"), "unreadable")
        .otherwise("no_header")
    )
    file_errors = sheets.filter("header_idx IS NULL").select(
        *_LOCATION_COLUMNS, file_finding.alias("finding")
    )
    column_errors = sheets.filter("header_idx IS NOT NULL").select(
        *_LOCATION_COLUMNS,
        lit("missing_column").alias("finding"),
        col("header_idx").alias("row_idx"),
        explode("missing").alias("expected"),
        coalesce(values("header"), array()).alias("found"),
    )
    invalid_dates = queue.lines.filter("date_status = 'failed'").drop("file_id")
    date_errors = lookup_join(
        invalid_dates, queue.headers, ["drop_id", "sheet_idx"], "row_idx"
    ).selectExpr(
        *_LOCATION_COLUMNS,
        "'bad_date' AS finding",
        "row_idx",
        "date_header AS expected",
        "array(odd_date) AS found",
    )
    errors = file_errors.unionByName(
        column_errors.union(date_errors), allowMissingColumns=True
    )
    return errors.select(
        *_LOCATION_COLUMNS[:2],
        "finding",
        *_LOCATION_COLUMNS[2:],
        "row_idx",
        "expected",
        "found",
    )


def _join_drops(
    df: DataFrame, drop_ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(
        df, drop_ids, DROP_KEY, "row_idx" if "row_idx" in df.columns else "file_id", how
    )


def _decode_latest_workbooks(files: DataFrame, reading: ReadOptions) -> DataFrame:
    """Return the grid of each slot's latest workbook, detected by file extension or content."""
    grid = decode_uploads(files, files.filter(col("slot").isin(*SLOTS)))
    readable_files = grid.filter("sheet_idx = 0 AND row_idx IS NULL").selectExpr(
        "file_id", "true AS intact"
    )
    candidates = files.drop("content").join(readable_files, "file_id", "left")
    eligible_slot = when(col("intact") | has_extension("file_path"), col("slot"))
    latest_uploads = materialize(
        get_latest_uploads(candidates.withColumn("slot", eligible_slot), reading),
        "chosen",
    )
    latest_grid = lookup_join(
        grid, latest_uploads.select("file_id"), ["file_id"], "row_idx", "left_semi"
    )
    return materialize(
        latest_grid.unionByName(latest_uploads.filter("file_id IS NULL"), True), "pairs"
    )


def _read_with_swap_fallback(
    grid: DataFrame, layouts: DataFrame, reading: ReadOptions
) -> ParsedDrops:
    """Parse drops as uploaded, falling back to swapped slots where that makes a drop valid."""
    original = read_drops(grid, layouts, reading)
    rejected_grid = _join_drops(grid, get_rejected_drops(original.findings))
    swapped_grid = rejected_grid.withColumn(
        "slot", expr("if(slot = 'calls', 'queue', 'calls')")
    )
    swapped = read_drops(swapped_grid, layouts, reading)
    recovered_ids = swapped.queue_files.select("drop_id")
    return ParsedDrops(
        queue=original.queue.unionByName(swapped.queue),
        calls=original.calls.unionByName(swapped.calls),
        queue_files=original.queue_files.unionByName(swapped.queue_files),
        call_headers=original.call_headers.unionByName(swapped.call_headers),
        findings=_join_drops(original.findings, recovered_ids, "left_anti").unionByName(
            _join_drops(swapped.findings, recovered_ids)
        ),
    )


def recover_drops(
    files: DataFrame,
    layouts: DataFrame,
    folder: ReportFolder,
    reading: ReadOptions = DEFAULT_READ_OPTIONS,
) -> Store:
    """Write reports for every drop in ``files`` that passes validation with lenient parsing.

    Returns the folder's ledger. Its ``drops`` table records each ``outcome`` (``recovered``,
    ``swapped`` or ``rejected``) and the file used for each slot. Its ``findings`` table records
    why a drop is still rejected, and which files were read despite an unexpected extension.
    """
    lenient_options = replace(reading, call_format="excel", trim_call_sheet=True)
    ledger = Store(files.sparkSession, f"{folder.path}/_recovery", RECOVERY_TABLES)
    with scratch_scope(ledger.spark), ledger.load() as write:
        grid = _decode_latest_workbooks(files, lenient_options)
        drops = _read_with_swap_fallback(grid, layouts, lenient_options)
        uploaded_files = grid.filter("coalesce(sheet_idx, 0) = 0 AND row_idx IS NULL")
        uploaded_files = uploaded_files.select("drop_id", "slot", "file_id")
        accepted_files = drops.call_headers.selectExpr(
            "drop_id", "file_id AS call_file_id"
        ).join(
            drops.queue_files.selectExpr("drop_id", "file_id AS queue_file_id"),
            "drop_id",
        )
        outcome = (
            when(isnull("queue_file_id"), "rejected")
            .when(col("queue_file_id") == col("file_id"), "recovered")
            .otherwise("swapped")
        )
        published = publish_drops(drops, uploaded_files, write, folder).join(
            accepted_files, "drop_id", "left"
        )
        write("drops", published.withColumn("outcome", outcome))
    return ledger


def recover_rejected(
    files: DataFrame,
    layouts: DataFrame,
    folder: ReportFolder,
    reading: ReadOptions = DEFAULT_READ_OPTIONS,
) -> Store:
    """Apply :func:`recover_drops` only to the drops that the daily run rejects."""
    drops = read_drops(
        decode_uploads(files, get_latest_uploads(files, reading)), layouts, reading
    )
    return recover_drops(
        _join_drops(files, get_rejected_drops(drops.findings)), layouts, folder, reading
    )


def recover_reports(
    spark: SparkSession,
    call_input: str,
    queue_input: str,
    output: str,
    header: str | None = None,
    layouts: DataFrame | None = None,
    reading: ReadOptions = DEFAULT_READ_OPTIONS,
) -> Store:
    """Recover a single file pair, or the rejected drops among many, and return the ledger.

    See ``publish_daily_reports`` for the arguments. Reports for a single pair are written directly
    to ``output``.
    """
    require_paths(spark, output)
    files = read_uploads(spark, call_input, queue_input)
    folder = ReportFolder(
        output, header, flat=is_single_pair(spark, call_input, queue_input)
    )
    recover = recover_drops if folder.flat else recover_rejected
    return recover(
        files, get_known_layouts(spark) if layouts is None else layouts, folder, reading
    )


def run_rejection_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors to fix in rejected uploads, with the headers or date text found."""
    return get_rejection_details(
        *read_tables(spark, data_dir, "landing_files", "bucket_layouts")
    )


def run_rejected_drop_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write reports for the recoverable drops and return each rejected drop's outcome."""
    tables = read_tables(spark, data_dir, "landing_files", "bucket_layouts")
    folder = ReportFolder(output or create_scratch_folder(spark, "recovered"))
    return recover_rejected(*tables, folder).read("drops")
