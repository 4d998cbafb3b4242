"""Parse and validate uploaded workbooks: the first stage of every job on the landing folder.

A drop is the set of uploads for one run. It has two slots: a call log and a queue workbook.
Invalid input is reported as findings instead of raising an exception. A fatal finding rejects
only the affected drop, and processing continues for the others.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    sha2,
    xxhash64,
)

from reachbook.concurrency import execute_concurrently
from reachbook.functions.cells import get_cell, find_column_index, find_missing_headers
from reachbook.functions.dates import QUEUE_DATE_FORMATS, parse_time
from reachbook.functions.paths import has_extension
from reachbook.functions.text import string_array_literal
from reachbook.operators.sheets import (
    nullify_cells,
    truncate_columns,
    truncate_columns_by_name,
    find_headers,
    get_headers_at,
    queue_headers,
    queue_lines,
)
from reachbook.operators.sieve import apply_bloom_filter
from reachbook.operators.skew import lookup_join
from reachbook.quality.runs import roster_mismatch
from reachbook.schemas import (
    CALL_HEADERS,
    DROP_KEY,
    QUEUE_FIELDS,
    REQUIRED_CALL_HEADERS,
)
from reachbook.sources.workbooks import (
    estimate_decode_partitions,
    decode_workbooks,
    is_format_forced,
)
from reachbook.storage.folders import materialize

log = logging.getLogger(__name__)

SLOTS = ("calls", "queue")
FINDINGS_SCHEMA = (
    "drop_id bigint, slot string, finding string, subject string, severity string, "
    "file_id bigint, file_path string, detail string"
)
SEVERITIES = {
    "missing_file": "fatal",
    "unreadable": "fatal",
    "no_header": "fatal",
    "missing_column": "fatal",
    "bad_date": "fatal",
    "roster_mismatch": "error",
    "unknown_bucket": "warning",
    "empty_bucket": "warning",
    "duplicate_account": "warning",
    "odd_extension": "notice",
    "fallback_date": "notice",
}

_FILE_COLUMNS = ("drop_id", "slot", "file_id", "file_path")
_QUEUE_SHEET_KEY = ("drop_id", "sheet_idx")


class _Check(NamedTuple):
    """A validation rule: SQL expressions for a finding's condition, subject and detail."""

    when: str
    subject: str = "''"
    detail: str = "NULL"


_HEADERS_FOUND = (
    "'found ' || to_json(filter(coalesce(header, array()), text -> text != ''))"
)
_FILE_CHECKS = {
    "missing_file": _Check("file_id IS NULL"),
    "unreadable": _Check("problem IS NOT NULL", detail="problem"),
    "odd_extension": _Check("misnamed"),
}


@dataclass(frozen=True)
class ReadOptions:
    """Options for parsing uploaded workbooks.

    Attributes:
        date_formats: the standard format of queue dates, followed by the fallbacks.
        null_values: strings to treat as blank cells, such as ``N/A``.
        call_header_row: the index of the call log's header row, or ``None`` to detect it.
        call_format: ``"excel"`` reads a call log regardless of its file extension. Any other
            format is rejected.
        call_last_column: the zero-based index of the last call log column to read.
        trim_call_sheet: ignore columns to the right of the call log's last known header.
    """

    date_formats: Sequence[str] = QUEUE_DATE_FORMATS
    null_values: Sequence[str] = ()
    call_header_row: int | None = None
    call_format: str | None = None
    call_last_column: int | None = None
    trim_call_sheet: bool = False

    def __post_init__(self) -> None:
        is_format_forced(self.call_format)
        if (self.call_last_column or 0) < 0:
            raise ValueError("Columns are counted from 0")


DEFAULT_READ_OPTIONS = ReadOptions()


@dataclass(frozen=True)
class ParsedSlot:
    """The parsed rows, ``headers`` and findings for one slot across multiple drops.

    ``lines`` also includes rows that aren't loaded, and ``sheets`` also includes invalid sheets
    and files.
    """

    rows: DataFrame
    headers: DataFrame
    findings: DataFrame
    lines: DataFrame
    sheets: DataFrame


@dataclass(frozen=True)
class ParsedDrops:
    """Parsed data for both slots across drops. Only ``findings`` includes rejected drops."""

    queue: DataFrame
    calls: DataFrame
    queue_files: DataFrame
    call_headers: DataFrame
    findings: DataFrame


def is_candidate(reading: ReadOptions) -> Column:
    """Return a predicate for whether a file is eligible for its slot.

    Only call logs need a workbook extension, and only when their format is not forced.
    """
    is_workbook = has_extension("file_path") | lit(
        is_format_forced(reading.call_format)
    )
    return (col("slot") == "queue") | ((col("slot") == "calls") & is_workbook)


def get_latest_uploads(
    files: DataFrame, reading: ReadOptions, slots: Sequence[str] = SLOTS
) -> DataFrame:
    """Return the latest eligible ``file_id`` per drop and slot, or null if there is none.

    File content is not read.
    """
    candidate_slot = F.when(is_candidate(reading), col("slot")).alias("offered")
    return (
        files.select("drop_id", "modified_at", "file_id", candidate_slot)
        .withColumn("slot", explode(string_array_literal(slots)))
        .groupBy("drop_id", "slot")
        .agg(
            expr(
                "max(if(offered = slot, (modified_at, file_id), NULL)).file_id AS file_id"
            )
        )
    )


def get_pending_uploads(
    files: DataFrame,
    layouts: DataFrame,
    reading: ReadOptions,
    processed: DataFrame,
    *options: object,
) -> DataFrame:
    """Return the latest uploads for drops not yet ``processed`` with the same ``inputs``.

    ``inputs`` is a fingerprint of the drop's files, the layouts, the read options and any other
    ``options``.
    """
    upload_ids = expr(
        "sort_array(collect_list(slot || file_id) OVER (PARTITION BY drop_id))"
    )
    layout_digest = layouts.agg(
        bit_xor(xxhash64(*layouts.columns)).cast("string")
    ).scalar()
    fingerprint = concat_ws(
        " ", upload_ids, layout_digest, sha2(lit(repr((reading, options))), 256)
    )
    latest = get_latest_uploads(files, reading).withColumn("inputs", fingerprint)
    return materialize(
        latest.join(processed, ["drop_id", "inputs"], "left_anti"), "pending"
    )


def select_files(
    files: DataFrame, uploads: DataFrame, slots: Sequence[str] = SLOTS
) -> DataFrame:
    """Return the files listed in ``uploads``, repartitioned for decoding.

    A Bloom filter prunes other files during the scan to avoid shuffling their content.
    """
    file_ids = uploads.select("file_id").dropna()
    prefiltered = apply_bloom_filter(
        files.filter(col("slot").isin(*slots)), file_ids, "file_id"
    )
    return prefiltered.repartition(estimate_decode_partitions(files), "file_id").join(
        file_ids, "file_id", "left_semi"
    )


def decode_uploads(
    files: DataFrame,
    uploads: DataFrame,
    slots: Sequence[str] = SLOTS,
    typed: bool = False,
) -> DataFrame:
    """Decode ``uploads`` once into a materialized grid, with a placeholder row per empty slot."""
    grid = decode_workbooks(
        select_files(files, uploads, slots), keep=_FILE_COLUMNS, typed=typed
    )
    empty_slots = uploads.filter("file_id IS NULL").select("drop_id", "slot")
    return materialize(grid.unionByName(empty_slots, allowMissingColumns=True), "grid")


def _run_checks(rows: DataFrame, **checks: _Check) -> DataFrame:
    """Evaluate all checks, keyed by finding name, in a single pass and return the findings."""
    stack_args = ", ".join(
        f"{condition}, '{name}', {subject}, '{SEVERITIES[name]}', string({detail})"
        for name, (condition, subject, detail) in checks.items()
    )
    stack_expr = f"stack({len(checks)}, {stack_args}) AS (found, finding, subject, severity, detail)"
    rows = rows.withColumn(
        "misnamed", ~has_extension("file_path") & isnotnull("file_id")
    )
    return rows.selectExpr(*_FILE_COLUMNS, stack_expr).filter("found").drop("found")


def _union(*findings: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), findings)


def read_call_slot(grid: DataFrame, reading: ReadOptions) -> ParsedSlot:
    """Parse the calls below the header of each call log's first sheet, keeping raw ``cells``."""
    grid = grid.filter("slot = 'calls' AND coalesce(sheet_idx, 0) = 0")
    sheets = grid.filter("row_idx IS NULL").select(
        *_FILE_COLUMNS, "sheet_idx", "sheet_name", "problem"
    )
    rows = grid.filter("row_idx IS NOT NULL").select(
        "drop_id", "row_idx", "cells", "kinds"
    )
    rows = nullify_cells(rows, reading.null_values)
    header_row = reading.call_header_row
    if reading.call_last_column is not None:
        rows = truncate_columns(rows, lit(reading.call_last_column))
    if reading.trim_call_sheet:
        rows = truncate_columns_by_name(rows, list(CALL_HEADERS.values()), DROP_KEY)
    raw_headers = (
        find_headers(rows, DROP_KEY)
        if header_row is None
        else get_headers_at(rows, header_row, DROP_KEY)
    )
    headers = sheets.join(raw_headers, "drop_id", "left").select(
        "*",
        find_missing_headers(
            "header", string_array_literal(REQUIRED_CALL_HEADERS)
        ).alias("missing"),
        *[
            find_column_index("header", name).alias(f"{field}_col")
            for field, name in CALL_HEADERS.items()
        ],
    )
    headers = materialize(headers, "call-headers")
    findings = _run_checks(
        headers.withColumn("name", explode_outer("missing")),
        **_FILE_CHECKS,
        no_header=_Check("sheet_idx IS NOT NULL AND header IS NULL"),
        missing_column=_Check(
            "header IS NOT NULL AND name IS NOT NULL", "name", _HEADERS_FOUND
        ),
    )
    valid_headers = headers.filter("size(missing) = 0")
    fields = [get_cell("cells", f"{field}_col").alias(field) for field in CALL_HEADERS]
    calls = (
        lookup_join(rows, valid_headers, DROP_KEY, "row_idx", "inner")
        .filter("row_idx > header_idx")
        .select("drop_id", "file_id", "row_idx", *fields, "header", "cells", "kinds")
        .withColumn("call_ts", parse_time(col("call_ts")))
    )
    return ParsedSlot(calls, valid_headers, findings, calls, headers)


def read_queue_slot(
    grid: DataFrame, layouts: DataFrame, reading: ReadOptions
) -> ParsedSlot:
    """Parse the account rows of every queue sheet that has all required columns.

    Rows are returned even if another sheet causes the drop to be rejected.
    """
    grid = grid.filter("slot = 'queue'")
    sheets = grid.filter("row_idx IS NULL").select(
        *_FILE_COLUMNS, "sheet_idx", "sheet_name", "problem"
    )
    rows = grid.filter("row_idx IS NOT NULL").select(
        *_QUEUE_SHEET_KEY, "row_idx", "cells"
    )
    rows = nullify_cells(rows, reading.null_values)
    headers = materialize(
        queue_headers(sheets, rows, layouts, _QUEUE_SHEET_KEY), "queue-headers"
    )
    valid_headers = headers.filter("size(missing) = 0")
    columns = ["drop_id", "file_id", "sheet_idx", "row_idx", *QUEUE_FIELDS]
    lines = queue_lines(valid_headers, rows, _QUEUE_SHEET_KEY, reading.date_formats)
    nonstandard_date = expr("if(date_status = 'standard', NULL, date_text) AS odd_date")
    lines = materialize(
        lines.select(*columns, "date_status", nonstandard_date), "queue-lines"
    )
    first_occurrence_sql = (
        "min(if(date_status = '{0}', (row_idx, odd_date), NULL)) AS {0}"
    )
    sheet_stats = (
        lines.groupBy(*_QUEUE_SHEET_KEY, "date_status", "odd_date")
        .agg(F.count("acct_num").alias("accounts"), F.min("row_idx").alias("row_idx"))
        .groupBy(*_QUEUE_SHEET_KEY)
        .agg(
            F.sum("accounts").alias("accounts"),
            *[
                expr(first_occurrence_sql.format(status))
                for status in ("failed", "fallback")
            ],
        )
    )
    detail_sql = "'first in row ' || ({0}.row_idx + 1) || ': ' || {0}.odd_date"
    findings = _run_checks(
        headers.join(sheet_stats, list(_QUEUE_SHEET_KEY), "left"),
        **_FILE_CHECKS,
        missing_column=_Check(
            "sheet_idx IS NOT NULL AND size(missing) > 0",
            "sheet_name",
            f"array_join(missing, ', ') || '; ' || {_HEADERS_FOUND}",
        ),
        bad_date=_Check(
            "failed IS NOT NULL", "sheet_name", detail_sql.format("failed")
        ),
        fallback_date=_Check(
            "fallback IS NOT NULL", "sheet_name", detail_sql.format("fallback")
        ),
        unknown_bucket=_Check("sheet_idx IS NOT NULL AND NOT known", "sheet_name"),
        empty_bucket=_Check(
            "size(missing) = 0 AND coalesce(accounts, 0) = 0", "sheet_name"
        ),
    )
    accounts = lines.filter("acct_num IS NOT NULL").select(*columns)
    return ParsedSlot(accounts, valid_headers, findings, lines, headers)


def get_rejected_drops(findings: DataFrame) -> DataFrame:
    """Return the ``drop_id`` of each drop that has a fatal finding."""
    return findings.filter("severity = 'fatal'").select("drop_id").distinct()


def accepted(
    rows: DataFrame, findings: DataFrame, row_id: str = "row_idx"
) -> DataFrame:
    """Return the rows from drops that have no fatal finding."""
    return lookup_join(
        rows, get_rejected_drops(findings), DROP_KEY, row_id, "left_anti"
    )


def deduplicate_findings(*findings: DataFrame) -> DataFrame:
    """Union the findings and deduplicate those reported on multiple rows."""
    dedup_key = [*_FILE_COLUMNS, "finding", "subject", "severity"]
    return _union(*findings).groupBy(*dedup_key).agg(F.min("detail").alias("detail"))


def read_drops(
    grid: DataFrame, layouts: DataFrame, reading: ReadOptions
) -> ParsedDrops:
    """Parse both slots of a grid and filter out drops with a fatal finding in either slot."""
    calls, queue = execute_concurrently(
        grid.sparkSession,
        lambda: read_call_slot(grid, reading),
        lambda: read_queue_slot(grid, layouts, reading),
    )
    findings = materialize(
        deduplicate_findings(calls.findings, queue.findings), "findings"
    )
    queue_files = queue.headers.filter("sheet_idx = 0").select(*_FILE_COLUMNS)
    return ParsedDrops(
        queue=accepted(queue.rows, findings),
        calls=accepted(calls.rows, findings),
        queue_files=accepted(queue_files, findings, "file_id"),
        call_headers=accepted(calls.headers, findings, "file_id"),
        findings=findings,
    )


def review_drops(drops: ParsedDrops) -> DataFrame:
    """Build the run log: fatal findings for rejected drops and data quality issues for the rest."""
    account_counts = drops.queue.groupBy("drop_id", "acct_num").agg(
        F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        account_counts.filter("copies > 1"), drops.queue_files, DROP_KEY, "acct_num"
    )
    mismatch_flags = roster_mismatch(drops.queue, drops.calls, DROP_KEY)
    rosters = drops.queue_files.join(mismatch_flags, "drop_id", "left")
    return _union(
        drops.findings.filter("severity = 'fatal'"),
        accepted(drops.findings, drops.findings, "subject"),
        _run_checks(
            duplicates,
            duplicate_account=_Check("true", "acct_num", "copies || ' rows'"),
        ),
        _run_checks(rosters, roster_mismatch=_Check("coalesce(mismatch, true)")),
    )


def log_findings(findings: DataFrame) -> int:
    """Log one line per finding type, with an example, and return the number of fatal findings."""
    example_expr = expr(
        "concat_ws(', ', drop_id, file_path, nullif(subject, ''), detail)"
    )
    finding_counts = findings.groupBy("severity", "finding").agg(
        F.count("*").alias("times"), F.min(example_expr)
    )
    summary = sorted(finding_counts.collect())
    for severity, finding, count, example in summary:
        level = logging.ERROR if severity in ("fatal", "error") else logging.WARNING
        log.log(level, "%d x %s (%s), as in drop %s", count, finding, severity, example)
    return sum(row.times for row in summary if row.severity == "fatal")
