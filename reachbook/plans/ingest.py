"""Load uploaded workbooks into typed, persisted tables, and validate them.

Each job maintains a store with the ``findings`` of every drop it has processed. Fatal findings act
as the quarantine: they record the rejected file and sheet, and the reason. Reloading a drop
overwrites all of its rows and findings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reachbook.plans.uploads import (
    FINDINGS_SCHEMA,
    DEFAULT_READ_OPTIONS,
    ReadOptions,
    ParsedSlot,
    accepted,
    decode_uploads,
    deduplicate_findings,
    get_latest_uploads,
    log_findings,
    read_call_slot,
    read_drops,
    read_queue_slot,
    review_drops,
)
from reachbook.schemas import DROP_KEY
from reachbook.sources.tables import read_table, read_tables
from reachbook.storage.folders import create_scratch_folder, scratch_scope
from reachbook.storage.store import Store, Table

FINDING_TABLES = {
    "drops": Table("drop_id bigint", key=DROP_KEY),
    "findings": Table(FINDINGS_SCHEMA, parent="drops"),
}
CALL_TABLES = FINDING_TABLES | {
    "rows": Table(
        "drop_id bigint, file_id bigint, row_idx int, acct_id string, call_ts timestamp_ntz, "
        "agent string, action_type string, result_type string",
        parent="drops",
    )
}
QUEUE_TABLES = FINDING_TABLES | {
    "rows": Table(
        "drop_id bigint, file_id bigint, sheet_idx int, row_idx int, bucket string, "
        "acct_num string, delinq int, queue_date date, associate string",
        parent="drops",
    )
}


class RejectedDropsError(ValueError):
    """Raised when a run that requires all input to be valid has fatal findings."""


def require_all_accepted(files: DataFrame, store: Store) -> None:
    """Raise ``RejectedDropsError`` if ``files`` is empty or any of its drops was rejected."""
    drop_ids = files.select("drop_id").distinct()
    if drop_ids.isEmpty():
        raise RejectedDropsError("The inputs hold no file")
    fatal_findings = store.read("findings").filter("severity = 'fatal'")
    if rejected_count := drop_ids.join(fatal_findings, "drop_id", "left_semi").count():
        raise RejectedDropsError(f"Rejected drops: {rejected_count}; see {store.path}")


def _load(
    store: Store,
    files: DataFrame,
    slot: str,
    reading: ReadOptions,
    read_slot: Callable[..., ParsedSlot],
) -> Store:
    with scratch_scope(store.spark), store.load() as write:
        grid = decode_uploads(files, get_latest_uploads(files, reading, [slot]), [slot])
        parsed_slot = read_slot(grid, reading=reading)
        write("drops", files.select("drop_id").distinct())
        findings = write("findings", deduplicate_findings(parsed_slot.findings))
        write("rows", accepted(parsed_slot.rows, findings))
    log_findings(findings)
    return store


def ingest_call_logs(
    files: DataFrame, output: str, reading: ReadOptions = DEFAULT_READ_OPTIONS
) -> Store:
    """Load each drop's latest call log into table ``rows`` of the store at ``output``."""
    store = Store(files.sparkSession, output, CALL_TABLES)
    return _load(store, files, "calls", reading, read_call_slot)


def ingest_queue_workbooks(
    files: DataFrame,
    layouts: DataFrame,
    output: str,
    reading: ReadOptions = DEFAULT_READ_OPTIONS,
) -> Store:
    """Load each drop's latest queue workbook into table ``rows`` of the store at ``output``."""
    store = Store(files.sparkSession, output, QUEUE_TABLES)
    return _load(
        store, files, "queue", reading, partial(read_queue_slot, layouts=layouts)
    )


def validate_drops(
    files: DataFrame,
    layouts: DataFrame,
    output: str,
    strict: bool = False,
    reading: ReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Validate every drop, write the findings to ``output`` and return them.

    Raises:
        RejectedDropsError: if ``strict`` and any finding is fatal. The findings are written first.
    """
    store = Store(files.sparkSession, output, FINDING_TABLES)
    with scratch_scope(store.spark), store.load() as write:
        drops = read_drops(
            decode_uploads(files, get_latest_uploads(files, reading)), layouts, reading
        )
        write("drops", files.select("drop_id").distinct())
        findings = write("findings", review_drops(drops))
    fatal_count = log_findings(findings)
    if strict and fatal_count:
        raise RejectedDropsError(f"{fatal_count} fatal findings; see {output}")
    return findings


def run_ingest_call_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the uploaded call logs into a typed table, skipping their title rows."""
    files = read_table(spark, data_dir, "landing_files")
    return ingest_call_logs(
        files, output or create_scratch_folder(spark, "calls")
    ).read("rows")


def run_ingest_queue_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all queue workbook sheets into one typed table, across layouts and formats."""
    tables = read_tables(spark, data_dir, "landing_files", "bucket_layouts")
    return ingest_queue_workbooks(
        *tables, output or create_scratch_folder(spark, "queues")
    ).read("rows")


def run_drop_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the uploads and return the fatal, error and warning findings."""
    tables = read_tables(spark, data_dir, "landing_files", "bucket_layouts")
    findings = validate_drops(
        *tables, output or create_scratch_folder(spark, "validation")
    )
    actionable_findings = findings.filter("severity != 'notice'")
    return actionable_findings.select(
        "drop_id", "slot", "finding", "subject", "severity"
    )
