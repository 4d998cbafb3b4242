"""Pseudonymize each drop's two workbooks so they can be shared.

``<output>/<drop_id>/calls-0.xlsx`` has the call log's original columns without its title rows, and
``queue-0.xlsx`` combines all queue sheets into one. ``<output>/_ledger`` records the processed
drops, their pseudonymized rows, and any rejection reasons. Each drop has its own pseudonym mapping,
which is kept in scratch space only while its group of drops is being processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, transform, when

from reachbook.concurrency import execute_concurrently
from reachbook.functions.labels import ACCOUNT, STAFF
from reachbook.functions.text import string_array_literal
from reachbook.operators.numbering import iter_id_range_filters, number_by_position
from reachbook.operators.pseudonyms import (
    apply_dictionary,
    assign_first_seen_pseudonyms,
)
from reachbook.operators.skew import lookup_join
from reachbook.plans.uploads import (
    FINDINGS_SCHEMA,
    ParsedDrops,
    ReadOptions,
    decode_uploads,
    log_findings,
    get_pending_uploads,
    read_drops,
)
from reachbook.schemas import CALL_HEADERS, DROP_KEY
from reachbook.sinks.files import supersede_stale_files, has_written_files
from reachbook.sinks.workbooks import (
    paginate,
    table_cells,
    typed_cells,
    write_workbooks,
)
from reachbook.sources.landing import read_uploads
from reachbook.sources.tables import get_known_layouts, read_tables
from reachbook.storage.folders import (
    materialize,
    require_paths,
    create_scratch_folder,
    scratch_scope,
)
from reachbook.storage.store import Store, Table, TableWriter

# A call log has three title rows above its header.
SCRUB_READ_OPTIONS = ReadOptions(call_header_row=3)

# Maps each header of a scrubbed queue workbook to its source column.
_QUEUE_HEADINGS = {
    "Acct_Num": "account",
    "Delinq": "delinq",
    "Date": "queue_date",
    "Associate": "person",
    "Bucket": "bucket",
}
_IDENTIFIERS = {ACCOUNT: "account", STAFF: "person"}
_WORKBOOK_NAME = r"^(calls|queue)-[0-9]+\.xlsx\z"
_LEDGER_TABLES = {
    "drops": Table("drop_id bigint, inputs string", key=DROP_KEY),
    "findings": Table(FINDINGS_SCHEMA, parent="drops"),
    "rows": Table(
        "drop_id bigint, position bigint, slot string, account string, person string, "
        "bucket string, delinq int, queue_date date, call_ts timestamp_ntz, action_type string, "
        "result_type string, header array<string>, cells array<string>, kinds array<string>",
        parent="drops",
    ),
}


def _pseudonymize_rows(drops: ParsedDrops) -> DataFrame:
    """Number each drop's rows by ``position``, queue rows before calls, and pseudonymize them."""
    queue = drops.queue.withColumnsRenamed(
        {"acct_num": "account", "associate": "person"}
    )
    calls = drops.calls.withColumnsRenamed({"acct_id": "account", "agent": "person"})
    rows = queue.selectExpr("*", "'queue' AS slot", "0 AS side").unionByName(
        calls.selectExpr("*", "'calls' AS slot", "1 AS side", "0 AS sheet_idx"),
        allowMissingColumns=True,
    )
    numbered_rows = number_by_position(
        rows, ["side", "sheet_idx", "row_idx"], "position", DROP_KEY
    )
    numbered_rows = materialize(numbered_rows, "numbered")
    mapping = materialize(
        assign_first_seen_pseudonyms(numbered_rows, _IDENTIFIERS, DROP_KEY),
        "dictionary",
    )
    return apply_dictionary(
        numbered_rows, mapping, _IDENTIFIERS, DROP_KEY, row_id="position"
    )


def _pseudonymize_cells(df: DataFrame) -> DataFrame:
    """Replace identifiers in a call's ``cells`` with text pseudonyms, even in duplicate columns."""
    account_header = CALL_HEADERS["acct_id"]
    agent_header = CALL_HEADERS["agent"]

    def pseudonymize_cell(value: Column, col_idx: Column) -> Column:
        header = get("header", col_idx)
        account_case = when(header == account_header, col("account"))
        return account_case.when(header == agent_header, col("person")).otherwise(value)

    def resolve_cell_type(cell_type: Column, col_idx: Column) -> Column:
        return when(
            get("header", col_idx).isin(account_header, agent_header), None
        ).otherwise(cell_type)

    return df.withColumns(
        {
            "cells": transform("cells", pseudonymize_cell),
            "kinds": transform("kinds", resolve_cell_type),
        }
    )


def _write_drops(
    scrubbed_rows: DataFrame, drops: ParsedDrops, output: str
) -> DataFrame:
    queue_counts = scrubbed_rows.groupBy("drop_id").agg(
        expr("count_if(slot = 'queue') AS queue_rows")
    )
    rows = lookup_join(scrubbed_rows, queue_counts, DROP_KEY, "position")
    rows = rows.withColumn("line", expr("position - if(slot = 'calls', queue_rows, 0)"))
    header_rows = drops.call_headers.selectExpr(
        "drop_id",
        "header",
        "explode(array('queue', 'calls')) AS slot",
        "0 file_no",
        "0 row_idx",
    )
    output_rows = (
        paginate(rows, "line")
        .unionByName(header_rows, allowMissingColumns=True)
        .withColumn("path", expr("drop_id || '/' || slot || '-' || file_no || '.xlsx'"))
    )
    is_queue = col("slot") == "queue"
    call_cells = typed_cells(col("cells"), col("kinds"))
    cells = when(
        is_queue, table_cells(output_rows, _QUEUE_HEADINGS.values())
    ).otherwise(call_cells)
    header = when(is_queue, string_array_literal(_QUEUE_HEADINGS)).otherwise(
        col("header")
    )
    return write_workbooks(output_rows, output, cells, header)


def open_scrub_ledger(spark: SparkSession, output: str) -> Store:
    """Open an output folder's ledger of ``drops``, their ``rows`` and fatal ``findings``."""
    return Store(spark, f"{output}/_ledger", _LEDGER_TABLES)


def _scrub_group(
    drops: ParsedDrops, selected_uploads: DataFrame, write: TableWriter, output: str
) -> None:
    spark = selected_uploads.sparkSession
    processed_drops = selected_uploads.filter("slot = 'queue'")
    # Omit the detail column: it can contain raw file content, and the ledger's folder is shared.
    fatal_findings = drops.findings.filter("severity = 'fatal'").drop("detail")

    def write_scrubbed() -> None:
        is_rerun = has_written_files(spark, output)
        written_files = _write_drops(
            write("rows", _pseudonymize_cells(_pseudonymize_rows(drops))), drops, output
        )
        if is_rerun:
            folders = processed_drops.selectExpr("string(drop_id) AS path")
            supersede_stale_files(
                folders, output, written_files, lambda name: name.rlike(_WORKBOOK_NAME)
            )

    execute_concurrently(
        spark,
        write_scrubbed,
        lambda: write("drops", processed_drops),
        lambda: log_findings(write("findings", fatal_findings)),
    )


def scrub_uploads(
    files: DataFrame,
    layouts: DataFrame,
    output: str,
    reading: ReadOptions = SCRUB_READ_OPTIONS,
    group_size: int = 100_000,
) -> DataFrame:
    """Incrementally scrub uploads into workbooks at ``output`` and return the scrubbed rows.

    Drops are written and committed ``group_size`` at a time, and a rerun skips completed drops.
    """
    ledger = open_scrub_ledger(files.sparkSession, output)
    pending_uploads = get_pending_uploads(files, layouts, reading, ledger.read("drops"))
    for group_filter in iter_id_range_filters(pending_uploads, "drop_id", group_size):
        selected_uploads = pending_uploads.filter(group_filter)
        with scratch_scope(ledger.spark), ledger.load() as write:
            grid = decode_uploads(
                files.filter(group_filter), selected_uploads, typed=True
            )
            _scrub_group(
                read_drops(grid, layouts, reading), selected_uploads, write, output
            )
    return ledger.read("rows").drop("header", "cells", "kinds")


def scrub_datasets(
    spark: SparkSession,
    call_input: str,
    queue_input: str,
    output: str,
    layouts: DataFrame | None = None,
    reading: ReadOptions = SCRUB_READ_OPTIONS,
) -> DataFrame:
    """Scrub a pair of workbooks, or folders of them, into the existing folder ``output``.

    See ``read_uploads`` for the inputs. Raises ``FileNotFoundError`` if a path doesn't exist.
    """
    require_paths(spark, output)
    files = read_uploads(spark, call_input, queue_input)
    layouts = get_known_layouts(spark) if layouts is None else layouts
    return scrub_uploads(files, layouts, output, reading)


def run_scrub_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write two shareable workbooks per drop in the landing folder and return their rows."""
    tables = read_tables(spark, data_dir, "landing_files", "bucket_layouts")
    return scrub_uploads(*tables, output or create_scratch_folder(spark, "shared"))
