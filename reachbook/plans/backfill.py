"""Backfill the three CSV reports for every historical batch in one restartable job.

Reports are written to ``<output>/<batch_id>/``. Batches are processed in groups, and each group is
committed to the manifest at ``<output>/_ledger`` once all its files are written. A restart skips
the batches in the manifest and reprocesses the rest from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    when,
)

from reachbook.functions.calls import DEFAULT_CALL_RULES, CallRules
from reachbook.functions.paths import sanitize_filename
from reachbook.functions.text import string_array_literal
from reachbook.operators.calls import classify_calls
from reachbook.operators.numbering import iter_id_range_filters
from reachbook.operators.reports import (
    REPORT_KEYS,
    build_all_reports,
    get_report_layouts,
)
from reachbook.schemas import BATCH_KEY
from reachbook.sinks.csv_reports import write_csv_reports
from reachbook.sources.tables import conform_table, get_table_path
from reachbook.storage.folders import materialize, create_scratch_folder, scratch_scope
from reachbook.storage.store import Store, Table, filter_affected_rows

TABLES = {
    "manifest": Table(
        "batch_id bigint, report string, file_name string, row_count bigint, contacts bigint, "
        "promises bigint, written boolean, path string"
    )
}


def _write_group(
    queue: DataFrame,
    calls: DataFrame,
    batches: DataFrame,
    output: str,
    rules: CallRules,
) -> DataFrame:
    """Write the reports for one group of batches and return their manifest rows."""
    header_expr = "coalesce(output_header, replace(string(date(received_at)), '-', '_')) AS header"
    headers = batches.selectExpr("batch_id", header_expr)
    layouts = get_report_layouts(rules.teams)
    reports = materialize(
        build_all_reports(queue, classify_calls(calls, rules), BATCH_KEY, rules.teams),
        "reports",
    )
    stem = concat_ws("/", "batch_id", sanitize_filename("header"))
    reports_with_stem = reports.join(broadcast(headers), "batch_id").withColumn(
        "stem", stem
    )
    write_csv_reports(reports_with_stem, output, layouts, REPORT_KEYS)
    report_totals = reports.groupBy("batch_id", "report").agg(
        expr("count(*) AS row_count"),
        expr("sum(Outbound_RPC + Inbound_RPC) AS contacts"),
        expr("sum(Outbound_PTP + Inbound_PTP) AS promises"),
    )
    return (
        headers.withColumn("report", explode(string_array_literal(layouts)))
        .join(report_totals, ["batch_id", "report"], "left")
        .fillna(0)
        .withColumn("file_name", expr("header || '_' || report || '.csv'"))
        .withColumn("written", col("row_count") > 0)
        .withColumn(
            "path", when(col("written"), format_string("%s_%s.csv", stem, "report"))
        )
    )


def reports_backfill(
    queue: DataFrame,
    calls: DataFrame,
    batches: DataFrame,
    output: str,
    group_size: int = 100,
    rules: CallRules = DEFAULT_CALL_RULES,
) -> DataFrame:
    """Write reports for the ``batches`` not yet in the manifest, and return the full manifest.

    The manifest's ``path`` is each written file's location relative to ``output``. It ends in
    ``file_name`` unless that name had to be sanitized.

    Args:
        group_size: the number of batches written and committed together. It limits both the work
            lost on an interruption and the size of the only broadcast table.

    Raises:
        ValueError: if an input is missing a required column. Raised before anything is written.
    """
    queue, calls = conform_table(queue, "queue_entries"), conform_table(
        calls, "call_log"
    )
    batches = conform_table(batches, "export_batches")
    ledger = Store(queue.sparkSession, f"{output}/_ledger", TABLES)
    pending = batches.join(ledger.read("manifest"), "batch_id", "left_anti")
    for group_filter in iter_id_range_filters(pending, "batch_id", group_size):
        batch_group = pending.filter(group_filter)
        tables = [
            filter_affected_rows(table, batch_group, "batch_id")
            for table in (queue, calls)
        ]
        with scratch_scope(ledger.spark), ledger.load() as write:
            write("manifest", _write_group(*tables, batch_group, output, rules))
    return ledger.read("manifest")


def run_reports_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the CSV reports for every batch, including re-sent ones, and return the manifest."""
    # Use the files' own schemas, since an explicit schema would fill missing columns with nulls.
    table_names = ("queue_entries", "call_log", "export_batches")
    tables = [
        spark.read.parquet(get_table_path(data_dir, name)) for name in table_names
    ]
    return reports_backfill(
        *tables, output or create_scratch_folder(spark, "backfill")
    ).drop("path")
