"""Daily job that generates three CSV reports from the two workbooks in each drop.

Reports are written to ``<output>/<drop_id>/<header>_<report>.csv``, or directly to ``<output>`` for
a single pair of files. A ledger at ``<output>/_ledger`` stores each drop's outcome, findings and
report rows. It is updated after the files are written, so a rerun skips drops already processed
with the same uploads, layouts and options, and reprocesses all others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, regexp_replace, sha2

from reachbook.concurrency import execute_concurrently
from reachbook.functions.calls import DEFAULT_CALL_RULES, CallRules
from reachbook.functions.paths import sanitize_filename
from reachbook.operators.calls import classify_calls
from reachbook.operators.numbering import iter_id_range_filters
from reachbook.operators.reports import (
    REPORT_KEYS,
    build_all_reports,
    get_measure_types,
    get_report_layouts,
)
from reachbook.plans.uploads import (
    FINDINGS_SCHEMA,
    DEFAULT_READ_OPTIONS,
    ParsedDrops,
    ReadOptions,
    decode_uploads,
    log_findings,
    get_pending_uploads,
    read_drops,
    review_drops,
)
from reachbook.schemas import DROP_KEY
from reachbook.sinks.csv_reports import write_csv_reports
from reachbook.sinks.files import supersede_stale_files, has_written_files
from reachbook.sources.landing import is_single_pair, read_uploads
from reachbook.sources.tables import get_known_layouts, read_tables
from reachbook.storage.folders import (
    list_names,
    require_paths,
    create_scratch_folder,
    scratch_scope,
    touch,
)
from reachbook.storage.store import Store, Table, TableWriter

REPORT_COUNTS_SCHEMA = "bucket_rows bigint, queue_rows bigint, agent_rows bigint, contacts bigint, promises bigint"
OUTCOME_SCHEMA = f"drop_id bigint, status string, {REPORT_COUNTS_SCHEMA}"


def default_header() -> str:
    """Return today's date formatted as a report file name prefix."""
    return date.today().strftime("%Y_%m_%d")


class ReportFolder:
    """Output location for the reports generated from drops.

    Args:
        header: the file name prefix. May be empty; defaults to today's date.
        flat: whether to write a single drop's reports directly to ``path``, with no subfolder.
        revision: an additional subfolder under each drop's folder.
    """

    def __init__(
        self,
        path: str,
        header: str | None = None,
        flat: bool = False,
        revision: str | None = None,
    ) -> None:
        self.path = path
        self.flat = flat
        self.revision = revision
        self.header = default_header() if header is None else header

    def replace(self, drops: DataFrame, reports: DataFrame, rules: CallRules) -> None:
        """Write ``reports`` and supersede any stale reports in the folders of ``drops``.

        The header is recorded before any file is written, so that later runs can also identify
        files left by an interrupted run. A flat folder accumulates reports from many days, so only
        those with the same header are replaced there.
        """
        spark = reports.sparkSession
        layouts = get_report_layouts(rules.teams)
        is_rerun = has_written_files(spark, self.path) and not self.revision
        subfolder = (
            lit(None) if self.flat else concat_ws("/", "drop_id", lit(self.revision))
        )
        prefix = sanitize_filename(lit(self.header))
        digests = self._record(spark, prefix)
        reports_with_stem = reports.withColumn(
            "stem", concat_ws("/", subfolder, prefix)
        )
        written_files = write_csv_reports(
            reports_with_stem, self.path, layouts, REPORT_KEYS
        )
        suffix_pattern = rf"_({'|'.join(layouts)})\.csv\z"

        def is_report(file_name: Column) -> Column:
            return file_name.rlike(suffix_pattern) & sha2(
                regexp_replace(file_name, suffix_pattern, ""), 256
            ).isin(digests)

        if is_rerun:
            folders = drops.select(subfolder.cast("string").alias("path")).distinct()
            supersede_stale_files(folders, self.path, written_files, is_report)

    def _record(self, spark: SparkSession, name: Column) -> list[str]:
        """Record this header's digest and return the digests of the headers it replaces."""
        (digest,) = spark.sql("VALUES (1)").select(sha2(name, 256)).first()
        recorded_digests = list_names(spark, f"{self.path}/_ledger/_headers")
        if digest not in recorded_digests:
            touch(spark, f"{self.path}/_ledger/_headers/{digest}")
        return [digest] if self.flat else [digest, *recorded_digests]


def get_report_tables(rules: CallRules = DEFAULT_CALL_RULES) -> dict[str, Table]:
    """Return the tables written by :func:`publish_drops`, which are children of ``drops``."""
    keys = "drop_id bigint, report string, Bucket string, Person string, Date date"
    measures = ", ".join(
        f"`{name}` {dtype}" for name, dtype in get_measure_types(rules.teams).items()
    )
    return {
        "findings": Table(FINDINGS_SCHEMA, parent="drops"),
        "reports": Table(f"{keys}, Queue bigint, {measures}", parent="drops"),
    }


def open_ledger(
    spark: SparkSession, output: str, rules: CallRules = DEFAULT_CALL_RULES
) -> Store:
    """Open an output folder's ledger, with tables ``drops``, ``findings`` and ``reports``."""
    tables = {
        "drops": Table(f"{OUTCOME_SCHEMA}, inputs string", key=DROP_KEY),
        **get_report_tables(rules),
    }
    return Store(spark, f"{output}/_ledger", tables)


def publish_drops(
    drops: ParsedDrops,
    selected_uploads: DataFrame,
    write: TableWriter,
    folder: ReportFolder,
    rules: CallRules = DEFAULT_CALL_RULES,
) -> DataFrame:
    """Write findings and reports for drops parsed from ``selected_uploads``; return the outcomes.

    ``write`` must come from a load of the tables in :func:`get_report_tables`. A drop's status is
    ``published``, ``rejected`` or, if a file is missing, ``waiting``.
    """

    def record_findings() -> DataFrame:
        findings = write("findings", review_drops(drops))
        log_findings(findings)
        return findings

    def write_reports() -> DataFrame:
        calls = classify_calls(drops.calls, rules)
        reports = write(
            "reports", build_all_reports(drops.queue, calls, DROP_KEY, rules.teams)
        )
        folder.replace(selected_uploads, reports, rules)
        return reports

    return _build_outcomes(
        selected_uploads,
        *execute_concurrently(
            selected_uploads.sparkSession, record_findings, write_reports
        ),
    )


def _build_outcomes(
    selected_uploads: DataFrame, findings: DataFrame, reports: DataFrame
) -> DataFrame:
    failed_drops = (
        findings.filter("severity = 'fatal'")
        .groupBy("drop_id")
        .agg(
            expr(
                "if(bool_or(finding = 'missing_file'), 'waiting', 'rejected') AS status"
            )
        )
    )
    report_counts = reports.groupBy("drop_id").agg(
        expr("count_if(report = 'RPC_Summary') AS bucket_rows"),
        expr("count_if(report = 'Queue_Summary') AS queue_rows"),
        expr("count_if(report = 'Agent_Summary') AS agent_rows"),
        expr("sum(Total_RPC) FILTER (WHERE report = 'RPC_Summary') AS contacts"),
        expr("sum(Total_PTP) FILTER (WHERE report = 'RPC_Summary') AS promises"),
    )
    outcomes = selected_uploads.filter("slot = 'queue'").join(
        failed_drops, "drop_id", "left"
    )
    return outcomes.join(report_counts, "drop_id", "left").fillna("published").fillna(0)


def publish_uploads(
    files: DataFrame,
    layouts: DataFrame,
    output: str,
    header: str | None = None,
    rules: CallRules = DEFAULT_CALL_RULES,
    reading: ReadOptions = DEFAULT_READ_OPTIONS,
    group_size: int = 100_000,
    flat: bool = False,
) -> Store:
    """Incrementally update the reports at ``output`` from a table of uploads; return the ledger.

    Drops are written and committed ``group_size`` at a time to limit work lost on an interruption.
    """
    ledger = open_ledger(files.sparkSession, output, rules)
    folder = ReportFolder(output, header, flat)
    pending = get_pending_uploads(
        files, layouts, reading, ledger.read("drops"), rules, header, flat
    )
    for group_filter in iter_id_range_filters(pending, "drop_id", group_size):
        selected_uploads = pending.filter(group_filter)
        with scratch_scope(ledger.spark), ledger.load() as write:
            drops = read_drops(
                decode_uploads(files.filter(group_filter), selected_uploads),
                layouts,
                reading,
            )
            write("drops", publish_drops(drops, selected_uploads, write, folder, rules))
    return ledger


def publish_daily_reports(
    spark: SparkSession,
    call_input: str,
    queue_input: str,
    output: str,
    header: str | None = None,
    layouts: DataFrame | None = None,
    rules: CallRules = DEFAULT_CALL_RULES,
    reading: ReadOptions = DEFAULT_READ_OPTIONS,
) -> Store:
    """Write the three reports for a pair of workbooks, or folders of them, and return the ledger.

    Args:
        call_input: a call-log workbook, or any other input accepted by ``read_uploads``.
        queue_input: a queue workbook, or any other input accepted by ``read_uploads``.
        output: an existing output folder.
        header: the file name prefix. May be empty; defaults to today's date.
        layouts: the known queue sheet layouts. Defaults to the built-in layouts.

    Raises:
        FileNotFoundError: if one of the three paths doesn't exist.
    """
    require_paths(spark, output)
    files = read_uploads(spark, call_input, queue_input)
    layouts = get_known_layouts(spark) if layouts is None else layouts
    flat = is_single_pair(spark, call_input, queue_input)
    return publish_uploads(files, layouts, output, header, rules, reading, flat=flat)


def run_daily_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily job for every drop in the landing folder and return the written report rows."""
    tables = read_tables(spark, data_dir, "landing_files", "bucket_layouts")
    return publish_uploads(
        *tables, output or create_scratch_folder(spark, "daily")
    ).read("reports")
