"""Command-line interface: ``python -m reachbook <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reachbook.catalog import find_queries
from reachbook.plans.comparison import compare_written_reports
from reachbook.plans.daily_reports import publish_daily_reports
from reachbook.plans.exports import load_report_archive
from reachbook.plans.ingest import (
    FINDING_TABLES,
    RejectedDropsError,
    require_all_accepted,
    validate_drops,
)
from reachbook.plans.rejections import recover_reports
from reachbook.plans.scrub_uploads import (
    SCRUB_READ_OPTIONS,
    open_scrub_ledger,
    scrub_datasets,
)
from reachbook.plans.uploads import DEFAULT_READ_OPTIONS, ReadOptions
from reachbook.session import get_session
from reachbook.sources.landing import read_uploads
from reachbook.sources.tables import conform_table, get_known_layouts
from reachbook.storage.folders import require_paths, write_table
from reachbook.storage.store import Store

log = logging.getLogger(__name__)

EXIT_BAD_ARGUMENTS = 2
# Wrapper scripts for the daily run rely on this exit code to detect a rejected input file.
EXIT_REJECTED_INPUT = 42


def _load_uploads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_uploads(spark, options.calls, options.queue)


def _load_layouts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.layouts is None:
        return get_known_layouts(spark)
    require_paths(spark, options.layouts)
    return conform_table(spark.read.parquet(options.layouts), "bucket_layouts")


def _build_read_options(
    options: argparse.Namespace, defaults: ReadOptions = DEFAULT_READ_OPTIONS
) -> ReadOptions:
    return ReadOptions(
        date_formats=(*options.date_format, *defaults.date_formats),
        null_values=tuple(options.null_value),
        call_header_row=(
            defaults.call_header_row
            if options.title_rows is None
            else options.title_rows
        ),
        call_format=options.call_format,
        call_last_column=options.last_column,
    )


def _cmd_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = options.calls, options.queue, options.output
    layouts = _load_layouts(spark, options)
    ledger = publish_daily_reports(
        spark, *paths, options.header, layouts, reading=_build_read_options(options)
    )
    require_all_accepted(_load_uploads(spark, options), ledger)


def _cmd_recover(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = options.calls, options.queue, options.output
    layouts = _load_layouts(spark, options)
    ledger = recover_reports(
        spark, *paths, options.header, layouts, _build_read_options(options)
    )
    require_all_accepted(_load_uploads(spark, options), ledger)


def _cmd_compare(spark: SparkSession, options: argparse.Namespace) -> None:
    differences = compare_written_reports(spark, *options.old, *options.new)
    if options.output:
        differences = write_table(differences, f"{options.output}/result")
    differences.orderBy(*differences.columns).show(options.rows, truncate=False)


def _cmd_validate(spark: SparkSession, options: argparse.Namespace) -> None:
    require_paths(spark, options.output)
    files = _load_uploads(spark, options)
    layouts = _load_layouts(spark, options)
    validate_drops(
        files, layouts, options.output, options.strict, _build_read_options(options)
    )


def _cmd_scrub(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = options.calls, options.queue, options.output
    scrub_datasets(
        spark,
        *paths,
        _load_layouts(spark, options),
        _build_read_options(options, SCRUB_READ_OPTIONS),
    )
    require_all_accepted(
        _load_uploads(spark, options), open_scrub_ledger(spark, options.output)
    )


def _cmd_findings(spark: SparkSession, options: argparse.Namespace) -> None:
    require_paths(spark, options.store)
    findings = Store(spark, options.store, FINDING_TABLES).read("findings")
    if options.drop is not None:
        findings = findings.filter(findings.drop_id == options.drop)
    findings.orderBy("drop_id", "finding", "subject").show(options.rows, truncate=False)


def _cmd_load_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    report_rows = load_report_archive(
        spark, options.archive, f"{options.output}/quarantine"
    )
    write_table(report_rows, f"{options.output}/result")


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    require_paths(spark, options.data)
    query = find_queries()[options.name]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, options.data, options.output)
    else:
        result = query(spark, options.data)
        if options.output:
            result = write_table(result, f"{options.output}/result")
    result.show()


def _describe_queries() -> str:
    lines = [
        f"  {name}: {query.__doc__.splitlines()[0]}"
        for name, query in find_queries().items()
    ]
    return "\n".join(["queries:", *sorted(lines)])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    uploads = argparse.ArgumentParser(add_help=False)
    input_help = "a workbook, a folder with one sub-folder per drop, or a .parquet table of uploads"
    uploads.add_argument("--calls", required=True, help=f"call logs: {input_help}")
    uploads.add_argument("--queue", required=True, help="queue workbooks, likewise")
    uploads.add_argument("--output", required=True, help="existing folder to write to")
    uploads.add_argument(
        "--layouts", help="Parquet table of sheet layouts (default: built in)"
    )
    uploads.add_argument(
        "--title-rows", type=int, help="fixed number of rows above a call header"
    )
    uploads.add_argument(
        "--call-format", choices=["excel"], help="read call logs under any name"
    )
    uploads.add_argument(
        "--last-column", type=int, help="last call-log column to read, from 0"
    )
    repeatable = {"action": "append", "default": []}
    uploads.add_argument(
        "--date-format", help="date pattern to try first", **repeatable
    )
    uploads.add_argument(
        "--null-value", help="text that means a blank, such as N/A", **repeatable
    )

    parser = argparse.ArgumentParser(
        "reachbook", description="Call-centre reporting on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    reports = commands.add_parser(
        "reports", parents=[uploads], help="write the three CSV reports"
    )
    reports.add_argument(
        "--header", help="start of the file names (default: today's YYYY_MM_DD)"
    )
    reports.set_defaults(command=_cmd_reports)

    recover = commands.add_parser(
        "recover", parents=[uploads], help="rescue rejected uploads"
    )
    recover.add_argument(
        "--header", help="start of the file names (default: today's YYYY_MM_DD)"
    )
    recover.set_defaults(command=_cmd_recover)

    compare = commands.add_parser(
        "compare", help="list how two sets of CSV reports differ"
    )
    for flag in ("--old", "--new"):
        compare.add_argument(flag, nargs=2, required=True, metavar=("FOLDER", "HEADER"))
    compare.add_argument("--output", help="folder for all differences, as Parquet")
    compare.add_argument(
        "--rows", type=int, default=100, help="how many to show (default: 100)"
    )
    compare.set_defaults(command=_cmd_compare)

    validate = commands.add_parser(
        "validate", parents=[uploads], help="check the uploads only"
    )
    validate.add_argument(
        "--strict", action="store_true", help="fail if any drop is rejected"
    )
    validate.set_defaults(command=_cmd_validate)

    scrub = commands.add_parser(
        "scrub", parents=[uploads], help="write pseudonymised workbooks"
    )
    scrub.set_defaults(command=_cmd_scrub)

    findings = commands.add_parser(
        "findings", help="show what a run found wrong in its uploads"
    )
    findings.add_argument(
        "store", help="a run's _ledger folder, or the output of validate"
    )
    findings.add_argument("--drop", type=int, help="show only this drop")
    findings.add_argument(
        "--rows", type=int, default=100, help="how many to show (default: 100)"
    )
    findings.set_defaults(command=_cmd_findings)

    load = commands.add_parser(
        "load-reports", help="load per-owner CSV reports into a table"
    )
    load.add_argument(
        "--archive", required=True, help="folder of <batch_id>_Queue_Summary.csv"
    )
    load.add_argument(
        "--output", required=True, help="folder for the result and the quarantine"
    )
    load.set_defaults(command=_cmd_load_reports)

    query = commands.add_parser(
        "query",
        help="run a named query or job over a folder of tables",
        epilog=_describe_queries(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="folder for the result, or for a job's files and state"
    )
    query.set_defaults(command=_cmd_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(get_session(), options)
    except FileNotFoundError as error:
        log.error("%s", error)
        return EXIT_BAD_ARGUMENTS
    except RejectedDropsError as error:
        log.error("%s", error)
        return EXIT_REJECTED_INPUT
    return 0
