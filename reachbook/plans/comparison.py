"""Compare two sets of the three reports, measure by measure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lag,
    lit,
    posexplode,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reachbook.functions.paths import sanitize_filename
from reachbook.functions.text import string_array_literal
from reachbook.operators.calls import read_queue_and_calls
from reachbook.operators.reports import (
    REPORT_KEYS,
    build_all_reports,
    get_measure_types,
    get_report_layouts,
)
from reachbook.operators.skew import lookup_join
from reachbook.schemas import BATCH_KEY
from reachbook.sources.listing import list_entries
from reachbook.sources.tables import read_table
from reachbook.storage.folders import materialize, require_paths
from reachbook.storage.store import filter_affected_rows

_MEASURES = ("Queue", *get_measure_types())


def compare_reports(
    old_df: DataFrame, new_df: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per differing measure value between two ``build_all_reports`` outputs.

    Rows are matched on their exact keys. If a row exists on only one side, all its measures are
    reported as ``added`` or ``removed``. Rows are joined first, and only those that differ are
    unpivoted.
    """
    join_keys = [*scope_keys, "report", *REPORT_KEYS]
    measures = array(*[col(name).cast("double") for name in _MEASURES])
    joined = old_df.select(*join_keys, measures.alias("old")).join(
        new_df.select(*join_keys, measures.alias("new")), join_keys, "full"
    )
    return (
        joined.where("old IS DISTINCT FROM new")
        .select(
            "*", posexplode(string_array_literal(_MEASURES)).alias("place", "measure")
        )
        .selectExpr(
            *join_keys,
            "if(report = 'RPC_Summary' AND measure = 'Queue', 'Queue_total', measure) AS measure",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change_type",
            "old[place] AS old_value",
            "new[place] AS new_value",
        )
        .where("old_value IS DISTINCT FROM new_value")
    )


def compare_deliveries(
    queue: DataFrame, calls: DataFrame, batches: DataFrame
) -> DataFrame:
    """Compare each re-sent batch's reports with the previous delivery for its business date."""
    delivery_window = Window.partitionBy("business_date").orderBy(
        "received_at", "batch_id"
    )
    batch_pairs = batches.select(
        "batch_id", lag("batch_id").over(delivery_window).alias("previous_batch_id")
    )
    batch_pairs = materialize(batch_pairs.dropna(), "deliveries")
    batch_ids = batch_pairs.selectExpr(
        "explode(array(batch_id, previous_batch_id)) AS batch_id"
    )
    tables = [
        filter_affected_rows(table, batch_ids, "batch_id") for table in (queue, calls)
    ]
    reports = materialize(build_all_reports(*tables), "reports")
    previous_reports = reports.withColumnRenamed("batch_id", "previous_batch_id")
    old_df = lookup_join(
        previous_reports, batch_pairs, ["previous_batch_id"], "Person", "inner"
    )
    new_df = lookup_join(reports, batch_pairs, BATCH_KEY, "Person", "inner")
    return compare_reports(old_df, new_df, batch_pairs.columns).select(
        *("batch_id", "report", *REPORT_KEYS, "measure"),
        *("previous_batch_id", "change_type", "old_value", "new_value"),
    )


def read_written_reports(spark: SparkSession, folder: str, header: str) -> DataFrame:
    """Read a folder's CSV reports prefixed with ``header`` into the ``build_all_reports`` format.

    A missing report yields no rows. A file with unexpected column headers fails when the DataFrame
    is evaluated. Tasks stream the files with PyArrow because Spark's reader skips file names that
    start with ``_``.
    """
    require_paths(spark, folder)
    layouts = get_report_layouts()
    key_types = {
        "report": "string",
        "Bucket": "string",
        "Person": "string",
        "Date": "date32",
    }
    schema = pa.schema(key_types | dict.fromkeys(_MEASURES, "double"))

    def read_file(uri: str, report: str) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(uri)
        column_types = {
            heading: schema.field(name).type
            for heading, name in layouts[report].items()
        }
        options = csv.ParseOptions(newlines_in_values=True), csv.ConvertOptions(
            column_types=column_types
        )
        with filesystem.open_input_file(path) as source, csv.open_csv(
            source, None, *options
        ) as reader:
            if reader.schema.names != list(column_types):
                raise ValueError(f"{uri} doesn't have the headings of {report}")
            for batch in reader:
                columns = {
                    field.name: pa.nulls(len(batch), field.type) for field in schema
                }
                columns |= {
                    "report": pa.repeat(report, len(batch)),
                    "Person": pa.repeat("", len(batch)),
                }
                yield pa.record_batch(
                    columns | dict(zip(layouts[report].values(), batch.columns))
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from read_file(**file)

    report_names = spark.range(1).select(
        explode(string_array_literal(layouts)).alias("report")
    )
    path = format_string("%s_%s.csv", sanitize_filename(lit(header)), "report")
    report_col = regexp_extract("path", rf"({'|'.join(layouts)})\.csv(/|\z)", 1).alias(
        "report"
    )
    files = list_entries(report_names.withColumn("path", path), folder).select(
        "uri", report_col
    )
    return files.repartition("uri").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def compare_written_reports(
    spark: SparkSession,
    old_folder: str,
    old_header: str,
    new_folder: str,
    new_header: str,
) -> DataFrame:
    """Return the differences between two sets of CSV report files."""
    old_df = read_written_reports(spark, old_folder, old_header)
    return compare_reports(old_df, read_written_reports(spark, new_folder, new_header))


def run_report_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measure value in the three reports that was changed by a re-sent batch."""
    batches = read_table(spark, data_dir, "export_batches")
    return compare_deliveries(*read_queue_and_calls(spark, data_dir), batches)
