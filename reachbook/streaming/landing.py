"""Publish each drop's reports as soon as both of its workbooks have arrived."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from reachbook.operators.sieve import apply_bloom_filter
from reachbook.plans.daily_reports import (
    OUTCOME_SCHEMA,
    ReportFolder,
    publish_drops,
    get_report_tables,
)
from reachbook.plans.uploads import (
    DEFAULT_READ_OPTIONS,
    ReadOptions,
    decode_uploads,
    is_candidate,
    get_latest_uploads,
    read_drops,
)
from reachbook.schemas import DROP_KEY, TABLES
from reachbook.sinks.files import write_files
from reachbook.sources.tables import read_table, stream_table
from reachbook.storage.folders import materialize, create_scratch_folder
from reachbook.storage.store import Table, TableWriter, filter_affected_rows
from reachbook.streaming.job import StreamJob


class LandingReports(StreamJob):
    """Revalidates a drop against all of its files whenever it receives a new one.

    Each run writes its reports to a new revision folder in ``<path>/published/<drop_id>/``, and
    then replaces the ``CURRENT`` pointer file there. The pointer contains ``published <revision>``,
    ``waiting`` or ``rejected``; the last two withdraw any earlier reports. Readers that follow it
    always get reports built from the same uploads, and published revisions are retained.

    Uploads are selected from the small metadata table ``files``. Their binary content is stored
    separately, partitioned by ``delivery``.
    """

    TABLES = {
        "files": Table(
            "file_id bigint, drop_id bigint, slot string, file_path string, "
            "modified_at timestamp_ntz, delivery bigint"
        ),
        "contents": Table(
            f"{TABLES['landing_files']}, delivery bigint", partition_by=("delivery",)
        ),
        "drops": Table(f"{OUTCOME_SCHEMA}, files bigint", key=DROP_KEY),
        **get_report_tables(),
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: DataFrame,
        header: str | None = None,
        reading: ReadOptions = DEFAULT_READ_OPTIONS,
        **options: int,
    ) -> None:
        super().__init__(spark, path, **options)
        self.layouts = layouts
        self.header = header
        self.reading = reading

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "content", when(is_candidate(self.reading), col("content"))
        )

    def earlier_contents(self, requested_files: DataFrame) -> DataFrame:
        """Read the requested files' stored content, scanning only their ``delivery`` partitions."""
        stored_contents = filter_affected_rows(
            self.store.read("contents"), requested_files, "delivery"
        )
        return apply_bloom_filter(stored_contents, requested_files, "file_id")

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        load_no = self.store.last_load() + 1
        new_contents = write("contents", batch_df.withColumn("delivery", lit(load_no)))
        new_files = write("files", new_contents)
        files = new_files.union(
            filter_affected_rows(self.store.read("files"), new_files, "drop_id")
        )
        latest_files = get_latest_uploads(files, self.reading)
        latest_files = latest_files.join(
            files.select("file_id", "delivery"), "file_id", "left"
        )
        latest_files = materialize(latest_files, "chosen")
        contents = new_contents.union(
            self.earlier_contents(latest_files.filter(f"delivery < {load_no}"))
        )
        uploads = read_drops(
            decode_uploads(contents, latest_files), self.layouts, self.reading
        )
        publish_path = f"{self.store.path}/published"
        revision = f"{load_no:06d}-{uuid.uuid4().hex[:8]}"
        report_folder = ReportFolder(publish_path, self.header, revision=revision)
        outcomes = publish_drops(uploads, latest_files, write, report_folder)
        file_counts = files.groupBy("drop_id").agg(count("*").alias("files"))
        drops = write("drops", outcomes.join(file_counts, "drop_id"))
        pointers = drops.withColumn("path", expr("drop_id || '/CURRENT'"))
        status_suffix = when(col("status") == "published", f" {revision}\n").otherwise(
            "\n"
        )
        write_files(
            pointers, publish_path, [], text=status_suffix, preamble=col("status")
        )

    def read(self) -> DataFrame:
        count_columns = [
            "bucket_rows",
            "queue_rows",
            "agent_rows",
            "contacts",
            "promises",
        ]
        return self.store.read("drops").select(
            "drop_id", "status", "files", *count_columns
        )


def run_stream_landing_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish reports for all available uploads and return each drop's status."""
    layouts = read_table(spark, data_dir, "bucket_layouts")
    job = LandingReports(
        spark, output or create_scratch_folder(spark, "landing"), layouts
    )
    return job.catch_up(stream_table(spark, data_dir, "landing_files"))
