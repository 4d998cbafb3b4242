"""List uploaded files using the ``landing_files`` schema and identify the workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    substring_index,
    timestamp_micros,
    when,
    xxhash64,
)

from reachbook.functions.paths import WORKBOOK_EXTENSIONS, extension, has_extension
from reachbook.functions.text import blank_to_null
from reachbook.sources.listing import list_files
from reachbook.sources.tables import conform_table, read_table
from reachbook.storage.folders import is_folder, qualify_path, require_paths


def filter_workbooks(
    files: DataFrame,
    extensions: Sequence[str] = WORKBOOK_EXTENSIONS,
    case_sensitive: bool = False,
) -> DataFrame:
    """Return each file's ``extension`` and an ``accepted`` flag, without reading its content."""
    return files.select(
        "file_id",
        "file_path",
        extension("file_path", case_sensitive).alias("extension"),
        has_extension("file_path", extensions, case_sensitive).alias("accepted"),
    )


def read_files(spark: SparkSession, path: str, slot: str | None = None) -> DataFrame:
    """List a single file, or all files under a folder, as uploads to ``slot``.

    Each subfolder is a drop. A numeric subfolder name is used as the ``drop_id``; otherwise the ID
    is a hash of the relative path. Files directly at ``path`` belong to drop 0. All files are
    listed, including empty ones. Each has a ``uri`` instead of content and is opened only when
    decoded.
    """
    folder = regexp_replace("path", r"/?[^/]*\z", "")
    is_numeric = folder.rlike(r"^[1-9][0-9]{0,17}\z")
    drop_id = when(folder == "", 0).when(is_numeric, folder.cast("bigint"))
    return list_files(spark, path).select(
        xxhash64("uri", "modified_us", "size").alias("file_id"),
        drop_id.otherwise(xxhash64(folder)).alias("drop_id"),
        substring_index(folder, "/", 1).alias("branch"),
        lit(slot).cast("string").alias("slot"),
        concat_ws("/", lit(qualify_path(spark, path)), blank_to_null("path")).alias(
            "file_path"
        ),
        timestamp_micros("modified_us").cast("timestamp_ntz").alias("modified_at"),
        lit(None).cast("binary").alias("content"),
        "uri",
    )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def is_single_pair(spark: SparkSession, call_input: str, queue_input: str) -> bool:
    """Return whether both inputs are single workbooks rather than folders or tables."""
    return not any(
        _is_table(path) or is_folder(spark, path) for path in (call_input, queue_input)
    )


def read_uploads(spark: SparkSession, call_input: str, queue_input: str) -> DataFrame:
    """Read the call and queue uploads for one or more runs.

    Each input is a workbook, a folder with one subfolder per drop, or a ``landing_files`` table
    whose path ends in ``.parquet``. Raises ``FileNotFoundError`` if either input doesn't exist.
    """
    require_paths(spark, call_input, queue_input)

    def read_slot(path: str, slot: str) -> DataFrame:
        if not _is_table(path):
            return read_files(spark, path, slot)
        return conform_table(spark.read.parquet(path), "landing_files").filter(
            col("slot") == slot
        )

    return read_slot(call_input, "calls").unionByName(read_slot(queue_input, "queue"))


def run_workbook_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the landing files that have a workbook extension."""
    return filter_workbooks(read_table(spark, data_dir, "landing_files"))
