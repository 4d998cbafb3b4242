"""List folders on executors. Spark's built-in listing skips empty and hidden files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from reachbook.session import get_shuffle_partitions
from reachbook.storage.folders import materialize, require_paths, to_uri

_LISTING_SCHEMA = (
    "path string, uri string, is_file boolean, size bigint, modified_us bigint"
)
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": "string",
        "uri": "string",
        "is_file": "bool",
        "size": "int64",
        "modified_us": "int64",
    }
)


def _list_entry_batches(
    root_uri: str, deep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for path in batch["path"].to_pylist():
            entries = [file_system.get_file_info(f"{root}/{path}" if path else root)]
            if not entries[0].is_file:
                selector = FileSelector(
                    entries[0].path, allow_not_found=True, recursive=deep
                )
                entries = file_system.get_file_info(selector)
            relative_paths = [entry.path.removeprefix(root) for entry in entries]
            columns = [
                [relative_path.removeprefix("/") for relative_path in relative_paths],
                [root_uri + quote(relative_path) for relative_path in relative_paths],
                [entry.is_file for entry in entries],
                [entry.size for entry in entries],
                [(entry.mtime_ns or 0) // 1000 for entry in entries],
            ]
            yield pa.record_batch(columns, schema=_LISTING_ARROW_SCHEMA)


def list_entries(paths: DataFrame, root: str, deep: bool = False) -> DataFrame:
    """List the entries at each ``path`` under ``root``, recursively if ``deep`` is set.

    A file yields itself, a folder yields its contents, and a missing path yields no rows.
    """
    root_uri = to_uri(paths.sparkSession, root).rstrip("/")
    return paths.select("path").mapInArrow(
        partial(_list_entry_batches, root_uri, deep), _LISTING_SCHEMA
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return a snapshot of the files at or under ``root``, with relative ``path`` and ``uri``.

    Subfolders are listed in parallel, and no file is opened.
    """
    require_paths(spark, root)
    top_level = list_entries(spark.range(0, 1, 1, 1).selectExpr("'' AS path"), root)
    entries = list_entries(
        top_level.repartition(get_shuffle_partitions(spark), "path"), root, deep=True
    )
    return materialize(entries.filter("is_file").drop("is_file"), "listing")
