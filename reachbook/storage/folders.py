"""Path utilities for the cluster's file systems, and scratch space that survives executor loss."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from reachbook.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Reruns archive the output they replace in this folder. Jobs never delete pre-existing data.
SUPERSEDED_FOLDER = "_superseded"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, as it appears in Spark's file listings."""
    return _resolve(spark, path)[1].toString()


def escape_glob(path: str) -> str:
    """Escape ``path`` so Spark's readers don't treat a name like ``queue [2].xlsx`` as a glob."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute URI that Arrow can resolve on every executor."""
    return re.sub("^s3a:", "s3:", _resolve(spark, path)[1].toUri().toASCIIString())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` for the first path that doesn't exist."""
    for path in paths:
        file_system, hadoop_path = _resolve(spark, path)
        if not file_system.exists(hadoop_path):
            raise FileNotFoundError(f"No such file or folder: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reachbook-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = f"{_get_checkpoint_root(spark).rstrip('/')}/reachbook-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Jobs use this around work whose results they write elsewhere, so that scratch data doesn't
    accumulate in a long-running application.
    """
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            file_system, hadoop_path = _resolve(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def get_private_folder(spark: SparkSession, output: str | None) -> str:
    """Return the default folder for unmasked data.

    It is a sibling of the shareable ``output`` folder, never inside it. If no output is given, a
    scratch folder is created instead.
    """
    return (
        f"{qualify_path(spark, output)}-private"
        if output
        else create_scratch_folder(spark, "private")
    )


def make_superseded_path() -> str:
    """Return a unique relative path for archiving the output that a run supersedes."""
    return f"{SUPERSEDED_FOLDER}/{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    Existing output at ``path``, complete or partial, is moved to a sibling ``_superseded`` folder.

    Raises:
        ValueError: if ``rows`` is itself read from ``path``.
    """
    spark = rows.sparkSession
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        prefix = f"{hadoop_path.toUri().getPath()}/"
        if any(
            f"{unquote(urlparse(file).path)}/".startswith(prefix)
            for file in rows.inputFiles()
        ):
            raise ValueError(f"{path} is an input, so it cannot be the output")
        parent, name = posixpath.split(hadoop_path.toString())
        _, archive_path = _resolve(spark, f"{parent}/{make_superseded_path()}/{name}")
        if not (
            file_system.mkdirs(archive_path.getParent())
            and file_system.rename(hadoop_path, archive_path)
        ):
            raise OSError(f"Cannot set aside the earlier {path}")
    return _write_and_reload(rows, path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating their lineage.

    The result is computed once and survives executor loss. Parquet also enables column pruning
    downstream and gives the optimiser accurate size statistics.
    """
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )
