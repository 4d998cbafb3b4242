"""Write named files from executors, since Spark's built-in writers cannot set file names.

Spark renders, groups and sorts the text; tasks only stream it to storage. Each file is staged
under ``_partial`` and moved into place once complete, so each path holds one complete file even
after an executor loss, task retry or rerun. Stale files that a rerun no longer produces are
archived under ``_superseded``, so output folders contain only current files and no data is lost.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from reachbook.functions.text import null_to_blank
from reachbook.session import get_shuffle_partitions
from reachbook.sources.listing import list_entries
from reachbook.storage.folders import (
    is_folder,
    materialize,
    make_superseded_path,
    to_uri,
)

FileSerializer = Callable[[Iterable[bytes], BinaryIO], None]


def _serialize_plain(chunks: Iterable[bytes], target: BinaryIO) -> None:
    for chunk in chunks:
        target.write(chunk)


def _move(storage: FileSystem, source: str, target: str) -> None:
    storage.create_dir(posixpath.dirname(target))
    storage.move(source, target)


@contextmanager
def open_atomic_writer(storage: FileSystem, root: str, path: str) -> Iterator[BinaryIO]:
    """Yield a stream to a temp file that is moved to ``path`` on success and deleted on failure."""
    temp_path = f"{root}/_partial/{uuid.uuid4().hex}"
    final_path = f"{root}/{path}"
    storage.create_dir(posixpath.dirname(temp_path))
    target = storage.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    )
    try:
        with target:
            yield target
        if storage.get_file_info(final_path).type == FileType.Directory:
            _move(storage, final_path, f"{root}/{make_superseded_path()}/{path}")
        _move(storage, temp_path, final_path)
    except Exception:
        storage.delete_file(temp_path)
        raise


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes, bytes]]:
    """Yield the path, first preamble and concatenated text of consecutive rows sharing a path."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        start = 0
        for path, end in zip(
            path_runs.values.to_pylist(), path_runs.run_ends.to_pylist()
        ):
            text = "".join(batch["text"][start:end].to_pylist())
            yield path, batch["preamble"][start].as_py().encode(), text.encode()
            start = end


def write_files(
    df: DataFrame,
    folder: str,
    order: Sequence[str] | None,
    text: Column,
    preamble: Column,
    serializer: FileSerializer = _serialize_plain,
) -> DataFrame:
    """Write each row's ``text`` to the file at its ``path``, relative to ``folder``.

    Args:
        order: the columns to sort each file's rows by. Pass ``None`` to skip the shuffle and sort
            if each file's rows are already contiguous and ordered within one partition.
        preamble: the text at the start of each file, taken from its first row.
        serializer: writes a file's text to a stream, wrapped in the format's container if any.

    Returns:
        The ``path`` of each written file.
    """
    root_uri = to_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = FileSystem.from_uri(root_uri)
        for path, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
            _, preamble_bytes, first_chunk = next(chunks)
            with open_atomic_writer(storage, root, path) as target:
                serializer(
                    chain([preamble_bytes, first_chunk], map(itemgetter(2), chunks)),
                    target,
                )
            yield pa.record_batch({"path": [path]})

    if order is not None:
        # An explicit count stops AQE from coalescing partitions by size, as the cost is per file.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        df = df.repartition(num_partitions, "path").sortWithinPartitions("path", *order)
    rendered_df = df.select(
        "path",
        null_to_blank(preamble).alias("preamble"),
        null_to_blank(text).alias("text"),
    )
    return materialize(
        rendered_df.mapInArrow(write_partition, "path string"), "written"
    )


def has_written_files(spark: SparkSession, folder: str) -> bool:
    """Return whether any run, complete or not, has written files under ``folder``."""
    return is_folder(spark, f"{folder}/_partial")


def supersede_files(files: DataFrame, folder: str) -> None:
    """Archive the file at each ``path``, relative to ``folder``, under ``_superseded``."""
    root_uri = to_uri(files.sparkSession, folder)
    archive_dir = make_superseded_path()

    def archive_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                if storage.get_file_info(f"{root}/{path}").is_file:
                    _move(storage, f"{root}/{path}", f"{root}/{archive_dir}/{path}")
            yield batch

    files.select("path").mapInArrow(archive_partition, "path string").write.format(
        "noop"
    ).mode("append").save()


def supersede_stale_files(
    subfolders: DataFrame,
    folder: str,
    written_files: DataFrame,
    is_job_file: Callable[[Column], Column],
) -> None:
    """Archive a job's files in the subfolder at each ``path``, except those in ``written_files``.

    ``is_job_file`` selects the file names that belong to the job. Other files are left untouched.
    """
    existing_files = list_entries(subfolders, folder).filter(
        is_job_file(substring_index("path", "/", -1))
    )
    supersede_files(existing_files.join(written_files, "path", "left_anti"), folder)
