"""Decode workbooks in parallel into a single table of string cells, called a grid.

A grid has three row types:

* a sheet row has ``sheet_idx``, ``sheet_name``, ``row_idx`` and ``cells``, and optionally
  ``kinds``, the original types of the non-text cells;
* a sheet marker, emitted once per sheet even if the sheet is empty, has a null ``row_idx``;
* an error row, emitted once per unreadable file, has only ``problem`` set.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reachbook.functions.paths import has_extension
from reachbook.session import get_shuffle_partitions
from reachbook.sources.tables import read_table
from reachbook.sources.xlsx import get_cell_kind, read_sheets

log = logging.getLogger(__name__)

_GRID_SCHEMA = pa.schema(
    {
        "sheet_idx": pa.int32(),
        "sheet_name": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_BATCH_ROWS = 10_000


def _iter_grid_rows(
    content: bytes, keep_blank_rows: bool, typed: bool
) -> Iterator[tuple]:
    sheet_idx = None
    for sheet_idx, (name, rows) in enumerate(read_sheets(content)):
        yield sheet_idx, name, None, None, None, None
        for row_idx, cells in rows:
            if cells or keep_blank_rows:
                kinds = list(map(get_cell_kind, cells)) if typed else None
                yield sheet_idx, name, row_idx, cells, kinds, None
    if sheet_idx is None:
        raise ValueError("The workbook has no sheet")


def _to_arrays(rows: Sequence[tuple]) -> list[pa.Array]:
    return [
        pa.array(column, field.type) for column, field in zip(zip(*rows), _GRID_SCHEMA)
    ]


def _decode_file(rows: Iterator[tuple]) -> list[list[pa.Array]]:
    """Convert a file's grid rows to chunks of Arrow arrays.

    The whole file is buffered so that a corrupt file produces only an error row, not partial data.
    """
    chunks = []
    try:
        while chunk := list(islice(rows, _BATCH_ROWS)):
            chunks.append(_to_arrays(chunk))
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, XML, number or date libraries.
        return [
            _to_arrays(
                [(None, None, None, None, None, f"{type(error).__name__}: {error}")]
            )
        ]
    return chunks


def estimate_decode_partitions(files: DataFrame) -> int:
    """Return the partition count for decoding: at least one per input split and one per core."""
    spark = files.sparkSession
    # A listing is small regardless of file sizes, so its split count doesn't reflect the workload.
    listing_partitions = get_shuffle_partitions(spark) if "uri" in files.columns else 0
    return max(
        files.rdd.getNumPartitions(),
        spark.sparkContext.defaultParallelism,
        listing_partitions,
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files if the scan has too few splits; decoding costs more than the shuffle."""
    num_partitions = estimate_decode_partitions(files)
    return (
        files
        if num_partitions == files.rdd.getNumPartitions()
        else files.repartition(num_partitions, "file_id")
    )


def _fetch(uri: str) -> bytes:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as source:
        return source.read()


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    keep_blank_rows: bool = False,
    typed: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Decode one partition of files into grid batches.

    The last three input columns must be ``warning``, ``uri`` and ``content``. Any preceding
    columns are passed through to every output row.
    """
    for batch in batches:
        names = [*batch.column_names[:-3], *_GRID_SCHEMA.names]
        for *passthrough_values, warning, uri, inline_content in zip(*batch.columns):
            if warning.is_valid:
                log.warning("%s", warning)
            content = (
                _fetch(uri.as_py()) if uri.is_valid else inline_content.as_py() or b""
            )
            for arrays in _decode_file(
                _iter_grid_rows(content, keep_blank_rows, typed)
            ):
                repeated = [
                    pa.repeat(value, len(arrays[0])) for value in passthrough_values
                ]
                yield pa.record_batch(repeated + arrays, names=names)


def decode_workbooks(
    files: DataFrame,
    keep: Sequence[str] = ("file_id",),
    keep_blank_rows: bool = False,
    typed: bool = False,
) -> DataFrame:
    """Decode workbooks into a grid, passing each file's ``keep`` columns through to its rows.

    A file is fetched lazily if it has a ``uri``; otherwise its ``content`` is used. Executors log a
    warning for each file whose ``file_path`` lacks a workbook extension.
    """
    message = concat("file_path", lit(" is not named as a workbook; reading it as one"))
    warning = when(~has_extension("file_path"), message).alias("warning")
    uri = expr("uri" if "uri" in files.columns else "string(NULL) AS uri")
    schema = StructType([*files.select(*keep).schema, *from_arrow_schema(_GRID_SCHEMA)])
    decode = partial(decode_batches, keep_blank_rows=keep_blank_rows, typed=typed)
    return files.select(*keep, warning, uri, "content").mapInArrow(decode, schema)


def scan_all_sheets(files: DataFrame) -> DataFrame:
    """Return the non-blank rows of all sheets in every readable file with a workbook extension."""
    grid = decode_workbooks(repartition_files(files.where(has_extension("file_path"))))
    return grid.where("row_idx IS NOT NULL").drop("kinds", "problem")


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the unreadable workbooks that :func:`scan_all_sheets` skips, each with its error."""
    workbooks = repartition_files(files.where(has_extension("file_path")))
    grid = decode_workbooks(workbooks, keep=("file_id", "file_path"))
    return grid.where("problem IS NOT NULL").select("file_id", "file_path", "problem")


def is_format_forced(file_format: str | None) -> bool:
    """Return whether a format is set; raise ``NotImplementedError`` for any except ``excel``."""
    if file_format and file_format.strip().lower() != "excel":
        raise NotImplementedError(f"File format {file_format!r} is not supported")
    return bool(file_format)


def scan_first_sheet(files: DataFrame, file_format: str | None = None) -> DataFrame:
    """Return the non-blank rows of each file's first sheet.

    The ``forced`` column flags files without a workbook extension.

    Args:
        file_format: ``"excel"`` reads every file regardless of extension and logs a warning for
            each forced file.

    Raises:
        ValueError: if no format is given and a file lacks a workbook extension.
        NotImplementedError: if a format other than ``"excel"`` is given.
    """
    if not is_format_forced(file_format):
        if (
            non_workbook := files.where(~has_extension("file_path"))
            .select("file_path")
            .first()
        ):
            raise ValueError(
                f"{non_workbook.file_path} is not a workbook; set file_format to force it"
            )
    flagged_files = repartition_files(files).withColumn(
        "forced", ~has_extension("file_path")
    )
    grid = decode_workbooks(flagged_files, keep=("file_id", "forced"))
    first_sheet = grid.where("sheet_idx = 0 AND row_idx IS NOT NULL")
    return first_sheet.select("file_id", "sheet_name", "row_idx", "cells", "forced")


def run_multi_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every sheet of every uploaded workbook as rows of string cells."""
    return scan_all_sheets(read_table(spark, data_dir, "landing_files"))


def run_unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files with a workbook extension that are unreadable and need re-uploading."""
    return find_unreadable_files(read_table(spark, data_dir, "landing_files"))


def run_workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every call-log upload, regardless of file extension."""
    files = read_table(spark, data_dir, "landing_files")
    return scan_first_sheet(files.where("slot = 'calls'"), file_format="excel")
