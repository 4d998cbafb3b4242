"""Batch and streaming readers for the input tables at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from reachbook.schemas import KNOWN_LAYOUTS, TABLES
from reachbook.storage.folders import is_folder, escape_glob


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Read a Parquet file or folder as a stream of existing and newly added files."""
    if escape_glob(path) != path:
        # Escaping wouldn't help: the file source would then read each matching file several times.
        raise ValueError(f"A streamed path must not contain pattern characters: {path}")
    if not is_folder(spark, path):
        # The streaming file source accepts a folder or a glob, but not a plain file path.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    # By default, a file that arrives with a modification time over a week old would be ignored.
    options = {"maxFilesPerTrigger": files_per_trigger, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a stream."""
    return stream_parquet(
        spark, get_table_path(data_dir, name), TABLES[name], files_per_trigger
    )


def get_known_layouts(spark: SparkSession) -> DataFrame:
    """Return the built-in ``bucket_layouts``, for sites that don't maintain their own table."""
    layouts = [(sheet_name, *headers) for sheet_name, headers in KNOWN_LAYOUTS.items()]
    return spark.createDataFrame(layouts, TABLES["bucket_layouts"]).hint("broadcast")


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to an input table's schema; raise ``ValueError`` if columns are missing."""
    schema = StructType.fromDDL(TABLES[name])
    missing = [column for column in schema.names if column not in df.columns]
    if missing:
        raise ValueError(
            f"{name} lacks required columns {missing}; it has {df.columns}"
        )
    return df.select(*[_cast_column(df.schema[field.name], field) for field in schema])


def _cast_column(source: StructField, target: StructField) -> Column:
    column = col(source.name)
    if source.dataType == target.dataType:
        return column
    if isinstance(source.dataType, FractionalType) and target.dataType == StringType():
        # An account that a spreadsheet stored as a number must become 12345678, not 1.2345678E7.
        as_long = column.try_cast("bigint")
        column = when(as_long == column, as_long.cast("string")).otherwise(
            column.cast("string")
        )
    return column.cast(target.dataType).alias(target.name)
