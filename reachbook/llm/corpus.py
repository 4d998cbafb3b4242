"""Corpus table access and helpers shared by all corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    crc32,
    lit,
    split,
    struct,
    translate,
    xxhash64,
)

from reachbook.functions.text import null_to_blank
from reachbook.sources.tables import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

ASCII_SPACE = " \t\n\x0b\x0c\r"
# All non-alphanumeric ASCII characters.
ASCII_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# SQL equivalents of the lowercasing and tokenization in :func:`words`.
LOWER_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
WORDS_SQL = rf"regexp_extract_all({LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``benchmark``, ``labels`` or ``pages``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def words(text: Column | str, separators: str = ASCII_SEPARATORS) -> Column:
    """Lowercase A-Z and split on ``separators`` into non-empty words. Null gives an empty array."""
    # A single translate pass is several times faster than a regular expression.
    normalized = translate(
        null_to_blank(text),
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return array_remove(split(normalized, " "), "")


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    id_col = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(id_col.cast("string").cast("binary")) % 4).eqNullSafe(2)


def text_hash() -> Column:
    """Return the ``text_hash`` column, which distinguishes rows with a shared or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any columns with the same names."""
    temp_col = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in fields}).drop(temp_col)


def sample_by_hash(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Return a deterministic training sample with one row for each of the ``limit`` lowest keys."""
    keyed = df.withColumn("_key", key)
    lowest_keys = keyed.select("_key").distinct().orderBy("_key").limit(limit)
    (max_key,) = lowest_keys.agg(F.max("_key")).first()
    grouped = keyed.filter(col("_key") <= lit(max_key)).groupBy("_key")
    return grouped.agg(F.min(struct(*df.columns)).alias("row")).select("row.*")
