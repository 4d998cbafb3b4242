"""Read a folder of per-owner CSV reports back into one typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, regexp_extract, when

from reachbook.operators.reports import get_measure_types
from reachbook.operators.skew import lookup_join
from reachbook.storage.folders import escape_glob, materialize, require_paths

REPORT_NAME = "Queue_Summary"
COLUMN_TYPES = {
    "Bucket": "string",
    "Associate": "string",
    "Date": "date",
    "Queue": "bigint",
    **get_measure_types(),
}

# Quotes are escaped by doubling, quoted names may span lines, and whitespace is significant.
_CSV_OPTIONS = {
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "recursiveFileLookup": True,
}
# A report is either a single file or a folder of part files.
_REPORT_FILE = rf"/([^/]*_{REPORT_NAME}\.csv(?:/[^/]+)?)\z"
_COLUMN_NAMES = list(COLUMN_TYPES)
_RAW_LINE_EXPR = f"array_join(array({', '.join(f'string({name})' for name in _COLUMN_NAMES)}), ',', '')"


def _read_typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse lines into typed columns. Invalid ones are flagged ``misfit`` and keep their ``line``.

    Fields are read as strings and headers as data rows, so a bad file cannot fail the whole read.
    """
    raw_schema = ", ".join(f"{name} string" for name in [*_COLUMN_NAMES, "malformed"])
    casts = {
        name: f"try_cast({name} AS {data_type})"
        for name, data_type in COLUMN_TYPES.items()
    }
    casts |= {
        "Bucket": "coalesce(Bucket, '')",
        "Date": "try_to_date(Date, 'yyyy-MM-dd')",
    }
    is_invalid = " OR ".join(
        ["malformed IS NOT NULL", *(f"{name} IS NULL" for name in _COLUMN_NAMES)]
    )
    return (
        spark.read.schema(raw_schema)
        .options(**_CSV_OPTIONS)
        .csv(escape_glob(folder))
        .withColumn("file_name", regexp_extract("_metadata.file_path", _REPORT_FILE, 1))
        .filter("file_name != ''")
        .withColumn("line", expr(f"coalesce(malformed, {_RAW_LINE_EXPR})"))
        .selectExpr(
            "file_name",
            "malformed",
            "line",
            *[f"{casts[n]} AS {n}" for n in _COLUMN_NAMES],
        )
        .withColumn("is_header", col("line") == ",".join(_COLUMN_NAMES))
        .withColumn("misfit", expr(is_invalid))
        .withColumn("line", expr("if(misfit, line, NULL)"))
        .drop("malformed")
    )


def read_report_archive(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read all ``<batch_id>_Queue_Summary.csv`` reports; returns their rows and rejected lines.

    A line is rejected, with its file and a reason, if a field is missing, extra or of the wrong
    type. So are all lines of a file that has no batch in its name or lacks the exact header line,
    as its columns cannot be trusted.
    """
    require_paths(spark, folder)
    lines = materialize(_read_typed_lines(spark, folder), "lines")
    files_with_header = (
        lines.filter("is_header")
        .selectExpr("file_name", "true AS has_header")
        .distinct()
    )
    batch_id = regexp_extract("file_name", f"^(-?[0-9]+)_{REPORT_NAME}", 1).try_cast(
        "bigint"
    )
    reason = (
        when(batch_id.isNull(), "bad_file_name")
        .when(isnull("has_header"), "bad_header")
        .when(col("misfit"), "bad_line")
    )
    records = lookup_join(
        lines.filter("NOT is_header"), files_with_header, ["file_name"], "Associate"
    )
    validated = records.withColumns({"batch_id": batch_id, "reason": reason})
    rejected = validated.filter("reason IS NOT NULL")
    return (
        validated.filter("reason IS NULL").selectExpr("batch_id", *_COLUMN_NAMES),
        rejected.selectExpr(
            "file_name", "reason", f"coalesce(line, {_RAW_LINE_EXPR}) AS line"
        ),
    )
