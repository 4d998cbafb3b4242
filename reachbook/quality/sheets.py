"""Sheet archive checks: missing columns, empty or unknown sheets, and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, count_if, expr

from reachbook.functions.cells import has_value, find_missing_headers, values
from reachbook.functions.text import string_array_literal
from reachbook.operators.sheets import (
    SHEET_KEY,
    find_headers,
    get_headers_at,
    queue_headers,
    queue_lines,
    read_archive,
    read_queue_archive,
)
from reachbook.operators.skew import lookup_join
from reachbook.schemas import REQUIRED_CALL_HEADERS
from reachbook.sources.tables import read_tables
from reachbook.storage.folders import materialize


def find_missing_columns(
    sheets: DataFrame, sheet_rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return one row per required header missing from a call or queue sheet. Each fails a run."""
    call_sheets = sheets.filter("slot = 'calls'")
    call_rows = lookup_join(
        sheet_rows, call_sheets.select(*SHEET_KEY), SHEET_KEY, "row_idx", "left_semi"
    )
    call_sheet_headers = call_sheets.join(
        find_headers(call_rows), "sheet_id", "left"
    ).withColumn(
        "missing",
        find_missing_headers("header", string_array_literal(REQUIRED_CALL_HEADERS)),
    )
    queue_sheet_headers = queue_headers(
        sheets.filter("slot = 'queue'"), sheet_rows, layouts
    )
    return call_sheet_headers.unionByName(
        queue_sheet_headers, allowMissingColumns=True
    ).selectExpr(
        "sheet_id",
        "explode(missing) AS missing_header",
        "workbook_id",
        "slot",
        "sheet_name",
    )


def find_empty_buckets(
    sheets: DataFrame, sheet_rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Find queue sheets whose account column is empty; ``other_rows`` counts non-blank rows."""
    headers = queue_headers(sheets, sheet_rows, layouts).filter(
        "account_col IS NOT NULL"
    )
    row_counts = (
        queue_lines(headers, sheet_rows)
        .groupBy("sheet_id")
        .agg(
            count("acct_num").alias("accounts"),
            count_if(has_value("cells")).alias("other_rows"),
        )
    )
    return (
        headers.join(row_counts, "sheet_id", "left")
        .fillna(0, subset=["accounts", "other_rows"])
        .filter("accounts = 0")
        .select("sheet_id", "workbook_id", "sheet_name", "other_rows")
    )


def find_unknown_buckets(
    sheets: DataFrame, sheet_rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Find queue sheet names with no known layout and count their sheets matching the default."""
    return (
        queue_headers(sheets, sheet_rows, layouts)
        .filter("NOT known")
        .groupBy("sheet_name")
        .agg(
            expr("count(*) AS sheets"),
            expr("count(DISTINCT workbook_id) AS workbooks"),
            expr("count_if(size(missing) = 0) AS fitting_sheets"),
        )
    )


def profile_header_variants(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """List each sheet name's header variants with their shares, flagging the most common."""
    variants = (
        sheets.join(get_headers_at(sheet_rows, 0), "sheet_id", "left")
        .groupBy("sheet_name", coalesce(values("header"), array()).alias("header"))
        .agg(count("*").alias("sheets"), F.min("sheet_id").alias("example_sheet_id"))
    )
    variants = materialize(variants, "variants")
    sheet_name_stats = variants.groupBy("sheet_name").agg(
        expr("sum(sheets) AS named_sheets"),
        expr("min(struct(-sheets, example_sheet_id)).example_sheet_id AS usual_id"),
    )
    return lookup_join(
        variants, sheet_name_stats, ["sheet_name"], "example_sheet_id", "inner"
    ).selectExpr(
        "sheet_name",
        "header",
        "sheets",
        "sheets / named_sheets AS share",
        "example_sheet_id",
        "example_sheet_id = usual_id AS is_usual",
    )


def run_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required columns missing from archived call and queue sheets."""
    tables = read_tables(spark, data_dir, "raw_sheets", "sheet_rows", "bucket_layouts")
    return find_missing_columns(*tables)


def run_empty_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived queue sheets that contain no accounts."""
    return find_empty_buckets(*read_queue_archive(spark, data_dir))


def run_unknown_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived queue sheet names that have no known layout."""
    return find_unknown_buckets(*read_queue_archive(spark, data_dir))


def run_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile queue sheet headers across the archive to detect schema drift in exports early."""
    return profile_header_variants(*read_archive(spark, data_dir, "queue"))
