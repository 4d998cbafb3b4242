"""Parse decoded sheets into tables, handling ranges, empty columns, headers and queue layouts.

Used for both the sheet archive and newly decoded uploads. ``sheets`` has one row per sheet,
``rows`` has each row's ``row_idx`` and ``cells``, and ``key`` lists the columns that identify a
sheet in both. Sheet-level properties are aggregated and joined back to the rows, so a whole sheet
never has to be collected on a single node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    transform,
    when,
)

from reachbook.functions.cells import (
    get_cell,
    find_column_index,
    non_blank_columns,
    has_value,
    find_missing_headers,
    values,
)
from reachbook.functions.dates import QUEUE_DATE_FORMATS, parse_date
from reachbook.functions.text import parse_int
from reachbook.operators.skew import lookup_join
from reachbook.schemas import DEFAULT_LAYOUT, OWNER_HEADER, QUEUE_FIELDS
from reachbook.sources.tables import read_table, read_tables

SHEET_KEY = ("sheet_id",)


def select_range(rows: DataFrame, skip_rows: int, last_column: int) -> DataFrame:
    """Skip each sheet's leading rows, and truncate or pad the rest to end at ``last_column``."""
    selected_cells = array(
        *[get_cell("cells", col_idx) for col_idx in range(last_column + 1)]
    )
    return rows.filter(col("row_idx") >= skip_rows).withColumn("cells", selected_cells)


def nullify_cells(rows: DataFrame, null_values: Sequence[str]) -> DataFrame:
    """Set cells matching ``null_values`` to null and drop any rows left empty."""
    if not null_values:
        return rows
    cells = transform("cells", lambda cell: when(~cell.isin(*null_values), cell))
    return rows.withColumn("cells", cells).filter(has_value("cells"))


def truncate_columns(rows: DataFrame, last_column: Column) -> DataFrame:
    """Remove the cells after ``last_column`` and drop any rows left empty."""
    truncated_rows = rows.withColumn("cells", F.slice("cells", 1, last_column + 1))
    return truncated_rows.filter(has_value("cells"))


def truncate_columns_by_name(
    rows: DataFrame, names: Sequence[str], key: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Truncate each sheet after the last column containing one of ``names``; drop unmatched sheets."""
    cells = rows.select(*key, posexplode("cells").alias("column", "text"))
    last_columns = (
        cells.filter(col("text").isin(*names))
        .groupBy(*key)
        .agg(F.max("column").alias("end"))
    )
    return truncate_columns(
        lookup_join(rows, last_columns, key, "row_idx", "inner"), col("end")
    ).drop("end")


def drop_empty_columns(rows: DataFrame, key: Sequence[str] = SHEET_KEY) -> DataFrame:
    """Drop each sheet's entirely blank columns; ``kept_columns`` lists the retained indices."""
    used_columns = (
        rows.select(*key, explode(non_blank_columns("cells")).alias("column"))
        .groupBy(*key)
        .agg(sort_array(collect_set("column")).alias("kept_columns"))
    )
    column_indices = coalesce("kept_columns", array())
    return lookup_join(rows, used_columns, key, "row_idx").select(
        *key,
        "row_idx",
        column_indices.alias("kept_columns"),
        transform(column_indices, lambda col_idx: get_cell("cells", col_idx)).alias(
            "cells"
        ),
    )


def find_headers(rows: DataFrame, key: Sequence[str] = SHEET_KEY) -> DataFrame:
    """Find each sheet's first row that has a value in all of the sheet's non-empty columns.

    Returns ``header_idx`` and the row's cells as ``header``; sheets without such a row are omitted.
    Only the first row with the most non-blank cells can qualify, so a single pass is enough.
    """
    row_patterns = rows.groupBy(*key, non_blank_columns("cells").alias("shape")).agg(
        F.min("row_idx").alias("header_idx"), min_by("cells", "row_idx").alias("header")
    )
    return (
        row_patterns.withColumn("used", explode("shape"))
        .groupBy(*key)
        .agg(
            expr("size(collect_set(used)) AS width"),
            expr("min(struct(-size(shape), header_idx, header, shape)) AS fullest"),
        )
        .filter("size(fullest.shape) = width")
        .select(*key, "fullest.header_idx", "fullest.header")
    )


def get_headers_at(
    rows: DataFrame, row_idx: int, key: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Return row ``row_idx`` of each sheet as its header, in the schema of :func:`find_headers`."""
    header_rows = rows.filter(col("row_idx") == row_idx)
    return header_rows.selectExpr(*key, "row_idx AS header_idx", "cells AS header")


def detect_headers(
    sheets: DataFrame, rows: DataFrame, key: Sequence[str] = SHEET_KEY
) -> DataFrame:
    """Return each sheet's header index and names, if any, and the count of ``data_rows`` below."""
    sheet_keys = sheets.select(*key)
    rows = lookup_join(rows, sheet_keys, key, "row_idx", "left_semi")
    headers = find_headers(rows, key)
    non_empty_rows = rows.filter(has_value("cells")).select(*key, "row_idx")
    data_row_counts = (
        lookup_join(non_empty_rows, headers, key, "row_idx", "inner")
        .groupBy(*key, "header_idx", "header")
        .agg(expr("count_if(row_idx > header_idx) AS data_rows"))
    )
    sheet_headers = sheet_keys.join(data_row_counts, list(key), "left")
    return sheet_headers.withColumn("header", values("header")).fillna(
        0, subset=["data_rows"]
    )


def queue_headers(
    sheets: DataFrame,
    rows: DataFrame,
    layouts: DataFrame,
    key: Sequence[str] = SHEET_KEY,
) -> DataFrame:
    """Match each queue sheet's first row against the layout for its sheet name.

    Adds that row as ``header``, the layout's ``date_header``, ``known`` (whether the sheet name has
    its own layout), ``missing`` (the required headers not found) and the fields' column indices:
    ``account_col``, ``delinq_col``, ``date_col`` and ``owner_col``.
    """
    required_headers = {
        field: coalesce(f"{field}_header", lit(default))
        for field, default in zip(("account", "delinq", "date"), DEFAULT_LAYOUT)
    }
    sheet_layouts = lookup_join(sheets, layouts, ["sheet_name"], key[0])
    return sheet_layouts.join(get_headers_at(rows, 0, key), list(key), "left").select(
        *sheets.columns,
        "header",
        required_headers["date"].alias("date_header"),
        isnotnull("account_header").alias("known"),
        find_missing_headers("header", array(*required_headers.values())).alias(
            "missing"
        ),
        *[
            find_column_index("header", name).alias(f"{field}_col")
            for field, name in required_headers.items()
        ],
        find_column_index("header", OWNER_HEADER).alias("owner_col"),
    )


def queue_lines(
    headers: DataFrame,
    rows: DataFrame,
    key: Sequence[str] = SHEET_KEY,
    date_formats: Sequence[str] = QUEUE_DATE_FORMATS,
) -> DataFrame:
    """Parse the queue fields from every data row of the sheets in ``headers``.

    ``date_status`` is ``standard`` if the first of ``date_formats`` matches, ``fallback`` if a later
    one does, ``failed`` if none does, and null if the source cell, ``date_text``, is blank.
    """
    data_rows = lookup_join(
        rows.filter("row_idx > 0"), headers, key, "row_idx", "inner"
    ).withColumns(
        {
            "bucket": col("sheet_name"),
            "acct_num": get_cell("cells", "account_col"),
            "delinq": parse_int(get_cell("cells", "delinq_col")),
            "date_text": get_cell("cells", "date_col"),
            "associate": get_cell("cells", "owner_col"),
        }
    )
    status = (
        when(parse_date("date_text", date_formats[:1]).isNotNull(), "standard")
        .when(isnotnull("queue_date"), "fallback")
        .when(isnotnull("date_text"), "failed")
    )
    parsed_rows = data_rows.withColumn(
        "queue_date", parse_date("date_text", date_formats)
    )
    return parsed_rows.withColumn("date_status", status)


def conform_layouts(
    sheets: DataFrame, rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Combine the account rows of queue sheets with all required headers, tagged by bucket."""
    valid_headers = queue_headers(sheets, rows, layouts).filter("size(missing) = 0")
    account_rows = queue_lines(valid_headers, rows).filter("acct_num IS NOT NULL")
    return account_rows.select("sheet_id", "row_idx", "workbook_id", *QUEUE_FIELDS)


def parse_queue_dates(
    sheets: DataFrame, rows: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return every non-blank date cell in the queue sheets with its parsed date and status."""
    headers = queue_headers(sheets, rows, layouts)
    parsed_rows = queue_lines(headers, rows).filter("date_text IS NOT NULL")
    status = col("date_status").alias("status")
    return parsed_rows.select("sheet_id", "row_idx", "date_text", "queue_date", status)


def read_archive(
    spark: SparkSession, data_dir: str, slot: str
) -> tuple[DataFrame, DataFrame]:
    """Read the archived sheets for one slot (``calls`` or ``queue``) and the rows of all sheets."""
    sheets, rows = read_tables(spark, data_dir, "raw_sheets", "sheet_rows")
    return sheets.filter(col("slot") == slot), rows


def read_queue_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the archived queue sheets, the rows of all sheets, and the layouts."""
    return *read_archive(spark, data_dir, "queue"), read_table(
        spark, data_dir, "bucket_layouts"
    )


def run_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three columns of each archived call sheet, skipping its three title rows."""
    sheets, rows = read_archive(spark, data_dir, "calls")
    range_rows = select_range(rows, skip_rows=3, last_column=2)
    return lookup_join(
        range_rows, sheets.select(*SHEET_KEY), SHEET_KEY, "row_idx", "left_semi"
    )


def run_drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived sheet with its empty columns removed."""
    return drop_empty_columns(read_table(spark, data_dir, "sheet_rows"))


def run_detect_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header of each archived call sheet, allowing any number of leading title rows."""
    return detect_headers(*read_archive(spark, data_dir, "calls"))


def run_conform_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the archived queue sheets of all layouts to a single typed schema."""
    return conform_layouts(*read_queue_archive(spark, data_dir))


def run_parse_queue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived queue dates, reporting which needed a fallback format and which failed."""
    return parse_queue_dates(*read_queue_archive(spark, data_dir))
