"""Write reports as plain CSV files with a header line, ISO dates and unrounded rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, format_string, when

from reachbook.operators.numbering import number_sorted
from reachbook.sinks.files import supersede_files, write_files
from reachbook.sources.listing import list_entries


def _csv_field_expr(column: str, data_type: str) -> str:
    """Build the SQL for one CSV field. Strings are quoted only when needed and never trimmed."""
    text = f"coalesce(string(`{column}`), '')"
    if data_type == "string":
        quoted = f"""'"' || replace({text}, '"', '""') || '"'"""
        return f"""if({text} RLIKE '[",\r\n]', {quoted}, {text})"""
    if data_type == "double":
        # Avoid scientific notation: Spark would format the rate 0.0005 as 5.0E-4.
        zeros = f"repeat('0', int(substring_index({text}, '-', -1)) - 1)"
        digits = f"regexp_replace({text}, '[.]|0*E.*', '')"
        return f"if(`{column}` > 0 AND {text} LIKE '%E-%', '0.' || {zeros} || {digits}, {text})"
    return text


def write_csv_reports(
    rows: DataFrame,
    folder: str,
    layouts: Mapping[str, Mapping[str, str]],
    order: Sequence[str],
    lines_per_part: int | None = None,
) -> DataFrame:
    """Write each report to ``<folder>/<stem>_<report>.csv`` and return the file paths.

    Empty reports produce no file. Other reports fully replace any existing one of the same name.

    Args:
        rows: materialized report rows, each with a file ``stem`` and a ``report`` name.
        layouts: for each report, a mapping from CSV header to source column.
        order: the columns to sort each report by, in ascending order.
        lines_per_part: if set, write every report, regardless of size, as a folder of numbered
            part files. Parts are written in parallel and each includes the header line.
    """
    column_types = dict(rows.dtypes)
    header_exprs, line_exprs = [], []
    for report, layout in layouts.items():
        fields_sql = ", ".join(
            _csv_field_expr(column, column_types[column]) for column in layout.values()
        )
        matches_report = col("report") == report
        header_exprs.append(when(matches_report, ",".join(layout) + "\n"))
        line_exprs.append(
            when(matches_report, expr(f"concat_ws(',', {fields_sql}) || '\n'"))
        )
    rows_with_path = rows.withColumn("path", expr("stem || '_' || report || '.csv'"))
    if lines_per_part:
        supersede_files(
            list_entries(rows_with_path.select("path").distinct(), folder), folder
        )
        part_path = format_string(
            "%s/part-%05d.csv", "path", expr(f"line_no div {lines_per_part}")
        )
        rows_with_path = number_sorted(
            rows_with_path, order, "line_no", ["path"]
        ).withColumn("path", part_path)
    return write_files(
        rows_with_path, folder, order, coalesce(*line_exprs), coalesce(*header_exprs)
    )
