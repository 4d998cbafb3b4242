"""Column expressions for a sheet row stored as an array of cell strings.

A cell is blank if it is null, empty or out of bounds. Column indexes are zero-based.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_position,
    coalesce,
    get,
    lit,
    nullif,
    transform,
    when,
)

from reachbook.functions.text import blank_to_null


def get_cell(cells: Column | str, column_index: Column | str | int) -> Column:
    """Return the cell at ``column_index``, or null if the cell is blank or the index is null."""
    return blank_to_null(get(cells, column_index))


def has_value(cells: Column | str) -> Column:
    """Return whether the row has any non-blank cell."""
    return coalesce(array_max(cells) != "", lit(False))


def values(cells: Column | str) -> Column:
    """Return the row's non-blank cell values."""
    return F.filter(cells, lambda cell: cell != "")


def non_blank_columns(cells: Column | str) -> Column:
    """Return the indexes of the row's non-blank cells in ascending order."""
    return array_compact(transform(cells, lambda cell, index: when(cell != "", index)))


def find_column_index(header: Column | str, name: Column | str) -> Column:
    """Return the index of the first header that equals ``name``, or null if there is none."""
    return (nullif(array_position(header, name), lit(0)) - 1).cast("int")


def find_missing_headers(header: Column | str, required: Column) -> Column:
    """Return the distinct required names missing from the header (all of them if it is null)."""
    return array_except(required, coalesce(header, array()))
