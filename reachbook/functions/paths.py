"""Column expressions for ``/``-separated file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

# File extensions that identify a workbook.
WORKBOOK_EXTENSIONS = ("xls", "xlsx", "xlsb", "xlsm")

# File names are limited to 255 bytes. Reserve room for the longest suffix, which reports use.
_MAX_NAME_BYTES = 255 - len("_Queue_Summary.csv")


def extension(path: Column | str, case_sensitive: bool = False) -> Column:
    """Return the file extension, or an empty string if there is none. Leading dots are ignored."""
    filename = ltrim(substring_index(path, "/", -1), lit("."))
    ext = when(filename.contains("."), substring_index(filename, ".", -1)).otherwise("")
    return ext if case_sensitive else lower(ext)


def has_extension(
    path: Column | str,
    extensions: Sequence[str] = WORKBOOK_EXTENSIONS,
    case_sensitive: bool = False,
) -> Column:
    """Return whether the file has one of ``extensions`` (workbook extensions by default)."""
    flags = "" if case_sensitive else "(?i)"
    pattern = "|".join(f"\\Q{ext}\\E" for ext in extensions) or "(?!)"
    return extension(path, case_sensitive=True).rlike(f"^{flags}(?:{pattern})\\z")


def sanitize_filename(text: Column | str) -> Column:
    """Sanitize text for use in a file name, preventing path traversal and overlong names.

    Slashes and NULs become ``_``, and text too long for common file systems is replaced by its
    SHA-256 digest. Text that is already valid is unchanged.
    """
    name = regexp_replace(text, r"[/\x00]", "_")
    return when(octet_length(name) > _MAX_NAME_BYTES, sha2(name, 256)).otherwise(name)
