"""Date parsing and calendar arithmetic. Results don't depend on the session's time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    try_to_date,
    when,
    year,
)

from reachbook.functions.text import strip

# Spark datetime patterns for queue sheet dates: the standard format first, then the fallbacks.
QUEUE_DATE_FORMATS = (
    "M/d/yy",
    "M/d/yyyy",
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "d-MMM-yy",
    "MMM d, yyyy",
)

# Two-digit years at or above the pivot are parsed as 19xx, and lower ones as 20xx.
CENTURY_PIVOT = 69

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
}


def _matches_format(text: Column, pattern: str) -> Column:
    """Return whether the whole string matches a regex derived from the datetime pattern.

    Without this check, Spark accepts numbers with too many digits and incurs the cost of an
    exception on every failed parse.
    """
    regex = re.sub(
        r"([A-Za-z])\1*",
        lambda field: _DATE_FIELD_PATTERNS.get(field.group(), "[0-9]{1,2}"),
        re.escape(pattern),
    )
    return text.rlike(f"^{regex}\\z")


def parse_date(
    text: Column | str, formats: Sequence[str] = QUEUE_DATE_FORMATS
) -> Column:
    """Parse the stripped text with the first matching format, or return null if none matches.

    Formats may use ``yyyy``, ``yy``, ``MMM``, ``M``, ``d``, ``H``, ``m``, ``s`` and separators.
    """
    stripped = strip(text)
    candidates = []
    for pattern in formats:
        parsed = try_to_date(stripped, pattern)
        if "yyyy" not in pattern:
            is_1900s = year(parsed) >= 2000 + CENTURY_PIVOT
            parsed = when(is_1900s, add_months(parsed, -1200)).otherwise(parsed)
        candidates.append(when(_matches_format(stripped, pattern), parsed))
    return coalesce(*candidates, lit(None).cast("date"))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` as a ``timestamp_ntz``, returning null for any other input."""
    return when(_matches_format(text, "yyyy-M-d H:m:s"), text.try_cast("timestamp_ntz"))


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def floor_time(timestamp: Column | str, minutes: int) -> Column:
    """Round a wall-clock timestamp down to a multiple of ``minutes``, which must divide 60.

    Avoids ``date_trunc``, which uses the session time zone and shifts timestamps in a DST gap.
    """
    minute = F.minute(timestamp)
    since_midnight = make_dt_interval(
        lit(0), hour(timestamp), minute - minute % minutes
    )
    return to_date(timestamp).cast("timestamp_ntz") + since_midnight
