"""String helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

# Unicode whitespace and the four ASCII separators. Spark's built-in trim only removes spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters with a multi-character uppercase form, such as sharp s. Case-insensitive regexes miss them.
_MULTICHAR_UPPERCASE_LETTERS = [
    letter for letter in map(chr, range(0x10000)) if len(letter.upper()) > 1
]


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def null_to_blank(text: Column | str) -> Column:
    """Convert null to an empty string."""
    return coalesce(text, lit(""))


def starts_with_normalized(text: Column | str, prefix: str) -> Column:
    """Check for ``prefix``, ignoring case and leading whitespace. Never returns null."""
    letters = [
        letter
        for letter in _MULTICHAR_UPPERCASE_LETTERS
        if letter.upper().startswith(prefix.upper())
    ]
    prefix_pattern = "|".join([f"\\Q{prefix}\\E", *letters])
    return null_to_blank(text).rlike(f"^[{WHITE_SPACE}]*+(?iu:{prefix_pattern})")


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and remove all whitespace for comparison."""
    return regexp_replace(lower(name), f"[{WHITE_SPACE}]+", "")


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as an int, returning null otherwise."""
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array column of string literals."""
    return array(*[lit(value) for value in values])
