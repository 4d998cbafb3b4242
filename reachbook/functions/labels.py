"""Column expressions for formatting pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substring, when

ACCOUNT = "account"
STAFF = "staff"


def preserved_prefix(name: Column | str) -> Column:
    """Return the staff name prefix that is preserved in the pseudonym to identify the team."""
    return substring(name, 1, 2)


def pseudonym(kind_col: str, real_value_col: str, alias_no_col: str) -> Column:
    """Return ``Acct <n>`` for an account or ``<preserved prefix>-Agent <n>`` for a staff name."""
    staff_prefix = concat(preserved_prefix(real_value_col), lit("-Agent "))
    prefix = when(col(kind_col) == ACCOUNT, "Acct ").otherwise(staff_prefix)
    return concat(prefix, col(alias_no_col).cast("string"))
