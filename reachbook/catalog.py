"""Discover the library's built-in queries and their SQL definitions.

A query is a function ``run_<name>(spark, data_dir)`` that returns a DataFrame. If it can be written
in plain SQL, ``sql/<name>.sql`` next to its module holds a reference implementation in DuckDB's
dialect, not optimized for scale. The tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_PACKAGES = (
    "sources",
    "operators",
    "quality",
    "analytics",
    "models",
    "plans",
    "streaming",
)
_PREFIX = "run_"


def find_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            [str(_ROOT / package)], f"{__package__}.{package}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(_PREFIX):
                    queries[name.removeprefix(_PREFIX)] = member
    return queries


def inline_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a SQL statement self-contained."""
    views_sql = (_ROOT / "sql" / "prepared_tables.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{statement})"


def load_sql_definitions() -> dict[str, str]:
    """Load self-contained SQL statements over the input tables, keyed by query name."""
    return {
        path.stem: inline_shared_views(path.read_text(encoding="utf-8"))
        for path in sorted(_ROOT.glob("*/sql/*.sql"))
    }
