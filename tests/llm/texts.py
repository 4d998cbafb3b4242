"""Synthetic documents and helpers for corpus operator tests, including a DuckDB query runner."""

from __future__ import annotations

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "...",
        "12 34",
        "\x00",
        "one",
        "One  TWO",
        "a\xa0b\x1cc",
    ),
    *("ÉCOLE École İ ΣΟΦΟΣ", "\N{KELVIN SIGN}elvin", "漢字と仮名 \N{GRINNING FACE}"),
    "x\x00y \x85 z",
]
# Covers null texts and IDs, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 900),
    *((None, None), (None, "no id at all"), (950, "said twice"), (950, "said twice")),
    *((951, "one id"), (951, "two quite different texts"), (-(2**63), "the lowest id")),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def random_text(
    rng: random.Random, n_words: int, syllables: str = "th an er in on re at en nd ti"
) -> str:
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy map columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys(column_names.split(), create_map(lit("a"), lit(1)))
    )


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).fetchall()


def write_data_dir(data_dir, **tables: DataFrame) -> str:
    """Write each table as Parquet under `data_dir` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
