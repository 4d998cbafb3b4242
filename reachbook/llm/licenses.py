"""Detect license texts and notices by template matching, and license mentions by phrase matching.

The compiled templates are small and static, so they are shipped in the UDF closure and the scan
needs no shuffle. An automaton runs only on texts that contain all of its required words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reachbook.llm.batches import iter_utf8_bytes
from reachbook.llm.corpus import WORDS_SQL, read_corpus, with_struct_fields
from reachbook.llm.license_markup import TemplateAutomaton, split_words

# Maps each phrase that mentions a license family to that family's label.
MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

LICENSE_MENTIONS_SQL = f"""
WITH docs AS (SELECT doc_id, {WORDS_SQL} AS words FROM documents),
labelled AS (
  SELECT doc_id, words, [
    CASE WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
      WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
      WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl' END
    FOR i IN generate_series(1, len(words))] AS labels
  FROM docs
),
placed AS (
  SELECT *, [i FOR i IN range(len(words)) IF labels[i + 1] IS NOT NULL] AS places FROM labelled
)
SELECT doc_id, len(words) AS n_words, len(places) AS n_base, list_min(places) AS first_word,
  list_max(places) AS last_word,
  coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""

_RESULT_SCHEMA = (
    "n_words bigint, score double, "
    "licenses array<struct<label: string, start: bigint, end: bigint, by_template: boolean>>"
)
# Creative Commons conditions (abbreviation to full names), license types and versions.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial|Non Commercial",
    "nd": "NoDerivatives|NoDerivs|No Derivatives",
    "sa": "ShareAlike|Share Alike",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for name, version in product(_CC_LICENSES, _CC_VERSIONS):
        conditions = [
            f"{abbrev}|{_CC_CONDITIONS[abbrev]}" for abbrev in name.split("-")
        ]
        patterns = ["|a|the|the terms of the", "CC|Creative Commons", *conditions]
        regions = " ".join(f'<<var;match="{pattern}">>' for pattern in patterns)
        yield f"cc-{name}-{version}", f"under {regions} {version}"


def get_default_templates() -> list[tuple[str, str]]:
    """Return built-in (label, template) pairs for common licenses, their notices and SPDX tags."""
    templates = []
    for filename in "license_templates.txt", "license_texts.txt":
        source = Path(__file__).with_name(filename).read_text(encoding="utf-8")
        _, *parts = re.split(r"(?m)^== (\S+)\n", source)
        templates += zip(parts[::2], parts[1::2])
    templates += _creative_commons_templates()
    labels = dict.fromkeys(label for label, _ in templates)
    return templates + [
        (label, f"SPDX-License-Identifier: {label}") for label in labels
    ]


def _count_covered_words(matches: list[tuple]) -> int:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""
    total = max_end = 0
    for _, start, end, _ in matches:
        total += max(end - max(start, max_end), 0)
        max_end = max(max_end, end)
    return total


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Scan the full ``text`` of each row and add license match columns.

    ``licenses`` lists the matches sorted by ``start``, each with a ``label``, an exclusive ``end``
    and ``by_template``, which is false for a mention. Positions are zero-based offsets into the
    text's ``n_words`` words, and ``score`` is the fraction of words covered by matches: near 1 for
    a license file, and 0 if nothing matches. Null text is treated as empty. All rows and columns
    are preserved, except that existing ``licenses``, ``n_words`` and ``score`` are replaced.

    Args:
        templates: (label, template) pairs; defaults to :func:`get_default_templates`.
    """
    templates = get_default_templates() if templates is None else templates
    automata = [
        (label, TemplateAutomaton(template), True) for label, template in templates
    ]
    automata += [
        (label, TemplateAutomaton(phrase), False) for phrase, label in mentions.items()
    ]
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_text(text: bytes) -> tuple:
        words = split_words(text)
        unique_words = set(words)
        matches = [
            (label, start, end, by_template)
            for label, automaton, by_template in automata
            if automaton.required <= unique_words
            for start, end in automaton.find(words)
        ]
        matches.sort(key=lambda match: match[1])
        return len(words), _count_covered_words(matches) / max(len(words), 1), matches

    @arrow_udf(_RESULT_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text) for text in iter_utf8_bytes(texts)], result_type
        )

    return with_struct_fields(docs, scan("text"))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license mention positions and detected license labels."""
    scanned = scan_licenses(read_corpus(spark, data_dir).select("doc_id", "text"))
    mentions = expr("filter(licenses, it -> NOT it.by_template)")
    return scanned.withColumn("base", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "score",
    )
