"""Detect credentials in text, using regex rules for simple cases and a neural network for the rest.

Candidates are assigned values and long tokens that aren't plain words. The network scores each
candidate in context. A holdout set is used to calibrate the scores into probabilities and to choose
thresholds that meet the target recall. Scanning does not require a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, sha2, xxhash64

from reachbook.llm.batches import batch_by_size
from reachbook.llm.corpus import sample_by_hash
from reachbook.llm.logistic import fit_platt_scaling, sigmoid
from reachbook.llm.secret_network import Snippet, Weights, forward, train

# Maps each kind to (regex whose first group captures the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
KINDS = (*RULES, LEARNED)

# The first pattern matches a quoted value or a value up to a delimiter. Unquoted values can contain
# delimiters, so the next two match up to whitespace: one after ":" or "=" followed by spaces, the
# other after the first ":" or "=" in a run of non-whitespace characters.
_ASSIGNMENT_PATTERNS = (
    re.compile(r"""[:=] *(?:["']([^\s"']+)|([^\s"'`,;:@<>(){}\[\]]{6,}))"""),
    re.compile(r"""[:=] +(?=([^\s"']\S*))"""),
    re.compile(r"""[:=](?!=\W|=\Z)([^\s"']\S*)"""),
    # Credentials following a Bearer or Basic authorization scheme.
    re.compile(r"""(?i)[:=] *["']?(?:bearer|basic) +([^\s"']+)"""),
)
_TOKEN = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}")
_DIGIT_OR_CAMEL_CASE = re.compile(r"[0-9]|[a-z][A-Z]")
_AFTER_ASSIGNMENT = re.compile(r"""[:=] *["']?\Z""")
# Any text that contains a rule match or a candidate also matches this pattern.
_PREFILTER_PATTERN = r"[:=0-9]|[a-z][A-Z]|AKIA|[a-f]{24}"

_BEFORE, _AFTER, _STRETCH = 32, 12, 256
_INFERENCE_BATCH_SIZE = 512
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double, match_start: int>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int32",
            "end": "int32",
            "probability": "double",
            "match_start": "int32",
        }
    )
)


class TextSpan(NamedTuple):
    """A span of text, given by code point offsets with an exclusive end."""

    text: str
    start: int
    end: int

    def snippets(self) -> Iterator[Snippet]:
        """Yield the span with its context, splitting long spans into overlapping windows."""
        left_context = self.text[max(self.start - _BEFORE, 0) : self.start]
        last_start = max(self.end - _STRETCH, self.start)
        for start in [*range(self.start, last_start, _STRETCH // 2), last_start]:
            value = self.text[start : min(start + _STRETCH, self.end)]
            yield left_context, value, self.text[self.end : self.end + _AFTER]

    def is_assigned(self) -> bool:
        """Return whether the span is the right-hand side of an assignment."""
        return bool(
            _AFTER_ASSIGNMENT.search(
                self.text, max(self.start - _BEFORE, 0), self.start
            )
        )

    def is_offered(self) -> bool:
        """Return whether a candidate fully covers the span, which the model needs to report it."""
        candidates = find_candidates(self.text)
        return any(
            span.start <= self.start and self.end <= span.end for span in candidates
        )


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling parameters and decision thresholds.

    Attributes:
        thresholds: minimum probabilities for reporting standalone and assigned candidates,
            respectively.
    """

    weights: Weights
    slope: float
    intercept: float
    thresholds: tuple[float, float]


def _logits(weights: Weights, spans: list[TextSpan]) -> np.ndarray:
    """Return the maximum logit over each span's snippets."""
    max_logits = np.full(len(spans), -np.inf)
    indexed_snippets = (
        (i, snippet) for i, span in enumerate(spans) for snippet in span.snippets()
    )
    for batch in batch_by_size(indexed_snippets, lambda _: 1, _INFERENCE_BATCH_SIZE):
        span_indices, snippets = zip(*batch)
        np.maximum.at(max_logits, list(span_indices), forward(weights, snippets)[0])
    return max_logits


def _recall_threshold(
    probs: np.ndarray, counts: np.ndarray, n_missed: int, min_recall: float
) -> float:
    """Return the highest threshold, capped at 0.5, that meets ``min_recall`` with 95% confidence.

    Uses the Wilson score lower bound. The ``n_missed`` secrets count as false negatives at every
    threshold. If the target recall is unreachable, the threshold accepts all remaining secrets.
    """
    order = np.argsort(-probs)
    total = max(counts.sum() + n_missed, 1)
    z = 1.645
    recall = np.cumsum(counts[order]) / total
    margin = z * np.sqrt(recall * (1 - recall) / total + (z / (2 * total)) ** 2)
    meets_recall = (recall + z**2 / (2 * total) - margin) / (
        1 + z**2 / total
    ) >= min_recall
    return float(min(probs[order][meets_recall].max(initial=probs.min(initial=1)), 0.5))


def fit_secret_model(
    findings: DataFrame, min_recall: float = 0.98, max_examples: int = 20_000
) -> SecretModel:
    """Fit a model on labeled findings with columns ``text``, ``start``, ``end`` and ``is_secret``.

    A third of the values are held out by hash, and all their findings are used to calibrate the
    scores and choose the thresholds. Rows with a null or an empty or out-of-range span are dropped.
    Secrets not fully covered by a candidate count as false negatives when computing recall.

    Args:
        min_recall: the target recall for each threshold.
        max_examples: the maximum number of distinct findings to sample from the training split.

    Raises:
        ValueError: if either split lacks positive or negative examples.
    """
    left_len = f"least(start, {_BEFORE})"
    valid_df = findings.filter(
        "0 <= start AND start < end AND end <= length(text)"
    ).selectExpr(
        f"substr(text, start - {left_len} + 1, {left_len} + end - start + {_AFTER}) AS text",
        f"{left_len} AS start",
        f"{left_len} + end - start AS end",
        "boolean(is_secret) AS is_secret",
    )
    is_holdout = expr("pmod(xxhash64(substr(text, start + 1, end - start)), 3) = 0")
    train_df = valid_df.dropna().filter(~is_holdout)
    rows = sorted(
        sample_by_hash(train_df, xxhash64(*train_df.columns), max_examples).collect()
    )
    _require_both_classes(row.is_secret for row in rows)
    examples = [
        (snippet, label)
        for *span, label in rows
        for snippet in TextSpan(*span).snippets()
    ]
    weights = train([x for x, _ in examples], np.array([y for _, y in examples]))

    @arrow_udf("logit double, assigned boolean, offered boolean")
    def score(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        spans = list(
            map(TextSpan, texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        )
        is_assigned = [s.is_assigned() for s in spans]
        is_covered = [s.is_offered() for s in spans]
        fields = map(pa.array, (_logits(weights, spans), is_assigned, is_covered))
        return pa.StructArray.from_arrays(
            list(fields), ["logit", "assigned", "offered"]
        )

    # Rounding logits down bounds the histogram size and can only increase recall.
    logit_bin = expr(
        "floor(100 * greatest(least(it.logit, 100), -100)) / 100D AS logit"
    )
    scored_df = (
        valid_df.dropna()
        .filter(is_holdout)
        .withColumn("it", score("text", "start", "end"))
    )
    histogram_df = scored_df.groupBy(
        logit_bin, "it.assigned", "it.offered", "is_secret"
    ).count()
    bins = sorted(histogram_df.collect())
    _require_both_classes(row.is_secret for row in bins)
    logits, is_assigned, is_covered, is_secret, counts = map(np.array, zip(*bins))
    slope, intercept = fit_platt_scaling(logits, is_secret, counts)
    probs = sigmoid(slope * logits + intercept)
    thresholds = []
    for group in is_secret & ~is_assigned, is_secret & is_assigned:
        mask = group & is_covered
        n_missed = counts[group & ~is_covered].sum()
        thresholds.append(
            _recall_threshold(probs[mask], counts[mask], n_missed, min_recall)
        )
    return SecretModel(weights, slope, intercept, tuple(thresholds))


def _require_both_classes(labels: Iterable[bool]) -> None:
    if len(set(labels)) < 2:
        raise ValueError(
            "Too few findings: learning and calibrating each need both labels"
        )


def _rule_findings(text: str) -> Iterator[tuple[str, int, int, None, int]]:
    for kind, (pattern, min_length) in RULES.items():
        for match in re.finditer(pattern, text):
            if match.end(1) - match.start(1) >= min_length:
                yield kind, *match.span(1), None, match.start()


def find_candidates(text: str) -> list[TextSpan]:
    """Find all assigned values, and all long tokens that contain a digit or camel case."""
    spans = {
        match.span(match.lastindex)
        for pattern in _ASSIGNMENT_PATTERNS
        for match in pattern.finditer(text)
    }
    spans.update(
        match.span()
        for match in _TOKEN.finditer(text)
        if _DIGIT_OR_CAMEL_CASE.search(match[0])
    )
    return [TextSpan(text, *span) for span in sorted(spans)]


def _sort_and_drop_nested(findings: list[tuple]) -> list[tuple]:
    """Sort findings by start and kind, dropping learned findings nested in another finding."""
    retained, max_end = [], 0
    for finding in sorted(findings, key=lambda f: (f[1], -f[2], KINDS.index(f[0]))):
        kind, _, end, *_ = finding
        if kind != LEARNED or end > max_end:
            retained.append(finding)
        max_end = max(max_end, end)
    return sorted(retained, key=lambda f: (f[1], KINDS.index(f[0])))


def _scan(texts: pa.Array, model: SecretModel | None) -> pa.Array:
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]

    def apply_rules_and_yield_candidates() -> Iterator[tuple[int, TextSpan]]:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            findings[row].extend(_rule_findings(text))
            if model:
                yield from ((row, span) for span in find_candidates(text))

    for batch in batch_by_size(
        apply_rules_and_yield_candidates(), lambda _: 1, _INFERENCE_BATCH_SIZE
    ):
        logits = _logits(model.weights, [span for _, span in batch])
        for (row, span), prob in zip(
            batch, sigmoid(model.slope * logits + model.intercept)
        ):
            if prob >= model.thresholds[span.is_assigned()]:
                findings[row].append((LEARNED, span.start, span.end, prob, span.start))
    return pa.array(list(map(_sort_and_drop_nested, findings)), _FINDINGS_ARROW_TYPE)


def scan_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Scan ``text`` for credentials and add the findings as a ``secrets`` array column.

    Each finding has a ``kind``, ``start``, exclusive ``end`` and ``probability``. Offsets are code
    points in the full ``text``. Each rule's leftmost non-overlapping matches are always reported,
    with a null probability. If given, the model adds ``learned`` findings unless they are nested in
    another finding. Findings are sorted by start, then kind. A null text has no findings. All rows
    and columns are preserved, except that an existing ``secrets`` column is replaced.

    ``match_start`` is the start of the full match: the key name for ``assign``, else ``start``.
    """

    @arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, model)

    return docs.withColumn("secrets", scan("text"))


def summarize_secrets(scanned_df: DataFrame) -> DataFrame:
    """Return each row's finding counts by kind and their spans, without exposing secret values.

    Spans cover the full match, including an assignment's key name, and are sorted by start, then
    kind.
    """

    def format_spans(findings: str) -> Column:
        rank_expr = f"find_in_set(it.kind, '{','.join(KINDS)}') AS rank"
        span_expr = "concat_ws(':', it.kind, it.match_start, it.end) AS place"
        matches = f"transform({findings}, it -> struct(it.match_start, {rank_expr}, {span_expr}))"
        return expr(f"array_join(sort_array({matches}).place, ',')")

    def count_findings(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(secrets, it -> it.kind = '{kind}'))) AS n_{kind}"
        )

    return scanned_df.select(
        "doc_id",
        *map(count_findings, RULES),
        sha2(format_spans(f"filter(secrets, it -> it.kind != '{LEARNED}')"), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        count_findings(LEARNED),
    )
