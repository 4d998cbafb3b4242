"""Tests for secret scanning. All credentials here are fake, and most are randomly generated."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from reachbook.llm.logistic import fit_platt_scaling, sigmoid
from reachbook.llm.secret_network import forward, init_weights
from reachbook.llm.secret_scan import (
    find_candidates,
    fit_secret_model,
    scan_secrets,
    summarize_secrets,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)

FINDINGS_SCHEMA = "text string, start int, end int, is_secret boolean"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def random_value(rng, length=24):
    return "Z7" + "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def make_labelled_findings(seed, count):
    """Yield findings of non-secret numbers and of random values labelled only by their prefix."""
    rng = random.Random(seed)
    for _ in range(count):
        prefix, is_secret = rng.choice(
            [("auth: ", 1), ("Bearer ", 1), ("trace: ", 0), ("build ", 0), ("", 0)]
        )
        left_context = f"{random_text(rng, rng.randint(0, 9))} {prefix}"
        value = (
            random_value(rng, rng.randint(16, 300))
            if prefix
            else str(rng.randrange(10**16, 10**17))
        )
        yield f"{left_context}{value} {random_text(rng, 3)}", len(left_context), len(
            left_context + value
        ), bool(is_secret)


@pytest.fixture(scope="module")
def model(frame):
    invalid_rows = [
        (None, 0, 1, True),
        ("abc", 2, 9, True),
        ("abc", -1, 1, False),
        ("abc", 0, 2, None),
    ]
    return fit_secret_model(
        with_conflicting_columns(
            frame(FINDINGS_SCHEMA, [*make_labelled_findings(1, 2500), *invalid_rows]),
            "it logit",
        )
    )


def reference_secret_scan(doc_id, text):
    text = text or ""
    spans_by_rule = [
        [
            match.span()
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ],
        [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ],
    ]
    spans = sorted(
        (start, rule_index, end)
        for rule_index, rule_spans in enumerate(spans_by_rule)
        for start, end in rule_spans
    )
    rule_names = "assign", "access", "hex"
    serialized_spans = ",".join(
        f"{rule_names[rule_index]}:{start}:{end}" for start, rule_index, end in spans
    )
    return (
        doc_id,
        *map(len, spans_by_rule),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
        0,
    )


def test_rules_match_brute_force_with_and_without_model(frame, model):
    rng = random.Random(2)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
    ]
    parts += [
        "token=",
        "secret: ",
        "abcdefabcdef",
        "0123",
        "AKIA",
        "QWERTYUI",
        "é",
        "\U0001f600",
    ]
    docs = [
        (n, "".join(rng.choices(parts, k=rng.randint(1, 300)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    docs += [
        (400, "f" * 24),
        (401, "f" * 23),
        (402, "AKIA" + "Q" * 16),
        (403, "token=token =abcdef"),
    ]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, docs), "secrets spans")
    expected = [reference_secret_scan(*doc) for doc in docs]
    assert_rows(summarize_secrets(scan_secrets(docs_df, None)), expected)
    with_model_df = summarize_secrets(scan_secrets(docs_df, model)).drop(
        "spans", "n_learned"
    )
    assert_rows(with_model_df, [row[:5] for row in expected])


def test_assignment_summary_span_includes_key_and_secret_span_covers_value(frame):
    texts = [
        "\U0001f600 Token = 'abcdef'",
        "secret=" + "f" * 24,
        "0" * 23 + "api_key:abcdef",
    ]
    scanned_df = scan_secrets(frame(DOCS_SCHEMA, list(enumerate(texts))), None)
    expected_spans = ["assign:2:17", "assign:0:31,hex:7:31", "hex:0:24,assign:23:37"]
    expected = [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(expected_spans)
    ]
    assert_rows(
        summarize_secrets(scanned_df).select("doc_id", "spans", "base_sha256"), expected
    )
    (finding,) = scanned_df.filter("doc_id = 0").first().secrets
    assert texts[0][finding.start : finding.end] == "abcdef"


def test_model_classifies_unseen_values_by_context(frame, model):
    scanned_rows = scan_secrets(
        frame(FINDINGS_SCHEMA, list(make_labelled_findings(3, 1500))), model
    ).collect()
    predictions_by_label = {True: [], False: []}
    for row in scanned_rows:
        predictions_by_label[row.is_secret].append(
            ("learned", row.start, row.end) in [finding[:3] for finding in row.secrets]
        )
    assert (
        np.mean(predictions_by_label[True]) >= 0.98
        and np.mean(predictions_by_label[False]) <= 0.02
    )


def test_thresholds_preserve_recall_with_noisy_labels(frame):
    rng = random.Random(4)
    noisy_findings = [
        (*fields, is_secret or rng.random() < 0.15)
        for *fields, is_secret in make_labelled_findings(5, 6000)
    ]
    model = fit_secret_model(
        frame(FINDINGS_SCHEMA, noisy_findings[:4500]), min_recall=0.95
    )
    scanned_df = scan_secrets(
        frame(FINDINGS_SCHEMA, noisy_findings[4500:]), model
    ).filter("is_secret")
    assert max(model.thresholds) < 0.5
    assert (
        np.mean(
            [bool(secrets) for (secrets,) in collect_sorted_rows(scanned_df, "secrets")]
        )
        >= 0.94
    )


@pytest.mark.parametrize(
    "lead", ["password=", "pwd = ", "a: password: ", "a: pwd=", "a: Bearer "]
)
def test_unquoted_candidate_extends_to_whitespace(lead):
    for value in "P@ssw0rd123", "a,b;c:d(e)", "[Zq]7{x}", "longer1@part2", "ab1":
        spans = [
            candidate[1:] for candidate in find_candidates(f"{lead}{value} and so on")
        ]
        assert (len(lead), len(lead + value)) in spans


def test_secrets_without_candidates_count_as_false_negatives(frame):
    findings = list(make_labelled_findings(7, 2400))
    mislabelled = [
        (*fields, True) for *fields, is_secret in findings[:150] if not is_secret
    ]
    undetectable = [(f"say {n} now", 4, 8, True) for n in range(1000, 1300)]
    baseline_threshold, threshold_with_misses = (
        fit_secret_model(
            frame(FINDINGS_SCHEMA, findings + mislabelled + extra_findings),
            min_recall=0.7,
        ).thresholds[0]
        for extra_findings in ([], undetectable)
    )
    assert threshold_with_misses < baseline_threshold == 0.5


def test_very_long_texts_and_values(frame, model):
    rng = random.Random(6)
    left_context = f"\U0001f600 {random_text(rng, 300_000)} auth: "
    value = random_value(rng, 200_000)
    ((secrets,),) = (
        scan_secrets(frame(DOCS_SCHEMA, [(1, left_context + value)]), model)
        .select("secrets")
        .collect()
    )
    assert [finding[:3] for finding in secrets] == [
        ("learned", len(left_context), len(left_context + value))
    ]


def test_empty_tables(frame, model):
    assert (
        summarize_secrets(scan_secrets(frame(DOCS_SCHEMA, []), model)).collect() == []
    )
    with pytest.raises(ValueError, match="Too few"):
        fit_secret_model(frame(FINDINGS_SCHEMA, []))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.2, weight.shape)
        for name, weight in init_weights(rng).items()
    }
    snippets = [("key = ", "aB3xx9", " é"), ("", "7", "")]
    upstream_grad = np.array([0.7, -1.3])
    logits, backward = forward(weights, snippets)
    assert forward(weights, snippets[1:])[0] == pytest.approx(logits[1:])
    for name, grad in backward(upstream_grad).items():
        perturbation = rng.normal(0, 1e-7, grad.shape)
        perturbed_logits, _ = forward(
            weights | {name: weights[name] + perturbation}, snippets
        )
        assert upstream_grad @ (perturbed_logits - logits) == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3
        )


def test_platt_scaling_recovers_true_coefficients():
    scores = np.linspace(-20, 20, 81)
    probabilities = sigmoid(0.3 * scores - 1)
    sample_weights = 10_000 * np.concatenate([probabilities, 1 - probabilities])
    coefficients = fit_platt_scaling(
        np.tile(scores, 2), np.repeat([True, False], 81), sample_weights
    )
    assert coefficients == pytest.approx((0.3, -1), rel=1e-2)
