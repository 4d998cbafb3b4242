"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from reachbook.analytics import sketches
from tests.compare import query, collect_sorted_rows

EXACT_CONTACTS_SQL = """
SELECT team, grain, date_trunc(grain, call_date)::DATE AS period_start,
       count(DISTINCT acct_id) AS reached, count(DISTINCT acct_id) FILTER (is_promise) AS promised
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM calls)
WHERE acct_id <> '' AND call_ts IS NOT NULL GROUP BY ALL
"""
DELINQUENCIES_SQL = """
SELECT bucket, was_reached, list(delinq) AS days
FROM (SELECT *, EXISTS (FROM calls c WHERE c.batch_id = q.batch_id AND account = acct_num)
                AS was_reached
      FROM queued q WHERE delinq IS NOT NULL)
GROUP BY ALL
"""


def compute_exact_results(sql, data_dir, keys):
    rows = query(sql, data_dir)
    return {row[:keys]: row[keys:] for row in rows}


def test_unique_contacts(spark, data_dir):
    exact_counts = compute_exact_results(EXACT_CONTACTS_SQL, data_dir, keys=3)
    estimates = collect_sorted_rows(
        sketches.run_approx_unique_contacts(spark, data_dir)
    )
    assert sorted(row[:3] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        for estimate, count in zip(row[3:], exact_counts[row[:3]]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_large_sketches_merge_without_double_counting(spark):
    calls = spark.range(600_000).selectExpr(
        "string(id % 400000) AS acct_id",
        "'HD' AS team",
        "false AS is_promise",
        "date_add('2024-01-01', int(id % 7)) AS call_date",
        "call_date AS call_ts",
    )
    daily_sketches = sketches.daily_contact_sketches(calls)
    (week,) = sketches.approx_unique_contacts(
        daily_sketches.union(daily_sketches), ["week"]
    ).collect()
    assert (week.reached, week.promised) == (pytest.approx(400_000, rel=0.03), 0)


def test_delinquency_quantiles(spark, data_dir):
    days_by_group = compute_exact_results(DELINQUENCIES_SQL, data_dir, keys=2)
    result = collect_sorted_rows(
        sketches.run_approx_delinquency_quantiles(spark, data_dir)
    )
    assert sorted(row[:2] for row in result) == sorted(days_by_group)
    for row in result:
        days = np.array(*days_by_group[row[:2]])
        assert row[2] == len(days)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in days
            assert (
                (days < value).mean() - 0.005
                <= quantile
                <= (days <= value).mean() + 0.005
            )


def assert_frequent_accounts(result, accounts):
    exact_counts = Counter(filter(None, accounts))
    estimates = {row[0]: row[1:] for row in collect_sorted_rows(result)}
    total = exact_counts.total()
    assert {
        account for account in exact_counts if exact_counts[account] >= 0.001 * total
    } <= estimates.keys()
    for account, (estimated_calls, total_calls) in estimates.items():
        assert total_calls == total
        assert (
            exact_counts[account]
            >= 0.0005 * total
            >= abs(estimated_calls - exact_counts[account])
        )


def test_frequent_accounts(spark, data_dir):
    accounts = [
        account for (account,) in query("SELECT acct_id FROM call_log", data_dir)
    ]
    assert_frequent_accounts(sketches.run_frequent_accounts(spark, data_dir), accounts)


def test_frequent_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = "string(if(id % 3 = 0, -int(sqrt(id / 3)), id)) AS acct_id"
    calls = spark.range(500_000).selectExpr(account_expr)
    assert_frequent_accounts(
        sketches.find_frequent_accounts(calls), calls.toArrow()["acct_id"].to_pylist()
    )
