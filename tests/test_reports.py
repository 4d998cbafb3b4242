"""Test the three reports and pseudonymization against hand-computed results for a synthetic day."""

from datetime import date

import pytest
from pyspark.sql.functions import desc, ltrim

from reachbook.functions.calls import CallRules
from reachbook.operators.activity import account_activity
from reachbook.operators.calls import classify_calls, read_queue_and_calls
from reachbook.operators.pseudonyms import build_first_seen_dictionary, pseudonymize
from reachbook.operators.reports import agent_summary, bucket_summary, queue_summary
from tests.compare import assert_rows, collect_sorted_rows

REPORT_DATE = date(2018, 2, 1)
TOTAL_COLUMNS = ["Total_RPC", "Unique_RPC", "Total_PTP", "Unique_PTP"]


@pytest.fixture(scope="module")
def queue(frame):
    rows = [
        ("Mid In", "001", 35, REPORT_DATE, "MR-Ann"),
        ("Mid In", "002", 36, REPORT_DATE, "MR-Ann"),  # never called
        (
            "Mid In",
            None,
            37,
            REPORT_DATE,
            "ZZ-Zed",
        ),  # null account, so its owner is not on the roster
        ("Mid In", "003", 38, REPORT_DATE, None),
        ("GC-P30", "004", 10, REPORT_DATE, "GC-Bo"),
        (
            "GC-P30",
            "004",
            10,
            REPORT_DATE,
            "GC-Bo",
        ),  # duplicate row, so the account's call counts twice
        (
            "GC-P30",
            "005",
            11,
            None,
            "CR-Cy",
        ),  # excluded from reports, but its owner is on the roster
        ("Can 31+", "006", 40, REPORT_DATE, "SO-Di"),  # a bucket without calls
    ]
    return frame("queue_entries", [(n, 1, *row) for n, row in enumerate(rows)]).drop(
        "batch_id"
    )


@pytest.fixture(scope="module")
def calls(frame):
    rows = [
        (
            "001",
            None,
            "GC-Bo",
            "THC",
            "PP",
        ),  # the caller owns accounts in another bucket
        ("001", None, "MR-Ann", "CC", "PPAY"),
        (
            "003",
            None,
            " gc-Bo",
            " tO",
            "pp",
        ),  # outbound and GC, but not a promise and not on the roster
        ("004", None, "CR-Cy", "TP", "PP"),
        ("999", None, "MR-Ann", "THC", "PP"),  # not queued
        ("003", None, None, None, None),  # defaults to inbound and HD
        ("005", None, "MR-Ann", "CC", "PP"),
        ("001", None, "ZZ-Zed", "OC", "CB"),
    ]
    return frame("call_log", [(n, 1, *row) for n, row in enumerate(rows)]).drop(
        "batch_id"
    )


def test_bucket_summary(queue, calls):
    report = bucket_summary(queue, classify_calls(calls), scope=())
    breakdown_columns = ["Outbound_RPC", "Inbound_RPC", "HD_RPC", "GC_RPC", "CR_RPC"]
    assert collect_sorted_rows(
        report,
        "Bucket",
        "Date",
        "Queue_total",
        *TOTAL_COLUMNS,
        *breakdown_columns,
        "U_RPC_Q",
    ) == [
        ("Can 31+", REPORT_DATE, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0),
        ("GC-P30", REPORT_DATE, 1, 2, 1, 2, 1, 2, 0, 0, 0, 2, 1.0),
        ("Mid In", REPORT_DATE, 3, 5, 2, 2, 1, 2, 3, 3, 2, 0, 2 / 3),
    ]


def test_queue_summary_attributes_calls_to_account_owner(queue, calls):
    report = queue_summary(queue, classify_calls(calls), scope=())
    assert collect_sorted_rows(
        report, "Bucket", "Associate", "Queue", *TOTAL_COLUMNS
    ) == [
        ("Can 31+", "SO-Di", 1, 0, 0, 0, 0),
        ("GC-P30", "GC-Bo", 1, 2, 1, 2, 1),
        ("Mid In", "MR-Ann", 2, 3, 1, 2, 1),
    ]


def test_agent_summary_attributes_calls_to_callers_on_roster(queue, calls):
    assert collect_sorted_rows(
        agent_summary(queue, classify_calls(calls), scope=())
    ) == [
        ("GC-P30", "CR-Cy", REPORT_DATE, 1, 1, 2, 2, 0, 0),
        ("Mid In", "GC-Bo", REPORT_DATE, 1, 1, 1, 1, 0, 0),
        ("Mid In", "MR-Ann", REPORT_DATE, 1, 1, 0, 0, 1, 1),
    ]


def test_custom_call_rules_change_report_columns(queue, calls):
    rules = CallRules("O", promise_code="CB", team_prefixes=("ZZ",), default_team="X")
    report = bucket_summary(
        queue, classify_calls(calls, rules), scope=(), teams=rules.teams
    )
    assert collect_sorted_rows(
        report.filter("Bucket = 'Mid In'"), "ZZ_OB_PTP", "X_RPC", "X_PTP"
    ) == [(1, 4, 0)]


def test_activity_keeps_unmatched_rows_from_both_sides(queue, calls):
    unmatched_df = account_activity(queue, calls, scope=()).filter(
        "acct_num IS NULL OR rpc IS NULL"
    )
    expected = [("002", None, False), ("006", None, False), (None, "999", True)]
    assert collect_sorted_rows(unmatched_df, "acct_num", "rpc", "is_hd") == expected


def test_pseudonyms_use_first_seen_position_not_rank(queue, calls):
    account_positions = {
        "001": 0,
        "002": 1,
        "003": 2,
        "004": 3,
        "005": 5,
        "006": 6,
        "999": 11,
    }
    name_positions = {
        "MR-Ann": 0,
        "GC-Bo": 3,
        "CR-Cy": 5,
        "SO-Di": 6,
        " gc-Bo": 9,
        "ZZ-Zed": 14,
    }
    expected = [(account, f"Acct {pos}") for account, pos in account_positions.items()]
    expected += [
        (name, f"{name[:2]}-Agent {pos}") for name, pos in name_positions.items()
    ]
    dictionary = build_first_seen_dictionary(
        queue.repartition(3), calls.orderBy(desc("src_pos"))
    )
    assert_rows(dictionary.select("real_value", "pseudonym"), expected)


def test_pseudonymize_preserves_bucket_summary_for_trimmed_names(queue, calls):
    trimmed_calls = calls.withColumn("agent", ltrim("agent"))
    scrubbed_queue, scrubbed_calls = pseudonymize(queue, trimmed_calls)
    assert_rows(
        bucket_summary(scrubbed_queue, classify_calls(scrubbed_calls), scope=()),
        bucket_summary(queue, classify_calls(trimmed_calls), scope=()),
    )


@pytest.mark.parametrize("report", [bucket_summary, queue_summary])
def test_breakdowns_sum_to_totals(spark, awkward_dir, report):
    for row in report(*read_queue_and_calls(spark, awkward_dir)).collect():
        assert row.Unique_PTP <= row.Unique_RPC <= row.Total_RPC and row.U_RPC_Q <= 1
        for metric in ("RPC", "PTP"):
            team_counts = {team: row[f"{team}_{metric}"] for team in ("HD", "GC", "CR")}
            direction_total = row[f"Outbound_{metric}"] + row[f"Inbound_{metric}"]
            assert (
                row[f"Total_{metric}"] == direction_total == sum(team_counts.values())
            )
            assert all(
                row[f"{t}_OB_{metric}"] + row[f"{t}_IB_{metric}"] == team_counts[t]
                for t in team_counts
            )
