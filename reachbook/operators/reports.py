"""Build the three daily reports: per bucket, per queue owner and per calling agent.

A contact (RPC) is a queue row paired with a call for the same run and account, regardless of call
time. A promise to pay (PTP) is a contact whose call ended in a promise. Duplicate rows on either
side increase the number of pairs, but not the number of unique accounts.

The pairs are never materialized. Each side is pre-aggregated to counts per account, and the counts
are multiplied. This reduces a hot key, such as a catch-all account, to a single row and turns
distinct account counts into plain row counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reachbook.functions.calls import DEFAULT_CALL_RULES
from reachbook.operators.calls import (
    get_account_calls,
    aggregate_calls_by_account,
    read_queue_and_calls,
)
from reachbook.operators.queue import (
    filter_rows_with_account,
    aggregate_queue_entries,
    filter_rows_with_owner,
    get_owner_roster,
)
from reachbook.operators.skew import (
    CountAggregator,
    count_by_keys,
    make_copartitioned_aggregator,
)
from reachbook.schemas import BATCH_KEY, BATCH_ACCOUNT_KEY

REPORT_KEYS = ("Bucket", "Person", "Date")

_DIRECTIONS = {"OB": "Outbound", "IB": "Inbound"}
_OUTCOMES = {"RPC": "true", "PTP": "is_promise"}
_AGENT_COUNTERS = {
    f"{name}_{outcome}": f"direction = '{code}' AND {condition}"
    for (code, name), (outcome, condition) in product(
        _DIRECTIONS.items(), _OUTCOMES.items()
    )
}
_RATES = {"U_RPC_Q": "Unique_RPC", "U_PTP_Q": "Unique_PTP"}
_HEADINGS = {
    "bucket": "Bucket",
    "associate": "Associate",
    "agent": "Agent",
    "queue_date": "Date",
}


def _build_counter_conditions(teams: Sequence[str]) -> dict[str, str]:
    """Return the SQL condition for each call counter, one per team, direction and outcome."""
    return {
        f"`{team}_{code}_{outcome}`": f"team = '{team}' AND direction = '{code}' AND {condition}"
        for team, code, (outcome, condition) in product(
            teams, _DIRECTIONS, _OUTCOMES.items()
        )
    }


def _build_measure_exprs(teams: Sequence[str]) -> dict[str, str]:
    """Map the measure columns after the queue size, in order, to SQL over the summed counters."""

    def build_sum_expr(
        outcome: str, selected_teams: Iterable[str], direction_codes: Iterable[str]
    ) -> str:
        return " + ".join(
            f"`{team}_{code}_{outcome}`"
            for team, code in product(selected_teams, direction_codes)
        )

    measures = {}
    for outcome in _OUTCOMES:
        measures[f"Total_{outcome}"] = build_sum_expr(outcome, teams, _DIRECTIONS)
        measures[f"Unique_{outcome}"] = f"Unique_{outcome}"
    measures |= {rate: f"{count} / accounts" for rate, count in _RATES.items()}
    breakdowns = {name: (teams, [code]) for code, name in _DIRECTIONS.items()}
    for team in teams:
        breakdowns[team] = [team], _DIRECTIONS
        breakdowns |= {f"{team}_{code}": ([team], [code]) for code in _DIRECTIONS}
    for (name, breakdown), outcome in product(breakdowns.items(), _OUTCOMES):
        measures[f"{name}_{outcome}"] = build_sum_expr(outcome, *breakdown)
    return measures


def get_measure_types(
    teams: Sequence[str] = DEFAULT_CALL_RULES.teams,
) -> dict[str, str]:
    """Return the SQL types of the columns after the queue size in the bucket and owner reports."""
    return {
        name: "double" if name in _RATES else "bigint"
        for name in _build_measure_exprs(teams)
    }


def _count_calls(
    calls: DataFrame,
    keys: Sequence[str],
    counters: dict[str, str],
    tally: CountAggregator,
) -> DataFrame:
    return tally(get_account_calls(calls), keys, counters)


def _build_queue_report(
    queue: DataFrame,
    calls: DataFrame,
    keys: Sequence[str],
    queue_size_col: str,
    scope: Sequence[str],
    teams: Sequence[str],
    tally: CountAggregator,
) -> DataFrame:
    """Compute all measures per group of queue rows, with the account count in ``queue_size_col``."""
    account_key = ["acct_num", *scope]
    counters = _build_counter_conditions(teams)
    measures = _build_measure_exprs(teams)
    unique_count_exprs = [
        f"count_if({measures[f'Total_{outcome}']} > 0) AS Unique_{outcome}"
        for outcome in _OUTCOMES
    ]
    sum_exprs = [f"coalesce(sum(copies * {name}), 0) AS {name}" for name in counters]
    return (
        aggregate_queue_entries(queue, keys, scope, tally)
        .join(_count_calls(calls, account_key, counters, tally), account_key, "left")
        .groupBy(*scope, *keys)
        .agg(*map(F.expr, ["count(*) AS accounts", *unique_count_exprs, *sum_exprs]))
        .selectExpr(
            *scope,
            *[f"{key} AS {_HEADINGS[key]}" for key in keys],
            f"accounts AS {queue_size_col}",
            *[f"{expr} AS `{name}`" for name, expr in measures.items()],
        )
    )


def bucket_summary(
    queue: DataFrame,
    calls: DataFrame,
    scope: Sequence[str] = BATCH_KEY,
    teams: Sequence[str] = DEFAULT_CALL_RULES.teams,
    tally: CountAggregator = count_by_keys,
) -> DataFrame:
    """Build ``RPC_Summary``: accounts queued, reached and promising to pay, per bucket and day.

    Contacts are broken down by direction and team. Calls to accounts not in the queue are excluded.
    """
    return _build_queue_report(
        queue, calls, ["bucket", "queue_date"], "Queue_total", scope, teams, tally
    )


def queue_summary(
    queue: DataFrame,
    calls: DataFrame,
    scope: Sequence[str] = BATCH_KEY,
    teams: Sequence[str] = DEFAULT_CALL_RULES.teams,
    tally: CountAggregator = count_by_keys,
) -> DataFrame:
    """Build ``Queue_Summary``: the bucket report's measures per owner, regardless of who called.

    Accounts without an owner are excluded, so owner totals may not add up to the bucket total.
    """
    keys = ["bucket", "associate", "queue_date"]
    return _build_queue_report(
        filter_rows_with_owner(queue), calls, keys, "Queue", scope, teams, tally
    )


def agent_summary(
    queue: DataFrame,
    calls: DataFrame,
    scope: Sequence[str] = BATCH_KEY,
    tally: CountAggregator = count_by_keys,
) -> DataFrame:
    """Build ``Agent_Summary``: contacts per agent, bucket and day, regardless of account owner.

    Only agents who own at least one account in the run are included. Names must match exactly.
    """
    account_key = ["acct_num", *scope]
    keys = ["bucket", "agent", "queue_date"]
    totals = (
        aggregate_queue_entries(queue, ["bucket", "queue_date"], scope, tally)
        .join(
            _count_calls(calls, [*account_key, "agent"], _AGENT_COUNTERS, tally),
            account_key,
        )
        .groupBy(*scope, *keys)
        .agg(
            F.expr("count(*) AS Unique_RPC"),
            F.expr("count_if(Outbound_PTP + Inbound_PTP > 0) AS Unique_PTP"),
            *[F.expr(f"sum(copies * {name}) AS {name}") for name in _AGENT_COUNTERS],
        )
    )
    return totals.join(get_owner_roster(queue, scope), [*scope, "agent"]).selectExpr(
        *scope,
        *[f"{key} AS {_HEADINGS[key]}" for key in keys],
        "Unique_RPC",
        "Unique_PTP",
        *_AGENT_COUNTERS,
    )


def build_all_reports(
    queue: DataFrame,
    calls: DataFrame,
    scope: Sequence[str] = BATCH_KEY,
    teams: Sequence[str] = DEFAULT_CALL_RULES.teams,
) -> DataFrame:
    """Union the three reports, tagged by a ``report`` column; see :func:`get_report_layouts`."""
    tally = make_copartitioned_aggregator(
        ["acct_num", *scope], filter_rows_with_account(queue), get_account_calls(calls)
    )
    bucket_report = bucket_summary(queue, calls, scope, teams, tally)
    reports = {
        "RPC_Summary": bucket_report.withColumn("Person", lit("")),
        "Queue_Summary": queue_summary(queue, calls, scope, teams, tally),
        "Agent_Summary": agent_summary(queue, calls, scope, tally),
    }
    tagged_reports = [
        reports[report].withColumnsRenamed(layout).withColumn("report", lit(report))
        for report, layout in get_report_layouts(teams).items()
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_reports,
    )
    columns = [*scope, "report", *REPORT_KEYS, "Queue", *_build_measure_exprs(teams)]
    return combined_df.selectExpr(*[f"`{name}`" for name in columns])


def get_report_layouts(
    teams: Sequence[str] = DEFAULT_CALL_RULES.teams,
) -> dict[str, dict[str, str]]:
    """Map each report's headers, in order, to the matching columns of :func:`build_all_reports`."""
    shared_columns = {"Associate": "Person", "Agent": "Person", "Queue_total": "Queue"}
    headers_by_report = {
        "RPC_Summary": ["Bucket", "Date", "Queue_total", *_build_measure_exprs(teams)],
        "Queue_Summary": [
            "Bucket",
            "Associate",
            "Date",
            "Queue",
            *_build_measure_exprs(teams),
        ],
        "Agent_Summary": [
            "Bucket",
            "Agent",
            "Date",
            "Unique_RPC",
            "Unique_PTP",
            *_AGENT_COUNTERS,
        ],
    }
    return {
        report: {name: shared_columns.get(name, name) for name in names}
        for report, names in headers_by_report.items()
    }


def count_account_contacts(
    queue: DataFrame, call_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``contacts`` and ``promises`` per batch, queued account and ``keys`` (0 if no calls).

    ``call_counts`` has counts per batch and account, from :func:`aggregate_calls_by_account`.
    """
    return (
        aggregate_queue_entries(queue, keys)
        .join(call_counts, BATCH_ACCOUNT_KEY, "left")
        .withColumn("contacts", F.expr("copies * coalesce(calls, 0)"))
        .withColumn("promises", F.expr("copies * coalesce(promises, 0)"))
        .drop("copies", "calls")
    )


def aggregate_reach(account_contacts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute reach totals and rates per group. The input must have one row per group and account."""
    totals = account_contacts.groupBy(*keys).agg(
        F.expr("count(*) AS accounts"),
        F.expr("sum(contacts) AS contacts"),
        F.expr("sum(promises) AS promises"),
        F.expr("count_if(contacts > 0) AS reached"),
        F.expr("count_if(promises > 0) AS promised"),
    )
    return totals.selectExpr(
        "*", "reached / accounts AS reach_rate", "promised / accounts AS promise_rate"
    )


def summarize_reach(
    queue: DataFrame, calls: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute reach totals and rates, grouped by batch and the given queue columns."""
    account_contacts = count_account_contacts(
        queue, aggregate_calls_by_account(calls), keys
    )
    return aggregate_reach(account_contacts, ["batch_id", *keys])


def run_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-bucket report for every batch."""
    return bucket_summary(*read_queue_and_calls(spark, data_dir))


def run_queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-owner report for every batch."""
    return queue_summary(*read_queue_and_calls(spark, data_dir))


def run_agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-agent report for every batch."""
    return agent_summary(*read_queue_and_calls(spark, data_dir))
