"""Detail tables for the reports: queue rows joined to calls, and the associate roster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from reachbook.functions.calls import DEFAULT_CALL_RULES, CallRules
from reachbook.operators.calls import flag_calls, team_flag_columns
from reachbook.operators.queue import filter_rows_with_owner, get_owner_roster
from reachbook.operators.skew import lookup_join, many_to_many_join
from reachbook.schemas import BATCH_KEY
from reachbook.sources.tables import read_tables


def account_activity(
    queue: DataFrame,
    calls: DataFrame,
    scope: Sequence[str] = BATCH_KEY,
    rules: CallRules = DEFAULT_CALL_RULES,
) -> DataFrame:
    """Return the full outer join of queue rows and calls on run and account.

    ``acct_num`` comes from the queue and ``rpc`` from the call, so a null identifies the missing
    side. Calls are classified before the join: a call without an agent belongs to the default team,
    whereas an account without a call belongs to no team.
    """
    flag_cols = list(team_flag_columns(rules))
    queue_rows = queue.filter("acct_num != ''").withColumnRenamed(
        "src_pos", "queue_pos"
    )
    flagged_calls = flag_calls(calls, scope, rules)
    flagged_calls = flagged_calls.withColumnsRenamed(
        {"src_pos": "call_pos", "acct_id": "rpc"}
    )
    joined = many_to_many_join(
        queue_rows.withColumn("account", col("acct_num")),
        flagged_calls.withColumn("account", col("rpc")),
        ["account", *scope],
        left_id="queue_pos",
        right_id="call_pos",
        how="full",
    )
    queue_cols = ["acct_num", "delinq", "queue_date", "associate", "bucket"]
    call_cols = ["rpc", "direction", "result_code", *flag_cols, "agent"]
    activity = joined.select(*scope, "queue_pos", "call_pos", *queue_cols, *call_cols)
    return activity.fillna(False, subset=flag_cols)


def roster_calls(
    queue: DataFrame, calls: DataFrame, scope: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Return calls logged by agents who own an account in the same run."""
    matched = lookup_join(
        calls, get_owner_roster(queue, scope), ["agent", *scope], "src_pos", "left_semi"
    )
    return matched.select(*calls.columns)


def associate_roster(
    queue: DataFrame, calls: DataFrame, scope: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Summarise each owner's buckets, accounts, total calls and calls to own accounts per run.

    Unlike the agent report, this includes owners with no calls.
    """
    owner_keys = [*scope, "associate"]
    assignment_keys = ["acct_num", *owner_keys]
    assignments = (
        filter_rows_with_owner(queue)
        .select(*assignment_keys, lit(True).alias("held"))
        .distinct()
    )
    call_counts = (
        calls.withColumnsRenamed({"agent": "associate", "acct_id": "acct_num"})
        .groupBy(*assignment_keys)
        .agg(count("*").alias("calls"))
    )
    workload = (
        assignments.join(call_counts, assignment_keys, "full")
        .groupBy(*owner_keys)
        .agg(
            expr("count(held) AS accounts"),
            expr("coalesce(sum(calls), 0) AS calls_logged"),
            expr("coalesce(sum(calls) FILTER (WHERE held), 0) AS own_calls"),
        )
    )
    owner_buckets = (
        filter_rows_with_owner(queue).select(*owner_keys, "bucket").distinct()
    )
    buckets = owner_buckets.groupBy(*owner_keys).agg(
        expr("sort_array(collect_list(bucket)) AS buckets")
    )
    return buckets.join(workload, owner_keys)


def run_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join queue rows to their calls, including uncalled accounts and unqueued calls."""
    return account_activity(*read_tables(spark, data_dir, "queue_entries", "call_log"))


def run_roster_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls logged by queue owners, which feed the agent report."""
    return roster_calls(*read_tables(spark, data_dir, "queue_entries", "call_log"))


def run_associate_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's queue owners with their workload and call counts."""
    return associate_roster(*read_tables(spark, data_dir, "queue_entries", "call_log"))
