"""Account- and call-level reports: worklists, call attribution and call frequency breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc_nulls_last,
    isnull,
    unix_date,
)

from reachbook.operators.asof import with_queue_state
from reachbook.operators.calls import (
    get_account_calls,
    aggregate_calls_by_account_day,
    deduplicate_calls,
    read_calls,
    read_queue_and_calls,
)
from reachbook.operators.numbering import number_sorted
from reachbook.operators.queue import get_daily_account_states, dated_rows
from reachbook.operators.skew import lookup_join


def uncontacted_worklist(
    queue: DataFrame, calls: DataFrame, min_days_since_call: int = 7
) -> DataFrame:
    """List each owner's accounts in the latest queue with no call for ``min_days_since_call`` days.

    ``list_position`` puts the most overdue first. A bucket's unassigned accounts form one list,
    which can be a large part of the whole queue, so row numbering is distributed across tasks.
    """
    latest_date = dated_rows(queue).agg(F.max("queue_date")).scalar()
    last_calls = (
        get_account_calls(calls)
        .filter(col("call_date") <= latest_date)
        .groupBy("acct_num")
        .agg(F.max("call_ts").alias("last_call_ts"))
    )
    uncontacted = (
        get_daily_account_states(queue.filter(col("queue_date") == latest_date))
        .join(last_calls, "acct_num", "left")
        .filter(
            isnull("last_call_ts")
            | (datediff("queue_date", "last_call_ts") >= min_days_since_call)
        )
        .drop("queue_date")
    )
    sort_keys = [desc_nulls_last("delinq"), "acct_num"]
    worklist = number_sorted(
        uncontacted, sort_keys, "list_position", scope=["bucket", "associate"]
    )
    return worklist.withColumn("list_position", col("list_position") + 1)


def call_owner_asof(
    queue: DataFrame, calls: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Join each call to its account's bucket and owner as of the call date, across all batches."""
    join_keys = ["acct_num", "call_date"]
    states = with_queue_state(
        aggregate_calls_by_account_day(calls).select(*join_keys), queue, max_age_days
    )
    enriched_calls = lookup_join(
        calls.withColumnRenamed("acct_id", "acct_num"), states, join_keys, "src_pos"
    )
    return enriched_calls.selectExpr(
        "src_pos",
        "queue_date",
        "bucket",
        "associate",
        "delinq",
        "coalesce(agent = associate, false) AS by_owner",
    )


def call_frequency_breaches(calls: DataFrame, max_calls: int = 7) -> DataFrame:
    """Find account-days with over ``max_calls`` distinct outbound calls in the last seven days."""
    outbound = calls.filter(
        "direction = 'OB' AND acct_id != '' AND call_ts IS NOT NULL"
    )
    window_7d = (
        Window.partitionBy("acct_id")
        .orderBy(unix_date("call_date"))
        .rangeBetween(-6, 0)
    )
    return (
        deduplicate_calls(outbound)
        .groupBy("acct_id", "call_date")
        .agg(count("*").alias("calls_on_day"))
        .withColumn("calls_7d", F.sum("calls_on_day").over(window_7d))
        .filter(col("calls_7d") > max_calls)
    )


def run_uncontacted_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each owner's queued accounts that have not been contacted for a week."""
    return uncontacted_worklist(*read_queue_and_calls(spark, data_dir))


def run_call_owner_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each call to the bucket and owner as of its date, including late-arriving calls."""
    return call_owner_asof(*read_queue_and_calls(spark, data_dir))


def run_call_frequency_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account-days with more than seven outbound calls in a rolling seven-day window."""
    return call_frequency_breaches(read_calls(spark, data_dir))
