"""Promise-to-pay analytics: outcomes, agent credit and renewals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    datediff,
    element_at,
    expr,
    get,
    posexplode,
    size,
    when,
)

from reachbook.operators.calls import (
    get_account_calls,
    read_calls,
    read_queue_and_calls,
)
from reachbook.operators.queue import dated_rows, build_queue_calendar


def promise_outcomes(
    queue: DataFrame, calls: DataFrame, grace_days: int = 7
) -> DataFrame:
    """Count each agent's promises from queued accounts, by whether the account then left the queue.

    Promises are deduplicated by account, agent and day. Each is checked on the first queue day at
    least ``grace_days`` later, and is pending until such a day exists.
    """
    queued_accounts = dated_rows(queue).select("acct_num", "queue_date").distinct()
    promises = (
        get_account_calls(calls.filter("is_promise AND agent != ''"))
        .selectExpr("acct_num", "agent", "call_date AS queue_date")
        .distinct()
    )
    queued_at_check = queued_accounts.selectExpr(
        "acct_num", "queue_date AS next_date", "true AS stayed"
    )
    return (
        promises.join(queued_accounts, ["acct_num", "queue_date"])
        .join(build_queue_calendar(queue, grace_days), "queue_date")
        .join(queued_at_check, ["acct_num", "next_date"], "left")
        .groupBy("agent")
        .agg(
            expr("count(*) AS promises"),
            expr("count(next_date) - count(stayed) AS cleared"),
            expr("count(stayed) AS still_queued"),
            expr("count_if(next_date IS NULL) AS pending"),
        )
        .withColumn("clear_rate", expr("try_divide(cleared, cleared + still_queued)"))
    )


def get_credited_promises(calls: DataFrame, valid_days: int = 7) -> DataFrame:
    """Return promises made while the account had no active credited promise, with renewal counts.

    Each credit depends on the previous one, which a window function cannot express, so an account's
    promises are folded in date order. Only a day's first promise can be credited, so the array has
    one entry per day and is bounded by the date range, even for a catch-all account.
    """

    def accumulate_credits(acc: Column, day: Column) -> Column:
        last_credit = element_at(acc, -1)
        renewed = last_credit.withField(
            "promises", last_credit["promises"] + day["promises"]
        )
        is_expired = datediff(day["call_date"], last_credit["call_date"]) >= valid_days
        return when(is_expired, array_append(acc, day)).otherwise(
            array_append(F.slice(acc, 1, size(acc) - 1), renewed)
        )

    account_promises = (
        calls.filter("is_promise AND acct_id != '' AND call_ts IS NOT NULL")
        .groupBy("acct_id", "call_date")
        .agg(
            expr("min((call_ts, src_pos, agent)) AS opening"),
            expr("count(*) AS promises"),
        )
        .groupBy("acct_id")
        .agg(expr("sort_array(collect_list((call_date, opening, promises))) AS days"))
    )
    credits = aggregate(
        F.slice("days", 2, size("days")), array(get("days", 0)), accumulate_credits
    )
    return account_promises.select(
        "acct_id", posexplode(credits).alias("earlier", "credit")
    ).selectExpr(
        "acct_id",
        "earlier + 1 AS credit_no",
        "credit.opening.src_pos",
        "credit.opening.call_ts",
        "credit.opening.agent",
        "credit.promises - 1 AS renewals",
    )


def run_promise_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's promises after which the account left the queues within about a week."""
    return promise_outcomes(*read_queue_and_calls(spark, data_dir))


def run_credited_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """List promises credited to agents, counting renewals separately to avoid inflating results."""
    return get_credited_promises(read_calls(spark, data_dir))
