"""The views of the queue that reports and analyses share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff, expr, get, max_by

from reachbook.functions.text import blank_to_null
from reachbook.operators.skew import CountAggregator, lookup_join, count_by_keys
from reachbook.schemas import BATCH_KEY


def filter_rows_with_account(queue: DataFrame) -> DataFrame:
    """Queue rows that name an account, which titles and footers don't. No owner reads as null."""
    return queue.filter("acct_num != ''").withColumn(
        "associate", blank_to_null("associate")
    )


def dated_rows(queue: DataFrame) -> DataFrame:
    """Queue rows that can appear in a report: those with an account and a date."""
    return filter_rows_with_account(queue).filter("queue_date IS NOT NULL")


def filter_rows_with_owner(queue: DataFrame) -> DataFrame:
    """Queue rows with an account and an owner, dated or not."""
    return queue.filter("acct_num != '' AND associate != ''")


def get_owner_roster(queue: DataFrame, scope: Sequence[str] = BATCH_KEY) -> DataFrame:
    """Each run's distinct queue owners, in a column named ``agent`` for matching with calls."""
    return (
        filter_rows_with_owner(queue)
        .select(*scope, col("associate").alias("agent"))
        .distinct()
    )


def aggregate_queue_entries(
    queue: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str] = BATCH_KEY,
    tally: CountAggregator = count_by_keys,
) -> DataFrame:
    """Dated rows reduced to one per run, account and ``keys``; ``copies`` counts the rows."""
    group = dict.fromkeys(["acct_num", *scope, *keys])
    # An inner join would add this filter. Having it anyway lets any two joins share the shuffle.
    in_a_run = " AND ".join(f"`{name}` IS NOT NULL" for name in ["acct_num", *scope])
    return tally(dated_rows(queue).filter(in_a_run), list(group), {"copies": "true"})


def get_daily_account_states(queue: DataFrame) -> DataFrame:
    """An account's bucket, owner and delinquency on each day; the row delivered last wins."""
    fields = ("bucket", "associate", "delinq")
    return (
        dated_rows(queue)
        .groupBy("acct_num", "queue_date")
        .agg(*[max_by(field, "src_pos").alias(field) for field in fields])
    )


def build_queue_calendar(queue: DataFrame, step_days: int = 1) -> DataFrame:
    """The days with a queue: ``queue_date``, its ``day_no`` from 0, and the ``next_date``.

    The next date is the first such day at least ``step_days`` later. There is one row per calendar
    day at most, whatever the size of the queue, so the result is broadcast.
    """
    following = F.slice("days", col("day_no") + 2, step_days)
    far_enough = F.filter(
        following, lambda day: datediff(day, "queue_date") >= step_days
    )
    days = dated_rows(queue).select("queue_date").distinct()
    calendar = (
        days.selectExpr("sort_array(collect_list(queue_date)) AS days")
        .selectExpr("days", "posexplode(days) AS (day_no, queue_date)")
        .select("queue_date", "day_no", get(far_enough, 0).alias("next_date"))
    )
    return broadcast(calendar)


def get_latest_batches(batches: DataFrame) -> DataFrame:
    """Per business day, the ``batch_id`` that arrived last and the number of ``deliveries``."""
    return batches.groupBy("business_date").agg(
        expr("max(struct(received_at, batch_id)).batch_id AS batch_id"),
        count("*").alias("deliveries"),
    )


def filter_by_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The queue rows or calls that belong to one of ``batches``."""
    return lookup_join(
        rows, batches.select(*BATCH_KEY), BATCH_KEY, "src_pos", "left_semi"
    )
