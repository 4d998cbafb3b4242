"""Rank agents within their team, and queue owners within their bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, percentile, rank

from reachbook.functions.dates import month_start, week_start
from reachbook.operators.calls import (
    aggregate_calls_by_account,
    read_calls,
    read_current_deliveries,
)
from reachbook.operators.queue import filter_rows_with_owner
from reachbook.operators.reports import count_account_contacts


def agent_leaderboard(calls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's top agents per week, by accounts with a promise, then accounts reached.

    Ties share a rank and are all kept. Spark applies the limit in each task before the shuffle.
    """
    weekly_calls = calls.filter("agent != '' AND call_ts IS NOT NULL")
    weekly_calls = weekly_calls.withColumn("week_start", week_start("call_date"))
    keys = ["week_start", "agent", "team"]
    rank_window = Window.partitionBy("week_start", "team").orderBy(
        desc("promised"), desc("reached")
    )
    return (
        aggregate_calls_by_account(weekly_calls, scope=keys)
        .groupBy(*keys)
        .agg(expr("count_if(promises > 0) AS promised"), expr("count(*) AS reached"))
        .select(*keys, rank().over(rank_window).alias("place"), "promised", "reached")
        .filter(col("place") <= top_n)
    )


def associate_peer_ranking(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Rank owners within each month and bucket by the share of account-days reached.

    Ranks and medians are computed from a frequency table of each bucket's rates, so the owners of
    a large bucket are never sorted in a single task.
    """
    daily_keys = ["bucket", "associate", "queue_date"]
    peer_keys = ["report_month", "bucket"]
    owner_rates = (
        count_account_contacts(
            filter_rows_with_owner(queue), aggregate_calls_by_account(calls), daily_keys
        )
        .groupBy("acct_num", *daily_keys)
        .agg(expr("bool_or(contacts > 0) AS reached"))
        .groupBy(month_start("queue_date").alias("report_month"), "bucket", "associate")
        .agg(
            expr("count(*) AS account_days"), expr("count_if(reached) AS reached_days")
        )
        .withColumn("reach_rate", expr("reached_days / account_days"))
    )
    peer_window = Window.partitionBy(*peer_keys)
    higher_ranked_count = F.sum("count").over(
        peer_window.orderBy(desc("reach_rate"))
    ) - col("count")
    rate_ranks = (
        owner_rates.groupBy(*peer_keys, "reach_rate")
        .count()
        .select(
            *peer_keys,
            "reach_rate",
            (higher_ranked_count + 1).cast("int").alias("place"),
            percentile("reach_rate", 0.5, col("count"))
            .over(peer_window)
            .alias("peer_median"),
        )
    )
    ranked = owner_rates.join(rate_ranks, [*peer_keys, "reach_rate"])
    return ranked.select(*owner_rates.columns, "place", "peer_median")


def run_agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each week's top ten agents per team."""
    return agent_leaderboard(read_calls(spark, data_dir))


def run_associate_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank queue owners against their peers each month, using each day's latest delivery."""
    return associate_peer_ranking(*read_current_deliveries(spark, data_dir))
