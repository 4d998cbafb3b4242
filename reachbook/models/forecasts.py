"""Forecast call volume and the probability that accounts exit the queues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
)

from reachbook.analytics.lifecycle import get_bucket_transitions
from reachbook.functions.calls import DEFAULT_CALL_RULES
from reachbook.functions.text import string_array_literal
from reachbook.models.holdout import HOLDOUT_DAYS, holdout_start
from reachbook.operators.calls import deduplicate_calls, read_calls
from reachbook.operators.queue import build_queue_calendar
from reachbook.sources.tables import read_table
from reachbook.storage.folders import materialize

_CHECKPOINT_INTERVAL = 6


def call_volume_forecast(
    calls: DataFrame,
    cutoff: Column,
    weeks: int = 5,
    teams: Sequence[str] = DEFAULT_CALL_RULES.teams,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` distinct call counts per team for 14 days from ``cutoff``.

    The forecast is the median for the same weekday over the ``weeks`` before the cutoff, limited to
    the available history. The median is robust to outliers such as holidays or missing exports.
    """
    start = date_sub(cutoff, 7 * weeks)
    end = date_add(cutoff, HOLDOUT_DAYS)
    call_ts = col("call_ts")
    in_range = (call_ts >= start.cast("timestamp_ntz")) & (
        call_ts < end.cast("timestamp_ntz")
    )
    daily = deduplicate_calls(calls.filter(in_range)).groupBy(
        "team", col("call_date").alias("day")
    )
    daily = materialize(daily.count(), "volumes")
    first_day = daily.agg(F.min("day")).scalar()
    is_past = (col("day") < cutoff) & (col("day") >= first_day)
    same_weekdays = (
        calls.sparkSession.range(HOLDOUT_DAYS)
        .select(date_add(cutoff, col("id").cast("int")).alias("call_date"))
        .withColumn("team", explode(string_array_literal(teams)))
        .withColumn(
            "day", explode(sequence("call_date", start, expr("INTERVAL -7 DAYS")))
        )
        .withColumn("is_past", is_past)
    )
    return (
        same_weekdays.join(daily, ["team", "day"], "left")
        .fillna(0)
        .groupBy("team", "call_date")
        .agg(
            expr("sum(if(day = call_date, count, 0)) AS actual"),
            expr("coalesce(median(if(is_past, count, NULL)), 0) AS forecast"),
        )
    )


def bucket_exit_forecast(queue: DataFrame, max_horizon: int = 60) -> DataFrame:
    """Estimate the probability that an account exits the queues within 1 to ``max_horizon`` queue days.

    Buckets are the states of a Markov chain estimated from observed daily transitions. Each
    iteration joins the transitions to their target buckets' cumulative exit probabilities. Exits
    are encoded as self-transitions, which also carry forward a bucket's earlier probabilities.
    The state is checkpointed every few iterations to keep the query plan small.
    """
    counts = get_bucket_transitions(queue, build_queue_calendar(queue)).groupBy(
        "bucket", "next_bucket"
    )
    counts = materialize(counts.agg(count("next_date").alias("seen")), "moves")
    exits = counts.groupBy("bucket", col("bucket").alias("target")).agg(
        expr("sum(if(next_bucket IS NULL, seen, 0)) AS seen"),
        F.sum("seen").alias("moves"),
    )
    non_exits = counts.filter("next_bucket IS NOT NULL").withColumnRenamed(
        "next_bucket", "target"
    )
    transitions = materialize(
        exits.unionByName(non_exits, allowMissingColumns=True), "chain"
    )
    state = transitions.filter("moves IS NOT NULL").selectExpr(
        "bucket", "moves", "array(0D) AS chances"
    )
    exit_prob_sql = "sum(seen * if(moves IS NULL, element_at(known, -1), 1)) / greatest(max(moves), 1)"
    append_prob_sql = (
        f"array_append(max(if(moves IS NULL, NULL, known)), {exit_prob_sql}) AS chances"
    )
    for step in range(1, max_horizon + 1):
        target_probs = state.selectExpr("bucket AS target", "chances AS known").hint(
            "shuffle_hash"
        )
        state = transitions.join(target_probs, "target").groupBy("bucket")
        state = state.agg(F.max("moves").alias("moves"), expr(append_prob_sql))
        if step % _CHECKPOINT_INTERVAL == 0:
            state = materialize(state, "chances")
    # The running maximum keeps the probability non-decreasing despite rounding errors.
    return state.withColumn(
        "horizon", explode(sequence(lit(1), lit(max_horizon)))
    ).selectExpr(
        "bucket",
        "horizon",
        "moves",
        "array_max(slice(chances, 2, horizon)) AS exit_probability",
    )


def run_call_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual daily call volume per team for the last two weeks."""
    cutoff = holdout_start(read_table(spark, data_dir, "export_batches"))
    return call_volume_forecast(read_calls(spark, data_dir), cutoff)


def run_bucket_exit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per bucket, the probability of exiting the queues within 1 to 60 queue days."""
    return bucket_exit_forecast(read_table(spark, data_dir, "queue_entries"))
