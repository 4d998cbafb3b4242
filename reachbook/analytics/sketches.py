"""Approximate aggregations using sketches, whose size is bounded regardless of data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from reachbook.functions.text import string_array_literal
from reachbook.operators.calls import (
    aggregate_calls_by_account,
    read_calls,
    read_queue_and_calls,
)
from reachbook.operators.queue import filter_rows_with_account
from reachbook.operators.skew import lookup_join
from reachbook.schemas import BATCH_ACCOUNT_KEY
from reachbook.storage.folders import create_scratch_folder, write_table

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def daily_contact_sketches(calls: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of ``reached`` and ``promised`` accounts per team and day."""
    promised_account_id = expr("if(is_promise, acct_id, NULL)")
    return (
        calls.filter("acct_id != '' AND call_ts IS NOT NULL")
        .groupBy("team", "call_date")
        .agg(
            hll_sketch_agg("acct_id", _REGISTER_BITS).alias("reached"),
            hll_sketch_agg(promised_account_id, _REGISTER_BITS).alias("promised"),
        )
    )


def approx_unique_contacts(
    sketches: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Estimate distinct accounts per team and period by merging daily sketches.

    Sketches of late or duplicate calls can be appended to the table: merging never double-counts.
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("reached", "promised")
    ]
    return (
        sketches.withColumn("grain", explode(string_array_literal(grains)))
        .groupBy("team", "grain", expr("trunc(call_date, grain) AS period_start"))
        .agg(*estimates)
    )


def approx_delinquency_quantiles(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 days past due per bucket, for reached and unreached queue rows."""
    valid_rows = filter_rows_with_account(queue).filter("delinq IS NOT NULL")
    quantiles = percentile_approx("delinq", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        lookup_join(
            valid_rows, aggregate_calls_by_account(calls), BATCH_ACCOUNT_KEY, "src_pos"
        )
        .groupBy("bucket", isnotnull("calls").alias("was_reached"))
        .agg(count("*").alias("queue_rows"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_frequent_accounts(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all accounts with at least ``min_share`` of the calls, and none with under half of that.

    Uses a single-pass frequent-items sketch, whose error is under a quarter of ``min_share``.
    Account rows are never shuffled.
    """
    top_k_expr = (
        f"approx_top_k(acct_id, {round(2 / min_share)}, {round(16 / min_share)})"
    )
    return (
        calls.filter("acct_id != ''")
        .selectExpr(f"{top_k_expr} AS top", "count(*) AS total_calls")
        .selectExpr("inline(top) AS (acct_id, calls)", "total_calls")
        .filter(col("calls") >= 0.75 * min_share * col("total_calls"))
    )


def run_approx_unique_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches to ``<output>/sketches`` and estimate distinct accounts per period."""
    path = f"{output or create_scratch_folder(spark, 'contacts')}/sketches"
    sketches = daily_contact_sketches(read_calls(spark, data_dir))
    return approx_unique_contacts(write_table(sketches, path))


def run_approx_delinquency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days-past-due quantiles for each bucket's reached and unreached accounts."""
    return approx_delinquency_quantiles(*read_queue_and_calls(spark, data_dir))


def run_frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all and over-called accounts: those with roughly 0.1% or more of all calls."""
    return find_frequent_accounts(read_calls(spark, data_dir))
