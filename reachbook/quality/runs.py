"""Run-level checks: duplicate accounts, roster mismatches, re-sent batches and volume anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    median,
    xxhash64,
)

from reachbook.operators.calls import read_queue_and_calls
from reachbook.operators.queue import filter_rows_with_account, filter_by_batches
from reachbook.operators.reports import summarize_reach
from reachbook.operators.sieve import add_bloom_filter_flag
from reachbook.operators.skew import lookup_join
from reachbook.schemas import BATCH_KEY, CALL_FIELDS, QUEUE_FIELDS
from reachbook.sources.tables import read_table, read_tables


def find_duplicate_accounts(
    queue: DataFrame, scope: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Find accounts with multiple queue rows in a run. Reports count their calls once per row."""
    # Duplicates are rare, so count key hashes first and collect buckets only for the candidates.
    account_rows = filter_rows_with_account(queue)
    key_hash = xxhash64("acct_num", *scope)
    duplicate_hashes = (
        account_rows.groupBy(key_hash.alias("key"))
        .count()
        .filter("count > 1")
        .select("key")
    )
    return (
        add_bloom_filter_flag(account_rows, key_hash, duplicate_hashes, "suspect")
        .filter("suspect")
        .groupBy("acct_num", *scope)
        .agg(
            expr("count(*) AS copies"),
            expr("sort_array(collect_set(bucket)) AS buckets"),
            expr("min(src_pos) AS first_pos"),
        )
        .filter("copies > 1")
        .select(*scope, "acct_num", "copies", "buckets", "first_pos")
    )


def roster_mismatch(
    queue: DataFrame, calls: DataFrame, scope: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Count each run's owners, callers and their overlap. With no overlap, no agent is reported."""
    owners = queue.selectExpr(
        *scope, "if(acct_num != '', associate, NULL) AS name", "true AS owns"
    )
    callers = calls.selectExpr(*scope, "agent AS name", "false AS owns")
    return (
        owners.unionByName(callers)
        .groupBy(*scope, "name")
        .agg(expr("bool_or(owns) AS is_owner"), expr("bool_or(NOT owns) AS is_caller"))
        .groupBy(*scope)
        .agg(
            expr("count_if(name != '' AND is_owner) AS associates"),
            expr("count_if(name != '' AND is_caller) AS agents"),
            expr("count_if(name != '' AND is_owner AND is_caller) AS matched"),
        )
        .withColumn("mismatch", col("matched") == 0)
    )


def diff_resent_batches(
    queue: DataFrame, calls: DataFrame, batches: DataFrame
) -> DataFrame:
    """Count unchanged, added and removed rows per re-sent batch against the day's previous batch.

    Rows are compared by content, and counts include duplicates. Only batches for days with a
    re-sent delivery are shuffled.
    """
    delivery_window = Window.partitionBy("business_date").orderBy(
        "received_at", "batch_id"
    )
    resent_batches = batches.select(
        "batch_id",
        lag("batch_id").over(delivery_window).alias("previous_batch_id"),
        "business_date",
    ).filter("previous_batch_id IS NOT NULL")
    batch_versions = resent_batches.selectExpr(
        "batch_id AS resent_id",
        "stack(2, batch_id, true, previous_batch_id, false) AS (batch_id, is_new)",
    )

    def count_changes(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
        return (
            lookup_join(df, batch_versions, BATCH_KEY, "src_pos", "inner")
            .groupBy("resent_id", *columns)
            .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
            .groupBy(col("resent_id").alias("batch_id"), lit(side).alias("side"))
            .agg(
                expr("sum(least(old, new)) AS unchanged"),
                expr("sum(greatest(new - old, 0)) AS added"),
                expr("sum(greatest(old - new, 0)) AS removed"),
            )
        )

    change_counts = count_changes(queue, QUEUE_FIELDS, "queue").unionByName(
        count_changes(calls, CALL_FIELDS, "calls")
    )
    batch_sides = resent_batches.selectExpr(
        "*", "explode(array('queue', 'calls')) AS side"
    )
    return batch_sides.join(change_counts, ["batch_id", "side"], "left").fillna(0)


def detect_report_anomalies(
    queue: DataFrame, calls: DataFrame, batches: DataFrame, tolerance: float = 5.0
) -> DataFrame:
    """Find batches where a bucket's account or contact count is an outlier across all batches.

    An outlier is more than ``tolerance`` median absolute deviations (MAD) from the median, with
    the MAD floored at 1. A bucket absent from a batch counts as 0, which exposes missing sheets.
    Each window partition holds one row per listed batch (delivery), not one per account.
    """
    bucket_summary = summarize_reach(
        filter_by_batches(queue, batches), calls, ["bucket"]
    )
    batch_ids = batches.agg(collect_list("batch_id")).scalar()
    metrics = (
        bucket_summary.groupBy("bucket")
        .agg(
            expr(
                "map_from_entries(collect_list((batch_id, (accounts, contacts)))) AS by_batch"
            )
        )
        .withColumn("batch_id", explode(batch_ids))
        .selectExpr("batch_id", "bucket", "try_element_at(by_batch, batch_id) AS found")
        .select("batch_id", "bucket", "found.*")
        .unpivot(["batch_id", "bucket"], ["accounts", "contacts"], "metric", "observed")
        .fillna(0)
    )
    metric_window = Window.partitionBy("bucket", "metric")
    deviation = expr("abs(observed - usual)")
    return (
        metrics.withColumn("usual", median("observed").over(metric_window))
        .withColumn("spread", median(deviation).over(metric_window))
        .filter(deviation > tolerance * expr("greatest(spread, 1)"))
    )


def run_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that appear in more than one queue row within a batch."""
    return find_duplicate_accounts(read_table(spark, data_dir, "queue_entries"))


def run_roster_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each batch has at least one caller who is also a queue owner."""
    return roster_mismatch(*read_tables(spark, data_dir, "queue_entries", "call_log"))


def run_resent_batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row changes each time a day's exports were re-sent."""
    tables = read_tables(spark, data_dir, "queue_entries", "call_log", "export_batches")
    return diff_resent_batches(*tables)


def run_report_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose metrics suggest a missing sheet or a truncated export."""
    batches = read_table(spark, data_dir, "export_batches")
    return detect_report_anomalies(*read_queue_and_calls(spark, data_dir), batches)
