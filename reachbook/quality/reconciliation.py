"""Reconcile report totals: find calls that are dropped, double-counted or dated incorrectly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    regexp_replace,
    to_date,
    try_divide,
    when,
)

from reachbook.functions.calls import DEFAULT_CALL_RULES, CallRules
from reachbook.functions.dates import month_start
from reachbook.functions.text import starts_with_normalized, strip
from reachbook.operators.calls import (
    aggregate_calls_by_account_day,
    aggregate_calls_by_account,
    read_queue_and_calls,
)
from reachbook.operators.queue import (
    filter_rows_with_account,
    dated_rows,
    aggregate_queue_entries,
)
from reachbook.operators.skew import lookup_join, split_hot_keys
from reachbook.schemas import BATCH_KEY, BATCH_ACCOUNT_KEY, CALL_FIELDS
from reachbook.sources.tables import read_table, read_tables
from reachbook.storage.folders import materialize

_BUCKET_DAY_KEY = ["bucket", "queue_date"]


def reconcile_calls(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Count, per batch, the calls the bucket report includes and those it drops, by reason.

    ``extra_counts`` is the number of times calls are counted again due to duplicate queue rows.
    """
    call_rows = calls.selectExpr(
        "nullif(acct_id, '') AS acct_num", "batch_id", "int(NULL) AS dated"
    )
    queue_rows = filter_rows_with_account(queue).filter("batch_id IS NOT NULL")
    queue_rows = queue_rows.selectExpr(
        *BATCH_ACCOUNT_KEY, "int(queue_date IS NOT NULL) AS dated"
    )
    agg_exprs = [
        expr("count_if(dated IS NULL) AS calls"),
        expr("sum(dated) AS dated_rows"),
    ]
    hot_key_counts, other_key_counts = (
        df.groupBy(*BATCH_ACCOUNT_KEY).agg(*agg_exprs)
        for df in split_hot_keys(call_rows.unionByName(queue_rows), BATCH_ACCOUNT_KEY)
    )
    return (
        hot_key_counts.unionByName(other_key_counts)
        .filter("calls > 0")
        .groupBy("batch_id")
        .agg(
            expr("sum(calls) AS calls"),
            expr("sum(if(acct_num IS NULL, calls, 0)) AS no_account"),
            expr(
                "sum(if(acct_num IS NOT NULL AND dated_rows IS NULL, calls, 0)) AS unqueued"
            ),
            expr("sum(if(dated_rows = 0, calls, 0)) AS undated"),
            expr("sum(if(dated_rows > 0, calls, 0)) AS reported"),
            expr(
                "sum(if(dated_rows > 1, calls * (dated_rows - 1), 0)) AS extra_counts"
            ),
        )
    )


def match_malformed_accounts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Find called accounts that fail to match the queue only due to padding or leading zeros.

    Spreadsheets can introduce these errors on either side, and the reports then drop the calls.
    Each row has the call log's ``acct_id``, the batch's first matching ``acct_num``, the number of
    matching ``spellings``, and the affected ``calls`` and ``promises``.
    """
    normalized_account = regexp_replace(strip("acct_num"), r"(?s)^0+(?=.)", "").alias(
        "repaired"
    )
    unmatched_calls = (
        aggregate_calls_by_account(calls)
        .join(
            filter_rows_with_account(queue).select(*BATCH_ACCOUNT_KEY).distinct(),
            BATCH_ACCOUNT_KEY,
            "left_anti",
        )
        .select(
            "batch_id",
            normalized_account,
            col("acct_num").alias("acct_id"),
            "calls",
            "promises",
        )
    )
    unmatched_calls = materialize(unmatched_calls, "lost").filter("repaired != ''")
    queue_rows = filter_rows_with_account(queue).select(
        "src_pos", *BATCH_ACCOUNT_KEY, normalized_account
    )
    return (
        lookup_join(
            queue_rows, unmatched_calls, ["repaired", "batch_id"], "src_pos", "inner"
        )
        .groupBy("batch_id", "acct_id", "calls", "promises")
        .agg(
            F.min("acct_num").alias("acct_num"),
            count_distinct("acct_num").alias("spellings"),
        )
        .select("batch_id", "acct_id", "acct_num", "spellings", "calls", "promises")
    )


def compute_owner_coverage(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Count accounts with no owner or multiple owners, per batch, bucket and day.

    These explain why queue sizes in the per-owner report don't sum to the bucket total.
    """
    owner_counts = (
        dated_rows(queue)
        .select(*BATCH_ACCOUNT_KEY, *_BUCKET_DAY_KEY, "associate")
        .distinct()
        .join(aggregate_calls_by_account(calls), BATCH_ACCOUNT_KEY, "left")
        .groupBy(*BATCH_ACCOUNT_KEY, *_BUCKET_DAY_KEY)
        .agg(expr("count(associate) AS owners"), expr("count(calls) > 0 AS reached"))
    )
    return owner_counts.groupBy("batch_id", *_BUCKET_DAY_KEY).agg(
        expr("count(*) AS accounts"),
        expr("count_if(owners = 0) AS ownerless"),
        expr("count_if(owners > 1) AS shared"),
        expr("sum(owners) AS owner_total"),
        expr("count_if(owners = 0 AND reached) AS ownerless_reached"),
    )


def compute_duplicate_inflation(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare reported totals with deduplicated totals, per batch, bucket and day."""
    call_counts = (
        calls.filter("acct_id != ''")
        .groupBy("batch_id", *CALL_FIELDS, "is_promise")
        .agg(count("*").alias("saved"))
        .groupBy(col("acct_id").alias("acct_num"), "batch_id")
        .agg(
            expr("sum(saved) AS calls"),
            expr("count(*) AS clean_calls"),
            expr("sum(if(is_promise, saved, 0)) AS promises"),
            expr("count_if(is_promise) AS clean_promises"),
        )
    )
    return (
        aggregate_queue_entries(queue, _BUCKET_DAY_KEY)
        .join(call_counts, BATCH_ACCOUNT_KEY, "left")
        .groupBy("batch_id", *_BUCKET_DAY_KEY)
        .agg(
            expr("sum(copies * calls) AS reported_calls"),
            expr("sum(clean_calls) AS clean_calls"),
            expr("sum(copies * promises) AS reported_promises"),
            expr("sum(clean_promises) AS clean_promises"),
        )
        .fillna(0)
        .withColumn("inflation", try_divide("reported_calls", "clean_calls"))
    )


def restate_late_calls(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare accounts reported as reached with those called that day, per bucket and day."""
    call_days = aggregate_calls_by_account_day(calls).selectExpr(
        "acct_num", "call_date AS queue_date", "true AS on_day"
    )
    return (
        aggregate_queue_entries(queue, _BUCKET_DAY_KEY)
        .join(aggregate_calls_by_account(calls), BATCH_ACCOUNT_KEY, "left")
        .join(call_days, ["acct_num", "queue_date"], "left")
        .groupBy("acct_num", *_BUCKET_DAY_KEY)
        .agg(expr("count(calls) > 0 AS reported"), expr("count(on_day) > 0 AS on_day"))
        .groupBy(*_BUCKET_DAY_KEY)
        .agg(
            expr("count(*) AS accounts"),
            expr("count_if(reported) AS reached_reported"),
            expr("count_if(on_day) AS reached_on_day"),
            expr("count_if(on_day AND NOT reported) AS gained"),
            expr("count_if(reported AND NOT on_day) AS lost"),
        )
    )


def compute_call_arrival_lag(calls: DataFrame, batches: DataFrame) -> DataFrame:
    """Count each month's calls by arrival lag in days, with the cumulative share received.

    This shows how long late-arriving data can change a day's metrics. Re-sent calls count once.
    """
    deliveries = batches.select("batch_id", to_date("received_at").alias("received_on"))
    received_calls = lookup_join(
        calls.filter("call_ts IS NOT NULL"), deliveries, BATCH_KEY, "src_pos", "inner"
    )
    lag_counts = (
        received_calls.groupBy(*CALL_FIELDS)
        .agg(datediff(F.min("received_on"), "call_ts").alias("lag_days"))
        .groupBy(month_start(to_date("call_ts")).alias("call_month"), "lag_days")
        .agg(count("*").alias("calls"))
    )
    month_window = Window.partitionBy("call_month")
    cumulative_share = F.sum("calls").over(month_window.orderBy("lag_days")) / F.sum(
        "calls"
    ).over(month_window)
    return lag_counts.withColumn("arrived_share", cumulative_share)


def code_profile(calls: DataFrame, rules: CallRules = DEFAULT_CALL_RULES) -> DataFrame:
    """Profile each action and result code: its classification, usage counts and time range.

    A ``near_promise`` matches the promise code only after normalizing case and padding.
    """
    code_columns = ["action_type", "result_type"]
    code_stats = (
        calls.fillna("", subset=code_columns)
        .unpivot(["agent", "call_ts"], code_columns, "field", "code")
        .groupBy("field", "code")
        .agg(
            expr("count(*) AS calls"),
            expr("count(DISTINCT nullif(agent, '')) AS agents"),
            expr("min(call_ts) AS first_ts"),
            expr("max(call_ts) AS last_ts"),
        )
    )
    classification = (
        when(col("field") == "action_type", rules.direction("code"))
        .when(rules.is_promise("code"), "promise")
        .when(starts_with_normalized("code", rules.promise_code), "near_promise")
        .otherwise("other")
    )
    return code_stats.select(
        "field",
        "code",
        classification.alias("meaning"),
        "calls",
        "agents",
        "first_ts",
        "last_ts",
    )


def run_call_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's calls against the bucket report."""
    return reconcile_calls(*read_queue_and_calls(spark, data_dir))


def run_damaged_account_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched calls that would be reported if account numbers were normalized."""
    return match_malformed_accounts(*read_queue_and_calls(spark, data_dir))


def run_owner_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unassigned and shared accounts for each bucket and day."""
    return compute_owner_coverage(*read_queue_and_calls(spark, data_dir))


def run_duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate queue rows and calls inflate the reported totals."""
    return compute_duplicate_inflation(*read_queue_and_calls(spark, data_dir))


def run_late_call_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate daily reach using each call's event date."""
    return restate_late_calls(*read_queue_and_calls(spark, data_dir))


def run_call_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of call arrival lag, in days, for each month."""
    return compute_call_arrival_lag(
        *read_tables(spark, data_dir, "call_log", "export_batches")
    )


def run_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile call log codes to detect new codes and promises missed due to case or padding."""
    return code_profile(read_table(spark, data_dir, "call_log"))
