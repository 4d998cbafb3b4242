"""Account lifecycle analytics over daily queue snapshots.

Time is measured in queue days (dates with a snapshot), so weekends and holidays create no gaps.
Windows are partitioned by account with one row per day, so the number of days bounds their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from reachbook.functions.dates import month_start, week_start
from reachbook.operators.calls import (
    aggregate_calls_by_account_day,
    read_queue_and_calls,
)
from reachbook.operators.queue import (
    get_daily_account_states,
    dated_rows,
    build_queue_calendar,
)
from reachbook.sources.tables import read_table
from reachbook.storage.folders import create_scratch_folder, write_table

EXITED_BUCKET = "(left)"


def get_bucket_transitions(queue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each account's state per ``calendar`` date, with its ``next_bucket`` on ``next_date``.

    ``next_bucket`` is null if the account is absent on the next date, or if there is no next date.
    """
    account_window = Window.partitionBy("acct_num").orderBy("queue_date")
    in_next_queue = lead("queue_date").over(account_window) == col("next_date")
    states = get_daily_account_states(queue).join(calendar, "queue_date")
    return states.withColumn(
        "next_bucket", when(in_next_queue, lead("bucket").over(account_window))
    )


def detect_queue_changes(queue: DataFrame) -> DataFrame:
    """Find the accounts that entered, left, moved bucket or changed owner on each queue day."""
    account_window = Window.partitionBy("acct_num").orderBy("day_no")
    state = struct("bucket", "associate")
    in_previous_queue = lag("day_no").over(account_window) == col("day_no") - 1
    in_next_queue = lead("day_no").over(account_window).eqNullSafe(col("day_no") + 1)
    states = (
        get_daily_account_states(queue)
        .join(build_queue_calendar(queue), "queue_date")
        .select(
            "acct_num",
            state.alias("state"),
            when(in_previous_queue, lag(state).over(account_window)).alias("earlier"),
            expr("if(day_no > 0, queue_date, NULL) AS seen_on"),
            when(~in_next_queue, col("next_date")).alias("gone_on"),
        )
    )
    transitions = states.selectExpr(
        "acct_num",
        "stack(2, seen_on, earlier, state, gone_on, state, NULL) AS (change_date, old, new)",
    )
    change_type = (
        when(isnull("old"), "entered")
        .when(isnull("new"), "left")
        .when(expr("old.bucket != new.bucket"), "moved")
        .when(expr("NOT old.associate <=> new.associate"), "reassigned")
    )
    state_fields = [
        (side, field) for field in ("bucket", "associate") for side in ("old", "new")
    ]
    return transitions.select(
        "acct_num",
        "change_date",
        change_type.alias("change_type"),
        *[col(side)[field].alias(f"{side}_{field}") for side, field in state_fields],
    ).dropna(subset=["change_date", "change_type"])


def assignment_history(queue: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's continuous bucket and owner assignments.

    ``valid_to`` is the first queue day after the period, or null if the period is still open.
    """
    assignment_keys = ["acct_num", "bucket", "associate"]
    # Gaps and islands: day_no - row_no is constant within a continuous assignment.
    row_no = row_number().over(Window.partitionBy(*assignment_keys).orderBy("day_no"))
    return (
        get_daily_account_states(queue)
        .join(build_queue_calendar(queue), "queue_date")
        .withColumn("period", col("day_no") - row_no)
        .groupBy(*assignment_keys, "period")
        .agg(
            F.min("queue_date").alias("valid_from"),
            max_by("next_date", "day_no").alias("valid_to"),
            count("*").alias("queue_days"),
            F.max("delinq").alias("max_delinq"),
        )
        .select(
            "acct_num",
            "valid_from",
            "valid_to",
            "bucket",
            "associate",
            "queue_days",
            "max_delinq",
        )
    )


def bucket_roll_rates(queue: DataFrame) -> DataFrame:
    """Compute bucket-to-bucket roll rates between the first queue days of consecutive months.

    Only the rows for each month's first queue day are shuffled.
    """
    first_dates = (
        dated_rows(queue)
        .groupBy(month_start("queue_date").alias("month"))
        .agg(F.min("queue_date").alias("queue_date"))
    )
    next_dates = first_dates.selectExpr(
        "add_months(month, -1) AS month", "queue_date AS next_date"
    )
    # Small enough to broadcast: one row per calendar month.
    calendar = broadcast(first_dates.join(next_dates, "month", "left"))
    monthly_snapshots = queue.join(broadcast(first_dates), "queue_date", "left_semi")
    return (
        get_bucket_transitions(monthly_snapshots, calendar)
        .filter("next_date IS NOT NULL")
        .groupBy(
            col("queue_date").alias("from_date"),
            col("bucket").alias("from_bucket"),
            coalesce("next_bucket", lit(EXITED_BUCKET)).alias("to_bucket"),
            col("next_date").alias("to_date"),
        )
        .agg(count("*").alias("accounts"))
        .selectExpr(
            "*",
            "accounts / sum(accounts) OVER (PARTITION BY from_date, from_bucket) AS roll_rate",
        )
    )


def time_to_first_contact(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Summarize the days from first queue entry to first call, by entry week and bucket.

    The exact median keeps one counter per distinct wait, so the date range bounds its memory use.
    """
    # Bitwise NOT reverses the order of src_pos, so min() picks the last row of the earliest day.
    first_entries = (
        dated_rows(queue)
        .groupBy("acct_num")
        .agg(expr("min(struct(queue_date, ~src_pos, bucket)) AS entry"))
        .select("acct_num", "entry.queue_date", "entry.bucket")
    )
    wait_days = datediff("call_date", "queue_date")
    return (
        first_entries.join(aggregate_calls_by_account_day(calls), "acct_num", "left")
        .groupBy("acct_num", "queue_date", "bucket")
        .agg(F.min(when(wait_days >= 0, wait_days)).alias("wait"))
        .groupBy(week_start("queue_date").alias("week_start"), "bucket")
        .agg(
            expr("count(*) AS accounts"),
            expr("count(wait) AS reached"),
            expr("count_if(wait = 0) AS same_day"),
            expr("count_if(wait <= 7) AS within_7_days"),
            expr("median(wait) AS median_wait"),
        )
    )


def run_queue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the daily queue snapshots into a change feed."""
    return detect_queue_changes(read_table(spark, data_dir, "queue_entries"))


def run_assignment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each account's bucket and owner assignment history to ``<output>/periods``."""
    periods = assignment_history(read_table(spark, data_dir, "queue_entries"))
    return write_table(
        periods, f"{output or create_scratch_folder(spark, 'assignments')}/periods"
    )


def run_bucket_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between buckets."""
    return bucket_roll_rates(read_table(spark, data_dir, "queue_entries"))


def run_time_to_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first contact for each weekly cohort of newly queued accounts."""
    return time_to_first_contact(*read_queue_and_calls(spark, data_dir))
