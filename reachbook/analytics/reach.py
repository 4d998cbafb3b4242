"""Contact and promise metrics by month, week, hour and days past due."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    grouping_id,
    hour,
    lit,
    try_divide,
    unix_date,
    weekday,
    when,
)

from reachbook.functions.calls import DEFAULT_CALL_RULES
from reachbook.functions.dates import month_start, week_start
from reachbook.functions.text import string_array_literal
from reachbook.operators.asof import asof_join
from reachbook.operators.calls import (
    aggregate_calls_by_account_day,
    aggregate_calls_by_account,
    deduplicate_calls,
    read_calls,
    read_current_deliveries,
    read_queue_and_calls,
)
from reachbook.operators.queue import dated_rows
from reachbook.operators.reports import (
    count_account_contacts,
    summarize_reach,
    aggregate_reach,
)

# Maps each band label to its exclusive upper bound in days past due.
_DELINQUENCY_BANDS = {"under 2": 2, "2-30": 31, "31-59": 60, "60+": float("inf")}


def monthly_summary_totals(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Roll up monthly metrics per owner, per bucket and in total, as indicated by ``level``.

    An account counts once at each level, however many owners and buckets it passed through.
    Unassigned accounts count in the totals only. Rolled-up columns contain empty strings.
    """
    keys = ["report_month", "bucket", "associate"]
    monthly_queue = queue.withColumn("report_month", month_start("queue_date"))
    sum_exprs = [F.sum(name).alias(name) for name in ("contacts", "promises")]
    level = get(
        string_array_literal(["associate", "bucket", "month"]), bit_count(grouping_id())
    )
    # Pre-aggregate the days, so the three grouping sets expand only monthly rows per account.
    account_totals = (
        count_account_contacts(monthly_queue, aggregate_calls_by_account(calls), keys)
        .groupBy("acct_num", *keys)
        .agg(*sum_exprs)
        .groupingSets(
            [["acct_num", *keys[:depth]] for depth in (3, 2, 1)], "acct_num", *keys
        )
        .agg(level.alias("level"), *sum_exprs)
        .filter("level != 'associate' OR associate IS NOT NULL")
    )
    return aggregate_reach(account_totals, ["level", *keys]).fillna(
        "", subset=["bucket", "associate"]
    )


def rolling_contact_rate(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute trailing seven-day reach and promise rates of queued accounts, per bucket and day."""
    queued_accounts = (
        dated_rows(queue).select("acct_num", "bucket", "queue_date").distinct()
    )
    call_history = aggregate_calls_by_account_day(calls).selectExpr(
        "acct_num",
        "call_date AS queue_date",
        "call_date AS last_call",
        "if(promises > 0, call_date, NULL) AS last_promise",
    )
    return (
        asof_join(queued_accounts, call_history, "acct_num", "queue_date")
        .groupBy("bucket", "queue_date")
        .agg(
            expr("count(*) AS accounts"),
            expr("count_if(datediff(queue_date, last_call) < 7) AS reached_7d"),
            expr("count_if(datediff(queue_date, last_promise) < 7) AS promised_7d"),
        )
        .withColumn("reach_rate", expr("reached_7d / accounts"))
        .withColumn("promise_rate", expr("promised_7d / accounts"))
    )


def delinquency_band_summary(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute daily metrics by delinquency band, regardless of which sheet an account is on."""
    band_exprs = [
        when(col("delinq") < upper_bound, band)
        for band, upper_bound in _DELINQUENCY_BANDS.items()
    ]
    banded_queue = queue.withColumn("band", coalesce(*band_exprs, lit("unknown")))
    return summarize_reach(banded_queue, calls, ["queue_date", "band"])


def hourly_contact_profile(calls: DataFrame) -> DataFrame:
    """Count distinct calls and their promises by weekday, hour and direction."""
    hourly_counts = (
        deduplicate_calls(calls.filter("call_ts IS NOT NULL"))
        .withColumn("iso_weekday", weekday("call_date") + 1)
        .groupBy("iso_weekday", hour("call_ts").alias("hour_of_day"), "direction")
        .agg(count("*").alias("calls"), count_if("is_promise").alias("promises"))
    )
    return hourly_counts.selectExpr(
        "*",
        "promises / calls AS promise_share",
        "calls / sum(calls) OVER (PARTITION BY direction) AS volume_share",
    )


def team_weekly_trend(
    queue: DataFrame, calls: DataFrame, teams: Sequence[str] = DEFAULT_CALL_RULES.teams
) -> DataFrame:
    """Compute each team's weekly contacts, contact share and week-over-week change per bucket."""
    keys = ["week_start", "bucket"]
    weekly_queue = queue.withColumn("week_start", week_start("queue_date"))
    call_counts = aggregate_calls_by_account(calls, scope=("batch_id", "team"))
    team_totals = (
        count_account_contacts(weekly_queue, call_counts, keys)
        .groupBy(*keys, col("team").alias("calling_team"))
        .agg(F.sum("contacts").alias("contacts"), F.sum("promises").alias("promises"))
        .withColumn("team", explode(string_array_literal(teams)))
        .groupBy(*keys, "team")
        .agg(
            expr("sum(if(team = calling_team, contacts, 0)) AS contacts"),
            expr("sum(if(team = calling_team, promises, 0)) AS promises"),
        )
    )
    total_contacts = F.sum("contacts").over(Window.partitionBy(*keys))
    team_window = Window.partitionBy("bucket", "team").orderBy(unix_date("week_start"))
    previous_week_contacts = F.sum("contacts").over(team_window.rangeBetween(-7, -7))
    return team_totals.select(
        "*",
        try_divide("contacts", total_contacts).alias("contact_share"),
        (col("contacts") - previous_week_contacts).alias("contacts_change"),
    )


def run_monthly_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-end report from each day's latest delivery."""
    return monthly_summary_totals(*read_current_deliveries(spark, data_dir))


def run_rolling_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day reach and promise rates per bucket and day."""
    return rolling_contact_rate(*read_queue_and_calls(spark, data_dir))


def run_delinquency_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contact and promise rates by days past due, for all batches."""
    return delinquency_band_summary(*read_queue_and_calls(spark, data_dir))


def run_hourly_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call volume and promise share by weekday and hour, to find the best times to call."""
    return hourly_contact_profile(read_calls(spark, data_dir))


def run_team_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teams week by week, using each day's latest delivery."""
    return team_weekly_trend(*read_current_deliveries(spark, data_dir))
