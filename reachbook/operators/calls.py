"""Call classification. Reports and analyses get their calls from :func:`classify_calls`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    to_date,
    xxhash64,
)

from reachbook.functions.calls import DEFAULT_CALL_RULES, CallRules
from reachbook.functions.text import null_to_blank
from reachbook.operators.queue import get_latest_batches, filter_by_batches
from reachbook.schemas import BATCH_KEY, CALL_FIELDS
from reachbook.sources.tables import read_table, stream_table

_MAX_BROADCAST_HASHES = 1_000_000


def classify_calls(
    calls: DataFrame, rules: CallRules = DEFAULT_CALL_RULES
) -> DataFrame:
    """Add ``direction``, ``team``, ``is_promise`` and ``call_date``. Other columns are unchanged."""
    return calls.withColumns(
        {
            "direction": rules.direction("action_type"),
            "team": rules.team("agent"),
            "is_promise": rules.is_promise("result_type"),
            "call_date": to_date("call_ts"),
        }
    )


def team_flag_columns(rules: CallRules = DEFAULT_CALL_RULES) -> dict[str, str]:
    """Return a mapping from flag column name to team."""
    return {
        f"is_{team.lower()}": team
        for team in (*rules.team_prefixes, rules.default_team)
    }


def flag_calls(
    calls: DataFrame,
    scope: Sequence[str] = BATCH_KEY,
    rules: CallRules = DEFAULT_CALL_RULES,
) -> DataFrame:
    """Return each call's direction, result code and team flags. Null strings become empty."""
    return classify_calls(calls, rules).select(
        "src_pos",
        *scope,
        null_to_blank("acct_id").alias("acct_id"),
        null_to_blank("agent").alias("agent"),
        "direction",
        rules.result_code("result_type").alias("result_code"),
        "is_promise",
        *[
            (col("team") == team).alias(flag)
            for flag, team in team_flag_columns(rules).items()
        ],
    )


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate classified calls that were saved or delivered more than once."""
    return calls.select(
        *CALL_FIELDS, "direction", "team", "is_promise", "call_date"
    ).distinct()


def filter_duplicate_candidates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``existing`` calls to possible duplicates of ``incoming`` calls, without a shuffle.

    Only the ``call_month`` partitions present in ``incoming`` are read. If the incoming hashes are
    few enough to broadcast, a semi join filters the candidates further. There are no false negatives.
    """
    month_counts = dict(incoming.groupBy("call_month").count().collect())
    in_months = col("call_month").isin([month for month in month_counts if month])
    candidates = existing.filter(in_months | isnull("call_month"))
    if sum(month_counts.values()) > _MAX_BROADCAST_HASHES:
        return candidates
    call_hash = xxhash64(*CALL_FIELDS)
    hashes = broadcast(incoming.select(call_hash.alias("_hash")))
    return (
        candidates.withColumn("_hash", call_hash)
        .join(hashes, "_hash", "left_semi")
        .drop("_hash")
    )


def get_account_calls(calls: DataFrame) -> DataFrame:
    """Return calls with a non-empty ``acct_id``, renamed to ``acct_num`` to match the queue."""
    return calls.filter("acct_id != ''").withColumnRenamed("acct_id", "acct_num")


def aggregate_calls_by_account(
    calls: DataFrame, scope: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Count ``calls`` and ``promises`` per run and called ``acct_num``."""
    return (
        get_account_calls(calls)
        .groupBy("acct_num", *scope)
        .agg(count("*").alias("calls"), count_if("is_promise").alias("promises"))
    )


def aggregate_calls_by_account_day(calls: DataFrame) -> DataFrame:
    """Count ``calls`` and ``promises`` per ``call_date`` and ``acct_num``."""
    return aggregate_calls_by_account(
        calls.filter("call_ts IS NOT NULL"), scope=("call_date",)
    )


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call log from ``data_dir`` and classify it with the default rules."""
    return classify_calls(read_table(spark, data_dir, "call_log"))


def stream_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call log as a stream and classify it with the default rules."""
    return classify_calls(stream_table(spark, data_dir, "call_log"))


def read_queue_and_calls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the queue rows and classified calls from ``data_dir``."""
    return read_table(spark, data_dir, "queue_entries"), read_calls(spark, data_dir)


def read_current_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the queue rows and classified calls from each business day's latest batch."""
    latest_batches = get_latest_batches(read_table(spark, data_dir, "export_batches"))
    queue, calls = read_queue_and_calls(spark, data_dir)
    return filter_by_batches(queue, latest_batches), filter_by_batches(
        calls, latest_batches
    )


def run_classify_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every call by direction, outcome and team."""
    return flag_calls(read_table(spark, data_dir, "call_log"))
