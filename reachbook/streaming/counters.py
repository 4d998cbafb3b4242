"""Streaming aggregations of classified calls by hour, account and bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reachbook.functions.dates import floor_time
from reachbook.operators.calls import aggregate_calls_by_account, stream_calls
from reachbook.operators.reports import count_account_contacts, aggregate_reach
from reachbook.schemas import BATCH_ACCOUNT_KEY
from reachbook.sources.tables import read_table
from reachbook.storage.folders import materialize, create_scratch_folder
from reachbook.storage.store import Table, TableWriter, filter_affected_rows
from reachbook.streaming.job import StreamJob


class HourlyTeamCounts(StreamJob):
    """Counts calls and promises by hour, team and direction. Late calls update their event hour."""

    OUTPUT_MODE = "update"
    TABLES = {
        "counts": Table(
            "hour_start timestamp_ntz, team string, outbound_calls bigint, "
            "outbound_promises bigint, inbound_calls bigint, inbound_promises bigint",
            key=("hour_start", "team"),
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("call_ts IS NOT NULL")
            .groupBy(floor_time("call_ts", 60).alias("hour_start"), "team")
            .agg(
                expr("count_if(direction = 'OB') AS outbound_calls"),
                expr("count_if(direction = 'OB' AND is_promise) AS outbound_promises"),
                expr("count_if(direction = 'IB') AS inbound_calls"),
                expr("count_if(direction = 'IB' AND is_promise) AS inbound_promises"),
            )
        )

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        write("counts", batch_df)

    def read(self) -> DataFrame:
        return self.store.read("counts")


class AccountStates(StreamJob):
    """Tracks each account's counts, latest call and latest promise by event time.

    This is a plain aggregation, so hot accounts are partially aggregated before the shuffle.
    """

    OUTPUT_MODE = "update"
    TABLES = {
        "accounts": Table(
            "acct_id string, calls bigint, promises bigint, last_call_ts timestamp_ntz, "
            "last_agent string, last_result string, last_promise_ts timestamp_ntz",
            key=("acct_id",),
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("acct_id != ''")
            .groupBy("acct_id")
            .agg(
                expr("count(*) AS calls"),
                expr("count_if(is_promise) AS promises"),
                expr("max((call_ts, src_pos, agent, result_type)) AS latest"),
                expr("max(if(is_promise, call_ts, NULL)) AS last_promise_ts"),
            )
            .selectExpr(
                "* EXCEPT (latest)",
                "latest.call_ts AS last_call_ts",
                "latest.agent AS last_agent",
                "latest.result_type AS last_result",
            )
        )

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        write("accounts", batch_df)

    def read(self) -> DataFrame:
        return self.store.read("accounts")


class LiveBucketSummary(StreamJob):
    """Maintains the bucket report's key metrics from streaming calls and a static queue table.

    Call counts are stored per export batch and account. Each micro-batch recomputes the affected
    export batches from these counts, which keeps distinct account counts exact. Reads also include
    export batches that no micro-batch has processed, so they appear before their first call.
    """

    TABLES = {
        "called": Table(
            "batch_id bigint, acct_num string, calls bigint, promises bigint"
        ),
        "report": Table(
            "batch_id bigint, bucket string, queue_date date, accounts bigint, contacts bigint, "
            "reached bigint, promises bigint, promised bigint, reach_rate double, "
            "promise_rate double",
            key=("batch_id", "bucket", "queue_date"),
        ),
    }

    def __init__(
        self, spark: SparkSession, path: str, queue: DataFrame, **options: int
    ) -> None:
        super().__init__(spark, path, **options)
        self.queue = queue

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("batch_id", "acct_id", "is_promise")

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        new_counts = write("called", aggregate_calls_by_account(batch_df))
        write(
            "report",
            self._summary(new_counts, new_counts.union(self.store.read("called"))),
        )

    def read(self) -> DataFrame:
        report = self.store.read("report")
        missing_ids = (
            self.queue.select("batch_id").distinct().subtract(report.select("batch_id"))
        )
        missing_summary = self._summary(missing_ids, self.store.read("called"))
        return report.union(missing_summary.select(*report.columns))

    def _summary(self, batches: DataFrame, call_counts: DataFrame) -> DataFrame:
        batch_ids = materialize(batches.select("batch_id").distinct(), "due")
        call_totals = (
            filter_affected_rows(call_counts, batch_ids, "batch_id")
            .groupBy(*BATCH_ACCOUNT_KEY)
            .agg(F.sum("calls").alias("calls"), F.sum("promises").alias("promises"))
        )
        group_keys = ["batch_id", "bucket", "queue_date"]
        accounts = count_account_contacts(
            filter_affected_rows(self.queue, batch_ids, "batch_id"),
            call_totals,
            group_keys,
        )
        return aggregate_reach(accounts, group_keys)


def run_stream_hourly_team_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available calls and return the wallboard's hourly counts."""
    job = HourlyTeamCounts(spark, output or create_scratch_folder(spark, "hourly"))
    return job.catch_up(stream_calls(spark, data_dir))


def run_stream_account_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available calls and return each account's contact record."""
    job = AccountStates(spark, output or create_scratch_folder(spark, "accounts"))
    return job.catch_up(stream_calls(spark, data_dir))


def run_stream_bucket_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available calls and return the live bucket report."""
    queue = read_table(spark, data_dir, "queue_entries")
    job = LiveBucketSummary(
        spark, output or create_scratch_folder(spark, "buckets"), queue
    )
    return job.catch_up(stream_calls(spark, data_dir))
