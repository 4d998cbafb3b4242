"""Merge daily deliveries into the report history, call history and current account tables.

Each ``merge`` is one atomic load that writes only what changed. Loads are idempotent and
order-independent, so an interrupted load can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reachbook.functions.dates import month_start
from reachbook.operators.calls import filter_duplicate_candidates, read_queue_and_calls
from reachbook.operators.queue import get_latest_batches, dated_rows, filter_by_batches
from reachbook.operators.reports import summarize_reach
from reachbook.schemas import CALL_FIELDS
from reachbook.sources.tables import read_table
from reachbook.storage.folders import materialize, create_scratch_folder, scratch_scope
from reachbook.storage.store import Store, Table


class ReportHistory:
    """Bucket report history by business date, where a re-sent batch replaces the earlier one."""

    TABLES = {
        "deliveries": Table(
            "batch_id bigint, business_date date, received_at timestamp_ntz"
        ),
        "days": Table("business_date date, batch_id bigint", key=("business_date",)),
        "report": Table(
            "business_date date, bucket string, queue_date date, batch_id bigint, accounts bigint, "
            "contacts bigint, promises bigint, reached bigint, promised bigint",
            parent="days",
        ),
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, self.TABLES)

    def merge(self, queue: DataFrame, calls: DataFrame, batches: DataFrame) -> None:
        """Merge new ``batches``, reading queue and call rows only for each date's latest batch."""
        existing_batches = self.store.read("deliveries")
        with self.store.load() as write:
            new_batches = write(
                "deliveries", batches.join(existing_batches, "batch_id", "left_anti")
            )
            latest_batches = write(
                "days",
                get_latest_batches(existing_batches.union(new_batches)).join(
                    new_batches, "batch_id", "semi"
                ),
            )
            queue, calls = filter_by_batches(queue, latest_batches), filter_by_batches(
                calls, latest_batches
            )
            report = summarize_reach(queue, calls, ["bucket", "queue_date"])
            write("report", report.join(latest_batches, "batch_id"))

    def read(self) -> DataFrame:
        """Return the current rows with their batch ID and the count of ``deliveries`` per date."""
        delivery_counts = get_latest_batches(self.store.read("deliveries")).drop(
            "batch_id"
        )
        keys = ["business_date", "bucket", "queue_date", "batch_id", "deliveries"]
        report = self.store.read("report").join(delivery_counts, "business_date")
        return report.select(
            *keys, "accounts", "contacts", "promises", "reached", "promised"
        )


class CallHistory:
    """Deduplicated call history with each call's delivery counts and first and last batch."""

    TABLES = {
        "batches": Table("batch_id bigint"),
        "calls": Table(
            "first_pos bigint, acct_id string, call_ts timestamp_ntz, agent string, "
            "action_type string, result_type string, first_batch_id bigint, last_batch_id bigint, "
            "copies bigint, batches bigint, last_pos bigint, call_month date",
            key=CALL_FIELDS,
            partition_by=("call_month",),
        ),
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, self.TABLES)

    def merge(self, calls: DataFrame) -> None:
        """Upsert calls from complete batches, skipping batches that were already loaded.

        Incoming rows are merged with their stored duplicate candidates in a single aggregation.
        Counts are cumulative across stored versions of a call, so the maximum is the current value.
        """
        batch_ids = calls.select("batch_id").distinct()
        with self.store.load() as write:
            new_batches = write(
                "batches", batch_ids.subtract(self.store.read("batches"))
            )
            incoming = filter_by_batches(calls, new_batches).withColumn(
                "call_month", month_start("call_ts")
            )
            existing = filter_duplicate_candidates(
                self.store.versions("calls"), incoming
            )
            combined = incoming.selectExpr(
                "*",
                "src_pos AS first_pos",
                "src_pos AS last_pos",
                "batch_id AS first_batch_id",
                "batch_id AS last_batch_id",
            ).unionByName(existing, allowMissingColumns=True)
            merged = combined.groupBy(*CALL_FIELDS, "call_month").agg(
                expr("count(src_pos) AS arrived"),
                expr("min(first_pos) AS first_pos"),
                expr("max(last_pos) AS last_pos"),
                expr("min_by(first_batch_id, first_pos) AS first_batch_id"),
                expr("max_by(last_batch_id, last_pos) AS last_batch_id"),
                expr("coalesce(max(copies), 0) + count(src_pos) AS copies"),
                expr(
                    "coalesce(max(batches), 0) + size(collect_set(batch_id)) AS batches"
                ),
            )
            write("calls", merged.filter("arrived > 0"))

    def read(self) -> DataFrame:
        """Return one row per distinct call."""
        return self.store.read("calls").drop("last_pos", "call_month")


class CurrentQueue:
    """Each account's latest bucket, owner and delinquency, including accounts no longer queued."""

    TABLES = {
        "accounts": Table(
            "acct_num string, bucket string, delinq int, associate string, first_date date, "
            "last_date date, src_pos bigint",
            key=("acct_num",),
        ),
        "days": Table("last_date date"),
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, self.TABLES)

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        latest = expr("max((last_date, src_pos, bucket, delinq, associate)) AS newest")
        accounts = versions.groupBy("acct_num").agg(
            F.min("first_date").alias("first_date"), latest
        )
        return accounts.select("acct_num", "first_date", "newest.*")

    def merge(self, queue: DataFrame) -> None:
        """Upsert queue rows. Late-arriving data never overwrites a more recent record."""
        queue_date = col("queue_date")
        dated_queue = dated_rows(queue).withColumns(
            {"first_date": queue_date, "last_date": queue_date}
        )
        with scratch_scope(self.store.spark), self.store.load() as write:
            incoming = materialize(self._latest(dated_queue), "arrivals")
            existing = self.store.versions("accounts").join(
                incoming, "acct_num", "left_semi"
            )
            write("accounts", self._latest(incoming.unionByName(existing)))
            write("days", incoming.agg(F.max("last_date").alias("last_date")))

    def read(self) -> DataFrame:
        """Return one row per account; ``in_queue`` is false if it is absent on the latest date."""
        latest_date = self.store.read("days").agg(F.max("last_date")).scalar()
        accounts = self.store.read("accounts").drop("src_pos")
        return accounts.withColumn("in_queue", col("last_date") == latest_date)


def split_into_loads(df: DataFrame, num_loads: int = 3) -> Iterator[DataFrame]:
    """Split a backlog by batch ID range into loads that keep batches intact and cover every row."""
    min_id, max_id = df.agg(F.min("batch_id"), F.max("batch_id")).first()
    if min_id is None:
        return
    step = (max_id - min_id) // num_loads + 1
    for start in range(min_id, max_id + 1, step):
        yield df.filter(col("batch_id").between(start, min(start + step - 1, max_id)))


def run_report_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all batches into the report history at ``output``, and return it."""
    history = ReportHistory(
        spark, output or create_scratch_folder(spark, "report-history")
    )
    queue, calls = read_queue_and_calls(spark, data_dir)
    for batches in split_into_loads(read_table(spark, data_dir, "export_batches")):
        history.merge(queue, calls, batches)
    return history.read()


def run_call_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all call exports into the call history at ``output``, and return it."""
    history = CallHistory(spark, output or create_scratch_folder(spark, "call-history"))
    for calls in split_into_loads(read_table(spark, data_dir, "call_log")):
        history.merge(calls)
    return history.read()


def run_current_queue_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all queues into the account table at ``output``, and return it."""
    accounts = CurrentQueue(
        spark, output or create_scratch_folder(spark, "current-queue")
    )
    for queue in split_into_loads(read_table(spark, data_dir, "queue_entries")):
        accounts.merge(queue)
    return accounts.read()
