"""Group each agent's streaming calls into work sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from reachbook.functions.dates import floor_time, month_start
from reachbook.operators.calls import stream_calls
from reachbook.storage.folders import materialize, create_scratch_folder
from reachbook.storage.store import Table, TableWriter, filter_affected_rows
from reachbook.streaming.job import StreamJob

SESSION_GAP_MINUTES = 30


class AgentSessions(StreamJob):
    """Sessionises each agent's classified calls. A gap of 30 minutes or more starts a new session.

    Spark's session windows emit a session only after a watermark closes it. Here, open sessions
    are visible, and an arbitrarily late call can extend a session or merge two.

    Calls in the same 30-minute tumbling window always share a session, so they are pre-aggregated
    into one interval. This leaves at most 48 intervals to merge per agent and day, regardless of
    call volume. Sessions are stored split at midnight and merged on read, so a micro-batch needs
    only the days for which it has calls.
    """

    TABLES = {
        "sessions": Table(
            "agent string, session_start timestamp_ntz, session_end timestamp_ntz, calls bigint, "
            "promises bigint, absorbed boolean, day date, month date",
            key=("agent", "day", "session_start"),
            partition_by=("month",),
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_calls = stream.filter("agent != '' AND call_ts IS NOT NULL")
        return valid_calls.select("agent", "call_ts", "is_promise")

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        intervals = (
            batch_df.groupBy(
                "agent", floor_time("call_ts", SESSION_GAP_MINUTES).alias("slot")
            )
            .agg(
                F.min("call_ts").alias("session_start"),
                F.max("call_ts").alias("session_end"),
                count("*").alias("calls"),
                count_if("is_promise").alias("promises"),
            )
            .selectExpr(
                "* EXCEPT (slot)", "true AS is_new", "date(session_start) AS day"
            )
            .withColumn("month", month_start(col("day")))
        )
        intervals = materialize(intervals, "spans")
        stored_segments = self.stored_near(intervals)
        # Each interval is aggregated into its merged session. A stored segment that no longer
        # starts a session also emits a tombstone (an absorbed row) under its previous start time.
        previous_start = expr("if(is_new, chain_start, session_start)")
        start_times = array_distinct(array("chain_start", previous_start))
        merged_sessions = (
            _chain(
                intervals.unionByName(stored_segments.withColumn("is_new", lit(False))),
                "agent",
                "day",
            )
            .withColumn("session_start", explode(start_times))
            .withColumn("absorbed", col("session_start") != col("chain_start"))
            .groupBy("agent", "day", "month", "session_start", "absorbed")
            .agg(*_session_aggregates(), bool_or("is_new").alias("is_new"))
        )
        write("sessions", merged_sessions.filter("is_new OR absorbed"))

    def stored_near(self, intervals: DataFrame) -> DataFrame:
        """Return the stored session segments that match any interval on agent and day."""
        segments = filter_affected_rows(
            filter_affected_rows(self._pieces(), intervals, "month"), intervals, "day"
        )
        return segments.join(intervals, ["agent", "day"], "left_semi")

    def read(self) -> DataFrame:
        sessions = (
            _chain(self._pieces(), "agent")
            .groupBy("agent", "chain_start")
            .agg(*_session_aggregates())
        )
        return sessions.withColumnRenamed("chain_start", "session_start")

    def _pieces(self) -> DataFrame:
        return self.store.read("sessions").filter("NOT absorbed").drop("absorbed")


def _session_aggregates() -> list[Column]:
    sums = [F.sum(column).alias(column) for column in ("calls", "promises")]
    return [F.max("session_end").alias("session_end"), *sums]


def _chain(intervals: DataFrame, *partition_columns: str) -> DataFrame:
    """Add ``chain_start``, the start of each interval's merged session. Intervals may overlap."""
    window = Window.partitionBy(*partition_columns).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = expr(
        f"session_start < busy_until + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    new_session_start = when(is_within_gap, None).otherwise(col("session_start"))
    with_prior_end = intervals.withColumn("busy_until", max_prior_end)
    return with_prior_end.withColumn(
        "chain_start", F.max(new_session_start).over(window)
    )


def run_stream_agent_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available calls and return the agents' work sessions."""
    job = AgentSessions(spark, output or create_scratch_folder(spark, "sessions"))
    return job.catch_up(stream_calls(spark, data_dir))
