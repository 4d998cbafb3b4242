"""Append-only feeds of streaming calls: deduplicated, pseudonymised, or joined to queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr, lit, struct, to_date

from reachbook.functions.dates import month_start
from reachbook.operators.calls import (
    get_account_calls,
    classify_calls,
    filter_duplicate_candidates,
    stream_calls,
)
from reachbook.operators.pseudonyms import (
    CALL_IDENTIFIERS,
    apply_dictionary,
    extract_identifiers,
    assign_new_aliases,
)
from reachbook.operators.sieve import apply_bloom_filter
from reachbook.operators.skew import many_to_many_join
from reachbook.schemas import BATCH_ACCOUNT_KEY, CALL_FIELDS, TABLES
from reachbook.sources.tables import read_table, stream_table
from reachbook.storage.folders import (
    materialize,
    get_private_folder,
    create_scratch_folder,
)
from reachbook.storage.store import Table, TableWriter, filter_affected_rows
from reachbook.streaming.job import StreamJob


class DistinctCalls(StreamJob):
    """Deduplicates and classifies calls. Those with no account or timestamp go to ``quarantine``.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would keep every call in executor
    state, and would send all duplicates of a call to one task. Instead, incoming calls are
    deduplicated against the matching month partitions of the stored feed.
    """

    TABLES = {
        "feed": Table(
            "acct_id string, call_ts timestamp_ntz, agent string, action_type string, "
            "result_type string, direction string, team string, is_promise boolean, "
            "call_month date",
            partition_by=("call_month",),
        ),
        "quarantine": Table(TABLES["call_log"]),
    }

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        is_valid = expr("coalesce(acct_id, '') != '' AND call_ts IS NOT NULL")
        write("quarantine", batch_df.filter(~is_valid))
        call_month = month_start(to_date("call_ts")).alias("call_month")
        valid_calls = batch_df.filter(is_valid).select(*CALL_FIELDS, call_month)
        existing_calls = filter_duplicate_candidates(
            self.store.read("feed"), valid_calls
        )
        deduplicated_calls = (
            valid_calls.withColumn("is_new", lit(True))
            .union(existing_calls.select(*valid_calls.columns, lit(False)))
            .groupBy(*valid_calls.columns)
            .agg(bool_and("is_new").alias("is_new"))
        )
        write("feed", classify_calls(deduplicated_calls.filter("is_new")))

    def read(self) -> DataFrame:
        return self.store.read("feed").drop("call_month")


def _get_max_alias_numbers(aliases: DataFrame) -> DataFrame:
    return aliases.groupBy("kind").agg(F.max("alias_no").alias("alias_no"))


class PseudonymizedCalls(StreamJob):
    """Pseudonymises calls using a registry and assigns stable aliases to unregistered values.

    New aliases go to the ``labels`` table. It holds unmasked values, so it is stored under
    ``private``, allowing ``path`` to be shared. Aliases are committed atomically with the
    ``scrubbed`` calls that use them, so they survive restarts. A micro-batch shuffles only the
    entries for its own identifiers.
    """

    TABLES = {
        "labels": Table(TABLES["alias_registry"], private=True),
        "scrubbed": Table(
            f"{TABLES['call_log']}, new_account boolean, new_agent boolean"
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        private: str,
        registry: DataFrame,
        **options: int,
    ) -> None:
        super().__init__(spark, path, private=private, **options)
        self.registry = registry.withColumn("alias_no", expr("greatest(alias_no, -1)"))
        self.highest = materialize(_get_max_alias_numbers(self.registry), "highest")

    def entries_for(self, identifiers: DataFrame) -> DataFrame:
        """Return existing aliases for the identifiers, plus any Bloom filter false positives.

        ``is_new`` flags the aliases that this job assigned.
        """
        registered = self.registry.withColumn("is_new", lit(False))
        generated = self.store.read("labels").withColumn("is_new", lit(True))
        return apply_bloom_filter(
            registered.unionByName(generated), identifiers, "kind", "real_value"
        ).distinct()

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        identifiers = extract_identifiers(batch_df, CALL_IDENTIFIERS)
        known_aliases = materialize(self.entries_for(identifiers), "entries")
        max_alias_numbers = self.highest.union(
            _get_max_alias_numbers(self.store.read("labels"))
        )
        new_aliases = assign_new_aliases(
            identifiers,
            known_aliases.unionByName(max_alias_numbers, allowMissingColumns=True),
        )
        aliases = known_aliases.unionByName(
            write("labels", new_aliases).withColumn("is_new", lit(True))
        )
        flagged_aliases = aliases.withColumn("pseudonym", struct("pseudonym", "is_new"))
        masked_calls = apply_dictionary(
            batch_df, flagged_aliases, CALL_IDENTIFIERS
        ).selectExpr(
            "* EXCEPT (acct_id, agent)",
            "acct_id.pseudonym AS acct_id",
            "agent.pseudonym AS agent",
            "coalesce(acct_id.is_new, false) AS new_account",
            "coalesce(agent.is_new, false) AS new_agent",
        )
        write("scrubbed", masked_calls)

    def read(self) -> DataFrame:
        return self.store.read("scrubbed")


class QueueCallMatches(StreamJob):
    """Joins queue rows to calls on export batch and account, regardless of arrival order.

    Consumes the stream built by :meth:`interleave`. Without a watermark, a stream-stream join
    would keep both histories in executor state, with each account in one partition. Instead, both
    sides are stored, and new rows are matched within their export batches using skew-aware joins
    that split hot accounts.
    """

    TABLES = {
        "arrivals": Table(
            "queue_pos bigint, call_pos bigint, batch_id bigint, acct_num string, bucket string, "
            "associate string, agent string, is_promise boolean, side string"
        ),
        "matches": Table(
            "queue_pos bigint, call_pos bigint, batch_id bigint, acct_num string, bucket string, "
            "associate string, agent string, is_promise boolean"
        ),
    }

    @staticmethod
    def interleave(queue: DataFrame, calls: DataFrame) -> DataFrame:
        """Union the queue and classified call streams, tagging each row with its ``side``."""
        queue_side = queue.filter("acct_num != ''").selectExpr(
            *BATCH_ACCOUNT_KEY,
            "'queue' AS side",
            "src_pos AS queue_pos",
            "bucket",
            "associate",
        )
        call_side = get_account_calls(calls).selectExpr(
            *BATCH_ACCOUNT_KEY,
            "'calls' AS side",
            "src_pos AS call_pos",
            "agent",
            "is_promise",
        )
        return queue_side.unionByName(call_side, allowMissingColumns=True)

    @staticmethod
    def _match(queue_source: DataFrame, call_source: DataFrame) -> DataFrame:
        queue = queue_source.filter("side = 'queue'").drop(
            "side", "call_pos", "agent", "is_promise"
        )
        calls = call_source.filter("side = 'calls'").drop(
            "side", "queue_pos", "bucket", "associate"
        )
        return many_to_many_join(
            queue, calls, BATCH_ACCOUNT_KEY, "queue_pos", "call_pos"
        )

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        new_df = write("arrivals", batch_df)
        matches = self._match(new_df, new_df)
        if self.store.last_load() >= 0:
            existing_df = filter_affected_rows(
                self.store.read("arrivals"), new_df, "batch_id"
            )
            matches = matches.union(self._match(new_df, existing_df)).union(
                self._match(existing_df, new_df)
            )
        write("matches", matches)

    def read(self) -> DataFrame:
        return self.store.read("matches")


def run_stream_distinct_calls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available calls and return the deduplicated, classified feed."""
    job = DistinctCalls(spark, output or create_scratch_folder(spark, "distinct"))
    return job.catch_up(stream_table(spark, data_dir, "call_log"))


def run_stream_pseudonymize(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    private: str | None = None,
) -> DataFrame:
    """Process all available calls and return the pseudonymised feed."""
    registry = read_table(spark, data_dir, "alias_registry")
    paths = output or create_scratch_folder(
        spark, "pseudonyms"
    ), private or get_private_folder(spark, output)
    job = PseudonymizedCalls(spark, *paths, registry)
    return job.catch_up(stream_table(spark, data_dir, "call_log"))


def run_stream_queue_call_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join all available queue rows and calls, and return all matches."""
    job = QueueCallMatches(spark, output or create_scratch_folder(spark, "matches"))
    queue = stream_table(spark, data_dir, "queue_entries")
    return job.catch_up(job.interleave(queue, stream_calls(spark, data_dir)))
