"""Write pseudonymized copies of the typed tables, and maintain the persistent alias registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reachbook.concurrency import execute_concurrently
from reachbook.functions.labels import ACCOUNT, STAFF
from reachbook.operators.calls import classify_calls
from reachbook.operators.pseudonyms import (
    CALL_IDENTIFIERS,
    IDENTIFIER_KINDS,
    QUEUE_IDENTIFIERS,
    count_identifiers,
    pseudonymize_calls_with_registry,
    assign_new_aliases,
    pseudonymize,
)
from reachbook.operators.reports import queue_summary
from reachbook.schemas import BATCH_KEY, TABLES
from reachbook.sources.tables import read_tables, get_table_path
from reachbook.storage.folders import (
    get_private_folder,
    create_scratch_folder,
    scratch_scope,
    write_table,
)
from reachbook.storage.store import Store, Table

REGISTRY_TABLES = {"aliases": Table(f"{TABLES['alias_registry']}, is_new boolean")}


def write_scrubbed_tables(
    queue: DataFrame,
    calls: DataFrame,
    output: str,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
    scope: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write both scrubbed tables as a data folder, without the mapping, and return them."""
    with scratch_scope(queue.sparkSession):
        queue, calls = pseudonymize(queue, calls, kinds, scope)
        written_queue, written_calls = execute_concurrently(
            queue.sparkSession,
            lambda: write_table(queue, get_table_path(output, "queue_entries")),
            lambda: write_table(calls, get_table_path(output, "call_log")),
        )
    return written_queue, written_calls


def write_registry_scrubbed_calls(
    calls: DataFrame,
    registry: DataFrame,
    output: str,
    quarantine: str,
    strict: bool = False,
) -> DataFrame:
    """Pseudonymize calls using the registry, write them to ``output`` and return them.

    Calls with unknown accounts go to ``quarantine`` with their real values, so that folder must
    not be shared. With ``strict``, such a call fails the job before anything is published.
    """
    scrubbed_calls, quarantined_calls = pseudonymize_calls_with_registry(
        calls, registry, strict
    )
    written_calls = write_table(scrubbed_calls, output)
    write_table(quarantined_calls, quarantine)
    return written_calls


def merge_alias_registry(
    queue: DataFrame, calls: DataFrame, registry: DataFrame, output: str
) -> DataFrame:
    """Add new accounts and names to the registry stored at ``output``, and return it.

    A new store is seeded from ``registry``; ``is_new`` marks the entries added since. New aliases
    are committed atomically, so a repeated or restarted merge never gives a value two aliases.
    """
    store = Store(queue.sparkSession, output, REGISTRY_TABLES)
    if store.last_load() < 0:
        with store.load() as write:
            write("aliases", registry.distinct().withColumn("is_new", lit(False)))
    with scratch_scope(store.spark), store.load() as write:
        new_aliases = assign_new_aliases(
            count_identifiers(queue, calls), store.read("aliases")
        )
        write("aliases", new_aliases.withColumn("is_new", lit(True)))
    return store.read("aliases").select(
        "kind", "real_value", "alias_no", "pseudonym", "is_new"
    )


def _scrub_history(
    spark: SparkSession, data_dir: str, output: str, kind: str
) -> DataFrame:
    """Scrub one identifier kind across all batches and return each row's pseudonym as ``label``."""
    tables = read_tables(spark, data_dir, "queue_entries", "call_log")
    queue, calls = write_scrubbed_tables(*tables, output, [kind])
    queue = queue.selectExpr("'queue'", "src_pos", "batch_id", QUEUE_IDENTIFIERS[kind])
    calls = calls.selectExpr("'calls'", "src_pos", "batch_id", CALL_IDENTIFIERS[kind])
    return queue.union(calls).toDF("side", "src_pos", "batch_id", "label")


def run_pseudonymize_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pseudonymize account numbers across all batches and return each row's pseudonym."""
    pseudonyms = _scrub_history(
        spark, data_dir, output or create_scratch_folder(spark, "scrubbed"), ACCOUNT
    )
    return pseudonyms.withColumnRenamed("label", "account")


def run_pseudonymize_agents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pseudonymize owner and caller names across all batches and return each row's pseudonym."""
    pseudonyms = _scrub_history(
        spark, data_dir, output or create_scratch_folder(spark, "scrubbed"), STAFF
    )
    return pseudonyms.withColumnRenamed("label", "person")


def run_scrubbed_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a shareable copy, pseudonymized per batch, and return its per-owner report."""
    tables = read_tables(spark, data_dir, "queue_entries", "call_log")
    output = output or create_scratch_folder(spark, "scrubbed")
    queue, calls = write_scrubbed_tables(*tables, output, scope=BATCH_KEY)
    key_columns = ["batch_id", "Bucket", "Associate", "Date"]
    total_columns = ["Queue", "Total_RPC", "Unique_RPC", "Total_PTP", "Unique_PTP"]
    team_columns = ["HD_RPC", "GC_RPC", "CR_RPC"]
    return queue_summary(queue, classify_calls(calls)).select(
        *key_columns, *total_columns, *team_columns
    )


def run_dictionary_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    private: str | None = None,
) -> DataFrame:
    """Scrub calls using the registry into ``<output>/scrubbed`` or ``<private>/quarantine``."""
    tables = read_tables(spark, data_dir, "call_log", "alias_registry")
    private = private or get_private_folder(spark, output)
    output = output or create_scratch_folder(spark, "lookup")
    return write_registry_scrubbed_calls(
        *tables, f"{output}/scrubbed", f"{private}/quarantine"
    )


def run_alias_registry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge every account and name in use into the registry. Existing aliases never change."""
    tables = read_tables(spark, data_dir, "queue_entries", "call_log", "alias_registry")
    return merge_alias_registry(
        *tables, output or create_scratch_folder(spark, "registry")
    )
