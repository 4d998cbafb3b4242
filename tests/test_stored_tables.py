"""Test that history and registry results are independent of load batching, order and replays."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, pmod

from reachbook.catalog import load_sql_definitions
from reachbook.functions.labels import ACCOUNT
from reachbook.operators.calls import read_queue_and_calls
from reachbook.plans.histories import (
    CallHistory,
    CurrentQueue,
    ReportHistory,
    split_into_loads,
    run_call_history_merge,
)
from reachbook.plans.scrub_tables import (
    merge_alias_registry,
    write_registry_scrubbed_calls,
    write_scrubbed_tables,
)
from reachbook.sources.tables import read_table, read_tables
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows


@pytest.fixture
def stopped(monkeypatch):
    """Return a runner that interrupts a job after it writes its data but before it commits."""

    def fail_commit(*_):
        raise InterruptedError

    def run_interrupted(job):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr("reachbook.storage.store.touch", fail_commit)
            job()

    return run_interrupted


@pytest.mark.parametrize(
    "name", ["report_history_upsert", "call_history_merge", "current_queue_upsert"]
)
def test_merges_interrupted_overlapping_and_out_of_order_loads(
    spark, awkward_dir, tmp_path, stopped, name
):
    queue, calls = read_queue_and_calls(spark, awkward_dir)
    batches = read_table(spark, awkward_dir, "export_batches")
    history_type, static_inputs, incremental_input = {
        "report_history_upsert": (ReportHistory, (queue, calls), batches),
        "call_history_merge": (CallHistory, (), calls),
        "current_queue_upsert": (CurrentQueue, (), queue),
    }[name]
    history = history_type(spark, str(tmp_path))

    def merge(*splits):
        history.merge(
            *static_inputs,
            incremental_input.filter(pmod("batch_id", lit(3)).isin(*splits))
        )

    merge(2)
    stopped(lambda: merge(0))
    merge(1, 2)
    history.store.compact()
    merge(0, 1)
    assert_matches_sql(history.read(), load_sql_definitions()[name], awkward_dir)


def test_call_history_with_loads_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("reachbook.operators.calls._MAX_BROADCAST_HASHES", 0)
    history = run_call_history_merge(spark, awkward_dir)
    assert_matches_sql(
        history, load_sql_definitions()["call_history_merge"], awkward_dir
    )


def test_empty_resent_batch_clears_day_and_late_stale_batch_is_ignored(
    spark, awkward_dir, tmp_path
):
    tables = read_queue_and_calls(spark, awkward_dir)
    history = ReportHistory(spark, str(tmp_path))
    batches = read_table(spark, awkward_dir, "export_batches")
    resent_batches = batches.withColumn("batch_id", col("batch_id") + 1000)
    history.merge(*tables, batches.filter("batch_id < 30"))
    assert not history.read().isEmpty()
    history.merge(*tables, resent_batches)
    history.merge(*tables, batches)
    assert history.read().isEmpty()


def test_split_into_loads_includes_each_row_exactly_once(frame):
    ids = [(-(2**63),), (0,), (0,), (2**63 - 1,)]
    loads = split_into_loads(frame("batch_id long", ids))
    assert_rows([row for load in loads for row in collect_sorted_rows(load)], ids)


def test_registry_merge_preserves_existing_pseudonyms(
    spark, awkward_dir, tmp_path, stopped
):
    queue, calls = read_tables(spark, awkward_dir, "queue_entries", "call_log")
    registry = read_table(spark, awkward_dir, "alias_registry")

    def merge(input_calls):
        return collect_sorted_rows(
            merge_alias_registry(queue.limit(0), input_calls, registry, str(tmp_path))
        )

    first = merge(calls.filter("acct_id > '0025'"))
    stopped(lambda: merge(calls.filter("acct_id = '0022'")))
    second = merge(calls)
    assert set(first) < set(second) and merge(calls) == second
    value_keys = {row[:2] for row in second}
    alias_keys = {(row[0], row[2]) for row in second}
    assert len(value_keys) == len(alias_keys) == len(second)


def test_empty_registry_numbers_aliases_from_zero(frame, tmp_path):
    calls = frame("acct_id string, agent string", [("b", "Z"), ("B", "")])
    empty_tables = frame("queue_entries", []), frame("alias_registry", [])
    merged = merge_alias_registry(
        empty_tables[0], calls, empty_tables[1], str(tmp_path)
    )
    expected = [("B", "Acct 0"), ("Z", "Z-Agent 0"), ("b", "Acct 1")]
    assert collect_sorted_rows(merged, "real_value", "pseudonym") == expected


def test_lookup_quarantines_unknown_accounts_or_fails_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    calls, registry = read_tables(spark, awkward_dir, "call_log", "alias_registry")

    def scrub_calls(input_calls, folder, strict):
        paths = [str(tmp_path / folder / name) for name in ("out", "held")]
        return write_registry_scrubbed_calls(
            input_calls, registry, *paths, strict=strict
        )

    scrubbed = scrub_calls(calls, "lenient", strict=False)
    quarantined = spark.read.parquet(str(tmp_path / "lenient/held"))
    assert not quarantined.isEmpty()
    assert_rows(quarantined, calls.join(scrubbed, "src_pos", "left_anti"))

    assert_rows(
        scrub_calls(calls.subtract(quarantined), "known", strict=True), scrubbed
    )
    with pytest.raises(SparkRuntimeException, match="has no label"):
        scrub_calls(calls, "strict", strict=True)
    assert not list(tmp_path.glob("strict/*/*.parquet"))


def test_scrubbed_tables_preserve_other_columns_and_omit_alias_mapping(
    spark, awkward_dir, tmp_path
):
    queue, calls = read_tables(spark, awkward_dir, "queue_entries", "call_log")
    write_scrubbed_tables(queue, calls, str(tmp_path), [ACCOUNT])
    assert {path.stem for path in tmp_path.iterdir()} == {"queue_entries", "call_log"}
    scrubbed_queue, scrubbed_calls = read_tables(
        spark, str(tmp_path), "queue_entries", "call_log"
    )
    assert_rows(
        scrubbed_queue.drop("acct_num"), queue.filter("acct_num != ''").drop("acct_num")
    )
    assert_rows(scrubbed_calls.drop("acct_id"), calls.drop("acct_id"))
