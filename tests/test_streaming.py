"""Test that streaming results are correct regardless of arrival order, restarts and replays."""

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reachbook.catalog import find_queries, load_sql_definitions
from reachbook.operators.calls import classify_calls
from reachbook.sources.tables import stream_table
from reachbook.storage import store
from reachbook.streaming.feeds import PseudonymizedCalls
from reachbook.streaming.sessions import AgentSessions
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.streams import append_table_file

QUERIES = find_queries()
DEFINITIONS = load_sql_definitions()


def split_into_three_batches(rows):
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


@pytest.fixture
def bumpy_ride(spark, awkward, tmp_path, monkeypatch):
    """Run a job over three input batches, failing once before a commit and once just after one."""

    def run_with_failures(name):
        def run_query():
            return QUERIES[name](spark, str(tmp_path), str(tmp_path / "out"))

        def simulate_crash(after_commit):
            def fail_at_commit(*args, commit=store.touch):
                if after_commit:
                    commit(*args)
                raise ConnectionAbortedError("This stop is staged by the test")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(store, "touch", fail_at_commit)
                run_query()

        batches_by_table = {
            table: [awkward[table]] for table in ("queue_entries", "alias_registry")
        }
        batches_by_table["call_log"] = split_into_three_batches(awkward["call_log"])
        if name == "stream_queue_call_match":
            batches_by_table["queue_entries"] = split_into_three_batches(
                awkward["queue_entries"]
            )

        def append_next_batch():
            for table, batches in batches_by_table.items():
                if batches:
                    append_table_file(tmp_path, table, batches.pop())

        append_next_batch()
        initial_rows = collect_sorted_rows(run_query())
        append_next_batch()
        simulate_crash(after_commit=False)
        simulate_crash(after_commit=True)
        append_next_batch()
        return initial_rows, run_query()

    return run_with_failures


@pytest.mark.parametrize(
    "name", [name for name in DEFINITIONS if name.startswith("stream_")]
)
def test_result_matches_sql_across_batches_restarts_and_replays(
    bumpy_ride, awkward_dir, name
):
    assert_matches_sql(bumpy_ride(name)[1], DEFINITIONS[name], awkward_dir)


def test_streamed_pseudonyms_are_stable_unique_and_above_registry_max(
    bumpy_ride, awkward
):
    initial_rows, result = bumpy_ride("stream_pseudonymize")
    scrubbed = sorted(collect_sorted_rows(result))
    calls = sorted(awkward["call_log"])
    assert set(initial_rows) < set(scrubbed) and len(scrubbed) == len(calls)
    assert all(
        new[i] == old[i] for new, old in zip(scrubbed, calls) for i in (0, 1, 3, 5, 6)
    )
    for kind, value_index, flag_index in (("account", 2, 7), ("staff", 4, 8)):
        entries = [entry for entry in awkward["alias_registry"] if entry[1] == kind]
        registry = {value: pseudonym for value, _, _, pseudonym in entries} | {
            None: None,
            "": None,
        }
        mappings = {
            (old[value_index], new[value_index], new[flag_index])
            for new, old in zip(scrubbed, calls)
        }
        assert len(mappings) == len({call[value_index] for call in calls})
        alias_numbers = []
        for value, pseudonym, is_new in mappings:
            assert is_new == (value not in registry)
            if is_new:
                prefix = "Acct " if kind == "account" else f"{value[:2]}-Agent "
                alias_numbers.append(
                    int(
                        re.fullmatch(f"{re.escape(prefix)}([0-9]+)", pseudonym).group(1)
                    )
                )
            else:
                assert pseudonym == registry[value]
        assert len(set(alias_numbers)) == len(alias_numbers)
        assert min(alias_numbers) > max(entry[2] for entry in entries)


def test_calls_without_account_or_time_are_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    QUERIES["stream_distinct_calls"](spark, awkward_dir, str(tmp_path))
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "src_pos"
    )
    expected = [call[:1] for call in awkward["call_log"] if not call[2] or not call[3]]
    assert sorted(quarantined) == sorted(expected)


def test_running_stream_processes_new_files_and_compacts(
    spark, awkward, awkward_dir, tmp_path
):
    job = AgentSessions(spark, str(tmp_path / "out"), compact_every=3)
    append_table_file(tmp_path, "call_log", [])
    calls = classify_calls(
        stream_table(spark, str(tmp_path), "call_log", files_per_trigger=1)
    )
    query = job.start(calls, every="100 milliseconds")
    try:
        for rows in split_into_three_batches(awkward["call_log"]):
            append_table_file(tmp_path, "call_log", rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.store.last_load() == 3
    assert any("snapshot" in file for file in job.read().inputFiles())
    assert_matches_sql(job.read(), DEFINITIONS["stream_agent_sessions"], awkward_dir)


def test_bucket_summary_reports_zero_contacts_before_calls_arrive(spark, tmp_path):
    (tmp_path / "call_log.parquet").mkdir()
    for batch_id in (1, 2):
        append_table_file(
            tmp_path,
            "queue_entries",
            [(batch_id, batch_id, "b", "7", 0, date(2024, 2, 1), "")],
        )
        report = QUERIES["stream_bucket_summary"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert (
            collect_sorted_rows(report, "accounts", "contacts") == [(1, 0)] * batch_id
        )


def test_micro_batch_reads_only_sessions_for_affected_days(
    spark, frame, tmp_path, capsys
):
    times = [datetime(2024, 1, 1) + timedelta(minutes=20 * n) for n in range(9000)]
    append_table_file(
        tmp_path,
        "call_log",
        [(n, 1, "7", time, "Bo", "", "") for n, time in enumerate(times)],
    )
    job = AgentSessions(spark, str(tmp_path / "out"))
    sessions = job.catch_up(
        classify_calls(stream_table(spark, str(tmp_path), "call_log"))
    )
    assert collect_sorted_rows(sessions) == [("Bo", times[0], times[-1], 9000, 0)]
    affected_days = frame(
        "agent string, day date, month date",
        [("Bo", date(2024, 2, 9), date(2024, 2, 1))],
    )
    stored_sessions = job.stored_near(affected_days)
    stored_sessions.explain("formatted")
    assert collect_sorted_rows(stored_sessions, "calls") == [(72,)]
    assert re.search(
        r"PartitionFilters: .*month#\d+ = 2024-02-01", capsys.readouterr().out
    )


def test_real_values_stay_in_vault_and_lookup_returns_only_requested_keys(
    spark, frame, tmp_path
):
    append_table_file(
        tmp_path, "call_log", [(1, 1, "unlisted", None, None, None, None)]
    )
    registry = frame(
        "alias_registry", [(str(n), "account", n, f"Acct {n}") for n in range(5000)]
    )
    job = PseudonymizedCalls(
        spark, str(tmp_path / "out"), str(tmp_path / "vault"), registry
    )
    scrubbed = job.catch_up(stream_table(spark, str(tmp_path), "call_log"))
    assert collect_sorted_rows(scrubbed, "acct_id") == [("Acct 5000",)]
    assert (tmp_path / "vault/labels").is_dir() and not (
        tmp_path / "out/labels"
    ).exists()
    lookup_keys = frame(
        "kind string, real_value string", [("account", "12"), ("account", "unlisted")]
    )
    assert collect_sorted_rows(job.entries_for(lookup_keys), "alias_no", "is_new") == [
        (12, False),
        (5000, True),
    ]
