"""Test that per-batch pseudonymization matches the dictionary's labels without a dictionary join."""

import random
import re

import pytest

from reachbook.functions.labels import ACCOUNT
from reachbook.operators.numbering import has_unique_positions
from reachbook.operators.pseudonyms import (
    CALL_IDENTIFIERS,
    IDENTIFIER_KINDS,
    QUEUE_IDENTIFIERS,
    apply_dictionary,
    build_first_seen_dictionary,
    pseudonymize,
)
from reachbook.schemas import BATCH_KEY
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def tables():
    """Return synthetic queue and call rows in interleaved batches spanning several chunks."""
    rng = random.Random(1)

    def generate_rows():
        positions = {
            rng.getrandbits(bits) - 2 ** (bits - 1) for bits in (9, 18, 64) * 200
        }
        for position in sorted(positions):
            account = rng.choice(
                ["busy", "", None, *map(str, rng.sample(range(300), 5))]
            )
            name = rng.choice(["GC-Bo", " cr", "é", "", None, f"N{rng.randrange(90)}"])
            yield position, rng.choice([1, 1, 2, 2, None]), account, name

    queue = [
        (pos, batch, "b", account, 7, None, name)
        for pos, batch, account, name in generate_rows()
    ]
    calls = [
        (pos, batch, account, None, name, "T", "PP")
        for pos, batch, account, name in generate_rows()
    ]
    return queue, [*calls, (2**63 - 1, 3, "busy", None, "GC-Bo", "T", "PP")]


def reference_scrub(queue, calls, kinds):
    batch_counters = {}
    labels = {}
    scrubbed = ([], [])
    for table_index, row in [(0, row) for row in queue if row[3]] + [
        (1, row) for row in calls
    ]:
        row, batch = list(row), row[1]
        row_number = batch_counters[batch] = batch_counters.get(batch, -1) + 1
        for kind, column in zip(kinds, [(3, 6), (2, 4)][table_index]):
            value, row[column] = row[column], None
            if value and batch:
                prefix = "Acct" if kind == ACCOUNT else f"{value[:2]}-Agent"
                row[column] = labels.setdefault(
                    (batch, kind, value), f"{prefix} {row_number}"
                )
        scrubbed[table_index].append(tuple(row))
    return scrubbed


@pytest.mark.parametrize("kinds", [IDENTIFIER_KINDS, (ACCOUNT,)])
def test_pseudonymize_uses_one_shuffle_per_table(
    frame, tables, no_broadcast, capsys, kinds
):
    queue = frame("queue_entries", tables[0][::-1])
    calls = frame("call_log", tables[1][::-1])
    scrubbed = pseudonymize(queue, calls, kinds, BATCH_KEY)
    for df, expected in zip(scrubbed, reference_scrub(*tables, kinds)):
        df.explain()
        plan_nodes = re.findall("Exchange|Join", capsys.readouterr().out)
        assert_rows(df, expected)
        assert plan_nodes == ["Exchange"]


def test_counts_and_positions_are_computed_in_one_scan(spark, frame, tables):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    queue, calls = ([row for row in rows if "busy" not in row] for rows in tables)
    input_dfs = frame("queue_entries", queue), frame("call_log", calls)
    scrubbed = pseudonymize(
        *[df.mapInArrow(count_rows, df.schema) for df in input_dfs], scope=BATCH_KEY
    )
    for df, expected in zip(scrubbed, reference_scrub(queue, calls, IDENTIFIER_KINDS)):
        assert_rows(df, expected)
    # The other four scans are for hot account keys, repeated accounts, names and the result.
    assert rows_read.value == 5 * (len(queue) + len(calls))


@pytest.mark.parametrize("positions", [[], [4, 4, 5], [None, 4, 5]])
def test_pseudonyms_match_dictionary_for_empty_duplicate_or_null_positions(
    frame, positions
):
    # These accounts and names are synthetic.
    queue_rows = [
        (0, 1, "b", "1", 7, None, "GC-Bo"),
        (1, None, "b", "2", 7, None, None),
    ]
    call_rows = [
        (pos, 1, str(n), None, "Al", "T", "PP") for n, pos in enumerate(positions)
    ]
    queue = frame("queue_entries", queue_rows)
    calls = frame("call_log", call_rows)
    dictionary = build_first_seen_dictionary(queue, calls, scope=BATCH_KEY)
    scrubbed_queue, scrubbed_calls = pseudonymize(queue, calls, scope=BATCH_KEY)
    assert_rows(
        scrubbed_queue,
        apply_dictionary(queue, dictionary, QUEUE_IDENTIFIERS, BATCH_KEY),
    )
    assert_rows(
        scrubbed_calls, apply_dictionary(calls, dictionary, CALL_IDENTIFIERS, BATCH_KEY)
    )


@pytest.mark.parametrize(
    "rows, unique",
    [
        ([(1, -1), (1, 63), (1, 64), (2, 64)], True),
        ([(1, 5), (1, 6), (1, 5)], False),
        ([(1, 5), (1, None)], False),
    ],
)
def test_detects_duplicate_or_null_positions(frame, rows, unique):
    assert (
        has_unique_positions(frame("run int, pos bigint", rows), ["pos"], ["run"])
        == unique
    )
