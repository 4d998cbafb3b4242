from collections import Counter

import pytest
import xxhash

from reachbook.llm.corpus import read_corpus
from reachbook.llm.sharding import (
    assign_shards,
    build_lookup_table,
    equal_weight_shards,
    plan_moves,
    run_sharding,
    write_shards,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.settings import override_spark_conf

SHARD_LOOKUP_TABLE = build_lookup_table(equal_weight_shards(5), 1009)


def expected_shard(key):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    return SHARD_LOOKUP_TABLE[
        (key_hash - (key_hash >> 63 << 64)) % len(SHARD_LOOKUP_TABLE)
    ]


def test_slot_counts_match_shard_weights_within_one_slot():
    assert set(Counter(build_lookup_table(equal_weight_shards(64))).values()) == {
        1024,
        1025,
    }
    slot_counts = Counter(build_lookup_table({7: 1, 3: 2, 9: 5}, 1009))
    assert all(
        abs(slot_counts[shard] - 1009 * weight / 8) <= 1
        for shard, weight in [(7, 1), (3, 2), (9, 5)]
    )
    assert build_lookup_table({1: 1, 2: 1}, 101) == build_lookup_table(
        {2: 1, 1: 1}, 101
    )


def test_removing_shard_reassigns_few_slots_of_other_shards():
    shards = equal_weight_shards(50)
    original_table = build_lookup_table(shards)
    del shards[17]
    n_reassigned = sum(
        old not in (17, new)
        for old, new in zip(original_table, build_lookup_table(shards))
    )
    assert n_reassigned < 0.01 * len(original_table)


@pytest.mark.parametrize(
    ("weights", "slots"), [({0: 1}, 100), ({}, 7), ({0: 0}, 7), ({0: 1}, 1)]
)
def test_rejects_invalid_weights_or_slot_count(weights, slots):
    with pytest.raises(ValueError, match="must"):
        build_lookup_table(weights, slots)


def test_edge_case_rows_are_assigned_without_shuffle_and_read_back(
    frame, tmp_path, no_broadcast
):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 300_000)]
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, rows), "shard slot _slot _shard"
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(
        assign_shards(docs_df, SHARD_LOOKUP_TABLE)
    )
    written_df = write_shards(docs_df, SHARD_LOOKUP_TABLE, str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(docs_df.columns)
    assert_rows(
        written_df.select("doc_id", "text", "shard"),
        [(*row, expected_shard(row[0])) for row in rows],
    )


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "sha(string(id)) AS text"
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        assert (
            write_shards(
                skewed_df, SHARD_LOOKUP_TABLE, str(tmp_path / "shards")
            ).count()
            == 60_000
        )
    assert len(list(tmp_path.glob(f"shards/shard={expected_shard(0)}/*.parquet"))) > 2


def test_adding_shard_moves_proportional_share_of_rows(spark):
    docs_df = spark.range(12_000).toDF("doc_id")
    moves = collect_sorted_rows(
        plan_moves(
            docs_df,
            SHARD_LOOKUP_TABLE,
            build_lookup_table(equal_weight_shards(6), 1009),
        )
    )
    assert all(old == expected_shard(doc_id) for doc_id, old, _ in moves)
    assert 1800 < sum(new == 5 for *_, new in moves) <= len(moves) < 2400


def test_empty_table(frame, tmp_path):
    assert (
        write_shards(
            frame(DOCS_SCHEMA, []), SHARD_LOOKUP_TABLE, str(tmp_path / "shards")
        )
        .select("shard")
        .isEmpty()
    )


def test_query_lists_every_document(spark, small_dir):
    expected_df = read_corpus(spark, small_dir).selectExpr(
        "doc_id", "octet_length(text)"
    )
    assert_rows(run_sharding(spark, small_dir).drop("shard"), expected_df)
