import pytest

from reachbook.llm.corpus import read_corpus
from reachbook.llm.exact_dedup import (
    EXACT_DEDUP_SQL,
    ExactDedup,
    group_exact_duplicates,
    run_exact_dedup,
    stream_documents,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.settings import override_spark_conf

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def test_edge_case_rows_match_reference_sql(frame, no_broadcast):
    long_text = "word " * 300_000
    rows = [
        (1, "a  b"),
        (2, "a\r\n\tb"),
        (3, "a b "),
        (4, long_text),
        (5, long_text + "\n"),
        (6, long_text + "."),
    ]
    docs_df = frame(
        DOCS_SCHEMA, [*EDGE_CASE_ROWS, *rows, *((n, "hot") for n in range(100, 160))]
    )
    result_df = group_exact_duplicates(
        with_conflicting_columns(docs_df, "digest file row first kept _metadata")
    )
    assert_rows(
        result_df.select(*COLUMNS), run_duckdb_query(EXACT_DEDUP_SQL, documents=docs_df)
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(
        EXACT_DEDUP_SQL, documents=read_corpus(spark, small_dir)
    )
    assert_rows(run_exact_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_detects_duplicates_across_restarts_despite_hash_collisions(
    spark, frame, tmp_path, digest_bytes
):
    input_dir = str(tmp_path / "in box 100%")
    state_dir = str(tmp_path / "state")
    batches = [
        [(1000 + n, f"text {n}") for n in range(300)],
        [(n, f"text\t{2 * n}") for n in range(300)],
    ]
    for rows in batches:
        frame(DOCS_SCHEMA, rows).write.mode("append").parquet(input_dir)
        job = ExactDedup(spark, state_dir, digest_bytes)
        result_df = job.catch_up(stream_documents(spark, input_dir))
    expected = run_duckdb_query(
        EXACT_DEDUP_SQL, documents=frame(DOCS_SCHEMA, sum(batches, []))
    )
    assert_rows(result_df.select(*COLUMNS), expected)
    variants_df = job.store.read("rows").filter("variant IS NOT NULL")
    assert variants_df.isEmpty() == (digest_bytes == 16)
    if digest_bytes == 16:
        assert collect_sorted_rows(
            result_df.filter("doc_id = 5"), "keep_id", "first_id"
        ) == [(5, 1010)]


def test_state_store_uses_rocksdb_with_one_row_per_distinct_text(
    spark, frame, tmp_path
):
    frame(DOCS_SCHEMA, [(n, f"text {n % 7}") for n in range(50)]).write.parquet(
        str(tmp_path / "in")
    )
    job = ExactDedup(spark, str(tmp_path / "state"))
    with override_spark_conf(
        spark, {STATE_STORE_PROVIDER_KEY: HDFS_STATE_STORE_PROVIDER}
    ):
        query = job.start(stream_documents(spark, str(tmp_path / "in")))
        assert spark.conf.get(STATE_STORE_PROVIDER_KEY) == HDFS_STATE_STORE_PROVIDER
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal == 7
        and "rocksdbSstFileSize" in state_operator.customMetrics
    )


def test_rejects_stream_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern characters"):
        stream_documents(spark, str(tmp_path / "in [2]"))


def test_empty_table(frame):
    assert group_exact_duplicates(frame(DOCS_SCHEMA, [])).isEmpty()
