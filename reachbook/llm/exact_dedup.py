"""Exact deduplication of a growing folder of documents, using stateful streaming.

State is stored in RocksDB with no watermark, so it can safely exceed memory and duplicates are
detected however late they arrive. For each digest, the state holds the first document's id and
locator (file path and row index), but not its text.

A digest match alone never marks a row as a duplicate: both texts are fetched by locator and
compared in full. Only texts involved in a match are shuffled, and map-side partial aggregation
collapses duplicates within each task, so a text with millions of copies does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    current_timestamp,
    expr,
    isnull,
    regexp_replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from reachbook.functions.text import null_to_blank
from reachbook.llm.corpus import text_hash
from reachbook.operators.sieve import apply_bloom_filter
from reachbook.operators.skew import lookup_join
from reachbook.session import get_shuffle_partitions
from reachbook.sources.tables import stream_parquet, get_table_path
from reachbook.storage.folders import (
    escape_glob,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from reachbook.storage.store import Table, TableWriter
from reachbook.streaming.job import StreamJob

EXACT_DEDUP_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(plain) AS text_sha256
FROM (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
  FROM documents
)
WINDOW equal AS (PARTITION BY plain)
"""

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    # Upload only the changelog on each commit, not a full snapshot.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory limit across an executor's state stores, and don't preallocate disk space.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
_LOCATOR_COLUMNS = ("file", "row")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace into one space. Null becomes an empty string."""
    return regexp_replace(null_to_blank(text), r"\s+", " ")


def _locator_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _dedup_order() -> list[Column | str]:
    """Return the sort columns that determine which duplicate to keep."""
    return [isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", *_LOCATOR_COLUMNS]


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class ExactDedup(StreamJob):
    """Deduplicates a Parquet stream of ``doc_id`` and ``text``, recording a result for every row.

    Source files must not be moved or deleted, since later duplicates are verified against them.
    State is keyed by the first ``digest_bytes`` of a text's SHA-256. Fewer bytes shrink the state
    without changing the result: on a hash collision, the text is stored in full as a ``variant``.
    """

    TABLES = {
        "rows": Table(
            "doc_id bigint, text_hash bigint, text_sha256 string, digest string, variant string, "
            "first_id bigint, is_copy boolean, file string, row bigint"
        )
    }
    OUTPUT_MODE = "update"

    def __init__(self, spark: SparkSession, path: str, digest_bytes: int = 16) -> None:
        super().__init__(spark, path)
        self.digest_bytes = digest_bytes

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a RocksDB state store. It keeps a copy of the session config."""
        spark = stream.sparkSession
        # A one-off catch-up run doesn't need to keep state stores loaded after committing.
        defaults = _STATE_STORE_DEFAULTS | {
            f"{_STATE_STORE_PREFIX}.unloadOnCommit": str(every is None).lower()
        }
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        with _temporary_conf(
            spark,
            settings | {f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER},
        ):
            return super().start(stream, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the incoming rows, without their text, with the state entry for each digest."""
        sha256 = sha2(normalize_whitespace("text"), 256).alias("text_sha256")
        incoming = stream.select(
            col("doc_id").cast("bigint"), text_hash(), sha256, *_locator_columns()
        )
        # Both branches of the union reuse this shuffle, so each text is hashed only once.
        incoming = incoming.repartition(
            get_shuffle_partitions(stream.sparkSession), *_LOCATOR_COLUMNS
        )
        incoming = incoming.selectExpr(
            "*", f"left(text_sha256, {2 * self.digest_bytes}) AS digest"
        )
        entry = struct(current_timestamp().alias("seen_at"), *_dedup_order())
        state = (
            incoming.withColumn("it", entry)
            .groupBy("digest")
            .agg(F.min("it").alias("first"))
        )
        return state.unionByName(incoming, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        """Record each row as a first occurrence, a verified duplicate or a hash collision."""
        batch_df = materialize(batch_df, "arrivals")
        state = batch_df.filter("first IS NOT NULL").select("digest", "first")
        incoming = batch_df.filter("first IS NULL").drop("first")
        incoming = lookup_join(incoming, state, ["digest"], "row")
        is_candidate = expr("file != first.file OR row != first.row")
        incoming = materialize(incoming.withColumn("hit", is_candidate), "looked-up")
        verified = incoming.join(
            _find_hash_collisions(incoming.filter("hit")),
            list(_LOCATOR_COLUMNS),
            "left",
        )
        result_cols = {
            "first_id": col("first.doc_id"),
            "is_copy": expr("hit AND variant IS NULL"),
        }
        write("rows", verified.withColumns(result_cols))

    def read(self) -> DataFrame:
        """Return every row processed so far with its duplicate group.

        Texts are compared after :func:`normalize_whitespace`. In each group, the row with the
        lowest ``doc_id`` is ``kept``, regardless of arrival order. Null ids sort last, and ties
        between identical rows are broken by file and row index. ``keep_id`` is the kept row's id
        and can decrease as rows arrive; ``first_id`` is the id stored in the state for the digest
        and never changes.
        """
        df = self.store.read("rows")
        df = df.withColumn("content", concat_ws(" ", "digest", "variant"))
        sort_key = struct(*_dedup_order())
        groups = df.groupBy("content").agg(
            F.min(sort_key).alias("leader"), count("*").alias("group_size")
        )
        return lookup_join(df, groups, ["content"], "row").select(
            "doc_id",
            col("leader.doc_id").alias("keep_id"),
            "group_size",
            sort_key.eqNullSafe(col("leader")).alias("kept"),
            *("text_sha256", "text_hash", "first_id", *_LOCATOR_COLUMNS),
        )


def _find_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Return the locator and ``variant`` of candidates differing from their digest's first text."""
    stack_expr = "stack(2, file, row, false, first.file, first.row, true) AS (file, row, is_first)"
    locators = candidates.selectExpr("digest", stack_expr).distinct()
    files = [
        escape_glob(unquote(file))
        for (file,) in locators.select("file").distinct().collect()
    ]
    empty_df = locators.limit(0).selectExpr(
        *_LOCATOR_COLUMNS, "string(NULL) AS variant"
    )
    if not files:
        return empty_df
    source_df = candidates.sparkSession.read.schema("text string").parquet(*files)
    texts = apply_bloom_filter(
        source_df.select(*_locator_columns(), "text"), locators, *_LOCATOR_COLUMNS
    ).join(locators, list(_LOCATOR_COLUMNS))
    texts = texts.withColumn("variant", normalize_whitespace("text"))
    variants = texts.groupBy("digest", "variant").agg(
        bool_or("is_first").alias("confirmed")
    )
    collisions = materialize(variants.filter("NOT confirmed"), "false-hits")
    if collisions.isEmpty():
        return empty_df
    return texts.join(collisions, ["digest", "variant"], "left_semi").select(
        *_LOCATOR_COLUMNS, "variant"
    )


def stream_documents(
    spark: SparkSession, path: str, files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream ids and texts from a Parquet file or folder as input for :class:`ExactDedup`."""
    return stream_parquet(spark, path, "doc_id bigint, text string", files_per_trigger)


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the duplicate groups of a batch DataFrame, as described in :meth:`ExactDedup.read`.

    The stream needs a file source, so ``doc_id`` and ``text`` are staged in temporary files while
    it runs. Other columns are ignored.
    """
    spark = docs.sparkSession
    job = ExactDedup(spark, create_scratch_folder(spark, "exact-dedup"))
    with scratch_scope(spark):
        staging_path = f"{create_scratch_folder(spark, 'inbox')}/documents"
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "string(text) AS text"
        ).write.parquet(staging_path)
        job.start(stream_documents(spark, staging_path)).awaitTermination()
    return job.read().drop(*_LOCATOR_COLUMNS)


def run_exact_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document with the canonical document id and size of its duplicate group."""
    job = ExactDedup(spark, output or create_scratch_folder(spark, "exact-dedup"))
    result = job.catch_up(
        stream_documents(spark, get_table_path(data_dir, "documents"))
    )
    return result.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
