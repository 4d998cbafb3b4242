"""Filter documents by an operator's keep/drop decisions, shuffling only the candidate rows.

Decisions are keyed by ``doc_id`` and ``text_hash``, so they also match rows whose id is null or is
shared with a different text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, xxhash64

from reachbook.llm.corpus import text_hash
from reachbook.operators.sieve import add_bloom_filter_flag
from reachbook.storage.folders import materialize


def _flag_candidates(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    key_hashes = doc_keys.select(xxhash64("doc_id", "text_hash").alias("key"))
    return add_bloom_filter_flag(
        docs, xxhash64("doc_id", text_hash()), key_hashes, "_suspect"
    )


def _join_candidates(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    join_keys = doc_keys.selectExpr("doc_id AS _id", "text_hash AS _hash")
    condition = col("doc_id").eqNullSafe(col("_id")) & (text_hash() == col("_hash"))
    return (
        _flag_candidates(docs, doc_keys)
        .filter("_suspect")
        .drop("_suspect")
        .join(join_keys, condition, how)
    )


def drop_listed_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop every document whose key appears in the materialized DataFrame ``doc_keys``."""
    non_candidates = (
        _flag_candidates(docs, doc_keys).filter("NOT _suspect").drop("_suspect")
    )
    return non_candidates.union(_join_candidates(docs, doc_keys, "left_anti"))


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, choosing the lowest-sorting row for duplicate keys.

    ``decisions`` must have one row for each row of ``docs``.
    """
    key_decisions = decisions.groupBy("doc_id", "text_hash").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(key_decisions.filter("NOT kept OR rows > 1"), "surplus")
    unique_docs = drop_listed_documents(docs, affected_keys)
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    groups = _join_candidates(docs, duplicate_keys, "left_semi").groupBy(
        "doc_id", text_hash()
    )
    return unique_docs.union(
        groups.agg(F.min(struct(*docs.columns)).alias("row")).select("row.*")
    )
