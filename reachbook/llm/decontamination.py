"""Detect benchmark passages in training documents by winnowing, using only DataFrame functions.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(SIGMOD 2003). The fingerprint of a window of ``span`` words is the minimum hash of its k-grams. It
depends only on the window's words, so a window shared by the corpus and the benchmark has the same
fingerprint in both and there are no false negatives. Adjacent windows usually share their minimum
k-gram, which leaves about two fingerprints for every seven words.

The corpus is scanned once and full texts are never shuffled. The scan emits a fingerprint, with a
few words of context, only if it passes a fixed-size Bloom filter of the benchmark fingerprints.
These candidates are joined to the benchmark fingerprints, and each match is extended to a full
window and verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from reachbook.llm.corpus import WORDS_SQL, read_corpus, text_hash, words
from reachbook.operators.sieve import add_bloom_filter_flag
from reachbook.operators.skew import lookup_join
from reachbook.storage.folders import materialize

DECONTAMINATION_SQL = f"""
WITH docs AS (SELECT row_number() OVER () AS row_no, doc_id, {WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {WORDS_SQL} AS words FROM benchmark),
windows AS (
  SELECT item_id, least(len(words), 10) AS width,
    unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
  FROM items WHERE len(words) > 0
),
places AS (
  SELECT row_no, unnest(generate_series(1, len(words) - width + 1)) AS first,
    unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
  FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
  SELECT row_no, item_id, unnest(range(first, first + width)) AS place
  FROM places JOIN windows USING (passage)
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words,
  count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
  count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
GROUP BY row_no
"""

# Sentinel window index for the extra row that represents the document itself.
_DOCUMENT_ROW = -1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5
) -> DataFrame:
    """Flag every document word that is covered by a matching benchmark window.

    A window is ``span`` consecutive words of an item, or all words of a shorter item. Null and
    empty texts match nothing. Every input row produces one output row, including duplicates and
    rows with a null id. A duplicate ``item_id`` counts once; an item with a null id flags words but
    is not listed. Other columns are ignored, and an empty benchmark flags nothing.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        span: window size in words. Shared passages at least this long are always detected.
        gram: k-gram size in words. Affects performance but not the result.

    Returns:
        ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, and
        ``spans``: maximal ranges of matched words, with zero-based ``start`` and exclusive ``end``.
    """
    if not 1 <= gram <= span:
        raise ValueError(f"A k-gram must have 1 to {span} words, not {gram}")
    windows = materialize(
        _build_benchmark_windows(benchmark, span, gram), "benchmark-windows"
    )
    widths = sorted(
        {span, *(width for (width,) in windows.select("width").distinct().collect())}
    )
    fingerprints = materialize(_winnow(docs, windows, widths, gram), "fingerprints")
    candidates = fingerprints.filter("fingerprint IS NOT NULL")
    matches = materialize(_find_passage_matches(candidates, windows), "occurrences")
    doc_rows = fingerprints.filter("fingerprint IS NULL")
    doc_matches = _merge_spans(matches).join(
        _collect_item_ids(matches, windows), "row_no"
    )
    spans = coalesce("spans", array())
    n_hit = aggregate(spans, lit(0), lambda acc, x: acc + x.end - x.start)
    return doc_rows.join(doc_matches, "row_no", "left").select(
        "doc_id",
        "text_hash",
        col("n_words").cast("bigint"),
        n_hit.cast("bigint").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.alias("spans"),
    )


def _ngram_hashes(gram: int) -> Column:
    """Hash each k-gram of ``words``. Fewer than ``gram`` words are hashed as a single k-gram."""
    hash_args = ", ".join(f"get(words, i + {offset})" for offset in range(gram))
    starts = f"sequence(0, greatest(size(words) - {gram}, 0))"
    return expr(f"transform({starts}, i -> xxhash64({hash_args}))")


def _build_benchmark_windows(benchmark: DataFrame, span: int, gram: int) -> DataFrame:
    """Build each item's sliding windows, with the ``fingerprint`` and its first ``offset``."""
    items = benchmark.select(
        col("item_id").cast("string"), words("text").alias("words")
    )
    starts = expr(f"explode(sequence(1, greatest(size(words) - {span} + 1, 1)))")
    windows = items.filter("size(words) > 0").withColumn("start", starts)
    windows = windows.select("item_id", F.slice("words", "start", span).alias("words"))
    return windows.withColumn("grams", _ngram_hashes(gram)).selectExpr(
        "item_id",
        "size(words) AS width",
        "array_join(words, ' ') AS passage",
        "array_min(grams) AS fingerprint",
        "int(array_position(grams, array_min(grams))) - 1 AS offset",
    )


def _winnow(
    docs: DataFrame, windows: DataFrame, widths: list[int], gram: int
) -> DataFrame:
    """Return fingerprints that pass the Bloom filter, plus one null-fingerprint row per document.

    Window ``i`` covers k-grams ``i`` to ``i + slack`` and selects the leftmost minimum hash. The
    selection changes when the previous minimum leaves the window or a lower hash enters it.
    """

    def build_min_hash_sql(condition: str) -> str:
        offsets = range(widths[-1] - gram + 1)
        hashes = [f"if({n} {condition}, get(grams, i + {n}), NULL)" for n in offsets]
        return f"least({', '.join(hashes)}, NULL)"

    gram_sizes = sorted({min(width, gram) for width in widths})
    when_clauses = " ".join(f"WHEN {size} THEN grams_{size}" for size in gram_sizes)
    start_index = f"if(width = {widths[-1]}, {_DOCUMENT_ROW}, 0)"
    overlap_min = build_min_hash_sql("< slack")
    is_new_min = (
        f"get(grams, i - 1) <= {overlap_min} OR get(grams, i + slack) < {overlap_min}"
    )
    fingerprints = (
        docs.select("doc_id", text_hash(), words("text").alias("words"))
        .withColumns({f"grams_{size}": _ngram_hashes(size) for size in gram_sizes})
        .withColumn("row_no", monotonically_increasing_id())
        .withColumn("width", explode(lit(widths)))
        .withColumn("grams", expr(f"CASE least(width, {gram}) {when_clauses} END"))
        .withColumn("slack", expr(f"greatest(width - {gram}, 0)"))
        .withColumn("i", expr(f"explode(sequence({start_index}, size(grams) - 1))"))
        .filter(
            f"i = {_DOCUMENT_ROW} OR i + width <= size(words) AND ({is_new_min}) IS NOT FALSE"
        )
        .withColumn(
            "fingerprint",
            expr(f"if(i = {_DOCUMENT_ROW}, NULL, {build_min_hash_sql('<= slack')})"),
        )
    )
    benchmark_keys = windows.select("fingerprint")
    flagged = add_bloom_filter_flag(
        fingerprints, coalesce("fingerprint", lit(0)), benchmark_keys, "possible"
    )
    position = "i + int(array_position(slice(grams, greatest(i, 0) + 1, slack + 1), fingerprint)) - 1"
    return (
        flagged.filter("possible OR fingerprint IS NULL")
        .withColumn("place", expr(position))
        .withColumn("lead", least("slack", "place"))
        .withColumn("context", expr("slice(words, place - lead + 1, lead + width)"))
        .selectExpr(
            *("row_no", "doc_id", "text_hash", "size(words) AS n_words"),
            *("width", "fingerprint", "place", "lead", "context"),
        )
    )


def _find_passage_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each occurrence of a benchmark ``passage`` with its starting word index.

    A fingerprint matches one row per offset, however many items share it, and a passage matches one
    row. This avoids join fan-out for phrases that are common on both sides.
    """
    offsets = windows.select("width", "fingerprint", "offset").distinct()
    hits = lookup_join(candidates, offsets, ["width", "fingerprint"], "row_no", "inner")
    candidate_passages = hits.filter("offset <= lead").selectExpr(
        "row_no",
        "width",
        "place - offset AS start",
        "array_join(slice(context, greatest(lead - offset, 0) + 1, width), ' ') AS passage",
    )
    passages = windows.select("width", "passage").distinct()
    return lookup_join(
        candidate_passages, passages, ["width", "passage"], "row_no", "left_semi"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("row_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        matches.selectExpr("row_no", "start", "start + width AS end")
        .withColumn("apart", col("start") > prev_max_end)
        .withColumn("run", count_if("apart").over(window_spec))
        .groupBy("row_no", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged.groupBy("row_no").agg(sort_array(collect_list("span")).alias("spans"))


def _collect_item_ids(matches: DataFrame, windows: DataFrame) -> DataFrame:
    passages = matches.select("row_no", "passage").distinct()
    item_lookup = windows.select("passage", "item_id").distinct()
    doc_items = lookup_join(
        passages, item_lookup, ["passage"], "row_no", "inner", keys_from=matches
    )
    return doc_items.groupBy("row_no").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a digest of the matching item ids."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
