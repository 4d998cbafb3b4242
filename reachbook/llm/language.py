"""Compression-based language identification, with one byte-level PPM model per language.

Prediction by partial matching (PPM) encodes a byte in the longest context that preceded it in
training. Each longer context adds an escape cost and excludes the bytes it could have encoded. This
is method C with exclusion; see Moffat, "Implementing the PPM Data Compression Scheme" (1990). The
counts are frozen after training, so a text's code length is the exact sum over its bytes, and the
predicted language is the one with the shortest code length.

Spark counts n-grams over all training text. Only the pruned context trees, whose size is
configurable, are collected to the driver and sent to the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    sequence,
    shiftright,
    size,
    struct,
    try_element_at,
)

from reachbook.llm.batches import (
    BLOCK_BYTES,
    batch_by_size,
    lengths_to_offsets,
    configure_arrow_batch_size,
    iter_utf8_bytes,
)
from reachbook.llm.corpus import is_held_out, read_corpus, with_struct_fields
from reachbook.storage.folders import materialize, scratch_scope

UNDETERMINED = "und"
# An n-gram (a context plus the next byte) is packed into one signed 64-bit integer.
MAX_ORDER = 6

_ALPHABET_SIZE = 256
# Tolerance of 32 arbitrary bytes, so a name, number or key doesn't get a short text rejected.
_SPARE_BITS = 256


class _ContextLevel(NamedTuple):
    """Sorted n-grams and contexts of one order, with their encoding and escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``keys``, and their indices there."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, indices[found]


def _suffix(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


class ContextTree:
    """Static PPM model of one language, built from sorted n-grams and counts for each order.

    A byte seen after a context was also seen after every shorter one. The bytes an escape excludes
    therefore depend only on the context it leaves, so the saving is included in the escape cost.

    Attributes:
        entropy: order-0 entropy of the training texts, in bits per byte.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.levels: list[_ContextLevel] = []
        frequencies = counts[0][1] / counts[0][1].sum()
        self.entropy = float(-frequencies @ np.log2(frequencies))
        probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
        for order, (ngrams, ngram_counts) in enumerate(counts):
            contexts, context_idx, escape_counts = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, ngram_counts) + escape_counts
            suffix_idx = (
                _lookup_sorted(self.levels[-1].grams, _suffix(ngrams, order))[1]
                if order
                else ngrams
            )
            remaining_mass = np.maximum(
                1 - np.bincount(context_idx, probs[suffix_idx]), np.finfo(float).tiny
            )
            probs = ngram_counts / totals[context_idx]
            escape_bits = np.log2(totals / escape_counts * remaining_mass)
            self.levels.append(
                _ContextLevel(ngrams, -np.log2(probs), contexts, escape_bits)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            suffixes = _suffix(ngrams[pending], order + 1)
            found, indices = _lookup_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[indices]
            pending = pending[~found]
            escaped, indices = _lookup_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[escaped]] += level.escape_bits[indices]
        bits[pending] += np.log2(_ALPHABET_SIZE)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        totals = np.zeros((len(texts), len(self.trees)))
        for rows, starts, ngrams in _iter_ngram_blocks(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                sums = np.add.reduceat(tree.code_lengths(distinct)[indices], starts)
                np.add.at(totals[:, column], rows, sums)
        return totals


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield blocks of the n-grams ending at each byte, left-padding each text with spaces.

    A block is a batch of text chunks, yielded with each chunk's row index and first n-gram offset.
    """

    def iter_chunks() -> Iterator[tuple[int, bytes]]:
        for row, text in enumerate(iter_utf8_bytes(texts)):
            padded = b" " * order + text
            for start in range(0, len(text), BLOCK_BYTES):
                yield row, padded[start : start + order + BLOCK_BYTES]

    for block in batch_by_size(iter_chunks(), lambda chunk: len(chunk[1])):
        rows, chunks = zip(*block)
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        # Strided view of overlapping big-endian 64-bit integers: element i ends at byte i.
        windows = np.ndarray(
            offsets[-1], ">i8", b"".join([bytes(7), *chunks]), strides=1
        )
        padding = (offsets[:-1, None] + np.arange(order)).ravel()
        ngrams = np.delete(_suffix(windows, order + 1), padding)
        yield list(rows), offsets[:-1] - order * np.arange(len(chunks)), ngrams


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return the ``total`` count and up to 256 next-byte counts per language and context."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                block_counts = [
                    pc.value_counts(ngrams)
                    for _, _, ngrams in _iter_ngram_blocks(texts, order)
                ]
                table = pa.Table.from_struct_array(pa.chunked_array(block_counts))
                sums = table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                columns = [
                    pa.repeat(lang, len(sums)),
                    sums["values"],
                    sums["counts_sum"],
                ]
                yield from pa.table(columns, ["lang", "gram", "times"]).to_batches()

    labelled = (
        docs.selectExpr("string(lang) AS lang", "text").dropna().where("text != ''")
    )
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram bigint, times bigint"
    )
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy(
            "lang", "depth", expr("gram & (shiftleft(256L, 8 * depth) - 1) AS gram")
        )
        .agg(F.sum("times").alias("times"))
        .groupBy("lang", "depth", shiftright("gram", 8).alias("context"))
        .agg(
            F.sum("times").alias("total"),
            collect_list(struct("gram", "times")).alias("next"),
        )
    )


def _per_language_quota(entry_counts: list[int], budget: int) -> int:
    """Return the max-min fair limit on entries per language, redistributing unused quota."""
    for n_allocated, n_entries in enumerate(sorted(entry_counts)):
        quota = budget // (len(entry_counts) - n_allocated)
        if n_entries > quota:
            return quota
        budget -= n_entries
    return max(entry_counts, default=0)


def _prune_contexts(contexts: DataFrame, quota: int) -> DataFrame:
    """Keep each language's most frequent contexts, up to ``quota`` entries.

    Contexts are pruned in whole log-count buckets, so none is kept without the shorter contexts it
    escapes to. The empty context is always kept.
    """
    contexts = contexts.withColumn("band", floor(8 * log2("total")))
    buckets = contexts.groupBy("lang", "band").agg(expr("sum(size(next)) AS n"))
    running_total = F.sum("n").over(Window.partitionBy("lang").orderBy(desc("band")))
    over_quota = buckets.withColumn("filled", running_total).where(
        col("filled") > quota
    )
    cutoffs = over_quota.groupBy("lang").agg(F.max("band").alias("cut"))
    with_cutoffs = contexts.join(broadcast(cutoffs), "lang", "left")
    return with_cutoffs.where("depth = 0 OR cut IS NULL OR band > cut")


def fit_language_model(
    docs: DataFrame, order: int = 3, max_entries: int = 2_000_000
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row that also has a ``lang``, including duplicates.

    Args:
        order: maximum context length in bytes.
        max_entries: maximum number of n-gram counts in the model. Nothing is pruned if they all
            fit. Otherwise languages get equal quotas, with unused quota redistributed, and a
            language still over quota drops its rarest contexts and backs off to shorter ones.

    Raises:
        ValueError: if there are so many languages that a quota is less than one full context.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}")
    configure_arrow_batch_size(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        contexts = materialize(_count_ngrams(docs, order), "contexts")
        n_languages = contexts.where("depth = 0").count()
        if n_languages * _ALPHABET_SIZE > max_entries:
            raise ValueError(
                f"{n_languages} languages don't fit into {max_entries} entries"
            )
        entry_counts = contexts.groupBy("lang").agg(F.sum(size("next"))).collect()
        pruned = _prune_contexts(
            contexts, _per_language_quota([n for _, n in entry_counts], max_entries)
        )
        table = pruned.select("lang", "depth", inline("next")).toArrow()
    entries = table.to_pandas(strings_to_categorical=True).sort_values("gram")
    trees = {}
    for lang, rows in entries.groupby("lang", observed=True):
        levels = [
            (group["gram"].to_numpy(), group["times"].to_numpy())
            for _, group in rows.groupby("depth")
        ]
        trees[lang] = ContextTree(levels)
    return LanguageModel(order, dict(sorted(trees.items())))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language prediction columns, using only the ``text`` column as input.

    ``lang_pred`` is the language with the shortest code length, with ties broken by name. ``score``
    is its probability given that the text is in one of the model's languages, and ``bits_per_byte``
    is its compression rate. They are ``und``, 0 and null if the text is null or has no letters, or
    if the model is empty. All rows and columns are preserved, except that existing columns with
    these three names are replaced.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labels = np.array([*model.trees, UNDETERMINED], object)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scorable = has_letters.to_numpy(zero_copy_only=False) & bool(model.trees)
        best_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if scorable.any():
            bits = model.code_lengths(texts)[scorable]
            min_bits = bits.min(axis=1)
            best_idx[scorable] = bits.argmin(axis=1)
            score[scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[scorable] = (
                min_bits / pc.binary_length(texts).fill_null(0).to_numpy()[scorable]
            )
        fields = [
            pa.array(labels[best_idx], pa.string()),
            pa.array(score),
            pa.array(bits_per_byte, mask=~scorable),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    return with_struct_fields(docs, identify("text"))


def fits_language(model: LanguageModel) -> Column:
    """Return a predicate for whether ``text`` fits ``lang_pred``, regardless of other languages.

    A language's model compresses text in that language to well below its order-0 entropy, and does
    worse on other text. A text therefore fits if its code length exceeds the order-0 baseline by at
    most ``_SPARE_BITS``.
    """
    if not model.trees:
        return lit(False)
    entropies = [tree.entropy for tree in model.trees.values()]
    entropy_by_lang = map_from_arrays(lit(list(model.trees)), lit(entropies))
    excess = col("bits_per_byte") - try_element_at(entropy_by_lang, col("lang_pred"))
    return coalesce(excess * octet_length("text") <= _SPARE_BITS, lit(False))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the documents that are not held out and predict every document's language."""
    docs = read_corpus(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")
