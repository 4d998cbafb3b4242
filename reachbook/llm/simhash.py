"""Group near-duplicates by SimHash, matching fingerprints with meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``radius`` share a variant halfway between them. Each
distinct fingerprint therefore emits all its variants within half the radius, and the variant is
used as the shuffle key. Only nearby fingerprints can emit a given variant, so the rows per key are
bounded by the size of one Hamming ball. This avoids hot keys no matter how many duplicates or
near-duplicates a text has.

An odd radius has no exact midpoint, so one side must flip an extra bit. When an odd number of bits
differ, the majority fall in one half of the 64-bit word, and the two fingerprints have opposite
parity. It is therefore sufficient to extend even-parity fingerprints within their low half and
odd-parity ones within their high half. At radius 3, this reduces the variants from 2,081 to 561
without missing any pair.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from reachbook.llm.corpus import ASCII_SPACE, read_corpus, text_hash, words
from reachbook.operators.components import connected_components
from reachbook.operators.skew import lookup_join
from reachbook.session import get_shuffle_partitions
from reachbook.storage.folders import materialize

# Beyond this radius a fingerprint has tens of thousands of variants.
MAX_RADIUS = 5

_BITS = 64
_HALF = _BITS // 2
_INNER_VARIANTS_PER_TASK = 500_000


def fingerprint_documents(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the text's shingles, including duplicates. A text with
    fewer than ``shingle_size`` words is a single shingle. Texts that are null or contain no words
    have fingerprint zero.
    """
    if shingle_size < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_size}")
    terms = ", ".join(f"get(words, i + {offset})" for offset in range(shingle_size))
    shingles_df = (
        docs.select("doc_id", text_hash(), words("text", ASCII_SPACE).alias("words"))
        .withColumn("row_no", monotonically_increasing_id())
        .withColumn(
            "i",
            expr(f"explode(sequence(0, greatest(size(words) - {shingle_size}, 0)))"),
        )
        .withColumn(
            "hash", expr(f"if(size(words) = 0, 0, xxhash64(concat_ws(' ', {terms})))")
        )
    )
    # Each sum packs two bit counters, one per 32-bit half. A row's shingles are contiguous, so
    # they are aggregated map-side before the shuffle.
    bit_exprs = []
    for bit in range(_HALF):
        packed_counts = f"sum(shiftright(hash, {bit}) & {1 << _HALF | 1})"
        low = f"{packed_counts} & {(1 << _HALF) - 1}"
        high = f"shiftright({packed_counts}, {_HALF})"
        for position, count in ((bit, low), (bit + _HALF, high)):
            bit_exprs.append(f"shiftleft(bigint(2 * ({count}) > count(*)), {position})")
    fingerprint = expr(" | ".join(bit_exprs)).alias("fingerprint")
    return (
        shingles_df.groupBy("row_no", "doc_id", "text_hash")
        .agg(fingerprint)
        .drop("row_no")
    )


def _bit_flip_masks(positions: Iterable[int], n_flips: int) -> list[int]:
    return [sum(1 << bit for bit in bits) for bits in combinations(positions, n_flips)]


def _mask_array(masks: list[int]) -> Column:
    signed = [mask - (mask >> (_BITS - 1) << _BITS) for mask in masks]
    return expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _explode_variants(
    fingerprints: DataFrame, masks: Column, n_partitions: int
) -> DataFrame:
    """Explode each fingerprint into its variants, repartitioned by ``variant``.

    The mask is shuffled instead of the variant, as it is mostly zeros and compresses far better.
    """
    variant = expr("fingerprint ^ mask")
    masks_df = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return masks_df.repartition(n_partitions, variant).select(
        "fingerprint", variant.alias("variant")
    )


def link_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return (``low``, ``high``) edges between fingerprints within Hamming distance ``radius``.

    ``fingerprints`` must be materialized and deduplicated. Fingerprints that share a variant are
    not linked pairwise. Each is linked to a hub: the smallest fingerprint within half the radius of
    that variant. The hub is within ``radius`` of all of them, so the connected components are the
    same as with all pairs.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS}, not {radius}")
    half_radius = radius // 2
    ball_masks = [
        mask
        for n in range(half_radius + 1)
        for mask in _bit_flip_masks(range(_BITS), n)
    ]
    even_masks, odd_masks = (
        _mask_array(
            ball_masks + (_bit_flip_masks(half, half_radius + 1) if radius % 2 else [])
        )
        for half in (range(_HALF), range(_HALF, _BITS))
    )
    min_partitions = fingerprints.count() * len(ball_masks) // _INNER_VARIANTS_PER_TASK
    n_partitions = max(
        get_shuffle_partitions(fingerprints.sparkSession), min_partitions
    )
    n_mappers = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism, min_partitions // 4
    )
    input_df = fingerprints.select("fingerprint").repartition(n_mappers)
    inner_variants_df = _explode_variants(
        input_df, _mask_array(ball_masks), n_partitions
    )
    hubs_df = inner_variants_df.groupBy("variant").agg(
        F.min("fingerprint").alias("hub")
    )
    masks = when(bit_count("fingerprint") % 2 == 0, even_masks).otherwise(odd_masks)
    joined_df = _explode_variants(input_df, masks, n_partitions).join(
        hubs_df.hint("shuffle_hash"), "variant"
    )
    pairs_df = joined_df.filter("hub != fingerprint").selectExpr(
        "least(hub, fingerprint) AS low", "greatest(hub, fingerprint) AS high"
    )
    return pairs_df.distinct().filter(f"bit_count(low ^ high) <= {radius}")


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns one row per input row, including duplicates, and ignores columns other than ``doc_id``
    and ``text``. Texts that are null or contain no words have fingerprint zero, which is linked
    like any other. Null ids sort last, so ``component_id`` is null only if all the group's ids are.

    Returns:
        The columns of :func:`fingerprint_documents`, plus ``component_id`` (the group's lowest
        ``doc_id``), ``group_size``, and ``kept``, which flags the group's canonical record: that
        ``doc_id``, with ties broken by ``text_hash``.
    """
    hashes_df = materialize(fingerprint_documents(docs, shingle_size), "simhashes")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = hashes_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("rows")
    )
    distinct_df = materialize(distinct_df, "distinct-simhashes")
    roots_df = connected_components(link_fingerprints(distinct_df, radius)).toDF(
        "fingerprint", "root"
    )
    nodes_df = distinct_df.join(roots_df, "fingerprint", "left")
    nodes_df = materialize(
        nodes_df.withColumn("root", coalesce("root", "fingerprint")), "roots"
    )
    canonical_df = nodes_df.groupBy("root").agg(
        F.min("best").alias("leader"), F.sum("rows").alias("group_size")
    )
    groups_df = lookup_join(
        nodes_df.select("fingerprint", "root"), canonical_df, ["root"], "fingerprint"
    )
    indexed_df = hashes_df.withColumn("row_no", col("_metadata.row_index"))
    return lookup_join(indexed_df, groups_df, ["fingerprint"], "row_no").select(
        *hashes_df.columns,
        col("leader.doc_id").alias("component_id"),
        "group_size",
        sort_key.eqNullSafe(col("leader")).alias("kept"),
    )


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    return group_near_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "group_size",
        "kept",
    )
