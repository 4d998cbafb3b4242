"""Extract word-prefix features from text and search for those that predict a target.

A stem is a lowercase word, or the first 3 to 10 characters of a longer word followed by ``+``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from reachbook.llm.batches import (
    BLOCK_BYTES,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    slice_by_size,
)
from reachbook.llm.corpus import ASCII_SEPARATORS
from reachbook.llm.logistic import SparseColumn
from reachbook.storage.folders import materialize

_STEM_LENGTHS = range(3, 11)
_COLUMNS_SCHEMA = "stem string, rows array<int>, counts array<int>"
_STEMS_PER_PAGE = 1_000
_PREFIX_BUCKETS = 256
_SEPARATOR_TABLE = np.array(
    [32 if chr(n) in ASCII_SEPARATORS else n for n in range(256)], np.uint8
)


class StemCounts(NamedTuple):
    """Sparse stem ``counts`` in COO format, by text index (``rows``) and stem index (``found``)."""

    stems: pa.Array
    rows: np.ndarray
    found: np.ndarray
    counts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which must align with ``counts``, per stem."""
        return np.bincount(self.found, values, len(self.stems))

    def by_stem(self) -> dict[str, SparseColumn]:
        """Map each stem to its row indices and counts."""
        ends = np.cumsum(np.bincount(self.found, minlength=len(self.stems)))
        groups = zip(
            self.stems.to_pylist(),
            np.split(np.argsort(self.found, kind="stable"), ends),
        )
        return {
            stem: (self.rows[indices], self.counts[indices]) for stem, indices in groups
        }


@dataclass(frozen=True)
class StemMatrix:
    """A sparse document-term matrix of stem counts, with each example's target and size in bytes.

    ``columns`` is a materialized table of ``stem``, ``rows`` and ``counts``, searched in Spark.
    """

    targets: np.ndarray
    sizes: np.ndarray
    columns: DataFrame

    def gaining(
        self, gain_fn: Callable[[StemCounts], np.ndarray], exclude: Collection[str] = ()
    ) -> StemCounts:
        """Return the next page of stems with positive gain, highest first, skipping ``exclude``.

        Every call scores all stems, so an empty page means that no remaining stem has positive
        gain. Stems with identical counts in every text are deduplicated to the most specific one.
        """
        excluded = pa.array(list(exclude), pa.string())

        def score_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in slice_by_size(batch, pc.list_value_length(batch["rows"])):
                    gain = gain_fn(_unnest(block))
                    is_excluded = pc.is_in(block["stem"], excluded)
                    fields = [
                        block["stem"],
                        block["digest"],
                        pa.array(gain),
                        is_excluded,
                    ]
                    scored = pa.record_batch(
                        fields, ["stem", "digest", "gain", "known"]
                    )
                    yield scored.filter(gain > 0)

        hashed = self.columns.withColumn("digest", xxhash64("rows", "counts"))
        distinct = (
            hashed.mapInArrow(
                score_stems, "stem string, digest bigint, gain double, known boolean"
            )
            .groupBy("digest")
            .agg(
                expr(
                    "max(struct(round(gain, 6) AS gain, length(stem), stem, known)) AS rank"
                )
            )
        )
        best = (
            distinct.filter("NOT rank.known")
            .orderBy(desc("rank"))
            .limit(_STEMS_PER_PAGE)
        )
        top_stems = best.selectExpr(
            "rank.gain", "length(rank.stem) AS length", "rank.stem"
        )
        page = self.columns.join(broadcast(top_stems), "stem").toArrow()
        return _unnest(
            page.sort_by([(name, "descending") for name in top_stems.columns])
        )


def _unnest(columns: pa.Table | pa.RecordBatch) -> StemCounts:
    rows, counts = (
        pc.list_flatten(columns[name]).to_numpy() for name in ("rows", "counts")
    )
    stem_ids = np.repeat(
        np.arange(len(columns)), pc.list_value_length(columns["rows"]).to_numpy()
    )
    return StemCounts(columns["stem"], rows, stem_ids, counts)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace ASCII separators with spaces. Nulls become empty strings."""
    data, offsets = from_binary_array(
        pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary())
    )
    return to_binary_array(_SEPARATOR_TABLE[data], offsets).view(pa.large_string())


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, block)`` for slices of a few megabytes each."""
    for block in slice_by_size(texts, pc.binary_length(texts), 8 * BLOCK_BYTES):
        yield block.offset - texts.offset, block


def count_stems(texts: pa.Array, stems: pa.Array | None = None) -> StemCounts:
    """Count occurrences of ``stems`` in each text. Defaults to all stems present."""
    tokens = pc.ascii_split_whitespace(normalize_texts(texts))
    words = tokens.flatten().dictionary_encode()
    rows = tokens.value_parent_indices().to_numpy()
    word_ids = words.indices.to_numpy()
    vocab = words.dictionary.cast(pa.string())
    word_lengths = pc.utf8_length(vocab).to_numpy()
    eligible_ids = [
        np.flatnonzero(word_lengths > length) for length in (0, *_STEM_LENGTHS)
    ]
    prefixes = [
        pc.utf8_slice_codeunits(vocab.take(ids), 0, n)
        for ids, n in zip(eligible_ids[1:], _STEM_LENGTHS)
    ]
    prefix_stems = pc.binary_join_element_wise(pa.concat_arrays(prefixes), "", "+")
    candidates = pa.concat_arrays([vocab.take(eligible_ids[0]), prefix_stems])
    stems = candidates.unique() if stems is None else stems
    stem_lookup = np.full((len(vocab), len(eligible_ids)), -1, np.int32)
    slots = np.repeat(np.arange(len(eligible_ids)), [len(ids) for ids in eligible_ids])
    stem_lookup[np.concatenate(eligible_ids), slots] = pc.index_in(
        candidates, stems
    ).fill_null(-1)
    matched = np.flatnonzero((stem_lookup >= 0).any(axis=1)[word_ids])
    stem_ids = stem_lookup[word_ids[matched]]
    keys, counts = np.unique(
        (rows[matched, None] << 32 | stem_ids)[stem_ids >= 0], return_counts=True
    )
    return StemCounts(stems, keys >> 32, keys & 0xFFFFFFFF, counts)


def _bucket_words_by_prefix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each text's words by prefix, so that every stem belongs to a single bucket.

    Shuffling words moves far less data than shuffling their stems would.
    """
    for batch in batches:
        for start, texts in iter_text_blocks(batch["text"]):
            tokens = pc.ascii_split_whitespace(normalize_texts(texts))
            words = tokens.flatten().cast(pa.string())
            text_ids = tokens.value_parent_indices()
            prefixes = pc.utf8_slice_codeunits(
                words, 0, _STEM_LENGTHS[0]
            ).dictionary_encode()
            hashes = map(zlib.crc32, prefixes.dictionary.cast(pa.binary()).to_pylist())
            word_buckets = (np.fromiter(hashes, np.int64) % _PREFIX_BUCKETS)[
                prefixes.indices.to_numpy()
            ]
            order = np.argsort(word_buckets, kind="stable")
            keys, parts = _group_sorted(
                (word_buckets << 32 | text_ids.to_numpy())[order], words.take(order)
            )
            buckets, rows = _group_sorted(
                keys >> 32, batch["row"].take(start + (keys & 0xFFFFFFFF))
            )
            _, parts = _group_sorted(keys >> 32, pc.binary_join(parts, " "))
            yield pa.record_batch({"shelf": buckets, "rows": rows, "parts": parts})


def _group_sorted(keys: np.ndarray, values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Group ``values`` by presorted ``keys``, returning the distinct keys and a list per key."""
    distinct, lengths = np.unique(keys, return_counts=True)
    return distinct, pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _build_bucket_columns(shelf: pa.Table) -> pa.Table:
    parts = pa.table({name: pc.list_flatten(shelf[name]) for name in ("rows", "parts")})
    parts = parts.sort_by("rows")
    stems, rows, stem_ids, counts = count_stems(parts["parts"].combine_chunks())
    order = np.argsort(stem_ids, kind="stable")
    _, rows = _group_sorted(
        stem_ids[order], pa.array(parts["rows"].to_numpy()[rows[order]])
    )
    _, counts = _group_sorted(stem_ids[order], pa.array(counts[order], pa.int32()))
    return pa.table({"stem": stems, "rows": rows, "counts": counts})


def build_stem_matrix(examples: DataFrame) -> StemMatrix:
    """Build the stem matrix from a materialized sample of ``row``, ``text`` and ``target``."""
    metadata = examples.selectExpr(
        "row", "target", "zeroifnull(octet_length(text)) AS size"
    )
    metadata = metadata.toArrow().sort_by("row")
    bucketed = examples.select("row", "text").mapInArrow(
        _bucket_words_by_prefix, "shelf bigint, rows array<int>, parts array<string>"
    )
    columns = materialize(
        bucketed.groupBy("shelf").applyInArrow(_build_bucket_columns, _COLUMNS_SCHEMA),
        "stems",
    )
    return StemMatrix(
        metadata["target"].to_numpy(), metadata["size"].to_numpy(), columns
    )
