"""Sample training data with near-duplicates removed.

Texts are near-duplicates if their three-word shingles have a Jaccard similarity of at least 0.5, as
estimated by MinHash. This is looser than corpus deduplication could afford, since a text skipped
here is simply replaced by another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from reachbook.llm.stems import normalize_texts, iter_text_blocks

_SHINGLE, _HASHES, _BANDS = 3, 64, 16
_MULTIPLIERS = np.random.RandomState(0).randint(
    0, 2**64, _HASHES, np.uint64
) | np.uint64(1)
_FIRST_KEY, _LAST_KEY = -(2**63), 2**63 - 1


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Compute MinHash signatures over word shingles: one row per text, one column per hash."""
    tokenized = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(normalize_texts(texts))
    )
    words = tokenized.flatten().dictionary_encode()
    rows = tokenized.value_parent_indices().to_numpy()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(zlib.crc32, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    shingles = hashes.copy()
    for offset in range(1, _SHINGLE):
        shingles *= _MULTIPLIERS[offset]
        shingles[:-offset] += hashes[offset:] * (rows[offset:] == rows[:-offset])
    nonempty_rows, starts = np.unique(rows, return_index=True)
    signatures = np.zeros((len(texts), _HASHES), np.uint32)
    for column, multiplier in enumerate(_MULTIPLIERS):
        signatures[nonempty_rows, column] = (
            np.minimum.reduceat(shingles * multiplier, starts) >> 16
        )
    return signatures


class _MinHashIndex:
    """Keys and MinHash signatures of the texts sampled so far, indexed by LSH band."""

    def __init__(self) -> None:
        self.keys: list[int] = []
        self.signatures = bytearray()
        self.holders: dict[bytes, list[int]] = {}

    @staticmethod
    def _bands(signature: bytes, label: bool) -> list[bytes]:
        width = len(signature) // _BANDS
        return [
            bytes([label]) + signature[i * width : (i + 1) * width]
            for i in range(_BANDS)
        ]

    def is_new(self, signature: bytes, label: bool) -> bool:
        candidate_idx = [
            i
            for band in self._bands(signature, label)
            for i in self.holders.get(band, ())
        ]
        if not candidate_idx:
            return True
        candidates = np.frombuffer(self.signatures, np.uint32).reshape(-1, _HASHES)[
            candidate_idx
        ]
        return (
            2 * (candidates == np.frombuffer(signature, np.uint32)).sum(axis=1).max()
            < _HASHES
        )

    def add(self, key: int, signature: bytes, label: bool) -> None:
        for band in self._bands(signature, label):
            self.holders.setdefault(band, []).append(len(self.keys))
        self.keys.append(key)
        self.signatures += signature


def sample_deduplicated(examples: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of ``text`` and ``target``, with a zero-based ``row`` number.

    Up to ``limit`` texts are selected in hash order, skipping near-duplicates of those already
    selected. Near-duplicates whose targets fall on opposite sides of 0.5 are both kept, since their
    differences are a useful training signal.
    """
    keyed = examples.selectExpr("xxhash64(text) AS key", "text", "target")
    index = _MinHashIndex()

    def drop_near_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in iter_text_blocks(batch["text"]):
                block = batch.drop_columns("text").slice(start, len(texts))
                signatures = [
                    signature.tobytes() for signature in _minhash_signatures(texts)
                ]
                is_new = list(
                    map(index.is_new, signatures, block["verdict"].to_pylist())
                )
                yield block.append_column("signature", pa.array(signatures)).filter(
                    np.array(is_new)
                )

    # Widen the key range until the sample is full. Executors drop near-duplicates of sampled texts.
    page_size, start_key = 2 * limit, _FIRST_KEY
    width = 2**63 * 3 * limit // max(examples.count(), 1)
    while len(index.keys) < limit and start_key <= _LAST_KEY:
        end_key = min(start_key + width, _LAST_KEY)
        candidates = keyed.filter(col("key").between(start_key, end_key))
        with_signatures = candidates.selectExpr(
            "key", "target >= 0.5 AS verdict", "text"
        ).mapInArrow(
            drop_near_duplicates, "key bigint, verdict boolean, signature binary"
        )
        page = with_signatures.groupBy("key", "signature").agg(F.max("verdict"))
        page = page.orderBy("key").take(page_size)
        for key, signature, label in page:
            if len(index.keys) < limit and index.is_new(bytes(signature), label):
                index.add(key, bytes(signature), label)
        start_key = (page[-1].key if len(page) == page_size else end_key) + 1
        width = 2 * width
    keys = np.array(index.keys, np.int64)
    row_numbers = pa.table({"key": keys, "row": np.arange(len(keys), dtype=np.int32)})
    candidates = keyed.filter(col("key") <= max(index.keys, default=_FIRST_KEY))
    sampled = candidates.join(
        broadcast(examples.sparkSession.createDataFrame(row_numbers)), "key"
    )
    return sampled.groupBy("row", "text").agg(F.max("target").alias("target"))
