"""Encode texts as sampled SentencePiece segmentations, and decode them losslessly.

The possible segmentations of a text form a lattice, which is sampled by forward filtering and
backward sampling: the forward pass sums the path weights at each position, and the backward pass
samples one path in proportion to its weight. See Kudo, "Subword Regularization" (ACL 2018). Each
random number is a hash of the row's key and a position in its text, so the output is deterministic
across partitionings and task retries.

Neither encoding nor decoding requires a shuffle. Texts are split into independent units wherever
two adjacent bytes never occur together in a piece. Within a batch of texts, the forward pass runs
once per distinct unit, and the backward pass is vectorized over all occurrences. Very long units
are processed in segments, which bounds the lattice size without changing the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from reachbook.llm.batches import (
    BLOCK_BYTES,
    batch_by_size,
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    configure_arrow_batch_size,
    slice_by_size,
    iter_utf8_bytes,
)
from reachbook.llm.corpus import read_corpus

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Large enough that byte fallback is sampled only where no regular piece fits.
_BYTE_PENALTY = 1000.0
_SEGMENT_BYTES = 1 << 15
# The increment and multipliers of the SplitMix64 generator.
_STEP, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def default_model_path() -> str:
    """Return the default model's path under the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, indexed for matching.

    Unigram scores are already log probabilities. BPE models only rank their pieces, so the ranks
    are converted to probabilities using Zipf's law. The model's normalization is skipped because
    it can be lossy. The model file is read on the driver and is not needed on executors.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or default_model_path()
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        pieces = {
            model.id_to_piece(n).replace(_SPACE_MARK, " ").encode(): n for n in ids
        }
        scores = np.array([model.get_score(n) for n in ids])
        if np.all(scores == np.round(scores)):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        self.log_probs = np.full(len(model), np.nan)
        self.log_probs[ids] = scores
        byte_pieces = {bytes([byte]): n for byte, n in enumerate(byte_ids)}
        self.unknown_id = model.unk_id()
        id_to_bytes = {n: piece for piece, n in [*byte_pieces.items(), *pieces.items()]}
        id_to_bytes[self.unknown_id] = "\N{REPLACEMENT CHARACTER}".encode()
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(len(model))], pa.binary()
        )
        self.suffix_levels = _build_suffix_trie(byte_pieces | pieces)
        self.adjoin = np.zeros(1 << 16, bool)
        self.adjoin[
            [a << 8 | b for piece in pieces for a, b in zip(piece, piece[1:])]
        ] = True

    def weights(self, alpha: float) -> np.ndarray:
        """Return each piece's log weight in the lattice."""
        if not 0 <= alpha < np.inf:
            raise ValueError(f"alpha must be finite and not negative, not {alpha}")
        scaled = alpha * self.log_probs
        return np.nan_to_num(scaled, nan=np.nanmin(scaled) - _BYTE_PENALTY)


def _build_suffix_trie(pieces: dict[bytes, int]) -> list[tuple[pd.Index, np.ndarray]]:
    """Build one trie level per suffix length, mapping (parent state, byte) to a piece id or -1."""
    levels, parent_states = [], {b"": 0}
    for length in range(1, max(map(len, pieces)) + 1):
        suffixes = sorted({piece[-length:] for piece in pieces if len(piece) >= length})
        keys = pd.Index(
            [parent_states[suffix[1:]] << 8 | suffix[0] for suffix in suffixes]
        )
        levels.append(
            (keys, np.array([pieces.get(suffix, -1) for suffix in suffixes], np.int32))
        )
        parent_states = {suffix: state for state, suffix in enumerate(suffixes)}
    return levels


def _uniform(counters: np.ndarray) -> np.ndarray:
    mixed = (counters ^ (counters >> np.uint64(30))) * _MIX_1
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_2
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class _Lattice:
    """Forward-filtered lattices for a batch of units, with a node after each byte and start at -1.

    Nodes are sorted by depth within their unit and edges by target node, so each step of the
    forward pass reads one contiguous slice of each array. A single unit can resume an earlier
    lattice, in which case ``carryover`` holds the forward log weights of its first nodes.
    """

    def __init__(
        self,
        units: pa.Array,
        vocabulary: Vocabulary,
        weights: np.ndarray,
        carryover: Sequence[float] = (),
    ) -> None:
        data, offsets = from_binary_array(units)
        depth = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
        node_to_byte = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        byte_to_node = np.empty_like(node_to_byte)
        byte_to_node[node_to_byte] = np.arange(len(data))
        edges = []
        ends = node_to_byte
        state = np.zeros_like(node_to_byte)
        for length, (keys, piece_ids) in enumerate(vocabulary.suffix_levels, 1):
            state = keys.get_indexer(state << 8 | data[ends - (length - 1)])
            in_trie = state >= 0
            has_prefix = depth[ends] > length
            matches = np.flatnonzero(in_trie & (piece_ids[state] >= 0))
            source = np.where(
                has_prefix[matches], byte_to_node[ends[matches] - length], -1
            )
            lengths = np.full(len(matches), length, np.uint16)
            edges.append(
                (
                    byte_to_node[ends[matches]],
                    source,
                    piece_ids[state[matches]],
                    lengths,
                )
            )
            extendable = np.flatnonzero(in_trie & has_prefix)
            ends, state = ends[extendable], state[extendable]
        target, *columns = map(np.concatenate, zip(*reversed(edges)))
        by_target = np.argsort(target, kind="stable")
        self.source, self.piece, self.length = (column[by_target] for column in columns)
        self.first_edge = lengths_to_offsets(np.bincount(target))
        self.last_node = byte_to_node[offsets[1:] - 1]
        depth_offsets = np.cumsum(np.bincount(depth))[len(carryover) :]
        self.reaching, self.share = self._filter(
            weights[self.piece], depth_offsets, carryover
        )

    def _filter(
        self, scores: np.ndarray, depth_offsets: np.ndarray, carryover: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's forward log weight and each edge's probability given its target.

        The last edge into each node is set to infinity so that it absorbs any remaining mass.
        """
        log_forward = np.zeros(len(self.first_edge))
        log_forward[: len(carryover)] = carryover
        scores[: self.first_edge[len(carryover)]] = -np.inf
        for start, stop in zip(depth_offsets, depth_offsets[1:]):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            scores[edges] += log_forward[self.source[edges]]
            group_starts = self.first_edge[start:stop] - edges.start
            log_forward[start:stop] = np.logaddexp.reduceat(scores[edges], group_starts)
        edge_probs = np.exp(
            scores - np.repeat(log_forward[:-1], np.diff(self.first_edge))
        )
        edge_probs[self.first_edge[1:] - 1] = np.inf
        return log_forward[:-1], edge_probs

    def draw(
        self, node: np.ndarray, ends: np.ndarray, streams: np.ndarray
    ) -> np.ndarray:
        """Sample an incoming edge per node, using ``ends`` as positions in the random streams."""
        edge = self.first_edge[node]
        residual = _uniform(streams + ends.view(np.uint64) * _STEP) - self.share[edge]
        pending = np.flatnonzero(residual >= 0)
        while len(pending):
            edge[pending] += 1
            residual[pending] -= self.share[edge[pending]]
            pending = pending[residual[pending] >= 0]
        return edge


class _SampledPaths:
    """Paths sampled over ``data``. ``ending_at`` holds the piece id ending at each byte, or -1."""

    def __init__(
        self, data: np.ndarray, vocabulary: Vocabulary, weights: np.ndarray
    ) -> None:
        self.data = data
        self.vocabulary = vocabulary
        self.weights = weights
        self.ending_at = np.full(len(data), -1, np.int32)

    def sample(self, boundaries: np.ndarray, streams: np.ndarray) -> np.ndarray:
        """Sample a path for each unit delimited by ``boundaries`` and return ``ending_at``."""
        units = to_binary_array(self.data, boundaries)
        ends = boundaries[1:]
        is_short = np.diff(boundaries) <= _SEGMENT_BYTES
        if not is_short.all():
            for unit in np.flatnonzero(~is_short):
                self._in_segments(boundaries[unit], ends[unit], streams[unit])
            units = units.filter(is_short)
            ends = ends[is_short]
            streams = streams[is_short]
        if len(units):
            self._side_by_side(units.dictionary_encode(), ends, streams)
        return self.ending_at

    def _side_by_side(
        self, units: pa.Array, ends: np.ndarray, streams: np.ndarray
    ) -> None:
        lattice = _Lattice(units.dictionary, self.vocabulary, self.weights)
        node = lattice.last_node[units.indices.to_numpy()]
        while len(node):
            edge = lattice.draw(node, ends, streams)
            self.ending_at[ends - 1] = lattice.piece[edge]
            node = lattice.source[edge]
            ends = ends - lattice.length[edge]
            active = np.flatnonzero(node >= 0)
            node = node[active]
            ends = ends[active]
            streams = streams[active]

    def _in_segments(self, start: int, end: int, stream: np.uint64) -> None:
        """Sample a long unit, checkpointing forward weights only at segment boundaries.

        Each segment's lattice is recomputed during the backward pass.
        """

        def build_lattice(offset: int, stop: int, carryover: list[float]) -> _Lattice:
            unit = to_binary_array(self.data, np.array([offset - len(carryover), stop]))
            return _Lattice(unit, self.vocabulary, self.weights, carryover)

        max_piece_length = len(self.vocabulary.suffix_levels)
        checkpoints = [(start, [])]
        for stop in range(start + _SEGMENT_BYTES, end, _SEGMENT_BYTES):
            offset, carryover = checkpoints[-1]
            log_forward = build_lattice(offset, stop, carryover).reaching
            checkpoints.append((stop, log_forward[-max_piece_length:].tolist()))
        for offset, carryover in reversed(checkpoints):
            lattice = build_lattice(offset, end, carryover)
            positions = np.arange(end - offset)
            edge = lattice.draw(
                len(carryover) + positions, offset + 1 + positions, stream
            )
            piece = lattice.piece[edge].tolist()
            length = lattice.length[edge].tolist()
            while end > offset:
                self.ending_at[end - 1] = piece[end - 1 - offset]
                end -= length[end - 1 - offset]


def _iter_text_chunks(
    texts: pa.Array, can_merge: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (row, offset, bytes) chunks of each space-prefixed text, split at unit boundaries."""
    for row, text in enumerate(iter_utf8_bytes(texts)):
        text, start = text and b" " + text, 0
        while start < len(text):
            stop = start + BLOCK_BYTES
            while stop < len(text) and can_merge[text[stop - 1] << 8 | text[stop]]:
                stop += 1
            yield row, start, text[start:stop]
            start = stop


def _sample_segmentations(
    texts: pa.Array, keys: pa.Array, vocabulary: Vocabulary, weights: np.ndarray
) -> pa.Array:
    seeds = keys.to_numpy().view(np.uint64)
    ids = [np.empty(0, np.int32)]
    counts = np.zeros(len(texts), np.int64)
    for batch in batch_by_size(
        _iter_text_chunks(texts, vocabulary.adjoin), lambda chunk: len(chunk[2])
    ):
        rows, starts, chunks = map(list, zip(*batch))
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        data = np.frombuffer(b"".join(chunks), np.uint8)
        is_boundary = np.pad(
            ~vocabulary.adjoin[data[:-1].astype(np.intp) << 8 | data[1:]], 1
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        # Offset the random streams so that batch positions map to positions in each row's text.
        streams = seeds[rows] + (starts - offsets[:-1]).view(np.uint64) * _STEP
        streams = np.repeat(streams, np.diff(np.searchsorted(boundaries, offsets)))
        ending_at = _SampledPaths(data, vocabulary, weights).sample(boundaries, streams)
        positions = np.flatnonzero(ending_at >= 0)
        ids.append(ending_at[positions])
        np.add.at(counts, rows, np.diff(np.searchsorted(positions, offsets)))
    list_offsets = pa.array(lengths_to_offsets(counts), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, np.concatenate(ids), mask=texts.is_null()
    )


def _decode_ids(id_lists: pa.Array, piece_bytes: pa.Array, unknown_id: int) -> pa.Array:
    """Decode each list of ids to bytes and strip the leading space added during encoding."""
    flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(piece_bytes)), flat_ids, unknown_id
    )
    offsets = pa.array(
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0)), pa.int32()
    )
    pieces = pa.ListArray.from_arrays(
        offsets, piece_bytes.take(flat_ids), mask=id_lists.is_null()
    )
    return pc.replace_substring_regex(pc.binary_join(pieces, b""), "^ ", "")


def encode_pieces(
    text: Column | str,
    key: Column | str,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
) -> Column:
    """Encode text as piece ids, sampling segmentations in proportion to ``probability ** alpha``.

    Null text returns null, and empty text an empty array. Rows with the same text and key
    (including a null key) get the same ids. Out-of-vocabulary characters, such as a literal U+2581,
    use byte fallback.

    Args:
        alpha: smoothing exponent. 0 samples uniformly; high values approach the most likely
            segmentation.
        seed: random seed. Change it to resample every row, e.g. for a new epoch.
    """
    weights = vocabulary.weights(alpha)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return _sample_segmentations(texts, keys, vocabulary, weights)

    return encode(text, xxhash64(lit(seed), key))


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, exactly inverting :func:`encode_pieces`. Null input returns null.

    Control ids are skipped. Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    piece_bytes = vocabulary.spellings
    unknown_id = vocabulary.unknown_id

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(id_lists, pc.list_value_length(id_lists))
        return pa.concat_arrays(
            [_decode_ids(chunk, piece_bytes, unknown_id) for chunk in chunks]
        )

    return make_valid_utf8(decode(ids).cast("string"))


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``lossless`` flag.

    The ids match :func:`encode_pieces` with ``doc_id`` as the key. Each batch is decoded in the
    same task to verify the round trip. Returns one row per input row, including duplicates, and
    ignores other columns. A null text has null ids and 0 pieces, and counts as lossless.
    """
    weights = vocabulary.weights(alpha)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch, pc.binary_length(batch["text"])):
                ids = _sample_segmentations(
                    chunk["text"], chunk["key"], vocabulary, weights
                )
                decoded = _decode_ids(ids, vocabulary.spellings, vocabulary.unknown_id)
                columns = {
                    "doc_id": chunk["doc_id"],
                    "piece_ids": ids,
                    "n_pieces": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                    "lossless": pc.equal(
                        decoded, chunk["text"].cast(pa.binary())
                    ).fill_null(True),
                }
                yield pa.record_batch(columns)

    configure_arrow_batch_size(docs.sparkSession)
    keyed_df = docs.select("doc_id", "text", xxhash64(lit(seed), "doc_id").alias("key"))
    id_ddl = keyed_df.select("doc_id").schema.toDDL()
    schema = f"{id_ddl}, piece_ids array<int>, n_pieces bigint, lossless boolean"
    return keyed_df.mapInArrow(tokenize, schema)


def run_sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into sampled piece ids and verify each document's round trip."""
    return tokenize_documents(read_corpus(spark, data_dir), Vocabulary())
