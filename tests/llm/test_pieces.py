import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from reachbook.llm import pieces
from reachbook.llm.pieces import (
    Vocabulary,
    decode_pieces,
    encode_pieces,
    run_sampled_pieces,
    tokenize_documents,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model_path())


def enumerate_segmentations(text, piece_to_id):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in piece_to_id:
            yield from (
                (piece_to_id[text[:end]], *rest)
                for rest in enumerate_segmentations(text[end:], piece_to_id)
            )


def encode_locally(texts, vocabulary):
    """Encode in the test process, since Spark workers do not see monkeypatched size constants."""
    keys = pa.array(range(len(texts)), pa.int64())
    return pieces._sample_segmentations(
        pa.array(texts), keys, vocabulary, vocabulary.weights(0.5)
    )


def test_tokenization_round_trips_losslessly(frame, vocabulary, library):
    rng = random.Random(1)
    code_points = [
        *range(0x300),
        *range(0x2570, 0x2590),
        *range(0x4E00, 0x4E80),
        0x1F600,
        0x10FFFF,
    ]
    texts = [
        "".join(map(chr, rng.choices(code_points, k=rng.randint(1, 200))))
        for _ in range(200)
    ]
    texts += [
        "  lead",
        "trail  ",
        "▁ ▁▁a",
        "<s></s><unk><0x41>",
        " " * 999,
        "a" * 5000,
        "=" * 3000,
    ]
    docs = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, random_text(rng, 450_000), "x" * 70_000]),
    ]
    result_df = tokenize_documents(
        with_conflicting_columns(frame(DOCS_SCHEMA, docs), "piece_ids lossless"),
        vocabulary,
    )
    rows = collect_sorted_rows(result_df)
    assert all(lossless and n == len(ids or []) for _, ids, n, lossless in rows)
    decoded = [
        (doc_id, None if ids is None else library.decode(ids))
        for doc_id, ids, _, _ in rows
    ]
    assert_rows(decoded, docs)


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_samples_follow_lattice_distribution(spark, vocabulary, library, alpha):
    piece_to_id = {library.id_to_piece(n): n for n in range(len(library))}
    paths = list(enumerate_segmentations("▁there▁é", piece_to_id))
    weights = np.exp([alpha * vocabulary.log_probs[list(path)].sum() for path in paths])
    samples_df = spark.range(40_000).select(
        encode_pieces(lit("there é"), "id", vocabulary, alpha)
    )
    counts = Counter(tuple(path) for (path,) in collect_sorted_rows(samples_df))
    assert len(paths) > 20 and counts.keys() <= set(paths)
    expected = 40_000 * weights / weights.sum()
    assert all(
        abs(counts[path] - n) < 5 * np.sqrt(n) + 2 for path, n in zip(paths, expected)
    )


def test_sampling_depends_only_on_key_and_seed(frame, vocabulary):
    docs_df = frame(
        DOCS_SCHEMA, [(n, random_text(random.Random(n // 2), 300)) for n in range(40)]
    )
    baseline = dict(
        collect_sorted_rows(
            tokenize_documents(docs_df.coalesce(1), vocabulary), "doc_id", "piece_ids"
        )
    )
    repartitioned_df = tokenize_documents(docs_df.repartition(7), vocabulary)
    assert (
        dict(collect_sorted_rows(repartitioned_df, "doc_id", "piece_ids")) == baseline
    )
    assert (
        dict(
            collect_sorted_rows(
                docs_df.select("doc_id", encode_pieces("text", "doc_id", vocabulary))
            )
        )
        == baseline
    )
    reseeded_rows = collect_sorted_rows(
        tokenize_documents(docs_df, vocabulary, seed=1), "doc_id", "piece_ids"
    )
    assert baseline[0] != baseline[1] and all(
        ids != baseline[doc_id] for doc_id, ids in reseeded_rows
    )


@pytest.mark.parametrize("size", ["BLOCK_BYTES", "_SEGMENT_BYTES"])
def test_sampling_is_independent_of_chunk_size(vocabulary, monkeypatch, size):
    rng = random.Random(2)
    texts = [char * n for char in "= a─" for n in (49, 50, 51, 100, 101, 777)]
    texts += [
        random_text(rng, 200),
        random_text(rng, 400).replace(" ", ""),
        f"one {'-' * 500} two",
        "",
        None,
    ]
    expected = encode_locally(texts, vocabulary)
    monkeypatch.setattr(pieces, size, 50)
    assert encode_locally(texts, vocabulary) == expected


def test_lattice_memory_is_bounded_for_long_character_runs(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "_SEGMENT_BYTES", 500)
    encode_locally([" " * 100], vocabulary)
    tracemalloc.start()
    try:
        encode_locally([" " * 20_000], vocabulary)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 100 * 20_000


def test_byte_fallback_is_not_used_for_known_characters(spark, vocabulary, library):
    samples_df = spark.range(200).select(
        encode_pieces(lit("é中 ß"), "id", vocabulary, alpha=0)
    )
    assert not any(
        library.is_byte(n) for (ids,) in collect_sorted_rows(samples_df) for n in ids
    )


def test_decode_handles_special_and_invalid_ids(frame, vocabulary, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    cases = [
        ([1, word_id, 2], "word"),
        ([0, None, -1, 10**6], "�" * 4),
        ([lead_byte_id], "�"),
    ]
    cases_df = frame("ids array<int>, text string", [*cases, (None, None), ([], "")])
    assert_rows(cases_df.select("ids", decode_pieces("ids", vocabulary)), cases_df)


def test_empty_table(frame, vocabulary):
    assert tokenize_documents(frame(DOCS_SCHEMA, []), vocabulary).collect() == []


def test_query_is_lossless(spark, small_dir):
    assert collect_sorted_rows(
        run_sampled_pieces(spark, small_dir).groupBy("lossless").count()
    ) == [(True, 200)]
