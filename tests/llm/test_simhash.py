import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reachbook.llm.simhash import (
    fingerprint_documents,
    group_near_duplicates,
    link_fingerprints,
    run_simhash_dedup,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    ascii_lower,
    random_text,
    write_data_dir,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def simhash(text, shingle_size=3):
    words = ascii_lower(text).encode().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius]


@pytest.mark.parametrize("radius", range(6))
def test_connected_components_match_brute_force(frame, radius):
    rng, fingerprints = random.Random(radius), {0, -1, -(2**63)}
    for n_flips in list(range(1, 8)) * 12:
        value = rng.getrandbits(64)
        fingerprints |= {
            to_signed_int64(value),
            to_signed_int64(
                value ^ sum(1 << n for n in rng.sample(range(64), n_flips))
            ),
        }
    edges = collect_sorted_rows(
        link_fingerprints(
            frame(
                "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
            ),
            radius,
        )
    )
    assert len(set(edges)) == len(edges) and all(
        distance(*edge) <= radius for edge in edges
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_detects_three_bit_differences_at_any_position(frame):
    rng, pairs = random.Random(7), []
    for bit_positions in combinations([0, 1, 15, 30, 31, 32, 33, 47, 62, 63], 3):
        for value in (rng.getrandbits(64) for _ in range(4)):
            pairs.append(
                tuple(
                    sorted(
                        map(
                            to_signed_int64,
                            (value, value ^ sum(1 << n for n in bit_positions)),
                        )
                    )
                )
            )
    fingerprints_df = frame(
        "fingerprint bigint", [(value,) for pair in pairs for value in pair]
    )
    assert_rows(link_fingerprints(fingerprints_df), pairs)


def test_connects_dense_cluster_without_emitting_all_pairs(frame):
    fingerprints = list(range(1024))
    edges = collect_sorted_rows(
        link_fingerprints(
            frame(
                "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
            )
        )
    )
    assert find_connected_components(fingerprints, edges)[fingerprints[0]] == set(
        fingerprints
    )
    assert len(edges) < len(find_pairs_within_radius(fingerprints, 3)) / 2


def test_query_matches_brute_force(spark, frame, tmp_path, no_broadcast):
    rng, docs = random.Random(1), list(EDGE_CASE_ROWS)
    for _ in range(6):
        words = random_text(rng, 500).split()
        for step in range(12):
            words[rng.randrange(500)] = "Edited"
            docs.append(
                (
                    rng.randrange(1000, 10**9),
                    "\n".join(words) if step % 2 else " ".join(words),
                )
            )
    docs += [(n, "a text that a third of all rows have") for n in range(50)]
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    expected = []
    assert max(map(len, components.values())) > 3
    for doc_id, fingerprint in doc_fingerprints:
        members = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        min_id = min((member for member in members if member is not None), default=None)
        expected.append(
            (doc_id, f"{fingerprint:016x}", min_id, len(members), doc_id == min_id)
        )
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, docs), "words fingerprint root row_no kept hash i"
    )
    assert_rows(
        run_simhash_dedup(spark, write_data_dir(tmp_path, documents=docs_df)), expected
    )


@pytest.mark.parametrize("shingle", [1, 5])
def test_fingerprints_cover_very_long_texts(frame, shingle):
    docs = [
        (1, random_text(random.Random(4), 150_000)),
        (2, "same " * 70_000),
        (3, "two words"),
    ]
    result_df = fingerprint_documents(frame(DOCS_SCHEMA, docs), shingle).drop(
        "text_hash"
    )
    assert_rows(
        result_df, [(n, to_signed_int64(simhash(text, shingle))) for n, text in docs]
    )


def test_empty_table(frame):
    assert group_near_duplicates(frame(DOCS_SCHEMA, [])).isEmpty()
