"""Test fuzzy name matching against brute-force pairwise comparison. All names are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from reachbook.quality.staff_names import (
    generate_candidate_pairs,
    cluster_staff_names,
    fuzzy_match_staff_names,
)
from tests.awkward import NAMES
from tests.compare import assert_rows, collect_sorted_rows

LETTERS = "abé\N{GRINNING FACE}"


def distance(left: str, right: str) -> int:
    """Return the edit distance of the normalized names, or 3 if their lengths differ by over 2."""
    left, right = ("".join(name.lower().split()) for name in (left, right))
    if abs(len(left) - len(right)) > 2:
        return 3
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def names():
    """Return owner names of every length class, and caller names up to three random edits away."""
    rng = random.Random(11)
    lengths = [1, 2, 3, 5, 8, 20, 38, 39, 40, 41, 42, 43, 47, 70, 130]
    owners = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
    callers = []
    for name in owners * 14:
        for _ in range(rng.choice([1, 2, 2, 2, 3])):
            pos = rng.choice(
                [0, len(name), rng.randint(0, len(name)), rng.randint(0, len(name))]
            )
            inserted, num_deleted = rng.choice(
                [(rng.choice(LETTERS), 0), (rng.choice(LETTERS), 1), ("", 1)]
            )
            name = name[:pos] + inserted + name[pos + num_deleted :]
        callers.append(name)
    return owners + NAMES[::3], callers + NAMES


@pytest.fixture(scope="module")
def tables(frame, names):
    queue = frame(
        "acct_num string, associate string", [("1", name) for name in names[0]]
    )
    return queue, frame("agent string", [(name,) for name in names[1]])


def test_fuzzy_matches_equal_brute_force_results(names, tables):
    owners = set(filter(None, names[0]))
    call_counts = Counter(filter(None, names[1]))
    expected = []
    for caller in call_counts.keys() - owners:
        edit_distance, owner = min((distance(caller, owner), owner) for owner in owners)
        if edit_distance <= 2:
            expected.append((caller, owner, edit_distance, call_counts[caller]))
    assert_rows(fuzzy_match_staff_names(*tables), expected)


def make_similar_names(count):
    """Generate names with a long common prefix, and a misspelled variant of each."""
    rng = random.Random(count)
    owners = [
        "collectionsdesk" * 4 + "".join(rng.choices("abcdefghijklmnop", k=8))
        for _ in range(count)
    ]
    edit_positions = [(rng.randrange(60), rng.randrange(60, 68)) for _ in owners]
    return owners, [
        f"{name[:a]}{name[a + 1 : b]}z{name[b:]}"
        for name, (a, b) in zip(owners, edit_positions)
    ]


def test_candidate_pairs_grow_subquadratically_with_long_common_prefix(frame):
    pair_counts = []
    for count in (400, 800):
        owners, callers = make_similar_names(count)
        name_dfs = [
            frame("form string", [(name,) for name in name_list])
            for name_list in (callers, owners)
        ]
        pairs = set(collect_sorted_rows(generate_candidate_pairs(*name_dfs)))
        assert pairs >= set(zip(callers, owners))
        pair_counts.append(len(pairs))
    assert pair_counts[1] < 2.5 * pair_counts[0] and pair_counts[1] < 3 * 800


def test_roster_excludes_owners_without_accounts(frame):
    queue = frame("acct_num string, associate string", [("", "Ann"), ("1", "Anna")])
    matches = fuzzy_match_staff_names(queue, frame("agent string", [("Ann",)]))
    assert_rows(matches, [("Ann", "Anna", 1, 1)])


def test_identity_clusters(names, tables, no_broadcast):
    name_counts = Counter(filter(None, names[0] + names[1]))
    clusters = {name: {name} for name in name_counts}
    for left, right in combinations(name_counts, 2):
        if clusters[left] is not clusters[right] and distance(left, right) <= 1:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (
            name,
            min(cluster, key=lambda member: (-name_counts[member], member)),
            name_counts[name],
            len(cluster),
        )
        for name, cluster in clusters.items()
    ]
    assert_rows(cluster_staff_names(*tables), expected)
