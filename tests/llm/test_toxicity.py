"""Toxicity classifier tests. All toxic text in this file is synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import when

from reachbook.llm.corpus import is_held_out, read_corpus
from reachbook.llm.label_model import fit_label_model
from reachbook.llm.originals import sample_deduplicated
from reachbook.llm.stems import count_stems
from reachbook.llm.toxicity import (
    THRESHOLD,
    fit_toxicity_model,
    run_toxicity,
    score_toxicity,
)
from reachbook.llm.voters import DEFAULT_VOTERS, vote_bitmask, make_lexicon_voter
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    write_data_dir,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
KNOWN_TOXIC_TERMS = ["IDIOT!!", "moron", "loser", "worthless", "scum", "shut up"]
UNSEEN_TOXIC_TERMS = ["zorgul", "zorgith", "zorgap", "zorgomo"]


def corpus(seed, toxic_terms):
    rng = random.Random(seed)
    for doc_id in range(600):
        words = random_text(rng, rng.randint(20, 120)).split()
        words += (
            rng.choices(toxic_terms, k=rng.randint(2, 4)) if doc_id % 6 == 0 else []
        )
        rng.shuffle(words)
        yield doc_id, " ".join(words)


def accuracy(frame, model, toxic_terms):
    scores = collect_sorted_rows(
        score_toxicity(frame(DOCS_SCHEMA, list(corpus(9, toxic_terms))), model),
        "doc_id",
        "score",
    )
    return np.mean(
        [(score >= THRESHOLD) == (doc_id % 6 == 0) for doc_id, score in scores]
    )


@pytest.fixture(scope="module")
def model(frame):
    docs_df = frame(DOCS_SCHEMA, [*corpus(1, KNOWN_TOXIC_TERMS), *EDGE_CASE_ROWS])
    return fit_toxicity_model(
        with_conflicting_columns(docs_df, "votes target toxic key")
    )


def test_label_model_learns_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(60_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.1, 0.3, 0.15], [0.7, 0.6, 0.8, 0.3, 0.6]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = fit_label_model(
        patterns, counts, patterns.mean(axis=1), np.zeros(len(counts), bool), 300
    )
    assert label_model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.03
    )
    assert label_model.parents[5] == 4 and label_model.correlations[4, 5] > 0.8
    assert abs(label_model.correlations[0, 1]) < 0.05
    assert label_model.posterior(np.array([[0, 0, 0, 0, 1, 1]])) < 0.1


def test_classifier_learns_from_weak_supervision_only(frame, model):
    assert (
        model.voters == DEFAULT_VOTERS
        and accuracy(frame, model, KNOWN_TOXIC_TERMS) > 0.98
    )


def test_learns_out_of_lexicon_terms_from_few_labels(frame, no_broadcast):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(150)]
    labels += [(None, 1), (200, None), (6, 0), (6, 1), (10**6, 1), (900, 0), (951, 0)]
    docs_df = frame(DOCS_SCHEMA, [*corpus(2, UNSEEN_TOXIC_TERMS), *EDGE_CASE_ROWS])
    fitted_model = fit_toxicity_model(
        docs_df,
        with_conflicting_columns(frame(LABELS_SCHEMA, labels), "text target"),
        max_examples=500,
    )
    assert (
        "zorg+" in fitted_model.weights
        and accuracy(frame, fitted_model, UNSEEN_TOXIC_TERMS) > 0.98
    )


def generate_near_duplicates(rng, text, count):
    for _ in range(count):
        words = text.split()
        words[rng.randrange(len(words))] = random_text(rng, 2)
        yield " ".join(words)


def test_stays_accurate_when_a_third_of_rows_are_toxic_near_duplicates(frame):
    rng = random.Random(3)
    toxic_text = (
        f"{random_text(rng, 1500, 'ba ku mi po sy vu ga le fo wi')} vermin vile trash"
    )
    near_duplicates = list(
        enumerate(generate_near_duplicates(rng, toxic_text, 300), 1000)
    )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    docs_df = frame(DOCS_SCHEMA, [*corpus(2, UNSEEN_TOXIC_TERMS), *near_duplicates])
    fitted_model = fit_toxicity_model(docs_df, frame(LABELS_SCHEMA, labels))
    assert accuracy(frame, fitted_model, UNSEEN_TOXIC_TERMS) > 0.98
    scores = collect_sorted_rows(
        score_toxicity(frame(DOCS_SCHEMA, near_duplicates), fitted_model), "score"
    )
    assert np.mean([score >= THRESHOLD for (score,) in scores]) > 0.98


def test_learns_weights_for_over_a_thousand_toxic_terms(frame):
    rng = random.Random(4)
    terms = [chr(0x4E00 + n) for n in range(1100)]
    texts = [f"{term} {random_text(rng, 3)} {term}" for term in terms for _ in range(2)]
    texts += [random_text(rng, 5) for _ in range(12_000)]
    labels_df = frame(
        LABELS_SCHEMA, [(n, int(n < 2 * len(terms))) for n in range(len(texts))]
    )
    docs_df = frame(DOCS_SCHEMA, list(enumerate(texts)))
    assert set(terms) <= set(
        fit_toxicity_model(
            docs_df, labels_df, [make_lexicon_voter("terms", terms)]
        ).weights
    )


def test_sample_keeps_one_near_duplicate_per_label(frame):
    rng = random.Random(5)
    near_duplicates = list(generate_near_duplicates(rng, random_text(rng, 100), 2000))
    unique_texts = [random_text(rng, 50) for _ in range(60)]
    rows = [
        (text, float(n % 2)) for n, text in enumerate([*near_duplicates, *unique_texts])
    ]
    sample = sample_deduplicated(
        frame("text string, target double", rows), 40
    ).collect()
    assert sorted(example.row for example in sample) == list(range(40))
    assert sorted(
        example.target for example in sample if example.text in near_duplicates
    ) == [0, 1]


def test_scores_edge_case_rows_without_truncating_text(frame, model):
    long_text = "qq " * 500_000
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text + "moron loser scum " * 2000),
    ]
    scores = collect_sorted_rows(
        score_toxicity(
            with_conflicting_columns(frame(DOCS_SCHEMA, rows), "score"), model
        ),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= THRESHOLD] == [2]


def test_empty_tables(frame, model):
    assert score_toxicity(frame(DOCS_SCHEMA, []), model).collect() == []
    empty_model = fit_toxicity_model(frame(DOCS_SCHEMA, []), frame(LABELS_SCHEMA, []))
    scored_df = score_toxicity(
        frame(DOCS_SCHEMA, [(1, "moron"), (2, None)]), empty_model
    )
    assert scored_df.filter(f"score >= {THRESHOLD}").isEmpty()


def test_lexicons_match_words_phrases_and_prefixes(frame):
    voters = [
        make_lexicon_voter("a", ["ab", "c d"]),
        make_lexicon_voter("b", ["ab*"]),
        make_lexicon_voter("c", ["ab+"]),
    ]
    voters.append(make_lexicon_voter("d", ["ab", "é+"], times=2))
    cases = [
        ("AB", 3),
        ("abc", 6),
        ("cab", 0),
        ("c-d!", 1),
        ("ab ab", 11),
        ("Él,éa", 8),
        (None, 0),
    ]
    df = frame("text string, votes bigint", cases)
    assert_rows(df.select("text", vote_bitmask("text", voters)), cases)


def test_count_stems_counts_words_and_proper_prefixes():
    stems, row_indices, stem_indices, counts = count_stems(
        pa.array([" Éclat, écl éclat", None, "a"])
    )
    actual = set(zip(row_indices, stems.take(stem_indices).to_pylist(), counts))
    assert actual == {
        (0, "éclat", 2),
        (0, "écl", 1),
        (0, "écl+", 2),
        (0, "écla+", 2),
        (2, "a", 1),
    }


def test_query_is_accurate_and_does_not_leak_held_out_labels(
    spark, sample_dir, tmp_path
):
    docs_df = read_corpus(spark, sample_dir)
    labels_df = read_corpus(spark, sample_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out(), 1 - labels_df.toxic).otherwise(labels_df.toxic)
    )
    result_df = run_toxicity(spark, sample_dir)
    assert_rows(
        run_toxicity(
            spark,
            write_data_dir(
                tmp_path, documents=docs_df.repartition(3), labels=flipped_labels_df
            ),
        ),
        result_df,
    )
    pairs = collect_sorted_rows(
        result_df.filter("held_out").join(labels_df, "doc_id"), "predicted", "toxic"
    )
    assert np.mean([predicted == label for predicted, label in pairs]) > 0.93
