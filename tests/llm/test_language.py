import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from reachbook.llm.corpus import is_held_out, read_corpus
from reachbook.llm.language import (
    fit_language_model,
    identify_languages,
    run_language_id,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    random_text,
    write_data_dir,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {"north": "th an er in sk ø", "south": "ci ón la os an ñ"}


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(15)
    ]
    return [
        *rows,
        rows[0],
        (None, "zzz"),
        ("north", None),
        ("mute", ""),
        ("south", "\x00\x00\x00\x00"),
    ]


@pytest.fixture(scope="module")
def model(frame, lessons):
    return fit_language_model(
        with_conflicting_columns(frame(LABELLED_SCHEMA, lessons), "gram times depth")
    )


def reference_code_length(lessons, text, order=3):
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusion."""
    counts = defaultdict(Counter)
    for training_text in lessons:
        data = b" " * order + training_text.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = b" " * order + (text or "").encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None, (counts[data[pos - n : pos]] for n in range(order, -1, -1))
        ):
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            bits -= math.log2(byte_counts.get(data[pos], len(byte_counts)) / total)
            if data[pos] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model, lessons):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(random.Random(2), 40, syllables)
            for syllables in SYLLABLES.values()
        ),
    ]
    assert list(model.trees) == list(SYLLABLES)
    for lang, actual in zip(SYLLABLES, model.code_lengths(pa.array(texts)).T):
        training_texts = [text for label, text in lessons if label == lang and text]
        assert actual == pytest.approx(
            [reference_code_length(training_texts, text) for text in texts], rel=1e-9
        )


def test_scores_long_text_without_truncation(model):
    bits_once, bits_twice, bits_long = model.code_lengths(
        pa.array(["thaner ción " * n for n in (1, 2, 300_000)])
    )
    assert bits_long == pytest.approx(
        bits_once + 299_999 * (bits_twice - bits_once), rel=1e-9
    )


def test_pruned_model_respects_max_entries_and_stays_normalized(frame, lessons):
    pruned_model = fit_language_model(
        frame(LABELLED_SCHEMA, lessons), order=6, max_entries=1200
    )
    sizes = [
        len(level.grams)
        for tree in pruned_model.trees.values()
        for level in tree.levels
    ]
    assert 300 < sum(sizes) <= 1200
    for context in (b"thaner", b"    an", b"qqqqqq"):
        ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
        assert np.exp2(
            -pruned_model.trees["north"].code_lengths(ngrams)
        ).sum() == pytest.approx(1)
    with pytest.raises(ValueError, match="2 languages"):
        fit_language_model(frame(LABELLED_SCHEMA, lessons), max_entries=300)


def test_redistributes_unused_entry_budget_from_small_languages(frame, lessons):
    def count_entries(fitted_model, langs):
        return sum(
            len(level.grams)
            for lang in langs
            for level in fitted_model.trees[lang].levels
        )

    rare_language_rows = [(f"stray{n}", "x") for n in range(10)]
    docs_df = frame(LABELLED_SCHEMA, [*lessons, *rare_language_rows])
    full_model = fit_language_model(docs_df, order=6)
    total_entries = count_entries(full_model, full_model.trees)
    assert (
        count_entries(
            fit_language_model(docs_df, 6, max_entries=total_entries), full_model.trees
        )
        == total_entries
    )
    pruned_model = fit_language_model(docs_df, 6, max_entries=total_entries // 2)
    assert (
        total_entries // 4
        < count_entries(pruned_model, SYLLABLES)
        < count_entries(pruned_model, full_model.trees)
        <= total_entries // 2
    )


def test_edge_case_rows(frame, model):
    docs_df = with_conflicting_columns(
        frame(DOCS_SCHEMA, EDGE_CASE_ROWS), "score lang_pred lang"
    )
    predictions = collect_sorted_rows(
        identify_languages(docs_df, model),
        "text",
        "lang_pred",
        "score",
        "bits_per_byte",
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, lang, score, bits_per_byte in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0.5 <= score <= 1 and bits_per_byte > 0
        else:
            assert (lang, score, bits_per_byte) == ("und", 0, None)


def test_breaks_ties_alphabetically(frame):
    tied_model = fit_language_model(
        frame(LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    result_df = identify_languages(frame(DOCS_SCHEMA, [(1, "some")]), tied_model)
    assert_rows(result_df.select("lang_pred", "score"), [("a", 0.5)])


def test_empty_tables(frame, model):
    assert identify_languages(frame(DOCS_SCHEMA, []), model).isEmpty()
    empty_model = fit_language_model(frame(LABELLED_SCHEMA, []))
    assert collect_sorted_rows(
        identify_languages(frame(DOCS_SCHEMA, [(1, "word")]), empty_model), "lang_pred"
    ) == [("und",)]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = read_corpus(spark, sample_dir)
    masked_df = docs_df.withColumn(
        "lang", when(is_held_out(), "leak").otherwise(col("lang"))
    )
    result_df = run_language_id(
        spark, write_data_dir(tmp_path, documents=masked_df)
    ).filter("held_out")
    pairs = collect_sorted_rows(result_df.join(docs_df, "doc_id"), "lang_pred", "lang")
    assert (
        len(pairs) > 200
        and np.mean([predicted == lang for predicted, lang in pairs]) > 0.98
    )
