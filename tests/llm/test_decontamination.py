import random

import pytest

from reachbook.llm.corpus import read_corpus
from reachbook.llm.decontamination import (
    DECONTAMINATION_SQL,
    find_contamination,
    run_decontamination,
)
from tests.compare import assert_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    reference_tokenize,
    random_text,
    run_duckdb_query,
    write_data_dir,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(docs, items, span):
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = (
            reference_tokenize(text),
            set(),
            set(),
        )
        for item_id, item in (
            (item_id, reference_tokenize(item)) for item_id, item in items
        ):
            width = min(span, len(item))
            windows = (
                [item[i : i + width] for i in range(len(item) - width + 1)]
                if item
                else []
            )
            for start in range(len(words)):
                if words[start : start + width] in windows:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.update([] if item_id is None else [str(item_id)])
        starts = sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        ends = sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        )
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), spans


def make_overlapping_tables():
    """Generate documents and items from a three-word vocabulary to force hash ties and overlaps."""
    rng = random.Random(1)
    docs = [
        (n, " ".join(rng.choices("aaB,", k=rng.randint(0, 90)))) for n in range(120)
    ]
    lengths = [4, 5, 6, 7, 8, 9, 10, 11, 25, 40]
    items = [
        (n, " ".join(rng.choices("ab", k=length)))
        for n, length in enumerate(lengths, 5)
    ]
    items += [
        (1, None),
        (2, "?!"),
        (3, "TWO"),
        (None, "no id"),
        *[(4, "said twice")] * 2,
    ]
    return docs + EDGE_CASE_ROWS, items + [
        (20, "école école İ"),
        (21, "École École İ"),
        (22, "a " * 30),
    ]


@pytest.mark.parametrize(("span", "gram"), [(10, 5), (6, 1), (3, 3)])
def test_matches_brute_force(frame, no_broadcast, span, gram):
    docs, items = make_overlapping_tables()
    column_names = "words grams width row_no fingerprint n_hit text_hash i"
    tables = with_conflicting_columns(
        frame(DOCS_SCHEMA, docs), column_names
    ), with_conflicting_columns(frame(ITEMS_SCHEMA, items), column_names)
    result_df = find_contamination(*tables, span, gram).drop("text_hash")
    assert_rows(result_df, brute_force_contamination(docs, items, span))


def test_detects_passage_at_end_of_long_text_and_ignores_nine_word_overlap(frame):
    item_words = random_text(random.Random(2), 30, "qu ix oz ul").split()
    text = " ".join(
        [*item_words[:9], random_text(random.Random(3), 400_000), *item_words[12:22]]
    )
    (row,) = find_contamination(
        frame(DOCS_SCHEMA, [(1, text)]),
        frame(ITEMS_SCHEMA, [(7, " ".join(item_words))]),
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (400_019, 10, ["7"])
    assert row.spans == [(400_009, 400_019)]


def test_empty_tables(frame):
    assert find_contamination(
        frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, "a b")])
    ).isEmpty()
    result_df = find_contamination(
        frame(DOCS_SCHEMA, [(1, "a b")]), frame(ITEMS_SCHEMA, [])
    )
    assert_rows(result_df.drop("text_hash"), [(1, 2, 0, [], [])])


def test_rejects_kgram_longer_than_span(frame):
    with pytest.raises(ValueError, match="k-gram"):
        find_contamination(
            frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, []), span=4, gram=5
        )


@pytest.mark.parametrize("odd", [True, False])
def test_query_matches_reference_sql(spark, frame, tmp_path, small_dir, odd):
    docs, items = make_overlapping_tables()
    tables = {
        "documents": frame(DOCS_SCHEMA, docs),
        "benchmark": frame(ITEMS_SCHEMA, items),
    }
    input_dir = write_data_dir(tmp_path, **tables) if odd else small_dir
    expected = run_duckdb_query(
        DECONTAMINATION_SQL,
        **{name: read_corpus(spark, input_dir, name) for name in tables},
    )
    assert any(contaminated for *_, contaminated in expected)
    assert_rows(run_decontamination(spark, input_dir), expected)
