import random

import pytest

import corpus_pipeline
from reachbook.llm.corpus import DOCUMENT_COLUMNS
from reachbook.llm.pieces import Vocabulary, decode_pieces
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import random_text, write_data_dir, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
STAGES = dict(corpus_pipeline.STAGES)

RNG = random.Random(1)
ITEM = random_text(RNG, 30)
LONG = random_text(RNG, 30_000)
CLEAN_DOCS = [(n, random_text(RNG, 80), "en", "web", None) for n in range(20)]
REPEATED_DOC = (20, random_text(RNG, 80), "en", "web", 1)
NULL_ID_DOC = (None, random_text(RNG, 80), None, None, None)
DUPLICATE_ID_DOC = (3, random_text(RNG, 80), "en", "mail", 2)
ORIGINAL = (21, LONG, "en", "web", 3)
NEAR_COPY = (22, f"{LONG} more", "en", "web", 4)
EXACT_DUPLICATE_DOCS = [
    (23, CLEAN_DOCS[5][1].replace(" ", "\n "), "en", "web", 5),
    (None, CLEAN_DOCS[6][1], "en", "web", 6),
]
CONTAMINATED_DOC = (4, f"{random_text(RNG, 40)} {ITEM.upper()}", "en", "web", 7)
BLANK = (30, "", "en", "web", 0)
NULL = (31, None, "en", "web", 0)
DIGITS_ONLY_DOC = (32, "1 2 3", "en", "web", 5)
RETAINED_DOCS = [*CLEAN_DOCS, REPEATED_DOC, NULL_ID_DOC, DUPLICATE_ID_DOC, ORIGINAL]
INPUT_DOCS = [
    *RETAINED_DOCS,
    REPEATED_DOC,
    NEAR_COPY,
    *EXACT_DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    BLANK,
    NULL,
    DIGITS_ONLY_DOC,
]
DROPPED_BY_STAGE = {
    "language_id": [BLANK, NULL, DIGITS_ONLY_DOC],
    "exact_dedup": [REPEATED_DOC, *EXACT_DUPLICATE_DOCS, NULL],
    "simhash_dedup": [REPEATED_DOC, *EXACT_DUPLICATE_DOCS, NULL, NEAR_COPY],
    "decontamination": [CONTAMINATED_DOC],
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    benchmark_df = frame("item_id bigint, text string", [(1, ITEM), (2, None)])
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"),
        documents=frame(DOCUMENTS_SCHEMA, INPUT_DOCS),
        benchmark=benchmark_df,
    )


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_stage_drops_only_expected_documents(spark, frame, folder, no_broadcast, name):
    docs_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, INPUT_DOCS),
        "score kept text_hash _suspect _word _id rows",
    )
    result_df = STAGES[name](spark, docs_df, folder)
    expected = list(INPUT_DOCS)
    for row in DROPPED_BY_STAGE[name]:
        expected.remove(row)
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert_rows(result_df, expected)


def test_drops_gibberish_and_unknown_languages(spark, frame, folder):
    rng = random.Random(2)
    # The gibberish and foreign-language texts are synthetic.
    alphabets = "q x z j k w v", "ci ón la os an ñ", "да не по ко"
    unknown_lang_docs = [
        (40 + n, random_text(rng, 80, alphabet), None, "web", 0)
        for n, alphabet in enumerate(alphabets)
    ]
    known_lang_docs = [
        (50 + n, random_text(rng, n), None, "web", 0) for n in (1, 2, 5, 500)
    ]
    docs_df = frame(
        DOCUMENTS_SCHEMA, [*CLEAN_DOCS, *unknown_lang_docs, *known_lang_docs]
    )
    assert_rows(
        STAGES["language_id"](spark, docs_df, folder), [*CLEAN_DOCS, *known_lang_docs]
    )


def test_output_tokens_decode_to_retained_documents(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded_df = tokens_df.select("doc_id", decode_pieces("piece_ids", Vocabulary()))
    assert_rows(decoded_df, [row[:2] for row in RETAINED_DOCS])


def test_resumes_after_completed_stage(spark, frame, folder, tmp_path):
    expected_docs = [*CLEAN_DOCS[:3], REPEATED_DOC, REPEATED_DOC, DIGITS_ONLY_DOC]
    frame(DOCUMENTS_SCHEMA, [*expected_docs, CONTAMINATED_DOC]).write.parquet(
        str(tmp_path / "simhash_dedup")
    )
    tokens_df = corpus_pipeline.run(spark, folder, str(tmp_path), after="simhash_dedup")
    assert_rows(tokens_df.select("doc_id"), [row[:1] for row in expected_docs])


def test_resume_rejects_incomplete_or_unknown_stage(spark, folder, tmp_path):
    (tmp_path / "exact_dedup").mkdir()
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, folder, str(tmp_path), after="exact_dedup")
    with pytest.raises(ValueError, match="The stages are"):
        corpus_pipeline.run(spark, folder, str(tmp_path), after="dedup")


def test_empty_tables(spark, frame, tmp_path):
    tables = {
        "documents": frame(DOCUMENTS_SCHEMA, []),
        "benchmark": frame("item_id bigint, text string", []),
    }
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_data_dir(tmp_path, **tables))
        )
        == []
    )
