"""Tokenize raw documents for training after language filtering, deduplication and decontamination.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last return only the columns of ``documents``. Every stage accepts nulls, duplicate rows and
empty tables; see each stage's docstring for how they are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reachbook.llm.corpus import DOCUMENT_COLUMNS, is_held_out, read_corpus
from reachbook.llm.decontamination import find_contamination
from reachbook.llm.exact_dedup import group_exact_duplicates
from reachbook.llm.filtering import drop_listed_documents, apply_dedup_decisions
from reachbook.llm.language import (
    UNDETERMINED,
    fit_language_model,
    fits_language,
    identify_languages,
)
from reachbook.llm.pieces import Vocabulary, tokenize_documents
from reachbook.llm.simhash import group_near_duplicates
from reachbook.storage.folders import (
    escape_glob,
    materialize,
    require_paths,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, match no language, or match ambiguously.

    The model is trained on these documents' ``lang`` labels, so all rows are dropped if none is
    labelled. An individual label may be null or wrong, and duplicate rows are preserved. Gibberish
    can pass if it is very short, or if it has a ``lang`` and so becomes part of the training data.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs, model)
    is_confident = f"lang_pred != '{UNDETERMINED}' AND score >= {MIN_LANGUAGE_SCORE}"
    return predictions.filter(expr(is_confident) & fits_language(model)).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest ``doc_id``.

    Null text is treated as an empty string, and null ids sort last.
    """
    return apply_dedup_decisions(
        docs.select(*DOCUMENT_COLUMNS), group_exact_duplicates(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group, keeping the row with the lowest ``doc_id``.

    Texts that are null or contain no words form one group, and null ids sort last.
    """
    return apply_dedup_decisions(
        docs.select(*DOCUMENT_COLUMNS), group_near_duplicates(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text shares an n-gram with ``benchmark``, keeping all other rows."""
    overlaps = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    contaminated = materialize(
        overlaps.filter("n_hit > 0").select("doc_id", "text_hash").distinct(), "leaks"
    )
    return drop_listed_documents(docs.select(*DOCUMENT_COLUMNS), contaminated)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled token ids, verified by decoding. Null text yields null ids."""
    return tokenize_documents(docs, Vocabulary())


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Apply all stages to ``documents``, writing each one's result to ``<output>/<stage>``.

    Args:
        after: a stage that a previous run completed in ``output``. The pipeline resumes from its
            result; use this to continue an interrupted run, or to apply a new benchmark.

    Raises:
        ValueError: if ``after`` is not a stage name.
        FileNotFoundError: if that stage's output is missing or incomplete.
    """
    output = output or create_scratch_folder(spark, "corpus")
    stage_names = [name for name, _ in STAGES]
    if after is None:
        docs = read_corpus(spark, sf_dir)
        remaining_stages = STAGES
    elif after in stage_names:
        require_paths(spark, f"{output}/{after}/_SUCCESS")
        docs = spark.read.parquet(escape_glob(f"{output}/{after}"))
        remaining_stages = STAGES[stage_names.index(after) + 1 :]
    else:
        raise ValueError(f"The stages are {', '.join(stage_names)}, not {after}")
    for name, stage in remaining_stages:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
