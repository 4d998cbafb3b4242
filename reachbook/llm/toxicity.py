"""Score toxicity using weak supervision.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (NIPS 2016).

1. Lexicon and regex voters (labelling functions) vote on every document. If labels are available,
   additional lexicons are mined from them to cover abuse that the predefined lists miss.
2. Spark counts the vote patterns across the corpus. From those counts, a generative label model
   estimates each voter's accuracy and the dependencies between voters.
3. A linear classifier over word stems is trained on the label model's posteriors rather than the
   supplied labels. Scoring uses only this classifier and is a map-only step with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from reachbook.llm.batches import configure_arrow_batch_size
from reachbook.llm.corpus import is_held_out, read_corpus
from reachbook.llm.label_model import LabelModel, fit_label_model
from reachbook.llm.logistic import fit_sparse_logistic, sigmoid
from reachbook.llm.originals import sample_deduplicated
from reachbook.llm.stems import (
    StemCounts,
    StemMatrix,
    count_stems,
    build_stem_matrix,
    iter_text_blocks,
)
from reachbook.llm.voters import DEFAULT_VOTERS, Voter, vote_bitmask, mine_lexicons
from reachbook.operators.sieve import add_bloom_filter_flag
from reachbook.storage.folders import materialize, scratch_scope

THRESHOLD = 0.3

_NO_VOTE_PRIOR = 0.02
_L1_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier's ``bias`` and stem ``weights``, plus the voters and label model used to fit it."""

    bias: float
    weights: dict[str, np.ndarray]
    voters: tuple[Voter, ...]
    label_model: LabelModel


def _features(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute two bounded features from stem counts and text sizes: presence and density."""
    return np.column_stack(
        [np.ones(len(counts)), 4 * counts / (counts + 1 + sizes / 1000)]
    )


def _unpack_votes(votes: np.ndarray, voters: Sequence[Voter]) -> np.ndarray:
    return (votes[:, None] >> np.arange(len(voters)) & 1).astype(np.int8)


def _sample_uncovered_examples(
    docs: DataFrame, labels: DataFrame, voters: Sequence[Voter], limit: int
) -> DataFrame:
    """Sample the labelled texts that no high-confidence voter matches."""
    trusted_mask = sum(
        1 << bit for bit, voter in enumerate(voters) if voter.hunch > 0.5
    )
    label_keys = labels.select(xxhash64(col("doc_id").cast("string")).alias("key"))
    flagged = add_bloom_filter_flag(
        docs, xxhash64(col("doc_id").cast("string")), label_keys, "labelled"
    )
    labelled = (
        flagged.filter("labelled").join(labels, "doc_id").select("text", "target")
    )
    uncovered = labelled.filter(
        vote_bitmask("text", voters).bitwiseAND(trusted_mask) == 0
    )
    return materialize(
        sample_deduplicated(materialize(uncovered, "silent"), limit), "labelled"
    )


def _fit_voters(
    docs: DataFrame, labels: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    doc_votes = docs.select("doc_id", vote_bitmask("text", voters).alias("votes"))
    patterns = (
        doc_votes.join(labels, "doc_id", "left")
        .groupBy("votes", "target")
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("target", "ascending")])
    bitmasks, targets, counts = (column.to_numpy() for column in patterns.columns)
    votes = _unpack_votes(bitmasks, voters)
    is_labelled = ~np.isnan(targets)
    priors = (votes * [voter.hunch for voter in voters]).max(
        axis=1, initial=_NO_VOTE_PRIOR
    )
    return fit_label_model(
        votes, counts, np.where(is_labelled, targets, priors), is_labelled
    )


def _fit_classifier(matrix: StemMatrix) -> tuple[float, dict[str, np.ndarray]]:
    """Fit an L1-regularized logistic regression and return its bias and nonzero stem weights.

    A stem can reduce the loss only if its log-likelihood gradient exceeds the L1 penalty. Such
    stems are added to the active set one page at a time, until none remain.
    """
    # Add one non-toxic example with no stems so the bias is defined even without other examples.
    targets = np.append(matrix.targets, 0)
    sizes = matrix.sizes
    stems = []
    columns = []

    def compute_gains(page: StemCounts) -> np.ndarray:
        residuals = (targets - fitted)[page.rows]
        variances = (fitted * (1 - fitted))[page.rows]
        gains = np.zeros(len(page.stems))
        for values in _features(page.counts, sizes[page.rows]).T:
            gradient = np.maximum(page.sums(values * residuals) - _L1_PENALTY, 0)
            gains = np.maximum(
                gains, gradient**2 / (page.sums(values**2 * variances) + 1)
            )
        return gains

    while True:
        bias, weights, fitted = fit_sparse_logistic(columns, targets, _L1_PENALTY)
        new_stems = matrix.gaining(compute_gains, stems).by_stem()
        if not new_stems:
            stem_weights = zip(stems, weights.reshape(-1, 2))
            return bias, {stem: pair for stem, pair in stem_weights if pair.any()}
        stems += new_stems
        for rows, counts in new_stems.values():
            columns += [(rows, values) for values in _features(counts, sizes[rows]).T]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs``, with optional ``labels`` joined on ``doc_id``.

    Null text is treated as empty. Labels that contain nulls or match no document are ignored, and
    conflicting labels resolve to ``toxic`` = 1. With no documents, the model flags nothing as toxic.

    Args:
        max_examples: maximum sample size, both for lexicon mining (labelled documents) and for
            classifier training. Sampling is hash-based, each group of near-duplicates counts
            once, and all stems in the samples are considered.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    labels = docs.limit(0).withColumn("toxic", lit(0)) if labels is None else labels
    configure_arrow_batch_size(spark)
    with scratch_scope(spark):
        valid_labels = labels.selectExpr(
            "doc_id", "double(double(toxic) > 0) AS target"
        ).dropna()
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.max("target").alias("target")),
            "labels",
        )
        uncovered = _sample_uncovered_examples(docs, doc_labels, voters, max_examples)
        voters = (*voters, *mine_lexicons(build_stem_matrix(uncovered)))
        label_model = _fit_voters(docs, doc_labels, voters)

        @arrow_udf("double")
        def posterior(votes: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(_unpack_votes(votes.to_numpy(), voters))
            )

        soft_labelled = docs.withColumn(
            "target", posterior(vote_bitmask("text", voters))
        )
        examples = materialize(
            sample_deduplicated(soft_labelled, max_examples), "examples"
        )
        bias, weights = _fit_classifier(build_stem_matrix(examples))
    return ToxicityModel(bias, weights, voters, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability, computed from the full ``text`` and no other column.

    Null and empty texts get the model's lowest score. All rows and columns are preserved, except
    that an existing ``score`` column is overwritten.
    """
    stems = pa.array(list(model.weights), pa.string())
    bias = model.bias
    weights = np.reshape(list(model.weights.values()), (-1, 2))

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.full(len(texts), bias)
        for start, block in iter_text_blocks(texts):
            _, rows, stem_ids, counts = count_stems(block, stems)
            features = _features(
                counts, pc.binary_length(block).fill_null(0).to_numpy()[rows]
            )
            np.add.at(logits, start + rows, (weights[stem_ids] * features).sum(axis=1))
        return pa.array(sigmoid(logits))

    return docs.withColumn("score", score("text"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the documents and labels outside the holdout set, then score every document."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_toxicity_model(
        docs.filter(~is_held_out()), labels.filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
