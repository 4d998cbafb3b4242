"""A generative model of noisy labeling functions (LFs), fitted by expectation maximization.

Each document has a latent label. Given the label, each LF fires with a probability that may also
depend on one other LF. These dependencies are learned as a maximum spanning forest over conditional
mutual information (Friedman, Geiger and Goldszmidt, "Bayesian Network Classifiers", 1997), so that
correlated LFs aren't double-counted. Documents with the same votes are indistinguishable to the
model, so it only needs the count of each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reachbook.llm.logistic import sigmoid

_SMOOTHING = 0.05
# The initial probabilities act as a prior with the weight of this many documents.
_PRIOR_STRENGTH = 50
# Unlabeled documents bias the latent label toward whatever best explains the votes, such as the
# language. Given enough labels in both classes, their weight is capped at a fraction of the labeled
# weight; see Nigam et al., "Text Classification from Labeled and Unlabeled Documents using EM" (2000).
_MIN_KNOWN_LABELS = 5
_UNLABELLED_SHARE = 0.2


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    Attributes:
        prior: the prior probability of each label.
        joint: at ``[label, i, j, a, b]``, the probability that LFs i and j vote a and b.
        parents: the index of the LF that each LF depends on, or its own index if it has no parent.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF fires given the label, indexed by ``[label, lf]``."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1, :])

    @property
    def accuracies(self) -> np.ndarray:
        """For each LF, the probability of the positive label given that it fires."""
        firing_probs = self.prior[:, None] * self.firing_rates
        return firing_probs[1] / firing_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LF votes, controlling for the label."""
        rates = self.firing_rates
        covariance = self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        std = np.sqrt(self.prior @ (rates * (1 - rates)))
        return np.tensordot(self.prior, covariance, 1) / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive label for each row of 0/1 votes."""
        lf_indices = np.arange(len(self.parents))
        tables = self.joint[:, lf_indices, self.parents]
        is_root = (self.parents == lf_indices)[:, None, None]
        cond_probs = np.where(
            is_root, tables.sum(3, keepdims=True), tables / tables.sum(2, keepdims=True)
        )
        log_ratios = np.log(cond_probs[1] / cond_probs[0])[
            lf_indices, votes, votes[:, self.parents]
        ]
        return sigmoid(np.log(self.prior[1] / self.prior[0]) + log_ratios.sum(axis=1))


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return smoothed, weighted counts of LFs i and j voting a and b, at ``[i, j, a, b]``."""
    both = (votes.T * weights) @ votes
    only_i = np.diag(both)[:, None] - both
    only_j = np.diag(both)[None, :] - both
    neither = weights.sum() - both - only_i - only_j
    counts = np.stack([neither, only_j, only_i, both], axis=-1).reshape(
        *both.shape, 2, 2
    )
    return np.maximum(counts, 0) + _SMOOTHING


def _edge_gains(counts: np.ndarray, joint: np.ndarray, only_echoes: bool) -> np.ndarray:
    """Return each edge's log-likelihood gain, optionally only for positively correlated LFs."""
    independent = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
    gain = (counts * np.log(joint / independent)).sum(axis=(0, 3, 4))
    positively_correlated = (
        counts.sum(axis=(3, 4)) * (joint - independent)[..., 1, 1]
    ).sum(axis=0) > 0
    return gain * positively_correlated if only_echoes else gain


def _max_spanning_forest(gain: np.ndarray, min_gain: float) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest, using Prim's algorithm."""
    parents = np.arange(len(gain))
    visited = np.arange(len(gain)) == 0
    while not visited.all():
        frontier_gains = np.where(np.outer(visited, ~visited), gain, -np.inf)
        parent, child = np.unravel_index(frontier_gains.argmax(), gain.shape)
        visited[child] = True
        if gain[parent, child] > min_gain:
            parents[child] = parent
    return parents


def fit_label_model(
    votes: np.ndarray,
    doc_counts: np.ndarray,
    init_probs: np.ndarray,
    is_labeled: np.ndarray,
    n_iter: int = 50,
) -> LabelModel:
    """Estimate the accuracies and dependencies of the labeling functions.

    Args:
        votes: one row of 0/1 votes per pattern.
        doc_counts: the number of documents with each pattern.
        init_probs: the initial probability of the positive label, which breaks label symmetry.
        is_labeled: mask of patterns whose initial probability is a known label and stays fixed.
    """
    soft_labels = init_probs
    has_enough_labels = all(
        doc_counts[is_labeled & (init_probs == label)].sum() >= _MIN_KNOWN_LABELS
        for label in (0, 1)
    )
    if has_enough_labels:
        unlabeled_weight = (
            _UNLABELLED_SHARE
            * doc_counts[is_labeled].sum()
            / max(doc_counts[~is_labeled].sum(), 1)
        )
        doc_counts = np.where(
            is_labeled, doc_counts, doc_counts * min(unlabeled_weight, 1)
        )
    for _ in range(n_iter):
        weights = np.stack([doc_counts * (1 - soft_labels), doc_counts * soft_labels])
        counts = np.stack([_pair_counts(votes, weight) for weight in weights])
        joint = counts / counts.sum(axis=(3, 4), keepdims=True)
        # Without known labels, edges between negatively correlated LFs would explain away the label.
        gain = _edge_gains(counts, joint, only_echoes=not has_enough_labels)
        # Each edge adds two parameters, so its gain must exceed the BIC penalty.
        parents = _max_spanning_forest(gain, np.log(1 + doc_counts.sum()))
        model = LabelModel(
            (weights.sum(axis=1) + 0.5) / (doc_counts.sum() + 1), joint, parents
        )
        prior_weight = np.where(
            is_labeled, 1, _PRIOR_STRENGTH / (_PRIOR_STRENGTH + doc_counts.sum())
        )
        soft_labels = prior_weight * init_probs + (1 - prior_weight) * model.posterior(
            votes
        )
    return model
