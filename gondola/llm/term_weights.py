"""Sparse logistic regression on sets of terms, with every term as a candidate feature.

An adaptive elastic net keeps most weights at zero, so the model stays small without a predefined vocabulary.
It is fitted by cyclic coordinate descent (Genkin, Lewis and Madigan, 2007).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from gondola.llm.arrays import Lists, is_run_start

_MAX_STEP_SIZE = 0.5
# Convergence tolerance: stop when a sweep reduces the loss by less than this per document.
_MIN_GAIN = 1e-4


class TermWeights(NamedTuple):
    """A sparse logistic model: the ``terms`` with non-zero ``weights``, and the ``intercept``."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, using zero for unknown terms."""
        return np.append(self.weights, 0.0)[pd.Index(self.terms).get_indexer(terms)]

    def log_odds(self, documents: Lists) -> np.ndarray:
        """Compute the log-odds of each document from its set of terms."""
        return (
            Lists(self.of(documents.values), documents.offsets).sums(float)
            + self.intercept
        )

    def rescaled(self, slope: float, shift: float) -> "TermWeights":
        """Return a model whose log-odds are multiplied by ``slope`` and offset by ``shift``."""
        return TermWeights(
            self.terms, slope * self.weights, slope * self.intercept + shift
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_term_weights(
    documents: Lists,
    targets: np.ndarray,
    prior: float,
    l2_penalty: float,
    warm_start: TermWeights | None = None,
) -> TermWeights:
    """Fit term weights on ``documents``, which are sets of 32-bit hashes. The intercept is shrunk towards ``prior``."""
    terms, postings = _build_inverted_index(documents)
    l1_penalties = _compute_l1_penalties(postings, targets)
    warm_start = warm_start or TermWeights(terms[:0], np.zeros(0), prior)
    weights, intercept, log_odds = (
        warm_start.of(terms),
        warm_start.intercept,
        warm_start.log_odds(documents),
    )

    def update_coordinate(
        rows: np.ndarray | slice, weight: float, l1_penalty: float
    ) -> tuple[float, float]:
        """Apply one descent step to the log-odds of ``rows``. Return the step and its guaranteed loss reduction."""
        current = log_odds[rows]
        gradient = (sigmoid(current) - targets[rows]).sum() + l2_penalty * weight
        # Use the maximum curvature within the trust region so that the step cannot overshoot.
        probs = sigmoid(np.maximum(np.abs(current) - _MAX_STEP_SIZE, 0))
        curvature = (probs * (1 - probs)).sum() + l2_penalty
        step = min(
            max(-weight, (-gradient - l1_penalty) / curvature),
            (-gradient + l1_penalty) / curvature,
        )
        step = min(max(step, -_MAX_STEP_SIZE), _MAX_STEP_SIZE)
        log_odds[rows] = current + step
        return step, curvature * step**2 / 2

    def run_sweep(active_set: np.ndarray) -> bool:
        """Update the intercept and active terms, and return whether the loss reduction exceeds the tolerance."""
        nonlocal intercept
        step, total_gain = update_coordinate(slice(None), intercept - prior, 0.0)
        intercept += step
        for term in active_set.tolist():
            rows = postings.values[postings.offsets[term] : postings.offsets[term + 1]]
            step, gain = update_coordinate(rows, weights[term], l1_penalties[term])
            weights[term] += step
            total_gain += gain
        return total_gain > _MIN_GAIN * (len(targets) + 1)

    while True:
        kkt_violations = (
            np.abs(
                Lists(
                    (sigmoid(log_odds) - targets)[postings.values], postings.offsets
                ).sums(float)
            )
            - l1_penalties
        )
        active_set = np.flatnonzero((weights != 0) | (kkt_violations > 0))
        if not run_sweep(
            active_set[np.argsort(-kkt_violations[active_set], kind="stable")]
        ):
            return TermWeights(terms[weights != 0], weights[weights != 0], intercept)
        while run_sweep(np.flatnonzero(weights)):
            pass


def _compute_l1_penalties(postings: Lists, targets: np.ndarray) -> np.ndarray:
    """Compute each term's L1 penalty: 0 if its log-likelihood ratio reaches the noise threshold, and 1 at half of it."""

    def log_likelihood(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            count * np.log(np.maximum(count, 1e-12) / np.maximum(total, 1))
            for count in (positives, total - positives)
        )

    positives = Lists(targets[postings.values], postings.offsets).sums(float)
    total = postings.sizes()
    split_log_likelihood = log_likelihood(positives, total) + log_likelihood(
        targets.sum() - positives, len(targets) - total
    )
    log_ratio = np.maximum(
        split_log_likelihood - log_likelihood(targets.sum(), len(targets)), 1e-6
    )
    # Multiple-testing correction: about one term is expected to reach this threshold by chance.
    noise_threshold = np.log1p(len(total))
    return np.maximum((noise_threshold / log_ratio) ** 2 - 1, 0) / 3


def _build_inverted_index(documents: Lists) -> tuple[np.ndarray, Lists]:
    """Return the distinct terms and a posting list of document indices for each."""
    pairs = documents.values.astype(np.int64) << 32
    pairs |= documents.owners()
    pairs.sort()
    terms = (pairs >> 32).astype(np.uint32)
    run_starts = np.flatnonzero(is_run_start(terms))
    return terms[run_starts], Lists(
        pairs.astype(np.int32), np.append(run_starts, len(pairs))
    )
