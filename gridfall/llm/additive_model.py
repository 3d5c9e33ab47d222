"""A logistic additive model with pairwise interactions, based on Lou et al. (2013).

The log odds are a sum of lookups: one table per feature and one per selected feature pair. The
tables are trained by cyclic boosting of shallow trees.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from gridfall.llm.descent import sigmoid

FEATURE_BINS = 128
PAIR_BINS = 24
ROUNDS = 50
PAIRS = 8

_LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink updates for leaves with few rows.
_LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], bin_edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(bin_edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        pairs: int = PAIRS,
        rounds: int = ROUNDS,
    ) -> "AdditiveModel":
        """Fit the main effects, then the `pairs` interactions that best explain the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(intercept, ())
        logits = np.full(len(labels), intercept)
        bin_edges = _compute_bin_edges(rows, FEATURE_BINS)
        main_effects = [
            Term.blank((feature,), bin_edges) for feature in range(rows.shape[1])
        ]
        _boost(main_effects, rows, labels, logits, rounds)
        interactions = _rank_interactions(rows, labels, logits)[:pairs]
        _boost(interactions, rows, labels, logits, rounds)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return sigmoid(logits)


def _compute_bin_edges(rows: np.ndarray, num_bins: int) -> list[np.ndarray]:
    return [
        np.unique(np.quantile(values, np.arange(1, num_bins) / num_bins))
        for values in rows.T
    ]


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    rounds: int,
) -> None:
    """Apply a damped Newton step to each lookup table in turn, updating `logits` in place."""
    indices_by_term = [term.cells(rows) for term in terms]
    for _ in range(rounds):
        for term, cell_indices in zip(terms, indices_by_term):
            sums = _histogram(
                cell_indices, term.table.shape, _compute_derivatives(labels, logits)
            )
            tree = (
                _fit_univariate_tree(sums, 2)
                if len(term.features) == 1
                else _fit_pairwise_tree(sums)[0]
            )
            term.table[...] += _LEARNING_RATE * tree
            logits += _LEARNING_RATE * tree.take(cell_indices)


def _rank_interactions(
    rows: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[Term]:
    bin_edges = _compute_bin_edges(rows, PAIR_BINS)
    derivatives = _compute_derivatives(labels, logits)
    bins = [np.searchsorted(edges, values) for edges, values in zip(bin_edges, rows.T)]

    def compute_gain(term: Term) -> float:
        cell_indices = np.ravel_multi_index(
            [bins[i] for i in term.features], term.table.shape
        )
        return _fit_pairwise_tree(
            _histogram(cell_indices, term.table.shape, derivatives)
        )[1]

    terms = [
        Term.blank(pair, bin_edges) for pair in combinations(range(len(bin_edges)), 2)
    ]
    return sorted(terms, key=compute_gain, reverse=True)


def _compute_derivatives(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-likelihood gradient (residual) and negative Hessian (weight)."""
    probabilities = sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    cell_indices: np.ndarray, shape: tuple[int, ...], derivatives: tuple
) -> np.ndarray:
    sums = [np.bincount(cell_indices, values, np.prod(shape)) for values in derivatives]
    return np.reshape(sums, (2, *shape))


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_univariate_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or sums.shape[1] == 1:
        return np.full(sums.shape[1], _leaf_value(sums.sum(axis=1)))
    left_sums = sums.cumsum(axis=1)
    split = (
        np.argmax(
            (_leaf_gain(left_sums) + _leaf_gain(left_sums[:, -1:] - left_sums))[:-1]
        )
        + 1
    )
    return np.concatenate(
        [_fit_univariate_tree(child, depth - 1) for child in np.hsplit(sums, [split])]
    )


def _fit_pairwise_tree(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per feature and return its per-cell values and gain."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    top = prefix_sums[:, :, -1:]
    left = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = (
        prefix_sums,
        top - prefix_sums,
        left - prefix_sums,
        total - top - left + prefix_sums,
    )
    gains = sum(map(_leaf_gain, quadrants))
    split_row, split_col = np.unravel_index(np.argmax(gains), gains.shape)
    values = np.array(
        [_leaf_value(quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    rows, cols = np.indices(gains.shape)
    return values[2 * (rows > split_row) + (cols > split_col)], float(
        gains[split_row, split_col]
    )
