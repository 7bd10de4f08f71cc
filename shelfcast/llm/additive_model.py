"""A generalised additive model with pairwise interactions.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). The log-odds are a sum of lookup tables, one per feature and per selected feature pair.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_NUM_BINS = 128
# Interaction tables are coarser: each cell covers this many bins of each feature.
_BINS_PER_CELL = 4
_LEAF_L2_PENALTY = 2.0

# Feature column indices: one for a main effect, two for an interaction.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Cyclic boosting hyperparameters. Each round adds one tree of maximum depth ``depth`` per term."""

    rounds: int = 150
    pair_rounds: int = 50
    n_pairs: int = 6
    depth: int = 2
    learning_rate: float = 0.05


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_NUM_BINS,) if len(term) == 1 else (_NUM_BINS // _BINS_PER_CELL,) * 2


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    return np.ravel_multi_index(
        bins[list(term)] * _term_shape(term)[0] // _NUM_BINS, _term_shape(term)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_gradient_histogram(
    cells: np.ndarray,
    term: Term,
    labels: np.ndarray,
    weights: np.ndarray,
    logits: np.ndarray,
) -> np.ndarray:
    """Sum the log-likelihood's gradient and negative Hessian per cell, stacked on the last axis."""
    probs = _sigmoid(logits)
    n_cells = np.prod(_term_shape(term))
    sums = [
        np.bincount(cells, weights * values, n_cells)
        for values in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*_term_shape(term), 2)


def _split_gain(*leaves: np.ndarray) -> np.ndarray:
    return sum(sums[..., 0] ** 2 / (sums[..., 1] + _LEAF_L2_PENALTY) for sums in leaves)


def _fit_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to a gradient histogram and return each cell's Newton step."""
    shape = histogram.shape[:-1]
    total = histogram.reshape(-1, 2).sum(axis=0)
    splits = []
    for axis, size in enumerate(shape):
        if depth and size > 1:
            left_sums = (
                histogram.swapaxes(0, axis)
                .reshape(size, -1, 2)
                .sum(axis=1)
                .cumsum(axis=0)[:-1]
            )
            gains = _split_gain(left_sums, total - left_sums)
            splits.append((gains.max(), axis, gains.argmax() + 1))
    best_gain, axis, split_index = max(splits, default=(0, 0, 0))
    if best_gain <= _split_gain(total):
        return np.full(shape, total[0] / (total[1] + _LEAF_L2_PENALTY))
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], axis)
        ],
        axis,
    )


def _interaction_strength(histogram: np.ndarray) -> float:
    """Return the gain of the best four-quadrant split of a feature pair's histogram."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:]
    total = top_left[-1, -1]
    return _split_gain(
        top_left, top - top_left, left - top_left, total - top - left + top_left
    ).max()


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier with bin edges per feature and a log-odds lookup table per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
        weights: np.ndarray | None = None,
    ) -> "AdditiveModel":
        """Fit main effects by cyclic boosting, then fit the strongest pairwise interactions to the residuals."""
        quantiles = np.arange(1, _NUM_BINS) / _NUM_BINS
        edges = [
            np.unique(np.quantile(column, quantiles)) if len(column) else column
            for column in features.T
        ]
        weights = np.ones(len(labels)) if weights is None else weights
        model = cls(
            edges, np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)), {}
        )
        bins = model.bins(features)
        logits = np.full(len(labels), model.intercept)

        def boost_terms(terms: list[Term], rounds: int) -> None:
            cells = {term: _cell_indices(bins, term) for term in terms}
            for term in terms * rounds:
                histogram = _build_gradient_histogram(
                    cells[term], term, labels, weights, logits
                )
                step = params.learning_rate * _fit_tree(histogram, params.depth)
                model.tables[term] = model.tables.get(term, 0) + step
                logits[:] += step.ravel()[cells[term]]

        def score_interaction(pair: Term) -> float:
            return _interaction_strength(
                _build_gradient_histogram(
                    _cell_indices(bins, pair), pair, labels, weights, logits
                )
            )

        boost_terms([(feature,) for feature in range(len(edges))], params.rounds)
        ranked_pairs = sorted(
            combinations(range(len(edges)), 2), key=score_interaction, reverse=True
        )
        boost_terms(ranked_pairs[: params.n_pairs], params.pair_rounds)
        return model

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape ``(n_features, n_samples)``."""
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        bins = self.bins(features)
        return _sigmoid(
            self.intercept
            + sum(
                table.ravel()[_cell_indices(bins, term)]
                for term, table in self.tables.items()
            )
        )
