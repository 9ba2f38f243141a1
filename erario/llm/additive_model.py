"""A generalised additive classifier with pairwise interactions (Lou et al. 2012, 2013).

The log-odds are a sum of terms, each a lookup table over the bins of one or two features. The tables
are learned by cyclic boosting: terms are updated round-robin, each by a small step from a shallow
tree fitted only on that term's features. Interactions are then selected by their gain on the residuals.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_RIDGE = 1.0
_VALIDATION_STRIDE = 5
_MIN_ROWS_FOR_VALIDATION = 200


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log-odds with one axis for each of ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, samples: np.ndarray, features: tuple[int, ...], max_bins: int
    ) -> "Term":
        edges = tuple(_edges(samples[:, feature], max_bins) for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            edges.searchsorted(samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(samples))
        return _sigmoid(logits)


@dataclass(frozen=True)
class Boosting:
    """Cyclic boosting trainer and its hyperparameters.

    Given enough samples, the first fifth is held out for validation; otherwise the training loss is monitored.
    Boosting stops early after ``patience`` cycles without improvement.
    """

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    learning_rate: float = 0.03
    max_cycles: int = 300
    patience: int = 10

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit on pre-shuffled ``samples`` and 0/1 ``labels``. The model is intercept-only if a class is missing."""
        intercept = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        if len(np.unique(labels)) < 2:
            return AdditiveModel(intercept)
        logits = np.full(len(labels), intercept)
        main_effects = [
            Term.blank(samples, (feature,), self.bins)
            for feature in range(samples.shape[1])
        ]
        logits = self._boost(main_effects, samples, labels, logits)
        interactions = self._best_pairs(samples, labels, logits)
        self._boost(interactions, samples, labels, logits)
        return AdditiveModel(intercept, (*main_effects, *interactions))

    def _best_pairs(
        self, samples: np.ndarray, labels: np.ndarray, logits: np.ndarray
    ) -> list[Term]:
        coarse_terms = [
            Term.blank(samples, (feature,), self.pair_bins)
            for feature in range(samples.shape[1])
        ]
        binned = [
            (term, term.cells(samples)) for term in coarse_terms if term.table.size > 1
        ]
        residuals, hessians = _derivatives(labels, logits)
        candidates = []
        for (a, a_bins), (b, b_bins) in combinations(binned, 2):
            pair = Term(
                a.features + b.features,
                a.edges + b.edges,
                np.zeros((a.table.size, b.table.size)),
            )
            gain, _ = _fit_interaction_tree(
                _histogram(pair, a_bins * b.table.size + b_bins, residuals, hessians)
            )
            candidates.append((gain, pair))
        return [
            pair
            for _, pair in sorted(candidates, key=lambda entry: -entry[0])[: self.pairs]
        ]

    def _boost(
        self,
        terms: list[Term],
        samples: np.ndarray,
        labels: np.ndarray,
        logits: np.ndarray,
    ) -> np.ndarray:
        """Fit the tables of ``terms`` in place, starting from ``logits``, and return the updated logits."""
        n_validation = (
            len(labels) // _VALIDATION_STRIDE
            if len(labels) >= _MIN_ROWS_FOR_VALIDATION
            else 0
        )
        train = slice(n_validation, None)
        validation = slice(n_validation or None)
        cells_by_term = [term.cells(samples) for term in terms]
        logits = logits.copy()
        best_loss = np.inf
        best_cycle = 0
        best_tables = []
        best_logits = logits
        for cycle in range(self.max_cycles + 1):
            loss = np.logaddexp(
                0, (1 - 2 * labels[validation]) * logits[validation]
            ).mean()
            if loss < best_loss:
                best_loss = loss
                best_cycle = cycle
                best_logits = logits.copy()
                best_tables = [term.table.copy() for term in terms]
            if cycle - best_cycle >= self.patience:
                break
            for term, cells in zip(terms, cells_by_term):
                sums = _histogram(
                    term, cells[train], *_derivatives(labels[train], logits[train])
                )
                step = self.learning_rate * (
                    _fit_univariate_tree(sums, depth=2)
                    if sums.ndim == 2
                    else _fit_interaction_tree(sums)[1]
                )
                term.table[...] += step
                logits += step.take(cells)
        for term, table in zip(terms, best_tables):
            term.table[...] = table
        return best_logits


def _edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, placed midway between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    split_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        split_indices = np.intersect1d(
            split_indices,
            counts.cumsum().searchsorted(
                np.arange(1, max_bins) * len(values) / max_bins
            ),
        )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _derivatives(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(term: Term, cells: np.ndarray, *weights: np.ndarray) -> np.ndarray:
    """Sum the residuals and Hessians in each cell of the term, and stack them on the first axis."""
    return np.stack(
        [
            np.bincount(cells, weight, term.table.size).reshape(term.table.shape)
            for weight in weights
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _RIDGE)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_univariate_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = sums.sum(axis=1, keepdims=True)
    if depth == 0 or sums.shape[1] == 1:
        return np.full(sums.shape[1], _leaf_value(total))
    left = sums.cumsum(axis=1)[:, :-1]
    split = (_gain(left) + _gain(total - left)).argmax() + 1
    return np.concatenate(
        [
            _fit_univariate_tree(sums[:, :split], depth - 1),
            _fit_univariate_tree(sums[:, split:], depth - 1),
        ]
    )


def _fit_interaction_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a tree with one split on each of two features by exhaustive search; return its gain and per-cell values."""
    prefix_sums = sums.cumsum(axis=1).cumsum(axis=2)
    row_prefix = prefix_sums[:, :, -1:]
    column_prefix = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = [
        prefix_sums,
        row_prefix - prefix_sums,
        column_prefix - prefix_sums,
        total - row_prefix - column_prefix + prefix_sums,
    ]
    gains = sum(map(_gain, quadrants)) - _gain(total)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, row, column]) for quadrant in quadrants]
    )
    rows, columns = np.indices(gains.shape)
    return gains[row, column], leaf_values[2 * (rows > row) + (columns > column)]
