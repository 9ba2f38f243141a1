"""A linear-chain conditional random field (Lafferty et al. 2001) for BIO (begin, inside, outside) span tagging.

Token sequences are delimited by ``offsets`` and implicitly padded with an outside tag at both ends.
Each token has one feature id per template, and features are passed as one array per template.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from erario.llm import arrays

OUTSIDE, BEGIN, INSIDE = range(3)


@dataclass(frozen=True)
class ChainTagger:
    """A linear-chain CRF tagger.

    ``weights`` holds each feature's begin and inside scores relative to outside.
    ``transitions`` holds the score of each pair of consecutive tags.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[np.ndarray],
        n_features: int,
        tags: np.ndarray,
        offsets: np.ndarray,
        n_steps: int = 80,
        learning_rate: float = 0.3,
        l2_penalty: float = 0.3,
    ) -> ChainTagger:
        """Maximize the L2-regularized likelihood of ``tags`` with Adam, using forward-backward for expected counts."""
        feature_ids, compact_ids = np.unique(np.stack(features), return_inverse=True)
        one_hot_tags = np.eye(3)[tags]
        observed_counts = np.zeros((3, 3))
        padded_tags = np.insert(tags, np.unique(offsets), OUTSIDE)
        np.add.at(observed_counts, (padded_tags[:-1], padded_tags[1:]), 1)

        parameters, first_moment, second_moment = np.zeros(
            (3, 2 * len(feature_ids) + 9)
        )
        tagger = cls(parameters[:-9].reshape(-1, 2), parameters[-9:].reshape(3, 3))
        for step in range(1, n_steps + 1):
            probs, expected_counts = marginals(
                _add_outside_scores(tagger._scores(compact_ids)),
                offsets,
                tagger.transitions,
            )
            errors = np.tile((probs - one_hot_tags).T[1:], len(compact_ids))
            weight_gradient = np.column_stack(
                [np.bincount(compact_ids.ravel(), tag_errors) for tag_errors in errors]
            )
            gradient = (
                np.append(weight_gradient, expected_counts - observed_counts)
                + l2_penalty * parameters
            )
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            parameters -= (
                learning_rate
                * (1 - step / (n_steps + 1))
                * first_moment
                / (np.sqrt(second_moment) + 1e-3)
            )
        weights = np.zeros((n_features, 2), np.float32)
        weights[feature_ids] = tagger.weights
        return cls(weights, tagger.transitions.copy())

    def tag(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Predict the most likely tags.

        Sequences are split at tokens that are outside on every optimal path, and Viterbi decodes the rest.
        """
        scores = self._scores(features)
        candidates = self._may_be_tagged(scores).nonzero()[0]
        is_start = arrays.change_mask(
            candidates - np.arange(len(candidates))
        ) | np.isin(candidates, offsets)
        tags = np.full(len(scores), OUTSIDE, np.int8)
        segment_offsets = np.append(is_start.nonzero()[0], len(candidates))
        tags[candidates] = viterbi(
            _add_outside_scores(scores[candidates]), segment_offsets, self.transitions
        )
        return tags

    def _scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(template, axis=0) for template in features)

    def _may_be_tagged(self, scores: np.ndarray) -> np.ndarray:
        """Flag tokens in any span that could outscore the all-outside path, assuming best-case transitions."""
        gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        inner_gain = gains[BEGIN:, BEGIN:].max()
        boundary_gain = (
            gains[OUTSIDE, BEGIN:].max() + gains[BEGIN:, OUTSIDE].max() - inner_gain
        )
        prefix_sums = np.append(
            0,
            np.cumsum(
                np.maximum(scores[:, 0], scores[:, 1]) + inner_gain, dtype=np.float64
            ),
        )
        return (
            np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
            - np.minimum.accumulate(prefix_sums)[:-1]
            + boundary_gain
            >= 0
        )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tag path of each sequence, given three emission ``scores`` per token."""
    steps = arrays.lockstep_indices(offsets[:-1], np.diff(offsets))
    best = scores.astype(np.float64)
    tags = np.empty(len(scores), np.int8)
    for step, tokens in enumerate(steps):
        best[tokens] += (
            (best[tokens - 1, :, None] + transitions).max(axis=1)
            if step
            else transitions[OUTSIDE]
        )
    next_tags = np.full(len(offsets) - 1, OUTSIDE)
    for tokens in reversed(steps):
        active = slice(len(tokens))
        tags[tokens] = next_tags[active] = (
            best[tokens] + transitions.T[next_tags[active]]
        ).argmax(axis=1)
    return tags


def marginals(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal tag probabilities and the expected transition counts over all sequences."""
    steps = arrays.lockstep_indices(offsets[:-1], np.diff(offsets))
    exp_transitions = np.exp(transitions)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = emissions.copy()
    backward = np.tile(exp_transitions[:, OUTSIDE], (len(scores), 1))
    for step, tokens in enumerate(steps):
        forward[tokens] = _normalize_rows(
            emissions[tokens]
            * (
                forward[tokens - 1] @ exp_transitions
                if step
                else exp_transitions[OUTSIDE]
            )
        )
    expected_counts = np.zeros((3, 3))
    for tokens in reversed(steps[1:]):
        message = _normalize_rows(emissions[tokens] * backward[tokens])
        backward[tokens - 1] = prev_backward = message @ exp_transitions.T
        prev_forward = forward[tokens - 1]
        expected_counts += exp_transitions * (
            (prev_forward / (prev_forward * prev_backward).sum(axis=1, keepdims=True)).T
            @ message
        )
    probs = _normalize_rows(forward * backward)
    bounds = np.unique(offsets)
    expected_counts[OUTSIDE] += probs[bounds[:-1]].sum(axis=0)
    expected_counts[:, OUTSIDE] += probs[bounds[1:] - 1].sum(axis=0)
    return probs, expected_counts


def spans(tags: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token index of each span. An inside tag with no open span also starts one."""
    tagged = (tags != OUTSIDE).nonzero()[0]
    is_start = (
        (tags[tagged] == BEGIN)
        | arrays.change_mask(tagged - np.arange(len(tagged)))
        | np.isin(tagged, offsets)
    )
    first, counts = arrays.find_runs(is_start)
    return tagged[first], tagged[first + counts - 1]


def _add_outside_scores(scores: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(scores)), scores])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((3, 1)))
