"""A vectorized Aho-Corasick automaton that scans many strings at once, one character of each per step."""

from collections.abc import Iterator, Mapping

import numpy as np

from erario.llm import arrays

ROOT = 0
_CHARACTER_BITS = 21


class Automaton:
    """Finds the patterns that end at each character. ``patterns`` maps each pattern to its id.

    Each state is a prefix of a pattern. Its failure link points to its longest proper suffix that is a
    state, and its output link to its longest proper suffix that is a pattern.
    """

    def __init__(self, patterns: Mapping[str, int]):
        prefixes = sorted(
            {pattern[:end] for pattern in patterns for end in range(len(pattern) + 1)}
            | {""}
        )
        state_ids = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(prefix: str, candidates: Mapping[str, int]) -> int:
            return next(
                (
                    state_ids[prefix[start:]]
                    for start in range(1, len(prefix))
                    if prefix[start:] in candidates
                ),
                ROOT,
            )

        self._pattern = np.array([patterns.get(prefix, -1) for prefix in prefixes])
        self._failure = np.array(
            [find_longest_suffix(prefix, state_ids) for prefix in prefixes]
        )
        self._output = np.array(
            [find_longest_suffix(prefix, patterns) for prefix in prefixes]
        )
        edges = np.array(
            [
                state_ids[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ],
            int,
        )
        # Every non-root state has exactly one incoming edge, and edges are ordered by target state.
        self._edges = arrays.KeyIndex(edges)

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next states after consuming one code point per string."""
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = (
                self._edges.find(states << _CHARACTER_BITS | code_points[pending]) + 1
            )
            needs_fallback = (targets == ROOT) & (states != ROOT)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states

    def matches(self, states: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``states`` and their matched pattern ids, following output links to shorter matches."""
        indices = np.arange(len(states))
        states = np.where(self._pattern[states] >= 0, states, self._output[states])
        while (has_match := states != ROOT).any():
            indices = indices[has_match]
            states = states[has_match]
            yield indices, self._pattern[states]
            states = self._output[states]
