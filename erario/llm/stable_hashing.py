"""Locality-sensitive hashing for Euclidean distance (Datar et al. 2004), with multi-probing (Lv et al. 2007).

Each table quantizes several Gaussian projections into fixed-width slots, which together form a
vector's bucket key. A near neighbour outside the query's bucket most likely lies just across the
closest slot boundaries, so buckets are probed by the sum of squared distances to the boundaries crossed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from erario.llm import arrays

_MAX_SLOT = 2.0**60
_QUERY_BATCH_SIZE = 32
_TUNING_STEP = 1.02


@dataclass(frozen=True)
class HashFamily:
    """LSH family with slot size ``width``. ``projections`` is per table; ``probes`` is per query, across all tables."""

    width: float = 1.0
    tables: int = 48
    projections: int = 16
    probes: int = 1024
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys are salted to keep the tables distinct."""
        return self._locate(vectors)[0]

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, lowest cost first.

        Runs a beam search over the perturbations of all tables, one projection at a time. Costs are
        additive, so the best complete perturbations must extend the best partial ones.
        """
        keys, fractions, multipliers = self._locate(queries)
        rows = np.arange(len(queries))[:, None]
        costs = np.zeros(keys.shape)
        tables = np.tile(np.arange(self.tables), (len(queries), 1))
        for fraction, multiplier in zip(fractions.transpose(2, 0, 1), multipliers.T):
            offset = fraction[rows, tables]
            # Extend each perturbation with slot shifts of -1, 0 and +1.
            costs = np.stack(
                [costs + offset**2, costs, costs + (1 - offset) ** 2], axis=2
            ).reshape(len(queries), -1)
            best = _lowest_cost_indices(costs, self.probes) + rows * costs.shape[1]
            parents = best // 3
            tables = tables.take(parents)
            costs = costs.take(best)
            keys = keys.take(parents) + (best - 3 * parents - 1) * multiplier.take(
                tables
            )
        return keys[rows, costs.argsort(kind="stable")]

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket keys, fractional offsets within each slot (0 to 1), and each projection's key multiplier."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        multipliers = rng.integers(2**63, size=shape)
        salts = rng.integers(2**63, size=self.tables)
        shifts = rng.random(shape)
        directions = rng.normal(size=(vectors.shape[1], multipliers.size))
        projected = (vectors @ directions / self.width).reshape(-1, *shape) + shifts
        slots = np.floor(projected.clip(-_MAX_SLOT, _MAX_SLOT, out=projected))
        return (
            np.einsum("ntp,tp->nt", slots.astype(np.int64), multipliers) + salts,
            projected - slots,
            multipliers,
        )

    def tuned(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> HashFamily:
        """Return a family with roughly the smallest width that reaches ``recall`` on row-wise query/neighbour pairs."""
        radii = euclidean_distances(neighbours, queries)
        if not radii.any():
            return self
        queries, query_ids = np.unique(queries[radii > 0], axis=0, return_inverse=True)
        neighbours, radii = neighbours[radii > 0], radii[radii > 0]

        def reaches_recall(width: float) -> bool:
            family = replace(self, width=width)
            buckets = family.buckets(neighbours)
            probes = family.probe_order(queries)
            hits = sum(
                np.isin(buckets[query_ids == i], probes[i]).any(axis=1).sum()
                for i in range(len(queries))
            )
            return hits >= recall * len(neighbours)

        low, high = np.median(radii), 16 * radii.max()
        while high > _TUNING_STEP * low:
            middle = low**0.5 * high**0.5
            low, high = (low, middle) if reaches_recall(middle) else (middle, high)
        return replace(self, width=float(high))


class HashTables:
    """LSH index over a set of vectors, with the members of all buckets stored in one flat array."""

    def __init__(self, family: HashFamily, vectors: np.ndarray):
        key_batches = [
            family.buckets(vectors[start : start + 1024])
            for start in range(0, len(vectors), 1024)
        ]
        keys = np.concatenate(key_batches).ravel()
        order = keys.argsort()
        self._starts, self._sizes = arrays.runs(keys[order])
        self._buckets = arrays.KeyIndex(keys[order[self._starts]])
        self._family = family
        self._rows = order // family.tables

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sorted indices of the vectors in each query's probed buckets."""
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            probes = self._family.probe_order(
                queries[start : start + _QUERY_BATCH_SIZE]
            )
            for bucket_ids in self._buckets.find(probes.ravel()).reshape(probes.shape):
                bucket_ids = bucket_ids[bucket_ids >= 0]
                seen = np.zeros(len(self._rows) // self._family.tables, bool)
                seen[
                    self._rows[
                        arrays.concat_ranges(
                            self._starts[bucket_ids], self._sizes[bucket_ids]
                        )
                    ]
                ] = True
                yield seen.nonzero()[0]


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("nd,nd->n", differences, differences))


def _lowest_cost_indices(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` lowest costs in each row, in arbitrary order."""
    return costs.argpartition(min(count, costs.shape[1]) - 1)[:, :count]
