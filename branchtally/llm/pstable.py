"""Locality-sensitive hashing for Euclidean distance, with query-directed probing.

Each hash table quantizes several Gaussian projections into fixed-width slots (Datar et al., 2004). A near neighbour
outside the query's bucket has most likely crossed the slot boundaries closest to the query, so buckets are probed in
order of the expected squared distance to the boundaries that must be crossed (Lv et al., 2007).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

from branchtally.llm.arrays import find_sorted_indices

PROJECTION_COUNTS = (1, 2, 4, 6, 8, 10, 12, 16, 20, 24, 32)
# Slot widths to try, as multiples of the typical distance to the k-th nearest neighbour.
RELATIVE_WIDTHS = (2.0, 4.0)


@dataclass(frozen=True)
class HashFamily:
    """A family of p-stable hash functions.

    ``directions`` has shape (dimensions, tables, projections) and is divided by the slot width. A bucket key is a
    linear combination of the slot indices.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        projections: int,
        width: float,
        probes: int,
        seed: int,
    ) -> HashFamily:
        rng = np.random.default_rng(seed)
        shape = (tables, projections)
        directions = rng.standard_normal((dimensions, *shape)) / width
        return cls(
            directions, rng.random(shape), rng.integers(1 << 62, size=shape), probes
        )

    @property
    def tables(self) -> int:
        return len(self.shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors))

    def probe_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, most promising first."""
        positions = self._positions(vectors)
        fractions = positions - np.floor(positions)
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2, kind="stable"
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        sorted_deltas = np.take_along_axis(key_deltas, boundary_order, axis=2)
        return (
            self._keys(positions)[:, :, None]
            + sorted_deltas @ perturbations(positions.shape[2], self.probes).T
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(
            np.tensordot(vectors, self.directions, axes=1) + self.shifts,
            -(2.0**62),
            2.0**62,
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(
            axis=2
        ) + np.arange(self.tables)


def expected_squared_distances(projections: int) -> np.ndarray:
    """Return the expected squared distance from a query to each of its slot boundaries, nearest first."""
    ranks = np.arange(1, projections + 1)
    near_distances = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    return np.concatenate(
        [near_distances, (1 - ranks / (projections + 1) + near_distances)[::-1]]
    )


@lru_cache(maxsize=32)
def perturbations(projections: int, count: int) -> np.ndarray:
    """Return up to ``count`` perturbation sets as 0/1 rows marking the slot boundaries to cross.

    Sets are ordered by increasing expected cost, starting with the empty set.
    """
    costs = expected_squared_distances(projections).tolist()
    selected: list[tuple[int, ...]] = [()]
    heap = [(costs[0], (0,))] if costs else []
    while heap and len(selected) < count:
        cost, boundaries = heapq.heappop(heap)
        last = boundaries[-1]
        # The two boundaries of a slot have mirrored ranks and cannot both be crossed.
        is_valid = len(costs) - 1 - last not in boundaries
        if is_valid:
            selected.append(boundaries)
        if last + 1 < len(costs):
            heapq.heappush(
                heap,
                (cost - costs[last] + costs[last + 1], (*boundaries[:-1], last + 1)),
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
    masks = np.zeros((len(selected), len(costs)), np.int64)
    for row, boundaries in zip(masks, selected):
        row[list(boundaries)] = 1
    return masks


@dataclass(frozen=True)
class TuningSample:
    """Sample queries and their ground-truth neighbours, used to tune a hash family.

    ``askers`` holds the query index of each neighbour. ``sample`` is drawn from a dataset of ``rows`` vectors.
    """

    queries: np.ndarray
    neighbours: np.ndarray
    askers: np.ndarray
    sample: np.ndarray
    rows: int

    def tune(
        self, tables: int, max_probes: int, recall: float, seed: int
    ) -> HashFamily:
        """Return the hash family that reaches ``recall`` with the fewest probes and candidates.

        Falls back to a single bucket, which always reaches the target.
        """
        dimensions = self.sample.shape[1]
        radii = np.zeros(len(self.queries))
        np.maximum.at(
            radii,
            self.askers,
            np.linalg.norm(self.neighbours - self.queries[self.askers], axis=1),
        )
        typical_radius = (
            float(np.quantile(radii[radii > 0], 0.9)) if radii.any() else 1.0
        )
        options = [(np.inf, HashFamily.draw(dimensions, 1, 0, 1.0, 1, seed))]
        for width in RELATIVE_WIDTHS if len(self.askers) else ():
            for projections in PROJECTION_COUNTS:
                family = HashFamily.draw(
                    dimensions,
                    tables,
                    projections,
                    width * typical_radius,
                    max_probes,
                    seed,
                )
                if not (option := self._cheapest_use(family, recall)):
                    break
                options.append(option)
        return min(options, key=lambda option: option[0])[1]

    def _cheapest_use(
        self, family: HashFamily, recall: float
    ) -> tuple[float, HashFamily] | None:
        """Return the cost per query and the family with the fewest probes for ``recall``, or None if unreachable."""
        probe_keys = family.probe_keys(self.queries)
        cumulative_hits = np.zeros(probe_keys.shape[2])
        for query_idx, keys in zip(self.askers, family.keys(self.neighbours)):
            cumulative_hits += np.logical_or.accumulate(
                (probe_keys[query_idx] == keys[:, None]).any(axis=0)
            )
        probes = 1 + int(np.searchsorted(cumulative_hits, recall * len(self.askers)))
        if probes > len(cumulative_hits):
            return None
        buckets, sizes = np.unique(family.keys(self.sample), return_counts=True)
        mean_collisions = np.append(sizes, 0)[
            find_sorted_indices(buckets, probe_keys[:, :, :probes])
        ].sum() / len(self.queries)
        # The queries are part of the sample, so subtract one self-match per table.
        candidates = (mean_collisions - family.tables) * self.rows / len(self.sample)
        return candidates + family.tables * probes, replace(family, probes=probes)
