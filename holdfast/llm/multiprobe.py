"""Euclidean locality-sensitive hashing (LSH) with Gaussian projections (Datar et al., 2004) and
multi-probe queries (Lv et al., 2007).

Each hash table projects a vector onto several random directions and quantizes the projections into
fixed-width slots, which together identify its bucket. A near neighbour outside the query's bucket
is most likely in an adjacent slot along the directions where the query is close to a slot boundary.
A *probe* is a set of boundaries to cross. Boundaries are identified by their rank in distance from
the query, so one probe sequence works for all queries. The sequence is sorted by expected squared
distance to the boundaries, so the probes most likely to succeed come first.
"""

import heapq
from dataclasses import dataclass, replace

import numpy as np

from holdfast.llm.arrays import concat_ranges

MAX_PROBES = 256

_NUM_TUNING_QUERIES = 200
_WIDTH_GROWTH_FACTOR = 1.15


@dataclass(frozen=True)
class LshParams:
    """LSH index parameters. They determine the random projections, so those are never shipped."""

    width: float = 1.0
    probes: int = MAX_PROBES
    tables: int = 32
    directions: int = 20
    seed: int = 0


class LshHasher:
    """Computes bucket keys for vectors of a fixed dimensionality."""

    def __init__(self, params: LshParams, dimensions: int):
        rng = np.random.default_rng([params.seed, dimensions])
        shape = (params.tables, params.directions)
        self._directions = rng.standard_normal((*shape, dimensions)) / params.width
        self._shifts = rng.random(shape)
        # A key is a random linear combination of slots, so crossing a boundary adds a known delta.
        self._factors = rng.integers(-(2**63), 2**63, shape)
        self._probes = build_probe_sequence(params.directions, params.probes)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        tables = zip(self._directions, self._shifts, self._factors)
        return np.array(
            [
                _quantize_projections(vectors @ d.T + shifts) @ factors
                for d, shifts, factors in tables
            ]
        )

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe in each table, most promising first."""
        projections = self._directions @ query + self._shifts
        fractions = projections - np.floor(projections)
        boundary_order = np.argsort(
            np.hstack([fractions, 1 - fractions]), axis=1, kind="stable"
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self._factors, self._factors]), boundary_order, axis=1
        )
        base_keys = (_quantize_projections(projections) * self._factors).sum(
            axis=1, keepdims=True
        )
        return base_keys + np.pad(key_deltas, ((0, 0), (0, 1)))[:, self._probes].sum(
            axis=1
        )


class LshIndex:
    """In-memory hash tables for a set of vectors that fits in one task."""

    def __init__(self, hasher: LshHasher, vectors: np.ndarray):
        self._hasher, self._size = hasher, len(vectors)
        keys = hasher.keys(vectors)
        self._rows = np.argsort(keys, axis=1).astype(np.int32)
        self._keys = np.take_along_axis(keys, self._rows, axis=1)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets of all tables."""
        lookups = list(zip(self._keys, self._hasher.probe_keys(query)))
        starts = np.array(
            [keys.searchsorted(probe_keys) for keys, probe_keys in lookups]
        )
        counts = (
            np.array(
                [keys.searchsorted(probe_keys, "right") for keys, probe_keys in lookups]
            )
            - starts
        )
        starts += self._size * np.arange(len(lookups))[:, None]
        is_candidate = np.zeros(self._size, bool)
        is_candidate[self._rows.take(concat_ranges(starts.ravel(), counts.ravel()))] = (
            True
        )
        return np.flatnonzero(is_candidate)


def build_probe_sequence(num_directions: int, num_probes: int) -> np.ndarray:
    """Build a matrix with one column per probe, listing the boundaries crossed, padded with -1."""
    num_boundaries = 2 * num_directions
    ranks = np.arange(1, num_directions + 1)
    mean = ranks / (num_boundaries + 2)
    mean_square = ranks * (ranks + 1) / ((num_boundaries + 2) * (num_boundaries + 4))
    costs = np.concatenate([mean_square, (1 - 2 * mean + mean_square)[::-1]]).tolist()
    probes, heap = [()], [(costs[0], (0,))]
    while heap and len(probes) < num_probes:
        _, probe = heapq.heappop(heap)
        # The i-th nearest and i-th farthest boundaries share a direction, so never cross both.
        if not any(num_boundaries - 1 - boundary in probe for boundary in probe):
            probes.append(probe)
        if probe[-1] + 1 < num_boundaries:
            for successor in ((*probe[:-1], probe[-1] + 1), (*probe, probe[-1] + 1)):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )
    max_length = max(1, *map(len, probes))
    return np.array([probe + (-1,) * (max_length - len(probe)) for probe in probes]).T


def tune_lsh_params(
    sample: np.ndarray, neighbours: int, recall: float, seed: int = 0
) -> LshParams:
    """Find the smallest slot width, then the fewest probes, that reach ``recall`` on the sample.

    Neighbours are closer in the full dataset than in a sample, which increases the actual recall.
    """
    sample = np.random.default_rng(seed).permutation(np.unique(sample, axis=0))
    if len(sample) < 2:
        return LshParams(seed=seed)
    queries = sample[:_NUM_TUNING_QUERIES]
    distances = np.array([np.linalg.norm(sample - query, axis=1) for query in queries])
    true_neighbours = np.argsort(distances, axis=1)[:, 1 : neighbours + 1]
    median_distance = np.median(np.take_along_axis(distances, true_neighbours, axis=1))
    params = LshParams(width=2 * float(median_distance) or 1.0, seed=seed)
    while True:
        hasher = LshHasher(params, sample.shape[1])
        keys, required_probes = hasher.keys(sample), []
        for query, neighbour_rows in zip(queries, true_neighbours):
            hits = (
                keys[:, neighbour_rows, None] == hasher.probe_keys(query)[:, None, :]
            ).any(axis=0)
            required_probes.append(
                np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, MAX_PROBES + 1)
            )
        num_probes = int(np.quantile(required_probes, recall, method="higher"))
        if num_probes <= MAX_PROBES:
            return replace(params, probes=num_probes)
        params = replace(params, width=params.width * _WIDTH_GROWTH_FACTOR)


def _quantize_projections(projections: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(projections, -(2.0**62), 2.0**62)).astype(np.int64)
