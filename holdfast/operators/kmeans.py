"""k-means with multiple restarts that share each pass over the data.

A single k-means run often converges to a poor local optimum, and MLlib cannot restart cheaply.
Here each pass serves all restarts: first to sample their next initial centroid as in k-means++,
then to update their centroids. Only the sampled centroids and per-cluster sums are collected to
the driver, regardless of the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, log, shiftrightunsigned, xxhash64

from holdfast.operators.matrices import (
    ConvergenceError,
    least_over_batches,
    map_batches,
    sum_over_batches,
)

_NUM_RESTARTS = 10
_MAX_ITERATIONS = 500
# Convergence thresholds on the relative cost improvement per iteration. The best restart uses the
# stricter second threshold; all others stop at the first.
_SETTLED_GAIN, _FINAL_GAIN = 1e-4, 1e-6
# Squared distances below this are rounding error between a point and the mean of its duplicates.
_SQUARED_DISTANCE_TOLERANCE = 1e-20


@dataclass(frozen=True)
class KMeansResult:
    """A fitted model. Points go to the nearest of ``anchors``; ``centres`` are cluster means."""

    features: Sequence[str]
    anchors: np.ndarray
    centres: np.ndarray
    cost: float = 0.0

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's zero-based ``cluster`` and its ``squared_distance`` to the centroid."""
        cluster = map_batches(
            self.features, partial(_nearest_centroid, self.anchors)
        ).cast("int")
        squared_diffs = (
            F.pow(col(name) - get(lit(coordinates), "cluster"), 2)
            for name, coordinates in zip(self.features, self.centres.T.tolist())
        )
        return points.withColumn("cluster", cluster).withColumn(
            "squared_distance", sum(squared_diffs)
        )


def fit_kmeans(
    points: DataFrame, key: str, features: Sequence[str], k: int
) -> KMeansResult:
    """Fit k-means to materialized, standardized points that have a unique ``key``.

    Returns the restart with the lowest total cost. It has ``k`` clusters unless there are fewer
    distinct points. Raises ``ConvergenceError`` if the fit does not converge.
    """
    active = dict.fromkeys(range(_NUM_RESTARTS), np.zeros((0, len(features))))
    results: dict[int, KMeansResult] = {}
    for iteration in range(_MAX_ITERATIONS):
        if incomplete := {
            restart: centres for restart, centres in active.items() if len(centres) < k
        }:
            samples = _sample_centroids(
                points, key, features, list(incomplete.values()), iteration
            )
            for (restart, centres), (score, *centre) in zip(
                incomplete.items(), samples
            ):
                if np.isfinite(score):
                    active[restart] = np.vstack([centres, centre])
                else:
                    k = len(centres)
            if not k:
                return KMeansResult(features, *np.zeros((2, 1, len(features))))
            continue
        updates = dict(
            zip(active, _step(points, features, np.array(list(active.values()))))
        )
        results |= {restart: result for restart, (result, _) in updates.items()}
        best = min(results.values(), key=lambda result: result.cost)
        active = {
            restart: result.centres
            for restart, (result, gain) in updates.items()
            if len(result.centres) < k
            or gain > (_FINAL_GAIN if result is best else _SETTLED_GAIN)
        }
        if not active:
            return best
    raise ConvergenceError(f"k-means did not settle in {_MAX_ITERATIONS} passes.")


def _sample_centroids(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    restarts: list[np.ndarray],
    seed: int,
) -> np.ndarray:
    """Sample one point per restart, weighted by squared distance to the nearest centroid.

    Each point gets an exponentially distributed score with its weight as the rate. Each result row
    holds the lowest score followed by that point's coordinates. The score is infinite if every
    point coincides with a centroid.
    """

    def select_candidates(batch: np.ndarray) -> np.ndarray:
        draws, batch = np.hsplit(batch, [len(restarts)])
        candidates = []
        for draw, centres in zip(draws.T, restarts):
            rate = (
                _squared_distances(centres, batch).min(axis=0) if len(centres) else 1.0
            )
            scores = np.where(
                rate > _SQUARED_DISTANCE_TOLERANCE,
                draw / np.maximum(rate, _SQUARED_DISTANCE_TOLERANCE),
                np.inf,
            )
            candidates.append([scores.min(), *batch[scores.argmin()]])
        return np.array(candidates)

    hashes = (
        xxhash64(key, lit(seed), lit(restart)) for restart in range(len(restarts))
    )
    draws = [-log((shiftrightunsigned(bits, 12) + 0.5) / 2.0**52) for bits in hashes]
    shape = (len(restarts), 1 + len(features))
    return least_over_batches(points, [*draws, *features], select_candidates, shape)


def _step(
    points: DataFrame, features: Sequence[str], restarts: np.ndarray
) -> list[tuple[KMeansResult, float]]:
    """Run one Lloyd iteration; return each restart's non-empty clusters and relative cost gain."""

    def compute_cluster_sums(anchors: np.ndarray, batch: np.ndarray) -> np.ndarray:
        distances = _squared_distances(anchors, batch)
        membership = distances.argmin(axis=0) == np.arange(len(anchors))[:, None]
        return membership @ np.column_stack(
            [np.ones(len(batch)), distances.min(axis=0), batch]
        )

    def summarize(batch: np.ndarray) -> np.ndarray:
        return np.array([compute_cluster_sums(anchors, batch) for anchors in restarts])

    updates = []
    shape = (*restarts.shape[:2], 2 + len(features))
    for anchors, totals in zip(
        restarts, sum_over_batches(points, features, summarize, shape)
    ):
        non_empty = totals[:, 0] > 0
        sizes, costs, coordinate_sums = np.hsplit(totals[non_empty], [1, 2])
        anchors, centres = anchors[non_empty], coordinate_sums / sizes
        cost_reduction = (sizes * (centres - anchors) ** 2).sum()
        gain = (
            cost_reduction / costs.sum()
            if cost_reduction > _SQUARED_DISTANCE_TOLERANCE * sizes.sum()
            else 0.0
        )
        updates.append(
            (
                KMeansResult(features, anchors, centres, costs.sum() - cost_reduction),
                gain,
            )
        )
    return updates


def _squared_distances(centres: np.ndarray, batch: np.ndarray) -> np.ndarray:
    return np.array([((batch - centre) ** 2).sum(axis=1) for centre in centres])


def _nearest_centroid(centres: np.ndarray, batch: np.ndarray) -> np.ndarray:
    return _squared_distances(centres, batch).argmin(axis=0)
