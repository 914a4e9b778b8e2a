"""K-means clustering using Lloyd's algorithm, with one shuffle-free pass per iteration.

Unlike ``pyspark.ml``, it supports user-supplied initial centres, and its own initialization does not
depend on partitioning. Initialization takes the best of several runs on a small weighted sample, so
only a few iterations are needed on the full dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from kernelframe.functions.batches import (
    map_vectors,
    check_local_size,
    sum_over_rows,
    to_matrix,
)
from kernelframe.functions.dense import (
    find_nearest_centres,
    squared_distances,
    squared_norms,
    sum_by_label,
)
from kernelframe.functions.vectors import uniform_draw
from kernelframe.operators.sampling import sample_landmarks, take_ordered

SEED_ROWS = 1024
SEED_ROWS_PER_CLUSTER = 20
SEED_TRIES = 6
SEED_ITERATIONS = 20
# An improvement of at most this fraction of a cluster's cost is floating-point noise.
CONVERGENCE_EPSILON = 1e-24


@dataclass(frozen=True, eq=False)
class Clusters:
    """Cluster centres with the count, sum of squared distances and mean of the rows assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray

    @classmethod
    def from_tally(cls, centres: np.ndarray, stats: np.ndarray) -> Clusters:
        """Build from :func:`compute_cluster_stats` summed over all batches. An empty cluster's mean is its centre."""
        sizes = stats[:, 0]
        costs = stats[:, 1]
        offsets = stats[:, 2:]
        return cls(
            centres,
            sizes.astype(np.int64),
            costs,
            centres + offsets / np.maximum(sizes, 1)[:, None],
        )

    @property
    def at_rest(self) -> bool:
        """Whether every centre has converged to its mean, within a tolerance relative to its cluster's cost."""
        return bool(
            (
                self.sizes * squared_norms(self.means - self.centres)
                <= CONVERGENCE_EPSILON * self.costs
            ).all()
        )

    @property
    def cost(self) -> float:
        """The sum of squared distances to the centres."""
        return float(self.costs.sum())

    @property
    def gain(self) -> float:
        """The cost reduction from updating the centres to the cluster means."""
        return float(self.sizes @ squared_norms(self.means - self.centres))

    @property
    def scatter(self) -> float:
        """The within-cluster sum of squared distances to the cluster means."""
        return max(0.0, self.cost - self.gain)


def assign_clusters(
    rows: DataFrame, centres: np.ndarray, vector: str = "vec"
) -> DataFrame:
    """Replace the vector column with its nearest centre's ``label`` (lowest index on ties) and ``sq_dist``."""
    check_local_size(centres.size, "the centres")
    return map_vectors(
        rows,
        lambda vectors: find_nearest_centres(vectors, centres),
        "label INT, sq_dist DOUBLE",
        {vector: centres.shape[1]},
    )


def compute_cluster_stats(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row per cluster: vector count, sum of squared distances and sum of offsets from the centre."""
    labels, sq_dists = find_nearest_centres(vectors, centres)
    vector_stats = np.column_stack(
        [np.ones(len(vectors)), sq_dists, vectors - centres[labels]]
    )
    return sum_by_label(vector_stats, labels, len(centres))


def measure_clusters(
    rows: DataFrame, centres: np.ndarray, vector: str = "vec"
) -> Clusters:
    """Assign rows to their nearest centres and aggregate cluster statistics in one pass."""
    (stats,) = sum_over_rows(
        rows,
        lambda vectors: [compute_cluster_stats(vectors, centres)],
        {vector: centres.shape[1]},
    )
    return Clusters.from_tally(centres, stats)


def fit_kmeans(
    rows: DataFrame,
    k: int,
    max_iterations: int = 20,
    *,
    vector: str = "vec",
    width: int | None = None,
    seed: int = 42,
    tolerance: float = 1e-5,
) -> Clusters:
    """Fit ``k`` centres, capped at the number of distinct vectors.

    Stops early once the relative cost reduction from another update would be at most ``tolerance``.
    The input is read several times, so cache it if it is expensive to compute.
    """
    if k < 1 or max_iterations < 1:
        raise ValueError("k-means needs at least one cluster and one iteration")
    rows = rows.select("id", col(vector).alias("vec"))
    clusters = measure_clusters(rows, seed_centres(rows, k, seed, width))
    for _ in range(max_iterations):
        if clusters.gain <= tolerance * clusters.cost:
            break
        clusters = measure_clusters(rows, clusters.means)
    return clusters


def seed_centres(
    rows: DataFrame, k: int, seed: int = 42, width: int | None = None
) -> np.ndarray:
    """Compute initial centres in two passes.

    A uniform sample gives coarse centres. A second sample favours rows far from them, so that small,
    distant clusters are included, and is weighted to represent the full dataset (priority sampling:
    Duffield, Lund and Thorup, 2007).
    """
    sample_size = max(SEED_ROWS, SEED_ROWS_PER_CLUSTER * k)
    uniform_sample = sample_landmarks(rows, sample_size, seed, width).vectors
    if not len(uniform_sample):
        return uniform_sample
    coarse_centres = cluster_sample(
        uniform_sample, np.ones(len(uniform_sample)), k, seed, tries=1
    )
    base_weight = max(
        find_nearest_centres(uniform_sample, coarse_centres)[1].mean(),
        1e-12 * squared_norms(uniform_sample).mean(),
        1e-150,
    )

    def compute_weights(vectors):
        return [find_nearest_centres(vectors, coarse_centres)[1] + base_weight]

    weighted = map_vectors(
        rows,
        compute_weights,
        "weight DOUBLE",
        {"vec": coarse_centres.shape[1]},
        ["id", "vec"],
    )
    ranked = weighted.withColumn("priority", col("weight") / uniform_draw("id", seed))
    top_rows = take_ordered(ranked, sample_size + 1, desc("priority")).toArrow()
    priority_sample = top_rows[:sample_size]
    threshold = top_rows["priority"].to_numpy()[sample_size:].sum()
    sample_weights = np.maximum(1.0, threshold / priority_sample["weight"].to_numpy())
    # Keep the coarse centres as candidates in case the priority sample contains only outliers.
    candidates = np.vstack([to_matrix(priority_sample["vec"]), coarse_centres])
    return cluster_sample(
        candidates,
        np.concatenate([sample_weights, np.ones(len(coarse_centres))]),
        k,
        seed,
    )


def cluster_sample(
    vectors: np.ndarray, weights: np.ndarray, k: int, seed: int, tries: int = SEED_TRIES
) -> np.ndarray:
    """Run weighted k-means ``tries`` times on an in-memory sample and return the lowest-cost centres."""
    rng = np.random.default_rng(seed % 2**64)
    results = []
    for _ in range(tries):
        centres = _init_kmeans_plus_plus(vectors, weights, k, rng)
        labels, sq_dists = find_nearest_centres(vectors, centres)
        for _ in range(SEED_ITERATIONS):
            cluster_weights = np.bincount(labels, weights, len(centres))
            offsets = sum_by_label(
                (vectors - centres[labels]) * weights[:, None], labels, len(centres)
            )
            centres = (
                centres
                + offsets / np.where(cluster_weights > 0, cluster_weights, 1)[:, None]
            )
            previous_labels, (labels, sq_dists) = labels, find_nearest_centres(
                vectors, centres
            )
            if (labels == previous_labels).all():
                break
        results.append((weights @ sq_dists, centres))
    min_cost = min(cost for cost, _ in results)
    return next(centres for cost, centres in results if cost <= min_cost * (1 + 1e-9))


def _init_kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++, choosing each centre as the best of a few candidates sampled by squared distance."""
    centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    sq_dists = squared_norms(vectors - vectors[centre_indices[0]])
    while len(centre_indices) < k and (cost := weights @ sq_dists) > 0:
        candidates = rng.choice(
            len(vectors), size=3 + int(np.log(k)), p=weights * sq_dists / cost
        )
        candidate_sq_dists = np.minimum(
            sq_dists[:, None], squared_distances(vectors, vectors[candidates])
        )
        best = (weights @ candidate_sq_dists).argmin()
        centre_indices.append(candidates[best])
        sq_dists = candidate_sq_dists[:, best]
    return vectors[centre_indices]
