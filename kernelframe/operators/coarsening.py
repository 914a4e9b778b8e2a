"""Coarsen an affinity graph to one node per region of closely connected points.

Many isolated clusters, or elongated ones, concentrate the normalized eigenvalues just below 1, and an
unpreconditioned solver needs hundreds of iterations to separate them. Their eigenvectors are almost constant
on each region, so the coarse graph provides both a good initial guess and a correction at every iteration.
Variation within regions is corrected by exact solves on small patches. Together these form an additive Schwarz
preconditioner; see Toselli and Widlund, "Domain Decomposition Methods", 2005.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kernelframe.functions.batches import map_vectors, to_matrix
from kernelframe.functions.dense import (
    leading_eigenpairs,
    find_nearest_centres,
    squared_norms,
)
from kernelframe.functions.kernels import Kernel
from kernelframe.operators.cells import sum_duplicates
from kernelframe.operators.kernel_matrix import CELLS_SCHEMA
from kernelframe.operators.sampling import sample_landmarks
from kernelframe.operators.tiles import (
    TileFunction,
    map_symmetric_tiles,
    iter_symmetric_subtiles,
)

MAX_REGIONS = 1024
CANDIDATES_PER_REGION = 4
PATCH_ROWS = 256
# Keeps the corrections finite along eigenvectors whose eigenvalue is 1.
SHIFT = 1e-6


@dataclass(frozen=True, eq=False)
class CoarseGraph:
    """Eigenpairs of ``K·u = λ·D·u`` with ``u`` constant per region, for positive ``λ`` in descending order."""

    eigenvalues: np.ndarray
    eigenvectors: np.ndarray

    @classmethod
    def of(
        cls, normalized_affinity: np.ndarray, sqrt_degrees: np.ndarray
    ) -> CoarseGraph:
        """Build the graph from the regions' normalized affinity and the square roots of their degrees."""
        eigenvalues, eigenvectors = leading_eigenpairs(normalized_affinity)
        return cls(eigenvalues, eigenvectors / sqrt_degrees[:, None])

    @classmethod
    def of_halves(cls, affinity_sums: pa.Table) -> CoarseGraph:
        """Build the graph from the cells of :func:`make_region_affinity_aggregator`, summed over all tiles."""
        rows, columns, values = (
            affinity_sums[name].to_numpy() for name in ("row_id", "col_id", "value")
        )
        affinity = np.zeros((rows.max() + 1,) * 2)
        affinity[rows, columns] = values
        affinity = affinity + affinity.T
        sqrt_degrees = np.sqrt(affinity.sum(axis=1))
        return cls.of(affinity / np.outer(sqrt_degrees, sqrt_degrees), sqrt_degrees)

    @property
    def n_regions(self) -> int:
        """The number of nodes in the graph."""
        return len(self.eigenvectors)

    def shifts(self, residual_sums: np.ndarray) -> np.ndarray:
        """Compute the coarse correction from per-region residual sums, amplifying slowly converging components."""
        gains = self.eigenvalues / (1 + SHIFT - self.eigenvalues)
        return self.eigenvectors * gains @ (self.eigenvectors.T @ residual_sums)


def coarsen_points(
    df: DataFrame, kernel: Kernel, n_points: int, width: int, seed: int
) -> tuple[np.ndarray, CoarseGraph]:
    """Select region centres for a point set and build their coarse graph in one pass over the tiles."""
    candidates = sample_landmarks(
        df, CANDIDATES_PER_REGION * MAX_REGIONS, seed, width
    ).vectors
    centres = select_farthest_first_centres(candidates, MAX_REGIONS)
    assigned_df = with_regions(df.select("id", "vec"), centres)
    cells_df = map_symmetric_tiles(
        assigned_df,
        n_points,
        make_region_affinity_aggregator(kernel),
        CELLS_SCHEMA,
        width,
    )
    return centres, CoarseGraph.of_halves(sum_duplicates(cells_df).toArrow())


def select_farthest_first_centres(
    candidates: np.ndarray, max_centres: int
) -> np.ndarray:
    """Select up to ``max_centres`` distinct centres by farthest-first traversal, so isolated clusters are covered."""
    centre_indices = []
    sq_dists = np.full(len(candidates), np.inf)
    while len(centre_indices) < max_centres and sq_dists.any():
        centre_indices.append(sq_dists.argmax())
        sq_dists = np.minimum(
            sq_dists, squared_norms(candidates - candidates[centre_indices[-1]])
        )
    return candidates[centre_indices]


def with_regions(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add a ``region`` column with the index of the centre nearest to each row's ``vec``."""
    inputs = {"vec": centres.shape[1]}
    return map_vectors(
        df,
        lambda vectors: [find_nearest_centres(vectors, centres)[0]],
        "region BIGINT",
        inputs,
        df.columns,
    )


def make_region_affinity_aggregator(kernel: Kernel) -> TileFunction:
    """Return a function that sums a symmetric tile's affinities by ``region`` pair.

    The resulting cells must be added to their transpose to form the full affinity matrix.
    """

    def group_by_region(block):
        block = block.sort_by("region")
        return to_matrix(block["vec"]), *np.unique(
            block["region"].to_numpy(), return_inverse=True
        )

    def aggregate_tile(low, high):
        (low_vectors, low_regions, low_indices), (
            high_vectors,
            high_regions,
            high_indices,
        ) = map(group_by_region, (low, high))
        sums = np.zeros((len(low_regions), len(high_regions)))
        for i, j, is_off_diagonal in iter_symmetric_subtiles(low, high):
            rows, row_starts = np.unique(low_indices[i], return_index=True)
            columns, col_starts = np.unique(high_indices[j], return_index=True)
            partial_sums = np.add.reduceat(
                kernel.matrix(low_vectors[i], high_vectors[j]), col_starts, axis=1
            )
            sums[np.ix_(rows, columns)] += np.add.reduceat(partial_sums, row_starts) * (
                1 if is_off_diagonal else 0.5
            )
        rows, columns = np.nonzero(sums)
        return low_regions[rows], high_regions[columns], sums[rows, columns]

    return aggregate_tile


def solve_patch(normalized_affinity: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve for a patch's local correction using its diagonal block of the normalized affinity matrix."""
    return np.linalg.solve(
        (1 + SHIFT) * np.eye(len(normalized_affinity)) - normalized_affinity, residuals
    )
