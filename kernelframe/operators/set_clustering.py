"""Exact spectral clustering of many independent point sets that share one table.

Every set is clustered by the same rule. The first centre is the point farthest from the one with the
smallest id, each further centre is the point farthest from those before it, and Lloyd's iterations run
until all centres are at rest. Clusters are numbered in the order of their starting points. Only distances
in the embedding enter, so neither the signs of the eigenvectors nor the solver that found them matter.

A set that fits a task is solved there. All larger ones are tiled and solved together in shared jobs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from kernelframe.functions.batches import (
    arrow_schema,
    extend_schema,
    to_matrix,
    to_table,
)
from kernelframe.functions.dense import (
    leading_eigenpairs,
    find_nearest_centres,
    squared_norms,
)
from kernelframe.functions.kernels import Kernel
from kernelframe.operators import tiles
from kernelframe.operators.eigensolver import MAX_STEPS
from kernelframe.operators.kmeans import Clusters, compute_cluster_stats
from kernelframe.operators.pieces import ShardedGroups
from kernelframe.operators.set_embedding import embed_sets
from kernelframe.session import fixed_plans, task_slots
from kernelframe.storage import IterationCheckpointer, materialize

MAX_IN_TASK_ROWS = 2048
# Embedded points count as equal within this squared distance, relative to their squared length.
SAME_POINT = 1e-14
RESULT = "label INT, eigenvalues ARRAY<DOUBLE>, residual DOUBLE"


def cluster_each_group(
    rows: DataFrame,
    group: str,
    kernel: Kernel,
    k: int,
    max_iterations: int = 20,
    seed: int = 42,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Replace ``vec`` by ``label`` and the ``eigenvalues`` of the row's group. Rows without a group are dropped.

    ``residual`` is 0 for a set that was solved directly. For a larger one it is within the solver's tolerance,
    unless ``max_steps`` cut that set's solve short.
    """
    kept = [name for name in rows.columns if name != "vec"]
    schema = extend_schema(rows, kept, RESULT)
    layout = arrow_schema(schema)

    def in_task(members):
        eigenvalues, coords = _embed_local(to_matrix(members["vec"]), kernel, k)
        labels = find_nearest_centres(
            coords,
            _fit_centres_local(members["id"].to_numpy(), coords, k, max_iterations),
        )[0]
        results = (
            labels,
            np.tile(eigenvalues, (len(members), 1)),
            np.zeros(len(members)),
        )
        return to_table([*(members[name] for name in kept), *results], layout)

    counted = tiles.with_block_counts(rows, group, MAX_IN_TASK_ROWS)
    small = counted.filter("_blocks = 1").repartition(
        task_slots(rows.sparkSession), group
    )
    clustered = small.groupBy(group).applyInArrow(in_task, schema)
    large = materialize(counted.filter("_blocks > 1"))
    if large.isEmpty():
        return clustered
    with fixed_plans(rows.sparkSession):
        solved = embed_sets(
            ShardedGroups(large.withColumnRenamed(group, "_set"), "_set"),
            kernel,
            k,
            seed,
            max_steps,
        )
        embedded = ShardedGroups(
            materialize(large.drop("vec").join(solved, "id")), group
        )
        centres = _fit_centres_distributed(embedded, k, max_iterations)

    def label(piece, own):
        return [
            find_nearest_centres(to_matrix(piece["coords"]), own)[0],
            piece["eigenvalues"],
            piece["residual"],
        ]

    return clustered.unionByName(embedded.map(centres, label, kept, RESULT))


def _find_best_candidate(
    ids: np.ndarray, coords: np.ndarray, chosen: list[np.ndarray]
) -> tuple[float, int, list[float]]:
    """The best next starting point among some, as a tuple that sorts last. ``chosen[0]`` is no centre."""
    distances = (
        find_nearest_centres(coords, np.array(chosen[1:] or chosen))[1]
        if chosen
        else np.zeros(len(ids))
    )
    best = np.lexsort([ids, -distances])[0]
    return float(distances[best]), -int(ids[best]), coords[best].tolist()


def _add_centre(
    chosen: list[np.ndarray], candidate: tuple[float, int, list[float]]
) -> tuple[list[np.ndarray], bool]:
    """Add the best candidate, unless it is a centre already."""
    distance, _, point = candidate
    is_new = (
        len(chosen) < 2 or distance > SAME_POINT * squared_norms(np.array([point]))[0]
    )
    return ([*chosen, np.array(point)] if is_new else chosen), False


def _update_centres(centres: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, bool]:
    """One Lloyd iteration from a set's tally, and whether its centres were at rest."""
    clusters = Clusters.from_tally(centres, total)
    return (centres if clusters.at_rest else clusters.means), clusters.at_rest


def _fit_centres_local(
    ids: np.ndarray, coords: np.ndarray, k: int, max_iterations: int
) -> np.ndarray:
    chosen = []
    for _ in range(k + 1):
        chosen, _ = _add_centre(chosen, _find_best_candidate(ids, coords, chosen))
    centres = np.array(chosen[1:])
    for _ in range(max_iterations):
        centres, at_rest = _update_centres(
            centres, compute_cluster_stats(coords, centres)
        )
        if at_rest:
            break
    return centres


def _fit_centres_distributed(
    embedded: ShardedGroups, k: int, max_iterations: int
) -> DataFrame:
    """:func:`_centres_in_task` for every set, with one pass over all of them for each of its steps."""

    def candidate(piece, chosen):
        return _find_best_candidate(
            piece["id"].to_numpy(), to_matrix(piece["coords"]), chosen
        )

    def choose_last(chosen, best):
        return np.array(_add_centre(chosen, best)[0][1:]), False

    def tally_of(piece, centres):
        return compute_cluster_stats(to_matrix(piece["coords"]), centres)

    states = embedded.initial([])
    saved = IterationCheckpointer()
    for advance in [_add_centre] * k + [choose_last]:
        states = saved.save(embedded.update(states, candidate, max, advance))
    for _ in range(max_iterations):
        states = saved.save(embedded.update(states, tally_of, np.add, _update_centres))
        if not states.filter("NOT is_done").count():
            break
    return states


def _embed_local(
    vectors: np.ndarray, kernel: Kernel, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues and the embedding. Equal vectors are solved as one weighted point."""
    distinct, back, copies = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    affinity = kernel.matrix(distinct, distinct)
    scales = np.sqrt(copies / (affinity @ copies))
    eigenvalues, eigenvectors = leading_eigenpairs(
        affinity * np.outer(scales, scales), k
    )
    return eigenvalues, (eigenvectors / np.sqrt(copies)[:, None])[back]
