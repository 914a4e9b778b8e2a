"""Exact spectral embeddings for many groups of points, each too large for a single task.

Each group has its own block eigensolver. The solvers run in lockstep, so the number of Spark jobs does not
depend on the number of groups. Per-group state (the coarse graph and the next solver step) is stored in
DataFrames and never collected to the driver.

Each group is split into regions, and each region into patches of bounded size. A shard contains whole patches,
so they can be solved in the same pass that updates the basis. Shards also serve as the blocks of the group's
tiles, which stay cached for the whole solve.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from kernelframe.functions.batches import (
    arrow_schema,
    extend_schema,
    to_matrix,
    to_table,
)
from kernelframe.functions.dense import group_indices_by_label, find_nearest_centres
from kernelframe.functions.kernels import Kernel
from kernelframe.functions.vectors import gaussian_vector, uniform_draw, vector_sum
from kernelframe.operators import coarsening
from kernelframe.operators.coarsening import (
    CoarseGraph,
    select_farthest_first_centres,
    make_region_affinity_aggregator,
    solve_patch,
)
from kernelframe.operators.eigensolver import (
    ADVANCED,
    MAX_STEPS,
    TOLERANCE,
    Step,
    merge_summaries,
    summarize,
)
from kernelframe.operators.exact import PRODUCTS, SPARE_GUESSES, tile_products
from kernelframe.operators.kernel_matrix import CELLS_SCHEMA
from kernelframe.operators.pieces import ShardedGroups, serialize_state
from kernelframe.operators.tiles import CachedTiles
from kernelframe.storage import IterationCheckpointer, materialize

logger = logging.getLogger(__name__)

REGIONS_PER_BLOCK = 256
EMBEDDING_SCHEMA = "coords ARRAY<DOUBLE>, eigenvalues ARRAY<DOUBLE>, residual DOUBLE"


def embed_sets(
    groups: ShardedGroups,
    kernel: Kernel,
    k: int,
    seed: int = 42,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return each ``id`` with its ``coords``, its group's ``eigenvalues`` and their largest relative ``residual``.

    Each group stops iterating as soon as it converges. A group that has not converged after ``max_steps`` does
    not block the others: its best estimates are returned with their residual, and a warning is logged.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be positive")
    group = groups.group
    block_size = 2 * k + SPARE_GUESSES
    points = ShardedGroups(groups.rows.select(group, "_blocks", "id", "vec"), group)
    assigned_points = ShardedGroups(materialize(_assign_patches(points, seed)), group)
    keys = [group, "_blocks", "_piece", "id"]
    with CachedTiles.of_groups(
        assigned_points.rows.select(*keys, "vec"), group
    ) as tiles:

        def with_kernel_product(df, columns, n_columns, scale):
            operand_df = df.selectExpr(
                *keys, f"{columns} AS block", f"{scale} AS scale"
            )
            partial_products_df = tiles.map(
                operand_df, tile_products(kernel, n_columns), PRODUCTS
            )
            products_df = partial_products_df.groupBy("id").agg(
                vector_sum("product", n_columns).alias("product")
            )
            return df.join(products_df.hint("merge"), "id")

        graphs_df = materialize(
            _build_coarse_graphs(
                tiles,
                assigned_points.rows.select(*keys, "region"),
                group,
                kernel,
                block_size - k,
            )
        )
        initial_basis_df = _with_initial_basis(
            assigned_points, graphs_df, block_size, seed
        )
        # As in the single-group solver, append a column of ones so the first product also yields the degrees.
        initial_state_df = with_kernel_product(
            initial_basis_df, "concat(basis, array(1D))", block_size + 1, "1D"
        ).selectExpr(
            *assigned_points.rows.columns,
            f"sqrt(product[{block_size}]) AS root_degree",
            "transform(basis, x -> x * root_degree) AS basis",
            f"transform(slice(product, 1, {block_size}), x -> x / root_degree) AS image",
        )
        multiply = partial(
            with_kernel_product,
            columns="search",
            n_columns=block_size,
            scale="1 / root_degree",
        )
        return _run_solvers(
            ShardedGroups(initial_state_df, group),
            graphs_df,
            multiply,
            kernel,
            k,
            block_size,
            max_steps,
        )


def _run_solvers(
    initial_groups: ShardedGroups,
    graphs_df: DataFrame,
    multiply: Callable,
    kernel: Kernel,
    k: int,
    block_size: int,
    max_steps: int,
) -> DataFrame:
    """Run each group's solver to convergence or ``max_steps``. Search directions are zero-padded to ``block_size``."""

    def summarize_shard(shard, _):
        return summarize(shard, _n_regions(shard))

    def plan_step(is_last_step, previous_step, summary, coarse_graph):
        step = Step.plan(summary, previous_step, k, block_size, coarse=coarse_graph)
        return step, step.is_done or is_last_step

    def apply_step(shard, step):
        basis, image, search = step.advance(shard)
        vectors = to_matrix(shard["vec"])
        root_degrees = shard["root_degree"].to_numpy()
        for indices in group_indices_by_label(shard["patch"].to_numpy()).values():
            normalized_affinity = kernel.matrix(
                vectors[indices], vectors[indices]
            ) / np.outer(root_degrees[indices], root_degrees[indices])
            search[indices] = solve_patch(normalized_affinity, search[indices])
        return (
            basis,
            image,
            np.pad(
                step.shifted(search, shard), [(0, 0), (0, block_size - search.shape[1])]
            ),
        )

    def extract_embedding(shard, step):
        coords = to_matrix(shard["image"]) @ step.weights
        return (
            coords,
            np.tile(step.eigenvalues, (len(shard), 1)),
            np.full(len(shard), step.error),
        )

    passthrough_cols = initial_groups.rows.drop("basis", "image").columns
    basis_checkpointer = IterationCheckpointer()
    step_checkpointer = IterationCheckpointer()
    state_df = initial_groups.rows
    steps_df = ShardedGroups(graphs_df, initial_groups.group).initial(None)
    embedding_dfs = []
    for step_number in range(1, max_steps + 1):
        active_groups = ShardedGroups(
            basis_checkpointer.save(state_df), initial_groups.group
        )
        plan_next_step = partial(plan_step, step_number == max_steps)
        steps_df = step_checkpointer.save(
            active_groups.update(
                steps_df, summarize_shard, merge_summaries, plan_next_step, graphs_df
            )
        )
        n_groups, n_done = steps_df.agg(count("*"), count_if("is_done")).first()
        logger.debug(
            "set solver step %d: %d of %d sets are done", step_number, n_done, n_groups
        )
        if n_done:
            embedding_dfs.append(
                materialize(
                    active_groups.map(
                        steps_df.filter("is_done"),
                        extract_embedding,
                        ["id"],
                        EMBEDDING_SCHEMA,
                    )
                )
            )
        if n_done == n_groups:
            break
        steps_df = steps_df.filter("NOT is_done")
        state_df = multiply(
            active_groups.map(steps_df, apply_step, passthrough_cols, ADVANCED)
        )
        state_df = state_df.selectExpr(
            *passthrough_cols,
            "concat(basis, search) AS basis",
            "concat(image, product) AS image",
        )
    if step_number == max_steps and (
        n_unconverged := embedding_dfs[-1].filter(col("residual") > TOLERANCE).count()
    ):
        logger.warning(
            "%d points are in sets that did not converge in %d steps",
            n_unconverged,
            max_steps,
        )
    return reduce(DataFrame.union, embedding_dfs)


def _n_regions(shard: pa.Table) -> int:
    return min(coarsening.MAX_REGIONS, REGIONS_PER_BLOCK * shard["_blocks"][0].as_py())


def _assign_patches(groups: ShardedGroups, seed: int) -> DataFrame:
    """Assign each point a ``region``, a ``patch`` and a shard (``_piece``), keeping each patch in one shard.

    Oversized regions, such as those with many duplicate points, are randomly split into patches.
    """
    randomized_groups = ShardedGroups(
        groups.rows.withColumn("_draw", uniform_draw("id", seed)), groups.group
    )
    checkpointer = IterationCheckpointer()

    def sample_candidates(*tables):
        candidates = pa.concat_tables(
            table.select(["_blocks", "_draw", "vec"]) for table in tables
        )
        return candidates.take(
            np.argsort(candidates["_draw"])[
                : coarsening.CANDIDATES_PER_REGION * _n_regions(candidates)
            ]
        )

    def choose_centres(_, candidates):
        return (
            select_farthest_first_centres(
                to_matrix(candidates["vec"]), _n_regions(candidates)
            ),
            True,
        )

    def count_region_members(shard, centres):
        return np.bincount(
            find_nearest_centres(to_matrix(shard["vec"]), centres)[0],
            minlength=len(centres),
        )

    def assign_points(shard, region_stats):
        centres, sizes = region_stats
        regions = find_nearest_centres(to_matrix(shard["vec"]), centres)[0]
        patch_counts = np.ceil(sizes / coarsening.PATCH_ROWS)
        relative_offsets = (
            np.floor(shard["_draw"].to_numpy() * patch_counts[regions])
            / patch_counts[regions]
        )
        # A patch's id is the approximate number of the group's points in all preceding patches.
        patch_ids = (sizes.cumsum() - sizes)[regions] + (
            relative_offsets * sizes[regions]
        ).astype(np.int64)
        return (
            regions,
            patch_ids,
            patch_ids * shard["_blocks"][0].as_py() // sizes.sum(),
        )

    centres_df = randomized_groups.update(
        randomized_groups.initial(None),
        lambda shard, _: sample_candidates(shard),
        sample_candidates,
        choose_centres,
    )
    region_stats_df = randomized_groups.update(
        checkpointer.save(centres_df),
        count_region_members,
        np.add,
        lambda *region_stats: (region_stats, True),
    )
    return randomized_groups.map(
        checkpointer.save(region_stats_df),
        assign_points,
        groups.rows.columns,
        "region BIGINT, patch BIGINT, _piece BIGINT",
    )


def _build_coarse_graphs(
    tiles: CachedTiles,
    regions_df: DataFrame,
    group: str,
    kernel: Kernel,
    n_guesses: int,
) -> DataFrame:
    """Build each group's coarse graph, serialized in ``reserve`` with its leading eigenvectors in ``state``."""
    keys = [group, "_blocks"]
    aggregate_affinities = make_region_affinity_aggregator(kernel)
    schema = extend_schema(regions_df, keys, "state BINARY, reserve BINARY")
    pa_schema = arrow_schema(schema)

    def compute_tile_edges(low, high):
        edges = aggregate_affinities(low, high)
        return [*(low[name].take(np.zeros_like(edges[0])) for name in keys), *edges]

    def build_group_graph(half_edges):
        graph = CoarseGraph.of_halves(half_edges)
        states = graph.eigenvectors[:, :n_guesses], graph
        return to_table(
            [
                *(half_edges[name][:1] for name in keys),
                *([serialize_state(state)] for state in states),
            ],
            pa_schema,
        )

    partial_edges_df = tiles.map(
        regions_df, compute_tile_edges, extend_schema(regions_df, keys, CELLS_SCHEMA)
    )
    edges_df = partial_edges_df.groupBy(*keys, "row_id", "col_id").agg(
        F.sum("value").alias("value")
    )
    return edges_df.groupBy(group).applyInArrow(build_group_graph, schema)


def _with_initial_basis(
    assigned_points: ShardedGroups, graphs_df: DataFrame, n_vectors: int, seed: int
) -> DataFrame:
    """Add ``basis``: the group's coarse graph eigenvectors, padded with random vectors to cover missing directions."""

    def build_basis(shard, coarse_eigenvectors):
        return [
            np.hstack(
                [
                    coarse_eigenvectors[shard["region"].to_numpy()],
                    to_matrix(shard["_noise"]),
                ]
            )[:, :n_vectors]
        ]

    points_with_noise = ShardedGroups(
        assigned_points.rows.withColumn(
            "_noise", gaussian_vector("id", n_vectors, seed)
        ),
        assigned_points.group,
    )
    return points_with_noise.map(
        graphs_df, build_basis, assigned_points.rows.columns, "basis ARRAY<DOUBLE>"
    )
