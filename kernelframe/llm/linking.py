"""Connected components from pairwise comparisons within groups of any size, without materializing the pairs.

Nodes are compared in cells of bounded size, and each cell emits only a spanning forest of its edges. A group
that fits in one cell is resolved there. Larger groups are split into blocks that each include the group's pivot,
which merges many similar nodes into one core component in linear time. Groups with many non-core nodes are
then split into subgroups without separating linked nodes, and the subgroups are processed the same way. Remaining
non-core nodes are compared with the rest of their group block by block, so no edge between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kernelframe.functions.batches import arrow_schema, to_batch
from kernelframe.functions.runtime import freeze_worker_gc
from kernelframe.llm.components import LINKS, connected_components, with_components
from kernelframe.llm.keys import MIN_ROWS_PER_SALT, join_groups
from kernelframe.operators.joins import Salting
from kernelframe.session import task_slots
from kernelframe.storage import materialize

# Takes a cell's payloads. Returns a function that reports which candidate members are linked to a given member.
ComparatorFactory = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]
# Takes ``node, load`` and the payloads. Returns members for :func:`plan_group_blocks`; linked nodes must share a group.
RegroupFunction = Callable[[DataFrame, DataFrame], DataFrame]
# With at most this many non-core blocks, comparing them with the whole group is cheaper than regrouping.
FEW_STRAY_BLOCKS = 3


def plan_group_blocks(members: DataFrame) -> DataFrame:
    """Drop singleton groups and add each remaining group's ``size, n_blocks, pivot`` to its members.

    ``members`` has columns ``group, node, load, weight``. ``load`` is the fraction of a block that the node
    occupies, and the node with the highest ``weight`` is the pivot.
    """
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"),
        _n_blocks(F.sum("load")).alias("n_blocks"),
        max_by("node", "weight").alias("pivot"),
    )
    n_members = members.count()
    group_stats = materialize(group_stats.filter("size > 1"), n_members)
    return materialize(
        join_groups(members.drop("weight"), group_stats, "group", "size", "node"),
        n_members,
    )


def find_approximate_components(
    block_plan: DataFrame, payloads: DataFrame, comparison: ComparatorFactory
) -> DataFrame:
    """Compute approximate components in linear time, covering every edge within each group.

    Groups that fit in one cell are compared exactly; larger groups are assumed to be connected. ``block_plan``
    comes from :func:`plan_group_blocks`, and ``payloads`` holds each ``node`` with its binary ``payload``.
    """
    cells = (
        block_plan.filter("n_blocks = 1")
        .groupBy("group")
        .agg(collect_list("node").alias("nodes"))
    )
    edges = _forests(cells, payloads.withColumn("component", col("node")), comparison)
    return connected_components(
        edges.union(block_plan.filter("n_blocks > 1").select("node", "pivot")),
        payloads.count(),
    )


def find_exact_components(
    block_plan: DataFrame,
    payloads: DataFrame,
    comparison: ComparatorFactory,
    regroup: RegroupFunction,
) -> DataFrame:
    """Compute exact components within disjoint groups, in the output format of :func:`connected_components`."""
    n_nodes = payloads.count()

    def merge_components(components, cells, salting=Salting(None)):
        new_edges = _forests(
            cells, with_components(payloads, components), comparison, salting
        )
        return connected_components(components.union(new_edges), n_nodes)

    components = merge_components(
        block_plan.select("node", "pivot").toDF("node", "other").limit(0),
        *_build_pivot_cells(block_plan),
    )
    unresolved, max_non_core_blocks = _find_unresolved_members(block_plan, components)
    if max_non_core_blocks > FEW_STRAY_BLOCKS:
        needs_regroup = col("stray_blocks") > FEW_STRAY_BLOCKS
        subgroups = plan_group_blocks(
            regroup(
                materialize(
                    unresolved.filter(needs_regroup).select("node", "load"), n_nodes
                ),
                payloads,
            )
        )
        components = merge_components(components, *_build_pivot_cells(subgroups))
        unresolved, max_non_core_blocks = _find_unresolved_members(
            subgroups.unionByName(unresolved.filter(~needs_regroup), True), components
        )
    return (
        merge_components(components, _build_non_core_cells(unresolved))
        if max_non_core_blocks
        else components
    )


def _build_pivot_cells(block_plan: DataFrame) -> tuple[DataFrame, Salting]:
    """Return one cell per block, including its group's pivot, and the salting for pivots shared by many cells."""
    blocks = block_plan.groupBy("group", "pivot", _block("n_blocks")).agg(
        collect_list("node").alias("nodes")
    )
    pivots = block_plan.filter("node = pivot AND n_blocks > 1").select(
        "node", "n_blocks"
    )
    cells = blocks.select(array_union("nodes", array("pivot")).alias("nodes"))
    return cells, Salting.from_counts(pivots, MIN_ROWS_PER_SALT)


def _find_unresolved_members(
    block_plan: DataFrame, components: DataFrame
) -> tuple[DataFrame | None, int]:
    """Return the members of multi-block groups with multiple components, and the maximum non-core block count."""
    members = block_plan.filter("n_blocks > 1").select(
        "group", "node", "load", "n_blocks"
    )
    if not (n_members := members.count()):
        return None, 0
    members = materialize(with_components(members, components), n_members)
    component_stats = members.groupBy("group", "component").agg(
        F.sum("load").alias("load"), count("*").alias("size")
    )
    group_stats = component_stats.groupBy("group").agg(
        F.sum("size").alias("size"),
        count("*").alias("n_components"),
        max_by("component", "load").alias("core"),
        _n_blocks(F.max("load")).alias("core_blocks"),
        _n_blocks(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    group_stats = materialize(group_stats.filter("n_components > 1"), n_members)
    if not (max_non_core_blocks := group_stats.agg(F.max("stray_blocks")).first()[0]):
        return None, 0
    return (
        join_groups(members, group_stats, "group", "size", "node"),
        max_non_core_blocks,
    )


def _n_blocks(load: Column) -> Column:
    return greatest(ceil(load), lit(1))


def _block(n_blocks_col: str) -> Column:
    """Hash a node to a block. The hash ignores the group, so groups with the same nodes produce identical cells."""
    return pmod(xxhash64("node"), n_blocks_col)


def _build_non_core_cells(members: DataFrame) -> DataFrame:
    """Build one cell per pair of blocks in a group, skipping pairs of two core blocks."""
    in_core = col("component") == col("core")
    non_core_blocks = col("stray_blocks")
    block_id = when(in_core, non_core_blocks + _block("core_blocks")).otherwise(
        _block("stray_blocks")
    )
    n_partners = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + col("core_blocks")
    )
    blocks = members.groupBy(
        "group", block_id.alias("block"), n_partners.alias("n_partners")
    )
    blocks = blocks.agg(collect_list("node").alias("nodes"))
    block_pairs = blocks.withColumn(
        "partner", explode(sequence(lit(0), col("n_partners") - 1))
    )
    cells = block_pairs.filter("partner != block").groupBy(
        "group", sort_array(array("block", "partner"))
    )
    return cells.agg(flatten(collect_list("nodes")).alias("nodes"))


def _forests(
    cells: DataFrame,
    payloads: DataFrame,
    comparison: ComparatorFactory,
    salting: Salting = Salting(None),
) -> DataFrame:
    """Return spanning forest edges between the existing ``component`` values in each distinct cell of ``nodes``."""
    schema = arrow_schema(LINKS)

    def find_partition_edges(batches):
        freeze_worker_gc()
        for batch in batches:
            components, payload_values = batch["members"].values.flatten()
            edges = []
            for start, end in pairwise(batch["members"].offsets.to_numpy()):
                edges += _find_spanning_edges(
                    components[start:end].to_numpy(),
                    comparison(payload_values[start:end].to_pylist()),
                )
            yield to_batch(np.array(edges, np.int64).reshape(-1, 2).T, schema)

    distinct_cells = cells.select(sort_array("nodes").alias("nodes")).distinct()
    members = distinct_cells.select(xxhash64("nodes").alias("cell"), "nodes")
    members = members.select("cell", explode_outer("nodes").alias("node"))
    members = salting.join(members, payloads.hint("merge"), "node", by="cell")
    # An explicit partition count prevents AQE from coalescing by data size, which is a poor proxy for compute cost here.
    grouped = members.repartition(task_slots(cells.sparkSession), "cell").groupBy(
        "cell"
    )
    return grouped.agg(
        collect_list(struct("component", "payload")).alias("members")
    ).mapInArrow(find_partition_edges, LINKS)


def _find_spanning_edges(
    components: np.ndarray, comparator: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Traverse a cell, yielding an edge from each reached component to its root. Visited components are skipped."""
    unvisited = np.argsort(components, kind="stable")
    while len(unvisited) > 1:
        root = components[unvisited[0]]
        is_reached = components[unvisited] == root
        frontier = list(unvisited[is_reached])
        unvisited = unvisited[~is_reached]
        while frontier and len(unvisited):
            reached = components[unvisited[comparator(frontier.pop(), unvisited)]]
            if len(reached):
                is_reached = np.isin(components[unvisited], reached)
                frontier.extend(unvisited[is_reached])
                unvisited = unvisited[~is_reached]
                yield from ((component, root) for component in set(reached))
