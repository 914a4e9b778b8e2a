"""Connected components of an edge list.

In each iteration, every node picks the minimum of itself and its neighbours as its parent. Its edge to that
parent is redirected to the grandparent, and its other edges to the parents of both endpoints. The edge count never
grows, and the iteration count is roughly logarithmic in the size of the largest component. See Liu and Tarjan,
"Simple Concurrent Labeling Algorithms for Connected Components", 2019.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least

from kernelframe.functions.batches import arrow_schema, to_batch
from kernelframe.functions.runtime import freeze_worker_gc
from kernelframe.llm.keys import MIN_ROWS_PER_SALT
from kernelframe.operators.joins import Salting
from kernelframe.storage import IterationCheckpointer, materialize

LINKS = "node BIGINT, other BIGINT"
CONTRACTED_LINKS = 1 << 20


def connected_components(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Given edges ``node, other``, return an edge from each non-root node to its component's root (smallest node).

    ``n_nodes`` is an estimate of the node count, used only to size the tasks.
    """
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    while True:
        edges = edge_checkpointer.save(_contracted(_canonicalize_edges(edges)), n_nodes)
        by_node = edges.union(edges.select("other", "node")).groupBy("node")
        parent = least("node", F.min("other")).alias("parent")
        has_multiple_neighbours = F.min("other") < F.max("other")
        nodes = node_checkpointer.save(
            by_node.agg(
                parent,
                has_multiple_neighbours.alias("has_rival"),
                count("*").alias("degree"),
            ),
            n_nodes,
        )
        n_unconverged, max_degree = nodes.agg(
            expr("count_if(parent < node AND has_rival)"), F.max("degree")
        ).first()
        if not n_unconverged:
            return materialize(
                nodes.filter("parent < node").selectExpr("node", "parent AS other"),
                n_nodes,
            )
        salting = Salting(None)
        if max_degree > MIN_ROWS_PER_SALT:
            salting = Salting.from_counts(
                nodes.select("node", "degree"), MIN_ROWS_PER_SALT
            )
        for endpoint in ("node", "other"):
            edges = salting.join(
                edges,
                nodes.selectExpr(f"node AS {endpoint}", f"parent AS {endpoint}_parent"),
                endpoint,
            )
        edges = edges.selectExpr(
            "if(other = node_parent, node, node_parent) AS node",
            "other_parent AS other",
        )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = df.join(components.toDF("node", "component"), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return oriented.filter("node > other").distinct()


def _contracted(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs, in bounded-size chunks, to reduce the iteration count."""
    schema = arrow_schema(LINKS)

    def contract_partition(batches):
        freeze_worker_gc()
        buffer = []
        for batch in batches:
            buffer.append(np.column_stack([batch["node"], batch["other"]]))
            if sum(map(len, buffer)) >= CONTRACTED_LINKS:
                yield to_batch(_compute_star_edges(np.vstack(buffer)), schema)
                buffer = []
        if buffer:
            yield to_batch(_compute_star_edges(np.vstack(buffer)), schema)

    return edges.mapInArrow(contract_partition, LINKS)


def _compute_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots][is_leaf]
