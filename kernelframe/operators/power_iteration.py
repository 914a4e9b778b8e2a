"""Power iteration clustering of a sparse graph (Lin and Cohen, 2010)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from kernelframe.operators.cells import (
    SparseMatrix,
    symmetrize_cells,
    degrees,
    transpose_cells,
)
from kernelframe.operators.kmeans import assign_clusters, fit_kmeans
from kernelframe.storage import checkpoint

STEPS_PER_CHECKPOINT = 10


def power_iteration_scores(edges: DataFrame, steps: int = 10) -> DataFrame:
    """Compute ``id, score`` for a graph with positive weights, ignoring edge direction and self-loops.

    Scores are initialized to vertex degrees, and each step replaces a score with the weighted mean of its
    neighbours' scores. Means stay within the initial range, so scores are normalized to sum to 1 only at the end.
    """
    with SparseMatrix.of(
        symmetrize_cells(edges.filter("row_id != col_id"))
    ).partitioned() as weights:
        scores = degrees(transpose_cells(weights.cells)).withColumnRenamed(
            "degree", "score"
        )
        for step in range(1, steps + 1):
            # Append a column of ones to compute the total weight along with the weighted sum, avoiding a join.
            sums = weights.times(scores.selectExpr("id", "array(score, 1D) AS vec"), 2)
            scores = sums.selectExpr("id", "vec[0] / vec[1] AS score")
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                scores = checkpoint(scores)
    total = scores.agg(F.sum("score")).first()[0]
    return scores.withColumn("score", col("score") / (total or 1.0))


def power_iteration_clusters(
    edges: DataFrame, k: int, steps: int = 10, seed: int = 42
) -> DataFrame:
    """Run k-means on the scores and return ``id, score, label``, with labels in ascending score order."""
    rows = power_iteration_scores(edges, steps).withColumn("vec", array("score"))
    return assign_clusters(
        rows,
        np.sort(
            fit_kmeans(rows, k, width=1, seed=seed, tolerance=1e-4).centres, axis=0
        ),
    )
