"""A resumable k-means job that starts from given initial centres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.batches import (
    collect_small,
    create_df_from_columns,
    to_matrix,
)
from kernelframe.operators.kmeans import Clusters, measure_clusters
from kernelframe.sources.versions import VersionedTable
from kernelframe.storage import cached

CENTRES = "centre_no BIGINT, vec ARRAY<DOUBLE>"


def centres_to_dataframe(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Convert the centres to a ``centre_no, vec`` DataFrame, numbered from 0."""
    return create_df_from_columns(spark, [np.arange(len(centres)), centres], CENTRES)


def refine_centres(
    rows: DataFrame, centres: np.ndarray, iterations: int, path: str
) -> Clusters:
    """Return the clusters after ``iterations`` Lloyd iterations, checkpointing the centres after each.

    Rerunning with the same path resumes from the last saved iteration, and fails if the initial
    centres differ. Stops early once all centres have converged, since further iterations would
    have no effect.
    """
    spark = rows.sparkSession
    initial_table = VersionedTable(spark, f"{path}/start", CENTRES)
    checkpoints = VersionedTable(spark, path, CENTRES)
    if not initial_table.paths():
        initial_table.publish(0, centres_to_dataframe(spark, centres))
    elif not np.array_equal(
        _collect_centres(initial_table.latest(), centres.shape[1]), centres
    ):
        raise ValueError(f"{path} holds a run from other starting centres")
    last_iteration = max(checkpoints.paths(before=iterations + 1), default=0)
    if last_iteration:
        centres = _collect_centres(
            checkpoints.latest(before=iterations + 1), centres.shape[1]
        )
    with cached(rows.select("vec")) as vectors_df:
        clusters = measure_clusters(vectors_df, centres)
        for iteration in range(last_iteration + 1, iterations + 1):
            checkpoints.publish(iteration, centres_to_dataframe(spark, clusters.means))
            if clusters.at_rest:
                break
            clusters = measure_clusters(vectors_df, clusters.means)
    return clusters


def _collect_centres(centres_df: DataFrame, width: int) -> np.ndarray:
    return to_matrix(
        collect_small(centres_df, "the saved centres", width).sort_by("centre_no")[
            "vec"
        ]
    )
