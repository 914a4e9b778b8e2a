"""Decomposition jobs: compute and save eigenpairs from text files, and maintain an incremental feature table."""

from __future__ import annotations

import logging
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.batches import create_df_from_rows
from kernelframe.functions.kernels import DotKernel, Kernel
from kernelframe.operators.decomposition import (
    EIGENVALUES_SCHEMA,
    Decomposition,
    eigenvalue_table,
    fit_double,
    fit_one_shot,
)
from kernelframe.operators.landmarks import FeatureMap, landmark_features
from kernelframe.operators.matrix import gram_matrix
from kernelframe.sources import text
from kernelframe.sources.changes import PointTable
from kernelframe.storage import save_table

logger = logging.getLogger(__name__)

REPORT_SCHEMA = f"{EIGENVALUES_SCHEMA}, n_points BIGINT, n_rejected BIGINT, n_zeroed BIGINT, seconds DOUBLE"


class SavedEigenpairs(NamedTuple):
    """The eigenvalue (``component, eigenvalue``) and eigenvector (``id, vec``) tables, read back from storage."""

    eigenvalues: DataFrame
    eigenvectors: DataFrame


def save_eigenpairs(
    points: DataFrame, decomposition: Decomposition, output: str
) -> SavedEigenpairs:
    """Write the ``eigenvalues`` and each point's entries in the unit ``eigenvectors`` under ``output``."""
    vectors_df = decomposition.embed(points.select("id", "vec")).select("id", "vec")
    values_df = eigenvalue_table(points.sparkSession, decomposition.eigenvalues)
    return SavedEigenpairs(
        save_table(values_df, f"{output}/eigenvalues"),
        save_table(vectors_df, f"{output}/eigenvectors"),
    )


def decompose_text_files(
    spark: SparkSession,
    path: str,
    output: str,
    k: int | None,
    n_landmarks: int,
    kernel: Kernel = DotKernel(),
    *,
    inner_landmarks: int | None = None,
    inner_rank: int | None = None,
    delimiter: str = ",",
    width: int | None = None,
    normalized: bool = True,
    seed: int = 42,
    rtol: float | None = None,
) -> DataFrame:
    """Save the leading eigenpairs of the points in text files, along with the parsed and quarantined lines.

    Uses the double method (never normalized) if both inner sizes are given, and one-shot by default.
    Also saves and returns a ``report``: ``component, eigenvalue`` with ``n_points, n_rejected, n_zeroed``
    and the elapsed ``seconds`` from sampling the landmarks to writing the last eigenvector.
    """
    if (inner_landmarks is None) != (inner_rank is None):
        raise ValueError("the double method needs both inner_landmarks and inner_rank")
    with text.fixed_file_splits(spark):
        points_df, rejected_df = text.save_lines(
            text.read_vectors(spark, path, width, delimiter), f"{output}/points"
        )
    start_time = time.perf_counter()
    options = {"seed": seed, "width": width, "rtol": rtol}
    if inner_landmarks is None:
        decomposition = fit_one_shot(
            points_df, n_landmarks, k, kernel, normalized=normalized, **options
        )
    else:
        decomposition = fit_double(
            points_df, n_landmarks, inner_landmarks, inner_rank, k, kernel, **options
        )
    save_eigenpairs(points_df, decomposition, output)
    elapsed_seconds = time.perf_counter() - start_time
    logger.info(
        "decomposed %d points in %.2f seconds", decomposition.n_points, elapsed_seconds
    )
    metrics = (
        decomposition.n_points,
        rejected_df.count(),
        decomposition.n_zeroed,
        elapsed_seconds,
    )
    rows = [
        (component, eigenvalue, *metrics)
        for component, eigenvalue in enumerate(decomposition.eigenvalues, start=1)
    ]
    return save_table(
        create_df_from_rows(spark, rows, REPORT_SCHEMA), f"{output}/report"
    )


class FeatureTable(PointTable):
    """An incrementally updated table of landmark features. Features are recomputed only for changed points."""

    def __init__(self, spark: SparkSession, path: str, feature_map: FeatureMap):
        super().__init__(
            spark,
            path,
            feature_map.width,
            derive=lambda df: landmark_features(df, feature_map),
        )
        self.feature_map = feature_map

    def decomposition(self, k: int | None = None) -> Decomposition:
        """Compute the decomposition of the active points in a single pass over their stored features."""
        gram, n_points = gram_matrix(self.live(), self.feature_map.n_features)
        return Decomposition.from_gram(self.feature_map, gram, k, n_points)
