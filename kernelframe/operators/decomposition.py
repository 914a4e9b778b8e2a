"""Approximate the leading eigenpairs of a kernel matrix from landmarks, in a few scans and without a shuffle.

The approximation ``G·Gᵀ`` shares its non-zero eigenvalues with the small Gram matrix ``Gᵀ·G``, which is
aggregated in one pass. Its eigenvectors are also a feature map, so they extend to new points.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.batches import (
    create_df_from_columns,
    create_df_from_rows,
    map_vectors,
    sum_over_rows,
)
from kernelframe.functions.dense import (
    leading_eigenpairs,
    leading_singular_pairs,
    squared_norms,
)
from kernelframe.functions.kernels import DotKernel, Kernel, kernel_from_spec
from kernelframe.operators.landmarks import (
    FeatureMap,
    check_double_sizes,
    normalize_by_degree,
    double_map,
    one_shot_map,
)
from kernelframe.operators.matrix import triangular_factor
from kernelframe.operators.sampling import sample_landmarks, validate_sample_size

logger = logging.getLogger(__name__)

EIGENVALUES_SCHEMA = "component INT, eigenvalue DOUBLE"
# Gram matrix eigenvalues are accurate to about eight digits down to this fraction of the largest one.
GRAM_RANGE = 1e-7
# Matrices are flattened in row-major order.
SAVED_MODEL_SCHEMA = (
    "kernel STRING, width INT, n_landmarks INT, landmarks ARRAY<DOUBLE>, projection ARRAY<DOUBLE>, "
    "degree_weights ARRAY<DOUBLE>, eigenvalues ARRAY<DOUBLE>, n_points BIGINT, n_zeroed BIGINT"
)


@dataclass(frozen=True, eq=False)
class Decomposition:
    """A fitted decomposition, whose size does not depend on the number of points.

    ``embedding`` maps a vector to its entries in the unit eigenvectors. ``n_zeroed`` counts the points
    with a non-positive degree, and applies only to normalized decompositions.
    """

    embedding: FeatureMap
    eigenvalues: np.ndarray
    n_points: int
    n_zeroed: int = 0

    @classmethod
    def from_gram(
        cls,
        feature_map: FeatureMap,
        gram: np.ndarray,
        k: int | None,
        n_points: int,
        n_zeroed: int = 0,
    ) -> Decomposition:
        """Build a decomposition from the Gram matrix of the points' features."""
        eigenvalues, rotation = leading_eigenpairs(gram, k)
        return cls(
            feature_map.then(rotation / np.sqrt(eigenvalues)),
            eigenvalues,
            int(n_points),
            int(n_zeroed),
        )

    def embed(self, rows: DataFrame, output_col: str = "vec") -> DataFrame:
        """Add each row's eigenvector entries as ``output_col`` and their L2 norm as ``row_norm``."""
        embedding = self.embedding

        def embed_batch(vectors):
            coords = embedding(vectors)
            return coords, np.sqrt(squared_norms(coords))

        passthrough_cols = [name for name in rows.columns if name != output_col]
        added_schema = f"{output_col} ARRAY<DOUBLE>, row_norm DOUBLE"
        return map_vectors(
            rows,
            embed_batch,
            added_schema,
            {"vec": embedding.width},
            passthrough_cols,
            embedding.n_features,
        )

    def factor(self) -> FeatureMap:
        """Return the feature map whose dot products reconstruct the matrix ``V·diag(λ)·Vᵀ``."""
        return self.embedding.then(np.diag(np.sqrt(self.eigenvalues)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table of one row. A custom kernel's code is not stored."""
        embedding = self.embedding
        row = (
            embedding.kernel.spec,
            embedding.width,
            len(embedding.landmarks),
            embedding.landmarks.ravel(),
            embedding.projection.ravel(),
            embedding.degree_weights,
            self.eigenvalues,
            self.n_points,
            self.n_zeroed,
        )
        create_df_from_rows(spark, [row], SAVED_MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, kernel: Kernel | None = None
    ) -> Decomposition:
        """Read a saved model. One with a custom kernel needs that kernel passed in again."""
        row = spark.read.schema(SAVED_MODEL_SCHEMA).parquet(path).first()
        if kernel is None and row.kernel is None:
            raise ValueError(
                "the model was fitted with a custom kernel; pass it to load"
            )
        embedding = FeatureMap(
            kernel or kernel_from_spec(row.kernel),
            np.reshape(row.landmarks, (row.n_landmarks, row.width)),
            np.reshape(row.projection, (row.n_landmarks, len(row.eigenvalues))),
            None if row.degree_weights is None else np.array(row.degree_weights),
        )
        return cls(embedding, np.array(row.eigenvalues), row.n_points, row.n_zeroed)


def decompose(
    rows: DataFrame,
    feature_maps: Sequence[FeatureMap],
    k: int | None = None,
    normalized: bool = False,
) -> list[Decomposition]:
    """Decompose each feature map's kernel approximation in one shared pass, or two if ``normalized``.

    ``k=None`` keeps every component. Fewer than ``k`` are returned when the rank is lower. A map needs
    an extra pass if its requested eigenvalues span too many orders of magnitude for its Gram matrix.
    """
    if k is not None and k < 1:
        raise ValueError("k must be positive, or None for all components")
    if normalized:
        feature_maps = normalize_by_degree(rows, feature_maps)

    def summarize_batch(vectors):
        grams, zeroed_counts = [], []
        for feature_map in feature_maps:
            features, n_zeroed = feature_map.evaluate(vectors)
            grams.append(features.T @ features)
            zeroed_counts.append(n_zeroed)
        return [len(vectors), zeroed_counts, *grams]

    n_points, zeroed_counts, *grams = sum_over_rows(
        rows, summarize_batch, {"vec": feature_maps[0].width}
    )
    models = [
        _refine_decomposition(
            Decomposition.from_gram(feature_map, gram, k, n_points, n_zeroed),
            rows,
            feature_map,
            k,
        )
        for feature_map, gram, n_zeroed in zip(feature_maps, grams, zeroed_counts)
    ]
    if normalized:
        for model in models:
            level = logging.WARNING if model.n_zeroed else logging.INFO
            logger.log(
                level,
                "%d of %d points have no positive degree and embed at zero",
                model.n_zeroed,
                model.n_points,
            )
    return models


def fit_one_shot(
    rows: DataFrame,
    landmarks: int,
    k: int | None = None,
    kernel: Kernel = DotKernel(),
    *,
    normalized: bool = False,
    seed: int = 42,
    width: int | None = None,
    allow_fewer: bool = False,
    rtol: float | None = None,
) -> Decomposition:
    """Fit a one-shot decomposition from a uniform sample of ``landmarks`` rows.

    If ``normalized``, the matrix is first divided by the square roots of its row and column sums.
    Too few input rows raise an error unless ``allow_fewer`` is set, in which case all rows become landmarks.
    Eigenvalues of the landmark kernel matrix up to ``rtol`` times the largest are treated as zero.
    """
    sample = _sample_landmarks(rows, landmarks, seed, width, allow_fewer)
    return decompose(rows, [one_shot_map(kernel, sample, rtol)], k, normalized)[0]


def fit_double(
    rows: DataFrame,
    landmarks: int,
    inner_landmarks: int,
    inner_rank: int,
    k: int | None = None,
    kernel: Kernel = DotKernel(),
    *,
    seed: int = 42,
    width: int | None = None,
    allow_fewer: bool = False,
    rtol: float | None = None,
) -> Decomposition:
    """Fit a two-stage decomposition, whose cost per point is linear in the number of landmarks."""
    check_double_sizes(landmarks, inner_landmarks, inner_rank)
    sample = _sample_landmarks(rows, landmarks, seed, width, allow_fewer)
    return decompose(
        rows, [double_map(kernel, sample, inner_landmarks, inner_rank, rtol)], k
    )[0]


def eigenvalue_table(spark: SparkSession, eigenvalues: np.ndarray) -> DataFrame:
    """Return a ``component, eigenvalue`` DataFrame, with components numbered from 1."""
    return create_df_from_columns(
        spark, [np.arange(1, len(eigenvalues) + 1), eigenvalues], EIGENVALUES_SCHEMA
    )


def _refine_decomposition(
    model: Decomposition, rows: DataFrame, feature_map: FeatureMap, k: int | None
) -> Decomposition:
    """Refit from the features' triangular factor unless ``model`` already resolves all requested components."""
    target_rank = min(
        k or feature_map.n_features,
        feature_map.n_features,
        model.n_points - model.n_zeroed,
    )
    if (
        np.count_nonzero(model.eigenvalues > GRAM_RANGE * model.eigenvalues[:1])
        >= target_rank
    ):
        return model
    factor = triangular_factor(rows, feature_map.width, feature_map)
    singular_values, rotation = leading_singular_pairs(factor, target_rank)
    return replace(
        model,
        embedding=feature_map.then(rotation / singular_values),
        eigenvalues=singular_values**2,
    )


def _sample_landmarks(
    rows: DataFrame, n_landmarks: int, seed: int, width: int | None, allow_fewer: bool
) -> np.ndarray:
    if n_landmarks < 1:
        raise ValueError("at least one landmark is needed")
    vectors = sample_landmarks(rows, n_landmarks, seed, width).vectors
    if not allow_fewer:
        validate_sample_size(len(vectors), n_landmarks)
    return vectors
