"""Nyström feature maps: short vectors whose dot products approximate a kernel.

With ``C`` the kernels between points and landmarks and ``W`` those among the landmarks, the kernel
matrix is approximated by ``C·W⁺·Cᵀ = G·Gᵀ``. Both methods here reduce to ``G = C·P`` for a small
matrix ``P``, so a point's features depend on that point alone and need no shuffle.

See Fowlkes, Belongie, Chung and Malik, "Spectral Grouping Using the Nyström Method" (2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from kernelframe.functions.batches import map_vectors, check_local_size, sum_over_rows
from kernelframe.functions.dense import (
    select_leading_eigenpairs,
    leading_eigenpairs,
    patches,
    squared_norms,
)
from kernelframe.functions.kernels import Kernel

DEFINITENESS_TOLERANCE = 1e-8


@dataclass(frozen=True, eq=False)
class FeatureMap:
    """Maps a vector to its landmark kernels times ``projection``.

    With ``degree_weights``, the kernels times those weights give the vector's approximate degree,
    and the features are divided by its square root, or set to zero unless it is positive.
    """

    kernel: Kernel
    landmarks: np.ndarray
    projection: np.ndarray
    degree_weights: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The length of the vectors that go in."""
        return self.landmarks.shape[1]

    @property
    def n_features(self) -> int:
        """The length of the vectors that come out."""
        return self.projection.shape[1]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.evaluate(vectors)[0]

    def evaluate(self, vectors: np.ndarray) -> tuple[np.ndarray, int]:
        """The features of a batch, and how many of its rows were zeroed for their degree."""
        if self.degree_weights is None:
            return self._kernels_times(vectors, self.projection), 0
        products = self._kernels_times(
            vectors, np.column_stack([self.projection, self.degree_weights])
        )
        features = products[:, :-1]
        degrees = products[:, -1:]
        return features / np.sqrt(np.where(degrees > 0, degrees, np.inf)), int(
            (degrees <= 0).sum()
        )

    def kernel_sums(self, vectors: np.ndarray) -> np.ndarray:
        """Each landmark's kernel, summed over a batch."""
        sums = np.zeros(len(self.landmarks))
        for rows, columns in patches(len(vectors), len(self.landmarks)):
            sums[columns] += self.kernel.matrix(
                vectors[rows], self.landmarks[columns]
            ).sum(axis=0)
        return sums

    def then(self, factor: np.ndarray) -> FeatureMap:
        """The map whose features are these features times ``factor``."""
        return replace(self, projection=self.projection @ factor)

    def _kernels_times(self, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        products = np.zeros((len(vectors), weights.shape[1]))
        for rows, columns in patches(len(vectors), len(self.landmarks)):
            products[rows] += (
                self.kernel.matrix(vectors[rows], self.landmarks[columns])
                @ weights[columns]
            )
        return products


def one_shot_map(
    kernel: Kernel, landmarks: np.ndarray, rtol: float | None = None
) -> FeatureMap:
    """Features for ``C·W⁺·Cᵀ``, one per eigenvalue of ``W`` above ``rtol`` times its largest."""
    check_local_size(
        len(landmarks) ** 2, "the landmark kernel matrix (the double method avoids it)"
    )
    return FeatureMap(
        kernel, landmarks, inverse_root(kernel.matrix(landmarks, landmarks), rtol)
    )


def double_map(
    kernel: Kernel,
    landmarks: np.ndarray,
    inner_landmarks: int,
    inner_rank: int,
    rtol: float | None = None,
) -> FeatureMap:
    """At most ``inner_rank`` features that still draw on every one of many landmarks.

    The first ``inner_landmarks`` give a one-shot basis ``B`` for the landmarks' own kernel matrix,
    and the approximation becomes ``CB·(BᵀWB)⁺·BᵀCᵀ``. ``W`` is never held whole or decomposed.
    If there are fewer landmarks than ``inner_landmarks``, all of them are inner ones.
    """
    check_double_sizes(
        max(len(landmarks), inner_landmarks), inner_landmarks, inner_rank
    )
    check_local_size(
        len(landmarks) * min(inner_landmarks, len(landmarks)),
        "the landmarks' inner features",
    )
    inner_features = one_shot_map(kernel, landmarks[:inner_landmarks], rtol)(landmarks)
    eigenvalues, rotation = leading_eigenpairs(
        inner_features.T @ inner_features, inner_rank
    )
    basis = inner_features @ (rotation / np.sqrt(eigenvalues))
    compressed = FeatureMap(kernel, landmarks, basis)
    return compressed.then(inverse_root(basis.T @ compressed(landmarks), rtol))


def check_double_sizes(landmarks: int, inner_landmarks: int, inner_rank: int) -> None:
    """Fail unless the sizes of the double method nest."""
    if not 1 <= inner_rank <= inner_landmarks <= landmarks:
        raise ValueError(
            f"need 1 <= inner rank ({inner_rank}) <= inner landmarks ({inner_landmarks}) <= landmarks ({landmarks})"
        )


def inverse_root(kernel_matrix: np.ndarray, rtol: float | None = None) -> np.ndarray:
    """A ``P`` with ``P·Pᵀ`` the pseudo-inverse. Fails unless the matrix can come from a kernel."""
    if not kernel_matrix.size:
        return kernel_matrix
    if not np.isfinite(kernel_matrix).all():
        raise ValueError("the kernel is not finite on the landmarks")
    spectrum, axes = np.linalg.eigh(kernel_matrix)
    noise = DEFINITENESS_TOLERANCE * np.abs(spectrum).max()
    if np.abs(kernel_matrix - kernel_matrix.T).max() > noise:
        raise ValueError("the kernel is not symmetric")
    if spectrum[0] < -noise:
        raise ValueError(
            f"the kernel is not positive semi-definite: it has the eigenvalue {spectrum[0]:.3g}"
        )
    eigenvalues, eigenvectors = select_leading_eigenpairs(spectrum, axes, rtol=rtol)
    return eigenvectors / np.sqrt(eigenvalues)


def normalize_by_degree(
    rows: DataFrame, maps: Sequence[FeatureMap]
) -> list[FeatureMap]:
    """The maps scaled by each vector's approximate degree among ``rows``, from one shared pass.

    The degrees are ``C·(W⁺·(Cᵀ·1))``, so only the column sums of ``C`` are needed.
    """
    sums = sum_over_rows(
        rows,
        lambda vectors: [each.kernel_sums(vectors) for each in maps],
        {"vec": maps[0].width},
    )
    return [
        replace(each, degree_weights=each.projection @ (total @ each.projection))
        for each, total in zip(maps, sums)
    ]


def landmark_features(rows: DataFrame, feature_map: FeatureMap) -> DataFrame:
    """Replace ``vec`` by its features, and add ``sq_norm``, the point's approximated self-kernel."""

    def compute(vectors):
        features = feature_map(vectors)
        return features, squared_norms(features)

    added = "vec ARRAY<DOUBLE>, sq_norm DOUBLE"
    return map_vectors(
        rows,
        compute,
        added,
        {"vec": feature_map.width},
        output_width=feature_map.n_features,
    )


def approximate_degrees(rows: DataFrame, **maps: FeatureMap) -> DataFrame:
    """Replace ``vec`` by its row sum in each approximation; every keyword names a result column."""
    degree_maps = [
        FeatureMap(each.kernel, each.landmarks, each.degree_weights[:, None])
        for each in normalize_by_degree(rows, list(maps.values()))
    ]
    return map_vectors(
        rows,
        lambda vectors: [each(vectors)[:, 0] for each in degree_maps],
        ", ".join(f"{name} DOUBLE" for name in maps),
        {"vec": degree_maps[0].width},
    )
