"""A spectral clustering model that can be saved and applied to new vectors without retraining."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.batches import (
    collect_small,
    create_df_from_columns,
    map_vectors,
    sum_over_rows,
    to_matrix,
)
from kernelframe.functions.dense import find_nearest_centres
from kernelframe.functions.kernels import Kernel
from kernelframe.operators.decomposition import Decomposition
from kernelframe.operators.kmeans import fit_kmeans
from kernelframe.storage import cached

CENTRES_SCHEMA = "place INT, cluster_no INT, vec ARRAY<DOUBLE>, cost DOUBLE"


@dataclass(frozen=True, eq=False)
class SpectralModel:
    """A spectral embedding and its cluster centres, each with a cluster ID (``numbers``) and a training cost."""

    decomposition: Decomposition
    centres: np.ndarray
    numbers: np.ndarray
    costs: np.ndarray

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        decomposition: Decomposition,
        k: int,
        max_iterations: int = 20,
        seed: int = 42,
    ) -> SpectralModel:
        """Embed the points with the decomposition and fit k-means. Empty input gives a model with no clusters."""
        with cached(decomposition.embed(points.select("id", "vec"))) as embedded_df:
            clusters = fit_kmeans(
                embedded_df,
                k,
                max_iterations,
                width=len(decomposition.eigenvalues),
                seed=seed,
            )
        return cls(
            decomposition,
            clusters.centres,
            np.arange(len(clusters.centres)),
            clusters.costs,
        )

    @property
    def mean_cost(self) -> float:
        """The mean squared distance from each training point to its centre in the embedding space."""
        return float(self.costs.sum()) / max(1, self.decomposition.n_points)

    def predict(self, points: DataFrame) -> DataFrame:
        """Replace ``vec`` with ``cluster_no`` and ``sq_dist``, the squared distance to its centre in the embedding."""
        embedding = self.decomposition.embedding
        centres = self.centres
        cluster_ids = self.numbers

        def predict_batch(vectors):
            if not len(centres):
                raise ValueError(
                    "the model was trained without points and has no clusters"
                )
            centre_indices, sq_dists = find_nearest_centres(embedding(vectors), centres)
            return cluster_ids[centre_indices], sq_dists

        return map_vectors(
            points,
            predict_batch,
            "cluster_no INT, sq_dist DOUBLE",
            {"vec": embedding.width},
        )

    def numbered_like(
        self, previous_model: SpectralModel, points: DataFrame
    ) -> SpectralModel:
        """Return a copy with cluster IDs aligned to ``previous_model`` by cluster overlap on ``points``.

        Clusters are matched greedily, largest overlap first. Unmatched clusters get new IDs.
        """
        model_params = [
            (model.decomposition.embedding, model.centres)
            for model in (self, previous_model)
        ]
        shape = len(self.centres), len(previous_model.centres)

        def count_overlaps(vectors):
            new_idx, old_idx = (
                find_nearest_centres(embedding(vectors), centres)[0]
                for embedding, centres in model_params
            )
            return [
                np.bincount(
                    new_idx * shape[1] + old_idx, minlength=shape[0] * shape[1]
                ).reshape(shape)
            ]

        (contingency,) = sum_over_rows(
            points, count_overlaps, {"vec": self.decomposition.embedding.width}
        )
        cluster_ids = np.full(shape[0], -1)
        for _ in range(min(shape)):
            new_idx, old_idx = np.unravel_index(contingency.argmax(), shape)
            cluster_ids[new_idx] = previous_model.numbers[old_idx]
            contingency[new_idx, :] = contingency[:, old_idx] = -1
        unmatched = np.flatnonzero(cluster_ids < 0)
        cluster_ids[unmatched] = (
            previous_model.numbers.max() + 1 + np.arange(len(unmatched))
        )
        return replace(self, numbers=cluster_ids)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``embedding`` and ``centres`` tables under ``path``."""
        self.decomposition.save(spark, f"{path}/embedding")
        columns = [np.arange(len(self.centres)), self.numbers, self.centres, self.costs]
        create_df_from_columns(spark, columns, CENTRES_SCHEMA).write.parquet(
            f"{path}/centres"
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, kernel: Kernel | None = None
    ) -> SpectralModel:
        """Read a saved model. One with a custom kernel needs that kernel passed in again."""
        decomposition = Decomposition.load(spark, f"{path}/embedding", kernel)
        rank = len(decomposition.eigenvalues)
        centres_df = spark.read.schema(CENTRES_SCHEMA).parquet(f"{path}/centres")
        table = collect_small(centres_df, "the saved centres", rank).sort_by("place")
        centres = to_matrix(table["vec"], rank)
        return cls(
            decomposition,
            centres,
            table["cluster_no"].to_numpy(),
            table["cost"].to_numpy(),
        )
