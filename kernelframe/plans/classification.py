"""Kernel ridge regression classifier based on the landmark (Nystrom) approximation.

With the kernel matrix approximated as ``G @ G.T``, the standard scores ``K @ inv(K + penalty * I) @ Y`` equal
``G @ inv(G.T @ G + penalty * I) @ G.T @ Y``. Training therefore aggregates two small matrices in one pass over the
labelled points, and the solution is itself a feature map with one output per class.
See Williams and Seeger, "Using the Nystrom Method to Speed Up Kernel Machines", 2001.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from kernelframe.functions.batches import (
    collect_small,
    create_df_from_rows,
    map_vectors,
    check_local_size,
    sum_over_rows,
)
from kernelframe.functions.dense import sum_by_label
from kernelframe.functions.kernels import Kernel, kernel_from_spec
from kernelframe.operators.landmarks import FeatureMap, one_shot_map
from kernelframe.operators.sampling import sample_landmarks
from kernelframe.storage import cached, save_table

logger = logging.getLogger(__name__)

# Scores are tied if they differ by at most this fraction of the largest absolute score.
SCORE_TIE_TOLERANCE = 1e-11
# Matrices are flattened in row-major order.
CLASSIFIER_SCHEMA = "kernel STRING, width INT, n_landmarks INT, landmarks ARRAY<DOUBLE>, weights ARRAY<DOUBLE>, classes ARRAY<INT>"
REPORT_SCHEMA = (
    "n_points BIGINT, n_labelled BIGINT, n_classes INT, train_accuracy DOUBLE"
)


@dataclass(frozen=True, eq=False)
class KernelClassifier:
    """Kernel ridge classifier. ``scores`` maps a vector to one score per entry of ``classes``, sorted ascending."""

    scores: FeatureMap
    classes: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, feature_map: FeatureMap, penalty: float = 1.0
    ) -> KernelClassifier:
        """Fit ridge regression on one-hot labels, without an intercept, using all rows with ``vec`` and ``truth``.

        ``feature_map`` must be a one-shot or double feature map without degree normalization.
        """
        if not 0 < penalty < math.inf or feature_map.degree_weights is not None:
            raise ValueError(
                "the penalty must be finite and positive, and the features not normalized"
            )
        with cached(
            labelled_df.filter("truth IS NOT NULL").select("vec", "truth")
        ) as train_df:
            classes = np.sort(
                collect_small(train_df.select("truth").distinct(), "the classes")[
                    "truth"
                ].to_numpy()
            )
            check_local_size(
                len(classes) * len(feature_map.landmarks), "the classifier's weights"
            )

            def compute_batch_stats(vectors, labels):
                features = feature_map(vectors)
                return features.T @ features, sum_by_label(
                    features, np.searchsorted(classes, labels[:, 0]), len(classes)
                )

            input_widths = {"vec": feature_map.width, "truth": 1}
            gram, class_sums = sum_over_rows(
                train_df.withColumn("truth", array("truth")),
                compute_batch_stats,
                input_widths,
            )
        return cls(
            feature_map.then(
                np.linalg.solve(gram + penalty * np.eye(len(gram)), class_sums.T)
            ),
            classes,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``vec`` with the highest-scoring class (``predicted``) and its ``score``.

        Ties go to the smallest class label. Both columns are null if the classifier was fitted without labelled points.
        """
        score_map, classes = self.scores, self.classes

        def predict_batch(vectors):
            if not len(classes):
                return [[None] * len(vectors)] * 2
            scores = score_map(vectors)
            tolerance = SCORE_TIE_TOLERANCE * np.abs(scores).max(axis=1, keepdims=True)
            best_indices = (
                scores >= scores.max(axis=1, keepdims=True) - tolerance
            ).argmax(axis=1)
            return (
                classes[best_indices],
                scores[np.arange(len(best_indices)), best_indices],
            )

        prediction_schema = "predicted INT, score DOUBLE"
        input_widths = {"vec": score_map.width}
        return map_vectors(
            df,
            predict_batch,
            prediction_schema,
            input_widths,
            output_width=len(classes),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as a Parquet table of one row. A custom kernel's code is not stored."""
        kernel = self.scores.kernel
        landmarks = self.scores.landmarks
        weights = self.scores.projection
        row = (
            kernel.spec,
            self.scores.width,
            len(landmarks),
            landmarks.ravel(),
            weights.ravel(),
            self.classes,
        )
        create_df_from_rows(spark, [row], CLASSIFIER_SCHEMA).write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, kernel: Kernel | None = None
    ) -> KernelClassifier:
        """Read a saved classifier. One with a custom kernel needs that kernel passed in again."""
        row = spark.read.schema(CLASSIFIER_SCHEMA).parquet(path).first()
        if kernel is None and row.kernel is None:
            raise ValueError(
                "the classifier was fitted with a custom kernel; pass it to load"
            )
        landmarks = np.reshape(row.landmarks, (row.n_landmarks, row.width))
        weights = np.reshape(row.weights, (row.n_landmarks, len(row.classes)))
        return cls(
            FeatureMap(kernel or kernel_from_spec(row.kernel), landmarks, weights),
            np.array(row.classes, int),
        )


class ClassificationReport(NamedTuple):
    """Summary metrics for a classification run.

    ``train_accuracy`` is the fraction of labelled points classified correctly, or ``None`` if no point is labelled.
    """

    n_points: int
    n_labelled: int
    n_classes: int
    train_accuracy: float | None


def classify_table(
    points_df: DataFrame,
    labels_df: DataFrame,
    kernel: Kernel,
    n_landmarks: int,
    output_path: str,
    penalty: float = 1.0,
    seed: int = 42,
    width: int | None = None,
) -> tuple[DataFrame, ClassificationReport]:
    """Train on the valid rows labelled by ``labels_df`` (``id, truth``), then predict a class for every row.

    Return the predictions (``id, truth, predicted, score``) and a report. Up to ``n_landmarks`` landmarks are
    sampled from all points, labelled or not. The ``classifier``, ``predictions`` and ``report`` tables are
    written under ``output_path``.
    """
    if n_landmarks < 1:
        raise ValueError("at least one landmark is needed")
    spark = points_df.sparkSession
    points_df = points_df.select("id", "vec")
    labels_df = labels_df.select("id", "truth")
    feature_map = one_shot_map(
        kernel, sample_landmarks(points_df, n_landmarks, seed, width).vectors
    )
    classifier = KernelClassifier.fit(
        points_df.join(labels_df, "id"), feature_map, penalty
    )
    classifier.save(spark, f"{output_path}/classifier")
    scored_df = (
        classifier.predict(points_df)
        .join(labels_df, "id", "left")
        .select("id", "truth", "predicted", "score")
    )
    predictions_df = save_table(scored_df, f"{output_path}/predictions")
    metrics_df = predictions_df.selectExpr(
        "count(*)", "count(truth)", "avg(int(predicted = truth))"
    )
    n_points, n_labelled, accuracy = metrics_df.first()
    report = ClassificationReport(
        n_points, n_labelled, len(classifier.classes), accuracy
    )
    create_df_from_rows(spark, [report], REPORT_SCHEMA).write.parquet(
        f"{output_path}/report"
    )
    logger.info("%s, saved in %s", report, output_path)
    return predictions_df, report
