"""Incremental spectral clustering that refits the model when it detects drift."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from kernelframe.functions.batches import create_df_from_rows
from kernelframe.functions.kernels import RbfKernel
from kernelframe.operators.decomposition import decompose
from kernelframe.operators.landmarks import one_shot_map
from kernelframe.operators.sampling import sample_landmarks
from kernelframe.plans.clustering import (
    ONE_SHOT,
    ClusteringArguments,
    InvalidArgumentsError,
)
from kernelframe.plans.model import SpectralModel
from kernelframe.sources.changes import PointTable
from kernelframe.sources.versions import VersionedTable
from kernelframe.storage import cached
from kernelframe.streaming.base import MicroBatchJob

REFIT_LOG_SCHEMA = "batch_no BIGINT, n_arrivals BIGINT, cost DOUBLE, refitted BOOLEAN, fit_no INT, baseline DOUBLE"


class SpectralRefit(MicroBatchJob):
    """Maintain a one-shot spectral clustering of the live points, refitting it on drift.

    A batch's cost is the mean squared distance of its vectors to their centroids in the embedding.
    A refit is triggered when the cost exceeds ``tolerance`` times the baseline and the batch has at least
    ``min_arrivals`` vectors. Landmarks are then resampled, half from the batch and half from all live points.
    The new clusters are relabelled to match the previous clusters they overlap most.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        arguments: ClusteringArguments,
        width: int,
        tolerance: float = 1.25,
        min_arrivals: int = 30,
    ):
        super().__init__(spark, folder)
        if arguments.method() != ONE_SHOT:
            raise InvalidArgumentsError("a stream is refitted by the one-shot method")
        self.arguments = arguments
        self.tolerance = tolerance
        self.min_arrivals = min_arrivals
        self._points = PointTable(spark, f"{folder}/points", width)
        self._models = VersionedTable(spark, f"{folder}/models")
        self._log = VersionedTable(spark, f"{folder}/log", REFIT_LOG_SCHEMA)

    def load(self, points: DataFrame) -> None:
        """Store the initial points and fit the first model, unless already initialized."""
        self._points.load(points)
        if not self._log.paths():
            with cached(self._points.live()) as live_df:
                model = self._fit(
                    live_df, self._draw(live_df, self.arguments.sample_size, fit_no=0)
                )
            if not len(model.centres):
                raise ValueError("a clustering needs starting points to train on")
            self._publish(0, model)
            self._log.publish(
                0,
                create_df_from_rows(
                    self.spark,
                    [(0, 0, None, True, 0, model.mean_cost)],
                    REFIT_LOG_SCHEMA,
                ),
            )

    def update(self, batch: DataFrame, batch_no: int) -> None:
        upserts_df = (
            self._points.merge(batch_no, batch)
            .filter("NOT is_delete")
            .select("id", "vec")
        )
        model = self.model(before=batch_no)
        last_entry = self._log.latest(before=batch_no).first()
        fit_no = last_entry.fit_no
        baseline = last_entry.baseline
        n_upserts, cost = _compute_count_and_cost(model, upserts_df)
        should_refit = (
            n_upserts >= max(1, self.min_arrivals) and cost > self.tolerance * baseline
        )
        if should_refit:
            fit_no += 1
            with cached(self._points.live()) as live_df:
                batch_landmarks = self._draw(
                    upserts_df, self.arguments.sample_size // 2, fit_no
                )
                global_landmarks = self._draw(
                    live_df, self.arguments.sample_size - len(batch_landmarks), -fit_no
                )
                model = self._fit(
                    live_df, np.vstack([batch_landmarks, global_landmarks])
                ).numbered_like(model, live_df)
            self._publish(batch_no, model)
            # Include the post-refit batch cost in the baseline, or every later batch would trigger another refit.
            baseline = max(
                model.mean_cost, _compute_count_and_cost(model, upserts_df)[1]
            )
        log_entry = (batch_no, n_upserts, cost, should_refit, fit_no, baseline)
        self._log.publish(
            batch_no, create_df_from_rows(self.spark, [log_entry], REFIT_LOG_SCHEMA)
        )

    def model(self, before: int | None = None) -> SpectralModel:
        """Load the current model, or the latest one published before batch ``before``."""
        model_paths = self._models.paths(before)
        if not model_paths:
            raise RuntimeError("load the starting points before the stream starts")
        return SpectralModel.load(self.spark, model_paths[max(model_paths)])

    def history(self) -> DataFrame:
        """Return one row per batch with its cost, whether it triggered a refit, and the resulting baseline."""
        return self._log.history()

    def result(self) -> DataFrame:
        """Return ``id, last_event_id, cluster_no, sq_dist, fit_no`` for every live point, using the current model."""
        live_df = self._points.live().selectExpr(
            "id", "event_id AS last_event_id", "vec"
        )
        return (
            self.model()
            .predict(live_df)
            .withColumn("fit_no", lit(self._log.latest().first().fit_no))
        )

    def _draw(self, df: DataFrame, count: int, fit_no: int) -> np.ndarray:
        return sample_landmarks(
            df, count, self.arguments.seed + fit_no, self._points.width
        ).vectors

    def _fit(self, live_df: DataFrame, landmarks: np.ndarray) -> SpectralModel:
        k = self.arguments.num_clusters
        (decomposition,) = decompose(
            live_df,
            [one_shot_map(RbfKernel(self.arguments.gamma), landmarks)],
            k,
            normalized=True,
        )
        return SpectralModel.fit(
            live_df,
            decomposition,
            k,
            self.arguments.num_iterations,
            self.arguments.seed,
        )

    def _publish(self, batch_no: int, model: SpectralModel) -> None:
        with self._models.publishing(batch_no) as folder:
            model.save(self.spark, folder)


def _compute_count_and_cost(
    model: SpectralModel, df: DataFrame
) -> tuple[int, float | None]:
    return tuple(
        model.predict(df.select("vec")).agg(F.count("*"), avg("sq_dist")).first()
    )
