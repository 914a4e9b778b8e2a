"""Streaming jobs that incrementally update a landmark sample and a decomposition using fixed-size state."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.batches import create_df_from_rows, sum_over_rows
from kernelframe.operators.decomposition import Decomposition
from kernelframe.operators.landmarks import FeatureMap
from kernelframe.operators.sampling import random_sort_key, take_sample
from kernelframe.sources.changes import filter_valid_upserts
from kernelframe.sources.versions import VersionedTable
from kernelframe.streaming.base import MicroBatchJob, deduplicate_events

SAMPLE_SCHEMA = "event_id BIGINT, id BIGINT, vec ARRAY<DOUBLE>, draw_no INT"
SPECTRUM_SCHEMA = "n_events BIGINT, gram ARRAY<DOUBLE>, eigenvalues ARRAY<DOUBLE>"


class RunningSample(MicroBatchJob):
    """Maintains a uniform reservoir sample of exactly ``count`` events, or all events if there are fewer.

    For a given seed, an event's sort key depends only on its id, so the sample is the only state needed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, count: int, width: int, seed: int = 42
    ):
        super().__init__(spark, folder)
        self.count = count
        self.width = width
        self.seed = seed
        self._samples = VersionedTable(spark, f"{folder}/sample", SAMPLE_SCHEMA)

    def update(self, batch: DataFrame, batch_no: int) -> None:
        sample = self._samples.latest(before=batch_no)
        new_events = filter_valid_upserts(batch, self.width).select(
            "event_id", "id", "vec"
        )
        sort_key = random_sort_key(self.seed, "event_id")
        cutoff = sample.filter(sample["draw_no"] == self.count).select(sort_key).first()
        if cutoff:
            new_events = new_events.filter(sort_key < cutoff[0])
        candidates = new_events.unionByName(sample.drop("draw_no")).dropDuplicates(
            ["event_id"]
        )
        self._samples.publish(
            batch_no, take_sample(candidates, self.count, self.seed, "event_id")
        )

    def result(self) -> DataFrame:
        """Return the current sample as ``event_id, id, vec, draw_no``."""
        return self._samples.latest()


class RunningDecomposition(MicroBatchJob):
    """Maintains the one-shot decomposition of all vectors so far by accumulating a small Gram matrix."""

    def __init__(
        self, spark: SparkSession, folder: str, feature_map: FeatureMap, k: int | None
    ):
        super().__init__(spark, folder)
        self.feature_map = feature_map
        self.k = k
        self._states = VersionedTable(spark, f"{folder}/spectrum", SPECTRUM_SCHEMA)

    def update(self, batch: DataFrame, batch_no: int) -> None:
        feature_map = self.feature_map

        def compute_gram_and_count(vectors):
            features = feature_map(vectors)
            return features.T @ features, len(vectors)

        batch_gram, batch_count = sum_over_rows(
            batch, compute_gram_and_count, {"vec": feature_map.width}
        )
        gram, n_events = self._totals(before=batch_no)
        model = Decomposition.from_gram(
            feature_map, gram + batch_gram, self.k, n_events + batch_count
        )
        state = (model.n_points, (gram + batch_gram).ravel(), model.eigenvalues)
        self._states.publish(
            batch_no, create_df_from_rows(self.spark, [state], SPECTRUM_SCHEMA)
        )

    def decomposition(self) -> Decomposition:
        """Return the current model, which can be used to embed vectors."""
        gram, n_events = self._totals()
        return Decomposition.from_gram(self.feature_map, gram, self.k, n_events)

    def result(self) -> DataFrame:
        """Return the current spectrum as ``component, eigenvalue, n_events``."""
        exploded = self._states.latest().selectExpr(
            "posexplode(eigenvalues) AS (pos, eigenvalue)", "n_events"
        )
        return exploded.selectExpr("pos + 1 AS component", "eigenvalue", "n_events")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(
            filter_valid_upserts(stream, self.feature_map.width).select(
                "event_id", "vec"
            )
        )

    def _totals(self, before: int | None = None) -> tuple[np.ndarray, int]:
        shape = (self.feature_map.n_features,) * 2
        state = self._states.latest(before).first()
        return (
            (np.reshape(state.gram, shape), state.n_events)
            if state
            else (np.zeros(shape), 0)
        )
