"""Streaming jobs that assign incoming vectors to cluster centres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, hour, lit, to_date

from kernelframe.functions.batches import collect_small, create_df_from_rows, to_matrix
from kernelframe.operators.joins import latest_per_key
from kernelframe.operators.kmeans import assign_clusters, measure_clusters
from kernelframe.sources.changes import (
    PointTable,
    points_to_events,
    filter_invalid_upserts,
    filter_valid_upserts,
)
from kernelframe.sources.versions import KeyedTable, VersionedTable
from kernelframe.storage import cached
from kernelframe.streaming.base import MicroBatchJob, deduplicate_events

HOURLY_GROUP_KEYS = ("event_day", "event_hour", "centre_no")
HOURLY_COST_SCHEMA = (
    "event_day DATE, event_hour INT, centre_no BIGINT, n_events BIGINT, sse DOUBLE"
)
DAILY_CENTRES_SCHEMA = "day DATE, is_open BOOLEAN, centre_no BIGINT, at_day_start ARRAY<DOUBLE>, vec ARRAY<DOUBLE>, n_events BIGINT"


class HourlyCost(MicroBatchJob):
    """Aggregates cluster sizes and k-means cost per hour of ``event_time`` to monitor drift from fixed centres.

    Hourly windows never close, so late events are still counted in the hour they occurred.
    """

    def __init__(self, spark: SparkSession, folder: str, centres: np.ndarray):
        super().__init__(spark, folder)
        self.centres = centres
        self._hours = KeyedTable(
            spark,
            f"{folder}/hours",
            HOURLY_COST_SCHEMA,
            HOURLY_GROUP_KEYS,
            order=["n_events"],
        )

    def update(self, batch: DataFrame, batch_no: int) -> None:
        # Force evaluation, even on a replay: Spark commits aggregation state only if the batch is computed.
        with cached(batch):
            batch.count()
            self._hours.merge(batch_no, batch)

    def result(self) -> DataFrame:
        """Return the hourly aggregates as ``event_day, event_hour, centre_no, n_events, sse``."""
        return self._hours.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_valid_upserts(stream, self.centres.shape[1]).select(
            "event_id", "event_time", "vec"
        )
        by_hour = deduplicate_events(assign_clusters(events, self.centres)).groupBy(
            to_date("event_time").alias("event_day"),
            hour("event_time").alias("event_hour"),
            col("label").cast("bigint").alias("centre_no"),
        )
        return by_hour.agg(count("*").alias("n_events"), F.sum("sq_dist").alias("sse"))


class LiveAssignments(MicroBatchJob):
    """Maintains the nearest centre of each non-deleted point from a stream of inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, folder: str, centres: np.ndarray):
        super().__init__(spark, folder)
        self._points = PointTable(
            spark,
            f"{folder}/assignments",
            width=centres.shape[1],
            columns="label INT, sq_dist DOUBLE",
            derive=lambda df: assign_clusters(df, centres),
        )
        self._quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            "id BIGINT, event_id BIGINT, vec ARRAY<DOUBLE>",
        )

    def load(self, points: DataFrame) -> None:
        """Assign the initial points to clusters and quarantine invalid ones, unless they are already loaded."""
        if not self._quarantine.paths():
            self._set_aside(0, points_to_events(points))
        self._points.load(points)

    def update(self, batch: DataFrame, batch_no: int) -> None:
        self._set_aside(batch_no, batch)
        self._points.merge(batch_no, batch)

    def result(self) -> DataFrame:
        """Return the current assignments as ``id, centre_no, sq_dist, last_event_id``."""
        assignments = self._points.live()
        return assignments.selectExpr(
            "id", "bigint(label) AS centre_no", "sq_dist", "event_id AS last_event_id"
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid vectors as ``id, event_id, vec``. ``event_id`` is null for the initial points."""
        return self._quarantine.history().dropDuplicates(["id", "event_id"])

    def _set_aside(self, batch_no: int, events: DataFrame) -> None:
        self._quarantine.publish(
            batch_no,
            filter_invalid_upserts(events, self._points.width).select(
                "id", "event_id", "vec"
            ),
        )


class DailyKMeans(MicroBatchJob):
    """Updates the centres once per day of ``arrived_at``, without reprocessing earlier events.

    Each event is permanently assigned to the nearest centre as of the start of its arrival day. After each
    day, a centre is updated to the mean of all events ever assigned to it. Input should be ordered by
    day; late events from a closed day are counted in the currently open day.
    """

    def __init__(self, spark: SparkSession, folder: str, centres: np.ndarray):
        super().__init__(spark, folder)
        self.centres = centres
        self._days = VersionedTable(spark, f"{folder}/centres", DAILY_CENTRES_SCHEMA)

    def update(self, batch: DataFrame, batch_no: int) -> None:
        width = self.centres.shape[1]
        state = collect_small(
            self._open_day(before=batch_no), "the centres", 2 * width
        ).sort_by("centre_no")
        open_day, counts = state["day"][0].as_py(), state["n_events"].to_numpy()
        start_centres = to_matrix(state["at_day_start"], width)
        means = to_matrix(state["vec"], width)

        state_by_day = {open_day: (start_centres, means, counts)}
        dated_events = batch.select(
            greatest("day", lit(open_day).cast("date")).alias("day"), "vec"
        )
        # Sort before caching so each day's scan can skip the cached blocks of other days.
        with cached(dated_events.sortWithinPartitions("day")) as events:
            for (day,) in sorted(events.select("day").distinct().collect()):
                if day != open_day:
                    open_day, start_centres = day, means
                day_stats = measure_clusters(
                    events.filter(col("day") == day), start_centres
                )
                counts = counts + day_stats.sizes
                means = (
                    means
                    + (day_stats.means - means)
                    * (day_stats.sizes / np.maximum(counts, 1))[:, None]
                )
                state_by_day[day] = (start_centres, means, counts)

        rows = [
            (day, day == open_day, centre_no, *centre_state)
            for day, day_state in state_by_day.items()
            for centre_no, centre_state in enumerate(zip(*day_state))
        ]
        self._days.publish(
            batch_no, create_df_from_rows(self.spark, rows, DAILY_CENTRES_SCHEMA)
        )

    def result(self) -> DataFrame:
        """Return the centres as ``centre_no, vec, n_events``, including the open day's events so far."""
        return self._open_day().select("centre_no", "vec", "n_events")

    def history(self) -> DataFrame:
        """Return the end-of-day centres as ``day, centre_no, vec, n_events``."""
        all_versions = (
            self._days.history()
            .filter("day IS NOT NULL")
            .select("day", "centre_no", "vec", "n_events")
        )
        return latest_per_key(all_versions, ["day", "centre_no"], ["n_events"])

    def _prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_valid_upserts(stream, self.centres.shape[1])
        return deduplicate_events(
            events.select("event_id", to_date("arrived_at").alias("day"), "vec")
        )

    def _open_day(self, before: int | None = None) -> DataFrame:
        if self._days.paths(before):
            return self._days.latest(before).filter("is_open")
        rows = [
            (None, True, centre_no, centre, centre, 0)
            for centre_no, centre in enumerate(self.centres)
        ]
        return create_df_from_rows(self.spark, rows, DAILY_CENTRES_SCHEMA)
