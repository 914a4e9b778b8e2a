"""Change data capture (CDC) events for a point set, and the tables they are merged into.

An event has the columns ``event_id, id, is_delete, event_time, vec``. It upserts or deletes a point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kernelframe.functions.vectors import is_valid_vector
from kernelframe.sources.versions import KeyedTable

EVENT_HEADER_SCHEMA = (
    "id BIGINT, event_id BIGINT, event_time TIMESTAMP_NTZ, is_delete BOOLEAN"
)


def points_to_events(points: DataFrame) -> DataFrame:
    """Convert points to upserts with a null event id and time, so they sort before all real events."""
    header = (
        "bigint(NULL) AS event_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS event_time",
        "false AS is_delete",
    )
    return points.selectExpr("id", *header, "vec")


def filter_valid_upserts(events: DataFrame, width: int) -> DataFrame:
    """Return the upsert events that have a valid vector."""
    return events.filter(~col("is_delete") & is_valid_vector("vec", width))


def filter_invalid_upserts(events: DataFrame, width: int) -> DataFrame:
    """Return the upsert events that have an invalid vector."""
    return events.filter(~col("is_delete") & ~is_valid_vector("vec", width))


class PointTable:
    """A table holding the latest state of each point, by ``event_time`` and then ``event_id``.

    Out-of-order and duplicate events do not affect the result. Upserts with invalid vectors are ignored.
    ``derive`` computes the stored ``columns`` from each row's ``vec``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int,
        columns: str = "vec ARRAY<DOUBLE>",
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.width = width
        self._derive = derive
        self._table = KeyedTable(
            spark,
            folder,
            f"{EVENT_HEADER_SCHEMA}, {columns}",
            ["id"],
            ["event_time", "event_id"],
        )

    def load(self, points: DataFrame) -> None:
        """Load the initial points if they are not already loaded. Any event takes precedence over them."""
        self._table.load(
            self._derive(filter_valid_upserts(points_to_events(points), self.width))
        )

    def merge(self, batch_no: int, events: DataFrame) -> DataFrame:
        """Merge a batch of events and return its latest change per point. Batch numbers increase from 1."""
        events = events.select(
            "id",
            "event_id",
            col("event_time").cast("timestamp_ntz"),
            "is_delete",
            "vec",
        )
        upserts = self._derive(filter_valid_upserts(events, self.width))
        deletes = events.filter("is_delete").drop("vec")
        return self._table.merge(
            batch_no, upserts.unionByName(deletes, allowMissingColumns=True)
        )

    def live(self) -> DataFrame:
        """Return the non-deleted points. ``event_id`` is null for those unchanged since the initial load."""
        return self._table.read().filter("NOT is_delete").drop("is_delete")
