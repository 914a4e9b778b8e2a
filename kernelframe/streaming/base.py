"""Base classes for streaming jobs, with output and checkpoint storage and exactly-once event processing."""

from __future__ import annotations

import threading
from contextlib import ExitStack
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kernelframe.session import unless_configured

# Deduplication state holds every event id seen, so it grows too large for the heap or per-batch full snapshots.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


class StreamJob:
    """A streaming job that stores its output and checkpoints in one shared folder.

    Restarting with the same folder resumes from the checkpoint without losing or duplicating input.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. Keyword arguments are passed to ``DataStreamWriter.trigger``.

        Uses the RocksDB state store with changelog checkpointing, unless the session configures otherwise.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with _START_LOCK, ExitStack() as stack:
            for key, value in STATE_SETTINGS.items():
                stack.enter_context(unless_configured(stream.sparkSession, key, value))
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Return the job's latest committed result."""
        raise NotImplementedError

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        raise NotImplementedError


class MicroBatchJob(StreamJob):
    """A job that merges each micro-batch into versioned tables.

    Spark replays interrupted batches, so ``update`` must be idempotent. It builds only on versions
    earlier than its batch number, so a replay commits the same result.
    """

    def update(self, batch: DataFrame, batch_no: int) -> None:
        """Process one micro-batch of the prepared stream. Batch numbers start at 1."""
        raise NotImplementedError

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self._prepare(stream).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch, batch_id: self.update(batch, batch_id + 1)
        )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``event_id``, no matter how late a duplicate arrives.

    A watermark would drop late events, so the state store keeps one key per event. Spark's streaming
    deduplication has no map-side step, so each Arrow batch is deduplicated first to keep a heavily
    duplicated event from skewing a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            first_indices = np.unique(batch["event_id"].to_numpy(), return_index=True)[
                1
            ]
            yield (
                batch.take(first_indices) if len(first_indices) < len(batch) else batch
            )

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )
