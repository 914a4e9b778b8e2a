"""Shared working storage, checkpoints and Parquet outputs.

Data is never overwritten: writing to an existing path raises an error. The only data ever deleted
are the temporary tables that an :class:`IterationCheckpointer` created and no longer needs.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kernelframe.session import is_local_mode, unless_configured

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# A task reading a spilled cache holds 100 of its batches in memory at once. With vector columns,
# Spark's default of 10,000 rows per batch is enough to exhaust the heap.
CACHE_BATCH_SETTING = "spark.sql.inMemoryColumnarStorage.batchSize"
CACHE_BATCH_ROWS = 500
NARROW_FILE_ROWS = 500_000
CLEANUP_INTERVAL_SECONDS = 5
_CACHE_LOCK = threading.Lock()


class ValidationResult(NamedTuple):
    """The accepted and quarantined rows of a validated input."""

    accepted: DataFrame
    quarantined: DataFrame


def get_shared_folder(spark: SparkSession) -> str:
    """This application's working folder, below the one that ``spark.checkpoint.dir`` names.

    Only a session that runs on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kernelframe-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, and log it so the output can be found later."""
    path = _make_unique_path(spark, name)
    logger.info("%s: %s", name, path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed.

    This is a no-op if the caller has already cached the DataFrame.
    """
    level = frame.storageLevel
    if level.useMemory or level.useDisk:
        yield frame
        return
    with _CACHE_LOCK, unless_configured(
        frame.sparkSession, CACHE_BATCH_SETTING, CACHE_BATCH_ROWS
    ):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def save_table(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write compressed Parquet to get size statistics and column pruning.

    For narrow rows, pass ``max_rows``, an approximate upper bound on the row count, to avoid many small files.
    """
    return _write_temp_table(
        frame, _make_unique_path(frame.sparkSession, "table"), max_rows
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint.

    Spark cleans up an iteration's shuffle files only after a driver GC, which rarely runs while the driver
    is idle. A GC is therefore requested after an iteration, at most once per ``CLEANUP_INTERVAL_SECONDS``.
    When used as a context manager, it also deletes the final checkpoint on exit.
    """

    def __init__(self) -> None:
        self._latest: tuple[SparkSession, str] | None = None
        self._cleaned_at = time.monotonic()

    def __enter__(self) -> IterationCheckpointer:
        return self

    def __exit__(self, *_) -> None:
        self._replace(None)

    def save(self, frame: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Like :func:`materialize`, but delete this instance's previous checkpoint once the write completes."""
        spark = frame.sparkSession
        path = _make_unique_path(frame.sparkSession, "step")
        table = _write_temp_table(frame, path, max_rows)
        self._replace((spark, path))
        if time.monotonic() - self._cleaned_at >= CLEANUP_INTERVAL_SECONDS:
            spark._jvm.System.gc()
            self._cleaned_at = time.monotonic()
        return table

    def _replace(self, latest: tuple[SparkSession, str] | None) -> None:
        previous, self._latest = self._latest, latest
        if previous:
            spark, path = previous
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def with_status(frame: DataFrame, is_accepted: Column) -> DataFrame:
    """Add a ``status`` column so a single partitioned write can separate accepted and quarantined rows."""
    return frame.withColumn(
        "status", when(is_accepted, ACCEPTED).otherwise(QUARANTINED)
    )


def split_by_status(frame: DataFrame) -> ValidationResult:
    """Split a DataFrame into accepted and quarantined rows by its ``status`` column."""
    return ValidationResult(
        *(
            frame.filter(col("status") == status).drop("status")
            for status in (ACCEPTED, QUARANTINED)
        )
    )


def _write_temp_table(frame: DataFrame, path: str, max_rows: int | None) -> DataFrame:
    if max_rows is not None:
        frame = frame.coalesce(
            max(
                frame.sparkSession.sparkContext.defaultParallelism,
                max_rows // NARROW_FILE_ROWS,
            )
        )
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _make_unique_path(spark: SparkSession, name: str) -> str:
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
