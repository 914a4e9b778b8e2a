"""Versioned tables stored as immutable, numbered Parquet folders.

A version is committed once an empty marker file with its name exists in ``_published``, so readers
never see partial writes. Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from kernelframe.operators.joins import latest_per_key

COMMIT_MARKERS_FOLDER = "_published"
COMPACTION_THRESHOLD = 0.2
MAX_BROADCAST_KEYS = 2_000_000


class VersionedTable:
    """A table stored as numbered versions under one folder, optionally partitioned by the ``partition`` column.

    Pass ``schema`` to skip schema inference on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType | None = None,
        partition: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition = partition
        self._names: set[str] = set()

    def paths(self, before: int | None = None) -> dict[int, str]:
        """Return committed paths by version in ascending order, optionally only for versions below ``before``."""
        self._refresh()
        paths_by_version = {
            int(name.partition("-")[0]): f"{self.folder}/{name}"
            for name in sorted(self._names)
        }
        return {
            version: folder
            for version, folder in paths_by_version.items()
            if before is None or version < before
        }

    @contextmanager
    def publishing(self, version: int) -> Iterator[str]:
        """Yield a new output folder and commit it as ``version`` if the block succeeds."""
        name = f"{version:012d}-{uuid.uuid4().hex}"
        yield f"{self.folder}/{name}"
        marker, filesystem = self._locate(
            f"{self.folder}/{COMMIT_MARKERS_FOLDER}/{name}"
        )
        filesystem.create(marker, False).close()
        self._names.add(name)

    def publish(self, version: int, df: DataFrame) -> DataFrame:
        """Write and commit a DataFrame as ``version``, then read it back."""
        with self.publishing(version) as folder:
            output_df = df.hint("rebalance", self.partition) if self.partition else df
            output_df.write.parquet(folder, partitionBy=self.partition)
        self.schema = df.schema
        return self.read([folder])

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, optionally below ``before``. The result is empty if there is none."""
        return self.read(list(self.paths(before).values())[-1:])

    def history(self) -> DataFrame:
        """Return the union of all committed versions."""
        return self.read(list(self.paths().values()))

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read the given version folders into one DataFrame."""
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been published in {self.folder}")
            return self.spark.createDataFrame([], self.schema).limit(0)
        if self.schema is None:
            self.schema = self.spark.read.parquet(paths[0]).schema
        reader = self.spark.read.schema(self.schema)
        return (
            reduce(DataFrame.union, map(reader.parquet, paths))
            if self.partition
            else reader.parquet(*paths)
        )

    def _refresh(self) -> None:
        """List the commit markers, reloading the cached names only if another writer has added any."""
        pattern, filesystem = self._locate(f"{self.folder}/{COMMIT_MARKERS_FOLDER}/*")
        markers = filesystem.globStatus(pattern) or []
        if len(markers) != len(self._names) or (
            markers and markers[-1].getPath().getName() not in self._names
        ):
            self._names = {marker.getPath().getName() for marker in markers}

    def _locate(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, as determined by the ``order`` columns.

    A merge writes only its own changes, so its cost is proportional to the batch size. Reads apply the
    changes to the latest snapshot. Every ``compact_every`` merges, the changes are compacted into a single
    delta (a digest), or into a new snapshot once there are enough to justify a full rewrite. Deletes are
    retained as tombstone rows, so an older change that arrives late cannot restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        compact_every: int = 32,
        partition: str | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order)
        self.compact_every = compact_every
        self._columns = StructType.fromDDL(schema).names
        self._copies = VersionedTable(spark, f"{folder}/full", schema, partition)
        self._digests = VersionedTable(spark, f"{folder}/digests", schema, partition)
        self._changes = VersionedTable(spark, f"{folder}/changes", schema, partition)

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot unless a snapshot already exists. ``df`` must have one row per key."""
        if not self._copies.paths():
            self._copies.publish(0, df.select(*self._columns))

    def merge(self, batch_no: int, changes: DataFrame) -> DataFrame:
        """Upsert a batch and return its latest change per key. Batch numbers must increase from 1.

        Replaying a batch is a no-op, but reusing its number for different changes raises an error.
        Floating-point columns are excluded from that comparison because recomputed values may round differently.
        """
        batch_paths = self._changes.paths()
        latest_changes = self._latest(changes.select(*self._columns))
        if batch_no in batch_paths:
            committed = self._changes.read([batch_paths[batch_no]])
            compare_cols = [
                name for name, dtype in committed.dtypes if "double" not in dtype
            ]
            if (
                committed.unionByName(latest_changes)
                .groupBy(*compare_cols)
                .count()
                .filter("count = 1")
                .count()
            ):
                raise ValueError(
                    f"batch {batch_no} was merged before with other changes"
                )
            return committed
        if batch_no <= max(batch_paths, default=0):
            raise ValueError(f"batch numbers must rise from 1; got {batch_no}")
        merged = self._changes.publish(batch_no, latest_changes)
        if len(self._pending(None)) >= self.compact_every:
            self._compact(batch_no)
        return merged

    def read(self) -> DataFrame:
        """Return the current row per key. Unchanged rows avoid a shuffle if the changed keys can be broadcast."""
        snapshot, changes = self._layers(None)
        if changes.count() > MAX_BROADCAST_KEYS:
            return self._latest(snapshot.unionByName(changes))
        changed_keys = broadcast(changes.select(*self.keys))
        rows_to_merge = snapshot.join(changed_keys, self.keys, "left_semi").unionByName(
            changes
        )
        return snapshot.join(changed_keys, self.keys, "left_anti").unionByName(
            self._latest(rows_to_merge)
        )

    def lookup(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest rows matching ``lookup_keys``, optionally as they were prior to batch ``before``."""
        snapshot, changes = self._layers(before)
        return self._latest(
            snapshot.unionByName(changes).join(
                lookup_keys.select(*self.keys), self.keys, "left_semi"
            )
        )

    def _layers(self, before: int | None) -> tuple[DataFrame, DataFrame]:
        return self._copies.latest(before), self._changes.read(self._pending(before))

    def _pending(self, before: int | None) -> list[str]:
        """Return the paths of the deltas not yet included in the latest snapshot."""
        snapshot_version = max(self._copies.paths(before), default=0)
        digest_paths = self._digests.paths(before)
        digest_version = max(digest_paths, default=0)
        delta_paths = [
            path
            for version, path in self._changes.paths(before).items()
            if version > max(snapshot_version, digest_version)
        ]
        return (
            [digest_paths[digest_version], *delta_paths]
            if digest_version > snapshot_version
            else delta_paths
        )

    def _compact(self, batch_no: int) -> None:
        snapshot, changes = self._layers(None)
        if changes.count() >= COMPACTION_THRESHOLD * snapshot.count():
            self._copies.publish(batch_no, self.read())
        else:
            self._digests.publish(batch_no, self._latest(changes))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order)
