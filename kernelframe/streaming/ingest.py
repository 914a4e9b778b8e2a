"""Streaming jobs that append to a table and quarantine invalid input in the same commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from kernelframe.functions.vectors import is_valid_vector, squared_norm
from kernelframe.operators.landmarks import FeatureMap, landmark_features
from kernelframe.sources import text
from kernelframe.storage import split_by_status, with_status
from kernelframe.streaming.base import StreamJob, deduplicate_events


class FileSinkJob(StreamJob):
    """Appends to ``table`` through Spark's exactly-once file sink, partitioned by ``status``."""

    schema: str

    def result(self) -> DataFrame:
        """Return the accepted rows."""
        return split_by_status(self._table()).accepted

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows."""
        return split_by_status(self._table()).quarantined

    def _screen(self, stream: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = (
            self._screen(stream).writeStream.format("parquet").partitionBy("status")
        )
        return writer.option("path", f"{self.folder}/table")

    def _table(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, status STRING").parquet(
            f"{self.folder}/table"
        )


class TextIngest(FileSinkJob):
    """Parses point files as they arrive in a landing folder."""

    schema = "file_name STRING, vec ARRAY<DOUBLE>, line_text STRING"

    def __init__(
        self, spark: SparkSession, folder: str, width: int, delimiter: str = ","
    ):
        super().__init__(spark, folder)
        self.width = width
        self.delimiter = delimiter

    def watch(self, landing_path: str, max_files_per_batch: int = 100_000) -> DataFrame:
        """Return a stream of lines from the files that arrive under ``landing_path``."""
        return text.scan_lines(
            self.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch),
            landing_path,
        )

    def file_summary(self) -> DataFrame:
        """Return per-file control totals for reconciliation: ``file_name, n_valid, n_invalid, sum_squares``."""
        sq_norm = coalesce(squared_norm("vec"), lit(0.0))
        return (
            self._table()
            .groupBy("file_name")
            .agg(
                count("vec").alias("n_valid"),
                count("line_text").alias("n_invalid"),
                F.sum(sq_norm).alias("sum_squares"),
            )
        )

    def _screen(self, stream: DataFrame) -> DataFrame:
        parsed = text.parse_vectors(stream, self.width, self.delimiter).select(
            "file_name", "vec", "line_text"
        )
        return with_status(parsed, col("vec").isNotNull())


class FeatureIngest(FileSinkJob):
    """Appends each event's landmark features exactly once.

    ``sq_norm`` measures how much of the event's kernel value ``k(x, x)`` the landmarks capture; a drop
    means they no longer cover the data. Quarantined events keep their original vector in ``damaged``.
    """

    schema = "event_id BIGINT, id BIGINT, vec ARRAY<DOUBLE>, sq_norm DOUBLE, damaged ARRAY<DOUBLE>"

    def __init__(self, spark: SparkSession, folder: str, feature_map: FeatureMap):
        super().__init__(spark, folder)
        self.feature_map = feature_map

    def _screen(self, stream: DataFrame) -> DataFrame:
        width = self.feature_map.width
        is_valid = col("is_sound")
        events = deduplicate_events(
            stream.filter("NOT is_delete").select("event_id", "id", "vec")
        )
        # Replace invalid vectors with zeros before the feature map, so one scan produces both outputs.
        validated = events.withColumn(
            "is_sound", is_valid_vector("vec", width)
        ).withColumns(
            {
                "damaged": when(~is_valid, col("vec")),
                "vec": when(is_valid, col("vec")).otherwise(
                    array_repeat(lit(0.0), width)
                ),
            }
        )
        features = landmark_features(validated, self.feature_map)
        masked_features = features.withColumns(
            {name: when(is_valid, col(name)) for name in ("vec", "sq_norm")}
        )
        return with_status(masked_features, is_valid).drop("is_sound")
