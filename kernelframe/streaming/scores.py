"""Incrementally update the scores of stored clusterings as ground-truth labels arrive."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from kernelframe.functions.batches import create_df_from_rows
from kernelframe.operators.agreement import (
    LABEL_ORDER,
    PAIR_SCORES_SCHEMA,
    pair_confusion,
)
from kernelframe.operators.joins import latest_per_key
from kernelframe.sources.versions import KeyedTable, VersionedTable
from kernelframe.storage import cached, checkpoint
from kernelframe.streaming.base import MicroBatchJob

TRUTH_SCHEMA = "id BIGINT, truth INT, labelled_at TIMESTAMP_NTZ, bucket INT"
RUNS_SCHEMA = "run_name STRING, id BIGINT, label INT, bucket INT"
LAYOUT_SCHEMA = "n_buckets INT"
CONTINGENCY_SCHEMA = "run_name STRING, label INT, truth INT, n_points BIGINT"
SCORES_SCHEMA = f"run_name STRING, n_points BIGINT, {PAIR_SCORES_SCHEMA}"
MAX_BUCKETS = 65_536


class RunningRandIndex(MicroBatchJob):
    """Maintain pair counts and the Rand index per run from a stream of ``id, truth, labelled_at`` annotations.

    ``runs`` holds ``run_name, id, label``, unique by run and id, and is stored with the first batch. Each
    batch decrements the contingency counts for its points' previous ground-truth labels and increments them
    for the new ones. Runs and ground truth are hash-partitioned by id into buckets of about ``bucket_rows``
    run rows each, so a batch reads only the buckets that contain its ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        bucket_rows: int = 1_000_000,
    ):
        super().__init__(spark, folder)
        self.runs = runs
        self.bucket_rows = bucket_rows
        self._layout = VersionedTable(spark, f"{folder}/layout", LAYOUT_SCHEMA)
        self._runs = VersionedTable(spark, f"{folder}/runs", RUNS_SCHEMA, "bucket")
        self._truth = KeyedTable(
            spark,
            f"{folder}/truth",
            TRUTH_SCHEMA,
            ["bucket", "id"],
            LABEL_ORDER,
            partition="bucket",
        )
        self._tables = VersionedTable(
            spark, f"{folder}/contingency", CONTINGENCY_SCHEMA
        )
        self._scores = VersionedTable(spark, f"{folder}/scores", SCORES_SCHEMA)

    def update(self, batch: DataFrame, batch_no: int) -> None:
        upserts_df = self._truth.merge(
            batch_no, _with_hash_bucket(batch, self._n_buckets)
        )
        bucket_filter = col("bucket").isin(
            [row.bucket for row in upserts_df.select("bucket").distinct().collect()]
        )
        old_truth_df = checkpoint(
            self._truth.lookup(upserts_df, before=batch_no).filter(bucket_filter)
        )
        new_truth_df = latest_per_key(
            old_truth_df.unionByName(upserts_df), ["id"], LABEL_ORDER
        )
        deltas_df = old_truth_df.selectExpr("id", "truth", "-1L AS n_points").union(
            new_truth_df.selectExpr("id", "truth", "1L")
        )
        run_deltas_df = (
            self._runs.latest()
            .filter(bucket_filter)
            .join(deltas_df, "id")
            .drop("id", "bucket")
        )
        grouped = run_deltas_df.unionByName(
            self._tables.latest(before=batch_no)
        ).groupBy("run_name", "label", "truth")
        contingency_df = self._tables.publish(
            batch_no,
            grouped.agg(F.sum("n_points").alias("n_points")).filter("n_points > 0"),
        )
        self._scores.publish(batch_no, pair_confusion(contingency_df, ["run_name"]))

    def result(self) -> DataFrame:
        """Return the latest scores as ``run_name, n_points, tp, tn, fp, fn, rand_index``."""
        return self._scores.latest()

    @cached_property
    def _n_buckets(self) -> int:
        """Return the bucket count, storing the runs if needed. The count never changes once they are stored."""
        if not self._layout.paths():
            with cached(self.runs.select("run_name", "id", "label")) as runs_df:
                n_buckets = min(
                    MAX_BUCKETS, max(1, math.ceil(runs_df.count() / self.bucket_rows))
                )
                self._runs.publish(
                    len(self._runs.paths()), _with_hash_bucket(runs_df, n_buckets)
                )
            self._layout.publish(
                0, create_df_from_rows(self.spark, [(n_buckets,)], LAYOUT_SCHEMA)
            )
        return self._layout.latest().first().n_buckets

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("truth IS NOT NULL").select(
            "id", "truth", col("labelled_at").cast("timestamp_ntz")
        )


def _with_hash_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    return df.withColumn("bucket", pmod(xxhash64("id"), lit(n_buckets)).cast("int"))
