"""Assign consecutive row numbers without shuffling a DataFrame to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from kernelframe.functions.batches import collect_if_small, collect_small
from kernelframe.storage import checkpoint

MAX_BROADCAST_SEGMENTS = 200_000


def with_row_index(
    df: DataFrame, order: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a zero-based row index in ascending order of the given columns.

    End ``order`` with a unique column to break ties and let a skewed value span several partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = checkpoint(
        with_partition_row_numbers(sorted_df.withColumn("_range", spark_partition_id()))
    )
    return assign_global_row_numbers(numbered_df, ["_range"], output_col).drop("_range")


def with_partition_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``_serial``, an id that increases consecutively within each partition."""
    return df.withColumn("_serial", monotonically_increasing_id())


def assign_global_row_numbers(
    df: DataFrame, segment_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Convert ``_serial`` from :func:`with_partition_row_numbers` to zero-based row numbers, ordered by segment.

    A segment is a contiguous run of rows within one partition, such as a file block. A pass over the
    segment columns and ``_serial`` computes segment sizes, and each segment is offset by the total size
    of the preceding ones. Every read of ``df`` must therefore produce the same ``_serial`` values, as
    a checkpoint or a scan with the same splits does; otherwise the query fails.
    """
    segments = df.groupBy(*segment_cols).agg(
        F.min("_serial").alias("_first"), count("*").alias("_size")
    )
    local_segments = collect_if_small(segments, MAX_BROADCAST_SEGMENTS)
    if local_segments is None:
        offsets = _compute_offsets_distributed(segments, segment_cols)
    else:
        offsets = broadcast(
            df.sparkSession.createDataFrame(
                _compute_offsets_locally(local_segments, segment_cols)
            )
        )
    position = col("_serial") - col("_first")
    row_number = when(
        position.between(0, col("_size") - 1), col("_start") + position
    ).otherwise(
        raise_error(
            "the input was split differently between two reads; set spark.sql.files.minPartitionNum"
        )
    )
    return df.join(offsets, list(segment_cols), "left").select(
        *df.drop("_serial").columns, row_number.alias(output_col)
    )


def _compute_offsets_locally(sizes: pa.Table, order: Sequence[str]) -> pa.Table:
    """Sort by ``order`` and add ``_start``, the cumulative ``_size`` of all preceding rows."""
    ordered = sizes.sort_by([(name, "ascending") for name in order])
    counts = ordered["_size"].to_numpy()
    return ordered.append_column("_start", pa.array(np.cumsum(counts) - counts))


def _compute_offsets_distributed(sizes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the ``_start`` offsets to a large DataFrame, collecting only one total per partition."""
    partitioned = checkpoint(
        sizes.repartitionByRange(*order).withColumn("_group", spark_partition_id())
    )
    totals = collect_small(
        partitioned.groupBy("_group").agg(F.sum("_size").alias("_size")),
        "partition totals",
    )
    base_offsets = sizes.sparkSession.createDataFrame(
        _compute_offsets_locally(totals, ["_group"]).drop_columns("_size")
    )
    relative_offset = F.sum("_size").over(
        Window.partitionBy("_group").orderBy(*order)
    ) - col("_size")
    return (
        partitioned.join(broadcast(base_offsets), "_group")
        .withColumn("_start", col("_start") + relative_offset)
        .drop("_group")
    )
