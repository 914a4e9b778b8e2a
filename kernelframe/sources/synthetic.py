"""Synthetic data for accuracy and scalability benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.vectors import gaussian_vector


def generate_gaussian_rows(
    spark: SparkSession, n_rows: int, width: int, scale: float = 1.0, seed: int = 42
) -> DataFrame:
    """Generate vectors of i.i.d. normal values with standard deviation ``scale``, with ids starting at 0.

    The output is deterministic for a given seed, regardless of cluster or partitioning.
    """
    if width < 1:
        raise ValueError("vectors need at least one element")
    return spark.range(n_rows).withColumn(
        "vec", gaussian_vector("id", width, seed, scale)
    )
