"""Linear algebra on tall dense matrices stored as ``id, vec`` rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode_outer, zip_with

from kernelframe.functions.batches import (
    map_vectors,
    reduce_partitions,
    check_local_size,
    sum_over_rows,
    to_matrix,
)
from kernelframe.functions.dense import stacked_factor
from kernelframe.functions.kernels import DotKernel
from kernelframe.functions.vectors import (
    assert_vector_width,
    element_sum,
    get_vector_width,
)
from kernelframe.operators.indexing import with_row_index
from kernelframe.operators.kernel_matrix import kernel_cells

VECTOR_SCHEMA = "vec ARRAY<DOUBLE>"

Transform = Callable[[Column], Column]


def elements(
    rows: DataFrame, vector_col: str = "vec", pos: str = "pos", value: str = "value"
) -> DataFrame:
    """Explode each vector into one row per element with its zero-based position, keeping the other columns."""
    other_cols = [name for name in rows.columns if name != vector_col]
    # A plain posexplode makes Spark add a filter for empty arrays, which recomputes each vector.
    exploded = rows.select(*other_cols, posexplode_outer(vector_col).alias(pos, value))
    return exploded.filter(col(pos).isNotNull())


def scale_columns(
    rows: DataFrame, weights: Sequence[float], transform: Transform | None = None
) -> DataFrame:
    """Compute ``M @ diag(transform(weights))``. The transform is evaluated once per weight, not per row."""
    multipliers = _literal(weights)
    if transform:
        multipliers = _literal(
            rows.sparkSession.sql("SELECT 1")
            .select(F.transform(multipliers, transform))
            .first()[0]
        )
    return rows.withColumn(
        "vec",
        zip_with(
            assert_vector_width("vec", len(weights)), multipliers, lambda x, w: x * w
        ),
    )


def scale_rows(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute ``diag(weights) @ M`` from an ``id, weight`` DataFrame. Rows without a weight are dropped."""
    scaled = F.transform("vec", lambda x: x * col("weight"))
    return (
        rows.join(weights.select("id", "weight"), "id")
        .withColumn("vec", scaled)
        .drop("weight")
    )


def matvec(
    rows: DataFrame, vector: Sequence[float], transform: Transform | None = None
) -> DataFrame:
    """Return ``transform(M @ vector)`` as ``id, value``."""
    products = map_vectors(
        rows,
        lambda vectors: [vectors @ vector],
        "value DOUBLE",
        {"vec": len(vector)},
        ["id"],
    )
    return (
        products.withColumn("value", transform(col("value"))) if transform else products
    )


def project_rows(rows: DataFrame, factor: np.ndarray) -> DataFrame:
    """Compute ``M @ factor``, where ``factor`` is a small local matrix."""
    check_local_size(factor.size, "the factor")
    width, new_width = factor.shape
    return map_vectors(
        rows,
        lambda vectors: [vectors @ factor],
        VECTOR_SCHEMA,
        {"vec": width},
        output_width=new_width,
    )


def matmul_transposed(left: DataFrame, right: DataFrame) -> DataFrame:
    """The cells of ``left · rightᵀ``. Fails if the matrices differ in width."""
    return kernel_cells(left, right, DotKernel())


def gram_matrix(rows: DataFrame, width: int | None = None) -> tuple[np.ndarray, int]:
    """Compute ``M.T @ M`` and the row count in one pass."""
    width = get_vector_width(rows) if width is None else width
    gram, n_rows = sum_over_rows(
        rows, lambda vectors: [vectors.T @ vectors, len(vectors)], {"vec": width}
    )
    return gram, int(n_rows)


def triangular_factor(
    rows: DataFrame,
    width: int,
    feature_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Compute the square factor ``R`` of ``M = Q @ R`` in one pass, where ``M = feature_fn(vectors)``.

    ``R`` carries the same information as the Gram matrix without squaring the condition number. Each
    task factorizes its own rows, and the factors are merged by tree reduction (tall-skinny QR).
    """
    n_features = feature_fn(np.zeros((0, width))).shape[1]
    check_local_size(n_features * n_features, "the triangular factor")

    def factorize_batches(batches):
        return (
            stacked_factor(feature_fn(to_matrix(batch["vec"], width)))
            for batch in batches
        )

    vectors = rows.select(assert_vector_width("vec", width).alias("vec"))
    return reduce_partitions(
        vectors, factorize_batches, stacked_factor, np.zeros((n_features, n_features))
    )


def column_sums(rows: DataFrame) -> DataFrame:
    """Return the sum of each matrix column as ``pos, column_sum, n_rows``."""
    by_column = elements(rows.select("vec")).groupBy("pos")
    return by_column.agg(F.sum("value").alias("column_sum"), count("*").alias("n_rows"))


def row_sums(rows: DataFrame) -> DataFrame:
    """Return the sum of each row as ``id, value``."""
    return rows.select("id", element_sum("vec").alias("value"))


def transpose(rows: DataFrame) -> DataFrame:
    """Return the cells of ``M.T``: ``row_id`` is the vector position and ``col_id`` the input id's zero-based rank.

    The result stays in coordinate format because each transposed row has one element per input row.
    """
    numbered = with_row_index(rows.select("id", "vec"), ["id"], "col_id")
    return elements(numbered, pos="row_id").select(
        col("row_id").cast("bigint"), "col_id", "value"
    )


def stack_rows(blocks: Sequence[DataFrame], width: int) -> DataFrame:
    """Union the blocks, keeping duplicates. Fails if any vector's length differs from ``width``."""
    return reduce(DataFrame.unionByName, blocks).withColumn(
        "vec", assert_vector_width("vec", width)
    )


def _literal(vector: Sequence[float]) -> Column:
    return lit(np.asarray(vector, dtype=np.float64))
