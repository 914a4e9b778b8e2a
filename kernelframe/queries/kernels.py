"""Kernel values for listed pairs, against supplied vectors and within small point sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.kernels import CustomKernel
from kernelframe.operators import kernel_matrix as kernels
from kernelframe.operators.matrix import elements
from kernelframe.queries.tables import (
    GAMMA,
    RBF,
    SHAPE_DIM,
    SOUND_POINTS_SQL,
    VECTOR_DIM,
    Tables,
    matrix_sql,
    valid_vector_sql,
    sq_dist_sql,
)
from kernelframe.session import ensure_parallelism
from kernelframe.storage import new_output_path, save_table

# Examples of user-defined kernels that are not built into the library.
CUSTOM_KERNELS = {
    "laplacian": CustomKernel(
        lambda a, b: np.exp(-GAMMA * np.abs(a - b).sum(axis=-1)), vectorized=True
    ),
    "polynomial": CustomKernel(
        lambda a, b: (1 + np.vecdot(a, b) / VECTOR_DIM) ** 2, vectorized=True
    ),
}

PAIR_KERNELS_SQL = f"""
WITH {SOUND_POINTS_SQL},
measured AS (
    SELECT row_id, col_id, list_dot_product(a.vec, b.vec) AS dot, {sq_dist_sql("a.vec", "b.vec")} AS sq_dist
    FROM (SELECT DISTINCT row_id, col_id FROM matrix_cells)
    JOIN sound a ON a.point_id = row_id JOIN sound b ON b.point_id = col_id
)
SELECT *, exp(-{GAMMA} * sq_dist) AS rbf FROM measured
"""


def pair_kernels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dot product, squared distance and RBF kernel for every point pair in ``matrix_cells``."""
    tables = Tables(spark, folder)
    return kernels.pair_kernels(tables.read("matrix_cells"), tables.points(), GAMMA)


KERNEL_MATRIX_SQL = f"""
WITH {SOUND_POINTS_SQL}, {matrix_sql("landmarks")}
SELECT point_id, row_no AS landmark_no, exp(-{GAMMA} * {sq_dist_sql("p.vec", "l.vec")}) AS value
FROM sound p, landmarks l
"""


def kernel_matrix(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the RBF kernel matrix between points and supplied landmarks as dense rows, and return its entries."""
    tables = Tables(spark, folder)
    rows = kernels.kernel_rows(
        ensure_parallelism(tables.points()), tables.matrix("landmarks"), vec=RBF
    )
    saved = save_table(
        rows.withColumnRenamed("id", "point_id"),
        output or new_output_path(spark, "kernel-matrix"),
    )
    return elements(saved).selectExpr("point_id", "bigint(pos) AS landmark_no", "value")


CUSTOM_KERNEL_SQL = f"""
WITH {SOUND_POINTS_SQL}, {matrix_sql("centres")}
SELECT point_id, row_no AS centre_no,
       exp(-{GAMMA} * list_sum(list_transform(list_zip(p.vec, c.vec), lambda z: abs(z[1] - z[2])))) AS laplacian,
       pow(1 + list_dot_product(p.vec, c.vec) / {VECTOR_DIM}, 2) AS polynomial
FROM sound p, centres c
"""


def custom_kernel(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate two user-defined kernels between every point and every supplied centre in a single pass."""
    tables = Tables(spark, folder)
    rows = kernels.kernel_rows(
        tables.points(), tables.matrix("centres"), **CUSTOM_KERNELS
    )
    entries = elements(
        rows.selectExpr("id", f"arrays_zip({', '.join(CUSTOM_KERNELS)}) AS vec")
    )
    return entries.selectExpr("id AS point_id", "bigint(pos) AS centre_no", "value.*")


AFFINITY_SQL = f"""
WITH sound AS MATERIALIZED (SELECT * FROM shape_points WHERE {valid_vector_sql(SHAPE_DIM)})
SELECT set_id, a.shape_point_id AS i, b.shape_point_id AS j, exp(-{GAMMA} * {sq_dist_sql("a.vec", "b.vec")}) AS value
FROM sound a JOIN sound b USING (set_id)
"""


def affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full RBF affinity matrix of each 2D point set."""
    return kernels.affinity(Tables(spark, folder).shapes(), "set_id", RBF).toDF(
        "set_id", "i", "j", "value"
    )


NORMALIZED_AFFINITY_SQL = f"""
SELECT set_id, i, j, value / sqrt(sum(value) OVER (PARTITION BY i) * sum(value) OVER (PARTITION BY j)) AS value
FROM ({AFFINITY_SQL})
"""


def normalized_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each set's affinity matrix, dividing every entry by the square roots of both points' degrees."""
    entries = kernels.affinity(
        Tables(spark, folder).shapes(), "set_id", RBF, normalized=True
    )
    return entries.toDF("set_id", "i", "j", "value")
