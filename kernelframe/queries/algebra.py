"""Matrix algebra on the main point set and on the sparse adjacency matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl

from kernelframe.functions.batches import create_df_from_columns
from kernelframe.functions.vectors import inverse_sqrt, is_finite, squared_norm
from kernelframe.operators import cells, matrix
from kernelframe.queries.tables import (
    SOUND_POINTS_SQL,
    SUMMED_CELLS_SQL,
    VECTOR_DIM,
    Tables,
    matrix_sql,
    valid_vector_sql,
)
from kernelframe.sources.changes import filter_valid_upserts
from kernelframe.storage import new_output_path, save_table

SCALE_COLUMNS_SQL = f"""
WITH {SOUND_POINTS_SQL}, {matrix_sql("weights")},
w AS (SELECT unnest(range({VECTOR_DIM}))::INT AS pos, unnest(vec) AS weight FROM weights),
x AS (SELECT point_id, unnest(range({VECTOR_DIM}))::INT AS pos, unnest(vec) AS element FROM sound)
SELECT point_id, pos, element * CASE WHEN weight > 0 THEN 1 / sqrt(weight) ELSE 0 END AS value
FROM x JOIN w USING (pos)
"""


def scale_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the points: divide each column by ``sqrt(weight)``, or zero it if its weight is not positive."""
    tables = Tables(spark, folder)
    (weights,) = tables.matrix("weights")
    scaled_df = matrix.scale_columns(
        tables.points(), weights, lambda w: nvl(inverse_sqrt(w), lit(0.0))
    )
    return matrix.elements(scaled_df).withColumnRenamed("id", "point_id")


SCALE_ROWS_SQL = f"""
WITH {SOUND_POINTS_SQL}
SELECT point_id, unnest(range({VECTOR_DIM}))::INT AS pos, unnest(vec) * weight AS value
FROM sound JOIN row_weights USING (point_id) WHERE isfinite(weight)
"""


def scale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply each point by its weight, dropping points without a finite weight."""
    tables = Tables(spark, folder)
    weights_df = (
        tables.read("row_weights")
        .filter(is_finite("weight"))
        .withColumnRenamed("point_id", "id")
    )
    return matrix.elements(
        matrix.scale_rows(tables.points(), weights_df)
    ).withColumnRenamed("id", "point_id")


MATVEC_SQL = f"""
WITH {SOUND_POINTS_SQL}, {matrix_sql("weights")}
SELECT point_id, list_dot_product(vec, (SELECT vec FROM weights)) AS product,
       CASE WHEN list_dot_product(vec, (SELECT vec FROM weights)) > 0
            THEN 1 / sqrt(list_dot_product(vec, (SELECT vec FROM weights))) END AS inv_sqrt
FROM sound
"""


def matvec(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply the point matrix by the weight vector and take inverse square roots, as in degree normalization."""
    tables = Tables(spark, folder)
    products_df = matrix.matvec(tables.points(), tables.matrix("weights")[0]).toDF(
        "point_id", "product"
    )
    return products_df.withColumn("inv_sqrt", inverse_sqrt(col("product")))


PROJECT_ROWS_SQL = f"""
WITH {SOUND_POINTS_SQL}, {matrix_sql("factor")},
f AS (SELECT row_no, unnest(range(len(vec)))::INT AS pos, unnest(vec) AS entry FROM factor),
x AS (SELECT point_id, unnest(range({VECTOR_DIM})) AS row_no, unnest(vec) AS element FROM sound)
SELECT point_id, pos, sum(element * entry) AS value FROM x JOIN f USING (row_no) GROUP BY ALL
"""


def project_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Project each point into a lower-dimensional space using the ``factor`` matrix."""
    tables = Tables(spark, folder)
    projected_df = matrix.project_rows(tables.points(), tables.matrix("factor"))
    return matrix.elements(projected_df).withColumnRenamed("id", "point_id")


MATMUL_TRANSPOSED_SQL = f"""
WITH {SOUND_POINTS_SQL}, {matrix_sql("centres")}
SELECT point_id, row_no AS col_no, list_dot_product(p.vec, c.vec) AS value FROM sound p, centres c
"""


def matmul_transposed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dot product of every point with every supplied centre."""
    tables = Tables(spark, folder)
    return matrix.matmul_transposed(
        tables.points(), tables.matrix_rows("centres")
    ).toDF("point_id", "col_no", "value")


GRAM_MATRIX_SQL = f"""
WITH {SOUND_POINTS_SQL},
x AS (SELECT point_id, unnest(range({VECTOR_DIM}))::INT AS pos, unnest(vec) AS element FROM sound)
SELECT a.pos AS pos_a, b.pos AS pos_b, sum(a.element * b.element) AS value
FROM x a JOIN x b USING (point_id) GROUP BY ALL
"""


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dot products between the columns of the point matrix. Returns no rows for empty input."""
    gram, n_points = matrix.gram_matrix(Tables(spark, folder).points(), VECTOR_DIM)
    rows = gram if n_points else gram[:0]
    gram_df = create_df_from_columns(
        spark, [np.arange(len(rows)), rows], "pos_a INT, vec ARRAY<DOUBLE>"
    )
    return matrix.elements(gram_df, pos="pos_b")


COLUMN_SUMS_SQL = f"""
WITH {SOUND_POINTS_SQL},
x AS (SELECT unnest(range({VECTOR_DIM}))::INT AS pos, unnest(vec) AS element FROM sound)
SELECT pos, sum(element) AS column_sum, count(*) AS n_points FROM x GROUP BY pos
"""


def column_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of each column of the point matrix, along with the number of points."""
    return matrix.column_sums(Tables(spark, folder).points()).withColumnRenamed(
        "n_rows", "n_points"
    )


TRANSPOSE_SQL = f"""
WITH {SOUND_POINTS_SQL},
numbered AS (SELECT row_number() OVER (ORDER BY point_id) - 1 AS col_no, vec FROM sound)
SELECT unnest(range({VECTOR_DIM}))::INT AS row_no, col_no, unnest(vec) AS value FROM numbered
"""


def transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of the transposed point matrix, with columns numbered consecutively in point ID order."""
    transposed_df = matrix.transpose(Tables(spark, folder).points())
    return transposed_df.selectExpr(
        "int(row_id) AS row_no", "col_id AS col_no", "value"
    )


STACK_ROWS_SQL = f"""
WITH stacked AS (
    SELECT 'points' AS origin, point_id, vec FROM points
    UNION ALL SELECT 'feed', point_id, vec FROM point_feed WHERE NOT is_delete
)
SELECT origin, point_id, list_sum(list_transform(vec, lambda x: x * x)) AS sq_norm
FROM stacked WHERE {valid_vector_sql(VECTOR_DIM)}
"""


def stack_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the stored points and the change feed's valid upserts as one matrix, without deduplicating."""
    tables = Tables(spark, folder)
    blocks = [
        tables.points().selectExpr("'points' AS origin", "id AS point_id", "vec"),
        filter_valid_upserts(tables.feed(), VECTOR_DIM).selectExpr(
            "'feed' AS origin", "id AS point_id", "vec"
        ),
    ]
    saved_df = save_table(
        matrix.stack_rows(blocks, VECTOR_DIM),
        output or new_output_path(spark, "stacked-rows"),
    )
    return saved_df.select("origin", "point_id", squared_norm("vec").alias("sq_norm"))


ROW_SUMS_SQL = f"""
WITH {SUMMED_CELLS_SQL}
SELECT row_id, count(*) AS n_cols, sum(value) AS row_sum FROM cells GROUP BY row_id
"""


def row_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute node degrees as the entry count and sum of each row of the adjacency matrix."""
    return cells.row_sums(Tables(spark, folder).cells())


ASSEMBLE_ROWS_SQL = f"""
WITH {SUMMED_CELLS_SQL}
SELECT row_id, list(col_id ORDER BY col_id) AS col_ids, list(value ORDER BY col_id) AS vec FROM cells GROUP BY row_id
"""


def assemble_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the adjacency matrix as one sparse vector per row, sorted by column ID."""
    return cells.assemble_rows(Tables(spark, folder).cells())


NORMALIZE_CELLS_SQL = """
WITH positive AS (SELECT * FROM matrix_cells WHERE isfinite(cell_value) AND cell_value > 0),
affinity AS (
    SELECT row_id, col_id, sum(cell_value) / 2 AS weight
    FROM (SELECT row_id, col_id, cell_value FROM positive UNION ALL SELECT col_id, row_id, cell_value FROM positive)
    GROUP BY ALL
)
SELECT row_id, col_id,
       weight / sqrt(sum(weight) OVER (PARTITION BY row_id) * sum(weight) OVER (PARTITION BY col_id)) AS value
FROM affinity
"""


def normalize_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Symmetrize the positive edges into an affinity matrix ``A`` and normalize by degree: ``D^-1/2 A D^-1/2``."""
    return cells.normalize_symmetric(Tables(spark, folder).cells().filter("value > 0"))


CELLS_TIMES_POINTS_SQL = f"""
WITH {SOUND_POINTS_SQL}, {SUMMED_CELLS_SQL},
x AS (SELECT point_id AS col_id, unnest(range({VECTOR_DIM}))::INT AS pos, unnest(vec) AS element FROM sound)
SELECT row_id, pos, sum(cells.value * element) AS value FROM cells JOIN x USING (col_id) GROUP BY ALL
"""


def cells_times_points(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply the adjacency matrix by the point matrix, giving each row the weighted sum of its neighbours."""
    tables = Tables(spark, folder)
    product_df = cells.SparseMatrix.of(tables.cells()).times(
        tables.points(), VECTOR_DIM
    )
    return matrix.elements(product_df).withColumnRenamed("id", "row_id")
