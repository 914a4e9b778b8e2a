"""Queries that index, sample, generate and export points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kernelframe.functions.vectors import squared_norm
from kernelframe.operators import indexing, sampling
from kernelframe.operators.agreement import join_labels
from kernelframe.operators.matrix import elements
from kernelframe.queries.tables import (
    N_LANDMARKS,
    LATEST_TRUTH_SQL,
    SEED,
    SOUND_POINTS_SQL,
    VECTOR_DIM,
    Tables,
)
from kernelframe.session import run_concurrently
from kernelframe.sources import text
from kernelframe.sources.synthetic import generate_gaussian_rows
from kernelframe.storage import checkpoint, new_output_path, save_table

ROW_INDEX_SQL = "SELECT point_id, row_number() OVER (ORDER BY created_at, point_id) - 1 AS row_no FROM points"


def row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every point a zero-based matrix row index, ordered by creation time and then id."""
    points = Tables(spark, folder).read("points").select("created_at", "point_id")
    return indexing.with_row_index(points, ["created_at", "point_id"]).select(
        "point_id", "row_no"
    )


EXPORT_TEXT_INPUTS_SQL = f"""
WITH {SOUND_POINTS_SQL}, {LATEST_TRUTH_SQL},
lines AS (SELECT row_number() OVER (ORDER BY point_id) - 1 AS id, vec, truth FROM sound JOIN truths USING (point_id))
SELECT id, unnest(range({VECTOR_DIM}))::INT AS pos, unnest(vec) AS value, truth AS class_label FROM lines
"""


def export_text_inputs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the labelled points as line-aligned text files, then read them back and return the result."""
    tables, output = Tables(spark, folder), output or new_output_path(
        spark, "text-inputs"
    )
    labelled = join_labels(
        tables.points(), tables.truth().withColumnRenamed("truth", "label")
    )
    text.write_aligned_text(labelled, f"{output}/points", f"{output}/labels", "SPACE")
    readers = [
        lambda: text.read_vectors(
            spark, f"{output}/points", VECTOR_DIM, "SPACE"
        ).select("id", "vec"),
        lambda: text.read_labels(spark, f"{output}/labels").select("id", "label"),
    ]
    with text.fixed_file_splits(spark):
        reloaded = checkpoint(join_labels(*run_concurrently(spark, readers)))
    return elements(reloaded).selectExpr("id", "pos", "value", "label AS class_label")


def gaussian_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one reproducible Gaussian vector per point, as synthetic test data."""
    n_points = Tables(spark, folder).read("points").count()
    return elements(
        generate_gaussian_rows(spark, n_points, width=11, scale=1000.0, seed=SEED)
    )


SAMPLE_ROWS_SQL = f"""
WITH {SOUND_POINTS_SQL}
SELECT point_id, row_number() OVER (ORDER BY md5('{SEED}:' || point_id), point_id)::INT AS draw_no,
       list_dot_product(vec, vec) AS sq_norm
FROM sound QUALIFY draw_no <= {N_LANDMARKS}
"""


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample exactly 70 landmarks with their ids. Fails if there are fewer points."""
    sample = sampling.sample_rows(Tables(spark, folder).points(), N_LANDMARKS, SEED)
    return sample.select(
        sample["id"].alias("point_id"), "draw_no", squared_norm("vec").alias("sq_norm")
    )


SAMPLE_SPLIT_SQL = f"""
SELECT point_id, source_id,
       row_number() OVER (ORDER BY md5('{SEED}:' || point_id)) <= 4 * count(*) OVER () // 5 AS in_sample
FROM points
"""


def sample_split(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split all points into an exact 80% uniform sample and the remainder, and save both.

    A single pass writes both splits, as the partitions ``in_sample=true`` and ``in_sample=false``.
    """
    points = Tables(spark, folder).raw_points()
    flagged = sampling.mark_sample(
        points, 4 * points.count() // 5, SEED
    ).withColumnRenamed("id", "point_id")
    saved = save_table(
        flagged, output or new_output_path(spark, "sample-split"), "in_sample"
    )
    return saved.select("point_id", "source_id", "in_sample")
