"""Readers that map the standard tables to the operators' input schemas, and default parameters for them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kernelframe.functions.batches import collect_small, to_matrix
from kernelframe.functions.kernels import RbfKernel
from kernelframe.functions.vectors import is_finite, is_valid_vector
from kernelframe.operators.agreement import get_latest_ground_truth

VECTOR_DIM = 32
SHAPE_DIM = 2
SEED = 42
GAMMA = 0.05
RBF = RbfKernel(GAMMA)
N_LANDMARKS = 70
N_INNER_LANDMARKS = 50
INNER_RANK = 30
N_COMPONENTS = 10
N_CLUSTERS = 10
MAX_ITERATIONS = 20
N_NEIGHBOURS = 10

FEED_SCHEMA = (
    "event_id BIGINT, point_id BIGINT, is_delete BOOLEAN, event_time TIMESTAMP_NTZ, "
    "arrived_at TIMESTAMP_NTZ, vec ARRAY<DOUBLE>"
)
SCHEMAS = {
    "points": "point_id BIGINT, source_id BIGINT, created_at TIMESTAMP_NTZ, vec ARRAY<DOUBLE>",
    "point_truth": "point_id BIGINT, class_label INT, labelled_at TIMESTAMP_NTZ",
    "run_labels": "run_name STRING, point_id BIGINT, cluster_label INT",
    "point_feed": FEED_SCHEMA,
    "shift_feed": FEED_SCHEMA,
    "pilot_points": "pilot_id BIGINT, class_label INT, vec ARRAY<DOUBLE>",
    "shape_points": "shape_point_id BIGINT, set_id BIGINT, class_label INT, vec ARRAY<DOUBLE>",
    "matrix_cells": "row_id BIGINT, col_id BIGINT, cell_value DOUBLE",
    "row_weights": "point_id BIGINT, weight DOUBLE",
    "small_matrices": "matrix_name STRING, row_no BIGINT, vec ARRAY<DOUBLE>",
    "job_requests": (
        "request_id BIGINT, gamma DOUBLE, num_clusters INT, num_iterations INT, sample_size INT, "
        "sample2_size INT, inner_rank INT"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reader for the Parquet tables stored as ``<name>.parquet`` in one folder."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def raw_points(self) -> DataFrame:
        """Return the main point set keyed by ``id``, including invalid vectors."""
        return self.read("points").withColumnRenamed("point_id", "id")

    def points(self, *extra_columns: str) -> DataFrame:
        """Return the main point set as ``id, vec`` plus ``extra_columns``, excluding invalid vectors."""
        return (
            self.raw_points()
            .filter(is_valid_vector("vec", VECTOR_DIM))
            .select("id", "vec", *extra_columns)
        )

    def raw_pilot(self) -> DataFrame:
        """Return the smaller pilot set for all-pairs jobs as ``id, vec, truth``, including invalid vectors."""
        return self.read("pilot_points").selectExpr(
            "pilot_id AS id", "vec", "class_label AS truth"
        )

    def pilot(self) -> DataFrame:
        """Return the pilot set as ``id, vec``, excluding invalid vectors."""
        return self.raw_pilot().filter(is_valid_vector("vec", VECTOR_DIM)).drop("truth")

    def shapes(self) -> DataFrame:
        """Return the 2D point sets as ``id, set_id, truth, vec``, excluding invalid vectors."""
        valid_points = self.read("shape_points").filter(
            is_valid_vector("vec", SHAPE_DIM)
        )
        return valid_points.selectExpr(
            "shape_point_id AS id", "set_id", "class_label AS truth", "vec"
        )

    def annotations(self) -> DataFrame:
        """Return the class label history as ``id, truth, labelled_at``."""
        return self.read("point_truth").selectExpr(
            "point_id AS id", "class_label AS truth", "labelled_at"
        )

    def truth(self) -> DataFrame:
        """Return each point's latest ground-truth label as ``id, truth``."""
        return get_latest_ground_truth(self.annotations())

    def run_rows(self) -> DataFrame:
        """Return the stored cluster assignments as ``run_name, id, label``, including duplicates from retried writes."""
        labels = self.read("run_labels").filter("cluster_label IS NOT NULL")
        return labels.selectExpr("run_name", "point_id AS id", "cluster_label AS label")

    def runs(self) -> DataFrame:
        """Return the deduplicated cluster assignments, one row per run and point."""
        return self.run_rows().distinct()

    def feed(self, name: str = "point_feed") -> DataFrame:
        """Return the points' change feed. ``shift_feed`` is an alternative feed with an abrupt distribution shift."""
        return self.read(name).withColumnRenamed("point_id", "id")

    def cells(self) -> DataFrame:
        """Return the finite entries of the adjacency matrix. A ``(row_id, col_id)`` pair may appear more than once."""
        return (
            self.read("matrix_cells")
            .withColumnRenamed("cell_value", "value")
            .filter(is_finite("value"))
        )

    def matrix_rows(self, name: str) -> DataFrame:
        """Return the named matrix from ``small_matrices`` as ``id, vec``."""
        return (
            self.read("small_matrices")
            .filter(col("matrix_name") == name)
            .selectExpr("row_no AS id", "vec")
        )

    def matrix(self, name: str) -> np.ndarray:
        """Collect the named matrix from ``small_matrices`` to the driver as a NumPy array."""
        return to_matrix(
            collect_small(
                self.matrix_rows(name), f"the matrix {name!r}", VECTOR_DIM
            ).sort_by("id")["vec"]
        )


def valid_vector_sql(dim: int) -> str:
    """Build a SQL predicate checking that ``vec`` has exactly ``dim`` elements, all finite."""
    return f"len(vec) = {dim} AND len(list_filter(vec, lambda x: isfinite(x))) = {dim}"


def sq_dist_sql(left: str, right: str) -> str:
    """Build a SQL expression for the squared Euclidean distance between two vectors."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda z: (z[1] - z[2]) * (z[1] - z[2])))"


def matrix_sql(name: str) -> str:
    """Build a common table expression called ``name`` that selects that matrix from ``small_matrices``."""
    return f"{name} AS (SELECT row_no, vec FROM small_matrices WHERE matrix_name = '{name}')"


# The cleaned tables as common table expressions.
SOUND_POINTS_SQL = (
    f"sound AS MATERIALIZED (SELECT * FROM points WHERE {valid_vector_sql(VECTOR_DIM)})"
)
SUMMED_CELLS_SQL = """cells AS (
    SELECT row_id, col_id, sum(cell_value) AS value FROM matrix_cells WHERE isfinite(cell_value) GROUP BY ALL
)"""
LATEST_TRUTH_SQL = """truths AS (
    SELECT point_id, class_label AS truth FROM point_truth WHERE class_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY labelled_at DESC, class_label) = 1
)"""
DISTINCT_RUNS_SQL = (
    "runs AS (SELECT DISTINCT * FROM run_labels WHERE cluster_label IS NOT NULL)"
)
