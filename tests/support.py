"""Test helpers for building DataFrames, comparing results and inspecting Spark execution."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kernelframe.storage import get_shared_folder
from tests import brute_force


def make_vectors_df(spark, vectors, ids=None, **columns):
    """Create a DataFrame with ``id``, ``vec`` and any extra columns."""
    ids = np.arange(len(vectors)) if ids is None else ids
    vectors = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    base_columns = {
        "id": pa.array(ids, pa.int64()),
        "vec": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table({**base_columns, **columns}))


def make_cells_df(spark, matrix):
    """Create a DataFrame of a dense matrix's non-zero entries in coordinate (COO) format."""
    rows, columns = np.nonzero(matrix)
    return spark.createDataFrame(
        pa.table({"row_id": rows, "col_id": columns, "value": matrix[rows, columns]})
    )


def make_blobs(n_rows, k=3, width=4, spread=0.3, seed=0):
    """Generate well-separated Gaussian clusters and return the points and their labels."""
    labels = np.arange(n_rows, dtype=np.int32) % k
    return (
        8 * np.eye(width)[labels]
        + np.random.default_rng(seed).normal(0, spread, (n_rows, width)),
        labels,
    )


def collect_columns(df, *sort_cols):
    """Collect columns as NumPy arrays, sorted by ``sort_cols``. Vectors become a matrix and numeric nulls NaN."""
    table = df.toArrow()
    table = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    )
    return {
        name: (
            np.array(column.to_pylist())
            if pa.types.is_list(column.type)
            else column.to_numpy()
        )
        for name, column in zip(table.column_names, table.columns)
    }


def assert_close(actual, expected, rtol=1e-7, atol=1e-9):
    np.testing.assert_allclose(actual, expected, rtol=rtol, atol=atol)


def assert_same_span(actual, expected, atol=1e-7):
    """Assert that the columns of ``actual`` are orthonormal and span the same subspace as ``expected``."""
    assert_close(actual.T @ actual, np.eye(expected.shape[1]), atol=atol)
    assert_close(actual @ (actual.T @ expected), expected, atol=atol)


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_col, expected_col in zip(
        actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
    ):
        actual_col = actual_col.combine_chunks()
        expected_col = expected_col.combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths())
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type
        assert actual_col.is_null().equals(expected_col.is_null())
        if pa.types.is_floating(actual_col.type):
            assert_close(
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
                rtol=1e-9,
            )
        else:
            assert actual_col.equals(expected_col)


def assert_valid_clustering(result, x, embedding, truth):
    """Assert that a clustering result is consistent with the brute-force embedding and its own labels."""
    labels = result["cluster_no"]
    assert_close(result["row_norm"], np.linalg.norm(embedding, axis=1), rtol=1e-6)
    assert_close(result["truth"], np.array(truth, dtype=float))
    cost, converged_fraction = brute_force.scatter(embedding, labels)
    assert converged_fraction >= 0.99
    assert set(labels) <= set(range(embedding.shape[1]))
    assert_close(result["wssse"], cost, rtol=1e-6)
    assert result["rand_index"] == pytest.approx(brute_force.rand_index(labels, truth))
    assert_close(
        result["silhouette"],
        brute_force.silhouettes(brute_force.sq_dists(x, x), labels).mean(),
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, key, value):
    """Set a Spark session config for the duration of the block and unset it on exit."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def capture_job_ids(spark, action):
    """Run ``action`` and return its result and the IDs of the Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return result, sc.statusTracker().getJobIdsForGroup(job_group)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def capture_job_count(spark, action):
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    result, job_ids = capture_job_ids(spark, action)
    return result, len(job_ids)


def capture_stage_task_counts(spark, action):
    """Run ``action`` and return its result and the number of completed tasks per stage."""
    (result, job_ids), tracker = (
        capture_job_ids(spark, action),
        spark.sparkContext.statusTracker(),
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, [
        tracker.getStageInfo(stage_id).numCompletedTasks for stage_id in stage_ids
    ]


def capture_max_shuffle_rows(spark, action):
    """Run ``action`` and return its result and the maximum number of shuffle records written by any stage."""
    (result, job_ids), tracker = (
        capture_job_ids(spark, action),
        spark.sparkContext.statusTracker(),
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    status_store = spark.sparkContext._jsc.sc().statusStore()
    return result, max(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def count_temp_tables(spark):
    """Count the tables in the shared folder, excluding RDD checkpoints, which Spark cleans up itself."""
    return sum(
        not path.name.startswith("rdd-")
        for path in Path(get_shared_folder(spark).removeprefix("file:")).iterdir()
    )
