"""Tests for column expressions, kernels and batch helpers."""

import math
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import SparkRuntimeException

from kernelframe import session
from kernelframe.functions import batches, dense, vectors
from kernelframe.functions.kernels import (
    CustomKernel,
    DotKernel,
    RbfKernel,
    kernel_from_spec,
)
from tests import brute_force as brute
from tests.odd_tables import make_invalid_vectors
from tests.support import assert_close, make_blobs, configured, make_vectors_df

MATRIX_STRATEGY = arrays(
    np.float64, st.tuples(st.integers(1, 12), st.just(3)), elements=st.floats(-1e9, 1e9)
)


@settings(deadline=None, database=None, derandomize=True)
@given(MATRIX_STRATEGY, MATRIX_STRATEGY)
def test_squared_distances_are_numerically_stable(left, right):
    assert_close(
        dense.squared_distances(left, right),
        brute.sq_dists(left, right),
        rtol=1e-11,
        atol=1e-300,
    )


def test_equal_vectors_have_zero_distance_when_norms_overflow():
    x = np.array([[1e200, 0.1], [0.3, 0.7], [-1e200, 5.0]])
    assert (RbfKernel().matrix(x, x) == np.eye(3)).all()


def test_nearest_centre_breaks_ties_by_lowest_index():
    centres = np.array([[9.0, 9.0], [0.1, 1.0], [0.1, -1.0], [0.1, 1.0]])
    assert dense.find_nearest_centres(np.array([[0.7, 0.0], [0.1, 1.0]]), centres)[
        0
    ].tolist() == [1, 1]


def test_eigenpairs_are_truncated_to_matrix_rank():
    factor = np.random.default_rng(0).normal(size=(9, 2))
    assert len(dense.leading_eigenpairs(factor @ factor.T, 5)[0]) == 2
    assert len(dense.leading_eigenpairs(np.zeros((3, 3)))[0]) == 0


@pytest.mark.parametrize(
    ("kernel", "expected"),
    [
        (DotKernel(), 38),
        (RbfKernel(0.05), math.exp(-2.4)),
        (CustomKernel(lambda a, b: sum(map(min, a, b)), vectorized=False), 6),
        (CustomKernel(lambda a, b: np.minimum(a, b).sum(axis=-1), vectorized=True), 6),
    ],
)
def test_kernels_match_hand_computed_values(kernel, expected):
    a = np.array([[1.0, 2, 3]])
    b = np.array([[5.0, 6, 7]])
    assert_close(kernel.paired(a, b), [expected])
    assert_close(kernel.matrix(a, np.vstack([b, b])), [[expected, expected]])
    assert kernel.matrix(a[:0], b).shape == (0, 1)


def test_kernel_specs():
    for kernel in (DotKernel(), RbfKernel(1 / 3)):
        assert kernel_from_spec(kernel.spec) == kernel
    for spec in ("cosine", "dot_2", "rbf_-1", "rbf_nan"):
        with pytest.raises(ValueError):
            kernel_from_spec(spec)


def test_is_valid_vector_requires_expected_length_and_finite_values(spark):
    df = make_vectors_df(spark, [[0.0, -1e308, 1e308], *make_invalid_vectors(3)])
    assert [
        row[0] for row in df.select(vectors.is_valid_vector("vec", 3)).collect()
    ] == [True] + [False] * 8


@pytest.mark.parametrize("damaged", make_invalid_vectors(3))
def test_to_matrix_rejects_invalid_vectors(damaged):
    with pytest.raises(ValueError):
        batches.to_matrix(pa.array([[1.0, 2.0, 3.0], damaged], pa.list_(pa.float64())))


def test_vector_expressions(spark):
    df = spark.sql(
        "SELECT array(1D, 2D, 3D) AS a, array(5D, 6D, 7D) AS b, array(1D, 2D, 3D, 4D) AS longer"
    )
    exprs = (
        vectors.dot("a", "b"),
        vectors.squared_distance("a", "b"),
        vectors.squared_norm("a"),
    )
    assert_close(
        df.select(*exprs, vectors.rbf("a", "b", 0.05)).first(),
        (38, 48, 14, math.exp(-2.4)),
    )
    with pytest.raises(SparkRuntimeException, match="differ in length"):
        df.select(vectors.dot("a", "longer")).collect()


@pytest.mark.parametrize(
    "slots", [1, 10**9], ids=["collected directly", "added up on a large cluster"]
)
def test_sum_over_rows(spark, monkeypatch, slots):
    monkeypatch.setattr(session, "task_slots", lambda spark: slots)
    x, _ = make_blobs(500)
    gram, count = batches.sum_over_rows(
        make_vectors_df(spark, x).repartition(7),
        lambda v: [v.T @ v, len(v)],
        {"vec": 4},
    )
    assert_close(gram, x.T @ x)
    assert count == 500


def test_map_vectors_limits_batch_size_for_wide_output(spark):
    def get_batch_sizes(batch):
        return [np.full(len(batch), len(batch))]

    df = make_vectors_df(spark, make_blobs(50)[0])
    width = batches.OUTPUT_NUMBERS // 7
    result = batches.map_vectors(
        df, get_batch_sizes, "size INT", {"vec": 4}, output_width=width
    ).collect()
    assert sorted(row.id for row in result) == list(range(50))
    assert max(row.size for row in result) == 7


def test_enforces_collect_and_matrix_size_limits(spark):
    with configured(spark, batches.LOCAL_BYTES_SETTING, 4096), pytest.raises(
        ValueError, match="at most"
    ):
        batches.collect_small(spark.range(100), "the table")
    with configured(spark, batches.MATRIX_BYTES_SETTING, 4096), pytest.raises(
        ValueError, match="limit"
    ):
        batches.check_local_size(1000, "the matrix")


def test_matrix_size_limit_allows_thousands_of_landmarks_and_is_configurable(spark):
    batches.check_local_size(8000**2, "the matrix")
    with configured(spark, batches.MATRIX_BYTES_SETTING, 1 << 33):
        batches.check_local_size(30_000**2, "the matrix")


def test_custom_kernel_requires_vectorized_argument():
    with pytest.raises(TypeError, match="vectorized"):
        CustomKernel(np.dot)


def test_nearest_centre_handles_outliers_and_ties():
    centres = np.array([[0.1, 0.2], [0.3, 0.7], [0.3, 0.7], [0.5, 0.0]])
    assert dense.find_nearest_centres(
        np.array([[1e14, 1e14], [1e14, -1e14], [0.3, 0.1]]), centres
    )[0].tolist() == [1, 3, 0]


def test_package_import_does_not_configure_blas():
    script = "import ctypes, pyspark.sql, numpy; ctypes.CDLL = None; import kernelframe.session"
    subprocess.run(
        [sys.executable, "-c", script],
        check=True,
        cwd=Path(__file__).parents[1],
        env={},
    )
