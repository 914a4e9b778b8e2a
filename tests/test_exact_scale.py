"""Tests that all-pairs jobs use space linear in the number of points, regardless of tile count."""

import numpy as np
import pytest

from kernelframe.functions.batches import LOCAL_BYTES_SETTING
from kernelframe.functions.kernels import RbfKernel
from kernelframe.operators import tiles
from kernelframe.plans.clustering import (
    REQUEST_ARGUMENTS,
    ClusteringArguments,
    cluster_points,
    run_requests,
)
from tests import brute_force as brute
from tests.support import (
    assert_close,
    make_blobs,
    make_vectors_df,
    capture_max_shuffle_rows,
)

RBF = RbfKernel(0.05)
X, _ = make_blobs(300, spread=1.0)
KERNEL_MATRIX = brute.rbf(X, X)
LEADING_EIGENVALUES = np.linalg.eigvalsh(brute.normalized_affinity(X))[:-4:-1]


@pytest.fixture
def in_linear_space(spark, monkeypatch):
    """Return a helper that runs a job on 20 blocks of points and asserts no stage shuffles over 5 rows per point."""
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", len(X) // 20)

    def run(job):
        result, max_shuffle_rows = capture_max_shuffle_rows(
            spark, lambda: job(make_vectors_df(spark, X))
        )
        assert 0 < max_shuffle_rows <= 5 * len(X)
        return result

    return run


def test_exact_clustering_uses_linear_space(in_linear_space, tmp_path):
    clustering = in_linear_space(
        lambda df: cluster_points(df, None, ClusteringArguments(0.05, 3), str(tmp_path))
    )
    assert_close(clustering.report.eigen_sum, LEADING_EIGENVALUES.sum())


def test_exact_method_request_uses_linear_space(spark, in_linear_space, tmp_path):
    requests_df = spark.createDataFrame(
        [(1, 0.05, 3, 5, 0, 0, 0)], ["request_id", *REQUEST_ARGUMENTS]
    )
    result = in_linear_space(
        lambda df: run_requests(requests_df, df, None, str(tmp_path)).first()
    )
    assert (result.method, result.eigen_sum) == (
        "exact",
        pytest.approx(LEADING_EIGENVALUES.sum()),
    )


@pytest.mark.parametrize("outlier", [0, 1e6, 1e200])
def test_kernel_patches_preserve_precision_with_outlier(outlier):
    x = np.vstack([X, np.full((1, 4), outlier)])
    assert_close(
        RBF.patches(x, x)(slice(50), slice(20, 300)),
        KERNEL_MATRIX[:50, 20:],
        rtol=1e-12,
        atol=0,
    )


def reconstruction_error(model, rank=None):
    factor = model.factor()(X)[:, :rank]
    return np.linalg.norm(KERNEL_MATRIX - factor @ factor.T)
