"""Tests that read back and verify the data that queries write to their output paths."""

from pathlib import Path

import numpy as np
import pytest

from kernelframe.operators.decomposition import Decomposition
from kernelframe.plans.model import SpectralModel
from kernelframe.queries import algebra, clustering, inputs, kernels, spectra
from kernelframe.sources.changes import PointTable
from kernelframe.sources.versions import VersionedTable
from tests import brute_force as brute
from tests.support import assert_close, collect_columns


@pytest.fixture
def run(spark, tables, tmp_path):
    """Return a function that runs a query with a temporary output directory."""
    return lambda query: query(spark, tables.folder, str(tmp_path / "out"))


@pytest.fixture
def saved(spark, tmp_path):
    """Return a function that collects a Parquet table from the output directory used by ``run``."""
    return lambda name, *sort_cols: collect_columns(
        spark.read.parquet(str(tmp_path / "out" / name)), *sort_cols
    )


def test_logs_default_output_path(spark, tables, caplog):
    caplog.set_level("INFO", "kernelframe.storage")
    spectra.oneshot_eigen_normalized(spark, tables.folder)
    (path,) = (
        message.removeprefix("degree-report: ")
        for message in caplog.messages
        if "degree-report" in message
    )
    points = tables.points()
    n_zeroed = np.count_nonzero(
        brute.low_rank_approximation(
            brute.one_shot_factor(points.x, points.landmarks())
        ).sum(axis=1)
        <= 0
    )
    assert spark.read.parquet(path).collect() == [(len(points.x), n_zeroed)]


def test_kmeans_saves_centres_used_for_assignment(run, saved, tables):
    result = collect_columns(run(clustering.kmeans), "point_id")
    assert_close(
        result["sq_dist"],
        brute.sq_dists(tables.points().x, saved("", "centre_no")["vec"]).min(axis=1),
    )


def test_refined_centres_match_latest_saved_version(run, spark, tmp_path):
    result = collect_columns(run(clustering.kmeans_from_centres), "centre_no", "pos")
    latest_centres = collect_columns(
        VersionedTable(spark, str(tmp_path / "out")).latest(), "centre_no"
    )
    assert_close(result["value"], latest_centres["vec"].ravel())


def test_truncated_svd_saves_left_singular_vectors(run, saved, tables):
    result = collect_columns(run(spectra.truncated_svd), "component", "pos")
    scaled_right = (result["loading"] / result["singular_value"]).reshape(10, -1).T
    assert_close(saved("", "point_id")["vec"], tables.points().x @ scaled_right)


def test_truncated_svd_wide_saves_left_and_right_singular_vectors(run, saved, tables):
    singular_values = collect_columns(run(spectra.truncated_svd_wide), "component")[
        "singular_value"
    ]
    (ids, matrix), left, right = (
        tables.link_matrix(),
        saved("left", "row_id"),
        saved("right", "col_id"),
    )
    submatrix = matrix[
        np.ix_(
            np.searchsorted(ids, left["row_id"]), np.searchsorted(ids, right["col_id"])
        )
    ]
    assert_close(
        left["vec"].T @ submatrix @ right["vec"], np.diag(singular_values), atol=1e-6
    )
    assert_close([np.linalg.norm(factor["vec"], axis=0) for factor in (left, right)], 1)


def test_double_eigen_many_landmarks_saves_orthonormal_eigenvectors(run, saved, tables):
    eigenvalues = collect_columns(
        run(spectra.double_eigen_many_landmarks), "component"
    )["eigenvalue"]
    x = tables.points().x
    eigenvectors = saved("eigenvectors", "id")["vec"]
    assert_close(eigenvectors.T @ eigenvectors, np.eye(30), atol=1e-7)
    assert_close(
        np.diag(eigenvectors.T @ brute.rbf(x, x) @ eigenvectors)[:10],
        eigenvalues[:10],
        rtol=0.01,
    )


def test_kernel_matrix_saves_dense_rows(run, saved, tables):
    run(kernels.kernel_matrix)
    assert_close(
        saved("", "point_id")["vec"],
        brute.rbf(tables.points().x, tables.matrix("landmarks")),
    )


def test_sample_split_saves_both_partitions(run, spark, tables, tmp_path):
    in_sample_by_id = {
        row.point_id: row.in_sample for row in run(inputs.sample_split).collect()
    }
    for in_sample in (True, False):
        partition_rows = spark.read.parquet(
            str(tmp_path / "out" / f"in_sample={in_sample}".lower())
        ).collect()
        expected = {
            row["point_id"]: str(row["vec"])
            for row in tables.rows("points")
            if in_sample_by_id[row["point_id"]] == in_sample
        }
        assert {row.point_id: str(row.vec) for row in partition_rows} == expected


def test_stack_rows_saves_vectors(run, saved):
    assert run(algebra.stack_rows).count() * 32 == saved("")["vec"].size > 0


def test_text_export_writes_one_label_per_point(run, tmp_path):
    run(inputs.export_text_inputs)
    coords, labels = (
        "".join(map(Path.read_text, (tmp_path / "out" / name).glob("part-*"))).split()
        for name in ("points", "labels")
    )
    assert len(coords) == 32 * len(labels) > 0


def test_saved_models_load(spark, tables, tmp_path):
    spectra.embed_new_points(spark, tables.folder, str(tmp_path / "embedding"))
    clustering.cluster_new_points(spark, tables.folder, str(tmp_path / "clusters"))
    assert Decomposition.load(spark, str(tmp_path / "embedding")).n_points == len(
        tables.points().x
    )
    assert SpectralModel.load(spark, str(tmp_path / "clusters")).centres.shape == (
        10,
        10,
    )


def test_feature_table_contains_live_points_after_refresh(run, spark, tables, tmp_path):
    run(spectra.refresh_eigen_after_changes)
    stored = collect_columns(
        PointTable(spark, str(tmp_path / "out"), 32).live().select("id"), "id"
    )
    assert (stored["id"] == tables.live_points().ids).all()
