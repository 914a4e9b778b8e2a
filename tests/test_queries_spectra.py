"""Tests comparing decomposition, accuracy and tuning queries with brute-force results."""

from functools import partial

import numpy as np
import pytest

from kernelframe.queries import spectra, tuning
from tests import brute_force as brute
from tests.support import assert_close, assert_same_span, collect_columns


def assert_embedding(df, ids, expected):
    eigenvalues, eigenvectors = expected
    id_col = df.columns[0]
    result = {
        name: column.reshape(eigenvectors.shape)
        for name, column in collect_columns(df, id_col, "component").items()
    }
    assert (result[id_col][:, 0] == ids).all()
    assert (result["component"] == np.arange(1, len(eigenvalues) + 1)).all()
    assert_close(result["eigenvalue"][0], eigenvalues)
    assert_close(
        result["row_norm"][:, 0], np.linalg.norm(eigenvectors, axis=1), rtol=1e-6
    )
    assert_same_span(result["coord"], eigenvectors)
    assert_close(
        eigenvectors * eigenvalues @ (eigenvectors.T @ result["coord"]),
        result["coord"] * eigenvalues,
        atol=1e-7 * eigenvalues[0],
    )


def test_landmark_features(spark, tables):
    points = tables.points()
    expected = brute.one_shot_factor(points.x, tables.matrix("landmarks"))
    result = collect_columns(
        spectra.landmark_features(spark, tables.folder), "point_id", "pos"
    )
    features = result["value"].reshape(expected.shape)
    assert_close(features @ features.T, expected @ expected.T)
    assert_close(
        result["sq_norm"].reshape(expected.shape)[:, 0], (expected**2).sum(axis=1)
    )


def test_approx_degrees(spark, tables):
    points = tables.points()
    result = collect_columns(spectra.approx_degrees(spark, tables.folder), "point_id")
    assert_close(
        result["degree"],
        brute.low_rank_approximation(
            brute.one_shot_factor(points.x, points.landmarks())
        ).sum(axis=1),
    )
    assert set(np.flatnonzero(result["is_landmark"])) == set(
        brute.sample_order(points.ids)[:70]
    )


def test_oneshot_eigen(spark, tables):
    points = tables.points()
    expected = brute.eigenpairs(brute.one_shot_factor(points.x, points.landmarks()), 10)
    assert_embedding(spectra.oneshot_eigen(spark, tables.folder), points.ids, expected)


def test_oneshot_eigen_normalized(spark, tables):
    points = tables.points()
    expected = brute.eigenpairs(
        brute.normalized(brute.one_shot_factor(points.x, points.landmarks())), 10
    )
    assert_embedding(
        spectra.oneshot_eigen_normalized(spark, tables.folder), points.ids, expected
    )


def test_oneshot_eigen_defaults_returns_squared_singular_values(spark, tables):
    result = collect_columns(
        spectra.oneshot_eigen_defaults(spark, tables.folder), "component"
    )
    assert_close(result["eigenvalue"], np.linalg.svdvals(tables.points().x) ** 2)


def test_double_eigen(spark, tables):
    points = tables.points()
    expected = brute.eigenpairs(brute.double_factor(points.x, points.landmarks()))
    assert_embedding(spectra.double_eigen(spark, tables.folder), points.ids, expected)


def test_double_eigen_many_landmarks(spark, tables):
    points = tables.points()
    result = collect_columns(
        spectra.double_eigen_many_landmarks(spark, tables.folder), "component"
    )
    features = brute.double_factor(points.x, points.landmarks(2000), 500, 100)
    assert_close(result["eigenvalue"], brute.eigenpairs(features, 30)[0])


def test_exact_embedding(spark, tables):
    pilot = tables.pilot()
    expected = brute.exact_eigenpairs(brute.normalized_affinity(pilot.x), 10)
    assert_embedding(spectra.exact_embedding(spark, tables.folder), pilot.ids, expected)


def test_custom_kernel_eigen(spark, tables):
    points = tables.points()
    kernels = [
        lambda a, b: np.exp(-0.05 * np.abs(a[:, None] - b).sum(axis=2)),
        lambda a, b: (1 + a @ b.T / 32) ** 2,
    ]
    expected = [
        brute.eigenpairs(
            brute.one_shot_factor(points.x, points.landmarks(), kernel), 10
        )[0]
        for kernel in kernels
    ]
    result = collect_columns(
        spectra.custom_kernel_eigen(spark, tables.folder), "kernel_name", "component"
    )
    assert list(result["kernel_name"]) == ["laplacian"] * 10 + ["polynomial"] * 10
    assert_close(result["eigenvalue"], np.concatenate(expected))


def test_eigen_by_source(spark, tables):
    rows, expected = tables.points().rows, []
    for source_id in sorted({row["source_id"] for row in rows} - {None}):
        source_points = brute.rows_to_points(
            [row for row in rows if row["source_id"] == source_id], "point_id", 32
        )
        eigenvalues = brute.eigenpairs(
            brute.one_shot_factor(source_points.x, source_points.landmarks()), 10
        )[0]
        expected += [
            (source_id, i + 1, eigenvalue, len(source_points.x))
            for i, eigenvalue in enumerate(eigenvalues)
        ]
    result = collect_columns(
        spectra.eigen_by_source(spark, tables.folder), "source_id", "component"
    )
    assert_close(np.column_stack(list(result.values())), expected)


def test_embed_new_points(spark, tables):
    points, events = tables.points(), tables.events()
    train_features = brute.one_shot_factor(points.x, points.landmarks())
    eigenvalues, eigenvectors = brute.eigenpairs(train_features, 10)
    expected = (
        brute.one_shot_factor(events.x, points.landmarks())
        @ (train_features.T @ eigenvectors)
        / eigenvalues
    )
    result = collect_columns(
        spectra.embed_new_points(spark, tables.folder), "event_id", "component"
    )
    coords = result["coord"].reshape(expected.shape)
    assert_close(coords * np.sign((coords * expected).sum(axis=0)), expected)
    assert_close(result["row_norm"][::10], np.linalg.norm(expected, axis=1))


def test_refresh_eigen_after_changes(spark, tables):
    result = collect_columns(
        spectra.refresh_eigen_after_changes(spark, tables.folder), "stage", "component"
    )
    for stage, points in (("before", tables.points()), ("after", tables.live_points())):
        stage_mask = result["stage"] == stage
        assert set(result["n_points"][stage_mask]) == {len(points.x)}
        features = brute.one_shot_factor(points.x, tables.matrix("landmarks"))
        assert_close(
            result["eigenvalue"][stage_mask], brute.eigenpairs(features, 10)[0]
        )


def test_truncated_svd(spark, tables):
    _, singular_values, right_vectors = np.linalg.svd(
        tables.points().x, full_matrices=False
    )
    result = collect_columns(
        spectra.truncated_svd(spark, tables.folder), "component", "pos"
    )
    assert_close(result["singular_value"][::32], singular_values[:10])
    assert_close(result["abs_loading"], np.abs(right_vectors[:10]).ravel())
    assert_same_span(result["loading"].reshape(10, 32).T, right_vectors[:10].T)


def test_truncated_svd_wide(spark, tables):
    matrix = tables.link_matrix()[1]
    sq_singular_values = np.linalg.eigvalsh(matrix.T @ matrix)[::-1][:5]
    result = collect_columns(
        spectra.truncated_svd_wide(spark, tables.folder), "component"
    )
    assert_close(result["singular_value"], np.sqrt(sq_singular_values))
    assert_close(result["energy_share"], sq_singular_values / (matrix**2).sum())


def test_landmark_count_sweep(spark, tables):
    points, expected = tables.points(), []
    for n_landmarks in (10, 30, 50, 70, 140, 280):
        features = brute.one_shot_factor(points.x, points.landmarks(n_landmarks))
        residuals = 1 - (features**2).sum(axis=1)
        expected.append(
            (
                n_landmarks,
                residuals.sum(),
                residuals.max(),
                brute.eigenpairs(features, 1)[0][0],
            )
        )
    assert_close(
        sorted(tuning.landmark_count_sweep(spark, tables.folder).collect()), expected
    )


def test_gamma_sweep(spark, tables):
    points, expected = tables.points(), []
    for gamma_no, gamma in enumerate((0.01, 0.02, 0.05, 0.1, 0.2), start=1):
        features = brute.one_shot_factor(
            points.x, points.landmarks(), partial(brute.rbf, gamma=gamma)
        )
        eigenvalues = brute.eigenpairs(brute.normalized(features), 17)[0]
        expected += [
            (gamma_no, i + 1, gamma, eigenvalues[i], -np.diff(eigenvalues)[i])
            for i in range(16)
        ]
    assert_close(sorted(tuning.gamma_sweep(spark, tables.folder).collect()), expected)


def test_landmark_seed_stability(spark, tables):
    points = tables.points()
    samples = [points.landmarks(70, seed) for seed in range(1, 9)]
    eigenvalues = np.array(
        [
            brute.eigenpairs(brute.one_shot_factor(points.x, sample), 10)[0]
            for sample in samples
        ]
    )
    expected = [
        np.arange(1, 11),
        eigenvalues.mean(axis=0),
        eigenvalues.std(axis=0, ddof=1),
        eigenvalues.min(axis=0),
        eigenvalues.max(axis=0),
    ]
    assert_close(
        sorted(tuning.landmark_seed_stability(spark, tables.folder).collect()),
        np.column_stack(expected),
    )


def test_estimate_kernel_spectrum(spark, tables):
    x = tables.points().x
    result = collect_columns(
        tuning.estimate_kernel_spectrum(spark, tables.folder), "component"
    )
    assert set(result["n_points"]) == {len(x)}
    assert_close(
        result["eigenvalue"], np.linalg.eigvalsh(brute.rbf(x, x))[::-1][:10], rtol=0.02
    )


def test_estimate_gamma(spark, tables):
    x = tables.points().x
    pairwise_sq_dists = brute.sq_dists(x, x)[np.triu_indices(len(x), 1)]
    for row in tuning.estimate_gamma(spark, tables.folder).collect():
        assert 100 * (pairwise_sq_dists < row.sq_dist - 1e-9).mean() <= row.pct + 1
        assert 100 * (pairwise_sq_dists <= row.sq_dist + 1e-9).mean() >= row.pct - 1
