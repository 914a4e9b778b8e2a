"""Tests for the invariants of landmark and exact decompositions."""

import numpy as np
import pytest

from kernelframe.functions.batches import MATRIX_BYTES_SETTING, SizeLimitExceededError
from kernelframe.functions.kernels import CustomKernel, DotKernel, RbfKernel
from kernelframe.operators import grouped, tiles
from kernelframe.operators.decomposition import Decomposition, fit_double, fit_one_shot
from kernelframe.operators.landmarks import double_map, one_shot_map
from kernelframe.plans.decomposition import FeatureTable, decompose_text_files
from kernelframe.plans.tuning import estimate_spectrum, suggest_gammas
from kernelframe.queries.tables import Tables
from tests import brute_force as brute
from tests.support import (
    assert_close,
    make_blobs,
    collect_columns,
    configured,
    get_physical_plan,
    make_vectors_df,
)

RBF = RbfKernel(0.05)
X, _ = make_blobs(90, spread=2.0)


def test_features_reproduce_kernel_at_landmarks_and_ignore_duplicates():
    feature_map = one_shot_map(RBF, X[[0, 1, 2, 3, 0, 0]])
    assert feature_map.n_features == 4
    assert_close(feature_map(X) @ feature_map(X[:4]).T, brute.rbf(X, X[:4]))


def test_dot_kernel_is_exact_when_landmarks_span_data():
    features = one_shot_map(DotKernel(), X[:20])(X)
    assert features.shape == X.shape
    assert_close(features @ features.T, X @ X.T)


def test_full_rank_double_map_matches_one_shot():
    double = double_map(RBF, X[:15], 15, 15)(X)
    one_shot = one_shot_map(RBF, X[:15])(X)
    assert_close(double @ double.T, one_shot @ one_shot.T)


@pytest.mark.parametrize(
    ("function", "complaint"),
    [
        (lambda a, b: np.abs(a - b).sum(), "semi-definite"),
        (lambda a, b: a[0], "symmetric"),
        (lambda a, b: np.nan, "finite"),
    ],
)
def test_rejects_invalid_kernel_functions(function, complaint):
    with pytest.raises(ValueError, match=complaint):
        one_shot_map(CustomKernel(function, vectorized=False), X[:10])


@pytest.mark.parametrize("sizes", [(10, 11, 5), (10, 5, 6), (10, 5, 0), (91, 5, 5)])
def test_fit_double_rejects_inconsistent_sizes(spark, sizes):
    with pytest.raises(ValueError):
        fit_double(make_vectors_df(spark, X), *sizes)


def test_points_with_non_positive_degree_have_zero_embedding(spark, caplog):
    x = np.vstack([X - X.mean(axis=0) + 0.1, np.zeros(4)])
    points_df = make_vectors_df(spark, x)
    zeroed_mask = x @ x.sum(axis=0) <= 0
    model = fit_one_shot(points_df, 20, normalized=True)
    assert model.n_zeroed == zeroed_mask.sum()
    assert f"{zeroed_mask.sum()} of 91 points" in caplog.text
    assert (
        (collect_columns(model.embed(points_df), "id")["row_norm"] == 0) == zeroed_mask
    ).all()


def test_reloaded_model_produces_same_embedding_without_shuffle(spark, tmp_path):
    points_df = make_vectors_df(spark, X)
    model = fit_one_shot(points_df.repartition(5), 20, 3, RBF, normalized=True)
    model.save(spark, str(tmp_path / "model"))
    embedded_df = Decomposition.load(spark, str(tmp_path / "model")).embed(points_df)
    assert_close(model.eigenvalues[0], 1)
    assert_close(
        collect_columns(embedded_df, "id")["vec"],
        fit_one_shot(points_df, 20, 3, RBF, normalized=True).embedding(X),
    )
    assert "Exchange" not in get_physical_plan(embedded_df)


def test_custom_kernel_must_be_supplied_on_load(spark, tmp_path):
    kernel = CustomKernel(lambda a, b: (1 + a @ b) ** 2, vectorized=False)
    path = str(tmp_path / "model")
    model = fit_one_shot(make_vectors_df(spark, X), 8, 2, kernel)
    model.save(spark, path)
    with pytest.raises(ValueError, match="custom kernel"):
        Decomposition.load(spark, path)
    assert_close(
        Decomposition.load(spark, path, kernel).embedding(X), model.embedding(X)
    )


def test_feature_table_merge_is_idempotent(spark, tables, tmp_path):
    source_tables = Tables(spark, tables.folder)
    feature_map = one_shot_map(RBF, tables.matrix("landmarks"))
    feature_table = FeatureTable(spark, str(tmp_path), feature_map)
    feature_table.load(source_tables.raw_points())
    for batch_id in (1, 1, 2):
        feature_table.merge(batch_id, source_tables.feed())
        assert_close(
            collect_columns(feature_table.live(), "id")["vec"],
            feature_map(tables.live_points().x),
        )


def test_skewed_group_is_decomposed_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(grouped, "ROWS_PER_PIECE", 7)
    points_df = make_vectors_df(spark, X, team=["big"] * 88 + ["single", None])
    result = collect_columns(
        grouped.eigenvalues_by_group(points_df, "team", RBF, landmarks=12, k=3),
        "team",
        "component",
    )
    expected = brute.eigenpairs(
        brute.one_shot_factor(X[:88], X[brute.sample_order(range(88))[:12]]), 3
    )[0]
    assert_close(result["eigenvalue"], [*expected, 1])
    assert result["n_points"].tolist() == [88, 88, 88, 1]


@pytest.mark.parametrize("n_points", [1, 2, 6, 7])
def test_distance_percentiles_are_exact_for_small_inputs(spark, n_points):
    x = np.vstack([X[:1], X[: n_points - 1]])
    sq_dists = brute.sq_dists(x, x)[np.triu_indices(n_points, 1)]
    result = collect_columns(
        suggest_gammas(make_vectors_df(spark, x), [1, 25, 50, 75]), "pct"
    )
    assert_close(
        result["sq_dist"],
        (
            np.percentile(sq_dists, [1, 25, 50, 75], method="inverted_cdf")
            if len(sq_dists)
            else []
        ),
    )
    assert (np.isnan(result["gamma"]) == (result["sq_dist"] == 0)).all()


def test_retains_all_components_with_extreme_outlier(spark):
    x = np.random.default_rng(6).normal(size=(400, 32))
    x[brute.sample_order(range(len(x)))[-1]] = 1e8
    model = fit_one_shot(make_vectors_df(spark, x), 70)
    assert_close(model.eigenvalues, np.linalg.svdvals(x) ** 2, rtol=1e-6)
    assert_close(model.embedding(x).T @ model.embedding(x), np.eye(32), atol=1e-6)


def test_rtol_truncates_small_landmark_eigenvalues(spark):
    points_df = make_vectors_df(spark, X * [1, 1, 1, 1e-3])
    assert len(fit_one_shot(points_df, 20).eigenvalues) == 4
    assert len(fit_one_shot(points_df, 20, rtol=1e-4).eigenvalues) == 3
    assert len(fit_double(points_df, 20, 10, 4, rtol=1e-4).eigenvalues) == 3


def test_rejects_inner_rank_without_inner_landmarks(spark, tmp_path):
    with pytest.raises(ValueError, match="both"):
        decompose_text_files(
            spark, str(tmp_path), str(tmp_path / "out"), 2, 10, inner_rank=3
        )


@pytest.mark.parametrize(
    ("n_points", "scale"), [(1, 1.0), (7, 1.0), (700, 1.0), (700, 2.0)]
)
def test_spectrum_estimate_is_accurate_for_small_inputs_and_flat_spectra(
    spark, n_points, scale
):
    x = np.random.default_rng(7).normal(0, scale, (n_points, 32))
    estimate = collect_columns(
        estimate_spectrum(make_vectors_df(spark, x), RBF, 10, 0.02, 32), "component"
    )
    assert_close(
        estimate["eigenvalue"],
        np.linalg.eigvalsh(brute.rbf(x, x))[::-1][:10],
        rtol=0.02,
    )


def test_spectrum_estimate_detects_duplicate_pair_missed_by_small_samples(spark):
    x = np.random.default_rng(8).normal(0, 100, (600, 32))
    x[brute.sample_order(range(len(x)))[-2:]] = 0
    assert_close(
        estimate_spectrum(make_vectors_df(spark, x), RBF, 10, 0.02, 32)
        .first()
        .eigenvalue,
        2,
    )


def test_spectrum_estimate_reports_progress_in_size_limit_error(spark):
    points_df = make_vectors_df(
        spark, np.random.default_rng(9).normal(0, 100, (3000, 4))
    )
    with configured(spark, MATRIX_BYTES_SETTING, 4 << 20), pytest.raises(
        SizeLimitExceededError, match="1024 landmarks changed it"
    ):
        estimate_spectrum(points_df, RBF, 10, 0.02, 4)
