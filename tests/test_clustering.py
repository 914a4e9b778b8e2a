"""Tests for k-means, the clustering job and model persistence."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest

from kernelframe.__main__ import main
from kernelframe.functions.kernels import RbfKernel
from kernelframe.operators import set_clustering
from kernelframe.operators.decomposition import fit_one_shot
from kernelframe.operators.kmeans import fit_kmeans
from kernelframe.plans import clustering, refinement
from kernelframe.plans.clustering import (
    REQUEST_ARGUMENTS,
    ClusteringArguments,
    InvalidArgumentsError,
    RequestsFailedError,
    cluster_table,
    run_requests,
)
from kernelframe.plans.model import SpectralModel
from kernelframe.sources.versions import VersionedTable
from tests import brute_force as brute
from tests.odd_tables import make_invalid_vectors
from tests.support import (
    assert_close,
    make_blobs,
    make_cells_df,
    collect_columns,
    make_vectors_df,
    capture_job_count,
)

RBF = RbfKernel(0.05)


def test_kmeans_finds_small_outlier_cluster_regardless_of_partitioning(spark):
    x, _ = make_blobs(12_000)
    x[brute.sample_order(range(len(x)))[-2:]] = 400
    models = [
        fit_kmeans(make_vectors_df(spark, x).repartition(n_partitions), 4)
        for n_partitions in (2, 5)
    ]
    assert min(models[0].sizes) == 2
    assert_close(models[0].centres, models[1].centres)


def test_kmeans_handles_mostly_duplicate_points(spark):
    x = np.full((5000, 1), 0.1)
    x[brute.sample_order(range(len(x)))[-2:], 0] = [0.2, 0.3]
    clusters = fit_kmeans(make_vectors_df(spark, x), 5)
    assert sorted(clusters.sizes) == [1, 1, 4998]
    assert clusters.cost == 0


def test_refinement_resumes_after_interruption(spark, tmp_path, monkeypatch):
    x = np.random.default_rng(4).normal(size=(200, 2))
    points_df = make_vectors_df(spark, x)
    original_measure = refinement.measure_clusters
    calls = []

    def interrupt_on_third_call(*args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return original_measure(*args)

    monkeypatch.setattr(refinement, "measure_clusters", interrupt_on_third_call)
    with pytest.raises(KeyboardInterrupt):
        refinement.refine_centres(points_df, x[:5], 4, str(tmp_path))
    assert_close(
        refinement.refine_centres(points_df, x[:5], 4, str(tmp_path)).centres,
        brute.lloyd_kmeans(x, x[:5], 4),
    )
    assert len(calls) == 6
    assert list(VersionedTable(spark, str(tmp_path)).paths()) == [1, 2, 3, 4]


def test_high_variance_cluster_does_not_stop_refinement_early(spark, tmp_path):
    x = np.vstack(
        [np.random.default_rng(4).normal(size=(200, 2)), [[1e14, 1e14], [2e14, 2e14]]]
    )
    refined = refinement.refine_centres(
        make_vectors_df(spark, x), x[:5], 6, str(tmp_path)
    )
    assert_close(refined.centres, brute.lloyd_kmeans(x, x[:5], 6))
    with pytest.raises(ValueError, match="other starting centres"):
        refinement.refine_centres(make_vectors_df(spark, x), x[1:6], 6, str(tmp_path))


@pytest.mark.parametrize(
    ("sizes", "method"),
    [
        ((-3, None, None), "exact"),
        ((10, 8, 4), "exact"),
        ((11, None, 30), "oneshot"),
        ((100, 0, 0), "oneshot"),
        ((60, 45, None), "oneshot"),
        ((32, 32, 10), "double"),
    ],
)
def test_sample_sizes_determine_method(sizes, method):
    arguments = ClusteringArguments(0.05, 10, 20, *sizes)
    arguments.validate(100)
    assert arguments.method() == method


@pytest.mark.parametrize(
    "change",
    [
        *({"gamma": gamma} for gamma in (None, 0.0, math.inf, math.nan)),
        *({"num_clusters": count} for count in (None, 1, 101, 31)),
        *({"num_iterations": count} for count in (None, 0)),
        *({"sample_size": size} for size in (None, 101, 49)),
        *({"sample2_size": size} for size in (-1, 29, 71)),
    ],
)
def test_rejects_invalid_arguments(change):
    with pytest.raises(InvalidArgumentsError):
        replace(ClusteringArguments(0.05, 10, 20, 70, 50, 30), **change).validate(100)


def test_job_quarantines_invalid_rows_and_runs_without_ground_truth(spark, tmp_path):
    x, labels = make_blobs(60)
    points_df = make_vectors_df(spark, [*x.tolist(), *make_invalid_vectors(4)])
    report = cluster_table(
        points_df, None, 4, ClusteringArguments(0.05, 3, sample_size=15), str(tmp_path)
    ).report
    outputs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in ("assignments", "quarantine", "report")
    }
    assert (
        brute.rand_index(
            collect_columns(outputs["assignments"], "id")["cluster_no"], labels
        )
        == 1
    )
    assert outputs["quarantine"].count() == 8
    assert outputs["report"].first().silhouette == report.silhouette
    assert (report.rand_index, report.tp) == (None, 0)


def test_writes_assignments_for_each_valid_request(spark, tmp_path):
    x, labels = make_blobs(60)
    requests_df = spark.createDataFrame(
        [
            (1, -1.0, 3, 5, 15, 0, 0),
            (2, 0.05, 3, 5, 15, 0, 0),
            (3, 0.05, 3, 5, 15, 0, 0),
        ],
        ["request_id", *REQUEST_ARGUMENTS],
    )
    results = run_requests(
        requests_df, make_vectors_df(spark, x), None, str(tmp_path)
    ).collect()
    assert [row.problem for row in results] == [
        "gamma must be finite and positive",
        None,
        None,
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "request-2",
        "request-3",
    ]
    for request_dir in tmp_path.iterdir():
        assignments = collect_columns(
            spark.read.parquet(str(request_dir / "assignments")), "id"
        )
        assert brute.rand_index(assignments["cluster_no"], labels) == 1


def test_reports_failed_request_and_saves_other_results(spark, tmp_path, monkeypatch):
    original_embedding = clustering.spectral_embedding

    def fail_for_one_gamma(points, arguments, width):
        if arguments.gamma == 0.5:
            raise RuntimeError("no convergence")
        return original_embedding(points, arguments, width)

    monkeypatch.setattr(clustering, "spectral_embedding", fail_for_one_gamma)
    request_rows = [
        (request_id, gamma, 3, 5, 15, 0, 0)
        for request_id, gamma in enumerate([0.05, 0.5, -1.0])
    ]
    requests_df = spark.createDataFrame(
        request_rows, ["request_id", *REQUEST_ARGUMENTS]
    )
    with pytest.raises(RequestsFailedError, match="request 1: no convergence"):
        run_requests(
            requests_df, make_vectors_df(spark, make_blobs(60)[0]), None, str(tmp_path)
        )
    results_df = spark.read.parquet(str(tmp_path / "results")).select(
        "request_id", "method"
    )
    assert sorted(results_df.collect()) == [(0, "oneshot"), (2, "invalid")]


def test_cluster_numbers_are_preserved_across_fits(spark, tmp_path):
    points_df = make_vectors_df(spark, make_blobs(60)[0])
    old_model, new_model = (
        SpectralModel.fit(
            points_df, fit_one_shot(points_df, 15, 3, RBF, seed=seed), 3, seed=seed
        )
        for seed in (1, 2)
    )
    old_model = replace(old_model, numbers=np.array([7, 0, 4]))
    new_model.numbered_like(old_model, points_df).save(spark, str(tmp_path))
    reloaded = SpectralModel.load(spark, str(tmp_path))
    before, after = (
        collect_columns(model.predict(points_df), "id")
        for model in (old_model, reloaded)
    )
    assert (before["cluster_no"] == after["cluster_no"]).all()


def test_clusters_group_exceeding_task_row_limit(spark, monkeypatch):
    monkeypatch.setattr(set_clustering, "MAX_IN_TASK_ROWS", 30)
    x, labels = make_blobs(80, k=2, width=2)
    points_df = make_vectors_df(spark, x, team=[1] * 60 + [2] * 20)
    result = collect_columns(
        set_clustering.cluster_each_group(points_df, "team", RBF, 2), "id"
    )
    for group in (slice(60), slice(60, 80)):
        assert brute.rand_index(result["label"][group], labels[group]) == 1
        assert_close(
            result["eigenvalues"][group][0],
            brute.exact_eigenpairs(brute.normalized_affinity(x[group]), 2)[0],
        )


def test_single_task_and_tiled_clustering_produce_same_labels(spark, monkeypatch):
    rng = np.random.default_rng(5)
    strip = rng.uniform(size=(600, 2)) * [60, 5]
    blob = rng.normal(size=(300, 2)) * [3, 2]
    points_df = make_vectors_df(
        spark,
        np.vstack([strip, blob, np.ones((210, 2))]),
        team=[1] * 600 + [2] * 300 + [3] * 210,
    )

    def run_clustering():
        clustered_df = set_clustering.cluster_each_group(
            points_df, "team", RBF, 2, max_iterations=4
        )
        return collect_columns(
            clustered_df.selectExpr("id", "label", "get(eigenvalues, 1) AS second"),
            "id",
        )

    single_task = run_clustering()
    monkeypatch.setattr(set_clustering, "MAX_IN_TASK_ROWS", 200)
    tiled = run_clustering()
    assert_close(tiled["second"], single_task["second"])
    assert (tiled["label"] == single_task["label"]).all()
    assert not tiled["label"][900:].any()


def test_job_count_does_not_grow_with_number_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr(set_clustering, "MAX_IN_TASK_ROWS", 30)
    x, _ = make_blobs(40, k=2, width=2)

    def count_jobs(n_groups):
        points_df = make_vectors_df(
            spark, np.tile(x, (n_groups, 1)), team=np.arange(n_groups).repeat(len(x))
        )
        return capture_job_count(
            spark,
            lambda: set_clustering.cluster_each_group(
                points_df, "team", RBF, 2
            ).count(),
        )[1]

    assert count_jobs(12) <= 1.1 * count_jobs(2)


def test_cli_graph(spark, tmp_path, capsys):
    make_cells_df(spark, np.kron(np.eye(2), np.ones((4, 4))) + 0.01).write.parquet(
        str(tmp_path / "cells")
    )
    spark.range(8).selectExpr("id", "int(id < 4) AS truth").write.parquet(
        str(tmp_path / "truth")
    )
    main(
        [
            "graph",
            str(tmp_path / "cells"),
            str(tmp_path / "out"),
            "--clusters=2",
            f"--truth={tmp_path / 'truth'}",
        ]
    )
    assert json.loads(capsys.readouterr().out)["rand_index"] == 1


def test_cli_cluster_decompose_and_accuracy(spark, tmp_path, capsys):
    x, labels = make_blobs(60)
    points_path = str(tmp_path / "points.txt")
    labels_path = str(tmp_path / "labels.txt")
    np.savetxt(points_path, x)
    np.savetxt(labels_path, labels, fmt="%d")

    def run_cli(*args):
        main([*args[:-1], *args[-1].split()])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    options = "--delimiter SPACE --gamma 0.05 --clusters 3 --landmarks 20 --inner-landmarks 12 --inner-rank 6"
    (report,) = run_cli(
        "cluster",
        points_path,
        str(tmp_path / "clustered"),
        "--labels",
        labels_path,
        options,
    )
    assert [
        report[name] for name in ("method", "tp", "tn", "fp", "fn", "rand_index")
    ] == ["double", 570, 1200, 0, 0, 1]

    options = "--delimiter SPACE --landmarks 20 --no-normalized"
    spectrum = run_cli("decompose", points_path, str(tmp_path / "decomposed"), options)
    assert_close([line["eigenvalue"] for line in spectrum], np.linalg.svdvals(x) ** 2)
    vectors = collect_columns(
        spark.read.parquet(str(tmp_path / "decomposed/eigenvectors")), "id"
    )["vec"]
    assert_close(vectors.T @ vectors, np.eye(4))

    options = "--delimiter SPACE --landmarks 20 --inner-landmarks 10 --inner-rank 4 --components 2"
    spectrum = run_cli("decompose", points_path, str(tmp_path / "two-stage"), options)
    assert_close(
        [line["eigenvalue"] for line in spectrum], np.linalg.svdvals(x)[:2] ** 2
    )

    double, one_shot = run_cli("accuracy", "--rows 200")
    assert double["frobenius_error"] > one_shot["frobenius_error"] > 0

    with pytest.raises(SystemExit):
        run_cli(
            "decompose",
            points_path,
            str(tmp_path / "refused"),
            "--delimiter SPACE --landmarks 61",
        )
