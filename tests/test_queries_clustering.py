"""Tests comparing clustering queries with brute-force results and checking cluster quality on the supplied data."""

from functools import partial

import numpy as np
import pytest

from kernelframe.queries import clustering, scores, tuning
from tests import brute_force as brute
from tests.support import assert_close, assert_valid_clustering, collect_columns


def one_shot_embedding(points, k=10):
    return brute.eigenpairs(
        brute.normalized(brute.one_shot_factor(points.x, points.landmarks())), k
    )[1]


def test_spectral_cluster_points(spark, tables):
    points = tables.points()
    true_labels = tables.truth()
    result = collect_columns(
        clustering.spectral_cluster_points(spark, tables.folder), "point_id"
    )
    assert_valid_clustering(
        result,
        points.x,
        one_shot_embedding(points),
        [true_labels.get(point_id) for point_id in points.ids],
    )
    assert result["rand_index"][0] >= 0.87


def test_spectral_job_exact(spark, tables):
    pilot = tables.pilot()
    result = collect_columns(
        clustering.spectral_job_exact(spark, tables.folder), "pilot_id"
    )
    embedding = brute.exact_eigenpairs(brute.normalized_affinity(pilot.x), 10)[1]
    assert_valid_clustering(
        result, pilot.x, embedding, [row["class_label"] for row in pilot.rows]
    )
    assert result["rand_index"][0] >= 0.87


def test_spectral_job_requests(spark, tables):
    pilot = tables.pilot()
    results = {
        row.request_id: row
        for row in clustering.spectral_job_requests(spark, tables.folder).collect()
    }
    assert {row.method for row in results.values()} == {
        "exact",
        "oneshot",
        "double",
        "invalid",
    }
    for request in tables.rows("job_requests"):
        request_id, gamma, k, _, sample_size, inner_size, rank = request.values()
        row, kernel = results.pop(request_id), partial(brute.rbf, gamma=gamma)
        if row.method == "invalid":
            assert row[2:] == (None,) * 4
            continue
        if row.method == "exact":
            eigenvalues = brute.exact_eigenpairs(
                brute.normalized_affinity(pilot.x, gamma), k
            )[0]
        elif row.method == "oneshot":
            eigenvalues = brute.eigenpairs(
                brute.normalized(
                    brute.one_shot_factor(pilot.x, pilot.landmarks(sample_size), kernel)
                ),
                k,
            )[0]
        else:
            eigenvalues = brute.eigenpairs(
                brute.double_factor(
                    pilot.x, pilot.landmarks(sample_size), inner_size, rank, kernel
                ),
                k,
            )[0]
        assert_close(row.eigen_sum, eigenvalues.sum())
        assert None not in row
    assert not results


@pytest.mark.parametrize("scale", [None, "sf0.001"])
def test_cluster_new_points(spark, tables, supplied, scale):
    tables = supplied(scale) if scale else tables
    points = tables.points()
    events = tables.events()
    true_labels = tables.truth()
    result = collect_columns(
        clustering.cluster_new_points(spark, tables.folder), "origin", "id"
    )
    assert (result["id"] == np.concatenate([events.ids, points.ids])).all()
    event_labels, point_labels = np.split(result["cluster_no"], [len(events.ids)])
    assert brute.scatter(one_shot_embedding(points), point_labels)[1] >= 0.99
    assert (
        brute.rand_index(
            point_labels, [true_labels.get(point_id) for point_id in points.ids]
        )
        >= 0.87
    )
    assert (
        event_labels == point_labels[brute.sq_dists(events.x, points.x).argmin(axis=1)]
    ).mean() >= 0.9


def test_cluster_count_sweep(spark, tables):
    points, silhouette_by_k = tables.points(), {}
    distances = brute.sq_dists(points.x, points.x)
    result = collect_columns(
        tuning.cluster_count_sweep(spark, tables.folder), "k", "point_id"
    )
    for k in (4, 7, 10, 13, 16):
        labels = result["cluster_no"][result["k"] == k]
        assert set(labels) == set(range(k))
        assert brute.scatter(one_shot_embedding(points, k), labels)[1] >= 0.99
        silhouette_by_k[k] = brute.silhouettes(distances, labels).mean()
        assert_close(result["silhouette"][result["k"] == k], silhouette_by_k[k])
    assert (
        result["is_best"]
        == (result["k"] == max(silhouette_by_k, key=silhouette_by_k.get))
    ).all()
    assert max(silhouette_by_k.values()) >= 0.55


def test_spectral_cluster_sets(spark, tables):
    shapes = tables.sound("shape_points", "shape_point_id", 2)
    large_set_scores = []
    result = collect_columns(
        clustering.spectral_cluster_sets(spark, tables.folder), "shape_point_id"
    )
    assert list(result["set_id"]) == [row["set_id"] for row in shapes.rows]
    for set_id in set(result["set_id"]):
        set_indices = np.flatnonzero(result["set_id"] == set_id)
        x = shapes.x[set_indices]
        labels = result["cluster_no"][set_indices]
        score = brute.rand_index(
            labels, [shapes.rows[i]["class_label"] for i in set_indices]
        )
        assert_close(
            result["rand_index"][set_indices], np.nan if score is None else score
        )
        if len(np.unique(x, axis=0)) == 1:
            assert (
                not labels.any() and not result["second_eigenvalue"][set_indices].any()
            )
            continue
        eigenvalues, eigenvectors = brute.exact_eigenpairs(
            brute.normalized_affinity(x), 2
        )
        assert_close(result["second_eigenvalue"][set_indices], eigenvalues[1])
        assert set(labels) == {0, 1}
        assert brute.scatter(eigenvectors, labels)[1] >= 0.99
        large_set_scores += [score] if len(set_indices) >= 20 else []
    assert np.mean(large_set_scores) >= 0.9


def test_spectral_job_graph(spark, tables, tmp_path):
    ids, adjacency = tables.link_matrix(positive=True)
    sqrt_degrees = np.sqrt((adjacency + adjacency.T).sum(axis=1))
    affinity = (adjacency + adjacency.T) / np.outer(sqrt_degrees, sqrt_degrees)
    true_labels = list(map(tables.truth().get, ids))
    eigenvalues = np.linalg.eigvalsh(affinity)[::-1][:10]
    result = collect_columns(
        clustering.spectral_job_graph(spark, tables.folder, str(tmp_path)), "id"
    )
    embedding = result["embedding"]
    assert (result["id"] == ids).all()
    assert (
        np.linalg.norm(affinity @ embedding - embedding * eigenvalues, axis=0).max()
        <= 1e-5
    )
    assert_close(embedding.T @ embedding, np.eye(10), atol=1e-8)
    assert_close(result["eigen_sum"], eigenvalues.sum())
    wssse, stable_fraction = brute.scatter(embedding, result["cluster_no"])
    assert stable_fraction >= 0.95 and set(result["cluster_no"]) == set(range(10))
    assert_close(result["wssse"], wssse)
    assert_close(
        result["rand_index"], brute.rand_index(result["cluster_no"], true_labels)
    )
    assert spark.read.parquet(str(tmp_path / "assignments")).count() == len(ids)
    assert spark.read.parquet(str(tmp_path / "report")).first().embedding_seconds > 0


def test_power_iteration_cluster(spark, tables):
    ids, adjacency = tables.link_matrix(positive=True)
    np.fill_diagonal(adjacency, 0)
    has_edges = (adjacency + adjacency.T).any(axis=1)
    weights = (adjacency + adjacency.T)[has_edges][:, has_edges]
    expected = weights.sum(axis=1) / weights.sum()
    for _ in range(10):
        expected = weights @ expected / weights.sum(axis=1)
        expected /= expected.sum()
    result = collect_columns(
        clustering.power_iteration_cluster(spark, tables.folder), "id"
    )
    assert (result["id"] == ids[has_edges]).all()
    assert_close(result["score"], expected, rtol=1e-10, atol=0)
    labels_by_score = result["cluster_no"][np.argsort(result["score"])]
    assert set(labels_by_score) == {0, 1, 2} and (np.diff(labels_by_score) >= 0).all()
    assert brute.scatter(result["score"][:, None], result["cluster_no"])[1] >= 0.95


def test_kmeans(spark, tables):
    x = tables.points().x
    result = collect_columns(clustering.kmeans(spark, tables.folder), "point_id")
    wssse = brute.scatter(x, result["cluster_no"])[0]
    assert_close(result["wssse"], result["sq_dist"].sum())
    assert wssse * (1 - 1e-12) <= result["wssse"][0] <= 1.05 * wssse
    assert result["wssse"][0] <= 0.4 * ((x - x.mean(axis=0)) ** 2).sum()


def test_kmeans_from_centres(spark, tables):
    x = tables.points().x
    centres = brute.lloyd_kmeans(x, tables.matrix("centres"), 20)
    distances = brute.sq_dists(x, centres)
    result = collect_columns(
        clustering.kmeans_from_centres(spark, tables.folder), "centre_no", "pos"
    )
    assert_close(result["value"], centres.ravel())
    assert (
        result["n_points"][::32] == np.bincount(distances.argmin(axis=1), minlength=10)
    ).all()
    assert_close(
        result["sse"][::32],
        np.bincount(distances.argmin(axis=1), distances.min(axis=1), 10),
    )


def test_estimate_euclidean_silhouette(spark, tables):
    points = tables.points()
    true_labels = tables.truth()
    x = points.x[[point_id in true_labels for point_id in points.ids]]
    labels = np.array(
        [true_labels[point_id] for point_id in points.ids if point_id in true_labels]
    )
    exact_silhouettes = brute.silhouettes(np.sqrt(brute.sq_dists(x, x)), labels)
    rows = sorted(scores.estimate_euclidean_silhouette(spark, tables.folder).collect())
    assert [(row.class_label, row.n_points) for row in rows] == list(
        zip(*np.unique(labels, return_counts=True))
    )
    for row in rows:
        assert row.silhouette == pytest.approx(
            exact_silhouettes[labels == row.class_label].mean(), abs=0.02
        )
