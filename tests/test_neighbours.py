"""Tests comparing nearest-neighbour graphs with brute-force pairwise distances."""

import json

import numpy as np
import pytest

from kernelframe.__main__ import main
from kernelframe.queries.clustering import neighbour_graph
from tests.support import assert_close, collect_columns, make_vectors_df


def check_neighbour_recall(result, ids, x, k, approx_factor=1.1):
    """Assert each point has ``k`` distinct non-self neighbours with correct distances, and return approximate recall."""
    point_idx, neighbour_idx = (
        np.searchsorted(ids, result[name]).reshape(len(x), k)
        for name in ("id", "neighbour_id")
    )
    sq_dists = result["sq_dist"].reshape(len(x), k)
    assert (point_idx.T == np.arange(len(x))).all() and (
        result["neighbour_no"].reshape(-1, k) == np.arange(k) + 1
    ).all()
    assert (
        (neighbour_idx != point_idx).all()
        and (np.diff(np.sort(neighbour_idx)) > 0).all()
        and (sq_dists == np.sort(sq_dists)).all()
    )
    with np.errstate(over="ignore"):
        pairwise_sq_dists = np.array([((x - point) ** 2).sum(axis=1) for point in x])
    assert_close(
        sq_dists, pairwise_sq_dists[point_idx, neighbour_idx], rtol=1e-12, atol=0
    )
    return (
        sq_dists
        <= approx_factor * (1 + 1e-12) * np.sort(pairwise_sq_dists)[:, 1 : k + 1]
    ).mean()


@pytest.mark.parametrize("scale", [None, "sf0.01"])
def test_neighbour_graph(spark, tables, supplied, scale, tmp_path):
    tables = supplied(scale) if scale else tables
    output_path = str(tmp_path / "cells")
    edges_df = neighbour_graph(spark, tables.folder, output_path).withColumnRenamed(
        "point_id", "id"
    )
    points = tables.points()
    result = collect_columns(edges_df, "id", "neighbour_no")
    assert check_neighbour_recall(result, points.ids, points.x, 10) >= 0.95
    assert_close(result["value"], np.exp(-0.05 * result["sq_dist"]))
    saved = collect_columns(spark.read.parquet(output_path), "row_id", "neighbour_no")
    assert (saved["col_id"] == result["neighbour_id"]).all() and (
        saved["value"] == result["value"]
    ).all()


def test_cli_graph_clustering_separates_concentric_rings(spark, tmp_path, capsys):
    angles = np.linspace(0, 2 * np.pi, 300, endpoint=False)
    ring_labels = np.arange(300, dtype=np.int32) % 2
    x = (10 + 10 * ring_labels[:, None]) * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )
    points_path = str(tmp_path / "points")
    cells_path = str(tmp_path / "cells")
    make_vectors_df(spark, x, truth=ring_labels).write.parquet(points_path)
    main(["neighbours", points_path, cells_path, "--gamma=0.05", "--count=4"])
    main(
        [
            "graph",
            cells_path,
            str(tmp_path / "clusters"),
            "--clusters=2",
            f"--truth={points_path}",
        ]
    )
    neighbour_report, cluster_report = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert (
        neighbour_report["n_points"],
        neighbour_report["accuracy"],
        cluster_report["rand_index"],
    ) == (300, 1, 1)
