"""Tests comparing the kernel classifier with ridge regression on the full approximate kernel matrix."""

import json

import numpy as np
import pytest

from kernelframe.__main__ import main
from kernelframe.functions.kernels import CustomKernel, RbfKernel
from kernelframe.operators.landmarks import double_map
from kernelframe.plans.classification import KernelClassifier, classify_table
from kernelframe.queries.clustering import classify_points
from tests import brute_force as brute
from tests.support import assert_close, make_blobs, collect_columns, make_vectors_df

RBF = RbfKernel(0.05)
TRUTH_SCHEMA = "id BIGINT, truth INT"


def ridge_predict(features, truth, penalty=1):
    """Return each point's predicted class and score using kernel ridge regression."""
    kernel_matrix = features @ features.T
    labelled_idx = [i for i, label in enumerate(truth) if label is not None]
    classes, class_idx = np.unique(
        [truth[i] for i in labelled_idx], return_inverse=True
    )
    regularized_kernel = kernel_matrix[
        np.ix_(labelled_idx, labelled_idx)
    ] + penalty * np.eye(len(labelled_idx))
    scores = kernel_matrix[:, labelled_idx] @ np.linalg.solve(
        regularized_kernel, np.eye(len(classes))[class_idx]
    )
    return classes[scores.argmax(axis=1)], scores.max(axis=1)


@pytest.mark.parametrize("scale", [None, "sf0.001"])
def test_classify_points(spark, tables, supplied, scale, tmp_path):
    tables = supplied(scale) if scale else tables
    points = tables.points()
    truth = list(map(tables.truth().get, points.ids))
    predicted, scores = ridge_predict(
        brute.one_shot_factor(points.x, points.landmarks()), truth
    )
    result = collect_columns(
        classify_points(spark, tables.folder, str(tmp_path)), "point_id"
    )
    assert_close(result["truth"], np.array(truth, float))
    assert (result["point_id"] == points.ids).all() and (
        result["predicted"] == predicted
    ).all()
    assert_close(result["score"], scores, rtol=0)
    assert_close(
        result["train_accuracy"],
        np.mean([a == b for a, b in zip(predicted, truth) if b is not None]),
    )
    reloaded = KernelClassifier.load(spark, str(tmp_path / "classifier"))
    assert_close(
        collect_columns(reloaded.predict(make_vectors_df(spark, points.x)), "id")[
            "score"
        ],
        scores,
        rtol=0,
    )


def test_classifier_with_double_map_custom_kernel_and_penalty(spark, tmp_path):
    x, labels = make_blobs(90, spread=3)
    truth = [
        None if i % 4 == 0 else [-(2**31), 0, 2**31 - 1][label]
        for i, label in enumerate(labels)
    ]
    kernel = CustomKernel(
        lambda a, b: np.exp(-0.05 * ((a - b) ** 2).sum(axis=-1)), vectorized=True
    )
    points_df = make_vectors_df(spark, x, truth=truth)
    path = tmp_path / "classifier"
    KernelClassifier.fit(
        points_df, double_map(kernel, x[:30], 20, 8), penalty=0.01
    ).save(spark, str(path))
    with pytest.raises(ValueError, match="custom kernel"):
        KernelClassifier.load(spark, str(path))
    result = collect_columns(
        KernelClassifier.load(spark, str(path), kernel).predict(points_df), "id"
    )
    predicted, scores = ridge_predict(
        brute.double_factor(x, x[:30], 20, 8), truth, penalty=0.01
    )
    assert (result["predicted"] == predicted).all()
    assert_close(result["score"], scores)


def test_breaks_ties_by_smallest_class_and_ignores_orphan_labels(spark, tmp_path):
    points_df = make_vectors_df(spark, [[0.0], [0.0], [1e6], [3.0]])
    truth_df = spark.createDataFrame([(0, 9), (1, 4), (3, None), (77, 1)], TRUTH_SCHEMA)
    predictions_df, report = classify_table(points_df, truth_df, RBF, 70, str(tmp_path))
    assert collect_columns(predictions_df, "id")["predicted"].tolist() == [4] * 4
    assert (
        report == spark.read.parquet(str(tmp_path / "report")).first() == (4, 2, 2, 0.5)
    )


def test_predictions_are_null_without_labels(spark, tmp_path):
    truth_df = spark.createDataFrame([], TRUTH_SCHEMA)
    predictions_df, report = classify_table(
        make_vectors_df(spark, [[1.0]]), truth_df, RBF, 5, str(tmp_path)
    )
    assert predictions_df.collect() == [(0, None, None, None)] and report == (
        1,
        0,
        0,
        None,
    )


def test_cli_classify(spark, tmp_path, capsys):
    (x, labels), points_path = make_blobs(60), str(tmp_path / "points")
    make_vectors_df(spark, x, truth=labels).write.parquet(points_path)
    main(
        [
            "classify",
            points_path,
            str(tmp_path / "out"),
            f"--truth={points_path}",
            "--landmarks=15",
        ]
    )
    assert json.loads(capsys.readouterr().out) == dict(
        n_points=60, n_labelled=60, n_classes=3, train_accuracy=1
    )
