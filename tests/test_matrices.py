"""Tests for dense and sparse matrix operations, including code paths specific to large or skewed input."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, sqrt

from kernelframe.functions import batches
from kernelframe.functions.kernels import RbfKernel
from kernelframe.operators import cells, joins, kernel_matrix, matrix, tiles
from tests import brute_force as brute
from tests.support import (
    assert_close,
    make_blobs,
    make_cells_df,
    collect_columns,
    get_physical_plan,
    make_vectors_df,
)


@pytest.fixture
def small_limits(spark, monkeypatch):
    """Lower the broadcast and per-task size limits so that a few dozen rows exceed them."""
    monkeypatch.setattr(tiles, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(tiles, "CELL_BLOCK_ROWS", 8)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_matrix_operations_match_known_values(spark):
    left_df = make_vectors_df(spark, [[1, 2], [3, 4]])
    right_df = make_vectors_df(spark, [[5, 6], [7, 8]])
    product_df = matrix.matmul_transposed(left_df, right_df)
    assert collect_columns(product_df, "row_id", "col_id")["value"].tolist() == [
        17,
        23,
        39,
        53,
    ]
    assert "Exchange" not in get_physical_plan(product_df)
    assert sorted(matrix.row_sums(left_df).collect()) == [(0, 3), (1, 7)]
    assert sorted(matrix.matvec(left_df, [1, -2], F.abs).collect()) == [(0, 3), (1, 5)]
    assert sorted(matrix.scale_columns(left_df, [4, 9], sqrt).collect()) == [
        (0, [2, 6]),
        (1, [6, 12]),
    ]


def test_rejects_mismatched_vector_widths(spark):
    narrow_df = make_vectors_df(spark, [[1, 2]])
    wide_df = make_vectors_df(spark, [[1, 2, 3]])
    with pytest.raises(ValueError, match="differ in width"):
        matrix.matmul_transposed(narrow_df, wide_df)
    for result_df in (
        matrix.stack_rows([narrow_df, wide_df], 2),
        matrix.scale_columns(wide_df, [1, 2]),
    ):
        with pytest.raises(SparkRuntimeException, match="2 elements"):
            result_df.collect()


def test_kernel_cells_uses_cogroup_for_large_tables(spark, small_limits):
    x, _ = make_blobs(30)
    points_df = make_vectors_df(spark, x)
    result_df = kernel_matrix.kernel_cells(
        points_df, points_df.filter("id < 20"), RbfKernel()
    )
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(result_df)
    assert_close(
        collect_columns(result_df, "row_id", "col_id")["value"],
        brute.rbf(x, x[:20]).ravel(),
    )


def test_affinity_tiles_large_groups(spark, small_limits):
    x, _ = make_blobs(45)
    result_df = kernel_matrix.affinity(
        make_vectors_df(spark, x, team=["big"] * 42 + ["small"] * 3),
        "team",
        RbfKernel(),
        True,
    )
    expected = np.concatenate(
        [brute.normalized_affinity(group).ravel() for group in (x[:42], x[42:])]
    )
    assert_close(collect_columns(result_df, "row_id", "col_id")["value"], expected)


def test_tiles_have_bounded_size_and_cover_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", 50)

    def get_tile_stats(left, right):
        return [len(left) * len(right) * (1 if left is right else 2)], [
            max(len(left), len(right))
        ]

    tile_stats = collect_columns(
        tiles.map_symmetric_tiles(
            spark.range(600), 600, get_tile_stats, "pairs BIGINT, side INT"
        )
    )
    assert tile_stats["pairs"].sum() == 600**2
    assert tile_stats["side"].max() < 100


def test_salting_splits_hot_key_and_preserves_join_result(spark, small_limits):
    facts_df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 7, id + 1000) AS key")
    salting = joins.Salting.of(facts_df, "key")
    assert (
        salting.scatter(facts_df, "key")
        .groupBy("key", "_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 25
    )
    lookup_df = spark.range(1100).selectExpr("id AS key", "-id AS found")
    salted_df = salting.join(facts_df, lookup_df, "key", "left")
    unsalted_df = facts_df.join(lookup_df, "key", "left")
    assert sorted(salted_df.collect()) == sorted(unsalted_df.collect())


def test_salts_all_keys_above_skew_threshold(spark, small_limits, monkeypatch):
    monkeypatch.setattr(joins, "ample_tasks", lambda _: 10_000)
    facts_df = spark.range(1500 * 40).selectExpr("id", "id % 1500 AS key")
    salted_df = joins.Salting.of(facts_df, "key").scatter(facts_df, "key")
    assert (
        salted_df.groupBy("key")
        .agg(count_distinct("_salt").alias("n"))
        .filter("n > 1")
        .count()
        == 1500
    )


def test_sparse_operations_handle_skewed_row_and_column(spark, small_limits):
    rng = np.random.default_rng(1)
    adjacency = rng.random((40, 40)) * (rng.random((40, 40)) < 0.05)
    adjacency[:, 3], adjacency[9, :] = rng.random(40), rng.random(40)
    x, _ = make_blobs(40)
    product_df = cells.SparseMatrix.of(make_cells_df(spark, adjacency)).times(
        make_vectors_df(spark, x), 4
    )
    assert_close(collect_columns(product_df, "id")["vec"], adjacency @ x)
    affinity = adjacency + adjacency.T
    expected = affinity / np.sqrt(np.outer(affinity.sum(axis=1), affinity.sum(axis=1)))
    normalized_df = cells.normalize_symmetric(make_cells_df(spark, adjacency))
    assert_close(
        collect_columns(normalized_df, "row_id", "col_id")["value"],
        expected[affinity > 0],
    )


def test_assemble_rows_splits_long_rows_into_segments(spark):
    cells_df = spark.range(-2, 4).selectExpr(
        "0L AS row_id", "id AS col_id", "1D AS value"
    )
    segments_df = cells.assemble_rows(cells_df, segment_width=3).select(
        "segment", "col_ids"
    )
    assert sorted(segments_df.collect()) == [(-1, [-2, -1]), (0, [0, 1, 2]), (1, [3])]


def test_triangular_factor_with_multilevel_merge(spark, monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 3)
    x, _ = make_blobs(500)
    factor = matrix.triangular_factor(make_vectors_df(spark, x).repartition(9), 4)
    assert_close(factor.T @ factor, x.T @ x)


def test_reduce_partitions_preserves_input_splits_and_limits_driver_merges(
    spark, monkeypatch
):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 4)
    merged_on_driver = []

    def count_task_and_rows(task_batches):
        yield np.array([1.0, sum(map(len, task_batches))])

    def merge(left, right):
        merged_on_driver.append(right)
        return left + right

    total = batches.reduce_partitions(
        spark.range(240, numPartitions=24), count_task_and_rows, merge, np.zeros(2)
    )
    assert total.tolist() == [24, 240]
    assert len(merged_on_driver) <= 4
