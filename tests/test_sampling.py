"""Tests for exact-size sampling and row indexing."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from kernelframe.operators import sampling
from kernelframe.operators.indexing import with_row_index
from tests.brute_force import sample_order
from tests.support import (
    make_blobs,
    collect_columns,
    get_physical_plan,
    make_vectors_df,
    capture_stage_task_counts,
)


def test_sample_is_independent_of_partitioning_and_avoids_global_sort(spark):
    sample_df = sampling.sample_rows(spark.range(300).repartition(5), 20, seed=3)
    assert (
        collect_columns(sample_df, "draw_no")["id"] == sample_order(range(300), 3)[:20]
    ).all()
    assert "TakeOrderedAndProject" in get_physical_plan(sample_df)


@pytest.mark.parametrize(
    ("merged_rows", "tasks_by_level"),
    [(10_000, [40]), (160, [5, 40]), (80, [3, 10, 40])],
)
def test_tree_merge_preserves_input_splits_and_returns_same_sample(
    spark, monkeypatch, merged_rows, tasks_by_level
):
    monkeypatch.setattr(sampling, "MERGED_ROWS", merged_rows)
    sample_df = sampling.sample_rows(spark.range(0, 4000, numPartitions=40), 20, seed=3)
    sampled_ids, task_counts = capture_stage_task_counts(
        spark, lambda: collect_columns(sample_df, "draw_no")["id"]
    )
    assert (sampled_ids == sample_order(range(4000), 3)[:20]).all()
    assert sorted(n_tasks for n_tasks in task_counts if n_tasks > 1) == tasks_by_level


@pytest.mark.parametrize("count", [0, 1, 37, 50])
def test_split_sample_returns_exact_size(spark, count):
    sample_df, remainder_df = sampling.split_sample(spark.range(50), count)
    expected_order = sample_order(range(50))
    assert {row.id for row in sample_df.collect()} == set(expected_order[:count])
    assert {row.id for row in remainder_df.collect()} == set(expected_order[count:])
    assert "Exchange" not in get_physical_plan(sample_df)


def test_large_split_finds_cutoff_in_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_TOP_ROWS", 1)
    sample_df, _ = sampling.split_sample(spark.range(30_000), 12_345)
    assert set(collect_columns(sample_df)["id"]) == set(
        sample_order(range(30_000))[:12_345]
    )


@pytest.mark.parametrize("draw", [sampling.sample_rows, sampling.split_sample])
@pytest.mark.parametrize("count", [-1, 51])
def test_rejects_out_of_range_sample_sizes(spark, draw, count):
    with pytest.raises(ValueError):
        draw(spark.range(50), count)


@pytest.mark.parametrize("count", [5, 1200])
def test_sample_per_group_limits_each_group_to_sample_size(spark, count):
    df = spark.range(3000).withColumn("group", col("id") >= 3)
    sample_df = sampling.take_sample_per_group(df, "group", count)
    expected = [*sample_order(range(3)), *(3 + sample_order(range(3, 3000))[:count])]
    assert collect_columns(sample_df, "group", "draw_no")["id"].tolist() == expected


def test_multi_seed_sampling_matches_single_seed_samples(spark):
    x, _ = make_blobs(60)
    for seed, sample in zip(
        [5, 1, 5],
        sampling.sample_landmark_sets(make_vectors_df(spark, x), 9, [5, 1, 5], 4),
    ):
        assert (sample.vectors == x[sample_order(range(60), seed)[:9]]).all()


def test_row_index_handles_skewed_sort_key(spark):
    df = (
        spark.range(2000)
        .repartition(6)
        .selectExpr("id", "if(id % 3 = 0, id % 7, NULL) AS day")
    )
    indexed_df = with_row_index(df, ["day", "id"])
    result = collect_columns(indexed_df, "row_no")
    assert (result["row_no"] == np.arange(2000)).all()
    assert result["id"].tolist() == sorted(
        range(2000), key=lambda row_id: (-1 if row_id % 3 else row_id % 7, row_id)
    )
    assert "Window" not in get_physical_plan(indexed_df)
