"""Tests that the exact error computation processes each pair once, with bounded work per task as the input grows."""

import numpy as np
import pytest
from pyspark import TaskContext
from kernelframe.operators import tiles
from tests.support import collect_columns


def test_covers_all_pairs_with_bounded_tiles_per_task(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_BLOCK_ROWS", 20)

    def get_tile_stats(left, right):
        return [
            [TaskContext.get().partitionId()],
            [len(left) * len(right) * (1 if left is right else 2)],
        ]

    tile_stats = collect_columns(
        tiles.map_symmetric_tiles(
            spark.range(960), 960, get_tile_stats, "task INT, pairs BIGINT"
        )
    )
    assert tile_stats["pairs"].sum() == 960**2
    assert np.bincount(tile_stats["task"]).max() <= 16 * 16
