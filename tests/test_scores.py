"""Tests for pair confusion counts and the Rand index."""

import math

import numpy as np
import pytest

from kernelframe.operators import agreement, tiles
from tests.support import make_vectors_df


def make_labelled_df(spark, vectors, labels, **columns):
    return make_vectors_df(
        spark, vectors, label=np.array(labels, dtype=np.int32), **columns
    )


def test_pair_counts_match_known_values(spark):
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (1, 1), (1, 2), (None, 2)], "label INT, truth INT"
    )
    assert agreement.rand_index(labels_df).first() == (4, 1, 2, 1, 2, 0.5)
    assert agreement.rand_index(labels_df.limit(0)).first() == (0, 0, 0, 0, 0, None)


def test_pair_counts_stay_exact_beyond_64_bits(spark):
    n = 10**12 + 1
    contingency_df = spark.createDataFrame(
        [(0, 0, n), (0, 1, n), (1, 1, n)], "label INT, truth INT, n_points BIGINT"
    )
    assert agreement.pair_confusion(contingency_df).first()[:5] == (
        3 * n,
        3 * math.comb(n, 2),
        n * n,
        n * n,
        n * n,
    )
