"""Test hard negative mining against a brute-force Python integer reference, and the score bounds used for pruning."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kernelframe.llm import angles, queries, sql
from kernelframe.llm.angles import AngularIndex, VectorBlock
from kernelframe.llm.hard_negatives import mine_hard_negatives
from tests.support import assert_matches_sql, get_physical_plan

INT_LIST_TYPE = pa.list_(pa.int64())
VECTORS_STRATEGY = st.lists(
    st.lists(st.integers(-3, 3) | st.integers(-(10**9), 10**9), max_size=3),
    min_size=1,
    max_size=3,
)


def dot(left, right):
    return sum(x * y for x, y in zip(left, right))


def brute_force_triplets(
    rows, is_anchor, n_positives=5, n_negatives=10, min_percent=30, max_percent=90
):
    """Yield the expected triplets for ``(id, label, vec)`` rows by scoring each anchor against every other row."""
    for anchor_idx, (anchor_id, label, vector) in enumerate(rows):
        if is_anchor(anchor_id):
            candidates = [
                (dot(vector, row[2]), row[0], row[1] == label)
                for row in rows[:anchor_idx] + rows[anchor_idx + 1 :]
            ]
            candidates = sorted(
                (row for row in candidates if abs(row[0]) < 2**63),
                key=lambda row: (-row[0], row[1]),
            )
            for pos_score, positive_id, _ in [row for row in candidates if row[2]][
                :n_positives
            ]:
                negatives = [
                    row
                    for row in candidates
                    if not row[2]
                    and min_percent * pos_score
                    <= 100 * row[0]
                    <= max_percent * pos_score
                ]
                for rank, (neg_score, negative_id, _) in enumerate(
                    negatives[:n_negatives], 1
                ):
                    yield anchor_id, positive_id, rank, negative_id, pos_score, neg_score


def write(folder, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float32())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in ("id", "row", "vec", "rank", "x", "a.b"):
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    pq.write_table(table, folder / "embeddings.parquet")
    return [tuple(row.values())[:3] for row in table.to_pylist()]


def make_index_table(vectors, references, labels=None):
    vector_array = pa.array(vectors, INT_LIST_TYPE)
    row_ids = np.arange(len(vectors))
    norms, reference_angles = angles._compute_norms_and_angles(
        vector_array, references
    ).flatten()
    labels = row_ids if labels is None else labels
    return pa.table(
        {
            "row": row_ids,
            "id": row_ids,
            "label": labels,
            "vec": vector_array,
            "norm": norms,
            "angles": reference_angles,
        }
    )


@given(VECTORS_STRATEGY, VECTORS_STRATEGY, VECTORS_STRATEGY)
def test_all_scores_are_within_bounds(anchors, candidates, sample):
    references = angles._fit_reference_directions(
        pa.array(sample + anchors[:1] + candidates[:1], INT_LIST_TYPE), 5, seed=0
    )
    bounds = angles.score_bounds(
        *(
            VectorBlock.of(make_index_table(vectors, references))
            for vectors in (anchors, candidates)
        )
    )
    for anchor, lower, upper in zip(anchors, *bounds):
        assert all(
            int(lower) <= dot(anchor, candidate) <= int(upper)
            for candidate in candidates
        )


def test_prunes_most_pairs_of_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_integer_scores = angles.integer_scores
    centroids = rng.normal(0, 30, (16, 64))
    vectors = np.floor(
        centroids[np.arange(4000) % 16] + rng.normal(0, 2, (4000, 64))
    ).astype(int)
    table = make_index_table(
        vectors.tolist(),
        angles._fit_reference_directions(
            pa.array(vectors.tolist(), INT_LIST_TYPE), 16, seed=0
        ),
    )

    def integer_scores_spy(left, right, bound):
        pair_counts.append(len(left) * len(right))
        return original_integer_scores(left, right, bound)

    monkeypatch.setattr(angles, "integer_scores", integer_scores_spy)
    squared_norms = (vectors[:40] ** 2).sum(axis=1)
    score_ranges = np.column_stack([squared_norms * 6 // 10, squared_norms])
    blocks = angles.split_into_angular_blocks(table, by_label=False)
    _, _, top_scores = angles.top_k_in_score_ranges(
        VectorBlock.of(table[:40]),
        np.arange(40),
        score_ranges,
        blocks,
        3,
        same_label=False,
    )
    candidate_scores = [np.delete(vectors @ vectors[n], n) for n in range(40)]
    scores_in_range = [
        row[(low <= row) & (row <= high)]
        for row, (low, high) in zip(candidate_scores, score_ranges)
    ]
    assert top_scores.tolist() == [
        score for row in scores_in_range for score in sorted(row, reverse=True)[:3]
    ]
    assert sum(pair_counts) < 0.1 * 40 * 4000


def test_edge_case_rows_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        (10 * n - 500, n % 4, (rng.integers(-2, 4, 4) / 3).tolist()) for n in range(250)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0],
        [1.0] * 900,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
        [1e6] * 4,
        [2e9] * 4,
    ]
    rows += [
        (base + 100 * n, 1, vector)
        for n, vector in enumerate(edge_cases)
        for base in (5000, 7001)
    ]
    rows += [
        rows[10],
        rows[11],
        (None, 1, [1.0] * 4),
        (9000, None, [1.0] * 4),
        (9100, 2**31 - 1, [1.0] * 4),
    ]
    rows += [
        (9200, 77, [1.0, 0]),
        (9201, 77, [-1.0, 0]),
        (9301, 2, [8e5] * 4),
        (9400, 88, [0.5] * 4),
    ]
    valid_rows = [
        (
            vec_id,
            label if vec_id % 7 else (label + 1) % 10,
            [math.floor(256 * x) for x in vector],
        )
        for vec_id, label, vector in write(tmp_path, rows)
        if None not in (vec_id, label, vector)
        and all(x is not None and abs(256 * x) < 2**63 for x in vector)
    ]
    expected = sorted(
        brute_force_triplets(valid_rows, lambda vec_id: vec_id % 100 == 0)
    )
    assert max(row[5] for row in expected) > 2**53
    assert sorted(queries.hard_negatives(spark, str(tmp_path)).collect()) == expected


def test_many_blocks_with_skewed_vectors_match_brute_force(spark, monkeypatch):
    for name, size in (
        ("BLOCK_NUMBERS", 2000),
        ("RUN_ROWS", 4),
        ("ANCHORS_AT_ONCE", 7),
    ):
        monkeypatch.setattr(angles, name, size)
    rng = np.random.default_rng(2)
    rows = [
        (n, max(0, n % 5 - 2), rng.integers(-9, 10, 3).tolist() if n % 3 else [4, 4, 4])
        for n in range(300)
    ]
    index = AngularIndex.of(
        spark.createDataFrame(rows, "id BIGINT, label BIGINT, vec ARRAY<BIGINT>"),
        n_references=6,
    )
    result = mine_hard_negatives(
        index, col("id") % 2 == 0, 2, 3, percent_range=(50, 100)
    )
    assert not any(
        operator in get_physical_plan(result) for operator in ("Broadcast", "Cartesian")
    )
    assert sorted(result.collect()) == sorted(
        brute_force_triplets(rows, lambda vec_id: vec_id % 2 == 0, 2, 3, 50, 100)
    )


def test_supplied_embeddings_match_sql(spark, supplied):
    folder = supplied("sf0.1").folder
    assert_matches_sql(
        queries.hard_negatives(spark, folder), sql.HARD_NEGATIVES_SQL, folder
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, [1.0]), (2, 1, [1.0])], [(100, 1, []), (101, 1, [])]]
)
def test_result_is_empty_without_rows_anchors_or_negatives(spark, tmp_path, rows):
    write(tmp_path, rows)
    assert queries.hard_negatives(spark, str(tmp_path)).collect() == []
