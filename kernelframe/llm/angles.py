"""Exact range search over integer inner products, pruned by angles to reference directions.

Angles obey the triangle inequality. If two vectors lie at angles ``a`` and ``b`` from a reference, the angle
between them is at least ``|a - b|`` and at most ``min(a + b, 2 * pi - a - b)``. Each reference tightens that
interval. Its endpoints bound the cosine, and multiplying by the norms bounds the score.

Bounds are computed per block of nearby rows, so they are cheap even when they prune little.
Pruning works best on clustered vectors and has almost no effect on uniformly distributed high-dimensional ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
)

from kernelframe.functions.batches import arrow_schema, to_batch, to_matrix
from kernelframe.functions.runtime import freeze_worker_gc
from kernelframe.llm.chunks import (
    chunked_udf,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from kernelframe.operators.kmeans import cluster_sample
from kernelframe.operators.sampling import take_ordered
from kernelframe.operators.tiles import block_id_for_key, explode_block_ids
from kernelframe.session import MAX_TASKS
from kernelframe.storage import materialize

# The minimum and maximum int64 values are reserved as sentinels for scores that overflow.
MAX_SCORE = 2**63 - 2
EXCLUDED = -(2**63)
# Well above the error in an angle caused by arccos and float32 storage.
ANGLE_SLACK = 1e-4
# Well above the relative error of a cosine multiplied by two norms.
SCORE_SLACK = 1e-9
RUN_ROWS = 256
ANCHORS_AT_ONCE = 512
# Approximate number of values a task holds per side, counting ROW_NUMBERS of overhead for each row.
BLOCK_NUMBERS = 1 << 22
ROW_NUMBERS = 32
MATCHES = "anchor BIGINT, window INT, id BIGINT, score BIGINT"


class VectorBlock(NamedTuple):
    """A block of index rows, with vectors zero-padded to the same length."""

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    elements: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        """Build a block from an Arrow table of index rows."""
        scalars = (table[name].to_numpy() for name in ("row", "id", "label", "norm"))
        return cls(
            *scalars,
            to_matrix(table["angles"]),
            _pad_vectors(table["vec"].combine_chunks()),
        )


def score_bounds(
    anchors: VectorBlock, block: VectorBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-valued lower and upper bounds on each anchor's scores against all rows in the block."""
    block_min = block.angles.min(axis=0)
    block_max = block.angles.max(axis=0)
    min_angle = (
        np.maximum(anchors.angles - block_max, block_min - anchors.angles).max(axis=1)
        - ANGLE_SLACK
    )
    max_angle = (
        np.minimum(
            anchors.angles + block_max, 2 * np.pi - anchors.angles - block_min
        ).min(axis=1)
        + ANGLE_SLACK
    )
    norm_products = np.outer([block.norms.min(), block.norms.max()], anchors.norms)
    lower = (norm_products * (np.cos(max_angle.clip(0, np.pi)) - SCORE_SLACK)).min(
        axis=0
    )
    upper = (norm_products * (np.cos(min_angle.clip(0, np.pi)) + SCORE_SLACK)).max(
        axis=0
    )
    return np.floor(lower), np.ceil(upper)


def integer_scores(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute exact pairwise inner products of integer vectors whose norm products are at most ``bound``.

    float64 is exact while every partial sum stays below 2**53. Larger values fall back to Python integers.
    """
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width].T
    if bound < 2**52:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object), EXCLUDED, MAX_SCORE + 1
    ).astype(np.int64)


def top_k_in_score_ranges(
    anchors: VectorBlock,
    anchor_idx: np.ndarray,
    ranges: np.ndarray,
    blocks: list[VectorBlock],
    count: int,
    same_label: bool,
) -> np.ndarray:
    """Return the top ``count`` rows in each score range ``low, high`` as a matrix of ``range index, id, score``.

    ``anchor_idx`` maps each range to its anchor. Once a range has ``count`` matches, its lower bound is
    raised to the lowest of their scores, so more of the remaining blocks are pruned.
    """
    low, high = ranges.T.copy()
    matches, n_new = [np.zeros((3, 0), np.int64)], 0
    for block in blocks:
        min_scores, max_scores = score_bounds(anchors, block)
        overlaps = np.maximum(low, min_scores[anchor_idx]) <= np.minimum(
            high, max_scores[anchor_idx]
        )
        if same_label:
            overlaps &= np.isin(anchors.labels, block.labels)[anchor_idx]
        if not len(active := np.flatnonzero(overlaps)):
            continue
        to_score, inverse = np.unique(anchor_idx[active], return_inverse=True)
        scores = integer_scores(
            anchors.elements[to_score],
            block.elements,
            anchors.norms[to_score].max() * block.norms.max(),
        )
        scores[(anchors.labels[to_score, None] == block.labels) != same_label] = (
            EXCLUDED
        )
        scores[anchors.rows[to_score, None] == block.rows] = EXCLUDED
        scores = scores[inverse]
        in_range = np.nonzero(
            (scores >= low[active, None]) & (scores <= high[active, None])
        )
        matches.append(
            np.array([active[in_range[0]], block.ids[in_range[1]], scores[in_range]])
        )
        n_new += len(in_range[0])
        if n_new >= count * len(active):
            top_k, ranks = _top_k_per_range(np.hstack(matches), count)
            full_ranges, _, kth_scores = top_k[:, ranks == count - 1]
            low[full_ranges], matches, n_new = kth_scores, [top_k], 0
    return _top_k_per_range(np.hstack(matches), count)[0]


def split_into_angular_blocks(rows: pa.Table, by_label: bool) -> list[VectorBlock]:
    """Split rows into blocks that share a nearest reference and lie at similar angles from it."""
    angles = to_matrix(rows["angles"])
    nearest = angles.argmin(axis=1)
    order = np.lexsort(
        [angles.min(axis=1), rows["label"].to_numpy() * by_label, nearest]
    )
    groups = np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)
    blocks = (
        block
        for group in groups
        for block in np.array_split(group, math.ceil(len(group) / RUN_ROWS))
    )
    return [VectorBlock.of(rows.take(block)) for block in blocks]


@dataclass(frozen=True)
class AngularIndex:
    """A materialized table of ``id, label, vec`` plus a unique ``row`` number, ``norm`` and ``angles``."""

    rows: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        n_references: int = 16,
        sample_rows: int = 2048,
        seed: int = 0,
    ) -> AngularIndex:
        """Build an index from non-null ``id BIGINT, label BIGINT, vec ARRAY<BIGINT>`` columns.

        The reference directions are fitted on a sample of ``sample_rows`` rows. They affect only
        pruning, not the results. Vectors of different lengths are treated as zero-padded.
        """
        vectors = vectors.select("id", "label", "vec")
        sample = (
            take_ordered(vectors, sample_rows, xxhash64("id", lit(seed)))
            .toArrow()["vec"]
            .combine_chunks()
        )
        references = _fit_reference_directions(sample, n_references, seed)
        norm_angles_udf = chunked_udf(
            lambda: lambda chunk: _compute_norms_and_angles(chunk, references),
            "norm DOUBLE, angles ARRAY<FLOAT>",
        )
        rows = vectors.withColumn("measured", norm_angles_udf("vec")).select(
            "id", "label", "vec", "measured.*"
        )
        # The row numbers are nondeterministic, but stable once materialized.
        rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
        return cls(
            rows,
            max(
                _count_blocks(rows),
                vectors.sparkSession.sparkContext.defaultParallelism,
            ),
        )

    def search(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` rows in each score range of each anchor, excluding the anchor itself.

        ``same_label`` selects whether matches must have the anchor's label or a different one.
        ``anchors`` are index rows with ``windows``, an array of inclusive score ranges ``low, high``. The result
        has ``anchor`` (its row number), ``window`` (the range's index) and ``id, score, rank``, ranked by
        descending score with ties broken by ascending id. Anchors and rows are hash-partitioned into blocks
        of bounded size, and each pair of blocks emits only its local top matches.
        """
        schema = arrow_schema(MATCHES)
        keys = ["task", "tile"]
        anchor_blocks = _count_blocks(anchors)
        row_blocks = self.n_blocks
        n_tasks = min(anchor_blocks * row_blocks, MAX_TASKS)

        def search_tile(queries, rows):
            freeze_worker_gc()
            blocks = (
                split_into_angular_blocks(rows, same_label)
                if len(queries) and len(rows)
                else []
            )
            batches = []
            for start in range(0, len(queries), ANCHORS_AT_ONCE):
                chunk = queries.slice(start, ANCHORS_AT_ONCE)
                range_lists = chunk["windows"].combine_chunks()
                vectors = VectorBlock.of(chunk)
                offsets = lengths_to_offsets(range_lists.value_lengths().to_numpy())
                anchor_idx = offsets_to_parent_indices(offsets)
                ranges = np.column_stack(range_lists.flatten().flatten())
                range_idx, ids, scores = top_k_in_score_ranges(
                    vectors, anchor_idx, ranges, blocks, count, same_label
                )
                matched_idx = anchor_idx[range_idx]
                batches.append(
                    to_batch(
                        [
                            vectors.rows[matched_idx],
                            range_idx - offsets[matched_idx],
                            ids,
                            scores,
                        ],
                        schema,
                    )
                )
            return pa.Table.from_batches(batches, schema)

        def group_by_tile(df, anchor_block, row_block):
            replicated = df.withColumns({"i": anchor_block, "j": row_block})
            replicated = replicated.selectExpr(
                *df.columns,
                f"i * {row_blocks} + j AS tile",
                f"int(tile % {n_tasks}) AS task",
            )
            return (
                replicated.toDF(*replicated.columns)
                .repartitionById(n_tasks, "task")
                .groupBy(*keys)
            )

        anchor_tiles = group_by_tile(
            anchors,
            block_id_for_key("row", lit(anchor_blocks)),
            explode_block_ids(lit(row_blocks)),
        )
        row_tiles = group_by_tile(
            self.rows,
            explode_block_ids(lit(anchor_blocks)),
            block_id_for_key("row", lit(row_blocks)),
        )
        rank = row_number().over(
            Window.partitionBy("anchor", "window").orderBy(desc("score"), "id")
        )
        matches = anchor_tiles.cogroup(row_tiles).applyInArrow(search_tile, MATCHES)
        return matches.withColumn("rank", rank).filter(col("rank") <= count)


def _count_blocks(rows: DataFrame) -> int:
    return math.ceil(
        (rows.agg(F.sum(size("vec") + ROW_NUMBERS)).first()[0] or 1) / BLOCK_NUMBERS
    )


def _top_k_per_range(matches: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` columns per range of a ``range index, id, score`` matrix, and their 0-based ranks."""
    matches = matches[:, np.lexsort([matches[1], -matches[2], matches[0]])]
    ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    return matches[:, ranks < count], ranks[ranks < count]


def _pad_vectors(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Truncate or zero-pad integer vectors to ``width``, which defaults to the longest vector's length."""
    lengths = vectors.value_lengths().to_numpy()
    elements = vectors.flatten().to_numpy()
    width = lengths.max(initial=0) if width is None else width
    if (lengths == width).all():
        return elements.reshape(len(vectors), width)
    offsets = lengths_to_offsets(lengths)
    row_idx = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(vectors), width), np.int64)
    col_idx = np.arange(len(elements)) - offsets[row_idx]
    matrix[row_idx[col_idx < width], col_idx[col_idx < width]] = elements[
        col_idx < width
    ]
    return matrix


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors[norms > 0] / norms[norms > 0, None]


def _fit_reference_directions(sample: pa.Array, count: int, seed: int) -> np.ndarray:
    """Cluster the sample and return between 1 and ``count`` centroid directions as unit vectors."""
    median_dim = int(np.median(sample.value_lengths())) if len(sample) else 0
    directions = _unit_vectors(_pad_vectors(sample, median_dim).astype(np.float64))
    if len(directions):
        directions = _unit_vectors(
            cluster_sample(directions, np.ones(len(directions)), count, seed, tries=1)
        )
    return directions if len(directions) else np.ones((1, 1))


def _compute_norms_and_angles(
    vectors: pa.Array, references: np.ndarray
) -> pa.StructArray:
    """Compute each vector's norm and angles to the references. A zero vector is orthogonal to all of them."""
    row_idx = offsets_to_parent_indices(
        lengths_to_offsets(vectors.value_lengths().to_numpy())
    )
    norms = np.sqrt(
        np.bincount(
            row_idx, vectors.flatten().to_numpy().astype(np.float64) ** 2, len(vectors)
        )
    )
    cosines = (
        _pad_vectors(vectors, references.shape[1])
        @ references.T
        / np.maximum(norms, 1)[:, None]
    )
    angles = np.arccos(cosines.clip(-1, 1)).astype(np.float32).ravel()
    angle_lists = pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * len(references), angles
    )
    return pa.StructArray.from_arrays([norms, angle_lists], ["norm", "angles"])
