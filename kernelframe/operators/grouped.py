"""Per-group decomposition of independent point sets stored in one table."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kernelframe.functions.batches import (
    arrow_schema,
    extend_schema,
    check_local_size,
    to_batch,
    to_matrix,
    to_table,
)
from kernelframe.functions.dense import leading_eigenpairs
from kernelframe.functions.kernels import Kernel
from kernelframe.operators import tiles
from kernelframe.operators.landmarks import one_shot_map
from kernelframe.operators.sampling import sample_key_fraction, take_sample_per_group

ROWS_PER_PIECE = 50_000


def eigenvalues_by_group(
    rows: DataFrame,
    group_col: str,
    kernel: Kernel,
    landmarks: int,
    k: int,
    seed: int = 42,
    rtol: float | None = None,
) -> DataFrame:
    """Return ``component, eigenvalue, n_points`` from a one-shot decomposition of each group on its own landmarks.

    Large groups are split into blocks. The group's landmarks are replicated to each block, and the per-block
    Gram matrices are summed. No per-group data is collected to the driver, so this scales to many groups.
    """
    check_local_size(landmarks**2, "the landmark kernel matrix")
    counted_df = tiles.with_block_counts(
        rows.select(group_col, "id", "vec"), group_col, ROWS_PER_PIECE
    )
    blocks_df = counted_df.select(
        group_col, "vec", tiles.block_id_for_key("id", col("_blocks")).alias("piece")
    )
    # A row's hash estimates its sampling rank to within a few times the square root of that rank, so
    # rows estimated to rank far beyond the last landmark can be filtered out before ranking.
    estimated_rank = sample_key_fraction(seed) * (col("_blocks") - 1) * ROWS_PER_PIECE
    candidates_df = counted_df.filter(estimated_rank < 10 * landmarks + 1000)
    landmarks_df = take_sample_per_group(
        candidates_df, group_col, landmarks, seed
    ).select(
        group_col,
        "draw_no",
        "vec",
        tiles.explode_block_ids(col("_blocks")).alias("piece"),
    )
    gram_schema = extend_schema(
        rows, [group_col], "n_points BIGINT, gram ARRAY<DOUBLE>"
    )
    result_schema = extend_schema(
        rows, [group_col], "component INT, eigenvalue DOUBLE, n_points BIGINT"
    )
    gram_arrow_schema = arrow_schema(gram_schema)
    result_arrow_schema = arrow_schema(result_schema)

    def compute_block_gram(block, sample):
        if not len(block):
            return gram_arrow_schema.empty_table()
        feature_map = one_shot_map(kernel, to_matrix(sample.sort_by("draw_no")["vec"]))
        # Rotate the features back to the landmark axes so that every block uses the same basis.
        axes = feature_map.projection / np.linalg.norm(feature_map.projection, axis=0)
        features = feature_map.then(axes.T)(to_matrix(block["vec"], feature_map.width))
        gram = (features.T @ features).reshape(1, -1)
        return to_table([block[group_col][:1], [len(block)], gram], gram_arrow_schema)

    def compute_eigenvalues(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_points, gram = 0, 0.0
        for batch in batches:
            n_points += batch["n_points"].to_numpy().sum()
            gram = gram + to_matrix(batch["gram"]).sum(axis=0)
        eigenvalues = leading_eigenpairs(
            gram.reshape(math.isqrt(len(gram)), -1), k, rtol
        )[0]
        rank = len(eigenvalues)
        columns = [
            pa.repeat(batch[group_col][0], rank),
            np.arange(1, rank + 1),
            eigenvalues,
            np.full(rank, n_points),
        ]
        yield to_batch(columns, result_arrow_schema)

    grams_df = tiles.cogroup_by_keys(
        blocks_df, landmarks_df, [group_col, "piece"]
    ).applyInArrow(compute_block_gram, gram_schema)
    return grams_df.groupBy(group_col).applyInArrow(compute_eigenvalues, result_schema)
