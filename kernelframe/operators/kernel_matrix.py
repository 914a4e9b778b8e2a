"""Compute explicit kernel matrices as DataFrames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kernelframe.functions.batches import (
    extend_schema,
    map_vectors,
    check_local_size,
    to_matrix,
)
from kernelframe.functions.dense import row_dots, squared_norms
from kernelframe.functions.kernels import Kernel
from kernelframe.functions.vectors import get_vector_width
from kernelframe.operators import tiles
from kernelframe.operators.joins import join_pairs

CELLS_SCHEMA = "row_id BIGINT, col_id BIGINT, value DOUBLE"


def kernel_rows(rows: DataFrame, landmarks: np.ndarray, **kernels: Kernel) -> DataFrame:
    """Replace ``vec`` with its kernel values against the landmarks, in landmark order, without a shuffle.

    Each keyword names an output column, as in ``kernel_rows(points, landmarks, vec=RbfKernel())``.
    """
    check_local_size(landmarks.size, "the landmarks")
    return map_vectors(
        rows,
        lambda vectors: [
            kernel.matrix(vectors, landmarks) for kernel in kernels.values()
        ],
        ", ".join(f"{name} ARRAY<DOUBLE>" for name in kernels),
        {"vec": landmarks.shape[1]},
        output_width=len(kernels) * len(landmarks),
    )


def kernel_cells(left: DataFrame, right: DataFrame, kernel: Kernel) -> DataFrame:
    """Compute the cells of the kernel matrix between two DataFrames of any size."""
    left_width = get_vector_width(left)
    width = get_vector_width(right)
    if left_width and width and left_width != width:
        raise ValueError(f"the matrices differ in width: {left_width} and {width}")

    def compute_tile(rows, columns):
        values = kernel.matrix(
            to_matrix(rows["vec"], width), to_matrix(columns["vec"], width)
        )
        return _tile_to_cells(rows, columns, values)

    return tiles.map_cross_tiles(
        left.select("id", "vec"),
        right.select("id", "vec"),
        compute_tile,
        CELLS_SCHEMA,
        width=width,
    )


def pair_kernels(pairs: DataFrame, rows: DataFrame, gamma: float) -> DataFrame:
    """Compute ``dot``, ``sq_dist`` and ``rbf`` for each distinct ``row_id, col_id`` with both ids in ``rows``."""

    def compute_pair_metrics(left, right):
        sq_dists = squared_norms(left - right)
        return row_dots(left, right), sq_dists, np.exp(-gamma * sq_dists)

    joined = join_pairs(pairs, rows.select("id", "vec"))
    return map_vectors(
        joined,
        compute_pair_metrics,
        "dot DOUBLE, sq_dist DOUBLE, rbf DOUBLE",
        {"row_vec": None, "col_vec": None},
    )


def affinity(
    rows: DataFrame, group_col: str, kernel: Kernel, normalized: bool = False
) -> DataFrame:
    """Return each group's complete affinity graph, including self-loops, as ``group_col`` plus cell columns.

    If ``normalized``, each cell is divided by the square roots of both points' degrees. The output
    is quadratic in the group size; it is computed tile by tile and never shuffled. To cluster or
    decompose the graph without materializing it, use :mod:`kernelframe.operators.exact`.
    """
    points = tiles.with_block_counts(
        rows.select(group_col, "id", "vec"), group_col, tiles.CELL_BLOCK_ROWS
    )
    if normalized:
        points = points.join(_degree_scales(points, group_col, kernel), "id")

    def compute_tile(left, right):
        values = kernel.matrix(to_matrix(left["vec"]), to_matrix(right["vec"]))
        if normalized:
            values *= np.outer(left["scale"].to_numpy(), right["scale"].to_numpy())
        if left is right:
            cells = _tile_to_cells(left, left, np.maximum(values, values.T))
        else:
            cells = [
                np.concatenate(parts)
                for parts in zip(
                    _tile_to_cells(left, right, values),
                    _tile_to_cells(right, left, values.T),
                )
            ]
        return [pa.repeat(left[group_col][0], len(cells[0])), *cells]

    return tiles.map_group_tiles(
        points, group_col, compute_tile, extend_schema(rows, [group_col], CELLS_SCHEMA)
    )


def _degree_scales(points: DataFrame, group_col: str, kernel: Kernel) -> DataFrame:
    """Return the inverse square root of each point's degree within its group as ``id, scale``."""

    def compute_partial_degrees(left, right):
        values = kernel.matrix(to_matrix(left["vec"]), to_matrix(right["vec"]))
        if left is right:
            return [left["id"], values.sum(axis=1)]
        return [
            np.concatenate([left["id"], right["id"]]),
            np.concatenate([values.sum(axis=1), values.sum(axis=0)]),
        ]

    partials = tiles.map_group_tiles(
        points,
        group_col,
        compute_partial_degrees,
        extend_schema(points, ["id"], "degree DOUBLE"),
    )
    return partials.groupBy("id").agg(
        expr("if(sum(degree) > 0, 1 / sqrt(sum(degree)), 0D)").alias("scale")
    )


def _tile_to_cells(
    rows: pa.Table, columns: pa.Table, values: np.ndarray
) -> list[np.ndarray]:
    row_ids = rows["id"].to_numpy()
    col_ids = columns["id"].to_numpy()
    return [
        np.repeat(row_ids, len(col_ids)),
        np.tile(col_ids, len(row_ids)),
        values.ravel(),
    ]
