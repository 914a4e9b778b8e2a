"""Pairwise computations between sets of rows, split into tiles of bounded size.

Rows are hash-partitioned into blocks by id, and a tile is a pair of blocks. A task receives a tile's rows
and processes them as matrices, so row pairs are never materialized. For grouped tiles, each row is shuffled
once per tile, and a group of any size can be spread over as many tasks as it has tiles.
A whole table has too many tiles for that approach, so its tiles are built by cross joining serialized
blocks, which are written twice and read by every task that needs them.

A tile function takes Arrow tables and returns its result columns in schema order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType

from kernelframe.functions.batches import (
    arrow_schema,
    collect_if_small,
    deserialize_table,
    max_local_rows,
    to_batch,
    serialize_table,
    to_table,
)
from kernelframe.functions.dense import SLICE_SIDE, patches, row_slices
from kernelframe.operators.joins import join_lookup
from kernelframe.session import MAX_TASKS, task_slots
from kernelframe.storage import cached

# Block size for tiles whose cells are all held in memory or returned.
CELL_BLOCK_ROWS = 1024
# Block size limits for tiles reduced one subtile at a time. Larger blocks mean fewer reads per row.
MIN_BLOCK_ROWS = 256
MAX_BLOCK_ROWS = 16_384
# Blocks per side for a task that emits results per tile. This limits the cost of a straggler or failed task.
BAND_BLOCKS = 16

MAX_BROADCAST_ROWS = 20_000
TILE_KEYS = ("_task", "_tile")
PACKED_BLOCKS = "block BIGINT, data BINARY"

Columns = Sequence[Any]
TileFunction = Callable[[pa.Table, pa.Table], Columns]


def map_blocks(
    rows: DataFrame,
    n_blocks: int,
    compute: Callable[[pa.Table], Columns],
    schema: str,
    seed: int = 42,
) -> DataFrame:
    """Partition the rows into random blocks and apply ``compute`` to each block, with its rows in random order."""
    pa_schema = arrow_schema(schema)
    hashed_df = rows.withColumn("_hash", xxhash64("id", lit(seed)))
    partitioned_df = _repartition_by_tile(
        hashed_df.withColumn("_tile", pmod("_hash", lit(n_blocks))),
        n_blocks,
        per_task=512,
    )
    blocks = partitioned_df.groupBy(*TILE_KEYS)
    return blocks.applyInArrow(
        lambda block: to_table(compute(block.sort_by("_hash")), pa_schema), schema
    )


def map_symmetric_tiles(
    rows: DataFrame, n_rows: int, compute: TileFunction, schema: str, width: int = 0
) -> DataFrame:
    """Apply ``compute`` once to each unordered pair of blocks in a table with ``width`` values per row.

    For diagonal tiles, both arguments are the same object. For other tiles, ``compute`` also covers the
    transposed tile, which halves the work for symmetric kernels. Larger tables produce more tasks, not longer ones.
    """
    blocks = BlockedTable.of(rows, n_rows)
    pa_schema = arrow_schema(schema)
    n_bands = min(blocks.n_blocks / BAND_BLOCKS, math.isqrt(MAX_TASKS))
    n_low_bands, n_high_bands = (
        _round_up_to_multiple(n_bands, n_cores)
        for n_cores in _core_grid_shape(rows.sparkSession)
    )

    def process_partition(batches):
        return (
            to_batch(compute(low, high), pa_schema)
            for _, _, low, high in _deserialize_tiles(batches)
        )

    return blocks.crossed(
        n_low_bands, _required_band_count(n_rows, width, n_high_bands)
    ).mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class BlockedTable:
    """A table partitioned into enough blocks to use every core and keep block sizes bounded."""

    dealt: DataFrame
    n_rows: int
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, n_rows: int) -> BlockedTable:
        """Partition the rows into blocks. Given enough rows, the block count balances tiles evenly across tasks."""
        grid_shape = _core_grid_shape(rows.sparkSession)
        min_blocks = math.ceil(n_rows / MAX_BLOCK_ROWS)
        balanced_blocks = _round_up_to_multiple(
            max(min_blocks, 2 * max(grid_shape)), math.lcm(*grid_shape)
        )
        n_blocks = max(1, min_blocks, min(balanced_blocks, n_rows // MIN_BLOCK_ROWS))
        return cls(_repartition_by_block(rows, n_blocks), n_rows, n_blocks)

    def sums(
        self,
        compute: TileFunction,
        schema: str,
        width: int,
        n_sums: int,
        extra_df: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the ``n_sums`` values that ``compute`` returns per id across tiles, yielding a few partial sums per id.

        ``compute`` returns ids and a matrix: the low block's rows, followed by the high block's for off-diagonal tiles.
        ``extra_df`` provides additional columns per id, and ``width`` is the number of values per row including those.
        Each task pre-aggregates its tiles, so a row is emitted only once per band it is paired with. If that
        output would still exceed the table size by more than a fixed factor, transposed tiles are recomputed
        instead, and each task returns the complete sums for one band.
        """
        pa_schema, (grid_width, grid_height) = arrow_schema(schema), _core_grid_shape(
            self.dealt.sparkSession
        )
        n_low_bands = _required_band_count(self.n_rows, n_sums, grid_width)
        n_high_bands = _required_band_count(self.n_rows, width, grid_height)
        use_symmetry = (n_low_bands + n_high_bands) * n_sums <= (
            grid_width + grid_height
        ) * width
        if not use_symmetry:
            n_low_bands = 1
            n_high_bands = _required_band_count(
                self.n_rows, width, grid_width * grid_height
            )

        def sum_partition(batches):
            ids, totals = {}, {}
            for low_block, high_block, low, high in _deserialize_tiles(batches):
                tile_ids, tile_sums = map(np.asarray, compute(low, high))
                block_slices = {low_block: slice(len(low))} if use_symmetry else {}
                for block, row_slice in (
                    block_slices | {high_block: slice(-len(high), None)}
                ).items():
                    ids[block], totals[block] = (
                        tile_ids[row_slice].copy(),
                        totals.get(block, 0) + tile_sums[row_slice],
                    )
            return (to_batch([ids[block], totals[block]], pa_schema) for block in ids)

        return self.crossed(
            n_low_bands, n_high_bands, extra_df, use_symmetry
        ).mapInArrow(sum_partition, schema)

    def crossed(
        self,
        n_low_bands: int,
        n_high_bands: int,
        extra_df: DataFrame | None = None,
        use_symmetry: bool = True,
    ) -> DataFrame:
        """Cross join the blocks into tiles with columns ``low_block, low, high_block, high``.

        With ``use_symmetry``, each unordered pair of blocks appears once. The two sides are partitioned into
        ``n_low_bands`` and ``n_high_bands`` bands. Each task buffers a high band and streams a low band.
        """
        serialized_df = self._packed(extra_df)
        low_df, high_df = (
            serialized_df.repartitionById(
                n_bands, (col("block") % n_bands).cast("int")
            ).toDF(f"{side}_block", side)
            for side, n_bands in (("low", n_low_bands), ("high", n_high_bands))
        )
        tiles_df = low_df.crossJoin(high_df.hint("shuffle_replicate_nl"))
        # Pair each block with the half of the other blocks that follow it in cyclic order.
        unique_pair_filter = f"2 * pmod(high_block - low_block, {self.n_blocks}) + int(low_block > high_block) <= {self.n_blocks}"
        return tiles_df.where(unique_pair_filter) if use_symmetry else tiles_df

    def _packed(self, extra_df: DataFrame | None) -> DataFrame:
        pa_schema = arrow_schema(PACKED_BLOCKS)

        def serialize_block(block):
            return to_table(
                [
                    block["_block"][:1],
                    [serialize_table(block.drop_columns("_block").sort_by("id"))],
                ],
                pa_schema,
            )

        if extra_df is None:
            return self.dealt.groupBy("_block").applyInArrow(
                serialize_block, PACKED_BLOCKS
            )
        input_dfs = self.dealt, _repartition_by_block(extra_df, self.n_blocks)
        base_grouped, extra_grouped = (
            df.toDF(*df.columns).groupBy("_block") for df in input_dfs
        )
        return base_grouped.cogroup(extra_grouped).applyInArrow(
            lambda base, extra: serialize_block(_append_columns_by_id(base, extra)),
            PACKED_BLOCKS,
        )


@contextmanager
def held_blocks(rows: DataFrame, n_rows: int) -> Iterator[BlockedTable]:
    """Partition the rows into blocks once and cache them for reuse within the ``with`` statement."""
    blocks = BlockedTable.of(rows, n_rows)
    with cached(blocks.dealt.sortWithinPartitions("_block")) as cached_df:
        # Materialize the cache first; Spark only uses its partitioning for planning once it is populated.
        cached_df.count()
        yield BlockedTable(cached_df, n_rows, blocks.n_blocks)


@dataclass(frozen=True)
class CachedTiles:
    """The tiles used by :func:`map_group_tiles`, cached for reuse across passes."""

    tiles: DataFrame
    group: str

    @classmethod
    @contextmanager
    def of_groups(cls, counted_df: DataFrame, group: str) -> Iterator[CachedTiles]:
        """Shuffle the rows into tiles once and cache them for reuse within the ``with`` statement."""
        with cached(
            _partition_group_tiles(counted_df, group).sortWithinPartitions(
                group, "_tile"
            )
        ) as tiles_df:
            # Materialize the cache first; Spark only uses its partitioning for planning once it is populated.
            tiles_df.count()
            yield cls(tiles_df, group)

    def map(
        self, extra_df: DataFrame, compute: TileFunction, schema: str | StructType
    ) -> DataFrame:
        """Apply ``compute`` as in :func:`map_group_tiles`, after joining the columns of ``extra_df`` by id.

        Only ``extra_df`` is shuffled. Groups with no rows in ``extra_df`` are skipped.
        """
        pa_schema = arrow_schema(schema)
        process_tile = _make_symmetric_tile_udf(compute, pa_schema)

        def process_cogroup(base, extra):
            return (
                process_tile(_append_columns_by_id(base, extra))
                if len(extra)
                else pa_schema.empty_table()
            )

        input_dfs = self.tiles, _partition_group_tiles(extra_df, self.group).drop(
            "_side"
        )
        base_grouped, extra_grouped = (
            df.toDF(*df.columns).groupBy(self.group, "_tile") for df in input_dfs
        )
        return base_grouped.cogroup(extra_grouped).applyInArrow(process_cogroup, schema)


def iter_symmetric_subtiles(
    low: pa.Table, high: pa.Table
) -> Iterator[tuple[slice, slice, bool]]:
    """Yield the row and column slices of each subtile to compute, and whether it also covers its transpose."""
    for row_slice, col_slice in patches(len(low), len(high)):
        if low is not high or row_slice.start <= col_slice.start:
            yield row_slice, col_slice, low is not high or row_slice.start < col_slice.start


def with_block_counts(rows: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Drop rows with a null group and add ``_blocks``, the group's block count at about ``block_rows`` rows each."""
    non_null_df = rows.where(col(group).isNotNull())
    return _join_block_counts(
        non_null_df,
        _count_large_group_blocks(non_null_df, group, block_rows, "_blocks"),
        group,
    )


def map_group_tiles(
    counted_df: DataFrame, group: str, compute: TileFunction, schema: str | StructType
) -> DataFrame:
    """Apply ``compute`` as in :func:`map_symmetric_tiles` to each group in the output of :func:`with_block_counts`."""
    grouped = _partition_group_tiles(counted_df, group).groupBy(group, "_tile")
    return grouped.applyInArrow(
        _make_symmetric_tile_udf(compute, arrow_schema(schema)), schema
    )


def map_cross_tiles(
    left: DataFrame,
    right: DataFrame,
    compute: TileFunction,
    schema: str | StructType,
    *,
    width: int,
    group: str | None = None,
    right_key: str = "id",
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``compute`` over the Cartesian product of ``left`` and ``right``, optionally within each ``group``.

    If ``right`` is small, it is broadcast to every task and ``left`` is not shuffled. Otherwise both sides
    are tiled: rows of ``right`` with the same ``right_key`` are co-located, and ``combine`` merges each
    left row's partial results across tiles. ``compute`` receives ``right`` sorted by ``right_key``.
    """
    pa_schema = arrow_schema(schema)
    broadcast_table = collect_if_small(
        right, min(MAX_BROADCAST_ROWS, max_local_rows(width))
    )
    if broadcast_table is not None:
        right_by_group = dict(
            _split_by_group(broadcast_table.sort_by(right_key), group)
        )

        def process_partition(batches):
            for batch in batches:
                for group_key, left_rows in _split_by_group(
                    pa.Table.from_batches([batch]), group
                ):
                    if group_key in right_by_group:
                        for row_slice in row_slices(
                            len(left_rows),
                            min(len(right_by_group[group_key]), SLICE_SIDE),
                        ):
                            yield to_batch(
                                compute(
                                    left_rows[row_slice], right_by_group[group_key]
                                ),
                                pa_schema,
                            )

        return left.mapInArrow(process_partition, schema)

    def process_tile(left_block, right_block):
        if not len(left_block) or not len(right_block):
            return pa_schema.empty_table()
        sorted_right = right_block.sort_by(right_key)
        left_slices = row_slices(len(left_block), min(len(sorted_right), SLICE_SIDE))
        return pa.Table.from_batches(
            [
                to_batch(compute(left_block[row_slice], sorted_right), pa_schema)
                for row_slice in left_slices
            ]
        )

    right_block_rows = max(1, min(CELL_BLOCK_ROWS, max_local_rows(width) // 8))
    results_df = _cogroup_rectangular_tiles(
        left, right, group, right_key, right_block_rows
    ).applyInArrow(process_tile, schema)
    return combine(results_df) if combine else results_df


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames across all cores. Columns are re-aliased to avoid ambiguity when both share a source."""
    n_partitions = task_slots(left.sparkSession)
    left_grouped, right_grouped = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped)


def block_id_for_key(key: str, n_blocks: Column) -> Column:
    """Return the block id that the ``key`` column hashes to."""
    return pmod(xxhash64(key), n_blocks)


def block_id_for_row(rows: DataFrame, n_blocks: Column) -> Column:
    """Return each row's block id: the preassigned ``_piece`` column if present, otherwise a hash of ``id``."""
    return (
        col("_piece") if "_piece" in rows.columns else block_id_for_key("id", n_blocks)
    )


def explode_block_ids(n_blocks: Column) -> Column:
    """Return a generator expression that produces one row per block id."""
    return explode(sequence(lit(0).cast("bigint"), n_blocks - 1))


def _repartition_by_tile(rows: DataFrame, n_tiles: int, per_task: int) -> DataFrame:
    """Assign tiles to partitions round-robin by ``_tile``; hash partitioning a few tiles would leave cores idle."""
    n_tasks = min(
        n_tiles, max(task_slots(rows.sparkSession), n_tiles // per_task), MAX_TASKS
    )
    assigned_df = rows.withColumn("_task", (col("_tile") % n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "_task")


def _repartition_by_block(rows: DataFrame, n_blocks: int) -> DataFrame:
    return rows.withColumn(
        "_block", block_id_for_key("id", lit(n_blocks)).cast("int")
    ).repartitionById(n_blocks, "_block")


def _core_grid_shape(spark: SparkSession) -> tuple[int, int]:
    """Return the dimensions of an approximately square grid of the cluster's cores."""
    n_cores = spark.sparkContext.defaultParallelism
    return math.isqrt(n_cores), n_cores // math.isqrt(n_cores)


def _required_band_count(n_rows: int, width: int, multiple: int) -> int:
    """Return the number of bands needed for each band to fit in the memory of one process."""
    return _round_up_to_multiple(
        max(1, n_rows) / max(1, max_local_rows(width)), multiple
    )


def _round_up_to_multiple(count: float, multiple: int) -> int:
    return math.ceil(count / multiple) * multiple


def _append_columns_by_id(base: pa.Table, extra: pa.Table) -> pa.Table:
    """Append the new columns in ``extra`` to a block or tile, aligning rows by id."""
    if len(base) != len(extra):
        raise ValueError(
            f"the further columns must have one row for each id, not {len(extra)} for {len(base)}"
        )
    new_cols = [name for name in extra.column_names if name not in base.column_names]
    base, extra = base.sort_by("id"), extra.sort_by("id").select(new_cols)
    return pa.table(
        base.columns + extra.columns, base.column_names + extra.column_names
    )


def _deserialize_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Table, pa.Table]]:
    for batch in batches:
        for low_block, low_data, high_block, high_data in zip(*batch.columns):
            low_table = deserialize_table(low_data)
            yield low_block.as_py(), high_block.as_py(), low_table, (
                low_table if low_block == high_block else deserialize_table(high_data)
            )


def _partition_group_tiles(counted_df: DataFrame, group: str) -> DataFrame:
    tiles_df = _replicate_to_symmetric_tiles(counted_df, col("_blocks"))
    return tiles_df.repartition(task_slots(counted_df.sparkSession), group, "_tile")


def _replicate_to_symmetric_tiles(rows: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each row to every tile that includes its block.

    ``_side`` is 0 for diagonal tiles, negative for the low block and positive for the high block.
    """
    replicated_df = rows.select(
        "*",
        block_id_for_row(rows, n_blocks).alias("_own"),
        explode_block_ids(n_blocks).alias("_other"),
    )
    tile_id_expr = "greatest(_own, _other) * (greatest(_own, _other) + 1) div 2 + least(_own, _other)"
    return replicated_df.selectExpr(
        "*", f"{tile_id_expr} AS _tile", "_own - _other AS _side"
    ).drop("_own", "_other")


def _make_symmetric_tile_udf(
    compute: TileFunction, pa_schema: pa.Schema
) -> Callable[[pa.Table], pa.Table]:
    def process_tile(tile):
        sides = tile["_side"].to_numpy()
        low, high = (
            (tile.filter(sides < 0), tile.filter(sides > 0))
            if sides[0]
            else (tile, tile)
        )
        return (
            to_table(compute(low, high), pa_schema)
            if len(low) and len(high)
            else pa_schema.empty_table()
        )

    return process_tile


def _cogroup_rectangular_tiles(
    left: DataFrame,
    right: DataFrame,
    group: str | None,
    right_key: str,
    right_block_rows: int,
) -> PandasCogroupedOps:
    if group is None:
        group = "_group"
        left = left.withColumn(group, lit(0))
        right = right.withColumn(group, lit(0))
    block_counts_df = _count_large_group_blocks(
        left, group, CELL_BLOCK_ROWS, "_lefts"
    ).join(
        _count_large_group_blocks(right, group, right_block_rows, "_rights"),
        group,
        "full",
    )
    n_left_blocks = col("_lefts")
    n_right_blocks = col("_rights")
    replicated_dfs = [
        _join_block_counts(left, block_counts_df, group).withColumns(
            {
                "_i": block_id_for_key("id", n_left_blocks),
                "_j": explode_block_ids(n_right_blocks),
            }
        ),
        _join_block_counts(right, block_counts_df, group).withColumns(
            {
                "_i": explode_block_ids(n_left_blocks),
                "_j": block_id_for_key(right_key, n_right_blocks),
            }
        ),
    ]
    return cogroup_by_keys(*replicated_dfs, [group, "_i", "_j"])


def _count_large_group_blocks(
    rows: DataFrame, group: str, block_rows: int, count_col: str
) -> DataFrame:
    return (
        rows.groupBy(group)
        .agg(ceil(F.count("*") / block_rows).alias(count_col))
        .where(col(count_col) > 1)
    )


def _join_block_counts(
    rows: DataFrame, block_counts_df: DataFrame, group: str
) -> DataFrame:
    return join_lookup(rows, block_counts_df, group, "left").fillna(
        1, [name for name in block_counts_df.columns if name != group]
    )


def _split_by_group(
    table: pa.Table, group: str | None
) -> Iterator[tuple[Any, pa.Table]]:
    """Split a table by the values of the ``group`` column, preserving row order."""
    if not len(table):
        return
    if group is None:
        yield None, table
        return
    encoded = table[group].combine_chunks().dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    group_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for group_key, indices in zip(encoded.dictionary.to_pylist(), group_indices):
        yield group_key, table.take(indices)
