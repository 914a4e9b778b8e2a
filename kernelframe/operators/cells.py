"""Operations on sparse matrices and weighted graphs, stored as ``row_id, col_id, value`` cells (COO format).

Cells with duplicate coordinates are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    sqrt,
    struct,
)

from kernelframe.functions.vectors import vector_sum
from kernelframe.operators.joins import Salting, join_row_and_col_ids
from kernelframe.storage import cached


def sum_duplicates(cells_df: DataFrame) -> DataFrame:
    """Sum duplicate cells, returning one per ``row_id, col_id``."""
    return cells_df.groupBy("row_id", "col_id").agg(F.sum("value").alias("value"))


def transpose_cells(cells_df: DataFrame) -> DataFrame:
    """Transpose the matrix by swapping row and column ids."""
    return cells_df.selectExpr("col_id AS row_id", "row_id AS col_id", "value")


def symmetrize_cells(cells_df: DataFrame) -> DataFrame:
    """Return the cells of ``S + Sᵀ`` in a single scan, without summing duplicates."""
    transposed_sql = "named_struct('row_id', col_id, 'col_id', row_id, 'value', value)"
    return cells_df.selectExpr(
        f"inline(array(struct(row_id, col_id, value), {transposed_sql}))"
    )


def row_sums(cells_df: DataFrame) -> DataFrame:
    """Return each row's number of populated columns and its sum as ``row_id, n_cols, row_sum``."""
    by_row = sum_duplicates(cells_df).groupBy("row_id")
    return by_row.agg(count("*").alias("n_cols"), F.sum("value").alias("row_sum"))


def degrees(cells_df: DataFrame) -> DataFrame:
    """Return the row sums as ``id, degree``, using a single shuffle."""
    return cells_df.groupBy(col("row_id").alias("id")).agg(
        F.sum("value").alias("degree")
    )


def assemble_rows(cells_df: DataFrame, segment_width: int | None = None) -> DataFrame:
    """Build one sparse vector per row as ``row_id, col_ids, vec``, in ascending column order.

    For rows too large for a single value, ``segment_width`` splits each into ranges of that many column
    ids, with one result row per ``row_id, segment``.
    """
    summed_df = sum_duplicates(cells_df)
    keys = ["row_id"]
    if segment_width:
        summed_df = summed_df.withColumn(
            "segment",
            expr(f"(col_id - pmod(col_id, {segment_width})) div {segment_width}"),
        )
        keys.append("segment")
    entries_df = summed_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("col_id", "value"))).alias("entries")
    )
    return entries_df.selectExpr(
        *keys, "entries.col_id AS col_ids", "entries.value AS vec"
    )


def normalize_symmetric(cells_df: DataFrame) -> DataFrame:
    """Symmetrize positive cells, then divide each by the square roots of its row and column degrees.

    The result is scale-invariant, so ``S + Sᵀ`` is not halved.
    """
    affinity_df = symmetrize_cells(cells_df)
    sqrt_degrees_df = degrees(affinity_df).select("id", sqrt("degree").alias("root"))
    joined_df = join_row_and_col_ids(
        sum_duplicates(affinity_df),
        sqrt_degrees_df,
        Salting.of(cells_df, "row_id", "col_id"),
    )
    return joined_df.selectExpr(
        "row_id", "col_id", "least(value / (row_root * col_root), 1D) AS value"
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix prepared for multiplication by dense rows, with salting for skewed column ids."""

    cells: DataFrame
    salting: Salting

    @classmethod
    def of(cls, cells_df: DataFrame) -> SparseMatrix:
        """Prepare cells for a single multiplication, summing duplicates first to reduce the join input."""
        return cls(sum_duplicates(cells_df), Salting.of(cells_df, "col_id"))

    @contextmanager
    def partitioned(self) -> Iterator[SparseMatrix]:
        """Yield a cached copy of the matrix, partitioned and sorted by its join keys.

        Repeated multiplications then shuffle and sort only the dense side.
        """
        salted_df = self.salting.scatter(self.cells, "col_id")
        join_keys = self.salting.join_keys("col_id")
        with cached(
            salted_df.repartition(*join_keys).sortWithinPartitions(*join_keys)
        ) as partitioned_df:
            # Materialize the cache, since Spark's planner only uses its partitioning once it is populated.
            partitioned_df.count()
            yield SparseMatrix(partitioned_df.hint("merge"), self.salting)

    def times(self, dense_df: DataFrame, width: int) -> DataFrame:
        """Multiply by dense rows whose ids match this matrix's column ids, returning dense rows.

        Cells whose column id is missing from ``dense_df`` are skipped.
        """
        joined_df = self.salting.join(
            self.cells, dense_df.selectExpr("id AS col_id", "vec"), "col_id"
        )
        return joined_df.groupBy(col("row_id").alias("id")).agg(
            vector_sum("vec", width, "value").alias("vec")
        )
