"""Column expressions over ``ARRAY<DOUBLE>`` vectors, which are passed by column name."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    raise_error,
    size,
    sqrt,
    when,
)


class Shape(NamedTuple):
    """The row count and vector length of a table."""

    n_rows: int
    width: int


def is_valid_vector(vector_col: str, width: int) -> Column:
    """Check whether a vector has exactly ``width`` finite, non-null elements. Never returns null."""
    vec = col(vector_col)
    # array_contains returns null if there is no match and the array has nulls, so this also rejects null elements.
    no_missing = ~array_contains(vec, math.nan)
    no_infinite = (array_min(vec) > -math.inf) & (array_max(vec) < math.inf)
    return coalesce((size(vec) == width) & no_missing & no_infinite, lit(False))


def is_finite(value_col: str) -> Column:
    """Check that a value is neither NaN nor infinite; returns null for null. Spark sorts NaN above infinity."""
    return F.abs(value_col) < math.inf


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two vectors."""
    return _sum_over_pairs("x * y", left, right)


def squared_norm(vector_col: str) -> Column:
    """Compute the squared L2 norm of a vector."""
    return expr(f"aggregate({vector_col}, 0D, (total, x) -> total + x * x)")


def squared_distance(left: str, right: str) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return _sum_over_pairs("(x - y) * (x - y)", left, right)


def rbf(left: str, right: str, gamma: float) -> Column:
    """Compute the RBF kernel of two vectors."""
    return exp(-gamma * squared_distance(left, right))


def element_sum(vector_col: str) -> Column:
    """Sum the elements of a vector."""
    return expr(f"aggregate({vector_col}, 0D, (total, x) -> total + x)")


def inverse_sqrt(value: Column) -> Column:
    """Return ``1/sqrt(value)`` for positive values, and null otherwise."""
    return when(value > 0, 1 / sqrt(value))


def vector_sum(vector_col: str, width: int, weight_col: str | None = None) -> Column:
    """Aggregate a group's vectors into their element-wise, optionally weighted sum."""
    factor = f"{weight_col} * " if weight_col else ""
    sums = ", ".join(f"sum({factor}{vector_col}[{pos}])" for pos in range(width))
    return expr(f"CAST(array({sums}) AS ARRAY<DOUBLE>)")


def uniform_draw(key: str, seed: int) -> Column:
    """Generate a uniform value in (0, 1) by hashing the key, so it is deterministic across task retries."""
    return expr(_hashed_uniform(seed, key))


def gaussian_vector(key: str, width: int, seed: int, scale: float = 1.0) -> Column:
    """Generate a vector of independent normal samples determined only by the seed and key (Box-Muller)."""
    radius = _hashed_uniform(seed, key, "pos", "0")
    angle = _hashed_uniform(seed, key, "pos", "1")
    sample_expr = f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})"
    return expr(
        f"transform(sequence(0, {width - 1}), pos -> {float(scale)!r}D * {sample_expr})"
    )


def assert_vector_width(vector_col: str, width: int) -> Column:
    """Return the vector unchanged, failing the query if it is null or its length is not ``width``."""
    error = raise_error(lit(f"{vector_col} must have {width} elements"))
    return when(size(vector_col) == width, col(vector_col)).otherwise(error)


def get_vector_width(df: DataFrame, vector_col: str = "vec") -> int:
    """Return the vector length of the first row, or 0 for an empty DataFrame."""
    row = df.select(size(vector_col)).first()
    return row[0] if row else 0


def get_shape(df: DataFrame) -> Shape:
    """Compute the row count and vector width in one pass."""
    n_rows, width = df.agg(count("*"), F.max(size("vec"))).first()
    return Shape(n_rows, width or 0)


def _hashed_uniform(seed: int, *values: str) -> str:
    return f"((shiftrightunsigned(xxhash64({seed}L, {', '.join(values)}), 12) + 0.5D) / {2**52}D)"


def _sum_over_pairs(term: str, left: str, right: str) -> Column:
    """Sum the SQL expression ``term`` over corresponding elements ``x`` and ``y``, failing if the lengths differ."""
    sum_expr = f"aggregate(zip_with({left}, {right}, (x, y) -> {term}), 0D, (total, x) -> total + x)"
    return expr(
        f"if(size({left}) = size({right}), {sum_expr}, raise_error('{left} and {right} differ in length'))"
    )
