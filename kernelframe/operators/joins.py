"""Joins and per-key aggregations that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kernelframe.functions.batches import collect_if_small, max_local_rows
from kernelframe.session import ample_tasks
from kernelframe.storage import checkpoint

ROWS_PER_SALT = 50_000
PROBE_FRACTION = 0.01
MAX_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class Salting:
    """Salts the hot keys of a fact table to spread them over several tasks in a lookup join.

    A key is hot if its row count exceeds both the average rows per task and ``min_rows``. There are
    therefore fewer hot keys than tasks, which bounds the size of ``salts``, the broadcast table of
    hot keys and their salt bucket counts. ``salts`` is ``None`` when no key is hot.
    """

    salts: DataFrame | None

    @classmethod
    def of(
        cls,
        facts: DataFrame,
        *keys: str,
        min_rows: int | None = None,
        max_per_key: float = math.inf,
    ) -> Salting:
        """Detect hot keys by sampling one or more key columns of the same type.

        ``max_per_key`` is a known upper bound on rows per key. Sampling is skipped if it rules out hot keys.
        """
        if max_per_key <= (min_rows or ROWS_PER_SALT):
            return cls(None)
        sampled_keys = facts.sample(PROBE_FRACTION, seed=0).select(
            explode(array(*keys)).alias("key")
        )
        return cls.from_counts(
            sampled_keys.groupBy("key").agg(count("*") / PROBE_FRACTION), min_rows
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, min_rows: int | None = None) -> Salting:
        """Detect hot keys from a two-column DataFrame of keys and row counts."""
        counts = counts.toDF("_key", "_rows")
        rows_per_task = counts.agg(F.sum("_rows")).scalar() / ample_tasks(
            counts.sparkSession
        )
        n_salts = ceil(
            col("_rows") / greatest(rows_per_task, lit(min_rows or ROWS_PER_SALT))
        ).cast("int")
        hot_keys_df = checkpoint(
            counts.select("_key", n_salts.alias("_salts"))
            .filter("_salts > 1")
            .repartition(1)
        )
        return cls(None if hot_keys_df.isEmpty() else hot_keys_df)

    def hot_keys(self) -> list:
        """Return the non-null hot keys."""
        return (
            []
            if self.salts is None
            else self.salts.toArrow()["_key"].drop_null().to_pylist()
        )

    def join_keys(self, key: str) -> list[str]:
        """Return the join key columns, including ``_salt`` if any key is hot."""
        return [key] if self.salts is None else [key, "_salt"]

    def scatter(self, facts: DataFrame, key: str, by: str | None = None) -> DataFrame:
        """Salt each row by hashing ``by`` (default: all columns), so salts are deterministic across task retries."""
        if self.salts is None or "_salt" in facts.columns:
            return facts
        salt = pmod(xxhash64(*([by] if by else facts.columns)), "_salts").cast("int")
        return self._with_counts(facts, key).withColumn("_salt", salt).drop("_salts")

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        by: str | None = None,
    ) -> DataFrame:
        """Inner or left join to a lookup table with unique keys, replicating its hot-key rows once per salt."""
        if self.salts is not None:
            salts = explode(sequence(lit(0), col("_salts") - 1))
            lookup = (
                self._with_counts(lookup, key).withColumn("_salt", salts).drop("_salts")
            )
        return (
            self.scatter(facts, key, by)
            .join(lookup, self.join_keys(key), how)
            .drop("_salt")
        )

    def _with_counts(self, df: DataFrame, key: str) -> DataFrame:
        joined = df.join(
            broadcast(self.salts), col(key).eqNullSafe(col("_key")), "left"
        )
        return joined.drop("_key").fillna({"_salts": 1})


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner", width: int = 0
) -> DataFrame:
    """Join a lookup table with unique keys, using a broadcast join if it is small and a salted join otherwise.

    ``width`` is the length of the vector in ``lookup``, if it has one.
    """
    local_lookup = collect_if_small(
        lookup, min(MAX_BROADCAST_ROWS, max_local_rows(width))
    )
    if local_lookup is None:
        return Salting.of(facts, key).join(facts, lookup, key, how)
    return facts.join(
        broadcast(facts.sparkSession.createDataFrame(local_lookup, lookup.schema)),
        key,
        how,
    )


def join_pairs(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Deduplicate the ``row_id, col_id`` pairs and inner join ``rows`` on each id.

    A column ``c`` of ``rows`` appears as ``row_c`` and ``col_c``.
    """
    pairs = pairs.select("row_id", "col_id")
    return join_row_and_col_ids(
        pairs.distinct(), rows, Salting.of(pairs, "row_id", "col_id")
    )


def join_row_and_col_ids(
    cells: DataFrame, rows: DataFrame, salting: Salting
) -> DataFrame:
    """Join ``rows`` on each cell's row id and column id, prefixing its columns with ``row_`` and ``col_``."""
    for prefix in ("row", "col"):
        cells = salting.join(
            cells,
            rows.toDF(*(f"{prefix}_{name}" for name in rows.columns)),
            f"{prefix}_id",
        )
    return cells.select("row_id", "col_id", *cells.drop("row_id", "col_id").columns)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the SQL expressions in ``order`` with nulls first.

    Using an aggregate instead of a window reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*map(expr, order)))
    return rows.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")
