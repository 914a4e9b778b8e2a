"""Helpers for joining results back to rows without shuffling unmatched rows or causing skew on hot keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from kernelframe.operators.joins import Salting
from kernelframe.storage import materialize

WORD_BITS = 64
FILTER_BITS_SETTING = "spark.kernelframe.keyFilterBits"
FILTER_BITS = 1 << 26
# Rows may contain full texts, so even keys with a few hundred rows are worth salting.
MIN_ROWS_PER_SALT = 100
REPEAT_BLOCK = 1 << 16


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), (position % WORD_BITS).cast("int")
    )


def word_index(position: Column) -> Column:
    """Return the index of the 64-bit word containing bit ``position``."""
    return shiftright(position, 6)


@dataclass(frozen=True)
class KeyFilter:
    """A hashed bitmap for testing key membership, with possible false positives but no false negatives.

    The bitmap is a table of at most ``n_bits / 64`` words regardless of the number of keys, so it can be broadcast.
    A saturated filter passes more rows to the exact check downstream, which is slower but does not affect results.
    """

    words: DataFrame
    n_bits: int

    @classmethod
    def of(cls, df: DataFrame, *key: str) -> KeyFilter:
        """Build a filter from the keys in ``df``. ``spark.kernelframe.keyFilterBits`` sets its size."""
        n_bits = int(df.sparkSession.conf.get(FILTER_BITS_SETTING, str(FILTER_BITS)))
        bit = pmod(xxhash64(*key), lit(n_bits))
        words = df.groupBy(word_index(bit).alias("_word")).agg(
            bit_or(bit_mask(bit)).alias("_mask")
        )
        return cls(materialize(words.repartition(1)), n_bits)

    def split(self, df: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the set and rows whose key is definitely not."""
        bit = col("_bit")
        hashed = df.withColumn("_bit", pmod(xxhash64(*key), lit(self.n_bits)))
        joined = hashed.join(
            broadcast(self.words), word_index(bit) == col("_word"), "left"
        )
        is_set = coalesce("_mask", lit(0)).bitwiseAND(bit_mask(bit)) != 0
        return joined.filter(is_set).select(*df.columns), joined.filter(~is_set).select(
            *df.columns
        )

    def narrow(self, df: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return self.split(df, *key)[0]


def join_groups(
    members: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``members`` to ``groups`` on ``key``, salting groups with a large ``size`` on the member column ``by``."""
    return Salting.from_counts(groups.select(key, size), MIN_ROWS_PER_SALT).join(
        members, groups, key, how, by
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    last_index = col(count_col) - 1
    blocks = df.withColumn(
        "_first", explode(sequence(lit(0), last_index, lit(REPEAT_BLOCK)))
    )
    copy_indices = sequence(
        "_first", least(col("_first") + REPEAT_BLOCK - 1, last_index)
    )
    return blocks.withColumn("_copy", explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )
