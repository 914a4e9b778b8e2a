"""Document column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, or an empty string if it is null."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses the equivalent but much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def doc_key() -> Column:
    """Build the ``doc`` column, the key for joining results back to their documents.

    It is never null, and it distinguishes different texts that share an id.
    """
    return struct(
        "doc_id", xxhash64(coalesce("text", lit(""))).alias("text_hash")
    ).alias("doc")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array less than ``value`` using binary search. A null value gives 0."""

    def search_step(count, power):
        candidate = count + call_function("shiftleft", lit(1), power)
        return when(
            try_element_at(sorted_array, candidate) < value, candidate
        ).otherwise(count)

    return aggregate(
        sequence(log2(size(sorted_array) + 1).cast("int"), lit(0), lit(-1)),
        lit(0),
        search_step,
    )
