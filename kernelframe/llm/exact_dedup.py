"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are grouped by length, then by prefix hash. Only texts that collide on both are normalized and
hashed in full. The rest are known to be unique, and go from the scan to the output without a shuffle.

Texts are equal if they are identical after lowercasing A-Z. Null text is treated as the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from kernelframe.llm.columns import ascii_lower, text_or_empty
from kernelframe.llm.keys import KeyFilter, join_groups
from kernelframe.storage import materialize

PREFIX_CHARS = 256


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 hex digest of the normalized text."""
    return sha2(ascii_lower(text_or_empty(text)), 256)


def mark_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Add ``keep_id`` (the largest id among equal texts), ``group_size`` and ``kept`` to each document.

    ``kept`` is true if the row's id equals ``keep_id``, so duplicate rows share the flag and all count towards
    ``group_size``. Null ids sort lowest.
    """
    unique, candidates = _split_unique_and_candidates(docs, prefix_chars)
    singletons = unique.select(
        "row", col("doc_id").alias("keep_id"), lit(1).cast("long").alias("group_size")
    )
    marked = singletons.unionByName(candidates.select(*singletons.columns))
    row = (
        col("row")
        .withField("keep_id", col("keep_id"))
        .withField("group_size", col("group_size"))
    )
    row = row.withField("kept", col("row.doc_id").eqNullSafe(col("keep_id")))
    return marked.select(row.alias("row")).select("row.*")


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep the row with the largest id for each distinct text, breaking ties arbitrarily."""
    unique, candidates = _split_unique_and_candidates(docs, prefix_chars)
    deduplicated = candidates.filter("doc_id <=> keep_id").dropDuplicates(["digest"])
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _split_unique_and_candidates(
    docs: DataFrame, prefix_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows proven unique by length and prefix, and candidates with ``digest, keep_id, group_size``."""
    text = text_or_empty()
    rows = docs.select(
        struct("*").alias("row"),
        "doc_id",
        octet_length(text).alias("length"),
        xxhash64(ascii_lower(substring(text, 1, prefix_chars))).alias("prefix"),
    )
    blocking_keys = materialize(rows.select("length", "prefix"))
    same_length = _build_duplicate_key_filter(blocking_keys, "length").narrow(
        blocking_keys, "length"
    )
    candidates, unique = _build_duplicate_key_filter(
        same_length, "length", "prefix"
    ).split(rows, "length", "prefix")

    hashed = candidates.select(
        "row", "doc_id", unhex(text_digest("row.text")).alias("digest")
    )
    groups = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return unique, join_groups(
        hashed, materialize(groups), "digest", "group_size", by="doc_id", how="left"
    )


def _build_duplicate_key_filter(df: DataFrame, *key_cols: str) -> KeyFilter:
    """Build a filter of the keys that occur in more than one row."""
    return KeyFilter.of(df.groupBy(*key_cols).count().filter("count > 1"), *key_cols)
