"""Cross-document line deduplication using only DataFrame operations.

Duplicate detection shuffles only line hashes. These are range-partitioned and sorted by document and position,
so the first row for each key identifies the document that keeps the line. The result is a compressed bitmap
for each document with lines to drop, which is applied to the text in a separate step.

Texts are split on line feeds, and a null or empty text counts as one empty line. The deduplication key is the
line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    first,
    flatten,
    getbit,
    lag,
    length,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from kernelframe.llm.columns import ascii_lower, doc_key, text_or_empty
from kernelframe.llm.keys import (
    MIN_ROWS_PER_SALT,
    WORD_BITS,
    KeyFilter,
    bit_mask,
    word_index,
)
from kernelframe.operators.joins import Salting
from kernelframe.storage import materialize

ALL_KEPT = -1


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``doc, n_dropped, keep`` and the input row count ``n_rows`` for each document with lines to drop.

    If a key has at least ``min_chars`` code points and occurs under at least ``min_docs`` ids, all occurrences
    under the largest id are kept and the rest are dropped. Rows sharing an id count as one document, and a
    null id sorts lowest. ``keep`` maps word index ``w`` to the bits for lines ``64*w`` to ``64*w + 63``, and
    omits words in which every line is kept.
    """
    # Compute the key in a separate select from the explode to avoid rehashing the full text for every line.
    lines = docs.select(doc_key(), "text").select("doc", posexplode(_lines("text")))
    stripped = btrim("col", lit(string.whitespace))
    keyed = lines.filter(length(stripped) >= min_chars).select(
        "doc", "pos", ascii_lower(stripped).alias("key")
    )
    line_hash = substring(unhex(sha2("key", 256)), 1, 16)
    occurrences = materialize(
        keyed.select(line_hash.alias("hash"), "doc.*", "pos")
    ).withColumn("n_rows", lit(1))

    duplicates = _with_line_stats(occurrences).filter(
        (col("n_docs") >= min_docs) & ~expr("doc_id <=> owner")
    )
    bitmap_words = duplicates.groupBy(
        struct("doc_id", "text_hash").alias("doc"), word_index(col("pos")).alias("word")
    )
    bitmap_words = bitmap_words.agg(
        bit_or(bit_mask(col("pos"))).alias("dropped"),
        F.sum("n_rows").alias("in_all_rows"),
    )
    return bitmap_words.groupBy("doc").agg(
        F.sum(bit_count("dropped")).alias("n_dropped"),
        map_from_entries(
            sort_array(collect_list(struct("word", bitwise_not("dropped"))))
        ).alias("keep"),
        expr("max(in_all_rows DIV bit_count(dropped)) AS n_rows"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of ``text`` by bitmap, adding ``n_lines`` (the original line count) and ``n_dropped``.

    Documents that have no bitmap or are heavily duplicated are not shuffled. The rest are joined without a sort.
    """
    bitmaps = materialize(bitmaps)
    candidates, unmatched = KeyFilter.of(bitmaps, "doc").split(
        docs.select(struct("*").alias("row"), doc_key()), "doc"
    )
    joined = _join_bitmaps(candidates, bitmaps).unionByName(
        unmatched, allowMissingColumns=True
    )
    lines = _lines("row.text")
    text = when(col("keep").isNull(), text_or_empty("row.text")).otherwise(
        _kept_text(lines, col("keep"))
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", size(lines).cast("long"))
    )
    row = row.withField("n_dropped", coalesce("n_dropped", lit(0)))
    return joined.select(row.alias("row")).select("row.*")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Deduplicate lines across documents using :func:`build_keep_bitmaps` and :func:`apply_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def _lines(text_col: str) -> Column:
    return split(text_or_empty(text_col), "\n")


def _join_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Left join documents to their bitmaps, handling skewed keys.

    A salt derived from row content cannot spread identical rows across partitions. Documents with more rows than
    the per-task average therefore use a broadcast join; there are fewer such documents than tasks.
    """
    hot_keys = Salting.from_counts(
        bitmaps.select("doc", "n_rows"), MIN_ROWS_PER_SALT
    ).salts
    if hot_keys is None:
        return docs.join(bitmaps.hint("shuffle_hash"), "doc", "left")
    hot_bitmaps = broadcast(
        bitmaps.join(broadcast(hot_keys), expr("doc = _key"), "semi")
    )
    cold_docs = docs.join(hot_bitmaps, "doc", "anti").join(
        bitmaps.hint("shuffle_hash"), "doc", "left"
    )
    return cold_docs.unionByName(docs.join(hot_bitmaps, "doc"))


def _with_line_stats(occurrences: DataFrame) -> DataFrame:
    """Add each key's ``owner`` (largest document id) and ``n_docs`` (distinct id count) to its occurrences.

    For hot keys, duplicate rows are collapsed into counts and salted by document id, and the statistics from
    the first row of each salt bucket are then merged. There are fewer hot keys than tasks, which bounds the
    size of the broadcast statistics.
    """
    salting = Salting.of(occurrences, "hash", min_rows=MIN_ROWS_PER_SALT)
    partition_keys = salting.join_keys("hash")
    window = Window.partitionBy(*partition_keys).orderBy(desc("doc_id"), "pos")

    def add_window_stats(df):
        partitioned = salting.scatter(df, "hash", by="doc_id").repartitionByRange(
            *partition_keys
        )
        is_first = row_number().over(window) == 1
        partitioned = partitioned.sortWithinPartitions(
            *partition_keys, desc("doc_id"), "pos"
        ).withColumns(
            {
                "is_first": is_first,
                "is_new_doc": is_first
                | ~lag("doc_id").over(window).eqNullSafe(col("doc_id")),
                "owner": first("doc_id").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
        return partitioned.withColumn(
            "n_docs", count_if("is_new_doc").over(Window.partitionBy(*partition_keys))
        )

    if salting.salts is None:
        return add_window_stats(occurrences)
    cold_rows, hot_rows = (
        occurrences.join(broadcast(salting.salts), expr("hash = _key"), how)
        for how in ("anti", "semi")
    )
    hot_rows = hot_rows.groupBy("hash", "doc_id", "text_hash", "pos").agg(
        F.sum("n_rows").alias("n_rows")
    )
    partial_stats = add_window_stats(hot_rows).filter("is_first").groupBy("hash")
    hot_key_stats = partial_stats.agg(
        F.max("owner").alias("owner"), F.sum("n_docs").alias("n_docs")
    )
    hot_with_stats = hot_rows.join(broadcast(hot_key_stats), "hash")
    return (
        add_window_stats(cold_rows)
        .select(*hot_with_stats.columns)
        .union(hot_with_stats)
    )


def _kept_text(lines: Column, bitmap: Column) -> Column:
    """Concatenate the lines whose bits are set. Single-element arrays make Spark evaluate each value only once."""

    def filter_block(all_lines, word_idx):
        bits = coalesce(try_element_at(bitmap, word_idx), lit(ALL_KEPT))
        block = F.slice(all_lines, word_idx * WORD_BITS + 1, WORD_BITS)
        return transform(
            array(bits), lambda mask: F.filter(block, lambda _, i: getbit(mask, i) == 1)
        )[0]

    def filter_lines(all_lines):
        word_indices = sequence(lit(0), word_index(size(all_lines) - 1))
        return flatten(
            transform(word_indices, lambda word_idx: filter_block(all_lines, word_idx))
        )

    return array_join(transform(array(lines), filter_lines)[0], "\n")
