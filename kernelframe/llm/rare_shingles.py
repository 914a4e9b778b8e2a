"""Prefix filtering to split candidate groups of similar but non-matching texts, such as pages sharing a template.

Shingles are ordered globally, rarest first. The overlap of two sets is bounded by the number of shingles each
has from their first shared one onward, so a matching pair must share a shingle in their prefixes (Xiao, Wang,
Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). A page's unique shingles sort
before its template's, so a page with too many of them to meet the threshold has no candidates. The cost is
linear in the number of shingles, and there are no false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, explode_outer, expr, row_number

from kernelframe.llm import minhash
from kernelframe.llm.chunks import chunked_udf, lengths_to_offsets
from kernelframe.llm.components import connected_components, with_components
from kernelframe.llm.keys import KeyFilter, join_groups
from kernelframe.operators.sampling import take_ordered
from kernelframe.storage import materialize

# Number of most frequent shingles shipped with each task, which keeps most template shingles out of the shuffle.
COMMON_SHINGLES = 1 << 16


def regroup(threshold: float, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Regroup ``members`` so that every pair meeting the Jaccard ``threshold`` is in the same group.

    ``members`` has ``node, load``, and ``sets`` has each ``node`` with its shingles as ``payload``. The result has
    ``group, node, load, weight`` and excludes members that cannot match any other.
    """
    ratio = minhash.as_ratio(threshold)
    member_sets = KeyFilter.of(members, "node").narrow(sets, "node")
    all_shingles = member_sets.select(
        explode_outer(_apply_prefix_filter(np.zeros(0, np.int64), ratio)).alias(
            "shingle"
        )
    )
    shingle_counts = materialize(
        all_shingles.groupBy("shingle").count().filter("count > 1")
    )
    frequency_desc = desc("count"), desc("shingle")
    common_shingles = (
        take_ordered(shingle_counts, COMMON_SHINGLES, *frequency_desc)
        .toArrow()["shingle"]
        .to_numpy()
    )
    size = expr(f"length(payload) DIV {minhash.SHINGLE_BYTES} AS size")
    postings = member_sets.select(
        "node", size, _apply_prefix_filter(common_shingles, ratio).alias("shingles")
    ).selectExpr(
        "node",
        "size",
        "size - size(shingles) AS n_skipped",
        "explode_outer(shingles) AS shingle",
    )
    shared_postings = join_groups(
        postings, shingle_counts.hint("merge"), "shingle", "count", "node"
    )

    # The reach column is the size of the largest set that could still match using the shingles from this one onward.
    n_remaining = col("n_skipped") + row_number().over(
        Window.partitionBy("node").orderBy(*frequency_desc)
    )
    max_match_size = expr(
        f"n_left * {ratio.denominator + ratio.numerator}L DIV {ratio.numerator} - size"
    )
    prefixes = shared_postings.withColumn("n_left", n_remaining).filter(
        f"n_left * {ratio.denominator}L >= size * {ratio.numerator}"
    )
    prefixes = materialize(
        prefixes.select("shingle", "node", "size", max_match_size.alias("reach"))
    )

    # The smaller set of a matching pair always satisfies reach >= size.
    size_bounds = prefixes.groupBy("shingle").agg(
        expr("min(struct(size, node)) FILTER (WHERE reach >= size) AS smallest"),
        expr("max(reach) FILTER (WHERE reach >= size) AS farthest"),
        count("*").alias("count"),
    )
    size_bounds = materialize(size_bounds.filter("count > 1 AND farthest IS NOT NULL"))
    candidates = join_groups(
        prefixes, size_bounds.hint("merge"), "shingle", "count", "node"
    )
    edges = candidates.filter("reach >= smallest.size AND size <= farthest").selectExpr(
        "node", "smallest.node AS other"
    )
    weighted = members.join(
        prefixes.groupBy("node").agg(expr("max(reach / size) AS weight")), "node"
    )
    grouped = with_components(weighted, connected_components(edges, members.count()))
    return materialize(grouped.withColumnRenamed("component", "group"))


def _apply_prefix_filter(common_shingles: np.ndarray, ratio: Fraction) -> Column:
    """Decode ``payload`` into an array, dropping any ``common_shingles`` that fall outside the set's prefix."""

    def filter_shingles(payloads):
        sets = [np.frombuffer(data, np.int64) for data in payloads.to_pylist()]
        filtered_sets = []
        ranks = (
            pc.index_in(np.concatenate(sets), pa.array(common_shingles))
            .fill_null(len(common_shingles))
            .to_numpy()
        )
        for shingles, set_ranks in zip(
            sets, np.split(ranks, lengths_to_offsets(list(map(len, sets)))[1:-1])
        ):
            n_skipped = min(
                math.ceil(ratio * len(set_ranks)) - 1,
                np.count_nonzero(set_ranks < len(common_shingles)),
            )
            filtered_sets.append(shingles[np.argsort(set_ranks)[n_skipped:]])
        return pa.array(filtered_sets, pa.list_(pa.int64()))

    return chunked_udf(lambda: filter_shingles, "ARRAY<BIGINT>")("payload")
