"""Best-fit packing of documents into training sequences, placing related documents in separate sequences.

Only documents longer than a sequence are split, into full-length pieces and a remainder (Ding et al.,
"Fewer Truncations Improve Language Modeling", 2024). Pieces are hash-partitioned into shards of a few
thousand, so each shard is a representative sample of sources and clusters regardless of skew. Shards are
packed independently. Only sizes and ids are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kernelframe.functions.batches import arrow_schema, extend_schema, to_table
from kernelframe.functions.runtime import freeze_worker_gc
from kernelframe.session import task_slots
from kernelframe.storage import materialize

BINS_PER_SHARD = 1 << 24
# Identical rows would hash to the same shard, so they are salted in batches of this size.
COPIES_PER_LOT = 16
# Weights of an item's conflicts relative to its size. The best one depends on the skew, so all are tried.
CONFLICT_WEIGHTS = (0.0, 0.1, 0.3, 1.0)
# Derived quotas start at QUOTA_SLACK times a source's mean items per bin, and may use up to QUOTA_COST times
# the number of bins needed without quotas.
QUOTA_SLACK = 1.5
QUOTA_COST = 1.02
PIECE_COLUMNS = ("doc_id", "source", "cluster", "token_start", "n_tokens")

# (size, source, cluster)
Item = tuple[int, Hashable, Hashable]
# Maximum number of items per bin for each source.
Quotas = Mapping[Hashable, int]


class Bin(NamedTuple):
    """An open sequence. Its bitmaps mark the sources that have reached their quota and the clusters it contains."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def build_packing_orders(
    items: list[Item], capacity: int, quotas: Quotas
) -> list[np.ndarray]:
    """Return candidate orderings by descending size, prioritizing items whose source or cluster needs many bins.

    If packed last, small items that conflict with each other would each open a new bin (Muritiba et al.,
    "Algorithms for the Bin Packing Problem with Conflicts", 2010).
    """
    sizes, sources, clusters = zip(*items)
    source_counts, cluster_counts = (
        Counter(label for label in labels if label is not None)
        for labels in (sources, clusters)
    )
    bins_needed = np.array(
        [
            max(source_counts[source] / quotas[source], cluster_counts[cluster])
            for _, source, cluster in items
        ]
    )
    relative_sizes = np.array(sizes) / capacity
    conflict_scores = bins_needed / max(1, relative_sizes.sum())
    return [
        np.argsort(-relative_sizes - weight * conflict_scores, kind="stable")
        for weight in CONFLICT_WEIGHTS
    ]


def best_fit(
    items: Iterable[Item], capacity: int, quotas: Quotas
) -> Iterator[tuple[int, int]]:
    """Yield each item's bin number and its offset within that bin.

    Open bins are sorted by remaining capacity. The search starts at the first with enough room and skips
    conflicting bins, so each item goes to the tightest compatible bin. Ties go to the oldest bin.
    """
    open_bins: list[Bin] = []
    source_bits = {None: 0}
    cluster_bits = {None: 0}
    quota_usage = Counter()
    n_bins = 0
    for size, source, cluster in items:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            target_bin = open_bins[i]
            if not (
                target_bin.sources & source_bit or target_bin.clusters & cluster_bit
            ):
                del open_bins[i]
                break
        else:
            target_bin = Bin(capacity, n_bins)
            n_bins = n_bins + 1
        yield target_bin.number, capacity - target_bin.residual
        quota_usage[target_bin.number, source] += 1
        full_sources = (
            target_bin.sources | source_bit
            if quota_usage[target_bin.number, source] == quotas[source]
            else target_bin.sources
        )
        insort(
            open_bins,
            Bin(
                target_bin.residual - size,
                target_bin.number,
                full_sources,
                target_bin.clusters | cluster_bit,
            ),
        )


def pack_with_fewest_bins(
    items: list[Item], capacity: int, quotas: Quotas
) -> np.ndarray:
    """Return each item's bin and offset, using the first ordering for which :func:`best_fit` needs the fewest bins."""

    def pack_in_order(order):
        return np.array(list(best_fit((items[i] for i in order), capacity, quotas)))[
            np.argsort(order)
        ]

    return min(
        map(pack_in_order, build_packing_orders(items, capacity, quotas)),
        key=_count_bins,
    )


def pack_with_quotas(
    items: list[Item], capacity: int, per_source: int | None
) -> tuple[np.ndarray, Quotas]:
    """Return each item's bin and offset, along with the source quotas applied.

    Without ``per_source``, each source's quota is proportional to its item count, starting slightly above its
    mean items per bin. Quotas are doubled until the packing needs almost no more bins than it would without them.
    """
    source_counts = Counter(source for _, source, _ in items)
    if per_source:
        quotas = dict.fromkeys(source_counts, per_source)
        return pack_with_fewest_bins(items, capacity, quotas), quotas
    baseline_bins, slack = (
        _count_bins(pack_with_fewest_bins(items, capacity, source_counts)),
        QUOTA_SLACK,
    )
    while True:
        quotas = {
            source: min(count, math.ceil(slack * count / baseline_bins))
            for source, count in source_counts.items()
        }
        if (
            _count_bins(placements := pack_with_fewest_bins(items, capacity, quotas))
            <= QUOTA_COST * baseline_bins
        ):
            return placements, quotas
        slack *= 2


def _count_bins(places: np.ndarray) -> int:
    return places[:, 0].max() + 1


def pack(
    docs: DataFrame,
    n_tokens: Column,
    source: Column,
    cluster: Column,
    capacity: int = 2048,
    per_source: int | None = None,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack every token of every document into sequences of at most ``capacity`` tokens.

    A sequence holds at most one piece per duplicate cluster and ``per_source`` pieces per source. By default,
    each source's quota is proportional to its share of the pieces. Null sources and clusters never conflict.
    The result has one row per piece: ``doc_id, source, cluster``, the document span ``token_start, n_tokens``,
    the placement ``bin_id, bin_offset`` and the source's ``quota`` in that bin. Bin ids are not
    consecutive. A null or non-positive token count produces one empty piece.
    Duplicate rows are each packed, and the result does not depend on the input's order or partitioning.
    """
    limits = [
        limit for limit in (capacity, per_source, shard_pieces) if limit is not None
    ]
    if min(limits) < 1 or shard_pieces * COPIES_PER_LOT > BINS_PER_SHARD:
        raise ValueError(
            "capacity, per_source and shard_pieces must be positive, and shard_pieces at most 2**20"
        )
    size = greatest(n_tokens.cast("long"), lit(0))
    doc_sizes = docs.select(
        "doc_id", source.alias("source"), cluster.alias("cluster"), size.alias("size")
    )
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    pieces = doc_sizes.withColumn("token_start", explode(starts))
    pieces = pieces.withColumn(
        "n_tokens", least(col("size") - col("token_start"), lit(capacity))
    )
    piece_counts = materialize(pieces.groupBy(*PIECE_COLUMNS).count())
    n_shards = math.ceil(
        (piece_counts.agg(F.sum("count")).first()[0] or 1) / shard_pieces
    )

    salted = piece_counts.withColumn(
        "lot", explode(sequence(lit(0), col("count") - 1, lit(COPIES_PER_LOT)))
    )
    sharded = salted.select(
        *PIECE_COLUMNS,
        least(col("count") - col("lot"), lit(COPIES_PER_LOT)).alias("copies"),
        xxhash64(*PIECE_COLUMNS, "lot").alias("hash"),
    ).withColumn("shard", pmod("hash", lit(n_shards)))

    def pack_shard(shard: pa.Table) -> pa.Table:
        freeze_worker_gc()
        shard = shard.sort_by("hash")
        shard = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
        items = list(
            zip(
                *(shard[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
            )
        )
        placements, quotas = pack_with_quotas(items, capacity, per_source)
        bin_ids = shard["shard"].to_numpy() * BINS_PER_SHARD + placements[:, 0]
        placement_columns = (
            bin_ids,
            placements[:, 1],
            [quotas[source] for _, source, _ in items],
        )
        return to_table(
            [*shard.select(PIECE_COLUMNS).columns, *placement_columns], pa_schema
        )

    schema = extend_schema(
        sharded, PIECE_COLUMNS, "bin_id BIGINT, bin_offset BIGINT, quota BIGINT"
    )
    pa_schema = arrow_schema(schema)
    n_partitions = min(n_shards, task_slots(docs.sparkSession))
    return (
        sharded.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
