"""Test sequence packing against a brute-force best-fit reference, and its invariants on full tables."""

import random
import string
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, pmod
from tokenizers import Tokenizer

from kernelframe.llm import packing, queries
from kernelframe.llm.packing import (
    BINS_PER_SHARD,
    best_fit,
    pack_with_fewest_bins,
    pack,
)
from tests.llm import corpus

LABEL_STRATEGY = st.none() | st.integers(0, 4)


def assert_valid_packing(pieces, capacity):
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert (
            piece.bin_offset
            == sum(previous.n_tokens for previous in bins[piece.bin_id])
            <= capacity - piece.n_tokens
        )
        bins[piece.bin_id].append(piece)
    source_counts, cluster_counts = (
        Counter((piece.bin_id, piece[name]) for piece in pieces)
        for name in ("source", "cluster")
    )
    assert all(
        piece.source is None or source_counts[piece.bin_id, piece.source] <= piece.quota
        for piece in pieces
    )
    assert all(
        piece.cluster is None or cluster_counts[piece.bin_id, piece.cluster] == 1
        for piece in pieces
    )


def bin_utilization(pieces, capacity):
    return (
        sum(piece.n_tokens for piece in pieces)
        / capacity
        / len({piece.bin_id for piece in pieces})
    )


def brute_force_packing(items, capacity, quotas):
    """Return each item's best-fit ``(bin_id, offset)`` by checking every bin."""
    bins, placements = [], []
    for size, source, cluster in items:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + size <= capacity
            and (
                source is None
                or sum(item[1] == source for item in bin_items) < quotas[source]
            )
            and (cluster is None or all(item[2] != cluster for item in bin_items))
        ]
        used, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        placements.append((bin_id, -used))
    return placements


@given(
    items=st.lists(
        st.tuples(st.integers(0, 10), LABEL_STRATEGY, LABEL_STRATEGY), max_size=40
    ),
    per_source=st.integers(1, 2),
)
def test_best_fit_selects_fullest_compatible_bin(items, per_source):
    quotas = defaultdict(lambda: per_source, {0: 3})
    assert list(best_fit(items, 10, quotas)) == brute_force_packing(items, 10, quotas)


def test_query_matches_brute_force_packing(spark, tmp_path):
    sizes = random.Random(0).sample(range(5, 2000), 80)
    rows = [
        (n, f" {word}" * size)
        for n, (size, word) in enumerate(zip(sizes, cycle(string.ascii_lowercase)))
    ]
    pieces = queries.packed_sequences(spark, corpus.write(tmp_path, rows)).collect()
    items = [(p.n_tokens, p.source, p.cluster) for p in pieces]
    quotas = {p.source: p.quota for p in pieces}
    assert (
        sorted(item[0] for item in items) == sorted(sizes)
        and len({item[2] for item in items}) == 26
    )
    orders = packing.build_packing_orders(items, 2048, quotas)
    candidates = [
        dict(zip(order, brute_force_packing([items[i] for i in order], 2048, quotas)))
        for order in orders
    ]
    expected = min(candidates, key=lambda placements: max(placements.values())[0])
    assert {
        i: (piece.bin_id, piece.bin_offset) for i, piece in enumerate(pieces)
    } == expected


@pytest.mark.parametrize("n_sources", [1, 3])
@pytest.mark.parametrize("size", ["100", "if(id % 2 = 0, 2048, 10)"])
def test_few_sources_reach_high_utilization_within_quotas(spark, n_sources, size):
    docs = spark.range(3000).withColumn("doc_id", col("id"))
    doc_id = col("id")
    pieces = pack(docs, expr(size), doc_id % n_sources, doc_id).collect()
    assert_valid_packing(pieces, 2048)
    assert bin_utilization(pieces, 2048) >= 0.95
    assert (size, n_sources) != ("100", 3) or {piece.quota for piece in pieces} == {10}


def test_separates_near_duplicates_by_shingles_or_cluster_column(spark):
    texts = [
        corpus.replace_words(corpus.generate_text(n // 2, 100), *[99] * (n % 2))
        for n in range(60)
    ]
    docs = corpus.make_documents_df(spark, enumerate(texts)).withColumn(
        "pair", expr("doc_id DIV 2")
    )
    by_shingles, by_column = (
        queries.pack_sequences(docs, None, *options).collect()
        for options in ((), (2, "pair"))
    )
    assert len({piece.cluster for piece in by_shingles}) <= 32 and {
        piece.quota for piece in by_column
    } == {2}
    for pieces in (by_shingles, by_column):
        assert_valid_packing(pieces, 2048)
        assert len({(piece.bin_id, piece.doc_id // 2) for piece in pieces}) == 60


def test_selects_packing_order_with_fewest_bins(monkeypatch):
    rng = random.Random(0)
    items = [
        (min(2048, int(rng.lognormvariate(6.6, 1))), n % 19 if n % 3 else "hot", n)
        for n in range(2000)
    ]

    def count_bins():
        return (
            pack_with_fewest_bins(items, 2048, defaultdict(lambda: 1))[:, 0].max() + 1
        )

    n_bins, n_bins_by_order = count_bins(), []
    for weight in packing.CONFLICT_WEIGHTS:
        monkeypatch.setattr(packing, "CONFLICT_WEIGHTS", [weight])
        n_bins_by_order.append(count_bins())
    assert n_bins == min(n_bins_by_order) < n_bins_by_order[0]
    assert sum(size for size, *_ in items) >= 0.99 * 2048 * n_bins


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, odd_folder):
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(queries.BPE_FILE)))
    sizes = [
        (doc_id, len(tokenizer.encode(text or "")))
        for doc_id, text, _ in corpus.make_edge_case_rows()
    ]
    expected = [
        (doc_id, start, min(2048, size - start))
        for doc_id, size in sizes
        for start in range(0, size or 1, 2048)
    ]
    pieces = queries.packed_sequences(spark, odd_folder).collect()
    assert Counter(
        (piece.doc_id, piece.token_start, piece.n_tokens) for piece in pieces
    ) == Counter(expected)
    assert_valid_packing(pieces, 2048)


def test_skewed_source_and_cluster_reach_high_utilization_regardless_of_partitioning(
    spark,
):
    docs = corpus.make_documents_df(spark, [(n, "") for n in range(3000)])
    doc_id = col("doc_id")
    columns = (
        pmod(F.hash(doc_id), lit(90)),
        greatest(doc_id % 30, lit(9)),
        greatest(doc_id, lit(999)),
    )
    first, second = (
        pack(docs.repartition(n), *columns, 100, 2, shard_pieces=500).collect()
        for n in (1, 5)
    )
    assert sorted(first) == sorted(second)
    assert_valid_packing(first, 100)
    assert {piece.quota for piece in first} == {2}
    assert sum(piece.n_tokens for piece in first) >= 95 * len(
        {piece.bin_id for piece in first}
    )
    assert (
        max(Counter(piece.bin_id // BINS_PER_SHARD for piece in first).values()) < 600
    )


def test_duplicate_rows_with_null_sizes_are_distributed_across_shards(spark):
    docs = corpus.make_documents_df(spark, [(7, "")] * 2000)
    pieces = pack(
        docs, lit(None), col("source"), col("cluster"), shard_pieces=500
    ).collect()
    assert len({piece.bin_id for piece in pieces}) == 2000 and {
        piece.n_tokens for piece in pieces
    } == {0}
    assert (
        max(Counter(piece.bin_id // BINS_PER_SHARD for piece in pieces).values()) < 800
    )


def test_empty_tables(spark, empty_folder):
    assert queries.packed_sequences(spark, empty_folder).collect() == []
