"""Test near-deduplication against an all-pairs reference, and the invariants of its individual steps."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa

from kernelframe.llm import (
    components,
    linking,
    minhash,
    near_dedup,
    queries,
    rare_shingles,
    sql,
)
from kernelframe.llm.near_dedup import NearDuplicateDetector
from tests.llm import corpus
from tests.support import assert_matches_sql, count_temp_tables


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_duplicates(texts, shingle_size, threshold_percent):
    shingles = [
        set(zip(*(words[start:] for start in range(shingle_size))))
        for words in map(corpus.words_of, texts)
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return reference_connected_components(range(len(texts)), edges)


def test_edge_case_rows_match_sql(spark, odd_folder):
    assert_matches_sql(
        queries.near_duplicates(spark, odd_folder), sql.NEAR_DUPLICATES_SQL, odd_folder
    )


def test_supplied_documents_match_sql(spark, supplied):
    folder = supplied("sf0.01").folder
    assert_matches_sql(
        queries.near_duplicates(spark, folder), sql.NEAR_DUPLICATES_SQL, folder
    )


def test_empty_tables(spark, empty_folder):
    assert queries.near_duplicates(spark, empty_folder).collect() == []


def test_dense_cluster_and_chain_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 6)
    rng = random.Random(0)
    original = corpus.generate_text(1, 100)
    words = corpus.generate_text(2, 700).split()
    dense_cluster = [
        corpus.replace_words(original, *rng.sample(range(100), n % 5), mark=f"m{n}-")
        for n in range(100)
    ]
    outlier_duplicates = [
        corpus.replace_words(text, 99) for text in dense_cluster[4::5]
    ]
    chain = [
        " ".join(words[start : start + 100])
        for start in range(0, 600, 10)
        if start != 300
    ]
    texts = rng.sample(dense_cluster + outlier_duplicates + chain, 179)
    result = NearDuplicateDetector().groups(
        corpus.make_documents_df(spark, enumerate(texts))
    )
    expected = brute_force_near_duplicates(texts, 5, 80)
    assert 20 < len(set(expected.values())) < 80
    assert dict(result.select("doc_id", "component_id").collect()) == expected


def make_templated_page(page_id, n_unique_words):
    """Return a shared 90-word template followed by ``n_unique_words`` page-specific words."""
    return " ".join(
        [
            *(f"t{n}" for n in range(90)),
            *(f"p{page_id}-{n}" for n in range(n_unique_words)),
        ]
    )


def test_query_matches_brute_force_near_similarity_threshold(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 16)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 8)
    monkeypatch.setattr(rare_shingles, "COMMON_SHINGLES", 80)
    texts = [make_templated_page(page_id, 4 + page_id % 16) for page_id in range(160)]
    texts += [
        make_templated_page(page_id, 25 + page_id % 21) for page_id in range(0, 160, 3)
    ]
    texts += [
        corpus.replace_words(
            make_templated_page(500, 0), n, 89 - n, 3 * n % 90, mark=f"m{n}"
        )
        for n in range(30)
    ]
    result = queries.near_duplicates(
        spark, corpus.write(tmp_path, list(enumerate(texts)))
    )
    expected = brute_force_near_duplicates(texts, 3, 85)
    assert 80 < len(set(expected.values())) < 160
    assert dict(result.select("doc_id", "component_id").collect()) == expected


def test_shuffle_volume_scales_linearly_for_templated_pages(spark, monkeypatch):
    original_forests = linking._forests
    shuffle_counts = Counter()

    def forests_spy(cells, payloads, comparison, *salting_args):
        kind = "sets" if isinstance(comparison, partial) else "signatures"
        shuffle_counts[kind, n_pages] += (
            cells.selectExpr("sum(size(nodes))").first()[0] or 0
        )
        return original_forests(cells, payloads, comparison, *salting_args)

    monkeypatch.setattr(linking, "_forests", forests_spy)
    for n_pages in (2000, 16_000):
        rows = [(n, make_templated_page(n, 14)) for n in range(n_pages)] + [
            (n_pages + n, make_templated_page(n, 16)) for n in range(0, n_pages, 100)
        ]
        groups = NearDuplicateDetector(3, 0.85).groups(
            spark.createDataFrame(corpus.make_documents_table(rows))
        )
        dropped = dict(
            groups.filter("NOT kept").select("doc_id", "component_id").collect()
        )
        assert dropped == {n_pages + n: n for n in range(0, n_pages, 100)}
        assert (
            shuffle_counts["sets", n_pages] <= 1.1 * n_pages
            and shuffle_counts["signatures", n_pages] <= 16 * n_pages
        )


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    text = corpus.generate_text(1, 200)
    rows = [
        (5, text),
        (3, corpus.replace_words(text, 7)),
        (3, corpus.replace_words(text, 7)),
        (None, text),
        (8, ""),
        (9, None),
    ]
    docs = corpus.make_documents_df(spark, [*rows, (5, corpus.generate_text(2))])
    assert Counter(NearDuplicateDetector().drop(docs).collect()) == Counter(
        docs.collect()[n] for n in (1, 4, 5, 6)
    )


def test_jaccard_threshold_is_inclusive_and_exact():
    sets = [np.arange(size, dtype=np.uint64).tobytes() for size in (100, 85, 84)]
    assert minhash.jaccard_at_least(0.85, sets)(0, np.array([1, 2])).tolist() == [
        True,
        False,
    ]


def test_signatures_within_hamming_radius_always_share_a_bucket(spark):
    index = minhash.MultiIndex.for_similarity(0.85, 1e-5)
    rng = np.random.default_rng(0)
    spaced_positions = np.linspace(
        0, minhash.N_SYMBOLS, index.radius, endpoint=False
    ).astype(int)
    signatures = np.zeros((300, minhash.N_SYMBOLS), np.uint8)
    for node in range(1, 300):
        mismatch_positions = (
            (spaced_positions + node) % minhash.N_SYMBOLS
            if node < 100
            else rng.permutation(minhash.N_SYMBOLS)
        )
        signatures[node, mismatch_positions[: index.radius]] = 1
    table = pa.table(
        {
            "node": range(300),
            "signature": [signature.tobytes() for signature in signatures],
        }
    )
    buckets_df = index.buckets(spark.createDataFrame(table))
    assert (
        buckets_df.join(buckets_df.filter("node = 0"), "group", "left_semi")
        .select("node")
        .distinct()
        .count()
        == 300
    )


def test_signature_distances_are_binomial(spark):
    texts = [
        " ".join(f"{pair}-{n}" for n in range(size))
        for pair in range(400)
        for size in (100, 85)
    ]
    sketches = corpus.make_documents_df(spark, enumerate(texts)).select(
        minhash.sketch("text", 1, seed=0)["signature"]
    )
    symbols = np.array([list(row[0]) for row in sketches.collect()])
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert (
        abs(distances.mean() - 128 * 0.15) < 0.7
        and abs(distances.std() - (128 * 0.15 * 0.85) ** 0.5) < 0.5
    )


def test_connected_components_of_path_and_skewed_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "_contracted", lambda edges_df: edges_df)
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (1000, 1000),
    ]
    n_tables_before = count_temp_tables(spark)
    result = components.connected_components(
        spark.createDataFrame(edges, components.LINKS), 900
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert count_temp_tables(spark) - n_tables_before <= 3
