"""Test decontamination against a brute-force sliding-window search. The benchmark items are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kernelframe.llm import queries, sieve, sql
from kernelframe.llm.chunks import hash_ngrams, mix_hashes
from kernelframe.llm.decontamination import Benchmark, winnow
from kernelframe.operators import joins
from tests.llm import corpus
from tests.support import assert_matches_sql, get_physical_plan

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = (
    "Which of the following rivers is the longest one in all of the northern lands?"
)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def brute_force_matches(text, items, window=10):
    """Return the word count, the positions of matched words, and the ids of the matching benchmark items."""
    ids_by_ngram = defaultdict(set)
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        for start in range(max(1, len(item_words) - window + 1) if item_words else 0):
            ids_by_ngram[tuple(item_words[start : start + window])].add(item_id)
    for width in set(map(len, ids_by_ngram)):
        for start in range(len(words) - width + 1):
            if item_ids := ids_by_ngram.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids.update(item_ids)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def positions_to_spans(positions):
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
    ]
    return [(run[0], run[-1] + 1) for run in runs]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=4),
    st.integers(1, 6),
    st.integers(1, 6),
)
def test_winnow_covers_each_window_once_with_min_ngram_hash(texts, width, gram):
    hashes = mix_hashes(
        np.array([word + 1 for text in texts for word in text], np.uint64)
    )
    doc_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    expected = [
        (
            start,
            hash_ngrams(hashes[start : start + width], min(gram, width))
            .min()
            .view(np.int64),
        )
        for start in range(len(hashes) - width + 1)
        if doc_indices[start] == doc_indices[start + width - 1]
    ]
    passages = zip(*winnow(hashes, doc_indices, width, gram))
    assert [
        (pos, min_hash)
        for min_hash, start, end in passages
        for pos in range(start, end - width + 1)
    ] == expected


def test_fingerprint_density_matches_theoretical_value():
    fingerprints, *_ = winnow(
        mix_hashes(np.arange(50_000, dtype=np.uint64)),
        np.zeros(50_000),
        width=10,
        gram=7,
    )
    assert len(fingerprints) / 50_000 == pytest.approx(2 / 5, abs=0.01)


def test_edge_cases_match_brute_force_and_sql(spark, tmp_path):
    nine_words, ten_words = (" ".join(QUESTION.split()[:count]) for count in (9, 10))
    rows = corpus.make_edge_case_rows() + [
        (800, f"{nine_words} no"),
        (801, f"so:{ten_words.upper().replace(' ', '_')}"),
        (802, QUESTION * 2),
    ]
    rows += [
        (803, "which of the following rivers"),
        (804, "is the longest one in"),
        (805, "one two, three: four"),
    ]
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (-3, corpus.generate_text(3)),
        (-3, corpus.generate_text(1)),
        (4, None),
    ]
    items += [
        (5, "?!"),
        (6, "İß éTÉ"),
        (7, "one two"),
        (None, "three four"),
        (8, corpus.BOILERPLATE_LINE),
        (11, "x" * 3000),
    ]
    corpus.make_documents_df(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    expected = Counter()
    for doc_id, text, *_ in rows:
        n_words, matched_positions, matched_ids = brute_force_matches(text, items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected[
            doc_id,
            n_words,
            len(matched_positions),
            len(matched_ids),
            digest,
            bool(matched_positions),
        ] += 1
    result = queries.benchmark_overlap(spark, str(tmp_path))
    assert Counter(map(tuple, result.collect())) == expected
    assert_matches_sql(result, sql.BENCHMARK_OVERLAP_SQL, tmp_path)


def test_supplied_documents_match_sql(spark, supplied):
    folder = supplied("sf0.01").folder
    assert_matches_sql(
        queries.benchmark_overlap(spark, folder), sql.BENCHMARK_OVERLAP_SQL, folder
    )


@pytest.mark.parametrize("gram", [1, 4, 6])
def test_spans_are_exact_with_saturated_prefilter_skew_and_no_broadcast(
    spark, monkeypatch, gram
):
    monkeypatch.setattr(sieve, "MAX_BYTES", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)] + [
        "a " * 300
    ] * 30
    items = [
        *enumerate(
            " ".join(rng.choices("abc", k=rng.randrange(4, 16))) for _ in range(8)
        ),
        (8, "a " * 9),
    ]
    benchmark = Benchmark.of(
        spark.createDataFrame(items, ITEMS_SCHEMA), window=6, gram=gram
    )
    result = benchmark.overlaps(corpus.make_documents_df(spark, enumerate(texts)))
    assert "_salt" in get_physical_plan(result)
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        n_words, matched_positions, matched_ids = brute_force_matches(
            text, items, window=6
        )
        assert row[1:] == (
            n_words,
            len(matched_positions),
            positions_to_spans(matched_positions),
            matched_ids,
        )


def test_detects_match_at_end_of_large_document_and_keeps_clean_rows(spark):
    large_text = f"{corpus.generate_large_text()} {QUESTION}"
    docs = corpus.make_documents_df(
        spark, [(1, large_text), (1, "clean"), (None, QUESTION), (2, None), (2, None)]
    )
    benchmark = Benchmark.of(spark.createDataFrame([(1, QUESTION)], ITEMS_SCHEMA))
    assert Counter(benchmark.drop_contaminated(docs).collect()) == Counter(
        docs.collect()[n] for n in (1, 3, 4)
    )
    assert benchmark.drop_contaminated(docs, max_share=0.5).count() == 4


def test_empty_tables(spark):
    empty_benchmark, benchmark = (
        Benchmark.of(spark.createDataFrame(items, ITEMS_SCHEMA))
        for items in ([], [(1, QUESTION)])
    )
    assert empty_benchmark.overlaps(
        corpus.make_documents_df(spark, [(1, QUESTION)])
    ).collect() == [(1, 15, 0, [], [])]
    assert benchmark.overlaps(corpus.make_documents_df(spark, [])).collect() == []
    assert benchmark.overlaps(
        corpus.make_documents_df(spark, [(1, None)])
    ).collect() == [(1, 0, 0, [], [])]
