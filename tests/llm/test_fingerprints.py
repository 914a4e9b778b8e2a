"""Test I-Match signatures against their underlying term sets."""

import math
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col, lit, xxhash64

from kernelframe.llm import fingerprints
from kernelframe.llm.fingerprints import Lexicon, fingerprint_similarity
from tests.llm import corpus
from tests.support import get_physical_plan


def test_signatures_match_iff_term_subsets_match(spark):
    rows = corpus.make_edge_case_rows()
    idf_band = (math.log(8), math.log(100))
    docs = corpus.make_documents_df(spark, rows)
    terms_by_text = {
        text: set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        for _, text, _ in rows
    }
    doc_freqs = Counter(term for _, text, _ in rows for term in terms_by_text[text])
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if idf_band[0] <= math.log(len(rows) / count) <= idf_band[1]
    }
    term_hashes = dict(
        spark.createDataFrame(list(doc_freqs), "string")
        .select("value", xxhash64("value", lit(3)))
        .collect()
    )
    hash_ranges = [(0, 0.7), (0.7, 0.5), (0.2, 0.03)]
    subsets = [
        {
            term
            for term in term_hashes
            if (term_hashes[term] / 2**64 - start) % 1 < fraction
        }
        for start, fraction in hash_ranges
    ]

    lexicon = Lexicon.fit(docs, idf_band, seed=3)
    fractions = [fraction for _, fraction in hash_ranges]
    result = lexicon.fingerprint(
        docs.withColumn("key", col("text")), ["key"], subset_shares=fractions
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    assert lexicon.n_terms == len(lexicon_terms)
    fingerprint_rows = result.collect()
    assert Counter(row.key for row in fingerprint_rows) == Counter(
        text for _, text, _ in rows
    )
    signatures_and_terms = []
    for text, fingerprint in fingerprint_rows:
        in_band_terms = terms_by_text[text] & lexicon_terms
        base_terms = (
            in_band_terms
            if len(in_band_terms) >= max(5, 0.1 * len(terms_by_text[text]))
            else terms_by_text[text]
        )
        term_sets = [base_terms, *(base_terms & subset for subset in subsets)]
        signatures_and_terms.append((fingerprint.split(":"), term_sets))
    for (left_signatures, left_terms), (right_signatures, right_terms) in combinations(
        signatures_and_terms, 2
    ):
        assert [a == b for a, b in zip(left_signatures, right_signatures)] == [
            a == b for a, b in zip(left_terms, right_terms)
        ]


def test_similarity_decreases_with_edit_size(spark):
    lexicon = Lexicon.fit(
        corpus.make_documents_df(
            spark, [(n, corpus.generate_text(n)) for n in range(300)]
        )
    )
    text = corpus.generate_text(500, 400)
    variants = [
        text,
        text.upper(),
        *(corpus.replace_words(text, *range(n)) for n in (20, 200)),
        corpus.generate_text(501),
    ]
    fingerprints_df = lexicon.fingerprint(
        corpus.make_documents_df(spark, enumerate(variants))
    ).orderBy("doc_id")
    scores = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(
                "fingerprint", lit(fingerprints_df.first().fingerprint)
            )
        ).collect()
    ]
    assert (
        1 == scores[0] == scores[1] > scores[2] > scores[3] > scores[4]
        and scores[4] < 0.1
    )


def test_default_idf_band_excludes_stop_words_and_typos(spark):
    rows = [
        (n, f"the of and topic{n % 10} pair{n // 2} typo{n} quarter{n % 4}")
        for n in range(40)
    ]
    assert Lexicon.fit(corpus.make_documents_df(spark, rows)).n_terms == 10 + 20 + 4


@pytest.mark.parametrize(
    ("n_copies", "n_others"), [(2, 2), (59, 140)], ids=["five rows", "a cluster of 30%"]
)
def test_near_duplicates_are_similar_in_small_and_skewed_corpora(
    spark, n_copies, n_others
):
    original = corpus.generate_text(1000, 300)
    near_duplicates = [
        f"{original} ",
        *(
            corpus.replace_words(original, n, n + 9, mark=f"m{n % 7}")
            for n in range(n_copies - 1)
        ),
    ]
    texts = [
        original,
        *near_duplicates,
        *(
            corpus.generate_text(n, 300, list(corpus.SYLLABLES)[n % 3])
            for n in range(n_others)
        ),
    ]
    docs = corpus.make_documents_df(spark, enumerate(texts))
    fingerprints_df = Lexicon.fit(docs).fingerprint(docs).orderBy("doc_id")
    scores = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(
                "fingerprint", lit(fingerprints_df.first().fingerprint)
            )
        ).collect()
    ]
    assert (
        scores[1] == 1
        and min(scores[: n_copies + 1]) > 0.6
        and max(scores[n_copies + 1 :]) < 0.2
    )


def test_fingerprints_match_with_and_without_broadcast(spark, monkeypatch):
    docs = corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    lexicon = Lexicon.fit(docs)
    expected = Counter(lexicon.fingerprint(docs).collect())
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    assert Counter(lexicon.fingerprint(docs).collect()) == expected


def test_empty_tables(spark):
    docs = corpus.make_documents_df(spark, [])
    assert Lexicon.fit(docs).fingerprint(docs).collect() == []
