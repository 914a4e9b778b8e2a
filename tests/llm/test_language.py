"""Test language identification against a reference implementation and on held-out texts."""

from collections import Counter

import numpy as np

from kernelframe.llm import queries
from kernelframe.llm.language import Encoder, LanguageProfiles
from tests.llm import corpus
from tests.support import assert_close, collect_columns


def reference_profile(text, encoder):
    normalized = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    letter_vectors = {
        c: 1 - 2 * np.unpackbits(encoder.letter(ord(c))).astype(float)
        for c in set(normalized)
    }
    trigram_counts = Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )
    return sum(
        np.sqrt(count / trigram_counts.total())
        * np.prod(
            [np.roll(letter_vectors[c], 8 * n) for n, c in enumerate(trigram)], axis=0
        )
        for trigram, count in trigram_counts.items()
    )


def test_encoder_bundle_matches_reference_profile():
    encoder = Encoder(64, seed=1)
    expected = reference_profile("abab é ab", encoder)
    assert_close(
        encoder.bundle(["Abab, É: 12 ab", "42"]), [expected, np.zeros(64)], atol=1e-5
    )
    assert_close(
        encoder.bundle(["Abab, É: 12 ab"] * 2, together=True), [2 * expected], atol=1e-5
    )


def test_query_matches_reference_cosine_similarity_to_prototypes(spark, tmp_path):
    rows = corpus.make_edge_case_rows()[:30]
    profiles = np.array(
        [reference_profile(text, Encoder(2048, seed=0)) for _, text, _ in rows]
    )
    train_masks = [
        [lang == doc_lang and not corpus.in_fold(n, 2, 4) for n, _, doc_lang in rows]
        for lang in corpus.SYLLABLES
    ]
    prototypes = np.array(train_masks) @ profiles
    cosines = (
        profiles
        @ prototypes.T
        / np.outer(
            *(np.linalg.norm(matrix, axis=1) for matrix in (profiles, prototypes))
        )
    )
    result = collect_columns(
        queries.language_id(spark, corpus.write(tmp_path, rows)), "doc_id"
    )
    assert (
        result["lang_pred"] == np.array(list(corpus.SYLLABLES))[cosines.argmax(axis=1)]
    ).all()
    assert_close(result["score"], cosines.max(axis=1), atol=1e-5)


def test_distinguishes_distant_code_points_and_breaks_ties_alphabetically(spark):
    low_text, high_text = (
        "".join(chr(offset + ord(c)) for c in corpus.generate_text(1))
        for offset in (0x4E00, 0x4E00 + 2**14)
    )
    docs = corpus.make_documents_df(
        spark,
        [
            (1, low_text, "low"),
            (2, high_text, "high"),
            (3, "same", "tie b"),
            (4, "same", "tie a"),
        ],
    )
    profiles = LanguageProfiles.fit(docs)
    assert [row.lang_pred for row in profiles.identify(docs).collect()] == [
        "low",
        "high",
        "tie a",
        "tie a",
    ]
    assert abs(profiles.prototypes[0] @ profiles.prototypes[1]) < 0.1


def test_every_edge_case_row_gets_a_prediction(spark, odd_folder):
    rows = corpus.make_edge_case_rows()
    result = queries.language_id(spark, odd_folder).collect()
    has_letters = Counter(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text, _ in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred != "und") for row in result) == has_letters
    )
    assert {(doc_id, lang) for doc_id, _, lang in rows if lang} <= {
        (row.doc_id, row.lang_pred) for row in result
    }
    assert all(
        0 <= row.score <= 1 and row.held_out == corpus.in_fold(row.doc_id, 2, 4)
        for row in result
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, corpus.generate_text(n), "hidden" if corpus.in_fold(n, 2, 4) else "aa")
        for n in range(20)
    ]
    assert {
        row.lang_pred
        for row in queries.language_id(spark, corpus.write(tmp_path, rows)).collect()
    } == {"aa"}


def test_filter_classifies_full_text_and_preserves_columns(spark):
    profiles = LanguageProfiles.fit(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows()[:150])
    )
    texts = [
        corpus.generate_text(1),
        f"{corpus.generate_text(2, 300)} {corpus.generate_text(3, 5000, 'cc')}",
        "这不是任何已知的语言",
        None,
    ]
    docs = corpus.make_documents_df(spark, enumerate(texts))
    assert profiles.keep_identified(docs).collect() == docs.collect()[:2]
    assert [
        row.doc_id for row in profiles.keep_identified(docs, wanted=["cc"]).collect()
    ] == [1]
    assert profiles.identify(docs).first().lang_pred == "aa"


def test_language_is_undetermined_without_training_rows(spark, empty_folder):
    docs = corpus.make_documents_df(
        spark, [(1, "some words", None), (2, "123", "digits")]
    )
    profiles = LanguageProfiles.fit(docs)
    assert {
        (row.lang_pred, row.score) for row in profiles.identify(docs).collect()
    } == {("und", 0)}
    assert profiles.keep_identified(docs).count() == 2
    assert queries.language_id(spark, empty_folder).collect() == []


def test_held_out_accuracy(spark, supplied):
    folder = supplied("sf0.01").folder
    predictions_df = (
        queries.language_id(spark, folder)
        .filter("held_out")
        .join(queries.read_documents(spark, folder), "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.99
