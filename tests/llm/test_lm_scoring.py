"""Test the language model for exact token counts, normalized probabilities and improved held-out scores."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from kernelframe.llm import lm_scoring, log_bilinear, queries
from kernelframe.llm.lm_scoring import LanguageModel
from kernelframe.llm.log_bilinear import END, LogBilinear
from tests.llm import corpus
from tests.support import assert_close, collect_columns

N_BRANCHES = 128
N_UNITS = N_BRANCHES**2
UNIT_TYPE = log_bilinear.get_unit_dtype(N_UNITS)


def make_random_network(spread=0.3):
    rng = np.random.default_rng(0)
    network = LogBilinear.from_counts(rng.random(N_UNITS) + 0.1, seed=0)
    return replace(
        network, weights=rng.normal(0, spread, network.weights.shape).astype(np.float32)
    )


def test_conditional_probabilities_sum_to_one():
    sequences = np.tile(np.array([5, 9, 0, END], UNIT_TYPE), (N_UNITS, 1))
    sequences[:, 2] = np.arange(N_UNITS)
    log_probs = (
        make_random_network()
        .log_probabilities(sequences.ravel())
        .reshape(sequences.shape)
    )
    assert_close(np.exp(log_probs[:, 2]).sum(), 1, rtol=1e-5)
    assert_close(log_probs[:, :2], np.tile(log_probs[0, :2], (N_UNITS, 1)), rtol=1e-5)


def test_large_logits_do_not_overflow():
    log_probs = make_random_network(spread=5).log_probabilities(
        np.arange(1000, dtype=UNIT_TYPE)
    )
    assert np.isfinite(log_probs).all() and log_probs.max() <= 0


def test_nce_gradient_matches_finite_difference():
    network = make_random_network()
    rng = np.random.default_rng(1)
    units = rng.integers(300, size=50).astype(UNIT_TYPE)
    contexts = log_bilinear.build_contexts(units)
    candidates = network.with_noise(units, rng)

    def nce_log_likelihood(weights):
        predicted = (
            weights[contexts].reshape(len(units), -1)
            @ weights[-log_bilinear.CONTEXT * log_bilinear.WIDTH :]
        )
        exp_logits = np.exp(
            (weights[N_UNITS + candidates] * predicted[:, None]).sum(axis=2)
            + network.priors[candidates]
        )
        data_probs = exp_logits / (exp_logits + log_bilinear.NOISE_SAMPLES / N_BRANCHES)
        return np.log(data_probs[:, :2]).sum() + np.log(1 - data_probs[:, 2:]).sum()

    gradient = np.zeros_like(network.weights)
    step = rng.normal(0, 1e-6, network.weights.shape)
    network.add_nce_gradient(gradient, contexts, candidates)
    central_diff = nce_log_likelihood(network.weights + step) - nce_log_likelihood(
        network.weights - step
    )
    assert_close(2 * (gradient * step).sum(), central_diff, rtol=1e-4, atol=0)


def test_counts_and_base_scores_are_exact_for_head_and_tail_tokens(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "HEAD_TOKENS", 40)
    tokenized_docs = [
        (doc_id, [*corpus.words_of(text), None])
        for doc_id, text, _ in corpus.make_edge_case_rows()
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not corpus.in_fold(doc_id, 0, 10)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter(
        (
            doc_id,
            corpus.in_fold(doc_id, 0, 10),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                5,
            ),
        )
        for doc_id, tokens in tokenized_docs
    )
    result = queries.lm_scores(spark, odd_folder).collect()
    assert Counter((*row[:5], round(row.base_score, 5)) for row in result) == expected
    assert all(-math.inf < row.score < 0 for row in result)


def test_untrained_network_matches_unigram_baseline(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "HEAD_TOKENS", 40)
    monkeypatch.setattr(LogBilinear, "fit", lambda network, *_: network)
    model = LanguageModel.fit(
        corpus.make_documents_df(spark, corpus.make_edge_case_rows()[:30])
    )
    result = collect_columns(
        model.score(
            corpus.make_documents_df(spark, corpus.make_edge_case_rows()[20:60])
        )
    )
    base_total = model.n_tokens + 0.1 * (model.n_distinct + 1)
    oov_correction = math.log10(
        base_total / (base_total + 0.1 * (lm_scoring.N_SHAPES - 1))
    )
    assert_close(
        result["score"],
        result["base_score"] + result["n_tokens"] * oov_correction,
        rtol=1e-5,
    )


@pytest.mark.parametrize("own_vectors", [50, 70_000])
def test_trained_scores_match_reference_softmax(spark, own_vectors):
    rows = [(n, f"{corpus.generate_text(n)} one two three") for n in range(60)]
    model = LanguageModel.fit(
        corpus.make_documents_df(spark, rows), own_vectors=own_vectors, stages={0: 256}
    )
    head = model.head
    n_units = len(model.head.unit_counts)
    n_branches = model.network.branches
    input_embeddings, output_embeddings, projection = np.split(
        model.network.weights.astype(float), [n_units, 2 * n_units + n_branches]
    )
    counts = Counter(token for _, text in rows for token in [*text.split(), ""])
    token_to_unit = dict(zip(head.tokens.to_pylist(), head.units.tolist()))
    assert len(set(token_to_unit.values()) - set(head.shape_units)) == min(
        own_vectors, sum(n >= 5 for n in counts.values())
    )

    def reference_score(text):
        total, context = 0, [END] * 3
        for token in [*text.split(), ""]:
            shape_bucket = (
                zlib.crc32((token[:2] + token[-1:]).encode()) % lm_scoring.N_SHAPES
            )
            unit = token_to_unit.get(token, int(head.shape_units[shape_bucket]))
            exp_logits = np.exp(
                output_embeddings @ (input_embeddings[context].ravel() @ projection)
                + model.network.priors
            ).reshape(-1, n_branches)
            probs, (class_idx, leaf_idx) = exp_logits / exp_logits.sum(
                axis=1, keepdims=True
            ), divmod(unit, n_branches)
            prob_within_unit = (counts[token] + 0.1) / head.unit_counts[unit]
            total += math.log10(
                probs[-1, class_idx] * probs[class_idx, leaf_idx] * prob_within_unit
            )
            context = [unit, *context[:2]]
        return total

    texts = ["", "one two three", f"unseen {corpus.generate_text(99, 20)}"]
    result = collect_columns(
        model.score(corpus.make_documents_df(spark, enumerate(texts))), "doc_id"
    )
    assert np.abs(output_embeddings).max() > 0.1
    assert_close(result["score"], list(map(reference_score, texts)), rtol=1e-5)


def test_shard_averaging_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(log_bilinear, "SHARD_TOKENS", 4000)
    train_df = corpus.make_documents_df(
        spark, [(doc_id, "one two three four " * 25) for doc_id in range(400)]
    )
    eval_df = corpus.make_documents_df(
        spark, enumerate(["one two three four " * 5, "four three two one " * 5])
    )
    first, second = (
        collect_columns(
            LanguageModel.fit(train_df.repartition(n)).score(eval_df), "doc_id"
        )
        for n in (1, 4)
    )
    assert first["score"][0] > first["base_score"][0] + 3 > first["score"][1] + 6
    assert_close(first["score"], second["score"], rtol=1e-4)


def test_empty_tables(spark, empty_folder):
    assert queries.lm_scores(spark, empty_folder).collect() == []
    row = (
        LanguageModel.fit(corpus.make_documents_df(spark, []))
        .score(corpus.make_documents_df(spark, [(1, "a b")]))
        .first()
    )
    assert (
        row[:3] == (1, 3, 0)
        and abs(row.base_score) < 1e-12
        and -math.inf < row.score < 0
    )


def test_network_outperforms_unigram_baseline_on_held_out_texts(spark, supplied):
    result = collect_columns(
        queries.lm_scores(spark, supplied("sf0.01").folder).filter("held_out")
    )
    assert (result["score"] - result["base_score"]).sum() / result[
        "n_tokens"
    ].sum() >= 0.3
