"""Test multi-megabyte text input for queries that have no such coverage elsewhere."""

import hashlib

import pytest

from kernelframe.llm import queries
from tests.llm import corpus


@pytest.fixture(scope="module")
def text():
    return f"{corpus.generate_large_text()} the very end"


@pytest.fixture(scope="module")
def folder(tmp_path_factory, text):
    return corpus.write(tmp_path_factory.mktemp("long"), [(1, text, "aa")])


@pytest.mark.parametrize(
    "query", [queries.bpe_round_trip, queries.exact_duplicates, queries.repeated_lines]
)
def test_digest_covers_full_text(spark, folder, text, query):
    assert query(spark, folder).first()[-1] == hashlib.sha256(text.encode()).hexdigest()


def test_every_word_is_counted(spark, folder, text):
    assert queries.token_counts(spark, folder).first().n_tokens > len(text.split())
    assert queries.lm_scores(spark, folder).first().n_tokens == len(text.split()) + 1
