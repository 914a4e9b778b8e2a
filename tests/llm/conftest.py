"""Fixtures that write edge-case and empty corpora to temporary folders."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return corpus.write(tmp_path_factory.mktemp("corpus"), corpus.make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return corpus.write(tmp_path_factory.mktemp("no-corpus"), [])
