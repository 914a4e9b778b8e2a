"""Tests for query behaviour on empty input tables."""

import pytest

from kernelframe.queries import clustering, inputs, scores


def test_all_job_requests_are_invalid_on_empty_input(spark, empty_tables):
    assert {
        row.method
        for row in clustering.spectral_job_requests(
            spark, empty_tables.folder
        ).collect()
    } == {"invalid"}


def test_sample_rows_raises_on_empty_input(spark, empty_tables):
    with pytest.raises(ValueError, match="exceeds"):
        inputs.sample_rows(spark, empty_tables.folder)
