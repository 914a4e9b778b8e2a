"""Test that key filters have no false negatives and stay small enough to broadcast for any number of keys."""

import pytest
from pyspark.sql.functions import lit, nullif

from kernelframe.llm import keys
from kernelframe.llm.keys import KeyFilter
from kernelframe.session import fixed_plans


def broadcast_bytes(plan):
    """Return the total in-memory size, in bytes, of all broadcasts in an executed physical plan."""
    if plan.nodeName() == "BroadcastExchange":
        return plan.metrics().apply("dataSize").value()
    children = plan.children()
    return sum(broadcast_bytes(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize(
    ("n_bits", "most_passing"), [(keys.FILTER_BITS, 102), (keys.WORD_BITS, 1001)]
)
def test_split_preserves_all_rows_and_has_no_false_negatives(
    spark, monkeypatch, n_bits, most_passing
):
    monkeypatch.setattr(keys, "FILTER_BITS", n_bits)
    df = spark.range(1001).select(nullif("id", lit(1000)).alias("id"))
    split_dfs = KeyFilter.of(df.filter("id IS NULL OR id < 100"), "id").split(df, "id")
    matched_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in split_dfs
    )
    assert {None, *range(100)} <= set(matched_ids) and len(matched_ids) <= most_passing
    assert (
        len(matched_ids + unmatched_ids) == len({*matched_ids, *unmatched_ids}) == 1001
    )


def test_broadcast_size_is_bounded_when_all_filter_words_are_used(
    spark, record_property
):
    words_df = spark.range(keys.FILTER_BITS // keys.WORD_BITS).selectExpr(
        "id AS _word", "xxhash64(id) AS _mask"
    )
    with fixed_plans(spark):
        filtered_df = KeyFilter(words_df, keys.FILTER_BITS).narrow(
            spark.range(1000), "id"
        )
        assert 400 < len(filtered_df.collect()) < 600
        size = broadcast_bytes(filtered_df._jdf.queryExecution().executedPlan())
    record_property("broadcast_bytes", size)
    assert 0 < size <= 128 << 20
