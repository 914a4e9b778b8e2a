"""Test exact and line deduplication against reference SQL, including saturated filters and skewed keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from kernelframe.llm import exact_dedup, keys, queries, sql
from kernelframe.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from kernelframe.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from kernelframe.operators import joins
from tests.llm import corpus
from tests.support import assert_matches_sql, configured, get_physical_plan

WITH_SQL = {
    queries.exact_duplicates: sql.EXACT_DUPLICATES_SQL,
    queries.repeated_lines: sql.REPEATED_LINES_SQL,
}


@pytest.mark.parametrize("filter_bits", [1, 100, keys.FILTER_BITS])
@pytest.mark.parametrize("query", WITH_SQL)
def test_edge_cases_match_sql_for_any_filter_size(
    spark, odd_folder, query, filter_bits
):
    with configured(spark, keys.FILTER_BITS_SETTING, filter_bits):
        result = query(spark, odd_folder)
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    assert_matches_sql(result, WITH_SQL[query], odd_folder)


@pytest.mark.parametrize("query", WITH_SQL)
def test_supplied_and_empty_tables_match_sql(spark, supplied, empty_folder, query):
    for folder in (supplied("sf0.01").folder, empty_folder):
        assert_matches_sql(query(spark, folder), WITH_SQL[query], folder)


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    docs = corpus.make_documents_df(
        spark, enumerate(["alone", "ab12", "cd12", "AB34", "ab12"])
    )
    unique_df, candidates_df = exact_dedup._split_unique_and_candidates(
        docs, prefix_chars=2
    )
    assert sorted(row.doc_id for row in unique_df.collect()) == [0, 2]
    assert sorted(candidates_df.select("doc_id", "keep_id").collect()) == [
        (1, 4),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = corpus.make_documents_df(spark, corpus.make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    distinct_texts = {
        corpus.ascii_lower(text) for _, text, _ in corpus.make_edge_case_rows()
    }
    assert Counter(
        corpus.ascii_lower(row.text) for row in deduped_df.collect()
    ) == Counter(distinct_texts)


def test_marks_duplicates_in_skewed_data(spark):
    marked_df = mark_exact_duplicates(
        corpus.make_documents_df(
            spark, [(n, f"text {n}" if n % 3 else "same") for n in range(900)]
        )
    )
    assert "_salt" in get_physical_plan(marked_df)
    expected = [
        (n, n, 1, True, "mine") if n % 3 else (n, 897, 300, n == 897, "mine")
        for n in range(900)
    ]
    assert (
        sorted(
            marked_df.select(
                "doc_id", "keep_id", "group_size", "kept", "_salt"
            ).collect()
        )
        == expected
    )


def test_drops_lines_at_length_and_document_count_thresholds(spark):
    long_line = "é" * 40
    short_line = "é" * 39
    rare_line = "r" * 40
    rows = [
        (n, f"{long_line}\n{short_line}" + f"\n{rare_line}\n{rare_line}" * (n < 4))
        for n in range(5)
    ]
    cleaned_df = drop_repeated_lines(corpus.make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert sorted(cleaned_df.collect()) == [
        (n, text.removeprefix(f"{long_line}\n") if n < 4 else text) for n, text in rows
    ]


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [
        (0, "\n" * 130 + corpus.BOILERPLATE_LINE + "\n" * 500),
        (1, corpus.BOILERPLATE_LINE),
    ]
    (bitmap,) = build_keep_bitmaps(
        corpus.make_documents_df(spark, rows), min_docs=2
    ).collect()
    assert (bitmap.doc.doc_id, bitmap.n_dropped, bitmap.keep) == (0, 1, {2: ~0b100})


def test_salted_line_is_kept_in_exactly_one_document(spark, monkeypatch):
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    docs = corpus.make_documents_df(
        spark, [(n, f"{corpus.BOILERPLATE_LINE}\nline {n}") for n in range(600)]
    )
    assert "_salt" in get_physical_plan(build_keep_bitmaps(docs))
    cleaned_df = drop_repeated_lines(docs, min_docs=600).select(
        "doc_id", "text", "n_lines", "n_dropped", "key"
    )
    expected = [(n, f"line {n}", 2, 1, "mine") for n in range(599)]
    assert sorted(cleaned_df.collect()) == [
        *expected,
        (599, f"{corpus.BOILERPLATE_LINE}\nline 599", 2, 0, "mine"),
    ]


@pytest.mark.parametrize("repeated_id", [0, None])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, repeated_id):
    doc_id = (
        when(col("id").between(1, 9), col("id")).otherwise(repeated_id).alias("doc_id")
    )
    docs = spark.range(100_009, numPartitions=10).select(
        doc_id, lit(f"{corpus.BOILERPLATE_LINE}\nshort").alias("text")
    )
    cleaned_df = drop_repeated_lines(docs).withColumn("task", spark_partition_id())
    partition_sizes, row_counts = Counter(), Counter()
    for partition_id, *values, n_rows in (
        cleaned_df.groupBy("task", "doc_id", "text", "n_dropped").count().collect()
    ):
        partition_sizes[partition_id] += n_rows
        row_counts[tuple(values)] += n_rows
    expected = {(n, "short", 1): 1 for n in range(1, 9)} | {
        (9, f"{corpus.BOILERPLATE_LINE}\nshort", 0): 1
    }
    assert row_counts == expected | {(repeated_id, "short", 1): 100_000}
    assert max(partition_sizes.values()) < 11_000
