"""Test the filter audit against a reference that applies the filters sequentially in every order."""

import re
from collections import Counter
from itertools import permutations, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, when

from kernelframe.llm import filter_audit, queries, sql
from kernelframe.llm.filter_audit import FilterAudit, DuplicateFilter
from tests.llm import corpus
from tests.support import assert_matches_sql, get_physical_plan

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def get_failed_filters(doc, docs):
    text = doc.text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier_docs = (
        other
        for other in docs
        if None not in (doc.doc_id, other.doc_id) and other.doc_id < doc.doc_id
    )
    failure_flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any((other.text or "") == text for other in earlier_docs),
    }
    return {name for name, failed in failure_flags.items() if failed}


def brute_force_audit(docs, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    for source in {doc.source or "" for doc in docs}:
        doc_failures = [
            (doc.doc_id, get_failed_filters(doc, docs))
            for doc in docs
            if (doc.source or "") == source
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining, already_removed = doc_failures, []
            for step, name in enumerate(order, 1):
                removed = [entry for entry in remaining if name in entry[1]]
                remaining = [entry for entry in remaining if name not in entry[1]]
                counts = [
                    len(remaining),
                    len(removed),
                    sum(name in failures for _, failures in already_removed),
                ]
                counts.append(sum(failures == {name} for _, failures in doc_failures))
                counts += [
                    sum(doc_id in labelled_ids for doc_id, _ in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                ]
                steps.append((name, (source, "".join(order), step, *counts)))
                already_removed += removed
                shapley[name] += len(removed)
        yield from ((*row, shapley[name], name) for name, row in steps)


def write(spark, folder, docs, labels):
    docs.write.parquet(str(folder / "documents.parquet"))
    labels = spark.createDataFrame(labels, LABELS_SCHEMA).withColumn(
        "good", lit("mine")
    )
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_edge_cases_and_threshold_boundaries_match_brute_force_and_sql(spark, tmp_path):
    texts = [
        " ".join(f"{letter}{n % n_distinct}" for n in range(n_words)) + symbol
        for n_words, n_distinct, letter, symbol in product(
            [199, 200], [99, 100], "wW", ["", "|"]
        )
    ]
    texts += [
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "É" * 50,
        "a A\x0ba\xa0a",
        corpus.generate_large_text() + " #",
    ]
    rows = corpus.make_edge_case_rows() + list(enumerate(texts + texts[:-1], 1000))
    labels = [(n, n % 2, n % 3) for n in (*range(60), *range(1000, 1040))]
    labels += [(1, 1, 1), (2, 1, None), (None, 1, 1), (777, 1, 1), (-1, None, 1)]
    docs = corpus.make_documents_df(spark, rows).withColumn(
        "source", expr("if(doc_id = 5, '', source)")
    )
    result = queries.filter_interactions(spark, write(spark, tmp_path, docs, labels))
    assert sorted(result.collect()) == sorted(brute_force_audit(docs.collect(), labels))
    assert_matches_sql(result, sql.FILTER_INTERACTIONS_SQL, tmp_path)


def test_supplied_documents_match_sql(spark, supplied):
    folder = supplied("sf0.01").folder
    assert_matches_sql(
        queries.filter_interactions(spark, folder), sql.FILTER_INTERACTIONS_SQL, folder
    )


def test_custom_filters_write_id_tables_and_report_joins_them(spark, tmp_path):
    docs = corpus.make_documents_df(
        spark, [(n, f"text {n}" if n % 3 else "same") for n in range(900)]
    )
    filters = {
        "odd": when(col("doc_id") % 2 == 1, True),
        "copy": DuplicateFilter(col("text")),
    }
    report = FilterAudit.of(docs, filters, part=lit(7), output=str(tmp_path)).report(
        separator=">"
    )
    stored_ids = {
        name: sorted(pq.read_table(tmp_path / name)["doc_id"].to_pylist())
        for name in filters
    }
    assert stored_ids == {"odd": list(range(1, 900, 2)), "copy": list(range(3, 900, 3))}
    plan = get_physical_plan(report)
    assert (
        "LeftAnti" in plan
        and "LeftSemi" in plan
        and not re.search("NestedLoop|Cartesian|text", plan)
    )
    assert sorted(report.collect()) == [
        ("7", "copy>odd", 1, 601, 299, 0, 149, 448, "copy"),
        ("7", "copy>odd", 2, 301, 300, 150, 300, 750, "odd"),
        ("7", "odd>copy", 1, 450, 450, 0, 300, 750, "odd"),
        ("7", "odd>copy", 2, 301, 149, 150, 149, 448, "copy"),
    ]


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="filters"):
        FilterAudit.of(
            corpus.make_documents_df(spark, []),
            {name: filter_audit.matches(name) for name in "abcdefgh"},
        )


def test_empty_tables(spark, tmp_path):
    assert (
        queries.filter_interactions(
            spark, write(spark, tmp_path, corpus.make_documents_df(spark, []), [])
        ).collect()
        == []
    )
