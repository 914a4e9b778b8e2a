"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm import corpus


def test_each_stage_drops_expected_rows(spark, odd_folder, tmp_path):
    docs = corpus.make_documents_df(
        spark,
        [*corpus.make_edge_case_rows(), (4000, corpus.generate_large_text(), "aa")],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{odd_folder}/labels.parquet").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pieces = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    remaining_ids = [row.doc_id for row in docs.collect()]
    dropped_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == docs.dtypes
        input_ids = remaining_ids
        remaining_ids = [row.doc_id for row in stage_df.collect()]
        dropped_by_stage[name] = Counter(input_ids) - Counter(remaining_ids)
    assert dropped_by_stage == {
        "toxicity": Counter(range(0, 150, 5)),
        "language_id": Counter([None, -1, -2, -3, -4, -5, -6, -7, -8, -14]),
        "exact_dedup": Counter([None, 1, 1, -9, -10]),
        "near_dedup": Counter([3, -11]),
    }
    assert Counter(
        piece.doc_id for piece in pieces if piece.token_start == 0
    ) == Counter(remaining_ids)


def test_single_language_and_source_reach_high_utilization(spark, tmp_path):
    rows = [
        (1000 + 4 * n, corpus.generate_text(n, 50, lang), lang)
        for n, lang in enumerate(["aa", "cc"] * 600)
    ]
    pieces = corpus_pipeline.run_pipeline(
        spark, corpus.write(tmp_path, rows), languages=["aa"]
    ).collect()
    assert {piece.doc_id for piece in pieces} == {
        doc_id for doc_id, _, lang in rows if lang == "aa"
    }
    assert sum(piece.n_tokens for piece in pieces) >= 0.95 * 2048 * len(
        {piece.bin_id for piece in pieces}
    )


def test_handles_stage_that_drops_all_rows(spark, tmp_path):
    folder = corpus.write(tmp_path, [(1, corpus.generate_text(1), "aa")])
    assert (
        corpus_pipeline.run_pipeline(
            spark, folder, languages=["cc"], per_source=2, cluster="lang"
        ).collect()
        == []
    )


def test_empty_tables(spark, empty_folder):
    assert corpus_pipeline.run_pipeline(spark, empty_folder).collect() == []
