"""Test that text processing uses bounded worker memory rather than scaling with a 10,000-document batch."""

import tracemalloc

import pyarrow as pa

import corpus_pipeline
from kernelframe.llm import markup
from kernelframe.llm.chunks import configure_text_batches, chunk_slices
from tests.llm import corpus


def test_phrase_hashing_has_bounded_peak_memory_per_chunk():
    texts = pa.array([corpus.generate_text(seed, 400) for seed in range(20)] * 100)
    tracemalloc.start()
    markup.phrase_hashes(texts[next(chunk_slices(texts))], 4)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 40 << 20


def test_stage_limits_arrow_batch_bytes(spark):
    session = spark.newSession()
    docs = session.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat(concat('w', id, ' '), 50000) AS text"
    )
    deduped_df = corpus_pipeline.drop_copies(session, docs, "")
    batch_sizes_df = deduped_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size LONG",
    )
    assert max(row.size for row in batch_sizes_df.collect()) < 5 << 20


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.set(key, 77)
    configure_text_batches(session)
    assert session.conf.get(key) == "77"
