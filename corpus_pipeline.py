"""Corpus pipeline that filters, deduplicates and packs raw documents into a training sequence plan.

Each stage reads the output of the previous stage, and its result is written as Parquet before the
next one starts. ``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables. Every stage
accepts nulls, duplicate rows, extra columns and empty input, as documented by its operator. Each also limits
the session's batch size for processing whole documents; see :func:`configure_text_batches`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kernelframe.llm.chunks import configure_text_batches
from kernelframe.llm.exact_dedup import drop_exact_duplicates
from kernelframe.llm.language import LanguageProfiles
from kernelframe.llm.near_dedup import NearDuplicateDetector
from kernelframe.llm.queries import pack_sequences, read_documents, read_labelled
from kernelframe.llm.toxicity import ToxicityModel
from kernelframe.storage import new_output_path, save_table

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on all labelled documents. Null and empty texts are kept."""
    configure_text_batches(spark)
    return ToxicityModel.fit(read_labelled(spark, sf_dir)).drop_toxic(docs)


def drop_unidentified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: list[str] | None = None,
) -> DataFrame:
    """Drop texts that have no letters or are not in one of ``languages`` (default: all values of ``lang``)."""
    configure_text_batches(spark)
    return LanguageProfiles.fit(docs).keep_identified(docs, wanted=languages)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    configure_text_batches(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 similarity on five-word shingles), keeping one row with the smallest id per group."""
    configure_text_batches(spark)
    return NearDuplicateDetector(width=5, threshold=0.8).drop(docs)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    per_source: int | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Assign every token a position in a training sequence. A null or empty text yields one zero-token piece."""
    configure_text_batches(spark)
    return pack_sequences(docs, per_source=per_source, cluster=cluster)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_documents),
]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    output_path: str | None = None,
    languages: list[str] | None = None,
    per_source: int | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, saving each by name under ``output_path`` (default: a new shared directory).

    ``languages`` lists the languages to keep. ``per_source`` caps the pieces per source in a sequence, and ``cluster``
    names a column whose equal values never share a sequence. Both are derived from the documents by default.
    """
    output_path = output_path or new_output_path(spark, "corpus")
    options = {
        "language_id": {"languages": languages},
        "packing": {"per_source": per_source, "cluster": cluster},
    }
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        log.info("stage %s", name)
        docs = save_table(
            stage(spark, docs, sf_dir, **options.get(name, {})), f"{output_path}/{name}"
        )
    return docs
