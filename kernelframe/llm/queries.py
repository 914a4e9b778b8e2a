"""Text operators exposed as ``(spark, folder)`` queries over a folder of Parquet tables.

The tables are ``documents``, ``labels`` (``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``) and
``embeddings`` (``vec_id, embedding, label``).

One fold of the ids is excluded from model training, and its rows are flagged ``held_out`` for use as a
test set. Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lit, sha2, size, sort_array

from kernelframe.llm import filter_audit, minhash
from kernelframe.llm.angles import AngularIndex
from kernelframe.llm.bpe import ByteBpe
from kernelframe.llm.chunks import chunked_udf
from kernelframe.llm.columns import in_fold
from kernelframe.llm.decontamination import Benchmark
from kernelframe.llm.exact_dedup import mark_exact_duplicates, text_digest
from kernelframe.llm.hard_negatives import mine_hard_negatives, quantize
from kernelframe.llm.language import LanguageProfiles
from kernelframe.llm.line_dedup import drop_repeated_lines
from kernelframe.llm.lm_scoring import LanguageModel
from kernelframe.llm.near_dedup import NearDuplicateDetector
from kernelframe.llm.packing import pack
from kernelframe.llm.token_counts import UnigramVocabulary
from kernelframe.llm.toxicity import TOXIC_SCORE_THRESHOLD, ToxicityModel
from kernelframe.operators.joins import join_lookup

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled documents as ``doc_id, text, toxic``. Conflicting labels resolve to toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic IS NOT NULL")
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return join_lookup(
        read_documents(spark, folder).select("doc_id", "text"), doc_labels, "doc_id"
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve the path of a tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def pack_sequences(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    per_source: int | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Pack documents into sequences of 2,048 BPE tokens, mixing sources and separating duplicates.

    ``per_source`` sets a fixed quota for :func:`pack`. ``cluster`` names a column of duplicate group ids, such as
    ``component_id``. By default, a MinHash blocking key separates all exact and most near duplicates.
    """
    n_tokens = ByteBpe.load(tokenizer_file(BPE_FILE, tokenizer_dir)).count("text")
    cluster_key = col(cluster) if cluster else minhash.minhash_blocking_key()
    return pack(docs, n_tokens, col("source"), cluster_key, SEQUENCE_TOKENS, per_source)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, scored by cosine similarity to that language's prototype."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, 4)
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram and log-bilinear models."""
    docs = read_documents(spark, folder)
    held_out = in_fold(0, 10)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = ByteBpe.load(tokenizer_file(BPE_FILE, tokenizer_dir))
    return (
        read_documents(spark, folder)
        .select("doc_id", tokenizer.encode("text").alias("ids"))
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            _ids_digest("ids").alias("ids_sha256"),
            sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(read_labelled(spark, folder).filter(~held_out))
    scored = read_documents(spark, folder).select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXIC_SCORE_THRESHOLD).cast("int")
    )


def packed_sequences(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    per_source: int | None = None,
    cluster: str | None = None,
) -> DataFrame:
    """Return each document piece's placement in the training sequences built by :func:`pack_sequences`."""
    return pack_sequences(
        read_documents(spark, folder), tokenizer_dir, per_source, cluster
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    marked = mark_exact_duplicates(
        read_documents(spark, folder).withColumn("text_sha256", text_digest())
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        read_documents(spark, folder), min_chars=40, min_docs=5
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model over a 32,000-piece SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.load(
        tokenizer_file(PIECES_FILE, tokenizer_dir), by_rank=True
    )
    return read_documents(spark, folder).select(
        "doc_id", vocabulary.count("text").alias("n_tokens")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85 on three-word shingles."""
    return NearDuplicateDetector(width=3, threshold=0.85).groups(
        read_documents(spark, folder)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items match."""
    benchmark = Benchmark.of(
        spark.read.parquet(f"{folder}/benchmark.parquet"), window=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark.overlaps(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def filter_interactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report removals per source for every ordering of five quality filters. Failing ids are written to ``output``."""
    filters = {
        "A": filter_audit.fewer_words_than(200),
        "B": filter_audit.distinct_words_below(50),
        "C": filter_audit.capitals_above(2),
        "D": filter_audit.matches("[#$%&*|]"),
        "E": filter_audit.duplicate_text_filter(),
    }
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    label_flags = labels.selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return filter_audit.FilterAudit.of(
        read_documents(spark, folder), filters, "source", label_flags, output
    ).report()


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine ten hard negatives for each of five positives per anchor. Anchors have ids divisible by 100.

    Vectors whose id is divisible by 7 are relabelled to the next class, modulo 10.
    """
    label = expr("if(id % 7 = 0, (label + 1) % 10, label)")
    vectors = quantize(
        spark.read.parquet(f"{folder}/embeddings.parquet"), scale=256
    ).withColumn("label", label)
    return mine_hard_negatives(
        AngularIndex.of(vectors), col("id") % 100 == 0, 5, 10, percent_range=(30, 90)
    )


def _ids_digest(ids_col: str) -> Column:
    """Compute the SHA-256 of token ids encoded as little-endian unsigned 32-bit integers."""

    def compute_digests(id_lists):
        flat_ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        rows = (
            np.asarray(flat_ids[start:end], "<u4")
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows])

    return chunked_udf(lambda: compute_digests, "STRING")(ids_col)
