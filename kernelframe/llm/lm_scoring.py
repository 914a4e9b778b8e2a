"""Text scoring with a log-bilinear language model and the unigram baseline used to initialize it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. The vocabulary of
all training tokens is stored as a DataFrame. The network operates on units: each frequent token has its own
unit, while other tokens share one per shape (a hash bucket), with probability split by token count. Each
shape also reserves probability mass for one unknown token, so the probabilities sum to 1.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    crc32,
    desc,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    substring,
    when,
    xxhash64,
)

from kernelframe.functions.batches import arrow_schema, to_batch
from kernelframe.functions.runtime import freeze_worker_gc
from kernelframe.llm.chunks import (
    TokenizedTexts,
    chunk_slices,
    chunked_udf,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from kernelframe.llm.columns import doc_key, text_or_empty
from kernelframe.llm.keys import MIN_ROWS_PER_SALT
from kernelframe.llm.log_bilinear import END, STAGES, LogBilinear, get_unit_dtype
from kernelframe.operators.joins import Salting
from kernelframe.storage import materialize

SMOOTHING = 0.1
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
N_SHAPES = 4096
MIN_COUNT_FOR_UNIT = 5
# Limits on the number and length of tokens serialized with each task. Counts for other tokens come from a join.
HEAD_TOKENS = 1 << 18
HEAD_TOKEN_BYTES = 64
TOKEN_COUNTS = "token STRING, count BIGINT"
PARTIAL_SCORES = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, tail ARRAY<STRUCT<token: STRING, n: BIGINT>>"


def _token_shape(token_col: str) -> Column:
    """Hash a token's first two characters and last character into a shape bucket."""
    return (
        crc32(concat(substring(token_col, 1, 2), substring(token_col, -1, 1)))
        % N_SHAPES
    )


def _token_shapes(tokens: pa.Array) -> np.ndarray:
    """Compute :func:`_token_shape` for each token in an Arrow array."""
    affixes = pc.utf8_slice_codeunits(tokens, 0, 2), pc.utf8_slice_codeunits(tokens, -1)
    encoded = pc.binary_join_element_wise(
        *affixes, pa.scalar("", tokens.type)
    ).dictionary_encode()
    hashes = np.array(
        [zlib.crc32(shape.encode()) for shape in encoded.dictionary.to_pylist()],
        np.int64,
    )
    return hashes[encoded.indices.to_numpy()] % N_SHAPES


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append the end-of-text token."""
    distinct, codes, offsets = TokenizedTexts.between_spaces(texts)
    vocabulary = pa.concat_arrays([distinct, pa.array([END_TOKEN], distinct.type)])
    return TokenizedTexts(
        vocabulary,
        np.insert(codes, offsets[1:], len(distinct)),
        offsets + np.arange(len(offsets)),
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each ``token`` with its ``count`` across all texts."""
    schema = arrow_schema(TOKEN_COUNTS)

    def count_partition_tokens(batches):
        freeze_worker_gc()
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                tokens = _tokenize(batch["text"][chunk])
                yield to_batch([tokens.distinct, np.bincount(tokens.codes)], schema)

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition_tokens, TOKEN_COUNTS
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _most_frequent(counts: DataFrame) -> pa.Table:
    """Return the ``HEAD_TOKENS`` most frequent tokens, using a count histogram to prefilter candidates."""
    histogram = (
        counts.groupBy(floor(4 * log2("count")))
        .agg(F.min("count"), count("*"))
        .collect()
    )
    min_count = n_candidates = 0
    for _, min_count, n_tokens in sorted(histogram, reverse=True):
        n_candidates += n_tokens
        if n_candidates >= HEAD_TOKENS:
            break
    return (
        counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "token")
        .limit(HEAD_TOKENS)
        .toArrow()
    )


class HeadVocabulary(NamedTuple):
    """The most frequent tokens with their counts and units, each shape's unit, and each unit's smoothed count."""

    tokens: pa.Array
    counts: np.ndarray
    units: np.ndarray
    shape_units: np.ndarray
    unit_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, own_vectors: int) -> HeadVocabulary:
        """Build the vocabulary, ordering units by descending count so each class holds units of similar frequency."""
        top_tokens = _most_frequent(
            counts.filter(octet_length("token").between(1, HEAD_TOKEN_BYTES))
        )
        shape = (
            when(col("token") == END_TOKEN, N_SHAPES)
            .otherwise(_token_shape("token"))
            .alias("shape")
        )
        by_shape = (
            counts.groupBy(shape)
            .agg(F.sum("count").alias("count"), count("*").alias("n"))
            .toArrow()
        )
        totals, n_distinct = np.zeros((2, N_SHAPES + 1))
        (
            totals[by_shape["shape"].to_numpy()],
            n_distinct[by_shape["shape"].to_numpy()],
        ) = (by_shape["count"], by_shape["n"])

        tokens = pa.concat_arrays(
            [
                pa.array([END_TOKEN]),
                top_tokens["token"].combine_chunks().cast(pa.string()),
            ]
        )
        head_counts = np.append(totals[N_SHAPES], top_tokens["count"].to_numpy())
        shapes = _token_shapes(tokens)
        n_units = math.ceil(math.sqrt(own_vectors + N_SHAPES)) ** 2
        shape_offset = n_units - N_SHAPES
        n_dedicated = min(
            own_vectors, 1 + np.count_nonzero(head_counts[1:] >= MIN_COUNT_FOR_UNIT)
        )
        dedicated_counts = head_counts[:n_dedicated] + SMOOTHING
        # A small corpus leaves some units unused. Assign them a negligible probability.
        unit_counts = np.full(n_units, 1e-12)
        unit_counts[:n_dedicated] = dedicated_counts
        unit_counts[shape_offset:] = (totals + SMOOTHING * (n_distinct + 1))[:N_SHAPES]
        unit_counts[shape_offset:] -= np.bincount(
            shapes[1:n_dedicated], dedicated_counts[1:], N_SHAPES
        )

        order = np.append(END, 1 + np.argsort(-unit_counts[1:], kind="stable"))
        units = np.argsort(order).astype(get_unit_dtype(n_units))
        head_units = np.append(
            units[:n_dedicated], units[shape_offset + shapes[n_dedicated:]]
        )
        return cls(
            tokens, head_counts, head_units, units[shape_offset:], unit_counts[order]
        )

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index in the head vocabulary (-1 if absent) and its unit."""
        indices = (
            pc.index_in(tokens, self.tokens.cast(tokens.type)).fill_null(-1).to_numpy()
        )
        units = self.units[indices]
        units[indices < 0] = self.shape_units[_token_shapes(tokens.filter(indices < 0))]
        return indices, units


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its training token ``counts`` (``n_tokens`` in total, ``n_distinct`` unique)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    head: HeadVocabulary
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        seed: int = 0,
        own_vectors: int = 12_288,
        stages: Mapping[int, int] = STAGES,
    ) -> LanguageModel:
        """Count and train on all tokens in ``docs``. Null or empty texts contribute only an end-of-text token.

        Up to ``own_vectors`` of the most frequent tokens, capped at ``HEAD_TOKENS``, get dedicated embeddings;
        scoring time scales with the square root of the unit count. Training uses shards of about two million tokens,
        and ``stages`` maps each stage's first shard to its batch size in tokens. The default schedule increases the
        batch size instead of decaying the learning rate, so a small corpus finishes within the first stage.
        """
        if own_vectors < 1 or 0 not in stages:
            raise ValueError(
                "own_vectors must be positive, and the first stage begin at shard 0"
            )
        counts = materialize(count_tokens(docs))
        n_tokens, n_distinct = counts.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        head = HeadVocabulary.of(counts, own_vectors)

        def encode(texts):
            tokens = _tokenize(texts)
            units = head.look_up(tokens.distinct)[1][tokens.codes]
            return pa.array(
                [
                    text_units.tobytes()
                    for text_units in np.split(units, tokens.offsets[1:-1])
                ]
            )

        units = chunked_udf(lambda: encode, "BINARY")(text_or_empty())
        encoded_docs = materialize(
            docs.select(xxhash64(doc_key()).alias("order"), units.alias("units"))
        )
        network = LogBilinear.from_counts(head.unit_counts, seed).fit(
            encoded_docs, n_tokens, seed, stages
        )
        return cls(counts, n_tokens, n_distinct, head, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each row.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of the unigram
        model ``(c + 0.1) / (N + 0.1*(V + 1))``. ``n_known`` counts the tokens seen in training. Only tokens
        outside the head vocabulary are shuffled, once per text that contains them.
        """
        partial_scores = docs.select(
            "doc_id", self._partial_scores().alias("partial")
        ).select("doc_id", "partial.*")
        # The generated row ids are nondeterministic, but stable once materialized.
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        tail = partial_scores.select("row", inline("tail"))
        tail_counts = Salting.of(tail, "token", min_rows=MIN_ROWS_PER_SALT).join(
            tail, self.counts, "token", "left"
        )
        tail_totals = tail_counts.groupBy("row").agg(
            F.sum(when(col("count").isNotNull(), col("n"))).alias("known"),
            F.sum(col("n") * log10(coalesce("count", lit(0)) + SMOOTHING)).alias(
                "log_counts"
            ),
        )
        return partial_scores.join(
            materialize(tail_totals).hint("merge"), "row", "left"
        ).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(known, 0) AS n_known",
            "base_score + coalesce(log_counts, 0) AS base_score",
            "score + coalesce(log_counts, 0) AS score",
        )

    def _partial_scores(self) -> Column:
        """Return a struct of the tail (non-head) tokens and the scores excluding those tokens' log counts."""
        head, network = self.head, self.network
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))

        def score_chunk(texts):
            distinct, codes, offsets = _tokenize(texts)
            head_indices, units = head.look_up(distinct)
            counts = np.where(head_indices < 0, 0, head.counts[head_indices])
            log_counts = np.where(head_indices < 0, 0, np.log10(counts + SMOOTHING))
            within_unit_scores = log_counts - np.log10(head.unit_counts[units])
            scores = (
                network.log_probabilities(units[codes]) / math.log(10)
                + within_unit_scores[codes]
            )
            token_metrics = (
                (counts > 0).astype(np.int64)[codes],
                (log_counts - log_total)[codes],
                scores,
            )

            in_tail = (head_indices < 0)[codes]
            pairs, pair_counts = np.unique(
                offsets_to_parent_indices(offsets)[in_tail] * len(distinct)
                + codes[in_tail],
                return_counts=True,
            )
            text_indices, tail_codes = np.divmod(pairs, len(distinct))
            tail_entries = pa.StructArray.from_arrays(
                [distinct.take(tail_codes), pair_counts], ["token", "n"]
            )
            tails = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
                tail_entries,
            )
            columns = [
                np.diff(offsets),
                *(np.add.reduceat(values, offsets[:-1]) for values in token_metrics),
                tails,
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_tokens", "n_known", "base_score", "score", "tail"]
            )

        return chunked_udf(lambda: score_chunk, PARTIAL_SCORES)(text_or_empty())
