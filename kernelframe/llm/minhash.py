"""Shingle sets, b-bit MinHash signatures, and a multi-index for searching signatures by Hamming distance.

See Li and König, "b-Bit Minwise Hashing", 2010, and Norouzi, Punjani and Fleet, "Fast Search in Hamming
Space with Multi-Index Hashing", 2012.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from kernelframe.llm.chunks import (
    TokenizedTexts,
    chunked_udf,
    hash_ngrams,
    mix_hashes,
    lengths_to_offsets,
)
from kernelframe.llm.columns import text_or_empty

# A signature has one symbol of b = 8 bits for each hash function.
N_SYMBOLS = 128
SYMBOL_BITS = 8
SHINGLES_PER_STEP = 1024
SHINGLE_BYTES = 8
SKETCH_SCHEMA = "n_shingles BIGINT, digest BINARY, signature BINARY"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text shorter than ``width`` words produces a single shingle, and a text without words produces none.
    """
    words = TokenizedTexts.between_spaces(texts)
    word_hashes, sets = words.hashes(), []
    for start, end in pairwise(words.offsets):
        hashes = hash_ngrams(word_hashes[start:end], max(1, min(width, end - start)))
        hashes.sort()
        sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return sets


def shingles(text: Column | str, width: int) -> Column:
    """Return a text's full shingle set, serialized as bytes for :func:`jaccard_at_least`."""

    def serialize_shingles(texts):
        return pa.array([hashes.tobytes() for hashes in shingle_sets(texts, width)])

    return chunked_udf(lambda: serialize_shingles, "BINARY")(text_or_empty(text))


def minhash_blocking_key(
    text: Column | str = "text", width: int = 5, n_min_hashes: int = 2
) -> Column:
    """Compute a blocking key from a text's smallest shingle hashes, without a shuffle. Null if it has no words.

    Duplicates share a key, as do texts with Jaccard similarity ``s`` with probability about ``s ** n_min_hashes``.
    """

    def compute_keys(texts):
        min_hashes = (hashes[:n_min_hashes] for hashes in shingle_sets(texts, width))
        return pa.array(
            [
                xxhash.xxh3_64_intdigest(hashes) >> 1 if len(hashes) else None
                for hashes in min_hashes
            ],
            "int64",
        )

    return chunked_udf(lambda: compute_keys, "BIGINT")(text_or_empty(text))


def sketch(text: Column | str, width: int, seed: int) -> Column:
    """Return a struct of a text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its ``signature``."""
    masks, multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=(2, N_SYMBOLS, 1), dtype=np.uint32
    )
    multipliers |= 1

    def compute_signature(hashes):
        min_hashes = np.full(N_SYMBOLS, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            permuted = (
                hashes[start : start + SHINGLES_PER_STEP].astype(np.uint32) ^ masks
            )
            permuted *= multipliers
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (
            (mix_hashes(min_hashes.astype(np.uint64)) >> np.uint64(64 - SYMBOL_BITS))
            .astype(np.uint8)
            .tobytes()
        )

    def compute_sketches(texts):
        sets = shingle_sets(texts, width)
        columns = [
            list(map(func, sets))
            for func in (len, xxhash.xxh3_128_digest, compute_signature)
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    return chunked_udf(lambda: compute_sketches, SKETCH_SCHEMA)(text_or_empty(text))


def as_ratio(threshold: float) -> Fraction:
    """Convert a float threshold such as 0.85 to a fraction for exact arithmetic."""
    return Fraction(threshold).limit_denominator(10**6)


def jaccard_at_least(
    threshold: float, sets: list[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a predicate that tests which candidate sets meet the Jaccard ``threshold`` with a query set.

    Sets must be non-empty. The comparison uses integer arithmetic, so it is exact.
    """
    ratio = as_ratio(threshold)
    sizes = np.array([len(data) // SHINGLE_BYTES for data in sets])
    offsets = lengths_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(
        np.frombuffer(b"".join(sets), np.uint64), return_inverse=True
    )

    def meets_threshold(query, candidates):
        in_query = np.zeros(len(unique_shingles), np.uint8)
        in_query[shingle_ids[offsets[query] : offsets[query + 1]]] = 1
        overlap = np.add.reduceat(
            in_query.take(shingle_ids), offsets[:-1], dtype=np.int64
        )[candidates]
        return ratio.denominator * overlap >= ratio.numerator * (
            sizes[query] + sizes[candidates] - overlap
        )

    return meets_threshold


@dataclass(frozen=True)
class MultiIndex:
    """Finds every pair of signatures that differ in at most ``radius`` symbols.

    Signatures are split into ``radius // 2 + 1`` chunks. By the pigeonhole principle, a pair within the radius
    has a chunk with at most one mismatch. Each signature is therefore indexed once per symbol, keyed by that
    symbol's chunk with the symbol omitted, so every pair within the radius shares at least one bucket.
    """

    radius: int

    @classmethod
    def for_similarity(cls, threshold: float, miss_rate: float) -> MultiIndex:
        """Create the smallest-radius index whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        p_mismatch = (1 - threshold) * (1 - 2**-SYMBOL_BITS)
        distances = range(N_SYMBOLS + 1)
        cdf = accumulate(
            math.comb(N_SYMBOLS, d)
            * p_mismatch**d
            * (1 - p_mismatch) ** (N_SYMBOLS - d)
            for d in distances
        )
        return cls(
            next(
                (d for d, recall in zip(distances, cdf) if recall >= 1 - miss_rate),
                N_SYMBOLS,
            )
        )

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Explode ``node, signature`` rows into one ``group, node`` row per bucket, with the bucket key as ``group``."""
        chunks = np.array_split(np.arange(N_SYMBOLS), self.radius // 2 + 1)
        positions_sql = ", ".join(
            f"({chunk[0]}, {omitted}, {chunk[-1]})"
            for chunk in chunks
            for omitted in chunk
        )
        exploded = signatures.selectExpr(
            "node",
            "signature",
            f"inline(array({positions_sql})) AS (first, hole, last)",
        )
        key_parts_sql = "substring(signature, first + 1, hole - first), substring(signature, hole + 2, last - hole)"
        return exploded.selectExpr(f"xxhash64(hole, {key_parts_sql}) AS group", "node")

    def within_radius(
        self, signatures: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a predicate that tests which candidate signatures are within the Hamming radius of a query."""
        symbols = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, N_SYMBOLS)
        return (
            lambda query, candidates: (symbols[candidates] != symbols[query]).sum(
                axis=1, dtype=np.uint8
            )
            <= self.radius
        )
