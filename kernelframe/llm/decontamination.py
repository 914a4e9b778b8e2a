"""Detect passages that training documents share with a benchmark, using winnowing.

Each window of words is fingerprinted by the minimum hash of its k-grams. Adjacent windows usually have the same
minimum, so a text has far fewer fingerprints than windows, yet two texts that share a window always share
a fingerprint. See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.

1. Fingerprint the documents in one scan. A Bloom filter drops most non-matching fingerprints before the shuffle.
2. Join the remaining candidates with the benchmark's fingerprints.
3. Expand each match into the windows it represents, verify them by their words and merge them into spans.
   Verification is also an equi-join, so a phrase common to many items and documents only produces pairs
   that actually share a window.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    inline_outer,
    sort_array,
    struct,
)

from kernelframe.llm.chunks import (
    TokenizedTexts,
    chunked_udf,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from kernelframe.llm.columns import doc_key, text_or_empty
from kernelframe.llm.keys import KeyFilter
from kernelframe.llm.sieve import BloomFilter
from kernelframe.operators.joins import join_lookup
from kernelframe.storage import materialize

SEPARATORS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
PASSAGE_SCHEMA = (
    "STRUCT<fingerprint: BIGINT, width: INT, start: BIGINT, words: ARRAY<STRING>>"
)
CHUNK_SIZE = 1 << 20

# Takes fingerprints, their window width and the word counts of their texts. Returns the indices to keep.
FingerprintSelector = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize a chunk of texts into words."""
    normalized = [
        text.translate(SEPARATORS_AS_SPACES)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return TokenizedTexts.between_spaces(pa.array(normalized, pa.string()))


def winnow(
    hashes: np.ndarray, text_idx: np.ndarray, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of concatenated texts, with the start and end of the passage each represents.

    ``hashes`` holds one hash per word, and ``text_idx`` holds the index of each word's text.
    """
    gram = min(gram, width)
    n_windows = max(0, len(hashes) - width + 1)
    ngram_hashes = hash_ngrams(hashes, gram)
    min_hashes = ngram_hashes[:n_windows].copy()
    for shift in range(1, width - gram + 1):
        np.minimum(min_hashes, ngram_hashes[shift : shift + n_windows], out=min_hashes)
    starts = np.flatnonzero(text_idx[:n_windows] == text_idx[width - 1 :])
    min_hashes = min_hashes[starts]
    window_text_idx = text_idx[starts]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        window_text_idx[1:] != window_text_idx[:-1]
    )
    return (
        min_hashes[is_boundary[:-1]].view(np.int64),
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + width,
    )


@dataclass(frozen=True)
class Benchmark:
    """An index of benchmark items: their distinct ``fingerprints``, and each ``window`` with its ``item_id``."""

    fingerprints: DataFrame
    windows: DataFrame
    sieve: BloomFilter
    widths: tuple[int, ...]
    gram: int

    @classmethod
    def of(cls, items: DataFrame, window: int = 10, gram: int = 7) -> Benchmark:
        """Index every sequence of ``window`` consecutive words in the ``item_id, text`` rows.

        A shorter item is indexed as a single window. An item with no words or a null text matches nothing.
        ``gram`` does not affect results: shorter k-grams give fewer fingerprints but more false-positive candidates.
        """
        if not 1 <= gram <= window:
            raise ValueError("need 1 <= gram <= window")

        def select_matching_width(_, width, n_words):
            return np.flatnonzero(np.minimum(n_words, window) == width)

        winnowed = _select_passages(range(1, window + 1), gram, select_matching_width)
        passages = items.select("item_id", inline_outer(winnowed["passages"]))
        windows = materialize(
            _explode_windows(passages, "item_id", "fingerprint")
            .drop("start")
            .distinct()
        )
        fingerprints = materialize(windows.select("fingerprint").distinct())
        widths = tuple(windows.agg(sort_array(collect_set("width"))).first()[0])
        return cls(
            fingerprints,
            windows.select("window", "item_id"),
            BloomFilter.of(fingerprints),
            widths or (window,),
            gram,
        )

    def overlaps(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id, n_words``, matching ``spans``, their word count ``n_hit`` and ``item_ids``.

        A span is a 0-based, end-exclusive word range ``start, end``; adjacent spans are merged. Items that
        share an id count as one, and an item with a null id contributes matches but is not listed. A null text
        has no words, and duplicate rows each produce an output row.
        """
        return self._overlaps(docs).select(
            "doc.doc_id", "n_words", "n_hit", "spans", "item_ids"
        )

    def drop_contaminated(self, docs: DataFrame, max_share: float = 0.0) -> DataFrame:
        """Drop documents whose fraction of matched words exceeds ``max_share``. Clean ones are not shuffled."""
        contaminated = self._overlaps(docs).filter(
            col("n_hit") > max_share * col("n_words")
        )
        contaminated = materialize(contaminated.select("doc").distinct())
        candidates, clean = KeyFilter.of(contaminated, "doc").split(
            docs.select(struct("*").alias("row"), doc_key()), "doc"
        )
        return clean.select("row.*").union(
            candidates.join(contaminated, "doc", "left_anti").select("row.*")
        )

    def _overlaps(self, docs: DataFrame) -> DataFrame:
        bloom_filter = self.sieve
        winnowed = _select_passages(
            self.widths,
            self.gram,
            lambda fingerprints, *_: bloom_filter.passing(fingerprints),
        )
        # The row numbers are nondeterministic, but stable once materialized.
        scanned = docs.select(doc_key(), winnowed.alias("winnowed")).selectExpr(
            "doc",
            "winnowed.*",
            "size(winnowed.passages) > 0 AS is_suspect",
            "monotonically_increasing_id() AS row",
        )
        scanned = materialize(scanned)

        candidates = join_lookup(
            scanned.select("row", inline("passages")), self.fingerprints, "fingerprint"
        )
        verified = join_lookup(
            _explode_windows(candidates, "row"), self.windows, "window"
        )
        matches = verified.groupBy("row").agg(
            expr("collect_set(struct(start, start + width AS end)) AS windows"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        rows = scanned.drop("passages")
        result = rows.filter("is_suspect").join(
            _merge_windows_into_spans(matches).hint("merge"), "row", "left"
        )
        result = result.unionByName(
            rows.filter("NOT is_suspect"), allowMissingColumns=True
        )
        result = result.withColumns(
            {name: coalesce(name, array()) for name in ("spans", "item_ids")}
        )
        return result.withColumn(
            "n_hit",
            expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)"),
        )


def _select_passages(
    widths: Sequence[int], gram: int, selector: FingerprintSelector
) -> Column:
    """Return each text's ``n_words`` and the ``passages`` of its selected fingerprints for each window width."""

    def process_chunk(texts):
        words = split_words(texts)
        hashes = words.hashes()
        text_idx = offsets_to_parent_indices(words.offsets)
        n_words = np.diff(words.offsets)
        results = []
        for width in widths:
            fingerprints, starts, ends = winnow(hashes, text_idx, width, gram)
            selected = selector(fingerprints, width, n_words[text_idx[starts]])
            results.append(
                [
                    fingerprints[selected],
                    np.full(len(selected), width),
                    starts[selected],
                    ends[selected],
                ]
            )
        results = np.hstack(results)
        fingerprints, window_widths, starts, ends = results[:, np.argsort(results[2])]
        relative_starts = starts - words.offsets[text_idx[starts]]
        fields = (
            fingerprints,
            window_widths.astype(np.int32),
            relative_starts,
            words.runs(starts, ends),
        )
        passages = pa.StructArray.from_arrays(
            fields, ["fingerprint", "width", "start", "words"]
        )
        by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_idx[starts], minlength=len(texts))),
            passages,
        )
        return pa.StructArray.from_arrays([n_words, by_text], ["n_words", "passages"])

    return chunked_udf(
        lambda: process_chunk,
        f"n_words BIGINT, passages ARRAY<{PASSAGE_SCHEMA}>",
        CHUNK_SIZE,
    )(text_or_empty())


def _explode_windows(passages: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode passages into one row per window, with ``start``, ``width`` and its words' SHA-256 as ``window``."""
    digest = "unhex(sha2(array_join(slice(words, shift + 1, width), ' '), 256))"
    digests = f"transform(sequence(0, size(words) - width), shift -> {digest})"
    windows = passages.selectExpr(
        *keep_cols, "start", "width", f"posexplode({digests}) AS (shift, window)"
    )
    return windows.selectExpr(*keep_cols, "start + shift AS start", "width", "window")


def _merge_windows_into_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``windows`` into ``spans``.

    Starts and ends are sorted independently, so a gap occurs wherever an end precedes the next start.
    """
    bounds = matches.withColumns(
        {"starts": sort_array("windows.start"), "ends": sort_array("windows.end")}
    )
    span_starts = "filter(starts, (start, n) -> n = 0 OR start > ends[n - 1])"
    span_ends = "filter(ends, (end, n) -> n = size(ends) - 1 OR end < starts[n + 1])"
    spans = expr(
        f"zip_with({span_starts}, {span_ends}, (start, end) -> named_struct('start', start, 'end', end))"
    )
    return bounds.withColumn("spans", spans).drop("windows", "starts", "ends")
