"""Helpers for running Python UDFs over a text column in bounded-size chunks and tokenizing those chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from kernelframe.functions.runtime import release_memory, freeze_worker_gc

# Processing a chunk uses about 40 times its size in memory.
CHUNK_SIZE = 1 << 19
TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}
# Minimum size counted per row, which also caps the number of rows in a chunk.
MIN_ROW_SIZE = 1 << 10
SPACE = ord(" ")
# The odd multiplier of the SplitMix64 finalizer.
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def configure_text_batches(spark: SparkSession) -> None:
    """Set session-wide batch sizes suitable for whole documents, unless they are already configured.

    Spark's defaults suit short rows. With documents, a batch takes tens of megabytes on-heap, off-heap and in Python.
    """
    for key, value in TEXT_BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Slice an array of strings or lists into chunks of about ``chunk_size`` bytes or elements. No row is split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    ends = np.maximum(lengths.fill_null(0).to_numpy(), MIN_ROW_SIZE).cumsum()
    chunk_starts = np.flatnonzero(np.diff(ends // chunk_size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(values)])
    )


def chunked_udf(
    setup: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF. ``setup`` runs once per task and returns the per-chunk function."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        freeze_worker_gc()
        process_chunk = setup()
        for batch in batches:
            for rows in chunk_slices(batch, chunk_size):
                yield process_chunk(batch[rows])
        release_memory()

    return arrow_udf(process_batches, return_type)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * MIX_MULTIPLIER
    return values ^ values >> np.uint64(27)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``width`` words."""
    ngram_hashes = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for offset in range(width):
        ngram_hashes = mix_hashes(
            ngram_hashes + hashes[offset : offset + len(ngram_hashes)]
        )
    return ngram_hashes


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a chunk of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase A-Z and tokenize on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def cut_at(
        cls, data: bytes, starts: np.ndarray, text_offsets: np.ndarray
    ) -> TokenizedTexts:
        """Split ``data`` at the byte offsets ``starts``, which must include the start of every text."""
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(data)).astype(np.int32)),
            pa.py_buffer(data),
        ]
        encoded = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the words in each ``[start, end)`` range, with positions relative to the whole chunk."""
        offsets = lengths_to_offsets(ends - starts)
        positions = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], ends - starts
        )
        return pa.ListArray.from_arrays(
            offsets, self.distinct.take(self.codes[positions])
        )


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def letter_codes(text: str) -> np.ndarray:
    """Return the code points of the text's lowercased letter sequences, separated and surrounded by single spaces."""
    codes = code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    keep_mask = np.ones(len(codes), bool)
    np.logical_or(is_letter[1:], is_letter[:-1], out=keep_mask[1:])
    return np.where(is_letter, codes, SPACE)[keep_mask]
