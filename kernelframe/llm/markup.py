"""Text markup for compression: lowercase words with delimiters that expose word boundaries to the compressor.

A word is a run of letters and digits. Each symbol is a separate word, as is each character of a script written
without spaces. Words are wrapped in angle brackets and padded to a length that zstandard can match. Adjacent
words are separated by two bytes of their bigram hash, so a match extends across a word boundary only if the
dictionary contains the same bigram.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kernelframe.llm.chunks import (
    TokenizedTexts,
    hash_ngrams,
    mix_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from kernelframe.llm.sieve import BloomFilter

SEPARATORS = bytes(range(32)) + rb"""!"'(),-./:;<=>?[\]`{}~"""
AS_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
# Symbols, non-ASCII punctuation, Thai and Lao, kana, Han and emoji.
STANDALONE_CHAR_PATTERN = re.compile(
    r"[#$%&*+@^_|\xa0-\xbf\u0e00-\u0eff\u2000-\u206f\u3000-\u9fff\U0001f300-\U0001faff]"
)
PADDED_WORD_BYTES = 5


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize a chunk of texts into lowercase words."""
    normalized = [
        STANDALONE_CHAR_PATTERN.sub(r" \g<0> ", text.lower())
        .encode()
        .translate(AS_SPACES)
        for text in texts.to_pylist()
    ]
    return TokenizedTexts.between_spaces(pa.array(normalized, pa.string()))


def mark_up_texts(texts: pa.Array) -> list[bytes]:
    """Encode each text in the markup format described in the module docstring."""
    words = split_words(texts)
    bracketed = [
        b"<%b>  " % _pad_word(word)
        for word in words.distinct.cast("binary").to_numpy(zero_copy_only=False)
    ]
    marked_words = pa.array(bracketed, pa.binary()).take(words.codes)
    offsets = lengths_to_offsets(pc.binary_length(marked_words).to_numpy())
    data = np.frombuffer(marked_words.buffers()[2], np.uint8).copy()
    bigram_hashes = hash_ngrams(words.hashes(), 2)
    data[offsets[1:-1] - 2], data[offsets[1:-1] - 1] = (
        bigram_hashes.astype(np.uint8) | 128,
        (bigram_hashes >> 8).astype(np.uint8) | 128,
    )
    return [
        data[start : max(start, end - 2)].tobytes()
        for start, end in pairwise(offsets[words.offsets])
    ]


def phrase_hashes(texts: pa.Array, max_words: int) -> pa.ListArray:
    """Return the hashes of each text's distinct phrases of two to ``max_words`` words."""
    _, text_indices, hashes, _ = np.hstack(
        [
            np.zeros((4, 0), np.int64),
            *_distinct_ngrams(split_words(texts), 2, max_words),
        ]
    )
    return _group_by_text(text_indices, pa.array(hashes), len(texts))


def terms(texts: pa.Array, max_words: int, phrases: BloomFilter) -> pa.ListArray:
    """Return each text's distinct words, plus its distinct space-joined phrases that pass the Bloom filter."""
    words = split_words(texts)
    starts, text_indices, _, widths = np.hstack(
        list(_distinct_ngrams(words, 1, max_words, phrases))
    )
    return _group_by_text(
        text_indices,
        pc.binary_join(words.runs(starts, starts + widths), " "),
        len(texts),
    )


def _pad_word(word: bytes) -> bytes:
    return (
        word
        if len(word) >= PADDED_WORD_BYTES
        else ((word + b"=") * 3)[:PADDED_WORD_BYTES]
    )


def _distinct_ngrams(
    words: TokenizedTexts,
    min_words: int,
    max_words: int,
    phrases: BloomFilter | None = None,
) -> Iterator[np.ndarray]:
    """For each n-gram width, yield the start, text index, hash and width of the n-grams, deduplicated per text."""
    word_hashes = words.hashes()
    text_indices = offsets_to_parent_indices(words.offsets)
    for width in range(min_words, max_words + 1):
        ngram_hashes = hash_ngrams(word_hashes, width)
        starts = (
            phrases.passing(ngram_hashes)
            if phrases and width > 1
            else np.arange(len(ngram_hashes))
        )
        starts = starts[text_indices[starts] == text_indices[starts + width - 1]]
        starts = starts[
            np.unique(
                mix_hashes(ngram_hashes[starts]) + text_indices[starts].view(np.uint64),
                return_index=True,
            )[1]
        ]
        yield np.array(
            [
                starts,
                text_indices[starts],
                ngram_hashes[starts].view(np.int64),
                np.full(len(starts), width),
            ]
        )


def _group_by_text(
    text_indices: np.ndarray, values: pa.Array, n_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)),
        values.take(np.argsort(text_indices)),
    )
