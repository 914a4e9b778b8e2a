"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

A short word is stored as a row of parts (token ids) and a contiguous row of merge ranks, one per adjacent
pair. Each step finds the minimum rank, merges that pair and updates the two neighbouring ranks. Steps are
vectorized across all distinct words in a chunk that have the same number of parts.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from kernelframe.llm.chunks import chunked_udf, lengths_to_offsets
from kernelframe.llm.columns import text_or_empty
from kernelframe.llm.pretokenizer import split_words

# Scanning is quadratic in a word's length, so longer words keep their ranks in a heap instead.
SHORT_WORD_BYTES = 64
NO_PART = -1
NO_MERGE = np.iinfo(np.int32).max
ENCODED_CHUNK_SIZE = 1 << 20
DECODED_CHUNK_SIZE = 1 << 20
# Bytes that map to themselves in a vocabulary file. The rest map to consecutive code points from U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def pair_key(left, right):
    """Pack two adjacent token ids into one int64 key. Accepts scalars or arrays."""
    return left * np.int64(1 << 32) + right


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary: token bytes indexed by id, and merges as (left, right, merged) ids in rank order."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> ByteBpe:
        """Load a ``tokenizers`` JSON file, ignoring truncation and padding. Only the driver needs the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(spec)
        remapped = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in VISIBLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(remapped)
        }
        vocab = spec["model"]["vocab"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, token_id in (vocab | special).items():
            tokens[token_id] = (
                token.encode()
                if token in special
                else bytes(map(char_to_byte.get, token))
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        byte_ids = np.array(
            [vocab[symbol] for symbol in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        return cls(pa.array(tokens), byte_ids, merges.reshape(-1, 3), special)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array. Special tokens get their own ids."""
        return chunked_udf(
            lambda: BpeMerger(self).encode, "ARRAY<INT>", ENCODED_CHUNK_SIZE
        )(text_or_empty(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens :meth:`encode` would produce, without sending the ids back to the JVM."""

        def make_counter():
            merger = BpeMerger(self)
            return lambda texts: pc.list_value_length(merger.encode(texts))

        return chunked_udf(make_counter, "INT", ENCODED_CHUNK_SIZE)(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        return chunked_udf(lambda: self.decode_chunk, "STRING", DECODED_CHUNK_SIZE)(ids)

    def decode_chunk(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists. See :meth:`decode`."""
        ids = id_lists.flatten().fill_null(NO_PART).to_numpy()
        token_lookup = pa.concat_arrays([self.tokens, pa.array([b""])])
        token_bytes = token_lookup.take(
            np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


class BpeMerger:
    """Applies a vocabulary's merges within one task."""

    def __init__(self, vocabulary: ByteBpe):
        self.vocabulary = vocabulary
        self.pairs = pd.Index(
            pair_key(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        )
        self.merged_ids = vocabulary.merges[:, 2].copy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts as token ids. Each distinct word is encoded only once."""
        words = split_words(texts.to_pylist(), self.vocabulary.special)
        ids_per_word = self.encode_words(words.distinct).take(words.codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        lengths = pc.binary_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)
        symbols = self.vocabulary.byte_ids[
            np.frombuffer(words.buffers()[2] or b"", np.uint8, starts[-1])
        ]
        # Allocate one slot per byte. Each word's ids are written to the start of its byte range.
        ids = np.full(len(symbols), NO_PART, np.int32)
        for token, token_id in self.vocabulary.special.items():
            is_token = pc.equal(words, token.encode()).to_numpy(zero_copy_only=False)
            ids[starts[:-1][is_token]] = token_id
            lengths = np.where(is_token, 0, lengths)
        for offsets, parts in self._merge_short(symbols, starts, lengths):
            ids[offsets[:, None] + np.arange(parts.shape[1])] = parts
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            parts = self._merge_long(
                symbols[starts[word_idx] : starts[word_idx + 1]].tolist()
            )
            ids[starts[word_idx] : starts[word_idx] + len(parts)] = parts
        is_id = ids != NO_PART
        return pa.ListArray.from_arrays(lengths_to_offsets(is_id)[starts], ids[is_id])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(pair_key(left, right).ravel())
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32).reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and token id rows of fully merged short words.

        Each merge shortens a word by one part, so it is next batched with the words of that byte length. Each
        row of parts is padded with ``NO_PART`` at both ends, and rank ``i`` is for parts ``i`` and ``i + 1``.
        """
        max_len = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
        offsets = starts[:0]
        parts = np.zeros((0, max_len + 2), np.int32)
        ranks = np.zeros((0, max_len + 1), np.int32)
        for width in range(max_len, 0, -1):
            new_offsets = starts[:-1][lengths == width]
            new_parts = np.full((len(new_offsets), width + 2), NO_PART, np.int32)
            new_parts[:, 1:-1] = symbols[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            parts = np.concatenate([parts, new_parts])
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )

            pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(pos)), pos] != NO_MERGE
            yield offsets[~can_merge], parts[~can_merge, 1:-1]
            offsets = offsets[can_merge]
            parts = parts[can_merge]
            ranks = ranks[can_merge]
            pos = pos[can_merge]

            rows = np.arange(len(pos))
            merged = parts[rows, pos] = self.merged_ids[ranks[rows, pos]]
            parts = _delete_cell_per_row(parts, pos + 1)
            ranks = _delete_cell_per_row(ranks, pos)
            ranks[rows, pos - 1] = self._ranks(parts[rows, pos - 1], merged)
            ranks[rows, pos] = self._ranks(merged, parts[rows, pos + 1])

    @cached_property
    def _merge_of(self) -> dict[tuple[int, int], tuple[int, int]]:
        merges = self.vocabulary.merges.tolist()
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(merges)
        }

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long word using a heap and a linked list, in the same order as :meth:`_merge_short`."""
        parts = [NO_PART, *symbols, NO_PART]
        merge_lookup = self._merge_of
        heap = []
        prev_pos = list(range(-1, len(parts) - 1))
        next_pos = list(range(1, len(parts) + 1))

        def push_candidate(pos):
            if merge := merge_lookup.get((parts[pos], parts[next_pos[pos]])):
                heapq.heappush(heap, (merge, pos))

        for pos in range(1, len(symbols)):
            push_candidate(pos)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merge_lookup.get((parts[pos], parts[right])) == merge:
                parts[pos], parts[right] = merge[1], NO_PART
                next_pos[pos] = next_pos[right]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [part for part in parts if part != NO_PART]


def _delete_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Delete one cell from each row."""
    n_rows, width = matrix.shape
    return np.delete(matrix, np.arange(n_rows) * width + columns).reshape(
        n_rows, width - 1
    )


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("the file does not describe a byte-level BPE tokenizer")
    options = [
        (spec, "normalizer"),
        (pre_tokenizer, "add_prefix_space"),
        (model, "dropout"),
        (model, "ignore_merges"),
    ]
    options += [(model, "continuing_subword_prefix"), (model, "end_of_word_suffix")]
    options += [
        (token, name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if unsupported := sorted({name for section, name in options if section.get(name)}):
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
