"""A Bloom filter over 64-bit hashes, used to prefilter rows before a selective join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from kernelframe.functions.batches import reduce_partitions

BITS_PER_HASH = 32
MIN_BYTES = 1 << 17
MAX_BYTES = 1 << 25
# Odd multipliers taken from SplitMix64, one per probe.
PROBES = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class BloomFilter:
    """Tests hashes for set membership, with no false negatives and few false positives.

    Its size is capped at ``MAX_BYTES`` so it can be shipped with tasks. A saturated filter passes more false
    positives to the exact check downstream, which costs time but does not affect results.
    """

    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a Bloom filter from a DataFrame with a single ``BIGINT`` column."""
        n_bytes = min(
            MAX_BYTES,
            max(MIN_BYTES, 1 << (hashes.count() * BITS_PER_HASH // 8).bit_length()),
        )

        def build_partition_bitmap(batches):
            bits = np.zeros(n_bytes, np.uint8)
            for batch in batches:
                for multiplier in PROBES:
                    np.bitwise_or.at(
                        bits,
                        *_get_bit_positions(batch[0].to_numpy(), multiplier, n_bytes),
                    )
            yield bits

        return cls(
            reduce_partitions(
                hashes,
                build_partition_bitmap,
                np.bitwise_or,
                np.zeros(n_bytes, np.uint8),
            )
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        indices = np.arange(len(hashes))
        for multiplier in PROBES:
            byte_offsets, masks = _get_bit_positions(
                hashes[indices], multiplier, len(self.bits)
            )
            indices = indices[self.bits[byte_offsets] & masks > 0]
        return indices


def _get_bit_positions(
    hashes: np.ndarray, multiplier: np.uint64, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and bit mask for each hash."""
    bit_offsets = (
        hashes.view(np.uint64) * multiplier
        >> np.uint64(65 - (8 * n_bytes).bit_length())
    ).view(np.int64)
    return bit_offsets >> 3, np.uint8(1) << (bit_offsets & 7).astype(np.uint8)
