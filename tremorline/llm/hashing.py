"""Vectorised 64-bit hashing of byte spans, words and word windows. Hashes are deterministic across machines."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tremorline.llm.arrays import lengths_to_offsets, concat_ranges, to_utf8_buffer

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length spans of a byte array in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        mix64(chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, chunk_counts)
    chunks = (
        chunk_view[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    chunk_hashes = mix64(
        mix64(chunks) + chunk_offsets.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
    )
    return mix64(hashes)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts, tokenised on ASCII whitespace.

    Word i is data[starts[i]:stops[i]]. `offsets` holds the text boundaries as word indices, and `byte_offsets`
    holds them as positions in `data`, where each text is terminated by a newline.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, byte_offsets = to_utf8_buffer(texts, terminator="\n")
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        stops = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, stops, np.searchsorted(starts, byte_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.stops - self.starts)


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, seed: int = 0
) -> np.ndarray:
    """Compute signed rolling hashes of word windows in O(1) per window. The seed selects the hash function."""
    base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 5
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(base, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)
