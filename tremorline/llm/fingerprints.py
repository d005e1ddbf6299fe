"""Similarity digests built from statistically improbable features.

Based on Roussev, "Data fingerprinting with similarity digests" (2010). Each byte window of a text is ranked by how
rare its entropy is in the corpus. A window is selected as a feature if it is the rarest in enough sliding
neighbourhoods. Features are inserted into a chain of small Bloom filters, so a digest grows with its text (about
6 percent of the text size) and an edit only affects the features it touches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tremorline.llm.arrays import (
    binary_column,
    in_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
    to_utf8_buffer,
)
from tremorline.llm.hashing import mix64, hash_spans

# About five words.
WINDOW_BYTES = 32
ENTROPY_CLASSES = 1001
# Windows below this class are runs of one or two characters, which are rare but uninformative.
MIN_ENTROPY_CLASS = 200
# A feature must be the rarest in this many neighbourhoods of WINDOW_BYTES consecutive windows.
MIN_POPULARITY = 8

FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Overlap counts only if it exceeds the expected random overlap by this many standard deviations.
SIGNIFICANCE = 4.0

_FILTER_BITS = 8 * FILTER_BYTES
_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class EntropyRanking:
    """Corpus-wide window counts per entropy class. Digests are only comparable if built with the same ranking."""

    window_counts: tuple[int, ...]

    @classmethod
    def measure(cls, docs: DataFrame) -> Self:
        """Count the windows in `text` by entropy class. Each task emits one histogram regardless of input size."""

        def count_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(ENTROPY_CLASSES, np.int64)
            for batch in batches:
                for rows in slice_by_bytes(batch["text"]):
                    classes = _compute_entropy_classes(
                        *to_utf8_buffer(batch["text"][rows])
                    )
                    counts += np.bincount(classes, minlength=ENTROPY_CLASSES + 1)[:-1]
            yield pa.record_batch(
                {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts}
            )

        histograms_df = docs.select("text").mapInArrow(
            count_windows, "entropy long, windows long"
        )
        totals = dict(histograms_df.groupBy("entropy").sum("windows").collect())
        return cls(tuple(totals.get(entropy, 0) for entropy in range(ENTROPY_CLASSES)))

    def ranks(self) -> np.ndarray:
        """Return each class's rank: rarest first, then the low-entropy classes, then the no-window sentinel."""
        classes = np.arange(ENTROPY_CLASSES)
        order = np.lexsort((classes, self.window_counts, classes < MIN_ENTROPY_CLASS))
        return np.append(np.argsort(order), ENTROPY_CLASSES)


def digest(text: Column | str, ranking: EntropyRanking) -> Column:
    """Compute a text's digest as a binary chain of Bloom filters. It depends only on the text and the ranking.

    Null or empty text has an empty digest. Any other text has at least one feature, falling back to the whole text.
    """
    ranks = ranking.ranks()

    @arrow_udf("binary")
    def similarity_digest(texts: pa.Array) -> pa.Array:
        return in_slices(lambda text_slice: _compute_digests(text_slice, ranks), texts)

    return similarity_digest(text)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of set bits that two digests share, from 0 to 1, corrected for random overlap.

    Each filter is matched to the filter it overlaps most in the other chain. Identical digests score 1, even if both
    are empty; an empty and a non-empty digest score 0. Nulls count as empty.
    """

    @arrow_udf("double")
    def digest_likeness(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(
            left_digests.fill_null(b"").to_pylist(),
            right_digests.fill_null(b"").to_pylist(),
        )
        return pa.array([_compare_digests(*pair) for pair in pairs], pa.float64())

    return digest_likeness(left, right)


def _compute_entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window starting at each byte, or ENTROPY_CLASSES if no full window fits.

    Entropy decreases as the sum of c * log2(c) over the byte counts c increases. The sum is updated incrementally
    from the counts of the bytes entering and leaving the window. Integer arithmetic avoids floating-point drift.
    """
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)])
    matches_ahead, matches_behind = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += is_match
        matches_behind[distance:] += is_match

    counts = np.arange(1, WINDOW_BYTES + 1)
    terms = counts * np.log2(counts)
    steps = np.diff(
        np.rint(terms / terms[-1] * (ENTROPY_CLASSES - 1) * 2**16), prepend=0
    ).astype(np.int32)
    deltas = steps.take(matches_behind)
    deltas[WINDOW_BYTES:] -= steps.take(matches_ahead[:-WINDOW_BYTES])
    classes = (
        ENTROPY_CLASSES
        - 1
        - (np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 : -1] >> 16)
    )
    classes[_tail_positions(offsets, WINDOW_BYTES - 1)] = ENTROPY_CLASSES
    return classes


def _tail_positions(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the positions of the last `length` bytes of each text."""
    lengths = np.minimum(np.diff(offsets), length)
    return concat_ranges(offsets[1:] - lengths, lengths)


def _select_popular_windows(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the start positions of windows that rank first in at least MIN_POPULARITY neighbourhoods.

    Ties go to the leftmost window. The last WINDOW_BYTES - 1 positions of each text have no window, so a
    neighbourhood never contains windows from two texts.
    """
    padding = np.full(WINDOW_BYTES - 1, ENTROPY_CLASSES << 32)
    rolling_min = np.concatenate(
        [
            padding,
            (ranks << 32).take(_compute_entropy_classes(data, offsets))
            | np.arange(len(data)),
        ]
    )
    width = 1
    while width < WINDOW_BYTES:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width *= 2
    run_starts = np.flatnonzero(run_start_mask(rolling_min))
    popular = rolling_min[
        run_starts[np.diff(run_starts, append=len(rolling_min)) >= MIN_POPULARITY]
    ]
    return popular[popular >> 32 < ENTROPY_CLASSES] & (2**32 - 1)


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    windows = _select_popular_windows(data, offsets, ranks)
    window_offsets = np.searchsorted(windows, offsets)
    sizes = np.diff(offsets)
    short_rows = np.flatnonzero((sizes > 0) & (sizes < WINDOW_BYTES))
    rows = np.concatenate([offsets_to_row_indices(window_offsets), short_rows])
    lengths = np.concatenate([np.full(len(windows), WINDOW_BYTES), sizes[short_rows]])
    features = hash_spans(data, np.concatenate([windows, offsets[short_rows]]), lengths)

    _, unique_indices = np.unique(
        features + mix64(rows.astype(np.uint64)), return_index=True
    )
    sorted_indices = unique_indices[np.lexsort((unique_indices, rows[unique_indices]))]
    return _build_bloom_filter_chains(
        features[sorted_indices],
        np.bincount(rows[unique_indices], minlength=len(texts)),
    )


def _build_bloom_filter_chains(
    features: np.ndarray, feature_counts: np.ndarray
) -> pa.Array:
    chain_offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        np.repeat(chain_offsets[:-1], feature_counts)
        + concat_ranges(0, feature_counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], _FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        features, bit_indices = np.divmod(features, _FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    return binary_column(np.packbits(bits), chain_offsets * FILTER_BYTES)


def _compare_digests(left: bytes, right: bytes) -> float:
    if left == right or not left or not right:
        return float(left == right)
    left_filters, right_filters = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for chain in (left, right)
    )
    left_bits, right_bits = (
        np.bitwise_count(chain).sum(axis=1, dtype=float)
        for chain in (left_filters, right_filters)
    )
    left_matched = 0.0
    right_matched = np.zeros(len(right_filters))
    batch_size = max(1, _PAIRS_PER_BATCH // len(right_filters))
    for start in range(0, len(left_filters), batch_size):
        filters = left_filters[start : start + batch_size, None]
        bits = left_bits[start : start + batch_size, None]
        expected_overlap = bits * right_bits / _FILTER_BITS
        excess = (
            np.bitwise_count(filters & right_filters).sum(axis=2) - expected_overlap
        )
        excess[excess < SIGNIFICANCE * np.sqrt(expected_overlap)] = 0
        # Rescale, because a shared bit only adds to the excess if it would not also have been set by chance.
        left_matched += (excess / (1 - right_bits / _FILTER_BITS)).max(axis=1).sum()
        right_matched = np.maximum(
            right_matched, (excess / (1 - bits / _FILTER_BITS)).max(axis=0)
        )
    return min(
        1.0, (left_matched + right_matched.sum()) / (left_bits.sum() + right_bits.sum())
    )
