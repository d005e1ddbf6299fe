"""Vectorised, language-independent statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tremorline.llm.arrays import (
    offsets_to_row_indices,
    value_counts_per_row,
    run_start_mask,
)
from tremorline.llm.hashing import WordSpans, hash_spans

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-?",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_SENTENCE_ENDS = list(b".?\"'")
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_WORDS = 5


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return byte, word and line statistics for each full text, keyed by name. All are 0 for a null or empty text."""
    words = WordSpans.of(texts)
    return _byte_statistics(words) | _word_statistics(words) | _line_statistics(words)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _row_means(
    values: np.ndarray, row_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return _safe_ratio(np.bincount(row_indices, values, len(counts)), counts)


def _byte_statistics(words: WordSpans) -> dict[str, np.ndarray]:
    text_count = len(words.counts)
    bin_indices = (
        np.repeat(np.arange(text_count) * 256, np.diff(words.byte_offsets)) + words.data
    )
    histogram = np.bincount(bin_indices, minlength=text_count * 256).reshape(
        text_count, 256
    )
    histogram[:, ord("\n")] -= 1
    byte_counts = histogram.sum(axis=1)
    probabilities = _safe_ratio(histogram, byte_counts[:, None])
    class_counts = {
        byte_class: histogram[:, list(codes)].sum(axis=1)
        for byte_class, codes in _BYTE_CLASSES.items()
    }
    return {
        "bytes": byte_counts,
        "byte_entropy": -(
            probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
        ).sum(axis=1),
        **{
            f"{byte_class}_share": _safe_ratio(count, byte_counts)
            for byte_class, count in class_counts.items()
        },
    }


def _word_statistics(words: WordSpans) -> dict[str, np.ndarray]:
    row_indices = offsets_to_row_indices(words.offsets)
    counts = words.counts
    lengths = words.stops - words.starts
    hashes = words.hashes()
    _, frequencies, distinct_offsets = value_counts_per_row(hashes, words.offsets)
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(
        max_frequencies, offsets_to_row_indices(distinct_offsets), frequencies
    )
    ends_in_symbol = np.isin(words.data[words.stops - 1], list(_BYTE_CLASSES["symbol"]))
    return {
        "words": counts,
        "mean_word_bytes": _row_means(lengths, row_indices, counts),
        "short_word_share": _row_means(
            lengths <= _SHORT_WORD_BYTES, row_indices, counts
        ),
        "long_word_share": _row_means(lengths >= _LONG_WORD_BYTES, row_indices, counts),
        "symbol_word_share": _row_means(ends_in_symbol, row_indices, counts),
        "stutter_share": _row_means(
            ~(run_start_mask(hashes) | run_start_mask(row_indices)), row_indices, counts
        ),
        "distinct_word_share": _safe_ratio(np.diff(distinct_offsets), counts),
        "top_word_share": _safe_ratio(max_frequencies, counts),
    }


def _line_statistics(words: WordSpans) -> dict[str, np.ndarray]:
    """Compute line statistics, ignoring blank lines and each line's leading and trailing whitespace."""
    line_word_offsets = np.unique(
        np.append(
            0, np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        )
    )
    starts = words.starts[line_word_offsets[:-1]]
    stops = words.stops[line_word_offsets[1:] - 1]
    offsets = np.searchsorted(line_word_offsets[:-1], words.offsets)
    row_indices = offsets_to_row_indices(offsets)
    counts = np.diff(offsets)
    _, _, distinct_offsets = value_counts_per_row(
        hash_spans(words.data, starts, stops - starts), offsets
    )
    return {
        "lines": counts,
        "words_per_line": _safe_ratio(words.counts, counts),
        "short_line_share": _row_means(
            np.diff(line_word_offsets) < _SHORT_LINE_WORDS, row_indices, counts
        ),
        "sentence_line_share": _row_means(
            np.isin(words.data[stops - 1], _SENTENCE_ENDS), row_indices, counts
        ),
        "repeated_line_share": _safe_ratio(counts - np.diff(distinct_offsets), counts),
    }
