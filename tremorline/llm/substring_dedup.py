"""Substring deduplication: remove every passage of a given length that occurs more than once in a corpus.

For any two positions, a difference cover modulo a period guarantees a shift smaller than the period that maps both
onto the cover (Burkhardt and Kärkkäinen, 2003). Two identical windows therefore share a shorter *anchor* that starts
at a cover position in both documents, so only anchors need to be counted across the whole corpus. Each duplicate
anchor is then extended to the candidate windows that contain it, and only those are counted at full length.

Both counts look for hashes that occur exactly *once*. This needs only an aggregation with a map-side combine, so even
a passage shared by a third of the corpus is never collected or self-joined. Windows are compared by 128-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    struct,
)

from tremorline.llm.arrays import (
    binary_column,
    in_slices,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    struct_column,
)
from tremorline.llm.corpus import (
    DOC_KEY_COLUMNS,
    wrap_with_doc_key,
    unwrap_documents,
    checkpoint_step,
)
from tremorline.llm.hashing import WordSpans, hash_windows
from tremorline.scratch import ScratchSpace

WINDOW_WORDS = 35
# Perfect difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_DEDUP_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: long, length: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame, scratch: ScratchSpace, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from `text` every window of `window_words` words that also occurs at another position in any document.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed, including the first. Only the removed words and their trailing whitespace are deleted.

    Every row is returned with `n_words`, `n_removed` and `removed_spans` (zero-based start and length, in words),
    overwriting any columns with those names. A null text stays null and has no words. Rows with a null or duplicate
    doc_id are treated as separate documents, so all passages in a duplicated row count as duplicates.
    """
    scanner = _WindowScanner(window_words)
    keyed_docs = wrap_with_doc_key(docs)
    unique_anchors = checkpoint_step(
        scratch,
        _find_unique_positions(
            keyed_docs.drop("row"), scanner.anchors, "lone_anchors", ["hash"]
        ),
    )
    keyed_docs = keyed_docs.join(unique_anchors.rows, DOC_KEY_COLUMNS, "left")
    docs_with_anchors = keyed_docs.select(*DOC_KEY_COLUMNS, "text", "lone_anchors")
    unique_windows = checkpoint_step(
        scratch,
        _find_unique_positions(
            docs_with_anchors, scanner.extensions, "lone_windows", ["high", "low"]
        ),
    )

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def remove_passages(
        texts: pa.Array, anchor_bitmaps: pa.Array, window_bitmaps: pa.Array
    ) -> pa.Array:
        return in_slices(scanner.cut, texts, anchor_bitmaps, window_bitmaps)

    keyed_docs = keyed_docs.join(unique_windows.rows, DOC_KEY_COLUMNS, "left")
    return unwrap_documents(
        keyed_docs.select(
            "row",
            remove_passages("row.text", "lone_anchors", "lone_windows").alias("cut"),
        ),
        text=coalesce("cut.text", "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
    )


def _find_unique_positions(
    docs: DataFrame,
    extract_hashes: Callable[..., tuple[np.ndarray, ...]],
    output_column: str,
    hash_columns: list[str],
) -> DataFrame:
    """Return bitmap blocks for each document, marking the word positions whose hash is unique in the corpus.

    `extract_hashes` takes the words of a batch slice and the columns after `text`, and returns positions and hashes.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"])
            ):
                words = WordSpans.of(chunk["text"])
                positions, *hashes = extract_hashes(
                    words, *chunk.columns[len(DOC_KEY_COLUMNS) + 1 :]
                )
                row_indices = (
                    np.searchsorted(words.offsets, positions, side="right") - 1
                )
                columns = [
                    *chunk.select(DOC_KEY_COLUMNS).take(row_indices).columns,
                    (positions - words.offsets[row_indices]).astype(np.int32),
                ]
                yield pa.record_batch(
                    [*columns, *hashes], [*DOC_KEY_COLUMNS, "position", *hash_columns]
                )

    occurrence_schema = ", ".join(
        [
            "doc long, tag int, position int",
            *(f"{column} long" for column in hash_columns),
        ]
    )
    return (
        docs.mapInArrow(emit_occurrences, occurrence_schema)
        .groupBy(*hash_columns)
        .agg(
            count("*").alias("occurrences"),
            *(F.min(column).alias(column) for column in (*DOC_KEY_COLUMNS, "position")),
        )
        .filter("occurrences = 1")
        .groupBy(*DOC_KEY_COLUMNS, expr("shiftright(position, 6) AS block"))
        .agg(expr("bit_or(shiftleft(1L, position % 64)) AS bits"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list(struct("block", "bits")).alias(output_column))
    )


@dataclass(frozen=True)
class _WindowScanner:
    """Runs the three deduplication passes over a slice of documents. Positions are word indices within the slice."""

    width: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a window needs at least one word")

    @property
    def period(self) -> int:
        """The largest period that keeps anchors at least 2/5 of the window. Shorter anchors would match by chance."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or 5 * period <= 3 * self.width
        )

    @property
    def anchor_width(self) -> int:
        return self.width - self.period + 1

    def anchors(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(self._is_anchor(words))
        return positions, hash_windows(words.hashes(), positions, self.anchor_width)

    def extensions(
        self, words: WordSpans, unique_anchors: pa.Array
    ) -> tuple[np.ndarray, ...]:
        positions = np.flatnonzero(self._is_extension(words, unique_anchors))
        hashes = words.hashes()
        return positions, *(
            hash_windows(hashes, positions, self.width, seed) for seed in (1, 2)
        )

    def cut(
        self, texts: pa.Array, unique_anchors: pa.Array, unique_windows: pa.Array
    ) -> pa.Array:
        """Remove duplicate passages and return `_DEDUP_RESULT_SCHEMA` structs, with null text for unchanged rows."""
        words = WordSpans.of(texts)
        duplicate_starts = np.flatnonzero(
            self._is_extension(words, unique_anchors)
            & ~_bitmaps_to_word_mask(words, unique_windows)
        )
        row_indices = np.searchsorted(words.offsets, duplicate_starts, side="right") - 1
        is_span_start = (np.diff(duplicate_starts, prepend=0) > self.width) | (
            np.diff(row_indices, prepend=-1) != 0
        )
        span_starts = duplicate_starts[is_span_start]
        span_rows = row_indices[is_span_start]
        span_ends = duplicate_starts[np.roll(is_span_start, -1)] + self.width
        span_offsets = np.searchsorted(span_rows, np.arange(len(texts) + 1))
        n_removed = np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets])

        text_ends = words.byte_offsets[1:] - 1
        next_word_starts = np.append(words.starts, len(words.data))[span_ends]
        span_byte_lengths = (
            np.minimum(next_word_starts, text_ends[span_rows])
            - words.starts[span_starts]
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(words.starts[span_starts], span_byte_lengths)] = (
            keep_mask[text_ends]
        ) = False
        cleaned_offsets = (
            words.byte_offsets
            - np.arange(len(texts) + 1)
            - lengths_to_offsets(span_byte_lengths)[span_offsets]
        )
        cleaned_texts = binary_column(words.data[keep_mask], cleaned_offsets).view(
            pa.string()
        )
        spans = struct_column(
            start=span_starts - words.offsets[span_rows], length=span_ends - span_starts
        )
        return struct_column(
            n_words=words.counts,
            n_removed=n_removed,
            spans=list_column(spans, span_offsets),
            text=pc.if_else(n_removed > 0, cleaned_texts, None),
        )

    def _is_anchor(self, words: WordSpans) -> np.ndarray:
        positions_in_doc = concat_ranges(0, words.counts)
        doc_lengths = np.repeat(words.counts, words.counts)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions_in_doc % self.period
        ]
        return (
            in_cover
            & (positions_in_doc + self.anchor_width <= doc_lengths)
            & (doc_lengths >= self.width)
        )

    def _is_extension(self, words: WordSpans, unique_anchors: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a full window containing a duplicate anchor."""
        duplicate_prefix_sums = lengths_to_offsets(
            self._is_anchor(words) & ~_bitmaps_to_word_mask(words, unique_anchors)
        )
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.width + 1, 0)
        )
        is_extension = np.zeros(len(words), bool)
        is_extension[starts] = (
            duplicate_prefix_sums[starts + self.period] > duplicate_prefix_sums[starts]
        )
        return is_extension


def _bitmaps_to_word_mask(words: WordSpans, bitmaps: pa.Array) -> np.ndarray:
    """Unpack each document's bitmap blocks into a boolean mask over its words."""
    blocks = bitmaps.flatten()
    block_starts = np.repeat(
        words.offsets[:-1], bitmaps.value_lengths().fill_null(0).to_numpy()
    )
    block_starts += 64 * blocks.field("block").to_numpy()
    set_bits = np.flatnonzero(
        np.unpackbits(blocks.field("bits").to_numpy().view(np.uint8), bitorder="little")
    )
    word_mask = np.zeros(len(words), bool)
    word_mask[block_starts[set_bits >> 6] + (set_bits & 63)] = True
    return word_mask
