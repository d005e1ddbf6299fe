"""Task-local multiplication of two blocks of a sparse binary matrix."""

import numpy as np

from tremorline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Dense multiplication is cheaper for a column that contributes to more than this fraction of the output cells.
_DENSE_SHARE = 1 / 512
_CELLS_AT_ONCE = 2**21


def overlap_counts(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> np.ndarray:
    """Compute `L @ R.T` for two sparse binary matrices in CSR form, with distinct column ids in each row.

    Products from rare columns are accumulated individually. Frequent columns use dense panels of bounded size.
    """
    column_ids, column_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    (left_rows, left_starts), (right_rows, right_starts) = (
        _transpose_sparse(indices, offsets, len(column_ids))
        for indices, offsets in zip(
            np.split(column_indices, [len(left)]), (left_offsets, right_offsets)
        )
    )
    height = len(left_offsets) - 1
    width = len(right_offsets) - 1
    left_counts = np.diff(left_starts)
    right_counts = np.diff(right_starts)
    pair_counts = left_counts * right_counts
    overlaps = np.zeros((height, width), np.int64)
    is_dense = pair_counts > _DENSE_SHARE * height * width

    dense_columns = np.flatnonzero(is_dense)
    panel_width = _CELLS_AT_ONCE // max(height, width) + 1
    for panel_columns in np.split(
        dense_columns, range(panel_width, len(dense_columns), panel_width)
    ):
        lhs = _build_dense_panel(left_rows, left_starts, panel_columns, height)
        rhs = _build_dense_panel(right_rows, right_starts, panel_columns, width)
        overlaps += (lhs.T @ rhs).astype(np.int64)

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for chunk in np.split(
        sparse_columns,
        np.flatnonzero(
            np.diff(np.cumsum(pair_counts[sparse_columns]) // _CELLS_AT_ONCE)
        )
        + 1,
    ):
        pair_columns = np.repeat(chunk, pair_counts[chunk])
        lhs, rhs = np.divmod(
            concat_ranges(0, pair_counts[chunk]), right_counts[pair_columns]
        )
        np.add.at(
            overlaps,
            (
                left_rows[left_starts[pair_columns] + lhs],
                right_rows[right_starts[pair_columns] + rhs],
            ),
            1,
        )
    return overlaps


def _transpose_sparse(
    columns: np.ndarray, offsets: np.ndarray, column_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Transpose a sparse matrix, returning the row indices grouped by column and the column offsets."""
    return offsets_to_row_indices(offsets)[np.argsort(columns)], lengths_to_offsets(
        np.bincount(columns, minlength=column_count)
    )


def _build_dense_panel(
    rows: np.ndarray, starts: np.ndarray, columns: np.ndarray, row_count: int
) -> np.ndarray:
    counts = starts[columns + 1] - starts[columns]
    panel = np.zeros((len(columns), row_count), np.float32)
    panel[
        np.repeat(np.arange(len(columns)), counts),
        rows[concat_ranges(starts[columns], counts)],
    ] = 1
    return panel
