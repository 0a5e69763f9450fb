"""Block multiplication for a sparse document-by-shingle incidence matrix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from vouchermart.llm.hashing import sorted_unique

# Columns with more nonzeros than this in the right block are cheaper to multiply densely.
SPARSE_COLUMN_THRESHOLD = 8
PANEL_COLUMNS = 4096


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and ``right``.

    Products for sparse columns are accumulated entry by entry. Dense columns, which near-duplicates
    have in common, are multiplied in dense panels.
    """
    (left_cols, left_rows), (right_cols, right_rows) = _sort_entries_by_column(
        left
    ), _sort_entries_by_column(right)
    offsets = right_cols.searchsorted(left_cols)
    right_nnz = right_cols.searchsorted(left_cols, "right") - offsets

    sparse_nnz = np.where(right_nnz <= SPARSE_COLUMN_THRESHOLD, right_nnz, 0)
    entries = np.repeat(
        offsets - (np.cumsum(sparse_nnz) - sparse_nnz), sparse_nnz
    ) + np.arange(sparse_nnz.sum())
    flat_indices = np.repeat(left_rows, sparse_nnz) * len(right) + right_rows[entries]
    counts = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_cols = sorted_unique(left_cols[right_nnz > SPARSE_COLUMN_THRESHOLD])
    for start in range(0, len(dense_cols), PANEL_COLUMNS):
        panel_cols = dense_cols[start : start + PANEL_COLUMNS]
        left_panel = _build_dense_panel(left_cols, left_rows, len(left), panel_cols)
        right_panel = _build_dense_panel(right_cols, right_rows, len(right), panel_cols)
        counts += (left_panel @ right_panel.T).astype(np.int64)
    return counts


def _sort_entries_by_column(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    cols = np.concatenate(sets)
    order = cols.argsort()
    return cols[order], np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]


def _build_dense_panel(
    cols: np.ndarray, rows: np.ndarray, num_rows: int, panel_cols: np.ndarray
) -> np.ndarray:
    entry_range = slice(
        cols.searchsorted(panel_cols[0]), cols.searchsorted(panel_cols[-1], "right")
    )
    panel_indices = panel_cols.searchsorted(cols[entry_range])
    in_panel = panel_cols[panel_indices] == cols[entry_range]
    panel = np.zeros((num_rows, len(panel_cols)), np.float32)
    panel[rows[entry_range][in_panel], panel_indices[in_panel]] = 1
    return panel
