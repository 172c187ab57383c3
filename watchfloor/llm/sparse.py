"""Compressed sparse row (CSR) integer matrices, multiplied with Gustavson's algorithm (1978)."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from watchfloor.llm import arrays

TERMS_PER_BATCH = 2**20


class CsrMatrix(NamedTuple):
    """A CSR matrix. Row i's sorted ``columns`` and ``values`` are at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def height(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return arrays.offsets_to_row_indices(self.offsets)

    def transposed(self) -> CsrMatrix:
        return from_entries(
            self.columns, self.rows(), self.values, (self.width, self.height)
        )


def runs(offsets: np.ndarray) -> CsrMatrix:
    """Build an incidence matrix whose row i has ones in columns ``offsets[i]:offsets[i + 1]``."""
    width = int(offsets[-1])
    return CsrMatrix(offsets, np.arange(width), np.ones(width, np.int64), width)


def from_entries(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> CsrMatrix:
    """Build a matrix from coordinate (COO) entries in any order, summing duplicates."""
    height, width = shape
    flat_indices = rows * width + columns
    if (flat_indices[1:] < flat_indices[:-1]).any():
        order = order_of(flat_indices, height * width)
        flat_indices = flat_indices[order]
        rows = rows[order]
        columns = columns[order]
        values = values[order]
    group_starts = np.flatnonzero(arrays.changes(flat_indices))
    if len(group_starts) < len(flat_indices):
        prefix_sums = arrays.lengths_to_offsets(values)[
            np.append(group_starts, len(flat_indices))
        ]
        rows = rows[group_starts]
        columns = columns[group_starts]
        values = np.diff(prefix_sums)
    return CsrMatrix(
        arrays.lengths_to_offsets(np.bincount(rows, minlength=height)),
        columns,
        values,
        width,
    )


def order_of(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit integers between 0 and ``upper_bound``."""
    return arrays.stable_argsort(
        keys.view(np.uint64) << np.uint64(64 - upper_bound.bit_length())
    )


def product(
    left: CsrMatrix, right: CsrMatrix, terms_per_batch: int = TERMS_PER_BATCH
) -> CsrMatrix:
    """Compute ``left @ right``, building each output row as a weighted sum of rows of ``right``.

    The cost is proportional to the number of non-zero terms. Rows are processed in batches of about
    ``terms_per_batch`` terms, and each batch is summed before the next one starts.
    """
    right_starts = right.offsets[left.columns]
    lengths = right.offsets[left.columns + 1] - right_starts
    term_offsets = arrays.lengths_to_offsets(lengths)
    row_term_offsets = term_offsets[left.offsets]

    def multiply_batch(start_row: int, end_row: int) -> CsrMatrix:
        entry_slice = slice(left.offsets[start_row], left.offsets[end_row])
        left_indices = np.repeat(
            np.arange(entry_slice.start, entry_slice.stop), lengths[entry_slice]
        )
        right_indices = (
            np.arange(row_term_offsets[start_row], row_term_offsets[end_row])
            + right_starts[left_indices]
            - term_offsets[left_indices]
        )
        rows = arrays.offsets_to_row_indices(row_term_offsets[start_row : end_row + 1])
        products = left.values[left_indices] * right.values[right_indices]
        return from_entries(
            rows,
            right.columns[right_indices],
            products,
            (end_row - start_row, right.width),
        )

    split_points = np.flatnonzero(np.diff(row_term_offsets[:-1] // terms_per_batch)) + 1
    batches = [
        multiply_batch(*bounds)
        for bounds in pairwise([0, *split_points.tolist(), left.height])
    ]
    return CsrMatrix(
        arrays.lengths_to_offsets(
            np.concatenate([np.diff(batch.offsets) for batch in batches])
        ),
        np.concatenate([batch.columns for batch in batches]),
        np.concatenate([batch.values for batch in batches]),
        right.width,
    )
