"""Ragged array helpers for use within a task: flat NumPy values plus row start offsets.

Between tasks, the arrays are packed into binary columns, which Spark treats as opaque bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike

# Odd multipliers taken from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SLICE_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_to_offsets(row_indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the offsets of ``num_rows`` rows, given each value's row index in ascending order."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a binary column."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets, treating null rows as empty."""
    column = whole(column.cast(pa.large_binary())).fill_null(b"")
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def delta_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode rows of ascending 32-bit integers for much better compression."""
    deltas = np.diff(values, prepend=0)
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[row_starts] = values[row_starts]
    return pack(deltas.astype(np.int32), offsets)


def delta_decode(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = unpack(column, np.int32)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slices(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with ``target_bytes`` of ``column``, plus at most one extra row."""
    for batch in batches:
        row_starts = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        slice_starts = np.flatnonzero(changes(row_starts // target_bytes))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of positions where any column differs from its previous value.

    The first position is always True.
    """
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit hashes.

    A plain sort with the indices packed into the low bits is several times faster, and leaves
    the data nearly sorted for the final stable sort.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    approx_order = (np.sort(sort_keys) & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    hashes = (hashes ^ hashes >> 30) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ hashes >> 27) * _MIX_MULTIPLIERS[1]
    return hashes ^ hashes >> 31


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return 64-bit word hashes and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(whole(texts).fill_null(""))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_ids = words.indices.to_numpy()
    # Drop the empty words produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(word_ids == words.dictionary.index(b"").as_py())
    offsets = word_lists.offsets.to_numpy()
    return hashes[np.delete(word_ids, empty_indices)], offsets - np.searchsorted(
        empty_indices, offsets
    )


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start position within the row and 64-bit hash of each sliding window."""
    window_offsets = lengths_to_offsets(
        np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    row_indices = offsets_to_row_indices(window_offsets)
    starts = np.arange(len(row_indices)) - window_offsets[row_indices]
    window_hashes = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for i in range(window_size):
        window_hashes = (
            window_hashes * _GOLDEN_RATIO_64 + hashes[i : i + len(window_hashes)]
        )
    return row_indices, starts, window_hashes[offsets[row_indices] + starts]
