"""Small helpers for NumPy work inside Arrow tasks."""

from __future__ import annotations

import ctypes
import sys

import numpy as np
import pyarrow as pa


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather values at flat indices known to be in bounds; about twice as fast as indexing."""
    return values.take(indices, out=out, mode="wrap")


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits of shape (..., class, row) to class probabilities."""
    probabilities = logits - logits.max(axis=-2, keepdims=True)
    np.exp(probabilities, out=probabilities)
    probabilities /= probabilities.sum(axis=-2, keepdims=True)
    return probabilities


def raise_mmap_threshold() -> None:
    """Stop glibc from returning each mid-sized temporary array to the kernel.

    Freeing one large block raises the dynamic mmap threshold, below which memory is reused.
    Without this, page faults account for about half the runtime of image and boosting tasks.
    """
    np.empty(30 * 2**20, np.uint8)


def release_freed_memory() -> None:
    """Release memory cached by Arrow and glibc, since a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
