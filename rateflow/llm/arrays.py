"""Small array helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to at most ``limit``. A larger item gets a slice of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item starts when all are laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``starts``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the joined bytes of strings without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Join the ``lists`` between each two ``offsets`` into one."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def union_components(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Each node's least connected node, given those ``roots`` so far and new links from ``first`` to ``second``."""
    roots = roots.copy()
    while (apart := roots[first] != roots[second]).any():
        first = roots[first[apart]]
        second = roots[second[apart]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped
    return roots
