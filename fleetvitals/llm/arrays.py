"""NumPy and Arrow array helpers for code that runs on executors.

Variable-length values are stored as a flat array plus `offsets`: value i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetvitals.functions.text import WHITE_SPACE

# Process text in chunks of this many bytes so that task memory does not depend on Spark's batch size.
TEXT_BYTES = 1 << 20

_IS_SPACE_OR_NEWLINE = np.isin(np.arange(256), list(b" \n"))
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in WHITE_SPACE]
)


def raise_malloc_trim_threshold() -> None:
    """Make this process retain up to 16 MB of freed memory for reuse instead of requesting new pages.

    glibc sets its trim threshold to twice the largest block freed so far. The block allocated here is never accessed.
    """
    np.empty(8 << 20, np.uint8)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def stretches(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each with a total size below `limit` when its last item is excluded."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int = TEXT_BYTES) -> list[slice]:
    return stretches(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `max_bytes` bytes of `column`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts_by_bytes(batch[column], max_bytes)
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values are the raw bytes of the elements between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_whitespace_splits(data: np.ndarray) -> list[int]:
    """Return split points about `TEXT_BYTES` apart in one text's bytes, each at the start of a whitespace run."""
    splits = []
    for target in range(TEXT_BYTES, len(data), TEXT_BYTES):
        window = data[target - 1 : target + TEXT_BYTES]
        splits += (
            target
            + np.flatnonzero(
                _IS_SPACE_OR_NEWLINE[window[1:]]
                & ~_IS_WHITESPACE_LAST_BYTE[window[:-1]]
            )[:1]
        ).tolist()
    return splits


def in_sections(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split long texts at word boundaries and yield batches of sections, in order, with their source text indices.

    This keeps a task's per-character arrays small regardless of text length.
    """
    data, offsets = flatten_binary(texts)
    starts, text_indices = offsets[:-1], np.arange(len(texts))
    for i in np.flatnonzero(np.diff(offsets) > TEXT_BYTES)[::-1]:
        splits = [
            offsets[i] + split
            for split in find_whitespace_splits(data[offsets[i] : offsets[i + 1]])
        ]
        starts, text_indices = np.insert(starts, i + 1, splits), np.insert(
            text_indices, i + 1, [i] * len(splits)
        )
    sections = binary_array(data, np.append(starts, len(data))).view(pa.string())
    return (
        (sections[chunk], text_indices[chunk])
        for chunk in slice_texts_by_bytes(sections, TEXT_BYTES)
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and offsets of an array of numeric lists, which must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    flat, offsets = flatten_lists(lists)
    return flat.reshape(len(lists), offsets[1])


class UnionFind:
    """Disjoint sets over `range(size)`. `root` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_unmerged := self.root[left] != self.root[right]).any():
            left = self.root[left[is_unmerged]]
            right = self.root[right[is_unmerged]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents


class PieceCache:
    """Cache of token ids per text piece. `encode` is called only for cache misses and returns int32 ids as bytes.

    A full cache evicts its newest entries first (LIFO), because frequent pieces tend to appear early.
    """

    CAPACITY = 1_000_000
    LONGEST_PIECE = 48

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all pieces as a flat array, with each piece's offsets into it."""
        dict_array = pieces.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        piece_ids = list(map(self._known.get, distinct))
        cache_misses = [i for i, ids in enumerate(piece_ids) if ids is None]
        while self._known and len(self._known) + len(cache_misses) > self.CAPACITY:
            self._known.popitem()
        for i, ids in zip(
            cache_misses, self._encode([distinct[i] for i in cache_misses])
        ):
            piece_ids[i] = ids
            if len(distinct[i]) <= self.LONGEST_PIECE:
                self._known[distinct[i]] = ids
        data, offsets = flatten_binary(
            pa.array(piece_ids, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(np.int32), offsets // 4
