"""NumPy views of Arrow batches, and the hashing that the operators do inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work through a batch in slices of about this many bytes, which bounds their temporary arrays.
SLICE_BYTES = 2**18

_ROW_OVERHEAD_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_packed_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into ranges whose ``sizes`` add up to ``limit`` at most. A larger item stands alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield start, stop
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes that keep each text whole. Null becomes empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    for start, stop in iter_packed_ranges(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES, limit
    ):
        yield texts[start:stop]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and the offsets between them, from 0."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow column of the lists ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """An Arrow column with one list per row of ``matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The inverse of ``matrix_rows``, for at least one list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these ``sizes`` start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first element and for each that differs, in any column, from the one before."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences that have each been extended by one element."""
    return mix(hashes * _HASH_BASE + following)


def hash_spans(
    data: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit polynomial hash of each ``data[start:stop]``, at a cost that does not depend on the spans' lengths."""
    powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=sums[1:])
    return mix(
        (sums[stops] - sums[starts])
        * powers[::-1][starts]
        * pow(_HASH_BASE, -len(data), 2**64)
    )


def lookup_vocab_indices(vocabulary: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The index of each key in the sorted ``vocabulary``; its length for a key that is not there."""
    if not len(vocabulary):
        return np.zeros(len(keys), np.int64)
    found = np.searchsorted(vocabulary, keys)
    return np.where(vocabulary.take(found, mode="clip") == keys, found, len(vocabulary))
