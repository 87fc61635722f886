"""NumPy kernels for ``repeats``: window anchor selection and suffix radix sort.

A window is the first ``window_size`` bytes of a suffix. Its anchor (minimizer) is the leftmost fixed-length substring
with the minimum hash. Identical windows have the same anchor, and adjacent windows usually share one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from filingforge.llm.arrays import (
    sizes_to_offsets,
    iter_packed_ranges,
    mark_run_starts,
    hash_spans,
    spread,
)

# Texts are hashed in chunks of this many windows. Chunks are aligned to the start of each text, so its runs are
# deterministic even if a task retry batches the texts differently.
WINDOWS_PER_CHUNK = 2**16
MAX_WINDOW = 2**16

_POSITION_BITS = 18
_DIGIT_BYTES = 8


class WindowRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, spanning [``starts``, ``stops``) in the texts at ``rows``.

    ``occurrences`` counts the positions of the anchor in each run, which can exceed one in periodic text.
    """

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> Iterator[WindowRuns]:
    """Partition the windows of the texts in ``data`` into runs of at most 2 x ``window_size`` windows."""
    chunk_counts = -(-np.diff(offsets) // WINDOWS_PER_CHUNK)
    rows = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        offsets[rows]
        + spread(np.zeros_like(chunk_counts), chunk_counts) * WINDOWS_PER_CHUNK
    )
    stops = np.minimum(starts + WINDOWS_PER_CHUNK, offsets[rows + 1] - window_size + 1)
    for first, last in iter_packed_ranges(
        np.diff(starts, append=len(data)), WINDOWS_PER_CHUNK
    ):
        chunk_ids = first + np.flatnonzero(starts[first:last] < stops[first:last])
        if chunk_ids.size:
            block_start = starts[chunk_ids[0]]
            block = data[block_start : stops[chunk_ids[-1]] + window_size - 1]
            runs = _compute_chunk_runs(
                block,
                starts[chunk_ids] - block_start,
                stops[chunk_ids] - block_start,
                window_size,
                anchor_size,
            )
            text_ids = rows[chunk_ids[runs.rows]]
            shift = block_start - offsets[text_ids]
            yield runs._replace(
                rows=text_ids, starts=runs.starts + shift, stops=runs.stops + shift
            )


def _compute_chunk_runs(
    block: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    window_size: int,
    anchor_size: int,
) -> WindowRuns:
    hashes = hash_spans(
        block, slice(0, len(block) - anchor_size + 1), slice(anchor_size, None)
    )
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    num_candidates = window_size - anchor_size + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_boundary = np.append(mark_run_starts(minimizers), True)
    is_boundary[starts] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_ids = np.searchsorted(starts, boundaries[:-1], "right") - 1
    in_chunk = boundaries[:-1] < stops[chunk_ids]
    chunk_ids = chunk_ids[in_chunk]
    run_starts = boundaries[:-1][in_chunk]
    run_stops = boundaries[1:][in_chunk]
    anchors = hashes[minimizers[run_starts] % 2**_POSITION_BITS].view(np.int64)
    first_runs = np.flatnonzero(
        mark_run_starts(
            anchors, chunk_ids, (run_starts - starts[chunk_ids]) // window_size
        )
    )
    counts = np.diff(first_runs, append=len(chunk_ids))
    return WindowRuns(
        chunk_ids[first_runs],
        run_starts[first_runs],
        run_stops[first_runs + counts - 1],
        anchors[first_runs],
        counts,
    )


def find_unique_windows(
    data: np.ndarray, offsets: np.ndarray, buckets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment, start and stop of each run of windows that are unique across their bucket's segments."""
    window_counts = np.diff(offsets) - window_size + 1
    suffixes = spread(offsets[:-1], window_counts)
    is_unique = np.ones(len(data), bool)
    is_unique[
        find_repeated_suffixes(
            data, suffixes, np.repeat(buckets, window_counts), window_size
        )
    ] = False
    unique_mask = is_unique[suffixes]
    window_offsets = sizes_to_offsets(window_counts)
    is_boundary = np.append(mark_run_starts(unique_mask), True)
    is_boundary[window_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1][unique_mask[boundaries[:-1]]]
    stops = boundaries[1:][unique_mask[boundaries[:-1]]]
    segments = np.searchsorted(window_offsets, starts, "right") - 1
    return segments, starts - window_offsets[segments], stops - window_offsets[segments]


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ``suffixes`` that share their first ``depth`` bytes with another suffix in the same group.

    ``group_ids`` must be ascending. Uses a most-significant-digit radix sort with eight-byte digits: each pass sorts
    and splits the groups whose members differ in the next digit, then drops singleton groups, which are unique.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digit_at = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    suffixes = suffixes.copy()
    is_group_start = mark_run_starts(group_ids)
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_at[offset:][suffixes] >> 8 * max(
            0, offset + _DIGIT_BYTES - depth
        )
        if (digit_changed := mark_run_starts(digits) & ~is_group_start).any():
            group_ids = np.cumsum(is_group_start)
            needs_split = np.zeros(group_ids[-1] + 1, bool)
            needs_split[group_ids[digit_changed]] = True
            members = np.flatnonzero(needs_split[group_ids])
            order = members[np.lexsort((digits[members], group_ids[members]))]
            suffixes[members], digits[members] = suffixes[order], digits[order]
            is_group_start |= mark_run_starts(digits)
        if (is_singleton := is_group_start & np.append(is_group_start[1:], True)).any():
            suffixes = suffixes[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return suffixes
