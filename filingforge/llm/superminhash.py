"""Column functions for word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each shingle draws a permutation of the signature's slots and generates a candidate value between j and j + 1 for the
slot at rank j. Each slot keeps its minimum. As in plain MinHash, two sets match in a slot with probability equal to
their Jaccard similarity, but a shingle that is the minimum of one slot is less likely to be that of another, which
lowers the variance. Later ranks cannot change a fully populated signature, so a set of n shingles and m slots needs
about n + m log m updates instead of n x m.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filingforge.llm.arrays import (
    extend_hashes,
    to_list_array,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    mark_run_starts,
    spread,
    iter_text_slices,
)
from filingforge.llm.frames import sanitize_utf8

# Slot indices must fit in one byte.
MAX_SLOTS = 256

# A candidate value packs its rank above a random fraction of this many bits. The remaining random bits select the slot.
FRACTION_BITS = 40
RANK_STEP = 0x9E3779B97F4A7C15

_EMPTY_SLOT = np.iinfo(np.uint64).max
_TEXT_BYTES_PER_BATCH = 2**19


class Banding(NamedTuple):
    """LSH parameters: ``bands`` bands of ``rows`` slots. Two sets are a candidate pair if any band matches in full."""

    bands: int
    rows: int

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in no band (a false negative)."""
        return (1 - similarity**self.rows) ** self.bands


def choose_banding(similarity: float, max_miss_rate: float) -> Banding:
    """Choose the longest bands (fewest false positives) that satisfy ``max_miss_rate`` at the given ``similarity``."""
    for rows in range(MAX_SLOTS, 0, -1):
        if (banding := Banding(MAX_SLOTS // rows, rows)).miss_probability(
            similarity
        ) <= max_miss_rate:
            return banding
    raise ValueError(
        f"{MAX_SLOTS} slots miss pairs of similarity {similarity} more often than {max_miss_rate}"
    )


def shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the distinct shingles of a full text as a sorted array of 64-bit hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Texts with fewer than ``shingle_words`` words form a
    single shingle. Null or blank texts return an empty array.
    """

    @arrow_udf("ARRAY<LONG>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        batches = _iter_shingle_sets(texts, shingle_words)
        return pa.concat_arrays(
            [
                to_list_array(hashes.view(np.int64), offsets)
                for hashes, offsets in batches
            ]
        )

    return shingle_set_udf(sanitize_utf8(text))


def sketch(text: Column | str, shingle_words: int, banding: Banding) -> Column:
    """Summarize a text's ``shingle_set`` as a struct of its ``size``, 128-bit ``digest`` and hashed LSH ``bands``."""

    def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        signatures = compute_signatures(
            hashes, offsets, banding.bands * banding.rows
        ).reshape(-1, *banding)
        band_hashes = np.arange(banding.bands, dtype=np.uint64)
        for row in range(banding.rows):
            band_hashes = extend_hashes(band_hashes, signatures[:, :, row])
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        band_lists = to_list_array(
            band_hashes.ravel().view(np.int64), np.arange(len(offsets)) * banding.bands
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, band_lists], ["size", "digest", "bands"]
        )

    @arrow_udf("size LONG, digest BINARY, bands ARRAY<LONG>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_sketches(*batch)
                for batch in _iter_shingle_sets(texts, shingle_words)
            ]
        )

    return sketch_udf(sanitize_utf8(text))


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one signature row of ``num_slots`` values per set in the flattened array of hashed ``elements``.

    Each rank is vectorized across all elements, advancing each element's Fisher-Yates shuffle by one step. A set's
    elements are dropped from later iterations once all of its slots are filled.
    """
    # minimum.at is fast only if the signatures and candidate values have the same dtype, which NumPy would not infer.
    signatures = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT, np.uint64)
    set_ids = np.arange(len(signatures))
    sizes = np.diff(offsets)
    row_offsets = offsets_to_segment_ids(offsets) * num_slots
    for rank in range(num_slots):
        random_bits = mix(elements + (rank + 1) * RANK_STEP % 2**64)
        swap_indices = rank + (
            (random_bits >> FRACTION_BITS) * (num_slots - rank) >> 64 - FRACTION_BITS
        ).view(np.int64)
        if rank:
            slots = permutations[perm_offsets + swap_indices]
            permutations[perm_offsets + swap_indices] = permutations[
                perm_offsets + rank
            ]
        else:
            slots = swap_indices
        np.minimum.at(
            signatures.ravel(),
            row_offsets + slots,
            random_bits & (2**FRACTION_BITS - 1) | rank << FRACTION_BITS,
        )

        is_active = (signatures[set_ids].max(axis=1) == _EMPTY_SLOT) & (sizes > 0)
        if not is_active.any():
            break
        if rank == 0 or not is_active.all():
            keep_mask = np.repeat(is_active, sizes)
            set_ids = set_ids[is_active]
            sizes = sizes[is_active]
            elements = elements[keep_mask]
            row_offsets = row_offsets[keep_mask]
            # Large sets finish after the first rank, so permutations are only allocated for elements of small sets.
            perm_offsets = (
                perm_offsets[keep_mask]
                if rank
                else np.arange(len(elements)) * num_slots
            )
        if rank == 0:
            permutations = np.tile(np.arange(num_slots).astype(np.uint8), len(elements))
            permutations[perm_offsets + swap_indices[keep_mask]] = 0
    return signatures


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return their flattened word hashes with per-text offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def _iter_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened, sorted shingle sets and their offsets for each batch of texts."""
    for batch in iter_text_slices(texts, _TEXT_BYTES_PER_BATCH):
        word_hashes, word_offsets = _hash_words(batch)
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        starts = spread(word_offsets[:-1], shingle_counts)
        offsets = sizes_to_offsets(shingle_counts)
        hashes = word_hashes[starts]
        text_lengths = np.repeat(word_counts, shingle_counts)
        for step in range(1, shingle_words):
            hashes = np.where(
                text_lengths > step,
                extend_hashes(hashes, word_hashes.take(starts + step, mode="clip")),
                hashes,
            )
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = mark_run_starts(hashes, offsets_to_segment_ids(offsets))
        yield hashes[is_first], sizes_to_offsets(is_first)[offsets]
