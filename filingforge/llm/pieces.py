"""Encode texts as sampled SentencePiece segmentations, and decode them losslessly.

Subword regularisation (Kudo, 2018) samples a segmentation instead of taking the best one. Forward filtering sums the
weights of all segmentations up to each position; backward sampling then draws pieces from last to first. Each random
draw is a hash of the row key and the text position, so results do not depend on partitioning.

A byte pair that occurs in no piece is a boundary in every segmentation. The lattice is split at these boundaries into
units, mostly words. Each task runs the forward pass once per distinct unit, vectorised across the units of a slice.
"""

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from filingforge.llm.arrays import (
    to_binary_array,
    extend_hashes,
    flatten_bytes,
    to_list_array,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_text_slices,
)
from filingforge.llm.frames import as_column

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK, _UNKNOWN_MARK = "▁", " ⁇ "
_SLICE_BYTES = 2**20
_UNITS_PER_BATCH = 2**18

# Longer units, such as a line of dashes, are processed individually so they do not prolong the vectorised loop.
_LOCKSTEP_BYTES = 64

_NO_PIECE = -1


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary stored as arrays.

    Attributes:
        surfaces: the bytes that each id decodes to.
        shorter: for each piece, the longest piece that is a proper suffix of it, or -1.
        byte_ids: the fallback piece for each byte, used when no other piece matches.
        trie_keys: the edges of a trie of reversed pieces, encoded as 256 x node + byte. Edge i leads to node i + 1.
        trie_pieces: the piece that each edge completes, or -1.
        joins: whether each adjacent byte pair occurs in any piece, indexed by 256 x first byte + second byte.
    """

    surfaces: list[bytes]
    lengths: np.ndarray
    log_chances: np.ndarray
    shorter: np.ndarray
    byte_ids: np.ndarray
    trie_keys: np.ndarray
    trie_pieces: np.ndarray
    joins: np.ndarray


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file. Unigram scores are log probabilities. BPE scores are ranks, so probabilities are
    assigned by Zipf's law. Text normalisation is never applied because it is lossy.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a model, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    processor = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    surfaces, byte_ids, surface_to_id = [], {}, {}
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif (
            processor.is_control(piece_id)
            or processor.is_unused(piece_id)
            or processor.is_unknown(piece_id)
        ):
            surfaces.append(
                _UNKNOWN_MARK.encode() if processor.is_unknown(piece_id) else b""
            )
        else:
            surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
            surface_to_id[surfaces[-1]] = piece_id
    if len(byte_ids) < 256:
        raise ValueError(
            "a model without byte fallback cannot encode every text without loss"
        )

    ids = list(surface_to_id.values())
    scores = np.array(processor.get_score(ids))
    log_probs = np.zeros(len(surfaces))
    zipf = 1 / np.arange(1, len(ids) + 1)
    log_probs[ids] = (
        np.log(zipf / zipf.sum()) if np.all(scores == scores.round()) else scores
    )
    suffix_links = np.full(len(surfaces), _NO_PIECE)
    byte_pair_mask = np.zeros(256 * 256, bool)
    edges, node_to_piece = {}, {}
    for surface, piece_id in surface_to_id.items():
        suffix_ids = (
            surface_to_id.get(surface[start:]) for start in range(1, len(surface))
        )
        suffix_links[piece_id] = next(
            (suffix_id for suffix_id in suffix_ids if suffix_id is not None), _NO_PIECE
        )
        byte_pair_mask[
            [256 * first + second for first, second in zip(surface, surface[1:])]
        ] = True
        node = 0
        for byte in reversed(surface):
            node = edges.setdefault(256 * node + byte, len(edges) + 1)
        node_to_piece[node] = piece_id
    return PieceModel(
        surfaces,
        np.array([len(surface) for surface in surfaces]),
        log_probs,
        suffix_links,
        np.array([byte_ids[byte] for byte in range(256)], np.int32),
        np.array(list(edges)),
        np.array(
            [node_to_piece.get(node, _NO_PIECE) for node in edges.values()], np.int32
        ),
        byte_pair_mask,
    )


def sample_pieces(
    text: Column | str,
    key: Column | str,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
) -> Column:
    """Sample a segmentation of ``text`` and return a struct of its ``ids`` and an ``is_lossless`` round-trip flag.

    Segmentations are sampled in proportion to their probability raised to ``alpha``: 0 is uniform, and large values
    approach the best segmentation. The result is deterministic for a given key, text and seed, including null keys.
    As in SentencePiece, a space is prepended to the text. Empty text gives empty ids, and null text gives null ids.
    Texts are never truncated.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")

    @arrow_udf("ids ARRAY<INT>, is_lossless BOOLEAN")
    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        trie = pd.Index(model.trie_keys)
        weights = alpha * model.log_chances
        surfaces = pa.array(model.surfaces, pa.binary())
        results = []
        start = 0
        for chunk in iter_text_slices(texts, _SLICE_BYTES):
            rows = slice(start, start + len(chunk))
            ids = _encode(
                chunk, seeds[rows].to_numpy().view(np.uint64), model, trie, weights
            )
            is_lossless = pc.equal(_decode(ids, surfaces), chunk)
            ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=texts[rows].is_null()
            )
            results.append(
                pa.StructArray.from_arrays([ids, is_lossless], ["ids", "is_lossless"])
            )
            start += len(chunk)
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each struct field that is read.
    return encode.asNondeterministic()(
        as_column(text).cast("binary"), xxhash64(key, lit(seed))
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        surfaces = pa.array([*model.surfaces, b""], pa.binary())
        flat_ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
        flat_ids = np.where(
            (0 <= flat_ids) & (flat_ids < len(surfaces)), flat_ids, len(surfaces) - 1
        )
        valid_ids = to_list_array(
            flat_ids,
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        return pc.if_else(id_lists.is_valid(), _decode(valid_ids, surfaces), None)

    return make_valid_utf8(decode(ids).cast("string"))


def _decode(ids: pa.Array, surfaces: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(surfaces.take(ids.values))
    texts = to_binary_array(data, offsets[ids.offsets.to_numpy()])
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def _encode(
    texts: pa.Array,
    seeds: np.ndarray,
    model: PieceModel,
    trie: pd.Index,
    weights: np.ndarray,
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + sizes_to_offsets(is_nonempty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    # Subtract each text's offset so that stream + slice position is independent of where the text sits in the slice.
    streams = mix(seeds) - offsets[:-1].astype(np.uint64)
    piece_ending_at = np.full(len(data), _NO_PIECE, np.int32)
    for start in range(0, len(boundaries) - 1, _UNITS_PER_BATCH):
        unit_offsets = boundaries[start : start + _UNITS_PER_BATCH + 1]
        units = to_binary_array(data, unit_offsets).dictionary_encode()
        lattice = _forward_filter(
            *flatten_bytes(units.dictionary), model, trie, weights
        )
        unit_streams = np.repeat(
            streams, np.diff(np.searchsorted(unit_offsets[:-1], offsets))
        )
        for ends, pieces in _backward_sample(
            lattice,
            units.indices.to_numpy(),
            unit_offsets,
            unit_streams,
            model,
            weights,
        ):
            piece_ending_at[ends - 1] = pieces
    ends = np.flatnonzero(piece_ending_at != _NO_PIECE)
    return to_list_array(piece_ending_at[ends], np.searchsorted(ends, offsets))


class _Lattice(NamedTuple):
    """Concatenated segmentation lattices. A unit of n bytes has n + 1 positions, starting at its ``origins`` entry.

    Each position stores the ``longest`` piece ending there and the log ``mass`` of all segmentations up to it.
    """

    origins: np.ndarray
    longest: np.ndarray
    mass: np.ndarray


def _forward_filter(
    data: np.ndarray,
    offsets: np.ndarray,
    model: PieceModel,
    trie: pd.Index,
    weights: np.ndarray,
) -> _Lattice:
    longest = model.byte_ids[data]
    match_ends = np.arange(len(data))
    unit_starts = offsets[:-1][offsets_to_segment_ids(offsets)]
    nodes = np.zeros(len(data), np.int64)
    depth = 0
    while match_ends.size:
        edges = trie.get_indexer(256 * nodes + data[match_ends - depth])
        pieces = np.where(edges != _NO_PIECE, model.trie_pieces[edges], _NO_PIECE)
        longest[match_ends[pieces != _NO_PIECE]] = pieces[pieces != _NO_PIECE]
        active = np.flatnonzero(
            (edges != _NO_PIECE) & (match_ends - depth > unit_starts)
        )
        match_ends = match_ends[active]
        unit_starts = unit_starts[active]
        nodes = edges[active] + 1
        depth = depth + 1

    origins = offsets[:-1] + np.arange(len(offsets) - 1)
    lattice = _Lattice(
        origins,
        np.insert(longest, offsets[:-1], _NO_PIECE),
        np.zeros(len(data) + len(origins)),
    )
    ends = origins + np.diff(offsets)
    is_long = np.diff(offsets) > _LOCKSTEP_BYTES
    if is_long.any():
        _forward_filter_scalar(lattice, origins[is_long], ends[is_long], model, weights)
    pos, ends = origins[~is_long] + 1, ends[~is_long]
    while pos.size:
        pieces = lattice.longest[pos]
        log_mass = lattice.mass[pos - model.lengths[pieces]] + weights[pieces]
        rows = np.arange(len(pos))
        while (
            pending := np.flatnonzero((pieces := model.shorter[pieces]) != _NO_PIECE)
        ).size:
            rows, pieces = rows[pending], pieces[pending]
            log_mass[rows] = np.logaddexp(
                log_mass[rows],
                lattice.mass[pos[rows] - model.lengths[pieces]] + weights[pieces],
            )
        lattice.mass[pos] = log_mass
        active = pos < ends
        pos, ends = pos[active] + 1, ends[active]
    return lattice


def _forward_filter_scalar(
    lattice: _Lattice,
    origins: np.ndarray,
    ends: np.ndarray,
    model: PieceModel,
    weights: np.ndarray,
) -> None:
    lengths = model.lengths.tolist()
    suffix_links = model.shorter.tolist()
    weights = weights.tolist()
    for origin, end in zip(origins, ends):
        log_mass = [0.0]
        for piece_id in lattice.longest[origin + 1 : end + 1].tolist():
            total = log_mass[-lengths[piece_id]] + weights[piece_id]
            while (piece_id := suffix_links[piece_id]) != _NO_PIECE:
                term = log_mass[-lengths[piece_id]] + weights[piece_id]
                total = max(total, term) + math.log1p(math.exp(-abs(total - term)))
            log_mass.append(total)
        lattice.mass[origin : end + 1] = log_mass


def _backward_sample(
    lattice: _Lattice,
    units: np.ndarray,
    offsets: np.ndarray,
    streams: np.ndarray,
    model: PieceModel,
    weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample pieces from last to first for each unit delimited by ``offsets``, yielding end offsets and piece ids."""

    def sample_at(
        ends: np.ndarray, shifts: np.ndarray, streams: np.ndarray
    ) -> np.ndarray:
        pos = ends + shifts
        draws = (
            extend_hashes(streams + ends.astype(np.uint64), np.uint64(1)) >> 11
        ) / 2**53
        sampled = lattice.longest[pos]
        rows = np.arange(len(ends))
        pieces, total = sampled, lattice.mass[pos]
        while rows.size:
            draws -= np.exp(
                lattice.mass[pos - model.lengths[pieces]] + weights[pieces] - total
            )
            pieces = model.shorter[pieces]
            pending = np.flatnonzero((draws >= 0) & (pieces != _NO_PIECE))
            rows = rows[pending]
            pos = pos[pending]
            pieces = pieces[pending]
            total = total[pending]
            draws = draws[pending]
            sampled[rows] = pieces
        return sampled

    ends, starts = offsets[1:], offsets[:-1]
    shifts, is_long = lattice.origins[units] - starts, ends - starts > _LOCKSTEP_BYTES
    # Samples are path-independent, so for a long unit, sample every position at once and then backtrack.
    for unit in np.flatnonzero(is_long):
        all_ends = np.arange(starts[unit], ends[unit]) + 1
        sampled = sample_at(all_ends, shifts[unit], streams[unit])
        lengths = model.lengths[sampled].tolist()
        path = [len(sampled) - 1]
        while (previous := path[-1] - lengths[path[-1]]) >= 0:
            path.append(previous)
        yield all_ends[path], sampled[path]
    active = np.flatnonzero(~is_long)
    while active.size:
        ends, starts, shifts, streams = (
            ends[active],
            starts[active],
            shifts[active],
            streams[active],
        )
        sampled = sample_at(ends, shifts, streams)
        yield ends, sampled
        ends = ends - model.lengths[sampled]
        active = np.flatnonzero(ends > starts)
