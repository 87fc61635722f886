"""Transform documents for fill-in-the-middle (FIM) training (Bavarian et al., 2022) using piece tables.

A document is a list of pieces, each a byte range in one of two immutable buffers: the texts and the sentinels.
Splitting a document splits a piece, a FIM format permutes the pieces, and the inverse permutation restores the text.
Digests are computed incrementally over the pieces, so bytes are copied only once, when a result is rendered.

All operations are row-local, so they run in the scan tasks without a shuffle.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit, sha2, unhex

from filingforge.llm.arrays import flatten_bytes, sizes_to_offsets, iter_text_slices
from filingforge.llm.frames import as_column, sanitize_utf8

# Sentinel tokens that precede the prefix, middle and suffix.
SENTINELS = ("<P>", "<M>", "<S>")

PREFIX, MIDDLE, SUFFIX = range(3)
FIM_FORMATS = {
    "plain": (PREFIX, MIDDLE, SUFFIX),
    "psm": (PREFIX, SUFFIX, MIDDLE),
    "spm": (SUFFIX, PREFIX, MIDDLE),
}

INFILLED_SCHEMA = (
    "n_tokens LONG, form STRING, prefix_chars LONG, middle_chars LONG, text STRING, "
    "sha256 STRING, restored_sha256 STRING"
)

_TEXTS, _SENTINELS = range(2)
_PLAIN = list(FIM_FORMATS).index("plain")

# Each FIM format as a permutation of six pieces: three segments, each preceded by its sentinel.
_PERMUTATIONS = np.array(
    [
        [2 * segment + offset for segment in segments for offset in (0, 1)]
        for segments in FIM_FORMATS.values()
    ]
)


class PieceTable(NamedTuple):
    """A batch of documents as pieces. ``pieces[document, piece]`` is (buffer index, start byte, stop byte)."""

    buffers: tuple[memoryview, ...]
    pieces: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PieceTable":
        """Build a table with one piece per text, backed by the existing Arrow buffer."""
        data, offsets = flatten_bytes(texts)
        pieces = np.column_stack(
            [np.full(len(texts), _TEXTS), offsets[:-1], offsets[1:]]
        )
        return cls((memoryview(data),), pieces[:, None])

    def cut(self, positions: np.ndarray) -> "PieceTable":
        """Split each document's last piece at the ascending buffer offsets in its row of ``positions``."""
        split_pieces = np.repeat(self.pieces[:, -1:], positions.shape[1] + 1, axis=1)
        split_pieces[:, 1:, 1] = split_pieces[:, :-1, 2] = positions
        return self._replace(pieces=np.hstack([self.pieces[:, :-1], split_pieces]))

    def marked(
        self, sentinels: Sequence[bytes], use_sentinels: np.ndarray
    ) -> "PieceTable":
        """Insert a sentinel before each piece, or an empty piece for documents where ``use_sentinels`` is false."""
        offsets = sizes_to_offsets(list(map(len, sentinels)))
        pieces = np.repeat(self.pieces, 2, axis=1)
        pieces[:, ::2, 0], pieces[:, ::2, 1] = _SENTINELS, offsets[:-1]
        pieces[:, ::2, 2] = np.where(use_sentinels[:, None], offsets[1:], offsets[:-1])
        return PieceTable(
            (self.buffers[_TEXTS], memoryview(b"".join(sentinels))), pieces
        )

    def unmarked(self) -> "PieceTable":
        """Remove the sentinel pieces, reversing ``marked``."""
        return self._replace(pieces=self.pieces[:, 1::2])

    def permuted(self, permutations: np.ndarray) -> "PieceTable":
        """Reorder each document's pieces by its row of ``permutations``."""
        return self._replace(
            pieces=np.take_along_axis(self.pieces, permutations[:, :, None], axis=1)
        )

    def render(self) -> pa.Array:
        """Concatenate each document's pieces into a string."""
        return pa.array([b"".join(chunks) for chunks in self._ranges()], pa.string())

    def digests(self) -> pa.Array:
        """Compute each document's SHA-256 hex digest without rendering it."""
        hex_digests = []
        for chunks in self._ranges():
            digest = hashlib.sha256()
            for chunk in chunks:
                digest.update(chunk)
            hex_digests.append(digest.hexdigest())
        return pa.array(hex_digests, pa.string())

    def _ranges(self) -> Iterator[list[memoryview]]:
        for pieces in self.pieces.tolist():
            yield [
                self.buffers[buffer][start:stop]
                for buffer, start, stop in pieces
                if stop > start
            ]


def fill_in_middle(
    text: Column | str,
    key: Column | str,
    *,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    sentinels: Sequence[str] = SENTINELS,
) -> Column:
    """Split a document at token boundaries into prefix, middle and suffix, and move the middle to the end.

    A token is a word with its leading ASCII whitespace, or the text's trailing whitespace. The split points and format
    are derived from the SHA-256 of 'seed:key', so results are deterministic across duplicate rows, reruns and task
    retries. The two split points may coincide or fall at either end, producing empty segments. Text that is empty or
    contains a sentinel stays in the plain format. Null keys and null texts are treated as empty strings.

    Returns a struct of ``n_tokens``, ``form`` (see ``FIM_FORMATS``), ``prefix_chars`` and ``middle_chars`` (in code
    points, null if plain), the transformed ``text``, its ``sha256``, and ``restored_sha256``, the digest of the text
    that ``restore_text`` recovers from it.

    Args:
        percent: Percentage of documents to transform.
        spm_percent: Percentage of transformed documents that use the suffix-prefix-middle (SPM) format.
    """
    sentinel_bytes = _encode_sentinels(sentinels)

    def apply_fim(texts: pa.Array, random_values: np.ndarray) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        token_counts, split_points = _sample_token_boundaries(
            data, offsets, random_values[:, :2]
        )
        use_fim = (
            (token_counts > 0)
            & (random_values[:, 2] % 100 < percent)
            & (_find_sentinels(data, offsets, sentinel_bytes) < 0).all(axis=1)
        )
        format_names = pa.array(
            np.where(
                use_fim,
                np.where(random_values[:, 3] % 100 < spm_percent, "spm", "psm"),
                "plain",
            )
        )
        format_ids = _format_indices(format_names)
        table = (
            PieceTable.of(texts)
            .cut(split_points)
            .marked(sentinel_bytes, use_fim)
            .permuted(_PERMUTATIONS[format_ids])
        )
        output = table.render()

        boundaries = np.column_stack([offsets[:-1], split_points])
        char_counts = np.diff(
            boundaries - np.searchsorted(np.flatnonzero(data >> 6 == 0b10), boundaries)
        )
        lengths = [
            pa.array(column, mask=~use_fim)
            for column in np.ascontiguousarray(char_counts.T)
        ]
        fields = [
            token_counts,
            format_names,
            *lengths,
            output,
            table.digests(),
            _restore_batch(output, format_ids, sentinel_bytes)[0].digests(),
        ]
        return pa.StructArray.from_arrays(
            fields, [field.split()[0] for field in INFILLED_SCHEMA.split(", ")]
        )

    @arrow_udf(INFILLED_SCHEMA)
    def transform(texts: pa.Array, digests: pa.Array) -> pa.Array:
        random_values = (
            flatten_bytes(digests)[0]
            .view(">u4")
            .reshape(len(texts), -1)
            .astype(np.int64)
        )
        return pa.concat_arrays(
            [apply_fim(batch, random_values[rows]) for batch, rows in _slices(texts)]
        )

    seeded_key = concat(
        lit(f"{seed}:"), coalesce(as_column(key).cast("string"), lit(""))
    )
    return transform(sanitize_utf8(text), unhex(sha2(seeded_key, 256)))


def restore_text(
    fim_text: Column | str,
    fim_format: Column | str,
    sentinels: Sequence[str] = SENTINELS,
) -> Column:
    """Recover the original text using only the transformed text and format returned by ``fill_in_middle``.

    Returns null if the text is null, the format is unknown, or the sentinels are missing or out of order.
    """
    sentinel_bytes = _encode_sentinels(sentinels)

    @arrow_udf("string")
    def restore(texts: pa.Array, format_names: pa.Array) -> pa.Array:
        format_ids = _format_indices(format_names)
        restored_batches = []
        is_valid_input = (format_ids >= 0) & texts.is_valid().to_numpy(
            zero_copy_only=False
        )
        for batch, rows in _slices(texts):
            table, matches_format = _restore_batch(
                batch, format_ids[rows], sentinel_bytes
            )
            restored_batches.append(
                pc.if_else(matches_format & is_valid_input[rows], table.render(), None)
            )
        return pa.concat_arrays(restored_batches)

    return restore(sanitize_utf8(fim_text), as_column(fim_format))


def _encode_sentinels(sentinels: Sequence[str]) -> list[bytes]:
    """Encode three sentinels, rejecting any that could match inside another or across a segment-sentinel boundary."""
    encoded = [sentinel.encode() for sentinel in sentinels]
    has_overlap = any(
        b.startswith(a[start:])
        for a, b in product(encoded, encoded)
        for start in range(1, len(a))
    )
    if (
        len(encoded) != 3
        or has_overlap
        or sum(a in b for a, b in product(encoded, encoded)) != 3
    ):
        raise ValueError(
            "give three sentinels, none of which lies in another or ends as any of them begins"
        )
    return encoded


def _slices(texts: pa.Array) -> Iterator[tuple[pa.Array, slice]]:
    start = 0
    for batch in iter_text_slices(texts):
        yield batch, slice(start, start + len(batch))
        start += len(batch)


def _format_indices(format_names: pa.Array) -> np.ndarray:
    return (
        pc.index_in(format_names, pa.array(list(FIM_FORMATS))).fill_null(-1).to_numpy()
    )


def _sample_token_boundaries(
    data: np.ndarray, offsets: np.ndarray, random_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token count and two sorted token boundaries selected by ``random_values``."""
    is_whitespace = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_offsets = np.searchsorted(boundaries, offsets)
    token_counts = np.diff(token_offsets)
    return (
        token_counts,
        boundaries[
            token_offsets[:-1, None]
            + np.sort(random_values % (token_counts[:, None] + 1))
        ],
    )


def _find_sentinels(
    data: np.ndarray, offsets: np.ndarray, sentinels: Sequence[bytes]
) -> np.ndarray:
    """Return the buffer offset of each sentinel's first occurrence in each text, or -1 if it is absent."""
    buffer = data.tobytes()
    boundaries = offsets.tolist()
    return np.array(
        [
            [buffer.find(sentinel, *span) for sentinel in sentinels]
            for span in zip(boundaries, boundaries[1:])
        ]
    )


def _restore_batch(
    fim_texts: pa.Array, format_ids: np.ndarray, sentinels: Sequence[bytes]
) -> tuple[PieceTable, np.ndarray]:
    """Split texts at their sentinels and invert the permutation. Also return a mask of texts matching their format."""
    data, offsets = flatten_bytes(fim_texts)
    segment_order = _PERMUTATIONS[format_ids, ::2] // 2
    text_starts = offsets[:-1, None]
    starts = np.take_along_axis(
        _find_sentinels(data, offsets, sentinels), segment_order, axis=1
    )
    is_valid_fim = (
        (format_ids != _PLAIN)
        & (starts[:, 0] == offsets[:-1])
        & (np.diff(starts) > 0).all(axis=1)
    )
    boundaries = np.stack(
        [starts, starts + np.array(list(map(len, sentinels)))[segment_order]], axis=2
    ).reshape(len(format_ids), -1)
    table = PieceTable.of(fim_texts).cut(
        np.where(is_valid_fim[:, None], boundaries[:, 1:], text_starts)
    )
    return table.permuted(
        np.argsort(_PERMUTATIONS)[format_ids]
    ).unmarked(), is_valid_fim | (format_ids == _PLAIN)
