"""Read delimited tables from ZIP files.

Spark has no reader for ZIP members, so this runs in Python workers. Each file is split into its still-compressed
tables, which are repartitioned to spread large files across tasks. Each table is then decoded in one streaming pass
into bounded Arrow batches, followed by a validation result. One failed table invalidates the whole file.
"""

import csv
import io
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from filingforge.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_RECORDS = 10_000
BATCH_BYTES = 2**24
MAX_CELL_CHARACTERS = 2**31 - 1

# Exceptions raised by zipfile, its decompressors and the text codecs on corrupt, encrypted or undecodable input.
CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Each table decodes to data rows with ``row_seq`` and ``cells``, followed by a validation row in which both are null.
DECODED_SCHEMA = pa.schema(
    {
        "member": pa.string(),
        "row_seq": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
        "record_count": pa.int64(),
    }
)

# Signature of the end of central directory (EOCD) record, and the byte range of its member count (at most 65,535).
_END_RECORD = b"PK\x05\x06"
_MEMBER_COUNT = slice(10, 12)
_END_RECORD_BYTES, _MAX_COMMENT_BYTES = 22, 0xFFFF

# Central directory fields needed to read a member. They are shuffled along with the member's bytes.
_DIRECTORY_ENTRY_FIELDS = (
    "flag_bits",
    "compress_type",
    "CRC",
    "compress_size",
    "file_size",
)
_RAW_MEMBER_SCHEMA = pa.schema(
    {
        "member": pa.string(),
        "entry": pa.list_(pa.int64()),
        "bytes": pa.binary(),
        "problem": pa.string(),
    }
)

_RECORDS_PER_CHUNK = 128


class ZipLayout(NamedTuple):
    """The location and format of the tables in one type of ZIP file.

    Attributes:
        members: regex matching the full path of each table.
        lead_records: number of header records to skip in each table.
        columns: column names for the fields of a record, by position.
        needs_table: whether a file with no tables is treated as unreadable.
    """

    members: str
    encoding: str
    delimiter: str
    lead_records: int
    columns: tuple[str, ...]
    needs_table: bool = False

    def holds_table(self, member: zipfile.ZipInfo) -> bool:
        return bool(re.fullmatch(self.members, member.filename, re.DOTALL))


class DecodeInput(NamedTuple):
    """A table and its ``open`` callback for the file at index ``file``, or else the file-level ``problem``, if any."""

    file: int
    member: str | None = None
    open: Callable[[], IO[bytes]] | None = None
    problem: str | None = None


class UnpackResult(NamedTuple):
    """The result of decoding ZIP files. Both DataFrames include the files' metadata columns.

    Attributes:
        verdicts: one validation result per file, with either its ``problem`` or its ``record_count``.
        records: ``member``, ``row_seq`` and the layout's columns, including rows from files that failed validation.
    """

    verdicts: DataFrame
    records: DataFrame


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def get_validated_members(
    file: IO[bytes], archive: zipfile.ZipFile, layout: ZipLayout | None
) -> list[zipfile.ZipInfo]:
    """Return the table members of ``archive``, opened from ``file``, after reading all other members to verify them.

    The central directory has no checksum, so corruption could hide or rename a table and make the file appear empty.
    """
    file.seek(
        max(0, file.seek(0, io.SEEK_END) - _END_RECORD_BYTES - _MAX_COMMENT_BYTES)
    )
    tail = file.read()
    members = archive.infolist()
    tables = []
    end_record = tail[tail.rfind(_END_RECORD, 0, len(tail) - len(archive.comment)) :]
    if int.from_bytes(end_record[_MEMBER_COUNT], "little") not in (
        len(members),
        0xFFFF,
    ):
        raise zipfile.BadZipFile("the directory does not list all members")
    for member in members:
        with archive.open(member) as stream:
            if layout and layout.holds_table(member):
                tables.append(member)
            else:
                while stream.read(BATCH_BYTES):
                    pass
    if layout and layout.needs_table and not tables:
        raise zipfile.BadZipFile(f"no member matches {layout.members}")
    return tables


def decode(
    file_metadata: pa.RecordBatch, pieces: Iterable[DecodeInput], layout: ZipLayout
) -> Iterator[pa.RecordBatch]:
    """Decode ``pieces`` into bounded batches of ``DECODED_SCHEMA`` rows, each prefixed with its file's metadata."""

    def decode_member(decode_input: DecodeInput) -> Iterator[tuple[list[tuple], int]]:
        (file_index, member, open_table, error_message), record_count = decode_input, 0
        try:
            for records, chunk_bytes in (
                _iter_record_chunks(open_table(), layout) if open_table else ()
            ):
                record_count += len(records)
                yield [
                    (file_index, member, row_seq, cells, None, None)
                    for row_seq, cells in records
                ], chunk_bytes
        except CORRUPT_ZIP_ERRORS as error:
            error_message = format_error(error)
        yield [(file_index, member, None, None, error_message, record_count)], 0

    return _iter_record_batches(
        file_metadata,
        (chunk for decode_input in pieces for chunk in decode_member(decode_input)),
        DECODED_SCHEMA,
    )


def unpack_zips(
    files_df: DataFrame, layout: ZipLayout, num_partitions: int | None = None
) -> UnpackResult:
    """Decode each file's ``content``. The other columns must uniquely identify the file. Null content has no records.

    Tables are repartitioned into ``num_partitions`` if given, and otherwise rebalanced by compressed size.
    """
    metadata_schema = files_df.drop("content").schema
    metadata_cols = metadata_schema.names

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = enumerate(content.as_py() for content in batch["content"])
            chunks = (
                (_extract_raw_members(file_index, content, layout), len(content or b""))
                for file_index, content in contents
            )
            yield from _iter_record_batches(
                batch.select(metadata_cols), chunks, _RAW_MEMBER_SCHEMA
            )

    def decode_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_decode_input(place: int) -> DecodeInput:
            member, entry, content, error_message = (
                batch[name][place].as_py() for name in _RAW_MEMBER_SCHEMA.names
            )
            return DecodeInput(
                place,
                member,
                entry and partial(_open_raw_member, member, entry, content),
                error_message,
            )

        for batch in batches:
            yield from decode(
                batch.select(metadata_cols),
                map(build_decode_input, range(len(batch))),
                layout,
            )

    raw_members = files_df.mapInArrow(
        split_archives,
        StructType([*metadata_schema, *from_arrow_schema(_RAW_MEMBER_SCHEMA)]),
    )
    partition_cols = [*metadata_cols, "member"]
    repartitioned = (
        raw_members.repartition(num_partitions, *partition_cols)
        if num_partitions
        else raw_members.hint("rebalance", *partition_cols)
    )
    return materialize_decoded(
        repartitioned.mapInArrow(
            decode_members,
            StructType([*metadata_schema, *from_arrow_schema(DECODED_SCHEMA)]),
        ),
        layout,
    )


def materialize_decoded(decoded: DataFrame, layout: ZipLayout) -> UnpackResult:
    """Write the output of ``decode`` to shared storage once, then split it into records and validation results.

    Missing and empty fields become null, and extra fields are dropped.
    """
    metadata_cols = [
        name for name in decoded.columns if name not in DECODED_SCHEMA.names
    ]
    cell_exprs = [
        f"nullif(get(cells, {index}), '') AS {name}"
        for index, name in enumerate(layout.columns)
    ]
    staged = materialize(decoded.selectExpr("* EXCEPT (cells)", *cell_exprs))
    validation_results = (
        staged.where("record_count IS NOT NULL")
        .groupBy(*metadata_cols)
        .agg(
            F.min("problem").alias("problem"),
            when(count("problem") == 0, F.sum("record_count")).alias("record_count"),
        )
    )
    return UnpackResult(
        validation_results,
        staged.where("row_seq IS NOT NULL").drop("problem", "record_count"),
    )


def inspect_zip(content: Column, layout: ZipLayout) -> Column:
    """Validate a whole file, returning only a struct of ``problem`` and ``record_count``. Null content has no records."""

    def validate_zip(data: bytes | None) -> dict:
        if data is None:
            return {"record_count": 0}
        try:
            with _open_validated_zip(data, layout) as (archive, tables):
                chunks = (
                    chunk
                    for table in tables
                    for chunk, _ in _iter_record_chunks(archive.open(table), layout)
                )
                return {"record_count": sum(map(len, chunks))}
        except CORRUPT_ZIP_ERRORS as error:
            return {"problem": format_error(error)}

    @arrow_udf("problem STRING, record_count BIGINT")
    def inspect(contents: pa.Array) -> pa.Array:
        result_type = pa.struct(
            [("problem", pa.string()), ("record_count", pa.int64())]
        )
        return pa.array([validate_zip(data.as_py()) for data in contents], result_type)

    return inspect(content)


def list_member_paths(content: Column) -> Column:
    """Return the paths of a file's members, or null if it is not a valid ZIP."""

    def get_paths(data: bytes | None) -> list[str] | None:
        try:
            with _open_validated_zip(data or b"", None) as (archive, _):
                return archive.namelist()
        except CORRUPT_ZIP_ERRORS:
            return None

    @arrow_udf("ARRAY<STRING>")
    def list_members(contents: pa.Array) -> pa.Array:
        return pa.array(
            [get_paths(data.as_py()) for data in contents], pa.list_(pa.string())
        )

    return list_members(content)


def _iter_record_chunks(
    stream: IO[bytes], layout: ZipLayout
) -> Iterator[tuple[list[tuple[int, list[str]]], int]]:
    """Yield small chunks of numbered records with the bytes read for each. Blank lines leave gaps in the numbering."""
    csv.field_size_limit(MAX_CELL_CHARACTERS)
    with io.TextIOWrapper(stream, layout.encoding, newline="") as text:
        records, offset = (
            enumerate(
                csv.reader(text, delimiter=layout.delimiter), -layout.lead_records
            ),
            0,
        )
        while chunk := list(islice(records, _RECORDS_PER_CHUNK)):
            yield [
                record for record in chunk if record[1] and record[0] >= 0
            ], stream.tell() - offset
            offset = stream.tell()


def _iter_record_batches(
    file_metadata: pa.RecordBatch,
    chunks: Iterable[tuple[list, int]],
    data_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Combine ``(rows, byte count)`` chunks into batches. Each row starts with its file's index in ``file_metadata``."""

    def build_batch() -> pa.RecordBatch:
        file_indices, *columns = zip(*rows)
        data_arrays = [
            pa.array(column, field.type) for column, field in zip(columns, data_schema)
        ]
        return pa.record_batch(
            [*file_metadata.take(pa.array(file_indices)).columns, *data_arrays],
            [*file_metadata.schema.names, *data_schema.names],
        )

    rows, buffered_bytes = [], 0
    for chunk, chunk_bytes in chunks:
        rows += chunk
        buffered_bytes += chunk_bytes
        if len(rows) >= BATCH_RECORDS or buffered_bytes >= BATCH_BYTES:
            yield build_batch()
            rows, buffered_bytes = [], 0
    if rows:
        yield build_batch()


@contextmanager
def _open_validated_zip(
    content: bytes, layout: ZipLayout | None
) -> Iterator[tuple[zipfile.ZipFile, list[zipfile.ZipInfo]]]:
    with zipfile.ZipFile(file := io.BytesIO(content)) as archive:
        yield archive, get_validated_members(file, archive, layout)


def _extract_raw_members(
    place: int, content: bytes | None, layout: ZipLayout
) -> list[tuple]:
    """Split a file into ``_RAW_MEMBER_SCHEMA`` rows, each prefixed with the file index ``place``.

    Each row holds one table's bytes up to the next member. A file that is corrupt or has no tables gives a single
    placeholder row.
    """
    raw_members = []
    try:
        if content is not None:
            with _open_validated_zip(content, layout) as (archive, tables):
                start_offsets = sorted(
                    {member.header_offset for member in archive.infolist()}
                )
                end_offsets = dict(
                    zip(start_offsets, [*start_offsets[1:], len(content)])
                )
                for table in tables:
                    entry, start = [
                        getattr(table, name) for name in _DIRECTORY_ENTRY_FIELDS
                    ], table.header_offset
                    if max(entry) >= 2**63:
                        raise zipfile.BadZipFile(
                            f"{table.filename} has an impossible size"
                        )
                    raw_members.append(
                        (
                            place,
                            table.orig_filename,
                            entry,
                            content[start : end_offsets[start]],
                            None,
                        )
                    )
    except CORRUPT_ZIP_ERRORS as error:
        return [(place, None, None, None, format_error(error))]
    return raw_members or [(place, None, None, None, None)]


def _open_raw_member(member: str, entry: list[int], content: bytes) -> IO[bytes]:
    """Open a raw member by wrapping its bytes in a ZIP file with an empty central directory."""
    info = zipfile.ZipInfo(member)
    info.header_offset = 0
    for name, value in zip(_DIRECTORY_ENTRY_FIELDS, entry):
        setattr(info, name, value)
    empty_directory = bytes(_END_RECORD_BYTES) + _END_RECORD.ljust(
        _END_RECORD_BYTES, b"\0"
    )
    return zipfile.ZipFile(io.BytesIO(content + empty_directory)).open(info)
