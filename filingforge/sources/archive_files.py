"""A Spark data source that reads financial archives in place from ``<root>/<filing>/<download time>/<any name>``.

Input is partitioned by ZIP member. Each task reads only the byte ranges of its own tables, so archives can be any size
and their bytes are never shuffled. Filters on ``doc_id`` are pushed down, so only matching filing folders are listed.
Like Spark's built-in file sources, it plans in a single process; use ``sources.landing`` to read a whole landing area.
"""

import sys
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, suppress
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from filingforge.sources.archives import (
    FACT_ZIP_LAYOUT,
    ZIP_SIGNATURE,
    read_latest_archives,
)
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.tables import SourceError
from filingforge.sources.walk import (
    resolve_file_system,
    iter_folder_entries,
    is_arrow_readable,
)
from filingforge.sources.zipped_tables import (
    CORRUPT_ZIP_ERRORS,
    DECODED_SCHEMA,
    DecodeInput,
    decode,
    format_error,
    get_validated_members,
    materialize_decoded,
)
from filingforge.store import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target compressed bytes per task. These tables have a compression ratio of about 20:1.
TASK_BYTES = 2**24

_ARCHIVE_SCHEMA = pa.schema(
    {"path": pa.string(), "doc_id": pa.string(), "fetched_at": pa.timestamp("us")}
)


class _ArchiveSplit(NamedTuple):
    """An archive input split: ``proves`` enables central directory validation; ``tables`` selects what to decode."""

    path: str
    proves: bool = True
    tables: slice = slice(None)


class ArchiveSource(DataSource):
    """Reads the archives under ``path`` with ``zipped_tables.decode``. ``taskBytes`` sets the target partition size."""

    @classmethod
    def name(cls) -> str:
        return "fact_archives"

    def schema(self) -> StructType:
        return from_arrow_schema(
            pa.schema([*_ARCHIVE_SCHEMA, *DECODED_SCHEMA]), prefer_timestamp_ntz=True
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return ArchiveReader(
            self.options["path"], int(self.options.get("taskBytes", TASK_BYTES))
        )


class ArchiveReader(DataSourceReader):
    def __init__(self, location: str, task_bytes: int) -> None:
        self.location = location
        self.task_bytes = task_bytes
        self.filings: set[str] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for predicate in filters:
            if isinstance(predicate, EqualTo | In) and predicate.attribute == (
                "doc_id",
            ):
                doc_ids = (
                    set(predicate.value)
                    if isinstance(predicate, In)
                    else {predicate.value}
                )
                self.filings = (
                    doc_ids if self.filings is None else self.filings & doc_ids
                )
            else:
                yield predicate

    def partitions(self) -> list[InputPartition]:
        split_groups, current_bytes = [[]], 0
        for split, size in self._shares():
            if current_bytes and current_bytes + size > self.task_bytes:
                split_groups.append([])
                current_bytes = 0
            split_groups[-1].append(split)
            current_bytes += size
        return list(map(InputPartition, split_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        splits = partition.value
        rows = [
            (f"{self.location}/{path}", path.split("/")[0], _parse_download_time(path))
            for path, _, _ in splits
        ]
        archives = pa.RecordBatch.from_pylist(
            [dict(zip(_ARCHIVE_SCHEMA.names, row)) for row in rows], _ARCHIVE_SCHEMA
        )
        decode_inputs = (
            item
            for index, split in enumerate(splits)
            for item in self._pieces(index, split)
        )
        return decode(archives, decode_inputs, FACT_ZIP_LAYOUT)

    def _shares(self) -> Iterator[tuple[_ArchiveSplit, int]]:
        """Yield each split and its size in bytes. Only archives too large for one task are opened, to list members."""
        fs, base_path = resolve_file_system(self.location)
        # Skip IDs that are not valid folder names to prevent path traversal.
        pending = (
            [""]
            if self.filings is None
            else [f"{name}/" for name in self.filings if _is_visible(name)]
        )
        while pending:
            folder = pending.pop()
            for name, size in sorted(
                x
                for x in iter_folder_entries(fs, f"{base_path}/{folder}")
                if _is_visible(x[0])
            ):
                if size is None:
                    pending.append(f"{folder}{name}/")
                    continue
                path, members = folder + name, []
                if size > self.task_bytes and _parse_download_time(path):
                    with fs.open_input_file(f"{base_path}/{path}") as file, suppress(
                        *CORRUPT_ZIP_ERRORS
                    ):
                        members = list(
                            filter(
                                FACT_ZIP_LAYOUT.holds_table,
                                zipfile.ZipFile(file).infolist(),
                            )
                        )
                yield (
                    (_ArchiveSplit(path, tables=slice(0)), 0)
                    if members
                    else (_ArchiveSplit(path), size)
                )
                for index, member in enumerate(members):
                    yield _ArchiveSplit(
                        path, False, slice(index, index + 1)
                    ), member.compress_size

    def _pieces(self, split_index: int, split: _ArchiveSplit) -> Iterator[DecodeInput]:
        fs, base_path = resolve_file_system(self.location)
        with ExitStack() as stack:
            file, tables, error_message = (
                stack.enter_context(fs.open_input_file(f"{base_path}/{split.path}")),
                [],
                None,
            )
            if not _parse_download_time(split.path):
                error_message = (
                    f"{split.path} is not in a folder <item>/<download time>"
                )
            elif not file.size():
                error_message = "the file has no bytes"
            elif file.read(len(ZIP_SIGNATURE)) == ZIP_SIGNATURE:
                try:
                    archive = stack.enter_context(zipfile.ZipFile(file))
                    members = (
                        get_validated_members(file, archive, FACT_ZIP_LAYOUT)
                        if split.proves
                        else archive.infolist()
                    )
                    tables = list(filter(FACT_ZIP_LAYOUT.holds_table, members))[
                        split.tables
                    ]
                except CORRUPT_ZIP_ERRORS as error:
                    error_message = format_error(error)
            yield DecodeInput(split_index, problem=error_message)
            for table in tables:
                yield DecodeInput(
                    split_index, table.filename, partial(archive.open, table)
                )


def read_archive_files(
    spark: SparkSession,
    root: str,
    doc_ids: Iterable[str] | None = None,
    task_bytes: int = TASK_BYTES,
) -> ParsedFiles:
    """Read the latest readable archive per filing under ``root``, optionally only ``doc_ids``, decoding each once."""
    location = files.qualify_path(spark, root)
    if not is_arrow_readable(location) or not files.exists(spark, root):
        raise SourceError(f"{root} is no folder that tasks can open")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    decoded = spark.read.load(location, ArchiveSource.name(), taskBytes=task_bytes)
    filtered = (
        decoded if doc_ids is None else decoded.where(col("doc_id").isin(list(doc_ids)))
    )
    return read_latest_archives(
        materialize_decoded(
            filtered.withColumn("archive_id", xxhash64("path")).drop("path"),
            FACT_ZIP_LAYOUT,
        )
    )


def _is_visible(name: str | None) -> bool:
    return bool(name) and name[0] not in "._" and "/" not in name


def _parse_download_time(path: str) -> datetime | None:
    with suppress(ValueError):
        _, folder, _ = path.split("/")
        return datetime.strptime(folder, "%Y%m%dT%H%M%S")
    return None
