"""List and read a directory tree on the executors.

Spark's built-in listing is collected on the driver and yields no rows for empty files. This module traverses the tree
breadth-first: tasks list the folders at one level and write the results to shared storage as input for the next level.
No process ever holds more than one folder's entries in memory.
"""

import os
import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from filingforge.session import materialize
from filingforge.sources.tables import SourceError
from filingforge.store import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to Arrow schemes for the file systems that Python workers can open.
ARROW_SCHEMES = {
    scheme: scheme for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}

FOLDERS_PER_TASK = 1_000

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**25


def is_arrow_readable(qualified_path: str) -> bool:
    """Check whether Python workers can open a path returned by ``files.qualify_path``."""
    return qualified_path.partition(":")[0] in ARROW_SCHEMES


def resolve_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path returned by ``files.qualify_path`` to an Arrow file system and the path within it."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{quote(path, safe='/:@')}")


def iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each entry's name and size (``None`` for subfolders). Local listings are streamed."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for entry in filesystem.get_file_info(
            fs.FileSelector(folder.rstrip("/"), allow_not_found=True)
        ):
            yield entry.base_name, (
                None if entry.type == fs.FileType.Directory else entry.size
            )
        return
    with suppress(FileNotFoundError, NotADirectoryError), os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                yield entry.name, None if entry.is_dir() else entry.stat().st_size


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``path`` and ``size_bytes`` of every file under ``root``, including empty and hidden files.

    Files deleted during the traversal are skipped.
    """
    qualified_root = files.qualify_path(spark, root)
    if not is_arrow_readable(qualified_root) or not files.exists(spark, root):
        raise SourceError(
            f"{root} is no folder on one of the file systems {', '.join(ARROW_SCHEMES)}"
        )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_file_system(qualified_root)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            (path + name, size)
            for path in paths
            for name, size in iter_folder_entries(filesystem, f"{base_path}/{path}")
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            names, sizes = zip(*chunk)
            yield pa.record_batch(
                {
                    "path": pa.array(names, pa.string()),
                    "size_bytes": pa.array(sizes, pa.int64()),
                }
            )

    levels = []
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    folder_count = 1
    while folder_count:
        num_partitions = max(
            min(folder_count, spark.sparkContext.defaultParallelism),
            folder_count // FOLDERS_PER_TASK,
        )
        repartitioned = (
            folders.repartition(num_partitions, "path") if folder_count > 1 else folders
        )
        levels.append(
            materialize(
                repartitioned.mapInArrow(list_folders, "path STRING, size_bytes BIGINT")
            )
        )
        folders = (
            levels[-1].filter("size_bytes IS NULL").selectExpr("path || '/' AS path")
        )
        folder_count = folders.count()
    return reduce(DataFrame.union, levels).filter("size_bytes IS NOT NULL")


def read_file_content(qualified_root: str, path: Column | str) -> Column:
    """Read the bytes of the file at ``path``, relative to a root returned by ``files.qualify_path``.

    Files are read only for rows that pass the query's filters.
    """

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_file_system(qualified_root)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for relative_path in paths.to_pylist():
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                with filesystem.open_input_file(f"{base_path}/{relative_path}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    return read_files(path)
