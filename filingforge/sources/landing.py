"""Read the landing zone: downloads awaiting ingestion, stored as Parquet tables or raw files."""

from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    split,
    to_timestamp_ntz,
    try_element_at,
    try_to_timestamp,
    when,
    xxhash64,
)

from filingforge.schemas import LANDED_SCHEMAS, REJECTED_FILES_SCHEMA
from filingforge.session import materialize
from filingforge.sources.tables import SourceError, read_table
from filingforge.sources.walk import (
    read_file_content,
    is_arrow_readable,
    list_files_recursive,
)
from filingforge.store import files
from filingforge.store.table import create_empty_dataframe

DOWNLOAD_TIME_FORMAT = "yyyyMMdd'T'HHmmss"

# Target input size per task, and the estimated cost of opening a file, both in bytes.
BYTES_PER_TASK, BYTES_PER_OPENING = 2**27, 2**16


class LandingData(NamedTuple):
    """The three landing datasets, plus ``strays``: files that are not valid downloads, as ``rejected_files`` rows."""

    list_replies: DataFrame
    fact_archives: DataFrame
    code_lists: DataFrame
    strays: DataFrame


def read_landing(spark: SparkSession, folder: str) -> LandingData:
    """Read the three landing datasets from ``folder``.

    Each dataset is a ``<name>.parquet`` table or a directory tree (see ``parse_download_paths``). A missing
    dataset is treated as empty, but if all are missing the path is assumed to be wrong and ``SourceError`` is raised.
    """
    entries = set(files.list_names(spark, folder))
    empty_rejected = create_empty_dataframe(spark, REJECTED_FILES_SCHEMA)

    def read_dataset(name: str) -> tuple[DataFrame, DataFrame]:
        if f"{name}.parquet" in entries:
            return read_table(spark, folder, name, verify=True), empty_rejected
        if name in entries:
            return parse_download_paths(read_file_tree(spark, f"{folder}/{name}"), name)
        return create_empty_dataframe(spark, LANDED_SCHEMAS[name]), empty_rejected

    if not any(entry.removesuffix(".parquet") in LANDED_SCHEMAS for entry in entries):
        raise SourceError(f"{folder} holds none of {', '.join(LANDED_SCHEMAS)}")
    downloads, rejected = zip(*map(read_dataset, LANDED_SCHEMAS))
    return LandingData(*downloads, reduce(DataFrame.union, rejected))


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``content`` of the files under ``root``, including empty files.

    Listing runs on the executors, and a file is read only if the query keeps its row and selects its content. As in
    Spark's readers, names that start with a dot or an underscore are skipped.
    """
    qualified_root = files.qualify_path(spark, root)
    if not is_arrow_readable(qualified_root):
        return _read_file_tree_with_hadoop(spark, root)
    visible_files = list_files_recursive(spark, root).filter(
        ~col("path").rlike(r"(^|/)[._]|\._COPYING_$")
    )
    cost_bytes = (
        visible_files.agg(F.sum(col("size_bytes") + BYTES_PER_OPENING)).first()[0] or 0
    )
    return visible_files.repartition(cost_bytes // BYTES_PER_TASK + 1, "path").select(
        concat(lit(f"{qualified_root}/"), "path").alias("path"),
        col("size_bytes").alias("length"),
        read_file_content(qualified_root, "path").alias("content"),
    )


def _read_file_tree_with_hadoop(spark: SparkSession, root: str) -> DataFrame:
    """Read from a file system that only Spark supports. A driver-side listing recovers the empty files Spark skips."""
    files_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True).select(
        "path", "length", "content"
    )
    paths = pa.array(
        [unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()],
        pa.string(),
    )
    empty_files = spark.createDataFrame(pa.table({"path": paths})).join(
        files_df, "path", "left_anti"
    )
    return files_df.union(
        materialize(empty_files.selectExpr("path", "0L AS length", "X'' AS content"))
    )


def parse_download_time(folder_name: Column) -> Column:
    """Parse a folder name as a download timestamp, returning null if it does not match the format."""
    pattern = lit(DOWNLOAD_TIME_FORMAT)
    return when(
        try_to_timestamp(folder_name, pattern).isNotNull(),
        to_timestamp_ntz(folder_name, pattern),
    )


def parse_download_paths(
    files_df: DataFrame, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Convert files saved as ``<table_name>/<item>/<download time>/<any name>`` into rows of that landing table.

    The item is the date, the filing or the list kind, for example
    ``list_replies/2025-06-27/20250630T180300/page-1.json``. A file's ID is a hash of its path.

    Returns those rows and the rejected files: files outside this layout, and zero-byte archives, which must not be
    mistaken for a response that a filing has no tables. Save such a response as non-empty text, e.g. its status line.
    """
    id_field, item_field, _, payload_field = LANDED_SCHEMAS[table_name]
    table_folder, item_folder, time_folder = (
        try_element_at(split("path", "/"), lit(index)) for index in (-4, -3, -2)
    )
    item_value = item_folder.try_cast(item_field.dataType)
    fetched_at = parse_download_time(time_folder)
    is_valid_path = (
        table_folder.eqNullSafe(table_name)
        & item_value.isNotNull()
        & fetched_at.isNotNull()
    )
    rejection_reason = when(
        ~is_valid_path,
        concat("path", lit(" is not in a folder <item>/<download time>")),
    )
    if table_name == "fact_archives":
        rejection_reason = rejection_reason.when(
            col("length") == 0, "the file has no bytes"
        )
    downloads = files_df.filter(rejection_reason.isNull()).select(
        xxhash64("path"),
        item_value,
        fetched_at,
        col("content").cast(payload_field.dataType),
    )
    rejected = files_df.filter(rejection_reason.isNotNull()).select(
        lit(table_name), xxhash64("path"), item_folder, fetched_at, rejection_reason
    )
    return downloads.toDF(
        id_field.name, item_field.name, "fetched_at", payload_field.name
    ), rejected.toDF(*REJECTED_FILES_SCHEMA.names)
