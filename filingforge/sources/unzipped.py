"""Read financial archives that were extracted on arrival, using Spark's native CSV reader and no Python workers.

Tables are stored in ``<root>/<filing>/<download time>/XBRL_TO_CSV/``. Checksums were verified during extraction,
so every download is treated as readable. Invalid UTF-16 bytes are replaced with U+FFFD.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from filingforge.operators.lookup import key_sizes, lookup_join
from filingforge.schemas import RAW_SCHEMAS, REJECTED_FILES_SCHEMA, build_schema
from filingforge.session import materialize
from filingforge.sources.archives import (
    FACT_ZIP_LAYOUT,
    form_code,
    get_latest_readable_archives,
)
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.landing import parse_download_time
from filingforge.store import files
from filingforge.store.table import create_empty_dataframe

_CSV_OPTIONS = {
    "encoding": "UTF-16",
    "sep": FACT_ZIP_LAYOUT.delimiter,
    "header": True,
    "escape": '"',
    # Besides allowing line breaks in fields, this makes Spark decode a file before splitting it into lines.
    "multiLine": True,
    "recursiveFileLookup": True,
}


def read_unzipped(spark: SparkSession, root: str) -> ParsedFiles:
    """Read the latest download of each filing. If it has files but no records, the filing is loaded as empty.

    The rows match those read from the ZIP archives, with two exceptions. ``row_seq`` increases within a table, but
    does not start at 0 or count blank lines. Line breaks in a quoted field that match the table's line terminator
    are normalised to a line feed.
    """
    root_depth = len(
        files.qualify_path(spark, root).partition(":")[2].strip("/").split("/")
    )
    files_df = _add_path_columns(
        spark.read.load(root, "binaryFile", recursiveFileLookup=True), root_depth
    )
    latest = materialize(
        files_df.groupBy("doc_id").agg(F.max("fetched_at").alias("fetched_at"))
    )

    csv_df = _add_path_columns(
        spark.read.csv(root, build_schema(FACT_ZIP_LAYOUT.columns), **_CSV_OPTIONS),
        root_depth,
    )
    records = csv_df.filter(
        col("member").rlike(rf"(?s)^{FACT_ZIP_LAYOUT.members}\z")
    ).withColumns(
        {
            "csv_type": form_code("member"),
            "row_seq": (monotonically_increasing_id() % 2**31).cast("int"),
        }
    )
    records = materialize(records.select(*RAW_SCHEMAS["raw_financial_facts"].names))
    join_keys = ["doc_id", "fetched_at"]
    latest_with_counts = latest.join(
        key_sizes(records, join_keys), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "xxhash64(doc_id, fetched_at) AS archive_id",
        "string(NULL) AS problem",
        "coalesce(row_count, 0) AS record_count",
    )
    selected = materialize(get_latest_readable_archives(latest_with_counts))
    facts = lookup_join(
        records, latest, join_keys, "left_semi", spread="row_seq", sizes=selected
    )
    return ParsedFiles(
        facts, selected, create_empty_dataframe(spark, REJECTED_FILES_SCHEMA)
    )


def _add_path_columns(df: DataFrame, root_depth: int) -> DataFrame:
    """Add ``doc_id``, ``fetched_at`` and ``member`` from each row's file path. Files outside the layout are not opened."""
    # The path is a URI, so escape plus signs to keep url_decode from turning them into spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    segments = split(regexp_replace(path, "^[^/]*/+", ""), "/", root_depth + 3)

    def get_segment(index: int) -> Column:
        return get(segments, root_depth + index)

    with_path_columns = df.withColumns(
        {
            "doc_id": get_segment(0),
            "fetched_at": parse_download_time(get_segment(1)),
            "member": get_segment(2),
        }
    )
    return with_path_columns.filter("fetched_at IS NOT NULL AND member IS NOT NULL")
