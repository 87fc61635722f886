"""Read financial archives: one ZIP of tab-separated UTF-16 tables per filing."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, substring_index, when

from filingforge.operators.groups import max_row_per_group
from filingforge.operators.lookup import fits_broadcast, lookup_join
from filingforge.schemas import FACT_CELLS, RAW_SCHEMAS
from filingforge.session import materialize
from filingforge.sources.delivery import ParsedFiles, get_rejected_files
from filingforge.sources.zipped_tables import (
    UnpackResult,
    ZipLayout,
    inspect_zip,
    unpack_zips,
)

FACT_ZIP_LAYOUT = ZipLayout(
    members=r"XBRL_TO_CSV/.*\.[cC][sS][vV]",
    encoding="utf-16",
    delimiter="\t",
    lead_records=1,
    columns=FACT_CELLS,
)

ZIP_SIGNATURE = b"PK"

# Size output files independently of the decode task count: large files, or just a few for a small batch.
FEWEST_RECORDS_PER_FILE = 10_000
MOST_RECORDS_PER_FILE = 2_000_000
_FEW_FILES = 8


def form_code(path: str) -> Column:
    """Extract a table's form code: its file name up to the first underscore."""
    return substring_index(substring_index(path, "/", -1), "_", 1)


def _is_zip() -> Column:
    """Check whether ``content`` starts with the ZIP signature.

    For a filing without tables, the API returns an empty body or an error message. Both are valid, with no records.
    """
    return coalesce(
        substring("content", 1, len(ZIP_SIGNATURE)) == lit(ZIP_SIGNATURE), lit(False)
    )


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Validate each download, replacing its content with ``is_zip``, ``problem`` and ``record_count``."""
    validation_result = inspect_zip(when(_is_zip(), col("content")), FACT_ZIP_LAYOUT)
    return archives.withColumns(
        {"is_zip": _is_zip(), "verdict": validation_result}
    ).select("archive_id", "doc_id", "fetched_at", "is_zip", "verdict.*")


def unpack_archives(
    archives: DataFrame, columns: tuple[str, ...] = FACT_CELLS
) -> UnpackResult:
    """Decode every download once, keeping the first ``len(columns)`` fields of each record."""
    zips = archives.select(
        "archive_id",
        "doc_id",
        "fetched_at",
        when(_is_zip(), col("content")).alias("content"),
    )
    # Partitioning by compressed size would give a small batch a single task, so use all available cores instead.
    num_partitions = (
        archives.sparkSession.sparkContext.defaultParallelism
        if fits_broadcast(archives)
        else None
    )
    return unpack_zips(zips, FACT_ZIP_LAYOUT._replace(columns=columns), num_partitions)


def get_latest_readable_archives(inspected: DataFrame) -> DataFrame:
    """Return the ``archive_id`` and filing ledger columns for the latest readable download of each filing."""
    readable = inspected.filter("problem IS NULL")
    return max_row_per_group(
        readable, ["doc_id"], ["fetched_at", "archive_id", "record_count"]
    ).selectExpr(
        "doc_id",
        "archive_id",
        "fetched_at",
        "CAST(record_count AS INT) AS row_count",
        "if(record_count > 0, 'done', 'empty') AS status",
    )


def read_latest_archives(archives: UnpackResult) -> ParsedFiles:
    """Return the facts from each filing's latest readable archive. Partially decoded archives contribute no rows."""
    observation = Observation()
    latest = materialize(
        get_latest_readable_archives(archives.verdicts).observe(
            observation, F.sum("row_count").alias("rows")
        )
    )
    row_count = observation.get["rows"] or 0
    file_count = max(
        min(row_count // FEWEST_RECORDS_PER_FILE, _FEW_FILES),
        row_count // MOST_RECORDS_PER_FILE + 1,
    )
    archive_ids = latest.select("archive_id")
    records = lookup_join(
        archives.records,
        archive_ids,
        "archive_id",
        "left_semi",
        spread="row_seq",
        sizes=latest,
    )
    facts = records.withColumn("csv_type", form_code("member")).select(
        *RAW_SCHEMAS["raw_financial_facts"].names
    )
    rejected = get_rejected_files(
        archives.verdicts, "fact_archives", "archive_id", "doc_id"
    )
    return ParsedFiles(facts.coalesce(file_count), latest, rejected)


def read_archives(archives: DataFrame, filings: DataFrame | None = None) -> ParsedFiles:
    """Read the latest readable archive of each filing, optionally restricted to ``filings``."""
    selected = (
        archives
        if filings is None
        else lookup_join(archives, filings, "doc_id", "left_semi", spread="archive_id")
    )
    return read_latest_archives(unpack_archives(selected))


def filter_filings(archives: ParsedFiles, selected: DataFrame) -> ParsedFiles:
    """Filter parsed archives to ``selected``, a subset of ``archives.chosen``, without decoding them again."""
    facts = lookup_join(
        archives.rows,
        selected.select("doc_id"),
        "doc_id",
        "left_semi",
        spread="row_seq",
        sizes=selected,
    )
    return archives._replace(rows=facts, chosen=selected)
