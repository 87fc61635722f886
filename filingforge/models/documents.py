"""Cast listings, deduplicate them to one row per filing, and filter to active filings.

A listing is one entry in a daily filing list. The service lists a filing again when its entry is edited or
withdrawn, so joins on ``doc_id`` should use ``latest_listings`` or ``active_listings``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from filingforge import codes
from filingforge.catalog import PUBLISHED_TABLES
from filingforge.functions.parsing import get_parsed_columns
from filingforge.operators.groups import max_row_per_group
from filingforge.operators.lookup import lookup_join
from filingforge.sources.tables import read_tables

DOCUMENT_COLUMNS = PUBLISHED_TABLES["mart_documents"].schema.names

FILE_FLAGS = {
    "has_xbrl": "xbrl_flag",
    "has_pdf": "pdf_flag",
    "has_attach_doc": "attach_doc_flag",
    "has_english_doc": "english_doc_flag",
    "has_csv": "csv_flag",
}

# Columns derived after a listing's numeric and timestamp fields are parsed.
DERIVED_LISTING_COLUMNS = (
    "jcn AS corporate_number",
    "CAST(submit_datetime AS DATE) AS submit_date",
    f"withdrawal_status != '{codes.NOT_WITHDRAWN}' AS is_withdrawn",
    *(
        f"{raw_column} = '{codes.FILE_EXISTS}' AS {flag}"
        for flag, raw_column in FILE_FLAGS.items()
    ),
)

# Deduplication keeps each filing's listing that sorts highest on these columns. The type name is derived
# from the type code, so it can never break a tie.
DEDUP_ORDER = (
    "submit_datetime",
    "fetch_date",
    *(
        name
        for name in DOCUMENT_COLUMNS
        if name not in ("doc_id", "submit_datetime", "doc_type_name")
    ),
)


def cast_listings(raw_documents: DataFrame) -> DataFrame:
    """Cast the numeric, date and flag columns of every listing, keeping ``fetch_date``. Supports streaming."""
    parsed_df = raw_documents.withColumns(get_parsed_columns("raw_documents"))
    return parsed_df.selectExpr(
        f"* EXCEPT (jcn, {', '.join(FILE_FLAGS.values())})", *DERIVED_LISTING_COLUMNS
    )


def with_type_names(
    df: DataFrame, doc_types: DataFrame, spread: str = "doc_id"
) -> DataFrame:
    """Add ``doc_type_name``, which is null for codes missing from the lookup table."""
    return lookup_join(df, doc_types, "doc_type_code", spread=spread)


def stage_documents(raw_documents: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Build the published filing list: one typed row per listing, including duplicates and re-listings."""
    return with_type_names(cast_listings(raw_documents), doc_types).selectExpr(
        *DOCUMENT_COLUMNS
    )


def required_order_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the prefix of ``DEDUP_ORDER`` needed to determine ``columns``, so the rest can be pruned."""
    return DEDUP_ORDER[: 1 + max(map(DEDUP_ORDER.index, columns), default=0)]


def latest_listings(
    raw_documents: DataFrame, columns: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Return ``doc_id`` and ``columns`` from the latest listing of each filing, including withdrawn filings."""
    listings = cast_listings(raw_documents.filter("doc_id IS NOT NULL"))
    return max_row_per_group(
        listings, ["doc_id"], required_order_columns(columns)
    ).selectExpr("doc_id", *columns)


def active_listings(
    raw_documents: DataFrame,
    columns: Sequence[str] = DEDUP_ORDER,
    doc_type_codes: Sequence[str] | None = None,
    disclosure_statuses: Sequence[str] = (codes.DISCLOSED,),
) -> DataFrame:
    """Return the rows of ``latest_listings`` that are disclosed and were never listed as withdrawn.

    If ``doc_type_codes`` is given, keep only filings whose latest listing has one of those types.
    """
    listings = cast_listings(raw_documents.filter("doc_id IS NOT NULL"))
    # Rank withdrawals above all other listings so that the same aggregation also detects them.
    is_withdrawal = coalesce("is_withdrawn", lit(False)).alias("_is_withdrawal")
    latest_df = max_row_per_group(
        listings,
        ["doc_id"],
        [is_withdrawal, *required_order_columns([*columns, "disclosure_status"])],
    )
    is_active = ~col("is_withdrawn") & col("disclosure_status").isin(
        *disclosure_statuses
    )
    if doc_type_codes is not None:
        is_active &= col("doc_type_code").isin(*doc_type_codes)
    return latest_df.filter(is_active).selectExpr("doc_id", *columns)


def is_company_report() -> Column:
    """Return a predicate matching a known filer's own annual reports, excluding those of funds it manages."""
    return expr(
        f"doc_type_code = '{codes.ANNUAL_REPORT}' AND filer_code IS NOT NULL AND fund_code IS NULL"
    )


def company_reports(raw_documents: DataFrame) -> DataFrame:
    """Return active company annual reports that have the ``period_end`` needed to derive a fiscal year."""
    filings = active_listings(
        raw_documents,
        ["filer_code", "fund_code", "doc_type_code", "period_end", "submit_datetime"],
    )
    return filings.filter(is_company_report() & col("period_end").isNotNull()).drop(
        "fund_code", "doc_type_code"
    )


def stg_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed filing list, computed on demand."""
    return stage_documents(*read_tables(spark, folder, "raw_documents", "doc_types"))


def documents_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest listing of each filing, with the date of the daily list it came from."""
    raw_documents, doc_types = read_tables(spark, folder, "raw_documents", "doc_types")
    return with_type_names(latest_listings(raw_documents), doc_types).selectExpr(
        *DOCUMENT_COLUMNS, "fetch_date"
    )


def active_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per filing for analysis, excluding withdrawn and undisclosed filings."""
    raw_documents, doc_types = read_tables(spark, folder, "raw_documents", "doc_types")
    return with_type_names(active_listings(raw_documents), doc_types).selectExpr(
        *DOCUMENT_COLUMNS
    )
