"""Financial facts in long format, joined to their filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count

from filingforge.catalog import FACT_FILING_COLUMNS, PUBLISHED_TABLES
from filingforge.functions.parsing import parse_decimal
from filingforge.models.documents import (
    active_listings,
    latest_listings,
    with_type_names,
)
from filingforge.operators.lookup import (
    broadcast_limit,
    fits_broadcast,
    key_sizes,
    lookup_join,
    suits_hash_join,
)
from filingforge.session import materialize
from filingforge.sources.tables import read_filing_sizes, read_tables

STAGED_FACT_SOURCES = ("raw_financial_facts", "raw_documents")


def with_numeric_value(facts: DataFrame) -> DataFrame:
    """Add ``numeric_value`` by parsing ``value`` as a decimal. Non-numeric values become null."""
    return facts.withColumn("numeric_value", parse_decimal("value"))


def with_filing_columns(
    rows: DataFrame,
    raw_documents: DataFrame,
    columns: Sequence[str],
    spread: str = "row_seq",
    costly: bool = False,
) -> DataFrame:
    """Left join ``columns`` from each row's filing, with nulls for unlisted filings. Preserves the row count."""
    return lookup_join(
        rows,
        latest_listings(raw_documents, columns),
        "doc_id",
        spread=spread,
        costly=costly,
    )


def attach_filings(
    rows: DataFrame,
    raw_documents: DataFrame,
    spread: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left join the filing keys onto facts or per-filing totals. This is the join used by the staging view."""
    filings = latest_listings(raw_documents, FACT_FILING_COLUMNS)
    return _join_filings(rows, filings, raw_documents, "left", spread, sizes)


def _join_filings(
    rows: DataFrame,
    filings: DataFrame,
    raw_documents: DataFrame,
    how: str,
    spread: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join facts to ``filings``, which are derived from ``raw_documents``, with minimal shuffling of the facts.

    Most filings have no facts. If the rest are small enough to broadcast, the facts are not shuffled. Otherwise they
    are shuffled once, without a sort.
    """
    if not spread or fits_broadcast(filings):
        return lookup_join(rows, filings, "doc_id", how, spread=spread)
    if sizes is None:
        sizes = actual_sizes = materialize(key_sizes(rows, ["doc_id"]))
    else:
        # Supplied sizes may be stale, so use them only to choose the join strategy, never to filter filings.
        actual_sizes = key_sizes(rows, ["doc_id"])
    broadcast_enabled = broadcast_limit(rows.sparkSession) >= 0
    if broadcast_enabled and fits_broadcast(
        filings, share=sizes.count() / max(raw_documents.count(), 1)
    ):
        filings_with_facts = filings.join(
            broadcast(actual_sizes.select("doc_id")), "doc_id", "left_semi"
        )
        return rows.join(broadcast(filings_with_facts), "doc_id", how)
    return lookup_join(
        rows,
        filings,
        "doc_id",
        how,
        spread=spread,
        sizes=sizes,
        hashed=suits_hash_join(filings),
    )


def stage_facts(
    raw_facts: DataFrame,
    raw_documents: DataFrame,
    filing_sizes: DataFrame | None = None,
) -> DataFrame:
    """Build the published facts table: every raw row with its filing keys and parsed numeric value.

    ``filing_sizes``, from a store's index, identifies skewed filings to split across tasks. Without it, facts are
    eagerly counted per ``doc_id`` once, so that queries on the view scan only the facts they need.
    """
    staged_df = with_numeric_value(
        attach_filings(raw_facts, raw_documents, ["row_seq"], filing_sizes)
    )
    return staged_df.to(PUBLISHED_TABLES["stg_financial_facts"].schema)


def compute_join_fanout(filings: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Return the staging join's fan-out as ``copies``, which should be 1. Expects one input row per ``doc_id``."""
    fanout_df = (
        attach_filings(filings, raw_documents)
        .groupBy("doc_id")
        .agg(count("*").alias("copies"))
    )
    return (
        filings.filter("doc_id IS NOT NULL")
        .select("doc_id")
        .join(fanout_df, "doc_id", "left")
        .fillna(0, "copies")
    )


def facts_of_active_filings(
    raw_facts: DataFrame, raw_documents: DataFrame, doc_types: DataFrame
) -> DataFrame:
    """Return the facts of active filings with the filing type, period and submission time.

    Values are parsed before the join to avoid shuffling long text values.
    """
    filing_columns = [
        "filer_code",
        "fund_code",
        "doc_type_code",
        "period_start",
        "period_end",
        "submit_datetime",
    ]
    fact_columns = [
        "element_id",
        "context_id",
        "unit_id",
        "numeric_value",
        "csv_type",
        "row_seq",
    ]
    facts = with_numeric_value(raw_facts).select("doc_id", *fact_columns)
    filings = active_listings(raw_documents, filing_columns)
    joined_df = _join_filings(facts, filings, raw_documents, "inner", ["row_seq"])
    return with_type_names(joined_df, doc_types, spread="row_seq").select(
        "doc_id",
        "filer_code",
        "fund_code",
        "doc_type_name",
        "period_start",
        "period_end",
        "submit_datetime",
        *fact_columns,
    )


def stg_financial_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every fact in long format, with its filing keys and parsed numeric value."""
    return stage_facts(
        *read_tables(spark, folder, *STAGED_FACT_SOURCES),
        read_filing_sizes(spark, folder),
    )


def facts_with_filing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts of all active filings with the filing type, period and submission time."""
    return facts_of_active_filings(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents", "doc_types")
    )
