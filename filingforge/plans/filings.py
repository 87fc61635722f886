"""Plan the filings whose financial archives a run loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from filingforge import codes
from filingforge.operators.groups import top
from filingforge.operators.ordered import with_window_measures, position
from filingforge.settings import DEFAULT_RUN_SETTINGS, RunSettings, parse_type_list
from filingforge.sources.tables import read_tables

FILINGS_PER_BATCH = 50

# Limits up to this value use a top-k query. Larger limits rank the whole queue and then filter it.
MAX_TOP_K = 10_000

# Annual reports, their corrections, quarterly and half-year reports.
PERIODIC_REPORTS_RUN = RunSettings(filing_types=parse_type_list("120, 130, 140, 160"))


def has_wanted_archive(filing_types: Sequence[str]) -> Column:
    """Build a row-level predicate for non-withdrawn raw listings of ``filing_types`` that have a CSV archive."""
    return (
        col("doc_id").isNotNull()
        & col("doc_type_code").isin(*filing_types)
        & (col("csv_flag") == codes.FILE_EXISTS)
        & (col("withdrawal_status") == codes.NOT_WITHDRAWN)
    )


def pending_filings(
    raw_documents: DataFrame, filing_ledger: DataFrame, filing_types: Sequence[str]
) -> DataFrame:
    """Return eligible filings missing from the ledger, with their latest submission time as an unparsed string."""
    return (
        raw_documents.filter(has_wanted_archive(filing_types))
        .groupBy("doc_id")
        .agg(F.max("submit_datetime").alias("last_submitted"))
        .join(filing_ledger, "doc_id", "left_anti")
    )


def assign_queue_positions(pending: DataFrame, limit: int | None = None) -> DataFrame:
    """Add ``queue_position``, latest submission first, and keep the first ``limit`` rows."""
    order_by = [desc_nulls_last("last_submitted"), "doc_id"]
    if limit is not None and limit <= MAX_TOP_K:
        return top(pending, order_by, limit).selectExpr(
            *pending.columns, "CAST(rank_no AS BIGINT) AS queue_position"
        )
    queue = with_window_measures(pending, [], order_by, queue_position=position())
    return queue if limit is None else queue.filter(col("queue_position") <= limit)


def plan_filings(
    raw_documents: DataFrame, filing_ledger: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the ``doc_id`` of each filing to load in the next run. Sorting is skipped if there is no limit."""
    pending = pending_filings(raw_documents, filing_ledger, settings.filing_types)
    return (
        pending
        if settings.max_filings is None
        else assign_queue_positions(pending, settings.max_filings)
    ).select("doc_id")


def schedule_filings(
    pending: DataFrame, per_run: int | None, per_batch: int = FILINGS_PER_BATCH
) -> DataFrame:
    """Assign every pending filing to a run and to a batch within that run."""
    queue_offset = "(queue_position - 1)"
    run_index = "0L" if per_run is None else f"{queue_offset} DIV nullif({per_run}, 0)"
    offset_in_run = (
        queue_offset if per_run is None else f"try_mod({queue_offset}, {per_run})"
    )
    return assign_queue_positions(pending).selectExpr(
        "*",
        f"{run_index} + 1 AS run_no",
        f"CAST({offset_in_run} DIV {per_batch} + 1 AS INT) AS batch_no",
    )


def docs_to_fetch(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the next run's filings, latest submission first, up to the run limit."""
    tables = read_tables(spark, folder, "raw_documents", "financial_fetch_progress")
    return assign_queue_positions(
        pending_filings(*tables, settings.filing_types), settings.max_filings
    )


def facts_backfill_runs(
    spark: SparkSession, folder: str, settings: RunSettings = PERIODIC_REPORTS_RUN
) -> DataFrame:
    """Schedule all pending periodic reports across successive runs and batches, respecting the run limit."""
    tables = read_tables(spark, folder, "raw_documents", "financial_fetch_progress")
    return schedule_filings(
        pending_filings(*tables, settings.filing_types), settings.max_filings
    )
