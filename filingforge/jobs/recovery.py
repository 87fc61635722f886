"""Test crash recovery by injecting failures into the daily run and restarting it from the store's state alone."""

import logging
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from filingforge.jobs.loading import SimulatedFailure, fail_after_commit
from filingforge.jobs.refresh import refresh
from filingforge.settings import UNCAPPED_RUN_SETTINGS, RunSettings
from filingforge.sources.landing import LandingData, read_landing
from filingforge.sources.tables import working_copy
from filingforge.store.layout import SOURCE_TABLES, Store

logger = logging.getLogger(__name__)

# Right after these commits, the store contains data that is not yet recorded in its ledgers.
FAILURE_POINTS = ("raw_documents", "raw_financial_facts")


def refresh_until(
    store: Store, landing: LandingData, settings: RunSettings, last_table: str
) -> None:
    """Start a run and abort it as soon as it has committed ``last_table``."""
    try:
        refresh(store, landing, settings, on_commit=fail_after_commit(last_table))
    except SimulatedFailure:
        logger.info("stopped after committing %s", last_table)
    else:
        raise ValueError(f"the run ended without committing {last_table}")


def simulate_restarts(
    spark: SparkSession,
    root: str,
    landing: LandingData,
    settings: RunSettings,
    failure_points: Iterable[str] = FAILURE_POINTS,
) -> None:
    """Refresh the store at ``root``, failing at each of ``failure_points`` in turn, then run to completion."""
    for last_table in failure_points:
        refresh_until(Store(spark, root), landing, settings, last_table)
    refresh(Store(spark, root), landing, settings)


def build_filing_inventory(store: Store) -> DataFrame:
    """Return each filing's listing, fact and result row counts, along with its ledger status."""
    count_sources = {
        "listing_rows": "raw_documents",
        "fact_rows": "raw_financial_facts",
        "result_rows": "mart_business_results",
    }
    count_dfs = [
        store.read(table).groupBy("doc_id").agg(count("*").alias(name))
        for name, table in count_sources.items()
    ]
    # Union and aggregate, since chained full outer joins would shuffle and sort all filings again for each table.
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    counts_df = unioned_df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in count_sources)
    )
    ledger_df = store.read("financial_fetch_progress").selectExpr(
        "doc_id", "status AS ledger_status"
    )
    joined_df = counts_df.join(ledger_df, "doc_id", "full")
    return joined_df.filter("doc_id IS NOT NULL").fillna(0, list(count_sources))


def resume_after_stop(
    spark: SparkSession, folder: str, settings: RunSettings = UNCAPPED_RUN_SETTINGS
) -> DataFrame:
    """Simulate failures and restarts on a copy of the stored tables, and return the resulting filing inventory."""
    store = working_copy(spark, folder, *SOURCE_TABLES, "doc_types")
    simulate_restarts(spark, store.root, read_landing(spark, folder), settings)
    return build_filing_inventory(store)
