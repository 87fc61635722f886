"""The daily run: plan, load the landed files, update the ledgers and publish."""

import logging

from pyspark.sql import DataFrame, SparkSession

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.jobs.backfill import iter_archive_commits
from filingforge.jobs.loading import (
    CommitListener,
    load_delivery,
    load_masters,
    log_commit,
    set_aside,
)
from filingforge.jobs.publishing import publish, compute_table_sizes
from filingforge.models.layers import Tables
from filingforge.models.results import business_results
from filingforge.plans.days import plan_days
from filingforge.schemas import LEDGER_SCHEMAS
from filingforge.session import run_concurrently
from filingforge.settings import (
    DEFAULT_RUN_SETTINGS,
    UNCAPPED_RUN_SETTINGS,
    RunSettings,
)
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.filing_lists import filter_by_fetch_date, read_filing_lists
from filingforge.sources.landing import LandingData, read_landing
from filingforge.sources.tables import read_table, working_copy
from filingforge.store.layout import SOURCE_TABLES, Store
from filingforge.store.table import Table

logger = logging.getLogger(__name__)


def refresh(
    store: Store,
    landing: LandingData,
    settings: RunSettings,
    incremental: bool = False,
    on_commit: CommitListener = log_commit,
) -> dict[str, DataFrame]:
    """Bring ``store`` up to date and return its source tables, ledgers and published tables by name.

    All state lives in the store: the run plans from the ledgers, so it can simply be restarted after a
    failure. Landed files outside the plan are left for a later run. The store must contain ``doc_types``;
    any other missing table is created. If the build fails a blocking test, the loads stay committed,
    readers still see the previous marts, and ``ReleaseBlocked`` is raised.

    An ``incremental`` run computes key figures from the new archives only. It does not read the stored facts,
    unless enough filings have been replaced to trigger compaction. It assumes the published figures are correct, so
    run ``publish`` once after any other change to the facts or the metric map.
    """
    logger.info("refreshing %s with %s", store.root, settings)
    store.create_missing()
    figures_table = _create_working_results(store) if incremental else None

    def load_filings() -> None:
        days_df = plan_days(store.read("fetch_progress"), settings)
        filing_lists = read_filing_lists(
            filter_by_fetch_date(landing.list_replies, days_df), settings.names
        )
        load_delivery(store, "raw_documents", filing_lists, on_commit)
        listings_df = store.read("raw_documents")

        def update_figures(batch: ParsedFiles) -> None:
            figures_table.replace(
                batch.chosen, business_results(batch.rows, listings_df)
            )

        for archives in iter_archive_commits(
            store, listings_df, landing.fact_archives, settings
        ):
            load_delivery(
                store,
                "raw_financial_facts",
                archives,
                on_commit,
                update_figures if figures_table else None,
            )

    def load_masters_and_record_rejects() -> None:
        load_masters(store, landing.code_lists, names=settings.names)
        set_aside(store, landing.strays)

    run_concurrently(store.spark, [load_filings, load_masters_and_record_rejects])
    layers = publish(
        store,
        blocking_tests=settings.blocking_tests,
        figures=figures_table and figures_table.read(),
    )
    layers |= {name: store.read(name) for name in LEDGER_SCHEMAS}
    return {name: layers[name] for name in [*SOURCE_TABLES, *PUBLISHED_TABLES]}


def _create_working_results(store: Store) -> Table | None:
    """Return a working copy of the released results, if any, that accumulates new figures until the next release."""
    results_table = store.table("mart_business_results")
    if not (loads := results_table.loads()):
        return None
    figures_table = store.own_table(
        f"working_figures/{loads[-1].number:08d}",
        results_table.schema,
        key=results_table.key,
    )
    if not figures_table.exists():
        figures_table.overwrite(results_table.read())
    return figures_table


def _count_rows_and_keys(tables: Tables) -> DataFrame:
    return compute_table_sizes(tables).drop("column_count")


def daily_refresh(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Run the daily refresh on a copy of the stored tables in ``folder``, and return the resulting table sizes."""
    store = working_copy(spark, folder, *SOURCE_TABLES, "doc_types")
    return _count_rows_and_keys(refresh(store, read_landing(spark, folder), settings))


def first_run_bootstrap(
    spark: SparkSession, folder: str, settings: RunSettings = UNCAPPED_RUN_SETTINGS
) -> DataFrame:
    """Backfill an empty store with all the history landed in ``folder`` in one run, and return its table sizes."""
    store = working_copy(spark, folder, "doc_types")
    return _count_rows_and_keys(refresh(store, read_landing(spark, folder), settings))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current sizes of the source tables and ledgers, for comparison with those reported by a run."""
    return _count_rows_and_keys(
        {name: read_table(spark, folder, name) for name in SOURCE_TABLES}
    )
