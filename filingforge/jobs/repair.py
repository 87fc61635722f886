"""Repair days and filings whose stored row counts do not match their ledger."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from filingforge.jobs.loading import LEDGER_TABLES, replace_rows
from filingforge.quality.raw import reconcile_row_counts
from filingforge.session import materialize, run_concurrently
from filingforge.settings import DEFAULT_INPUT_NAMES, InputNames
from filingforge.sources.archives import read_archives
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.filing_lists import filter_by_fetch_date, read_filing_lists
from filingforge.sources.landing import LandingData, read_landing
from filingforge.sources.tables import working_copy
from filingforge.store.layout import Store


def repair(
    store: Store, landing: LandingData, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Reload each mismatched day or filing that has landed rows, and requeue the rest by deleting their ledger entries.

    An error response or an empty or unreadable download never deletes rows. Returns one row per item, with the action
    taken and the resulting row counts. Publish again to bring the marts up to date.
    """

    def read_days(days_df: DataFrame) -> ParsedFiles:
        return read_filing_lists(
            filter_by_fetch_date(landing.list_replies, days_df), names
        )

    read_filings = partial(read_archives, landing.fact_archives)
    jobs = [
        partial(_repair_table, store, "day", "raw_documents", "doc_count", read_days),
        partial(
            _repair_table,
            store,
            "filing",
            "raw_financial_facts",
            "row_count",
            read_filings,
        ),
    ]
    return DataFrame.union(*run_concurrently(store.spark, jobs))


def _repair_table(
    store: Store,
    label: str,
    table_name: str,
    recorded: str,
    read_landed: Callable[[DataFrame], ParsedFiles],
) -> DataFrame:
    ledger = store.table(LEDGER_TABLES[table_name])
    (key,) = ledger.key
    mismatches_df = reconcile_row_counts(
        ledger.read(), store.read(table_name), key, recorded
    )
    mismatches_df = materialize(
        mismatches_df.withColumn(key, col("item").cast(ledger.schema[key].dataType))
    )

    parsed_files = read_landed(mismatches_df.select(key))
    reloaded_df = parsed_files.chosen.filter(col(recorded) > 0)
    replace_rows(store, table_name, parsed_files._replace(chosen=reloaded_df))
    stale_keys_df = (
        mismatches_df.filter("recorded_rows IS NOT NULL")
        .select(key)
        .union(reloaded_df.select(key))
    )
    if not stale_keys_df.isEmpty():
        ledger.replace(stale_keys_df, reloaded_df)

    return (
        mismatches_df.join(store.read(table_name).groupBy(key).count(), key, "left")
        .join(ledger.read(), key, "left")
        .selectExpr(
            f"'{label}' AS ledger",
            "item",
            "problem",
            f"if({recorded} IS NULL, 'requeued', 'reloaded') AS action",
            "stored_rows AS rows_before",
            "coalesce(count, 0) AS rows_after",
            f"CAST({recorded} AS BIGINT) AS recorded_after",
        )
    )


def repair_store(
    spark: SparkSession, folder: str, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Repair a copy of the stored listings, facts and ledgers from the landed files, and report each repair."""
    store = working_copy(spark, folder, *LEDGER_TABLES, *LEDGER_TABLES.values())
    return repair(store, read_landing(spark, folder), names)
