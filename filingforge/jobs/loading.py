"""Load landed filing lists, archives and code lists into a store.

Data is committed before its ledger, and loads are idempotent. A run that fails between the two commits
therefore repeats some work on restart but never loses or duplicates a row.
"""

import dataclasses
import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from filingforge.functions.parsing import get_parsed_columns, get_parseable_rows_filter
from filingforge.plans.days import plan_days
from filingforge.schemas import RAW_SCHEMAS
from filingforge.session import (
    run_concurrently,
    shuffle_partitions,
    create_local_dataframe,
)
from filingforge.settings import (
    DEFAULT_RUN_SETTINGS,
    DEFAULT_INPUT_NAMES,
    InputNames,
    RunSettings,
)
from filingforge.sources.archives import read_archives
from filingforge.sources.code_lists import read_snapshot
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.filing_lists import (
    listing_rows,
    filter_by_fetch_date,
    read_filing_lists,
)
from filingforge.sources.landing import LandingData, read_landing
from filingforge.sources.tables import import_tables, read_table, working_copy
from filingforge.store.layout import Store
from filingforge.store.table import MAX_ROWS_PER_FILE

logger = logging.getLogger(__name__)

MASTER_TABLES = {"company": "raw_companies", "fund": "raw_funds"}
LEDGER_TABLES = {
    "raw_documents": "fetch_progress",
    "raw_financial_facts": "financial_fetch_progress",
}

CommitListener = Callable[[str], None]

# Different loads run concurrently, but a table supports only one writer at a time.
_REJECTS_LOCK = Lock()


class LoadResult(NamedTuple):
    """The result of one commit to a raw table, with metrics collected during the write. The defaults mean no commit.

    Attributes:
        rows: the new rows as written.
        replaced: the keys of the replaced days or filings; ``None`` for a master table, which is fully overwritten.
        checked_cells: the number of non-null cells in the new rows that will be parsed for the published tables.
        failed_cells: the number of checked cells that will parse to null. They are loaded unchanged.
    """

    rows: DataFrame | None = None
    replaced: DataFrame | None = None
    rows_loaded: int = 0
    checked_cells: int = 0
    failed_cells: int = 0


def log_commit(table_name: str) -> None:
    logger.info("%s is current", table_name)


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately when testing recovery."""


def fail_after_commit(last_table: str) -> CommitListener:
    """Return a listener for recovery tests that aborts the run as soon as ``last_table`` is committed."""

    def listener(table_name: str) -> None:
        if table_name == last_table:
            raise SimulatedFailure(table_name)

    return listener


def set_aside(store: Store, rejected: DataFrame) -> None:
    """Upsert unreadable files into ``rejected_files``. They get no ledger entry, so later runs retry them."""
    if count := rejected.count():
        table = store.table("rejected_files")
        with _REJECTS_LOCK:
            table.upsert(rejected)
        logger.warning("set %d unreadable files aside in %s", count, table.path)


def note_faults(store: Store, delivery: ParsedFiles) -> None:
    """Record the unreadable files of ``delivery`` as rejected, and upsert its error responses into ``error_replies``."""
    jobs = [partial(set_aside, store, delivery.rejected)]
    if delivery.error_replies is not None:
        jobs.append(
            partial(store.table("error_replies").upsert, delivery.error_replies)
        )
    run_concurrently(store.spark, jobs)


def _write_with_metrics(
    store: Store, table_name: str, df: DataFrame, replaced_keys: DataFrame | None = None
) -> LoadResult:
    """Commit ``df`` and collect its metrics in the write tasks. Spark counts a retried write task only once."""
    checked = lit(0)
    failed = lit(0)
    should_parse = expr(get_parseable_rows_filter(table_name))
    for name, parsed_col in get_parsed_columns(table_name).items():
        is_checked = should_parse & col(name).isNotNull()
        checked = checked + count_if(is_checked)
        failed = failed + count_if(is_checked & parsed_col.isNull())
    metrics = {
        "rows_loaded": F.count("*"),
        "checked_cells": checked,
        "failed_cells": failed,
    }
    observation = Observation()
    table = store.table(table_name)
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    if replaced_keys is None:
        table.overwrite(observed_df)
        written_df = table.read()
    else:
        written_df = table.replace(replaced_keys, observed_df)
    result = LoadResult(written_df, replaced_keys, **observation.get)
    logger.info(
        "%s gained %d rows with %d cells to type, of which %d do not parse",
        table_name,
        *result[2:],
    )
    return result


def replace_rows(store: Store, table_name: str, delivery: ParsedFiles) -> LoadResult:
    """Replace the readable days or filings of ``delivery``, if any, in one commit, and record its errors."""

    def replace() -> LoadResult:
        if delivery.chosen.isEmpty():
            return LoadResult()
        return _write_with_metrics(store, table_name, delivery.rows, delivery.chosen)

    return run_concurrently(
        store.spark, [replace, partial(note_faults, store, delivery)]
    )[0]


def load_delivery(
    store: Store,
    table_name: str,
    delivery: ParsedFiles,
    on_commit: CommitListener = log_commit,
    after_write: Callable[[ParsedFiles], object] | None = None,
) -> LoadResult:
    """Load listings or facts, then update their ledger. ``on_commit`` is called for each table once it is up to date.

    ``after_write`` is called with the delivery and its written rows before the ledger is updated.
    """
    result = replace_rows(store, table_name, delivery)
    on_commit(table_name)
    if result.rows is not None:
        if after_write:
            after_write(delivery._replace(rows=result.rows))
        store.table(LEDGER_TABLES[table_name]).upsert(delivery.chosen)
    on_commit(LEDGER_TABLES[table_name])
    return result


def load_masters(
    store: Store,
    code_lists: DataFrame,
    kinds: Sequence[str] = tuple(MASTER_TABLES),
    names: InputNames = DEFAULT_INPUT_NAMES,
) -> dict[str, LoadResult]:
    """Overwrite each master table with its latest readable snapshot, or leave it unchanged if there is none."""

    def overwrite_master(kind: str, df: DataFrame | None) -> LoadResult:
        if df is None:
            logger.warning(
                "no readable %s list has landed; %s stays as it is",
                kind,
                MASTER_TABLES[kind],
            )
            return LoadResult()
        return _write_with_metrics(store, MASTER_TABLES[kind], df)

    snapshots = run_concurrently(
        store.spark, [partial(read_snapshot, code_lists, kind, names) for kind in kinds]
    )
    writes = [
        partial(overwrite_master, kind, snapshot.rows)
        for kind, snapshot in zip(kinds, snapshots)
    ]
    writes.append(
        partial(
            set_aside,
            store,
            reduce(DataFrame.union, [snapshot.rejected for snapshot in snapshots]),
        )
    )
    return dict(
        zip(
            [MASTER_TABLES[kind] for kind in kinds],
            run_concurrently(store.spark, writes),
        )
    )


def load_landed(
    store: Store, landing: LandingData, names: InputNames = DEFAULT_INPUT_NAMES
) -> dict[str, LoadResult]:
    """Load all landed files into the four raw tables and their ledgers, without planning or building marts."""
    listings, facts, masters, _ = run_concurrently(
        store.spark,
        [
            lambda: load_delivery(
                store, "raw_documents", read_filing_lists(landing.list_replies, names)
            ),
            lambda: load_delivery(
                store, "raw_financial_facts", read_archives(landing.fact_archives)
            ),
            lambda: load_masters(store, landing.code_lists, names=names),
            lambda: set_aside(store, landing.strays),
        ],
    )
    return {"raw_documents": listings, "raw_financial_facts": facts, **masters}


def load_and_reconcile(
    store: Store, landing: LandingData, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Run ``load_landed`` and return each raw table's before, loaded, removed and after row counts and parse metrics.

    Loaded rows and cells are counted during the write, and removed facts are counted from their index. ``rows_after``
    is recounted from the written table, so it is an independent check on the other three row counts.
    """
    sizes_before = {name: store.table(name).key_sizes() for name in RAW_SCHEMAS}

    def reconcile(name: str, result: LoadResult) -> tuple:
        table, removed_df = store.table(name), sizes_before[name]
        if result.replaced is not None:
            removed_df = removed_df.join(result.replaced, list(table.key), "left_semi")
        rows_before, rows_removed = (
            df.agg(F.sum("row_count")).first()[0] or 0
            for df in (sizes_before[name], removed_df)
        )
        changes = result.rows_loaded, 0 if result.rows is None else rows_removed
        return (
            name,
            rows_before,
            *changes,
            table.read().count(),
            result.checked_cells,
            result.failed_cells,
        )

    rows = run_concurrently(
        store.spark,
        [
            partial(reconcile, *entry)
            for entry in load_landed(store, landing, names).items()
        ],
    )
    count_cols = [
        "rows_before",
        "rows_loaded",
        "rows_removed",
        "rows_after",
        "checked_cells",
        "failed_cells",
    ]
    return create_local_dataframe(
        store.spark,
        rows,
        ", ".join(["table_name STRING", *(f"{name} BIGINT" for name in count_cols)]),
    )


def load_totals(
    spark: SparkSession, folder: str, names: InputNames = DEFAULT_INPUT_NAMES
) -> DataFrame:
    """Load all landed files into a copy of the raw tables, and report row changes and parse failures per table."""
    return load_and_reconcile(
        working_copy(spark, folder, *RAW_SCHEMAS), read_landing(spark, folder), names
    )


def ingest_filing_list(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed daily lists into string-typed listing rows and write them partitioned by ``fetch_date``."""
    store = Store.scratch(spark)
    responses_df = read_table(spark, folder, "list_replies")
    delivery = read_filing_lists(responses_df)
    path = f"{store.root}/listings_by_day"
    note_faults(store, delivery)
    # Range partitioning writes one file for a typical day and spreads a skewed day across several tasks.
    pages_df = responses_df.repartitionByRange(
        shuffle_partitions(spark), "fetch_date", "reply_id"
    )
    writer = listing_rows(pages_df, delivery.chosen).write.partitionBy("fetch_date")
    writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(path)
    return spark.read.schema(RAW_SCHEMAS["raw_documents"]).parquet(path)


def _copy_table_and_read_delivery(
    spark: SparkSession,
    folder: str,
    target_table: str,
    landing_table: str,
    parse: Callable[[DataFrame], ParsedFiles],
) -> list:
    """Concurrently create a working copy of ``target_table`` and parse the files in ``landing_table``."""
    jobs = [
        partial(working_copy, spark, folder, target_table),
        partial(parse, read_table(spark, folder, landing_table)),
    ]
    return run_concurrently(spark, jobs)


def replace_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the listing table with the rows of each landed day replaced."""
    store, filing_lists = _copy_table_and_read_delivery(
        spark, folder, "raw_documents", "list_replies", read_filing_lists
    )
    replace_rows(store, "raw_documents", filing_lists)
    return store.read("raw_documents")


def refetched_listings(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Reload the days that every run refetches from the landed lists, and return their listings.

    The working copy is partitioned by day, so both the load and the read skip the files of all other days.
    """
    store = Store.scratch(spark)
    responses_df = read_table(spark, folder, "list_replies")
    store.keep_listings_by_day()
    import_tables(store, folder, ["raw_documents"])
    days_df = plan_days(
        store.read("fetch_progress"), dataclasses.replace(settings, max_days=0)
    )
    replace_rows(
        store,
        "raw_documents",
        read_filing_lists(filter_by_fetch_date(responses_df, days_df), settings.names),
    )
    return filter_by_fetch_date(store.read("raw_documents"), days_df).select(
        *RAW_SCHEMAS["raw_documents"].names
    )


def date_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the day ledger with every readable landed day upserted."""
    store, filing_lists = _copy_table_and_read_delivery(
        spark, folder, "fetch_progress", "list_replies", read_filing_lists
    )
    store.table("fetch_progress").upsert(filing_lists.chosen)
    return store.read("fetch_progress")


def ingest_fact_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the landed archives into a new fact table."""
    store = Store.scratch(spark)
    replace_rows(
        store,
        "raw_financial_facts",
        read_archives(read_table(spark, folder, "fact_archives")),
    )
    return store.read("raw_financial_facts")


def upsert_by_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the fact table with each filing's facts replaced by those in its landed archive."""
    store, archives = _copy_table_and_read_delivery(
        spark, folder, "raw_financial_facts", "fact_archives", read_archives
    )
    replace_rows(store, "raw_financial_facts", archives)
    return store.read("raw_financial_facts")


def facts_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the filing ledger with every readable landed archive upserted as done or empty."""
    store, archives = _copy_table_and_read_delivery(
        spark, folder, "financial_fetch_progress", "fact_archives", read_archives
    )
    store.table("financial_fetch_progress").upsert(archives.chosen)
    return store.read("financial_fetch_progress")


def _refresh_master(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    store = working_copy(spark, folder, MASTER_TABLES[kind])
    load_masters(store, read_table(spark, folder, "code_lists"), [kind])
    return store.read(MASTER_TABLES[kind])


def ingest_company_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the filer master table, overwritten with the latest readable snapshot."""
    return _refresh_master(spark, folder, "company")


def ingest_fund_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the fund master table, overwritten with the latest readable snapshot."""
    return _refresh_master(spark, folder, "fund")
