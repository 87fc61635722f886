"""Ingest daily filing lists and financial archives as they arrive in the landing area."""

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from filingforge.jobs.loading import load_delivery, note_faults, set_aside
from filingforge.schemas import BIGINT, DATE, TIMESTAMP, build_schema
from filingforge.session import materialize, run_concurrently
from filingforge.settings import DEFAULT_INPUT_NAMES, InputNames
from filingforge.sources.archives import filter_filings, read_archives
from filingforge.sources.delivery import ParsedFiles, get_rejected_files
from filingforge.sources.filing_lists import (
    inspect_pages,
    get_latest_readable_fetches,
    listing_rows,
    filter_by_fetch_date,
    log_error_responses,
)
from filingforge.sources.landing import read_file_tree, parse_download_paths
from filingforge.sources.tables import working_copy
from filingforge.store import files
from filingforge.store.layout import Store
from filingforge.store.table import Table
from filingforge.streaming.runner import start_job, stream_table, stream_file_tree

LOADED_ARCHIVES_SCHEMA = build_schema(
    ["doc_id"], fetched_at=TIMESTAMP, archive_id=BIGINT
)

# The validation result for each page received so far, and the directory where its response body is stored.
PAGE_INDEX_SCHEMA = build_schema(
    ["folder", "problem"],
    reply_id=BIGINT,
    fetch_date=DATE,
    fetched_at=TIMESTAMP,
    record_count=BIGINT,
)

JOB_NAMES = {"list_replies": "list_loading", "fact_archives": "archive_loading"}

BatchLoader = Callable[[DataFrame, int], None]


def _make_list_loader(store: Store, input_names: InputNames) -> BatchLoader:
    page_index = store.own_table(
        "streamed_page_index", PAGE_INDEX_SCHEMA, key=["reply_id"]
    )
    bodies_path = f"{store.root}/streamed_bodies"
    tables = {name: store.table(name) for name in ("raw_documents", "fetch_progress")}
    backup_tables = {
        name: store.own_table(
            f"{name}_before_stream", table.schema, key=table.key, spread=table.spread
        )
        for name, table in tables.items()
    }

    def load_batch(pages: DataFrame, batch_id: int) -> None:
        batch_dir = f"{batch_id:08d}-{uuid4().hex}"
        pages = pages.withColumn("folder", lit(batch_dir))
        pages.write.parquet(f"{bodies_path}/{batch_dir}")
        reader = store.spark.read.schema(pages.schema)
        inspected_pages = materialize(
            inspect_pages(reader.parquet(f"{bodies_path}/{batch_dir}"))
        )
        affected_dates = materialize(inspected_pages.select("fetch_date").distinct())
        min_date, max_date = affected_dates.agg(
            F.min("fetch_date"), F.max("fetch_date")
        ).first()
        if min_date is None:
            return

        def read_for_dates(table: Table, dates: DataFrame) -> DataFrame:
            return filter_by_fetch_date(
                table.read().filter(col("fetch_date").between(min_date, max_date)),
                dates,
            )

        new_dates = affected_dates.join(
            read_for_dates(page_index, affected_dates).select("fetch_date").distinct(),
            "fetch_date",
            "left_anti",
        )
        backup_tasks = [
            partial(backup_tables[name].upsert, read_for_dates(tables[name], new_dates))
            for name in tables
        ]
        run_concurrently(store.spark, backup_tasks)
        page_index.upsert(inspected_pages)

        indexed_pages = read_for_dates(page_index, affected_dates)
        latest_fetches = materialize(get_latest_readable_fetches(indexed_pages))
        latest_pages = materialize(
            indexed_pages.join(
                latest_fetches, ["fetch_date", "fetched_at"], "left_semi"
            )
        )
        batch_dirs = {
            batch_dir,
            *(row.folder for row in latest_pages.select("folder").distinct().collect()),
        }
        page_bodies = reader.parquet(*[f"{bodies_path}/{name}" for name in batch_dirs])
        listings = listing_rows(
            page_bodies.join(latest_pages, ["reply_id", "folder"], "left_semi"),
            latest_fetches,
            input_names,
        )
        dates_to_restore = affected_dates.join(
            latest_fetches, "fetch_date", "left_anti"
        )
        for name, updates in [
            ("raw_documents", listings),
            ("fetch_progress", latest_fetches),
        ]:
            tables[name].replace(
                affected_dates,
                updates.unionByName(
                    read_for_dates(backup_tables[name], dates_to_restore)
                ),
            )
        rejected_files = get_rejected_files(
            inspected_pages, "list_replies", "reply_id", "fetch_date"
        )
        note_faults(
            store,
            ParsedFiles(
                listings,
                latest_fetches,
                rejected_files,
                log_error_responses(inspected_pages),
            ),
        )

    return load_batch


def _make_archive_loader(store: Store) -> BatchLoader:
    loaded_archives = store.own_table(
        "streamed_archives", LOADED_ARCHIVES_SCHEMA, key=["doc_id"]
    )

    def load_batch(downloads: DataFrame, _: int) -> None:
        parsed_archives = read_archives(downloads)
        loaded_versions = loaded_archives.read().selectExpr(
            "doc_id", "struct(fetched_at, archive_id) AS loaded"
        )
        is_newer = "loaded IS NULL OR struct(fetched_at, archive_id) > loaded"
        newer_archives = materialize(
            parsed_archives.chosen.join(loaded_versions, "doc_id", "left").filter(
                is_newer
            )
        )
        load_delivery(
            store,
            "raw_financial_facts",
            filter_filings(parsed_archives, newer_archives),
        )
        loaded_archives.upsert(newer_archives)

    return load_batch


def start_list_loading(
    store: Store,
    responses: DataFrame,
    interval: str | None = None,
    input_names: InputNames = DEFAULT_INPUT_NAMES,
) -> StreamingQuery:
    """Update ``raw_documents`` and the daily ledger with the latest readable fetch for each date.

    A fetch's pages can span micro-batches, and a late unreadable page invalidates a fetch that was already loaded.
    Each affected date is therefore recomputed from a narrow index of all pages. Response bodies are written once
    and reread only for the fetch selected for an affected date. A date's existing rows are backed up before its
    first page is processed, so they can be restored if it ends up with no readable fetch.
    """
    return start_job(
        store,
        JOB_NAMES["list_replies"],
        responses,
        _make_list_loader(store, input_names),
        interval,
    )


def start_archive_loading(
    store: Store, archives: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update ``raw_financial_facts`` and the filing ledger with the latest readable archive for each filing."""
    return start_job(
        store,
        JOB_NAMES["fact_archives"],
        archives,
        _make_archive_loader(store),
        interval,
    )


def start_landing_job(
    store: Store,
    landing_dir: str,
    kind: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    input_names: InputNames = DEFAULT_INPUT_NAMES,
) -> StreamingQuery:
    """Start the ingestion job for ``kind``, reading either a table or a directory tree under ``landing_dir``."""
    spark = store.spark
    source_dir = f"{landing_dir}/{kind}"
    load_batch = (
        _make_list_loader(store, input_names)
        if kind == "list_replies"
        else _make_archive_loader(store)
    )
    if not files.exists(spark, source_dir):
        return start_job(
            store,
            JOB_NAMES[kind],
            stream_table(spark, landing_dir, kind, files_per_batch),
            load_batch,
            interval,
        )

    def load_files(new_files: DataFrame, batch_id: int) -> None:
        # Zero-byte files are included in every batch until recorded as rejected, which is a batch's final step.
        is_rejected = xxhash64("path") == col("file_id")
        empty_files = (
            read_file_tree(spark, source_dir)
            .filter("length = 0")
            .withColumn("content", lit(b""))
        )
        pending_empty_files = materialize(
            empty_files.join(store.read("rejected_files"), is_rejected, "left_anti")
        )
        downloads, unmatched_files = parse_download_paths(
            new_files.union(pending_empty_files), kind
        )
        load_batch(downloads, batch_id)
        set_aside(store, unmatched_files)

    return start_job(
        store,
        JOB_NAMES[kind],
        stream_file_tree(spark, source_dir, files_per_batch),
        load_files,
        interval,
    )


def stream_filing_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the available filing lists into a copy of the listings table and return its rows."""
    store = working_copy(spark, input_dir, "raw_documents")
    start_list_loading(
        store, stream_table(spark, input_dir, "list_replies")
    ).awaitTermination()
    return store.read("raw_documents")


def stream_fact_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the available archives into a copy of the fact table and return its ledger with stored row counts."""
    store = working_copy(
        spark, input_dir, "raw_financial_facts", "financial_fetch_progress"
    )
    start_archive_loading(
        store, stream_table(spark, input_dir, "fact_archives")
    ).awaitTermination()
    row_counts = (
        store.read("raw_financial_facts")
        .groupBy("doc_id")
        .agg(count("*").alias("stored_rows"))
    )
    return (
        store.read("financial_fetch_progress")
        .join(row_counts, "doc_id", "left")
        .fillna(0, "stored_rows")
    )
