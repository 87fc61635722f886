"""Backfill financial archives in successive commits, so that a failed load can resume from its last commit."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from filingforge.jobs.loading import (
    SimulatedFailure,
    load_delivery,
    log_commit,
    note_faults,
    fail_after_commit,
)
from filingforge.plans.filings import (
    FILINGS_PER_BATCH,
    assign_queue_positions,
    pending_filings,
    plan_filings,
)
from filingforge.schemas import BIGINT, FLAG, build_schema
from filingforge.session import materialize, create_scratch_path
from filingforge.settings import UNCAPPED_RUN_SETTINGS, RunSettings
from filingforge.sources.archives import read_archives
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.tables import read_table, read_tables, working_copy
from filingforge.store.layout import Store

logger = logging.getLogger(__name__)

_JOURNAL_SCHEMA = build_schema(["doc_id"], commit_no=BIGINT, after_restart=FLAG)


def iter_archive_commits(
    store: Store,
    listings: DataFrame,
    archives: DataFrame,
    settings: RunSettings,
    start_small: bool = False,
) -> Iterator[ParsedFiles]:
    """Plan from the store's ledger and yield the planned archives in queue order, one ``ParsedFiles`` per commit.

    Each commit contains as many whole queue batches as ``settings.filings_per_commit`` allows, and archives are
    decoded lazily, one commit at a time. When there are multiple commits, the compressed archives are first staged
    in a directory partitioned by commit, so that each commit scans only its own partition.

    Args:
        start_small: Yield one batch at a time until a batch loads at least one filing.
    """
    ledger = store.read("financial_fetch_progress")
    planned = plan_filings(listings, ledger, settings).select("doc_id")
    landed = planned.join(archives, "doc_id", "left_semi")
    cap_fits_one_commit = (
        settings.max_filings is not None
        and settings.max_filings <= settings.filings_per_commit
    )
    if not start_small and (
        cap_fits_one_commit or landed.count() <= settings.filings_per_commit
    ):
        yield read_archives(archives, planned)
        return

    queue = assign_queue_positions(
        pending_filings(listings, ledger, settings.filing_types)
    )
    batch_expr = f"(queue_position - 1) DIV {FILINGS_PER_BATCH} AS batch"
    pending = materialize(landed.join(queue, "doc_id").selectExpr("doc_id", batch_expr))
    while (
        first_batch := pending.agg(F.min("batch")).first()[0]
    ) is not None and start_small:
        parsed_files = read_archives(
            archives, pending.filter(col("batch") == first_batch)
        )
        yield parsed_files
        pending = pending.filter(col("batch") > first_batch)
        start_small = parsed_files.chosen.isEmpty()
    if first_batch is None:
        return

    batches_per_commit = max(1, settings.filings_per_commit // FILINGS_PER_BATCH)
    staging_path = create_scratch_path(store.spark, "commits")
    doc_partitions = pending.selectExpr(
        "doc_id", f"(batch - {first_batch}) DIV {batches_per_commit} AS part"
    )
    archives.join(doc_partitions, "doc_id").hint("rebalance", "part").write.partitionBy(
        "part"
    ).parquet(staging_path)
    for (partition,) in sorted(doc_partitions.select("part").distinct().collect()):
        logger.info(
            "loading batches %d to %d of the queue",
            first_batch + partition * batches_per_commit + 1,
            first_batch + (partition + 1) * batches_per_commit,
        )
        yield read_archives(
            store.spark.read.parquet(f"{staging_path}/part={partition}")
        )


def batched_facts_backfill(
    spark: SparkSession, folder: str, settings: RunSettings = UNCAPPED_RUN_SETTINGS
) -> DataFrame:
    """Backfill a copy of the facts, simulate a failure in the second commit, restart, and return the loaded filings.

    The failure is injected at the worst point: after the commit's facts are written and before the ledger is updated.
    """
    root = working_copy(
        spark, folder, "raw_financial_facts", "financial_fetch_progress"
    ).root
    listings, archives = read_tables(spark, folder, "raw_documents", "fact_archives")
    ledger = read_table(spark, folder, "financial_fetch_progress")
    journal, commit_count = (
        Store(spark, root).own_table(
            "backfill_journal", _JOURNAL_SCHEMA, key=["doc_id"]
        ),
        0,
    )

    def run_backfill(after_restart: bool) -> None:
        nonlocal commit_count
        store = Store(spark, root)
        for parsed_files in iter_archive_commits(
            store, listings, archives, settings, start_small=not after_restart
        ):
            if parsed_files.chosen.isEmpty():
                note_faults(store, parsed_files)
                continue
            on_commit = (
                fail_after_commit("raw_financial_facts")
                if commit_count == 1 and not after_restart
                else log_commit
            )
            load_delivery(store, "raw_financial_facts", parsed_files, on_commit)
            commit_count += 1
            journal_columns = {
                "commit_no": lit(commit_count),
                "after_restart": lit(after_restart),
            }
            journal.upsert(parsed_files.chosen.withColumns(journal_columns))

    try:
        run_backfill(after_restart=False)
    except SimulatedFailure:
        run_backfill(after_restart=True)

    store = Store(spark, root)
    stored_counts = store.read("raw_financial_facts").groupBy("doc_id").count()
    return (
        journal.read()
        .join(
            assign_queue_positions(
                pending_filings(listings, ledger, settings.filing_types)
            ),
            "doc_id",
        )
        .join(store.read("financial_fetch_progress"), "doc_id")
        .join(stored_counts, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "queue_position",
            "commit_no",
            "after_restart",
            "status",
            "row_count",
            "coalesce(count, 0) AS stored_rows",
        )
    )
