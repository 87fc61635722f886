"""Maintain tables derived from the listings stream: filing status, daily counts, alerts and the download queue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from filingforge import codes
from filingforge.models.documents import required_order_columns, cast_listings
from filingforge.operators.lookup import lookup_join
from filingforge.plans.filings import has_wanted_archive
from filingforge.schemas import BIGINT, DATE, TEXT, TIMESTAMP, build_schema
from filingforge.session import materialize
from filingforge.settings import DEFAULT_RUN_SETTINGS
from filingforge.sources.tables import read_table
from filingforge.store.layout import Store
from filingforge.store.table import Table
from filingforge.streaming.runner import deduplicate_stream, start_job, stream_table

ALERT_KEY = ["doc_id", "holder_code", "issuer_code"]

FILING_STATUS_SCHEMA = build_schema(
    ["doc_id", "filer_code", "doc_type_code"],
    submit_datetime=TIMESTAMP,
    listing_count=BIGINT,
    first_listed=DATE,
    last_listed=DATE,
    status=TEXT,
)
SUBMISSION_COUNTS_SCHEMA = build_schema(
    batch_id=BIGINT,
    submit_date=DATE,
    doc_type_code=TEXT,
    filings=BIGINT,
    on_time=BIGINT,
)
HOLDING_ALERTS_SCHEMA = build_schema(
    [*ALERT_KEY, "issuer_name", "sec_code", "industry"],
    raised_at=TIMESTAMP,
    batch_id=BIGINT,
)
FETCH_QUEUE_SCHEMA = build_schema(["doc_id", "last_submitted"], waiting_since=DATE)

_IS_OPEN_LISTING = f"withdrawal_status = '{codes.NOT_WITHDRAWN}' AND disclosure_status = '{codes.DISCLOSED}'"


def get_status_table(store: Store) -> Table:
    """Return the table holding the current status of each filing."""
    return store.own_table("filing_status", FILING_STATUS_SCHEMA, key=["doc_id"])


def get_submissions_table(store: Store) -> Table:
    """Return the table of per-batch count increments by submission date and document type."""
    return store.own_table(
        "submission_counts",
        SUBMISSION_COUNTS_SCHEMA,
        key=["batch_id"],
        spread=["submit_date"],
    )


def get_alerts_table(store: Store) -> Table:
    """Return the alerts table. It is keyed by batch ID, so a replayed batch replaces only its own rows."""
    return store.own_table(
        "holding_alerts", HOLDING_ALERTS_SCHEMA, key=["batch_id"], spread=ALERT_KEY
    )


def get_queue_table(store: Store) -> Table:
    """Return the queue table, with one row per filing whose archive is pending download."""
    return store.own_table("fetch_queue", FETCH_QUEUE_SCHEMA, key=["doc_id"])


def start_filing_status(
    store: Store, listings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each filing's status ('active', 'withdrawn' or 'other') and listing dates into the status table."""
    status_expr = f"CASE WHEN was_withdrawn THEN 'withdrawn' WHEN {_IS_OPEN_LISTING} THEN 'active' ELSE 'other' END"
    filings = (
        cast_listings(listings.filter("doc_id IS NOT NULL"))
        .groupBy("doc_id")
        .agg(
            F.max(struct(*required_order_columns(["disclosure_status"]))).alias(
                "latest"
            ),
            F.max("is_withdrawn").alias("was_withdrawn"),
            count("*").alias("listing_count"),
            F.min("fetch_date").alias("first_listed"),
            F.max("fetch_date").alias("last_listed"),
        )
        .select("*", "latest.*")
        .withColumn("status", expr(status_expr))
        .select(*FILING_STATUS_SCHEMA.names)
    )
    return start_job(
        store,
        "filing_status",
        filings,
        lambda updates, _: get_status_table(store).upsert(updates),
        interval,
    )


def start_submission_counts(
    store: Store, listings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write per-batch increments to the submissions table for ``submission_counts`` to aggregate.

    A filing is counted on its first occurrence, and marked on time when it first appears in a list dated on or
    before its submission date. Each event occurs only once, so a batch only needs to write its own increments.
    """
    eligible_listings = cast_listings(listings).filter(
        f"{_IS_OPEN_LISTING} AND doc_id IS NOT NULL AND submit_date IS NOT NULL"
    )
    events = eligible_listings.withColumn(
        "event",
        expr(
            "explode(if(fetch_date > submit_date, array('seen'), array('seen', 'on_time')))"
        ),
    )

    def write_increments(new_events: DataFrame, batch_id: int) -> None:
        increments = new_events.groupBy("submit_date", "doc_type_code").agg(
            expr("count_if(event = 'seen') AS filings"),
            expr("count_if(event = 'on_time') AS on_time"),
        )
        get_submissions_table(store).upsert(
            increments.withColumn("batch_id", lit(batch_id))
        )

    new_events = deduplicate_stream(
        events, ["doc_id", "submit_date", "doc_type_code", "event"]
    )
    return start_job(store, "submission_counts", new_events, write_increments, interval)


def submission_counts(store: Store) -> DataFrame:
    """Return total and late filing counts by submission date and type. Late filings were only listed on later days."""
    return (
        get_submissions_table(store)
        .read()
        .groupBy("submit_date", "doc_type_code")
        .agg(
            expr("sum(filings) AS filing_count"),
            expr("sum(filings - on_time) AS late_count"),
        )
    )


def start_holding_alerts(
    store: Store,
    listings: DataFrame,
    raw_companies: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row to the alerts table for each new large-holding report about a listed company."""
    issuers = raw_companies.filter(col("listing_status") == codes.LISTED).selectExpr(
        "filer_code AS issuer_code", "filer_name AS issuer_name", "sec_code", "industry"
    )
    reports = (
        listings.filter(
            f"doc_type_code = '{codes.LARGE_HOLDING_REPORT}' AND {_IS_OPEN_LISTING}"
        )
        .withColumnRenamed("filer_code", "holder_code")
        .dropna(subset=ALERT_KEY)
    )

    def write_alerts(new_reports: DataFrame, batch_id: int) -> None:
        alerts = lookup_join(
            materialize(new_reports), issuers, "issuer_code", "inner", spread="doc_id"
        )
        audit_columns = {
            "raised_at": col("arrived_at").cast(TIMESTAMP),
            "batch_id": lit(batch_id),
        }
        get_alerts_table(store).upsert(alerts.withColumns(audit_columns))

    return start_job(
        store,
        "holding_alerts",
        deduplicate_stream(reports, ALERT_KEY),
        write_alerts,
        interval,
    )


def start_fetch_queue(
    store: Store,
    listings: DataFrame,
    ledger_entries: DataFrame,
    filing_types: Sequence[str] = DEFAULT_RUN_SETTINGS.filing_types,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the queue of filings that are eligible for download and have no ledger entry yet.

    Both streams feed one aggregation per filing, so it does not matter which side arrives first.
    """
    eligible_listings = listings.filter(has_wanted_archive(filing_types)).selectExpr(
        "doc_id", "submit_datetime", "fetch_date", "false AS is_recorded"
    )
    filings = (
        eligible_listings.unionByName(
            ledger_entries.selectExpr("doc_id", "true AS is_recorded"),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.max("submit_datetime").alias("last_submitted"),
            F.min("fetch_date").alias("waiting_since"),
            F.max("is_recorded").alias("is_recorded"),
        )
    )

    def update_queue(updates: DataFrame, _: int) -> None:
        updates = materialize(updates.filter("waiting_since IS NOT NULL"))
        get_queue_table(store).replace(updates, updates.filter("NOT is_recorded"))

    return start_job(store, "fetch_queue", filings, update_queue, interval)


def stream_filing_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all listings and return each filing's final status."""
    store = Store.scratch(spark)
    start_filing_status(
        store, stream_table(spark, input_dir, "raw_documents")
    ).awaitTermination()
    return get_status_table(store).read()


def stream_daily_submissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all listings and return submission counts by date and type, counting re-listed filings once."""
    store = Store.scratch(spark)
    start_submission_counts(
        store, stream_table(spark, input_dir, "raw_documents")
    ).awaitTermination()
    return submission_counts(store)


def stream_holding_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all listings and return the alerts raised for large holdings in listed companies."""
    store = Store.scratch(spark)
    listings = stream_table(spark, input_dir, "raw_documents")
    start_holding_alerts(
        store, listings, read_table(spark, input_dir, "raw_companies")
    ).awaitTermination()
    return get_alerts_table(store).read().drop("raised_at", "batch_id")


def stream_fetch_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all listings and ledger entries and return the annual reports whose facts are pending download."""
    store = Store.scratch(spark)
    streams = [
        stream_table(spark, input_dir, name)
        for name in ("raw_documents", "financial_fetch_progress")
    ]
    start_fetch_queue(store, *streams).awaitTermination()
    return get_queue_table(store).read()
