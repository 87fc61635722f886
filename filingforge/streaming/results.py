"""Incrementally update the business results as fact rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from filingforge.catalog import PUBLISHED_TABLES, RESULT_FILING_COLUMNS
from filingforge.models.documents import latest_listings
from filingforge.models.results import (
    BASIS_KEY,
    prefer_consolidated,
    figures_per_basis,
    with_fiscal_year,
)
from filingforge.schemas import FLAG, build_schema
from filingforge.session import materialize
from filingforge.sources.tables import read_table
from filingforge.store.layout import Store
from filingforge.store.table import Table
from filingforge.streaming.runner import start_job, stream_table

LIVE_RESULTS_SCHEMA = StructType(
    [
        *PUBLISHED_TABLES["mart_business_results"].schema,
        *build_schema(is_consolidated=FLAG),
    ]
)


def get_live_results_table(store: Store) -> Table:
    """Return the live results table, which has the ``mart_business_results`` columns plus ``is_consolidated``."""
    return store.own_table("live_business_results", LIVE_RESULTS_SCHEMA, key=["doc_id"])


def start_live_results(
    store: Store,
    facts: DataFrame,
    raw_documents: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the live results table from a stream of raw facts.

    Spark's state store holds the running maxima per filing, year and reporting basis. Updates are merged with
    the filing's existing rows and the preference for consolidated figures is reapplied, which deletes
    the non-consolidated rows once the first consolidated row arrives.

    The listings are deduplicated once and materialized in ``doc_id`` order. Each batch filters the listings and
    results to its own ``doc_id`` range, so Parquet can skip the remaining data.
    """
    table = get_live_results_table(store)
    filing_metadata = materialize(
        latest_listings(raw_documents, RESULT_FILING_COLUMNS).orderBy("doc_id")
    )

    def merge_batch(updates: DataFrame, _: int) -> None:
        updates = materialize(updates)
        doc_ids = updates.select("doc_id").distinct()
        min_doc_id, max_doc_id = updates.agg(F.min("doc_id"), F.max("doc_id")).first()
        if min_doc_id is None:
            return
        existing_rows, batch_filings = (
            rows.filter(col("doc_id").between(min_doc_id, max_doc_id)).join(
                doc_ids, "doc_id", "left_semi"
            )
            for rows in (table.read(), filing_metadata)
        )
        unchanged_rows = existing_rows.join(updates, BASIS_KEY, "left_anti")
        figures = prefer_consolidated(
            unchanged_rows.select(*updates.columns).union(updates)
        )
        table.replace(
            doc_ids, with_fiscal_year(figures.join(batch_filings, "doc_id", "left"))
        )

    return start_job(
        store, "live_results", figures_per_basis(facts), merge_batch, interval
    )


def stream_business_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream all facts into a new results table and return its rows."""
    store = Store.scratch(spark)
    facts = stream_table(spark, input_dir, "raw_financial_facts")
    start_live_results(
        store, facts, read_table(spark, input_dir, "raw_documents")
    ).awaitTermination()
    return get_live_results_table(store).read().drop("is_consolidated")
