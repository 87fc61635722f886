"""Export the staged facts partitioned by reporting year, so that consumers do not have to recompute them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, length, lit, year
from pyspark.sql.types import StructType

from filingforge.catalog import FACT_FILING_COLUMNS, PUBLISHED_TABLES
from filingforge.models.documents import latest_listings
from filingforge.models.facts import STAGED_FACT_SOURCES, stage_facts
from filingforge.operators.lookup import fits_broadcast
from filingforge.schemas import INT, build_schema
from filingforge.sources.tables import read_filing_sizes, read_tables
from filingforge.store.layout import Store
from filingforge.store.table import Table

EXPORT_SCHEMA = StructType(
    [*PUBLISHED_TABLES["stg_financial_facts"].schema, *build_schema(period_year=INT)]
)


def export_table(store: Store) -> Table:
    """Return the export table. Each export is a new load, so readers see the previous one until it is committed."""
    return store.own_table("facts_by_year", EXPORT_SCHEMA, partition_by=["period_year"])


def export_facts(
    store: Store,
    raw_facts: DataFrame,
    raw_documents: DataFrame,
    filing_sizes: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the export and return its manifest, computed from the written files.

    The facts are shuffled once, into partitions of about the advisory size: by the join to their filings, or by
    year if the filings are broadcast. Each file is sorted by ``element_id`` to enable data skipping on that column.
    """
    export_df = stage_facts(raw_facts, raw_documents, filing_sizes).withColumn(
        "period_year", year("period_end")
    )
    if fits_broadcast(latest_listings(raw_documents, FACT_FILING_COLUMNS)):
        export_df = export_df.hint("rebalance", "period_year")
    table = export_table(store)
    table.overwrite(export_df.sortWithinPartitions("period_year", "element_id"))
    return (
        table.read()
        .groupBy("period_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("doc_id").alias("filing_count"),
            count("numeric_value").alias("numeric_count"),
            coalesce(F.sum(length("value")), lit(0)).alias("value_chars"),
        )
    )


def export_facts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Export the long-format facts by reporting year to a scratch store and return one manifest row per year."""
    sources = read_tables(spark, folder, *STAGED_FACT_SOURCES)
    return export_facts(
        Store.scratch(spark), *sources, read_filing_sizes(spark, folder)
    )
