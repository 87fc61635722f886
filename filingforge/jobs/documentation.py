"""Build the column catalog of the published tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from filingforge.catalog import FACT_FILING_COLUMNS, PUBLISHED_TABLES
from filingforge.models.facts import attach_filings, with_numeric_value
from filingforge.models.layers import FILING_SIZES, MODEL_SOURCES, Tables, compute_model
from filingforge.operators.lookup import fits_broadcast
from filingforge.schemas import BIGINT, INT, TEXT, build_schema
from filingforge.session import materialize, run_concurrently, create_local_dataframe
from filingforge.sources.tables import read_table
from filingforge.store.layout import MARTS, Store
from filingforge.store.table import Table

CATALOG_SCHEMA = build_schema(
    ["table_name", "column_name"],
    ordinal=INT,
    data_type=TEXT,
    title=TEXT,
    description=TEXT,
    row_count=BIGINT,
    filled_count=BIGINT,
)

# A table's ``row_count``, plus the non-null count of each column keyed by column name.
TableStats = Mapping[str, int]


def catalog_table(store: Store) -> Table:
    """Return the column catalog table, which every build refreshes together with the marts."""
    return store.own_table("catalog_columns", CATALOG_SCHEMA)


def build_mart_stats_exprs(name: str) -> list[Column]:
    """Return the aggregate expressions for a mart's ``TableStats``. A build observes them while writing the mart."""
    return [
        expr("count(*) AS row_count"),
        *(
            expr(f"count({column}) AS {column}")
            for column in PUBLISHED_TABLES[name].schema.names
        ),
    ]


def count_staged_facts(sources: Tables, read_facts: bool = True) -> TableStats:
    """Compute the staged facts' ``TableStats``, aggregating per filing before the join to avoid shuffling fact rows.

    If ``read_facts`` is false, the counts come from the store's index and cover only the filing-level columns.
    """
    if read_facts:
        fact_columns = [
            name
            for name in PUBLISHED_TABLES["stg_financial_facts"].schema.names
            if name not in FACT_FILING_COLUMNS
        ]
        count_exprs = [
            "count(*) AS row_count",
            *(f"count({name}) AS filled_{name}" for name in fact_columns),
        ]
        filing_counts_df = (
            with_numeric_value(sources["raw_financial_facts"])
            .groupBy("doc_id")
            .agg(*map(expr, count_exprs))
        )
    else:
        fact_columns, filing_counts_df = [], sources[FILING_SIZES]
    listings_df = sources["raw_documents"]
    if not fits_broadcast(listings_df):
        # Most filings have no facts, so filter out their listings before parsing and shuffling.
        filing_counts_df = materialize(filing_counts_df)
        if fits_broadcast(doc_ids_df := filing_counts_df.select("doc_id")):
            listings_df = listings_df.join(broadcast(doc_ids_df), "doc_id", "left_semi")
    stats_df = attach_filings(filing_counts_df, listings_df).selectExpr(
        "sum(row_count) AS row_count",
        *[f"sum(filled_{name}) AS {name}" for name in fact_columns],
        *[
            f"sum(row_count) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            for name in FACT_FILING_COLUMNS
        ],
    )
    return {name: count or 0 for name, count in stats_df.first().asDict().items()}


def catalog_rows(spark: SparkSession, totals: Mapping[str, TableStats]) -> DataFrame:
    """Return one row per published column, with its schema metadata and non-null count (null if unknown)."""
    rows = []
    for name, table in PUBLISHED_TABLES.items():
        for ordinal, field in enumerate(table.schema, 1):
            column_metadata = (
                field.dataType.simpleString(),
                field.metadata["title"],
                field.metadata.get("description"),
            )
            rows.append(
                (
                    name,
                    field.name,
                    ordinal,
                    *column_metadata,
                    totals[name]["row_count"],
                    totals[name].get(field.name),
                )
            )
    return create_local_dataframe(spark, rows, CATALOG_SCHEMA.toDDL()).coalesce(1)


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Document every column of the published tables, with its position, type, title and non-null count."""
    sources = {name: read_table(spark, folder, name) for name in MODEL_SOURCES}

    def compute_stats(name: str) -> TableStats:
        if name not in MARTS:
            return count_staged_facts(sources)
        return (
            compute_model(name, sources)
            .to(PUBLISHED_TABLES[name].schema)
            .select(*build_mart_stats_exprs(name))
            .first()
            .asDict()
        )

    table_stats = run_concurrently(
        spark, [partial(compute_stats, name) for name in PUBLISHED_TABLES]
    )
    table = catalog_table(Store.scratch(spark))
    table.overwrite(catalog_rows(spark, dict(zip(PUBLISHED_TABLES, table_stats))))
    return table.read()
