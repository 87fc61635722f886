"""Model registry mapping each staging and published table to its transformation and source tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from filingforge.models.documents import stage_documents
from filingforge.models.facts import STAGED_FACT_SOURCES, stage_facts
from filingforge.models.masters import stage_companies, stage_funds
from filingforge.models.results import business_results
from filingforge.schemas import RAW_SCHEMAS
from filingforge.sources.tables import read_filing_sizes, read_table

# Optional source with the fact count per filing, available only from a store's index.
FILING_SIZES = "filing_sizes"

# Maps each derived table to its transformation function and input tables.
MODELS = {
    "stg_documents": (stage_documents, ["raw_documents", "doc_types"]),
    "stg_companies": (stage_companies, ["raw_companies"]),
    "stg_funds": (stage_funds, ["raw_funds"]),
    "stg_financial_facts": (stage_facts, [*STAGED_FACT_SOURCES, FILING_SIZES]),
    "mart_documents": (stage_documents, ["raw_documents", "doc_types"]),
    "mart_companies": (stage_companies, ["raw_companies"]),
    "mart_funds": (stage_funds, ["raw_funds"]),
    "mart_business_results": (
        business_results,
        ["raw_financial_facts", "raw_documents"],
    ),
}
MODEL_SOURCES = (*RAW_SCHEMAS, "doc_types")

Tables = Mapping[str, DataFrame]


def read_sources(
    spark: SparkSession, folder: str, table_names: Iterable[str] = MODEL_SOURCES
) -> dict[str, DataFrame]:
    """Read the models' source tables, failing if any table is missing a column."""
    sources = {
        name: read_table(spark, folder, name, verify=True) for name in table_names
    }
    filing_sizes = (
        read_filing_sizes(spark, folder) if "raw_financial_facts" in sources else None
    )
    return sources if filing_sizes is None else sources | {FILING_SIZES: filing_sizes}


def compute_model(name: str, sources: Tables) -> DataFrame:
    """Build the DataFrame for the derived table ``name`` from ``sources``."""
    transform, inputs = MODELS[name]
    return transform(
        *(
            sources.get(table) if table == FILING_SIZES else sources[table]
            for table in inputs
        )
    )
