"""The primary financial statements in wide format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from filingforge.functions import contexts
from filingforge.models.facts import with_numeric_value
from filingforge.sources.tables import read_table

STATEMENT_PREFIX = "jppfs_cor:"

# Maps each line item's published column to its taxonomy element.
STATEMENT_LINES = {
    "net_sales": "NetSales",
    "cost_of_sales": "CostOfSales",
    "gross_profit": "GrossProfit",
    "operating_income": "OperatingIncome",
    "profit": "ProfitLoss",
    "total_assets": "Assets",
    "liabilities": "Liabilities",
    "net_assets": "NetAssets",
}
NET_SALES = STATEMENT_PREFIX + STATEMENT_LINES["net_sales"]

# Consolidated and non-consolidated contexts for the full reporting year, excluding segment breakdowns.
WHOLE_YEAR_CONTEXTS = [
    f"CurrentYear{period}{basis}"
    for period in ("Duration", "Instant")
    for basis in ("", f"_{contexts.NON_CONSOLIDATED_MEMBER}")
]


def pivot_statements(raw_facts: DataFrame) -> DataFrame:
    """Pivot the main line items to one row per filing and basis, and flag whether the balance sheet balances."""
    is_line_item = col("element_id").startswith(STATEMENT_PREFIX) & col(
        "context_id"
    ).isin(WHOLE_YEAR_CONTEXTS)
    agg_exprs = [
        expr(
            f"max(numeric_value) FILTER (WHERE element_id = '{STATEMENT_PREFIX}{element}') AS {name}"
        )
        for name, element in STATEMENT_LINES.items()
    ]
    # try_add returns null on decimal overflow, which correctly compares as unequal to total assets.
    is_balanced = expr(
        """CASE WHEN total_assets IS NOT NULL AND liabilities IS NOT NULL AND net_assets IS NOT NULL
                THEN total_assets <=> try_add(liabilities, net_assets) END"""
    )
    return (
        with_numeric_value(raw_facts.filter(is_line_item))
        .groupBy("doc_id", contexts.is_consolidated().alias("is_consolidated"))
        .agg(*agg_exprs)
        .withColumn("is_balanced", is_balanced)
    )


def statement_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary financial statements as one wide row per filing and basis."""
    return pivot_statements(read_table(spark, folder, "raw_financial_facts"))
