"""Reports on individual financial statement line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, year

from filingforge import codes
from filingforge.functions import contexts
from filingforge.models.documents import active_listings, latest_listings
from filingforge.models.facts import with_filing_columns, with_numeric_value
from filingforge.models.panel import REPORT_ORDER
from filingforge.models.statements import NET_SALES, pivot_statements
from filingforge.operators.groups import max_row_per_group, top
from filingforge.operators.lookup import lookup_join
from filingforge.operators.ordered import group_total, with_window_measures, position
from filingforge.session import materialize
from filingforge.sources.tables import read_tables

# Sums of 38-digit decimals can overflow. Amounts below this bound are summed as decimals, the rest as doubles.
EXACT_SUM_BOUND = 10**24


def rank_facts(
    raw_facts: DataFrame,
    raw_documents: DataFrame,
    element: str,
    context: str,
    count: int,
) -> DataFrame:
    """Return the top ``count`` facts by value for an element and context. Listings are looked up only for those rows."""
    facts = raw_facts.filter(
        (col("element_id") == element) & (col("context_id") == context)
    )
    numeric_facts = with_numeric_value(facts).select("doc_id", "numeric_value")
    top_facts = materialize(
        top(numeric_facts, [desc_nulls_last("numeric_value"), "doc_id"], count)
    )
    listings = lookup_join(
        raw_documents,
        top_facts.select("doc_id"),
        "doc_id",
        "left_semi",
        spread="fetch_date",
    )
    filings = latest_listings(listings, ["filer_code", "filer_name", "period_end"])
    return top_facts.join(filings, "doc_id", "left").select(
        "rank_no", *filings.columns, "numeric_value"
    )


def split_sales_by_segment(raw_facts: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Return current-year sales per filing, consolidation basis and segment, with each segment's share and rank."""
    partition_keys = ["doc_id", "is_consolidated"]
    is_current_member_context = contexts.is_current_year() & col("context_id").contains(
        "_"
    )
    sales = (
        with_numeric_value(
            raw_facts.filter(
                (col("element_id") == NET_SALES) & is_current_member_context
            )
        )
        .groupBy(
            "doc_id",
            contexts.is_consolidated().alias("is_consolidated"),
            contexts.segment().alias("segment"),
        )
        .agg(F.max("numeric_value").alias("net_sales"))
        .dropna()
    )
    enriched_sales = with_filing_columns(
        sales, raw_documents, ["filer_code"], spread="segment", costly=True
    ).selectExpr(
        "*",
        f"if(abs(net_sales) < {EXACT_SUM_BOUND}, net_sales, 0) AS ordinary",
        f"if(abs(net_sales) < {EXACT_SUM_BOUND}, 0, double(net_sales)) AS extreme",
    )
    ranked = with_window_measures(
        enriched_sales,
        partition_keys,
        [desc("net_sales"), "segment"],
        rank_no=position(),
        ordinary_total=group_total("ordinary"),
        extreme_total=group_total("extreme"),
    )
    return ranked.withColumn(
        "total", expr("double(ordinary_total) + extreme_total")
    ).selectExpr(
        *partition_keys,
        "segment",
        "filer_code",
        "net_sales",
        "if(total > 0, net_sales / total, NULL) AS sales_share",
        "rank_no",
    )


def sum_fund_assets(
    raw_facts: DataFrame, raw_documents: DataFrame, raw_funds: DataFrame
) -> DataFrame:
    """Sum fund net assets by manager and year, using each fund's latest report for that year."""
    reports = active_listings(
        raw_documents,
        ["fund_code", "period_end", "submit_datetime"],
        [codes.ANNUAL_REPORT],
    )
    statements = pivot_statements(raw_facts).filter(
        "NOT is_consolidated AND net_assets IS NOT NULL"
    )
    fund_reports = (
        reports.filter("fund_code IS NOT NULL AND period_end IS NOT NULL")
        .join(statements, "doc_id")
        .withColumn("period_year", year("period_end"))
    )
    return (
        max_row_per_group(
            fund_reports, ["fund_code", "period_year"], [*REPORT_ORDER, "net_assets"]
        )
        .join(
            raw_funds.selectExpr("fund_code", "filer_code AS manager_code"), "fund_code"
        )
        .groupBy("manager_code", "period_year")
        .agg(
            F.count("*").alias("fund_count"),
            expr("sum(double(net_assets)) AS total_net_assets"),
            expr("min(struct(-net_assets, fund_code)).fund_code AS largest_fund_code"),
        )
    )


def element_ranking(
    spark: SparkSession,
    folder: str,
    count: int = 20,
    element: str = NET_SALES,
    context: str = "CurrentYearDuration",
) -> DataFrame:
    """Rank the largest values of an element and context across all filings. Defaults to consolidated ``net_sales``."""
    ranked = rank_facts(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents"),
        element,
        context,
        count,
    )
    return (
        ranked.withColumnRenamed("numeric_value", "net_sales")
        if element == NET_SALES
        else ranked
    )


def segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's current-year sales by segment, with shares and ranks."""
    return split_sales_by_segment(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    )


def fund_net_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Return total reported fund net assets per manager and year."""
    return sum_fund_assets(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents", "raw_funds")
    )
