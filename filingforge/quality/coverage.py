"""Coverage reports for the loaded facts and the metric mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, year

from filingforge.codes import ANNUAL_REPORT
from filingforge.metrics import METRIC_BY_ELEMENT, METRICS
from filingforge.models.documents import latest_listings
from filingforge.models.facts import with_numeric_value
from filingforge.models.results import (
    BASIS_KEY,
    business_results,
    compute_key_figures,
    select_summary_facts,
    trace_metrics,
)
from filingforge.operators.lookup import lookup_join
from filingforge.plans.filings import has_wanted_archive
from filingforge.sources.tables import read_table, read_tables


def summarise_load_progress(
    raw_documents: DataFrame, filing_ledger: DataFrame
) -> DataFrame:
    """Count annual reports with financial tables by submission year and load status: done, empty or pending."""
    eligible = (
        raw_documents.filter(has_wanted_archive([ANNUAL_REPORT]))
        .select("doc_id")
        .distinct()
    )
    return (
        eligible.join(latest_listings(raw_documents, ["submit_datetime"]), "doc_id")
        .join(filing_ledger, "doc_id", "left")
        .groupBy(year("submit_datetime").alias("submit_year"))
        .agg(
            count("*").alias("eligible_count"),
            expr("count_if(status = 'done') AS done_count"),
            expr("count_if(status = 'empty') AS empty_count"),
            expr("count_if(status IS NULL) AS pending_count"),
        )
        .withColumn("done_share", expr("done_count / eligible_count"))
    )


def summarise_metric_coverage(results: DataFrame) -> DataFrame:
    """Count non-null values and the distinct filers reporting them, per fiscal year and metric."""
    per_filer = results.groupBy("fiscal_year", "filer_code").agg(
        count("*").alias("row_count"),
        *[expr(f"count({name}) AS {name}") for name in METRICS],
    )
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, sum({name}) AS filled_count, "
        f"count_if({name} > 0 AND filer_code IS NOT NULL) AS filer_count)"
        for name in METRICS
    )
    return (
        per_filer.groupBy("fiscal_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr(f"array({metric_structs}) AS cells"),
        )
        .selectExpr("fiscal_year", "row_count", "inline(cells)")
        .selectExpr(
            "fiscal_year",
            "metric",
            "row_count",
            "filled_count",
            "filer_count",
            "filled_count / row_count AS filled_share",
        )
    )


def find_unmapped_summary_elements(raw_facts: DataFrame) -> DataFrame:
    """Find summary elements on the selected reporting basis that are missing from the metric mapping.

    An element that mostly appears in years without net sales is probably an industry-specific revenue element.
    """
    unmapped = with_numeric_value(select_summary_facts(raw_facts)).filter(
        ~col("element_id").isin(*METRIC_BY_ELEMENT)
    )
    per_year = unmapped.groupBy(*BASIS_KEY, "element_id").agg(
        count("*").alias("facts"), count("numeric_value").alias("numbers")
    )
    sales = compute_key_figures(raw_facts, ["net_sales"])
    with_sales = lookup_join(
        per_year, sales, BASIS_KEY, "inner", spread="element_id", costly=True
    )
    return with_sales.groupBy("element_id").agg(
        F.sum("facts").alias("fact_count"),
        F.sum("numbers").alias("numeric_count"),
        count_distinct("doc_id").alias("filing_count"),
        expr("count_if(net_sales IS NULL) AS years_without_sales"),
    )


def summarise_accounting_standards(metric_lineage: DataFrame) -> DataFrame:
    """Count ``trace_metrics`` values per metric: total, IFRS, reported under both standards, and differing."""
    return metric_lineage.groupBy("metric").agg(
        expr("count(*) AS figure_count"),
        expr("count_if(is_ifrs) AS ifrs_count"),
        expr("count(overridden_value) AS both_count"),
        expr("count_if(overridden_value != metric_value) AS differing_count"),
    )


def backfill_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many annual reports have their facts loaded, per submission year."""
    return summarise_load_progress(
        *read_tables(spark, folder, "raw_documents", "financial_fetch_progress")
    )


def metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fill rate of each metric per fiscal year."""
    return summarise_metric_coverage(
        business_results(
            *read_tables(spark, folder, "raw_financial_facts", "raw_documents")
        )
    )


def unmapped_summary_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Report unmapped summary elements to show where the metric mapping should be extended."""
    return find_unmapped_summary_elements(
        read_table(spark, folder, "raw_financial_facts")
    )


def gaap_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each metric comes from IFRS, and how often the choice of standard changes its value."""
    return summarise_accounting_standards(
        trace_metrics(read_table(spark, folder, "raw_financial_facts"))
    )
