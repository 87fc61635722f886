"""Reports on filing activity: submission timing, reporting lag, report reasons and keyword search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    hour,
    inline,
    mode,
    month,
    percentile,
    year,
)

from filingforge import codes
from filingforge.functions.text import (
    split_comma_list,
    normalize_nfkc,
    build_search_terms,
)
from filingforge.models.documents import active_listings, with_type_names
from filingforge.operators.lookup import lookup_join
from filingforge.sources.tables import read_table, read_tables


def compute_monthly_peaks(raw_documents: DataFrame, doc_types: DataFrame) -> DataFrame:
    """Count filings and filers by month and document type, with the peak day and hour (earliest on ties)."""
    filings = active_listings(
        raw_documents, ["filer_code", "doc_type_code", "submit_datetime", "submit_date"]
    )
    month_cols = [
        year("submit_date").alias("submit_year"),
        month("submit_date").alias("submit_month"),
    ]
    # mode() keeps one counter per distinct value, so its state is bounded by 31 days or 24 hours.
    monthly_stats = (
        filings.filter("submit_date IS NOT NULL")
        .groupBy(*month_cols, "doc_type_code")
        .agg(
            count("*").alias("filing_count"),
            count_distinct("filer_code").alias("filer_count"),
            mode("submit_date", deterministic=True).alias("peak_date"),
            mode(hour("submit_datetime"), deterministic=True).alias("peak_hour"),
        )
    )
    return with_type_names(monthly_stats, doc_types, spread="peak_date").select(
        "submit_year",
        "submit_month",
        "doc_type_code",
        "doc_type_name",
        "filing_count",
        "filer_count",
        "peak_date",
        "peak_hour",
    )


def compute_reporting_lags(
    raw_documents: DataFrame, raw_companies: DataFrame
) -> DataFrame:
    """Summarize the days from fiscal year end to annual report submission, by industry and year.

    The median is exact. It is computed from a histogram of lags, whose size is bounded by the date range.
    """
    reports = (
        active_listings(
            raw_documents,
            ["filer_code", "fund_code", "period_end", "submit_date"],
            [codes.ANNUAL_REPORT],
        )
        .filter(
            "fund_code IS NULL AND period_end IS NOT NULL AND submit_date IS NOT NULL"
        )
        .selectExpr(
            "doc_id",
            "filer_code",
            "year(period_end) AS period_year",
            "datediff(submit_date, period_end) days",
        )
    )
    histogram = (
        lookup_join(
            reports,
            raw_companies.select("filer_code", "industry"),
            "filer_code",
            spread="doc_id",
        )
        .groupBy("industry", "period_year", "days")
        .agg(count("*").alias("reports"))
    )
    return histogram.groupBy("industry", "period_year").agg(
        F.sum("reports").alias("report_count"),
        expr("sum(days * reports) / sum(reports) AS mean_days"),
        percentile("days", 0.5, col("reports")).alias("median_days"),
        F.max("days").alias("max_days"),
    )


def find_filings(
    raw_documents: DataFrame, doc_types: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return one row per active filing and term found in its filer name or title, ignoring case and character width."""
    columns = [
        "filer_code",
        "filer_name",
        "doc_type_code",
        "submit_date",
        "doc_description",
    ]
    normalized_cols = {
        "name": normalize_nfkc("filer_name", lower=True),
        "title": normalize_nfkc("doc_description", lower=True),
    }
    matches = (
        active_listings(raw_documents, columns)
        .withColumns(normalized_cols)
        .select("*", inline(build_search_terms(terms)))
        .selectExpr(
            "*",
            "contains(name, needle) IS TRUE AS in_name",
            "contains(title, needle) IS TRUE AS in_description",
        )
        .filter("in_name OR in_description")
    )
    return with_type_names(matches, doc_types).select(
        "doc_id",
        "term",
        "filer_code",
        "filer_name",
        "doc_type_name",
        "submit_date",
        "doc_description",
        "in_name",
        "in_description",
    )


def count_report_reasons(raw_documents: DataFrame) -> DataFrame:
    """Count extraordinary reports and distinct filers by year and stated reason."""
    columns = ["filer_code", "submit_date", "current_report_reason"]
    return (
        active_listings(raw_documents, columns, [codes.EXTRAORDINARY_REPORT])
        .withColumn("reason", explode(split_comma_list("current_report_reason")))
        .groupBy(year("submit_date").alias("submit_year"), "reason")
        .agg(
            count("*").alias("filing_count"),
            count_distinct("filer_code").alias("filer_count"),
        )
    )


def submission_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings by month and document type, with the peak day and hour."""
    return compute_monthly_peaks(
        *read_tables(spark, folder, "raw_documents", "doc_types")
    )


def filing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long companies take to file their annual reports, by industry and year."""
    return compute_reporting_lags(
        *read_tables(spark, folder, "raw_documents", "raw_companies")
    )


def filing_search(
    spark: SparkSession, folder: str, terms: Sequence[str] = ("hd", "テック", "reit")
) -> DataFrame:
    """Search filings by keyword in the filer name or title."""
    return find_filings(
        *read_tables(spark, folder, "raw_documents", "doc_types"), terms
    )


def extraordinary_report_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count extraordinary reports by stated reason and year."""
    return count_report_reasons(read_table(spark, folder, "raw_documents"))
