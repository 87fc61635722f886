"""Per-company time series reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, coalesce, col, expr, lit, when

from filingforge.metrics import METRICS
from filingforge.models.documents import company_reports, latest_listings
from filingforge.models.panel import REPORT_ORDER, build_year_panel
from filingforge.models.results import compute_key_figures, with_fiscal_year
from filingforge.operators.lookup import lookup_join
from filingforge.operators.ordered import with_window_measures, position
from filingforge.session import materialize
from filingforge.sources.tables import read_tables

CAGR_YEARS = 4


def get_metric_history(
    raw_facts: DataFrame,
    raw_documents: DataFrame,
    sec_codes: Sequence[str],
    metric: str,
) -> DataFrame:
    """Return every reported value of ``metric`` for the given companies, numbered by company name and fiscal year.

    Filings are filtered first so that only their facts are parsed.
    """
    filings = latest_listings(raw_documents, ["sec_code", "filer_name", "period_end"])
    selected_filings = materialize(filings.filter(col("sec_code").isin(*sec_codes)))
    facts = lookup_join(
        raw_facts,
        selected_filings.select("doc_id"),
        "doc_id",
        "left_semi",
        spread="row_seq",
    )
    columns = ["sec_code", "filer_name", "fiscal_year", metric, "doc_id", "year_offset"]
    history = with_fiscal_year(
        compute_key_figures(facts, [metric]).join(selected_filings, "doc_id")
    ).select(*columns)
    order_cols = [
        asc_nulls_last("filer_name"),
        asc_nulls_last("fiscal_year"),
        "doc_id",
        "year_offset",
    ]
    return with_window_measures(history, [], order_cols, line_no=position()).select(
        "line_no", *columns
    )


def compute_growth_rates(panel: DataFrame) -> DataFrame:
    """Compute year-over-year growth, CAGR and consecutive years of growth over years with positive sales.

    A growth rate is null if its base year is missing, and a missing year resets the streak.
    """
    company_window = Window.partitionBy("filer_code").orderBy("fiscal_year")
    sales = col("net_sales")

    def lag_sales(years: int) -> Column:
        return F.max(sales).over(company_window.rangeBetween(-years, -years))

    def annualized_growth(years: int) -> Column:
        return (sales.cast("double") / lag_sales(years)) ** (1 / years) - 1

    last_year_without_growth = F.max(when(~col("has_risen"), col("fiscal_year"))).over(
        company_window
    )
    return (
        panel.filter(sales > 0)
        .select(
            "filer_code",
            "fiscal_year",
            sales,
            annualized_growth(1).alias("growth"),
            annualized_growth(CAGR_YEARS).alias("compound_growth"),
            coalesce(sales > lag_sales(1), lit(False)).alias("has_risen"),
        )
        .withColumn(
            "rising_years", (col("fiscal_year") - last_year_without_growth).cast("int")
        )
        .drop("has_risen")
    )


def find_restatements(raw_facts: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Find metrics whose latest reported value for a fiscal year differs from the first reported value.

    Reports are compared in wide format, so only restated metrics are exploded into rows.
    """

    def summarize_metric(metric: str) -> Column:
        agg_args = f"(struct({', '.join(REPORT_ORDER)}, {metric} AS value)) FILTER (WHERE {metric} IS NOT NULL)"
        return expr(
            f"struct('{metric}' AS metric, min{agg_args} AS oldest, max{agg_args} AS newest, count({metric}) AS n)"
        )

    return (
        with_fiscal_year(
            compute_key_figures(raw_facts).join(
                company_reports(raw_documents), "doc_id"
            )
        )
        .groupBy("filer_code", "fiscal_year")
        .agg(array(*map(summarize_metric, METRICS)).alias("spans"))
        .selectExpr(
            "filer_code",
            "fiscal_year",
            "inline(filter(spans, s -> s.oldest.value != s.newest.value))",
        )
        .selectExpr(
            "filer_code",
            "fiscal_year",
            "metric",
            "oldest.doc_id AS first_doc_id",
            "oldest.value AS first_reported",
            "newest.doc_id AS last_doc_id",
            "newest.value AS last_reported",
            "n AS report_count",
        )
    )


def metric_history(
    spark: SparkSession,
    folder: str,
    sec_codes: Sequence[str] = ("A0010", "A0020"),
    metric: str = "net_sales",
) -> DataFrame:
    """Compare the history of one metric across companies, selected by securities code."""
    return get_metric_history(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents"),
        sec_codes,
        metric,
    )


def sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's year-over-year sales growth, four-year CAGR and consecutive years of growth."""
    return compute_growth_rates(
        build_year_panel(
            *read_tables(spark, folder, "raw_financial_facts", "raw_documents"),
            ["net_sales"],
        )
    )


def restated_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Find prior-year figures that a company restated in a later annual report."""
    return find_restatements(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    )
