"""Reports that compare industries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, isnotnull, year

from filingforge.models.documents import company_reports
from filingforge.models.panel import REPORT_ORDER, company_year_panel, with_industry
from filingforge.models.results import trace_metrics
from filingforge.operators.groups import max_row_per_group, top_n_per_group
from filingforge.operators.ordered import flag_median_rows
from filingforge.session import materialize
from filingforge.sources.tables import read_tables

INDUSTRY_YEAR_KEYS = ["industry", "fiscal_year"]


def compare_industries(panel: DataFrame) -> DataFrame:
    """Compute the mean and exact median of sales and equity ratio by industry and year.

    Equity ratios above 1 are invalid and treated as null.
    """
    unpivoted = panel.selectExpr(
        *INDUSTRY_YEAR_KEYS,
        "filer_code",
        """stack(2, 'net_sales', double(net_sales),
                    'equity_ratio', if(equity_to_asset_ratio <= 1, double(equity_to_asset_ratio), NULL))
           AS (figure, value)""",
    ).withColumn("is_known", isnotnull("value"))
    agg_exprs = [
        expr(
            f"avg(value) FILTER (WHERE figure = '{metric}' AND {predicate}) AS {statistic}_{metric}"
        )
        for metric in ("net_sales", "equity_ratio")
        for statistic, predicate in [("mean", "is_known"), ("median", "is_middle")]
    ]
    return (
        flag_median_rows(
            unpivoted,
            [*INDUSTRY_YEAR_KEYS, "figure", "is_known"],
            "value",
            ["filer_code"],
        )
        .groupBy(*INDUSTRY_YEAR_KEYS)
        .agg(expr("count_if(figure = 'net_sales') AS company_count"), *agg_exprs)
    )


def rank_within_industries(panel: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` companies by sales per industry and year, with their share of industry sales."""
    with_sales = panel.filter("industry IS NOT NULL AND net_sales > 0")
    companies = materialize(
        with_sales.select(*INDUSTRY_YEAR_KEYS, "filer_code", "net_sales")
    )
    totals = companies.groupBy(*INDUSTRY_YEAR_KEYS).agg(
        expr("sum(double(net_sales)) AS total")
    )
    top_companies = top_n_per_group(
        companies, INDUSTRY_YEAR_KEYS, [desc("net_sales"), "filer_code"], count
    )
    rank_window = Window.partitionBy(*INDUSTRY_YEAR_KEYS).orderBy("rank_no")
    return (
        top_companies.join(totals, INDUSTRY_YEAR_KEYS)
        .selectExpr(
            *INDUSTRY_YEAR_KEYS,
            "rank_no",
            "filer_code",
            "net_sales",
            "net_sales / total AS sales_share",
        )
        .withColumn("cumulative_share", F.sum("sales_share").over(rank_window))
    )


def count_ifrs_reporters(
    raw_facts: DataFrame, raw_documents: DataFrame, raw_companies: DataFrame
) -> DataFrame:
    """Count reporting companies, IFRS reporters and companies that switched to IFRS, by industry and year."""
    ifrs_flags = (
        trace_metrics(raw_facts)
        .filter("year_offset = 0")
        .groupBy("doc_id")
        .agg(expr("any(is_ifrs) is_ifrs"))
    )
    reports = ifrs_flags.join(company_reports(raw_documents), "doc_id")
    latest_reports = max_row_per_group(
        reports.withColumn("fiscal_year", year("period_end").cast("bigint")),
        ["filer_code", "fiscal_year"],
        [*REPORT_ORDER, "is_ifrs"],
    )
    prior_year_window = (
        Window.partitionBy("filer_code").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    return (
        with_industry(
            latest_reports.withColumn(
                "was_ifrs", F.max("is_ifrs").over(prior_year_window)
            ),
            raw_companies,
        )
        .groupBy(*INDUSTRY_YEAR_KEYS)
        .agg(
            F.count("*").alias("company_count"),
            count_if("is_ifrs").alias("ifrs_count"),
            expr("count_if(is_ifrs AND NOT was_ifrs) AS switch_count"),
        )
    )


def industry_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and equity ratios by industry and fiscal year, each company counted once a year."""
    return compare_industries(
        company_year_panel(spark, folder, ["net_sales", "equity_to_asset_ratio"])
    )


def industry_leaders(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the top companies by sales per industry and year, with their share of industry sales."""
    return rank_within_industries(
        company_year_panel(spark, folder, ["net_sales"]), count
    )


def ifrs_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Count companies that report under IFRS and those that switched that year, by industry and year."""
    return count_ifrs_reporters(
        *read_tables(
            spark, folder, "raw_financial_facts", "raw_documents", "raw_companies"
        )
    )
