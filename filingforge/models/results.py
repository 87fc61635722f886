"""Key financial metrics from the five-year summary in annual reports.

A summary reports consolidated figures, non-consolidated figures or both, under Japanese GAAP or IFRS.
Two precedence rules make filings comparable. If a filing has any consolidated summary rows, only those are
used. A metric's preferred element takes precedence over its fallback: see ``filingforge.metrics``.

Facts are aggregated first, to at most ten rows per filing (five years, two consolidation bases).
Basis selection and the filing join then run on those rows, regardless of how many facts a filing has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from filingforge.catalog import RESULT_FILING_COLUMNS
from filingforge.functions import contexts
from filingforge.functions.parsing import parse_decimal
from filingforge.metrics import (
    METRIC_BY_ELEMENT,
    METRICS,
    SUMMARY_PREFIX,
    SUMMARY_SUFFIX,
)
from filingforge.models.documents import latest_listings
from filingforge.models.facts import with_numeric_value
from filingforge.operators.lookup import lookup_join
from filingforge.session import materialize
from filingforge.sources.tables import read_table

ALL_METRICS = tuple(METRICS)
RESULT_KEY = ["doc_id", "year_offset"]
BASIS_KEY = [*RESULT_KEY, "is_consolidated"]


def select_summary_facts(raw_facts: DataFrame) -> DataFrame:
    """Filter to five-year summary facts, mapped or unmapped, and add ``year_offset`` and ``is_consolidated``."""
    element = col("element_id")
    return (
        raw_facts.filter(
            element.startswith(SUMMARY_PREFIX) & element.endswith(SUMMARY_SUFFIX)
        )
        .withColumns(
            {
                "year_offset": contexts.year_offset(),
                "is_consolidated": contexts.is_consolidated(),
            }
        )
        .filter("year_offset IS NOT NULL")
    )


def element_maxima(
    raw_facts: DataFrame, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Return the maximum value of each source element of ``metrics`` per filing, year and basis. Supports streaming.

    Output columns are ``<metric>_preferred`` and, where defined, ``<metric>_fallback``. Rows for other summary
    elements are kept but not parsed, because they still determine which years appear and which basis is selected.
    """
    required_elements = [
        element for element, name in METRIC_BY_ELEMENT.items() if name in metrics
    ]
    value = when(col("element_id").isin(required_elements), parse_decimal("value"))

    def build_max_expr(element_id: str, unit_id: str | None = None) -> str:
        # A FILTER clause updates one decimal aggregation buffer per row; max(CASE ...) would rewrite all of them.
        unit_filter = f" AND unit_id = '{unit_id}'" if unit_id else ""
        return f"max(number) FILTER (WHERE element_id = '{element_id}'{unit_filter})"

    agg_exprs = []
    for name in metrics:
        metric = METRICS[name]
        agg_exprs.append(f"{build_max_expr(metric.preferred_id)} AS {name}_preferred")
        if metric.fallback:
            agg_exprs.append(
                f"{build_max_expr(metric.fallback_id, metric.fallback_unit)} AS {name}_fallback"
            )
    return (
        select_summary_facts(raw_facts)
        .withColumn("number", value)
        .groupBy(*BASIS_KEY)
        .agg(*map(expr, agg_exprs))
    )


def figures_per_basis(
    raw_facts: DataFrame, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Return one row per filing, year and basis, with a column per metric. Supports streaming."""
    metric_exprs = [
        (
            f"coalesce({name}_preferred, {name}_fallback) AS {name}"
            if METRICS[name].fallback
            else f"{name}_preferred AS {name}"
        )
        for name in metrics
    ]
    return element_maxima(raw_facts, metrics).selectExpr(*BASIS_KEY, *metric_exprs)


def prefer_consolidated(per_basis_df: DataFrame) -> DataFrame:
    """Given rows per filing, year and basis, keep each filing's consolidated rows, or all its rows if it has none."""
    has_consolidated = F.max("is_consolidated").over(Window.partitionBy("doc_id"))
    return (
        per_basis_df.withColumn("_best", has_consolidated)
        .filter("is_consolidated = _best")
        .drop("_best")
    )


def compute_key_figures(
    raw_facts: DataFrame, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Return one row of metrics per filing and year, using the filing's selected consolidation basis."""
    return prefer_consolidated(figures_per_basis(raw_facts, metrics))


def with_fiscal_year(df: DataFrame) -> DataFrame:
    """Add ``fiscal_year``, derived from ``period_end`` and ``year_offset``."""
    return df.selectExpr(
        "*", "CAST(year(period_end) + year_offset AS BIGINT) AS fiscal_year"
    )


def with_filing_keys(figures_df: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Add the filer, period and fiscal year to filing-year rows, with nulls for unlisted filings."""
    return with_fiscal_year(
        figures_df.join(
            latest_listings(raw_documents, RESULT_FILING_COLUMNS), "doc_id", "left"
        )
    )


def business_results(
    raw_facts: DataFrame, raw_documents: DataFrame, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Build the published results table: metrics per filing and fiscal year, with the filing keys."""
    results = with_filing_keys(compute_key_figures(raw_facts, metrics), raw_documents)
    return results.selectExpr(
        "doc_id", *RESULT_FILING_COLUMNS, "year_offset", "fiscal_year", *metrics
    )


def _unpivot_metrics(maxima_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the output of ``element_maxima`` into one row per non-null metric."""

    def build_stack_args(name: str) -> str:
        metric = METRICS[name]
        fallback_args = (
            f"{name}_fallback, '{metric.fallback_id}'"
            if metric.fallback
            else "NULL, NULL"
        )
        return f"'{name}', {name}_preferred, '{metric.preferred_id}', {fallback_args}"

    stack_expr = f"stack({len(metrics)}, {', '.join(map(build_stack_args, metrics))})"
    return (
        maxima_df.selectExpr(
            *BASIS_KEY,
            f"{stack_expr} AS (metric, preferred, preferred_id, fallback, fallback_id)",
        )
        .filter("preferred IS NOT NULL OR fallback IS NOT NULL")
        .selectExpr(
            *BASIS_KEY,
            "metric",
            "coalesce(preferred, fallback) AS metric_value",
            "if(preferred IS NULL, fallback_id, preferred_id) AS element_id",
            "CAST(if(preferred IS NULL, NULL, fallback) AS DECIMAL(38, 4)) AS overridden_value",
        )
    )


def trace_metrics(
    raw_facts: DataFrame, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Return the lineage of each published metric value: its source element and any fallback value it overrode."""
    return _unpivot_metrics(
        prefer_consolidated(element_maxima(raw_facts, metrics)), metrics
    ).selectExpr(
        "doc_id",
        "year_offset",
        "metric",
        "metric_value",
        "element_id",
        "contains(element_id, 'IFRS') AS is_ifrs",
        "is_consolidated",
        "overridden_value",
    )


def compare_bases(raw_facts: DataFrame) -> DataFrame:
    """Return one row per filing, year and metric, with the consolidated and non-consolidated values."""
    agg_exprs = [
        f"max({name}) FILTER (WHERE {predicate}) AS {name}_{suffix}"
        for name in METRICS
        for suffix, predicate in [
            ("group", "is_consolidated"),
            ("alone", "NOT is_consolidated"),
        ]
    ]
    stack_args = ", ".join(f"'{name}', {name}_group, {name}_alone" for name in METRICS)
    stack_expr = f"stack({len(METRICS)}, {stack_args}) AS (metric, consolidated_value, individual_value)"
    return (
        figures_per_basis(raw_facts)
        .groupBy("doc_id", "year_offset")
        .agg(*map(expr, agg_exprs))
        .selectExpr("doc_id", "year_offset", stack_expr)
        .filter("consolidated_value IS NOT NULL OR individual_value IS NOT NULL")
    )


def basis_per_filing(raw_facts: DataFrame) -> DataFrame:
    """Report whether each filing has consolidated summary rows, and how many rows and years that excludes."""
    yearly_counts = (
        select_summary_facts(raw_facts)
        .groupBy("doc_id", "year_offset")
        .agg(
            count("*").alias("rows"),
            count_if("is_consolidated").alias("consolidated_rows"),
        )
    )
    has_consolidated = F.max("consolidated_rows") > 0
    excluded_count = when(
        has_consolidated, F.sum("rows") - F.sum("consolidated_rows")
    ).otherwise(0)
    return yearly_counts.groupBy("doc_id").agg(
        has_consolidated.alias("has_consolidated"),
        (F.sum("rows") - excluded_count).alias("picked_rows"),
        excluded_count.alias("hidden_rows"),
        when(has_consolidated, count_if(col("consolidated_rows") == 0))
        .otherwise(0)
        .alias("hidden_years"),
    )


def flag_selected_rows(raw_facts: DataFrame) -> DataFrame:
    """Return all summary facts, with ``is_picked`` marking those selected by the consolidated-first rule."""
    facts = with_numeric_value(select_summary_facts(raw_facts))
    basis_df = materialize(
        facts.groupBy("doc_id").agg(F.max("is_consolidated").alias("has_consolidated"))
    )
    return lookup_join(
        facts, basis_df, "doc_id", spread=["element_id", "context_id"]
    ).selectExpr(
        "doc_id",
        "element_id",
        "context_id",
        "unit_id",
        "numeric_value",
        "year_offset",
        "is_consolidated",
        "is_consolidated = has_consolidated AS is_picked",
    )


def summary_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all five-year summary facts with their year, consolidation basis and selection flag."""
    return flag_selected_rows(read_table(spark, folder, "raw_financial_facts"))


def doc_preference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's selected basis and how much non-consolidated data it excludes."""
    return basis_per_filing(read_table(spark, folder, "raw_financial_facts"))


def metric_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each published metric value with its source element and accounting standard."""
    return trace_metrics(read_table(spark, folder, "raw_financial_facts"))


def results_by_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Return consolidated and non-consolidated values side by side, including those excluded from the results."""
    return compare_bases(read_table(spark, folder, "raw_financial_facts"))
