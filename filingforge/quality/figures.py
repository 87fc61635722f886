"""Data quality checks on reported values: conflicts, unit mismatches and scale errors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    first,
    size,
    sort_array,
)

from filingforge.metrics import METRICS
from filingforge.models.facts import with_numeric_value
from filingforge.models.results import select_summary_facts, trace_metrics
from filingforge.models.statements import pivot_statements
from filingforge.operators.groups import aggregate_small_groups
from filingforge.sources.tables import read_table

# Metrics that appear in both the summary and the statements and are fairly stable year over year.
HEADLINE_METRICS = ("net_sales", "total_assets", "net_assets")
OUTLIER_FACTOR = 100
MIN_YEARS_FOR_SCALE = 3


def find_conflicting_facts(raw_facts: DataFrame) -> DataFrame:
    """Find facts with multiple distinct numeric values for the same filing, element, context and unit.

    Values are parsed map-side, so the single shuffle contains only keys and numbers, never free text.
    """
    keys = ["doc_id", "element_id", "context_id", "unit_id"]
    numeric_facts = with_numeric_value(raw_facts).dropna(
        subset=["element_id", "context_id", "numeric_value"]
    )
    aggregations = [
        count("numeric_value").alias("fact_count"),
        count_distinct("numeric_value").alias("value_count"),
        F.min("numeric_value").alias("min_value"),
        F.max("numeric_value").alias("max_value"),
    ]
    return aggregate_small_groups(
        numeric_facts, keys, aggregations, sized_by=raw_facts
    ).filter("value_count > 1")


def find_unusual_units(raw_facts: DataFrame) -> DataFrame:
    """Find units that differ from each element's most common unit by filing count."""
    unit_counts = (
        raw_facts.filter("element_id IS NOT NULL AND unit_id IS NOT NULL")
        .groupBy("element_id", "unit_id")
        .agg(
            count("*").alias("fact_count"),
            count_distinct("doc_id").alias("filing_count"),
        )
    )
    frequency_window = Window.partitionBy("element_id").orderBy(
        desc("filing_count"), "unit_id"
    )
    return unit_counts.select(
        "element_id",
        "unit_id",
        first("unit_id").over(frequency_window).alias("usual_unit_id"),
        "fact_count",
        "filing_count",
        first("filing_count").over(frequency_window).alias("usual_filing_count"),
    ).filter("unit_id != usual_unit_id")


def find_unit_mismatches(raw_facts: DataFrame) -> DataFrame:
    """Find summary values that the metric mapping rejects because they are not in the required unit."""
    when_clauses = [
        f"WHEN element_id = '{metric.fallback_id}' AND NOT unit_id <=> '{metric.fallback_unit}' THEN '{name}'"
        for name, metric in METRICS.items()
        if metric.fallback_unit
    ]
    element_ids = [
        metric.fallback_id for metric in METRICS.values() if metric.fallback_unit
    ]
    return (
        with_numeric_value(
            select_summary_facts(raw_facts.filter(col("element_id").isin(element_ids)))
        )
        .withColumn("metric", expr(f"CASE {' '.join(when_clauses)} END"))
        .filter("metric IS NOT NULL")
        .groupBy("doc_id", "year_offset", "is_consolidated", "metric", "unit_id")
        .agg(F.max("numeric_value").alias("refused_value"))
        .filter("refused_value IS NOT NULL")
    )


def find_statement_mismatches(raw_facts: DataFrame) -> DataFrame:
    """Find headline metrics for the reporting year that differ between a filing's summary and its statements.

    IFRS values are excluded because the comparison uses the Japanese GAAP statements.
    """
    summary = trace_metrics(raw_facts, HEADLINE_METRICS).filter(
        "year_offset = 0 AND NOT is_ifrs"
    )
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in HEADLINE_METRICS)
    return (
        summary.join(pivot_statements(raw_facts), ["doc_id", "is_consolidated"])
        .selectExpr(
            "doc_id",
            "metric",
            "is_consolidated",
            "metric_value AS summary_value",
            f"CASE metric {when_clauses} END AS statement_value",
        )
        .filter("summary_value != statement_value")
    )


def find_scale_outliers(raw_facts: DataFrame) -> DataFrame:
    """Find headline metric values far above or below the lower median of the filing's five-year series."""
    series_window = Window.partitionBy("doc_id", "metric")
    is_outlier = expr(f"""metric_value >= try_multiply(typical_value, {OUTLIER_FACTOR})
            OR try_multiply(metric_value, {OUTLIER_FACTOR}) <= typical_value""")
    return (
        trace_metrics(raw_facts, HEADLINE_METRICS)
        .filter("metric_value > 0")
        .withColumn(
            "series", sort_array(collect_list("metric_value").over(series_window))
        )
        .filter(size("series") >= MIN_YEARS_FOR_SCALE)
        .withColumn("typical_value", expr("series[(size(series) - 1) DIV 2]"))
        .filter(is_outlier)
        .selectExpr(
            "doc_id",
            "year_offset",
            "metric",
            "metric_value",
            "typical_value",
            "double(metric_value) / double(typical_value) AS ratio",
        )
    )


def conflicting_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate facts with conflicting values within a filing."""
    return find_conflicting_facts(read_table(spark, folder, "raw_financial_facts"))


def unit_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Report elements that use an unusual unit, such as dollars instead of yen."""
    return find_unusual_units(read_table(spark, folder, "raw_financial_facts"))


def unit_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-share values excluded from the results because they are not in yen."""
    return find_unit_mismatches(read_table(spark, folder, "raw_financial_facts"))


def summary_statement_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-check the published key figures against the same filing's financial statements."""
    return find_statement_mismatches(read_table(spark, folder, "raw_financial_facts"))


def scale_error_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Report likely scale errors relative to the filing's other years, such as thousands mistaken for units."""
    return find_scale_outliers(read_table(spark, folder, "raw_financial_facts"))
