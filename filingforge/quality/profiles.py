"""Data dictionaries and profiling reports for facts and listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    percentile_approx,
    year,
)

from filingforge.functions import contexts
from filingforge.models.documents import FILE_FLAGS, latest_listings, cast_listings
from filingforge.models.facts import with_filing_columns, with_numeric_value
from filingforge.operators.groups import most_frequent
from filingforge.session import materialize
from filingforge.sources.tables import read_table, read_tables

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A HyperLogLog (HLL) sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def describe_elements(raw_facts: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Return each element's most frequent label, its fact, filing and filer counts, and its period range."""
    facts = raw_facts.filter("element_id IS NOT NULL")
    labels = (
        facts.groupBy("element_id", "item_name")
        .count()
        .groupBy("element_id")
        .agg(most_frequent("item_name", "count").alias("item_name"))
    )
    per_filing = (
        with_numeric_value(facts)
        .groupBy("element_id", "doc_id")
        .agg(count("*").alias("facts"), count("numeric_value").alias("numbers"))
    )
    usage_stats = (
        with_filing_columns(
            per_filing,
            raw_documents,
            ["filer_code", "period_end"],
            spread="element_id",
            costly=True,
        )
        .groupBy("element_id")
        .agg(
            F.sum("facts").alias("fact_count"),
            F.sum("numbers").alias("numeric_count"),
            count("*").alias("filing_count"),
            count_distinct("filer_code").alias("filer_count"),
            F.min("period_end").alias("first_period_end"),
            F.max("period_end").alias("last_period_end"),
        )
    )
    prefix_expr = "if(contains(element_id, ':'), substring_index(element_id, ':', 1), NULL) AS prefix"
    return labels.selectExpr("element_id", prefix_expr, "item_name").join(
        usage_stats, "element_id"
    )


def describe_contexts(raw_facts: DataFrame) -> DataFrame:
    """Return each context's year, basis, period kind and segment. Aggregates first so each ID is parsed once."""
    usage_stats = (
        raw_facts.filter("context_id IS NOT NULL")
        .groupBy("context_id")
        .agg(
            count("*").alias("fact_count"),
            count_distinct("doc_id").alias("filing_count"),
        )
    )
    return usage_stats.select(
        "context_id",
        contexts.year_offset().alias("year_offset"),
        contexts.is_consolidated().alias("is_consolidated"),
        contexts.period_kind().alias("period_kind"),
        contexts.segment().alias("segment"),
        "fact_count",
        "filing_count",
    )


def count_flags(listings: DataFrame) -> DataFrame:
    """Count true, false and null values per filing type and flag in the typed ``listings``."""
    flag_structs = ", ".join(
        f"struct('{flag}' AS flag, count_if({flag}) AS true_count, count_if(NOT {flag}) AS false_count, "
        f"count_if({flag} IS NULL) AS null_count)"
        for flag in ["is_withdrawn", *FILE_FLAGS]
    )
    per_type = listings.groupBy("doc_type_code").agg(
        expr(f"array({flag_structs}) AS cells")
    )
    return per_type.selectExpr("doc_type_code", "inline(cells)")


def value_quantiles(raw_facts: DataFrame) -> DataFrame:
    """Compute the approximate p10, p50 and p90 of current-year values per element and unit."""
    facts = raw_facts.filter(contexts.is_current_year()).filter(
        "element_id IS NOT NULL AND unit_id IS NOT NULL"
    )
    return (
        with_numeric_value(facts)
        .selectExpr("element_id", "unit_id", "double(numeric_value) AS number")
        .groupBy("element_id", "unit_id")
        .agg(
            count("number").alias("value_count"),
            percentile_approx("number", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .filter("value_count > 0")
        .selectExpr(
            "element_id",
            "unit_id",
            "value_count",
            "q[0] AS p10",
            "q[1] AS p50",
            "q[2] AS p90",
        )
    )


def estimate_cardinalities(raw_facts: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Estimate distinct counts of filings, filers, elements and contexts, per reporting year and overall.

    HLL sketches are built per filing and rolled up, so the facts are scanned once and never shuffled.
    """
    per_filing = raw_facts.groupBy("doc_id").agg(
        count("*").alias("fact_count"),
        hll_sketch_agg("element_id", SKETCH_BITS).alias("element"),
        hll_sketch_agg("context_id", SKETCH_BITS).alias("context"),
    )
    per_year = materialize(
        per_filing.join(
            latest_listings(raw_documents, ["filer_code", "period_end"]),
            "doc_id",
            "left",
        )
        .groupBy(year("period_end").alias("period_year"))
        .agg(
            F.sum("fact_count").alias("fact_count"),
            hll_sketch_agg("doc_id", SKETCH_BITS).alias("filing"),
            hll_sketch_agg("filer_code", SKETCH_BITS).alias("filer"),
            hll_union_agg("element").alias("element"),
            hll_union_agg("context").alias("context"),
        )
    )
    sketch_columns = ["filing", "filer", "element", "context"]
    total = per_year.selectExpr(
        "'total'",
        "NULL",
        "coalesce(sum(fact_count), 0)",
        *[f"hll_union_agg({name})" for name in sketch_columns],
    )
    # The estimate of an unmerged sketch depends on insertion order. Unioning the sketch with itself
    # removes that dependency and makes the estimate deterministic.
    estimates = [
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}_estimate"
        for name in sketch_columns
    ]
    rollup = per_year.selectExpr("'year' AS level", "*").union(total)
    return rollup.selectExpr("level", "period_year", "fact_count", *estimates)


def element_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a data dictionary of all reported elements with their most frequent label and usage statistics."""
    return describe_elements(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    )


def context_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each context ID into year, period kind, consolidation basis and segment."""
    return describe_contexts(read_table(spark, folder, "raw_financial_facts"))


def flag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the file availability and withdrawal flags per filing type."""
    return count_flags(cast_listings(read_table(spark, folder, "raw_documents")))


def approx_element_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate value quantiles per element as a cross-company benchmark."""
    return value_quantiles(read_table(spark, folder, "raw_financial_facts"))


def approx_fact_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate distinct counts of filings, filers, elements and contexts, per year and overall."""
    return estimate_cardinalities(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    )
