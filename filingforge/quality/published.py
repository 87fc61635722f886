"""Data quality tests for the published tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct, to_json

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.models.documents import cast_listings
from filingforge.models.facts import compute_join_fanout, stg_financial_facts
from filingforge.models.masters import stage_companies, stage_funds
from filingforge.models.results import business_results
from filingforge.operators.groups import aggregate_small_groups
from filingforge.operators.lookup import key_sizes, lookup_join
from filingforge.session import materialize
from filingforge.sources.tables import read_tables


def find_invalid_equity_ratios(results: DataFrame) -> DataFrame:
    """Return results with an equity ratio above 1, which suggests an amount or percentage was read as a ratio.

    Negative ratios are valid because liabilities can exceed assets.
    """
    return results.filter("equity_to_asset_ratio > 1").select(
        "doc_id",
        "filer_code",
        "filer_name",
        "period_end",
        "year_offset",
        "equity_to_asset_ratio",
    )


def count_rows_per_key(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the ``row_count`` per grain key for each published table."""
    return {
        name: key_sizes(df, PUBLISHED_TABLES[name].grain) for name, df in tables.items()
    }


def count_facts_per_key(
    facts: DataFrame, raw_facts: DataFrame | None = None
) -> DataFrame:
    """Count rows per grain key for facts, whose keys are nearly unique. Uses ``raw_facts``, if given, to size tasks."""
    grain = PUBLISHED_TABLES["stg_financial_facts"].grain
    return aggregate_small_groups(
        facts, grain, [count("*").alias("row_count")], raw_facts
    )


def count_staged_rows_per_key(
    raw_facts: DataFrame, raw_documents: DataFrame
) -> DataFrame:
    """Count rows per grain key in the staging view, avoiding an extra shuffle of the facts for its join.

    Runs the view's join on one row per filing to measure fan-out. If the join duplicates or drops a filing, the row
    counts of all its keys are multiplied by that fan-out.
    """
    grain = PUBLISHED_TABLES["stg_financial_facts"].grain
    bad_fanout = materialize(
        compute_join_fanout(key_sizes(raw_facts, ["doc_id"]), raw_documents).filter(
            "copies != 1"
        )
    )
    if bad_fanout.isEmpty():
        return count_facts_per_key(raw_facts)
    key_counts = lookup_join(
        count_facts_per_key(raw_facts), bad_fanout, "doc_id", spread=grain
    )
    return key_counts.selectExpr(
        *grain, "row_count * coalesce(copies, 1) AS row_count"
    ).filter("row_count > 0")


def grain_summary(counts_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise key uniqueness and duplicate counts per table, given the output of ``count_rows_per_key``."""
    summaries = [
        key_counts.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(row_count), 0) AS row_count",
            "count(*) AS key_count",
            "count_if(row_count > 1) AS repeated_keys",
            "coalesce(max(row_count), 0) AS max_rows_per_key",
            "count_if(row_count > 1) = 0 AS passed",
        )
        for name, key_counts in counts_by_table.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def key_as_json(columns: Sequence[str]) -> Column:
    """Serialize the key ``columns`` as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def repeated_keys(counts_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return each duplicate grain key as JSON, given the output of ``count_rows_per_key``."""
    duplicates = [
        key_counts.filter("row_count > 1").select(
            lit(name).alias("table_name"),
            key_as_json(PUBLISHED_TABLES[name].grain).alias("key"),
            "row_count",
        )
        for name, key_counts in counts_by_table.items()
    ]
    return reduce(DataFrame.unionByName, duplicates)


def compare_fact_counts(
    raw_facts: DataFrame, staged_facts: DataFrame, raw_documents: DataFrame
) -> DataFrame:
    """Compare raw and staged fact counts per filing, and report the fan-out avoided by deduplicating listings."""

    def count_per_filing(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("doc_id").agg(count("*").alias(alias))

    return (
        count_per_filing(raw_facts, "raw_rows")
        .join(count_per_filing(staged_facts, "staged_rows"), "doc_id", "left")
        .join(count_per_filing(raw_documents, "listing_rows"), "doc_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "raw_rows * greatest(listing_rows - 1, 0) AS avoided_rows",
            "staged_rows = raw_rows AS passed",
        )
    )


def release_tests(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the failing rows of each release test, keyed by test name. An empty result means the test passes.

    Listings and facts intentionally retain source duplicates, so their grain is not tested.
    """
    unique_key_tables = {
        name: tables[name]
        for name in ("mart_companies", "mart_funds", "mart_business_results")
    }
    counts = compare_fact_counts(
        tables["raw_financial_facts"],
        tables["stg_financial_facts"],
        tables["raw_documents"],
    )
    return {
        "equity ratios above 1": find_invalid_equity_ratios(
            tables["mart_business_results"]
        ),
        "repeated keys": repeated_keys(count_rows_per_key(unique_key_tables)),
        "facts multiplied or lost": counts.filter("NOT passed"),
    }


def _count_published_keys(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    documents, facts, companies, funds = read_tables(
        spark,
        folder,
        "raw_documents",
        "raw_financial_facts",
        "raw_companies",
        "raw_funds",
    )
    marts = {
        "mart_documents": cast_listings(documents),
        "mart_companies": stage_companies(companies),
        "mart_funds": stage_funds(funds),
        "mart_business_results": business_results(facts, documents),
    }
    return count_rows_per_key(marts) | {
        "stg_financial_facts": count_staged_rows_per_key(facts, documents)
    }


def ratio_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return published results with an equity ratio above 1. An empty result means the test passes."""
    tables = read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    return find_invalid_equity_ratios(
        business_results(*tables, metrics=["equity_to_asset_ratio"])
    )


def grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Test each published table against its documented grain."""
    return grain_summary(_count_published_keys(spark, folder))


def grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys that cause ``grain_check`` to fail."""
    return repeated_keys(_count_published_keys(spark, folder))


def fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check per filing that joining the filing metadata neither duplicates nor drops facts."""
    raw_facts, raw_documents = read_tables(
        spark, folder, "raw_financial_facts", "raw_documents"
    )
    return compare_fact_counts(
        raw_facts, stg_financial_facts(spark, folder), raw_documents
    )
