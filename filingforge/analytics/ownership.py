"""Ownership reports on large shareholdings and subsidiaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, explode

from filingforge import codes
from filingforge.functions.text import split_comma_list
from filingforge.models.documents import active_listings, is_company_report
from filingforge.models.results import compute_key_figures
from filingforge.operators.graphs import (
    symmetrize_edges,
    connected_components,
    shortest_paths,
    to_undirected_edges,
)
from filingforge.operators.groups import top
from filingforge.operators.ordered import with_window_measures, last_non_null
from filingforge.session import materialize
from filingforge.sources.tables import read_table, read_tables


def rank_large_holders(
    raw_documents: DataFrame, raw_companies: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` filers by number of large-holding reports."""
    reports = active_listings(
        raw_documents,
        ["filer_code", "issuer_code", "submit_date"],
        [codes.LARGE_HOLDING_REPORT],
    )
    filer_stats = (
        reports.filter("filer_code IS NOT NULL")
        .groupBy("filer_code")
        .agg(
            F.count("*").alias("report_count"),
            count_distinct("issuer_code").alias("issuer_count"),
            F.max("submit_date").alias("last_submit_date"),
        )
    )
    stats_with_names = raw_companies.select("filer_code", "filer_name").join(
        filer_stats, "filer_code", "right"
    )
    return top(stats_with_names, [desc("report_count"), "filer_code"], count)


def find_ownership_groups(raw_documents: DataFrame) -> DataFrame:
    """Return each holder and issuer in the large-holding graph with its connected component and degree."""
    reports = active_listings(
        raw_documents, ["filer_code", "issuer_code"], [codes.LARGE_HOLDING_REPORT]
    )
    edges = materialize(
        to_undirected_edges(reports.select("filer_code", "issuer_code"))
    )
    degrees = symmetrize_edges(edges).groupBy("node").count()
    return (
        connected_components(edges)
        .join(degrees, "node")
        .selectExpr(
            "node AS filer_code",
            "component AS group_code",
            "size AS group_size",
            "count AS link_count",
        )
    )


def find_transitive_subsidiaries(raw_documents: DataFrame) -> DataFrame:
    """Compute the transitive closure of the parent-subsidiary graph, with the shortest path length for each pair."""
    filings = active_listings(raw_documents, ["filer_code", "subsidiary_code"])
    edges = filings.select("filer_code", explode(split_comma_list("subsidiary_code")))
    return shortest_paths(edges).toDF("parent_code", "subsidiary_code", "depth")


def join_financials_as_of_holding(
    raw_facts: DataFrame, raw_documents: DataFrame
) -> DataFrame:
    """As-of join each large-holding report to the issuer's latest annual figures submitted at or before it.

    Annual reports and holdings are unioned into one timeline per issuer and the latest report is forward-filled,
    which avoids joining each holding to all of the issuer's reports.
    """
    metrics = ["net_sales", "net_assets", "roe"]
    filings = active_listings(
        raw_documents,
        [
            "filer_code",
            "fund_code",
            "doc_type_code",
            "period_end",
            "submit_datetime",
            "issuer_code",
        ],
        [codes.ANNUAL_REPORT, codes.LARGE_HOLDING_REPORT],
    )
    filings = materialize(filings.filter("submit_datetime IS NOT NULL"))
    holdings = filings.filter(
        f"doc_type_code = '{codes.LARGE_HOLDING_REPORT}' AND issuer_code IS NOT NULL"
    ).selectExpr(
        "doc_id",
        "filer_code AS holder_code",
        "issuer_code",
        "submit_datetime",
        "true AS is_holding",
    )
    reports = (
        filings.filter(is_company_report())
        .join(
            compute_key_figures(raw_facts, metrics).filter("year_offset = 0"), "doc_id"
        )
        .selectExpr(
            "doc_id",
            "filer_code AS issuer_code",
            "submit_datetime",
            "false AS is_holding",
            f"struct(doc_id AS report_doc_id, period_end AS report_period_end, {', '.join(metrics)}) AS report",
        )
    )
    timeline = with_window_measures(
        holdings.unionByName(reports, allowMissingColumns=True),
        ["issuer_code"],
        ["submit_datetime", "is_holding", "doc_id"],
        known=last_non_null("report"),
    )
    return timeline.filter("is_holding").select(
        "doc_id", "holder_code", "issuer_code", "submit_datetime", "known.*"
    )


def large_holding_filers(
    spark: SparkSession, folder: str, count: int = 20
) -> DataFrame:
    """Return the filers that submit the most large-holding reports."""
    return rank_large_holders(
        *read_tables(spark, folder, "raw_documents", "raw_companies"), count
    )


def holding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group filers that are connected, directly or indirectly, by large shareholdings."""
    return find_ownership_groups(read_table(spark, folder, "raw_documents"))


def subsidiary_closure(spark: SparkSession, folder: str) -> DataFrame:
    """List each company's direct and indirect subsidiaries, as reported in its own and its subsidiaries' filings."""
    return find_transitive_subsidiaries(read_table(spark, folder, "raw_documents"))


def holdings_with_known_results(spark: SparkSession, folder: str) -> DataFrame:
    """Join each large-holding report to the issuer's latest annual figures available at submission time."""
    return join_financials_as_of_holding(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    )
