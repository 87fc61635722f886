"""Incrementally update the results table by recomputing only the filings affected by a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from filingforge.models.results import (
    ALL_METRICS,
    RESULT_KEY,
    business_results,
    compute_key_figures,
    with_filing_keys,
)
from filingforge.operators.lookup import lookup_join
from filingforge.session import materialize, run_concurrently
from filingforge.sources.archives import read_archives
from filingforge.sources.delivery import ParsedFiles
from filingforge.sources.filing_lists import filter_by_fetch_date, read_filing_lists
from filingforge.sources.tables import read_tables
from filingforge.store.layout import Store
from filingforge.store.table import Table


def diff_results(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per changed filing and year, with both versions in the ``old`` and ``new`` struct columns."""
    sides = [
        df.select(*RESULT_KEY, struct("*").alias(name))
        for name, df in [("old", old_df), ("new", new_df)]
    ]
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    joined_df = sides[0].join(sides[1], RESULT_KEY, "full")
    return joined_df.filter("old IS DISTINCT FROM new").selectExpr(
        "*", f"{change_type} AS change_type"
    )


def merge_results(
    results_table: Table,
    raw_documents: DataFrame,
    filing_lists: ParsedFiles,
    archives: ParsedFiles,
) -> DataFrame:
    """Merge landed lists and archives into ``results_table`` and return the changes from ``diff_results``.

    ``raw_documents`` are the listings that ``results_table`` was built from. A filing is recomputed if it has a
    new archive or was or is listed on a replaced date, and it is written only if one of its rows changes.
    The stored facts are never read: an archive contains all the facts of its filing, and a new listing changes
    only the filing's keys, not its metrics.
    """
    replaced_listings_df = filter_by_fetch_date(raw_documents, filing_lists.chosen)
    candidate_ids_df = (
        replaced_listings_df.select("doc_id")
        .union(filing_lists.rows.select("doc_id"))
        .union(archives.chosen.select("doc_id"))
    )
    affected_ids_df = materialize(
        candidate_ids_df.filter("doc_id IS NOT NULL").distinct()
    )

    unchanged_listings_df = filter_by_fetch_date(
        raw_documents, filing_lists.chosen, "left_anti"
    )
    listings_df = lookup_join(
        unchanged_listings_df,
        affected_ids_df,
        "doc_id",
        "left_semi",
        spread="fetch_date",
    ).unionByName(filing_lists.rows)
    old_df = results_table.read().join(affected_ids_df, "doc_id", "left_semi")
    unchanged_metrics_df = old_df.join(archives.chosen, "doc_id", "left_anti").select(
        *RESULT_KEY, *ALL_METRICS
    )
    metrics_df = unchanged_metrics_df.unionByName(
        compute_key_figures(archives.rows).drop("is_consolidated")
    )
    new_df = materialize(
        with_filing_keys(metrics_df, listings_df).select(*old_df.columns)
    )

    changes_df = materialize(diff_results(old_df, new_df))
    if not changes_df.isEmpty():
        changed_ids_df = changes_df.select("doc_id").distinct()
        results_table.replace(
            changed_ids_df, new_df.join(changed_ids_df, "doc_id", "left_semi")
        )
    return changes_df


def incremental_business_results(spark: SparkSession, folder: str) -> DataFrame:
    """Build the results from the stored tables, merge in the landed files and return the changed rows."""
    raw_facts, raw_documents, list_responses, downloads = read_tables(
        spark,
        folder,
        "raw_financial_facts",
        "raw_documents",
        "list_replies",
        "fact_archives",
    )
    results_table = Store.scratch(spark).table("mart_business_results")
    _, filing_lists, archives = run_concurrently(
        spark,
        [
            lambda: results_table.overwrite(business_results(raw_facts, raw_documents)),
            lambda: read_filing_lists(list_responses),
            lambda: read_archives(downloads),
        ],
    )
    return merge_results(
        results_table, raw_documents, filing_lists, archives
    ).selectExpr(
        *RESULT_KEY,
        "change_type",
        *[
            f"{side}.{name} AS {side}_{name}"
            for name in ("net_sales", "fiscal_year")
            for side in ("old", "new")
        ],
    )
