"""Reports on filings that reference other filings: corrections, follow-ups and tender offer outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    datediff,
    expr,
    isnull,
    struct,
    when,
)

from filingforge import codes
from filingforge.metrics import METRICS
from filingforge.models.documents import (
    active_listings,
    is_company_report,
    latest_listings,
)
from filingforge.models.results import compute_key_figures
from filingforge.operators.graphs import find_chain_roots
from filingforge.operators.groups import max_row_per_group
from filingforge.operators.lookup import lookup_join
from filingforge.operators.ordered import with_window_measures, position, lag_value
from filingforge.session import materialize, run_concurrently
from filingforge.sources.tables import read_table, read_tables


def join_parent_filings(raw_documents: DataFrame) -> DataFrame:
    """Return filings that reference a parent, left-joined to the parent's document type and submission date."""
    filings = latest_listings(
        raw_documents, ["doc_type_code", "submit_date", "parent_doc_id"]
    )
    parents = filings.selectExpr(
        "doc_id AS parent_doc_id",
        "true AS parent_found",
        "doc_type_code AS parent_doc_type_code",
        "submit_date AS parent_submit_date",
    )
    return (
        lookup_join(
            filings.filter("parent_doc_id IS NOT NULL"),
            parents,
            "parent_doc_id",
            spread="doc_id",
        )
        .fillna(False, "parent_found")
        .withColumn("days_after", datediff("submit_date", "parent_submit_date"))
    )


def resolve_original_filings(raw_documents: DataFrame) -> DataFrame:
    """Resolve each filing to the root of its parent chain and label the chain as complete, broken or a loop."""
    parents = latest_listings(raw_documents, ["parent_doc_id"]).toDF("node", "parent")
    return find_chain_roots(parents).selectExpr(
        "node AS doc_id",
        "root AS root_doc_id",
        "CAST(depth AS INT) AS depth",
        "CASE WHEN is_broken THEN 'broken' WHEN NOT is_broken THEN 'complete' ELSE 'loop' END AS chain_status",
    )


def _filter_linked_listings(raw_documents: DataFrame) -> DataFrame:
    """Return all listings of filings that ever appear as a child or parent. No other filing can be part of a chain."""
    linked_ids = raw_documents.filter("parent_doc_id IS NOT NULL").selectExpr(
        "stack(2, doc_id, parent_doc_id) AS doc_id"
    )
    return lookup_join(
        raw_documents,
        materialize(linked_ids.distinct()),
        "doc_id",
        "left_semi",
        spread="fetch_date",
    )


def list_annual_reports(raw_documents: DataFrame) -> DataFrame:
    """Number each company's annual reports, adding the days since the previous period end and the correction count."""
    detail_cols = ["filer_code", "filer_name", "period_end", "submit_datetime"]
    filings = active_listings(
        raw_documents, [*detail_cols, "fund_code", "doc_type_code", "parent_doc_id"]
    )
    is_correction = col("doc_type_code") == codes.ANNUAL_REPORT_CORRECTION
    # Group corrections by their parent's id so that a single aggregation replaces a self-join.
    reports = (
        filings.filter(is_company_report() | is_correction)
        .groupBy(
            when(is_correction, col("parent_doc_id"))
            .otherwise(col("doc_id"))
            .alias("doc_id")
        )
        .agg(
            F.max(when(~is_correction, struct(*detail_cols))).alias("report"),
            count_if(is_correction).alias("correction_count"),
        )
        .filter("report IS NOT NULL")
        .select("doc_id", "report.*", "correction_count")
    )
    history = with_window_measures(
        reports,
        ["filer_code"],
        [asc_nulls_last("period_end"), asc_nulls_last("submit_datetime"), "doc_id"],
        report_no=position(),
        previous_doc_id=lag_value("doc_id"),
        previous_end=lag_value("period_end"),
    )
    return history.selectExpr(
        "doc_id",
        *detail_cols,
        "report_no",
        "previous_doc_id",
        "datediff(period_end, previous_end) AS days_since_previous",
        "correction_count",
    )


def track_tender_offers(raw_documents: DataFrame) -> DataFrame:
    """Return each tender offer with its correction and opinion counts and the outcome of its first closing filing."""
    outcome_by_type = {
        codes.TENDER_OFFER_WITHDRAWAL: "withdrawn",
        codes.TENDER_OFFER_RESULT: "reported",
    }
    type_codes = [
        codes.TENDER_OFFER,
        codes.TENDER_OFFER_CORRECTION,
        codes.TENDER_OFFER_OPINION,
        *outcome_by_type,
    ]
    # These types are rare, so prefilter to filings ever listed with one before parsing and deduplicating.
    candidate_ids = materialize(
        raw_documents.filter(col("doc_type_code").isin(type_codes))
        .select("doc_id")
        .distinct()
    )
    filings = active_listings(
        lookup_join(
            raw_documents, candidate_ids, "doc_id", "left_semi", spread="fetch_date"
        ),
        [
            "filer_code",
            "subject_code",
            "doc_type_code",
            "submit_datetime",
            "submit_date",
            "parent_doc_id",
        ],
        type_codes,
    )
    doc_type = col("doc_type_code")
    is_offer = doc_type == codes.TENDER_OFFER
    closing_filing = struct(
        isnull("submit_datetime"),
        "submit_datetime",
        "doc_id",
        "doc_type_code",
        "submit_date",
    )
    offers = filings.groupBy(
        when(is_offer, col("doc_id")).otherwise(col("parent_doc_id")).alias("doc_id")
    ).agg(
        F.max(
            when(is_offer, struct("filer_code", "subject_code", "submit_date"))
        ).alias("offer"),
        count_if(doc_type == codes.TENDER_OFFER_CORRECTION).alias("correction_count"),
        count_if(doc_type == codes.TENDER_OFFER_OPINION).alias("opinion_count"),
        F.min(when(doc_type.isin(*outcome_by_type), closing_filing)).alias("ending"),
    )
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{outcome}'" for code, outcome in outcome_by_type.items()
    )
    return offers.filter("offer IS NOT NULL").selectExpr(
        "doc_id",
        "offer.filer_code AS bidder_code",
        "offer.subject_code AS target_code",
        "offer.submit_date AS opened_on",
        "correction_count",
        "opinion_count",
        f"CASE ending.doc_type_code {when_clauses} ELSE 'open' END AS outcome",
        "ending.submit_date AS closed_on",
        "datediff(ending.submit_date, offer.submit_date) AS days_open",
    )


def apply_corrections(raw_facts: DataFrame, raw_documents: DataFrame) -> DataFrame:
    """Return the original and latest corrected value of each annual report metric.

    A correction applies to the report at the root of its chain, so corrections of corrections are included.
    """
    annual_types = [codes.ANNUAL_REPORT, codes.ANNUAL_REPORT_CORRECTION]
    filings, key_figures, roots = run_concurrently(
        raw_facts.sparkSession,
        [
            lambda: materialize(
                active_listings(
                    raw_documents, ["doc_type_code", "submit_datetime"], annual_types
                )
            ),
            lambda: materialize(compute_key_figures(raw_facts)),
            lambda: resolve_original_filings(_filter_linked_listings(raw_documents)),
        ],
    )
    is_report = col("doc_type_code") == codes.ANNUAL_REPORT
    corrected_values = key_figures.join(
        filings.filter(~is_report).join(roots.filter("depth > 0"), "doc_id"), "doc_id"
    ).unpivot(
        ["root_doc_id", "year_offset", "submit_datetime", "doc_id"],
        list(METRICS),
        "metric",
        "value",
    )
    order_cols = ["submit_datetime", "doc_id", "value"]
    latest_corrections = (
        max_row_per_group(
            corrected_values.filter("value IS NOT NULL"),
            ["root_doc_id", "year_offset", "metric"],
            order_cols,
        )
        .groupBy(col("root_doc_id").alias("report_id"), "year_offset")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(metric, struct(doc_id, value)))) AS latest"
            )
        )
        .withColumnRenamed("report_id", "doc_id")
    )
    metric_structs = ", ".join(
        f"struct('{x}' AS metric, {x} AS original_value, latest['{x}'] AS new)"
        for x in METRICS
    )
    return (
        key_figures.join(latest_corrections, ["doc_id", "year_offset"], "full")
        .join(filings.filter(is_report), "doc_id", "left_semi")
        .selectExpr("doc_id", "year_offset", f"inline(array({metric_structs}))")
        .filter("original_value IS NOT NULL OR new IS NOT NULL")
        .selectExpr(
            "* EXCEPT (new)",
            "coalesce(new.value, original_value) AS current_value",
            "coalesce(new.doc_id, doc_id) AS source_doc_id",
            "new IS NOT NULL AND new.value IS DISTINCT FROM original_value AS is_changed",
        )
    )


def amendment_links(spark: SparkSession, folder: str) -> DataFrame:
    """Join each correction or follow-up filing to its parent filing."""
    return join_parent_filings(read_table(spark, folder, "raw_documents"))


def amendment_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each filing through its chain of corrections and follow-ups to the original filing."""
    return resolve_original_filings(read_table(spark, folder, "raw_documents"))


def annual_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """List each company's annual reports in sequence, with reporting intervals and correction counts."""
    return list_annual_reports(read_table(spark, folder, "raw_documents"))


def tender_offer_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each tender offer's corrections, target company opinions and outcome."""
    return track_tender_offers(read_table(spark, folder, "raw_documents"))


def corrected_annual_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key figures of annual reports with corrections applied."""
    return apply_corrections(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents")
    )
