"""Search and compare the text sections of filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    expr,
    inline,
    regexp_replace,
    sha2,
    split,
    unhex,
)

from filingforge.functions.text import FULL_STOP, normalize_nfkc, build_search_terms
from filingforge.models.documents import company_reports
from filingforge.models.facts import with_filing_columns
from filingforge.operators.lookup import lookup_join
from filingforge.operators.ordered import lead_value, with_window_measures, lag_value
from filingforge.session import materialize
from filingforge.sources.tables import read_tables

TEXT_BLOCK_SUFFIX = "TextBlock"
RISK_SECTION_ELEMENT_ID = "jpcrp_cor:BusinessRisksTextBlock"
WHITESPACE_CHARS = r" \t\r\n\u3000"


def count_mentions(
    raw_facts: DataFrame, raw_documents: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Count occurrences of each term per filing and text section, ignoring case and character width.

    Matching runs map-side. Repeated texts within a filing's section are deduplicated by SHA-256
    digest, so digests and counts are shuffled instead of the full text.
    """
    key_cols = ["doc_id", "element_id", "term"]
    occurrences_expr = "(octet_length(text) - octet_length(replace(text, needle))) DIV octet_length(needle)"
    counts = (
        raw_facts.filter(
            col("element_id").endswith(TEXT_BLOCK_SUFFIX) & col("value").isNotNull()
        )
        .withColumns(
            {
                "digest": unhex(sha2("value", 256)),
                "text": normalize_nfkc("value", lower=True),
            }
        )
        .select("*", inline(build_search_terms(terms)))
        .filter("contains(text, needle)")
        .selectExpr(*key_cols, "digest", f"{occurrences_expr} AS hits")
        .distinct()
        .groupBy(*key_cols)
        .agg(F.sum("hits").alias("hit_count"))
    )
    enriched = with_filing_columns(
        counts,
        raw_documents,
        ["filer_code", "period_end"],
        spread="element_id",
        costly=True,
    )
    return enriched.select(*key_cols, "filer_code", "period_end", "hit_count")


def compare_sections(
    raw_facts: DataFrame, raw_documents: DataFrame, element_id: str
) -> DataFrame:
    """Count the sentences kept, added and removed in one section of each annual report versus the previous report.

    Sentences are hashed map-side with SHA-256. Each report's digests are keyed by both its own id and the next
    report's id, so grouping by id and digest shows whether a sentence is in the old report, the new one or both.
    """
    sentences = array_remove(
        split(regexp_replace("value", f"[{WHITESPACE_CHARS}]+", ""), FULL_STOP), ""
    )
    section = raw_facts.filter(col("element_id") == element_id)
    section = section.select(
        "doc_id", explode(array_distinct(sentences)).alias("sentence")
    )
    digests = materialize(
        section.select("doc_id", unhex(sha2("sentence", 256)).alias("digest"))
    )
    sentence_counts = materialize(
        digests.groupBy("doc_id").agg(count("*").alias("row_count"))
    )
    reports = materialize(
        with_window_measures(
            company_reports(raw_documents).join(sentence_counts, "doc_id", "left_semi"),
            ["filer_code"],
            ["period_end", "doc_id"],
            previous_doc_id=lag_value("doc_id"),
            next_doc_id=lead_value("doc_id"),
        )
    )
    comparison_keys = reports.selectExpr(
        "doc_id",
        "stack(2, nvl2(previous_doc_id, doc_id, NULL), true, next_doc_id, false) AS (report_id, is_new)",
    ).filter("report_id IS NOT NULL")
    changes = (
        lookup_join(
            digests,
            comparison_keys,
            "doc_id",
            "inner",
            spread="digest",
            sizes=sentence_counts,
        )
        .groupBy("report_id", "digest")
        .agg(expr("max(is_new) AS in_new"), expr("NOT min(is_new) AS in_old"))
        .groupBy(col("report_id").alias("doc_id"))
        .agg(
            expr("count_if(in_new AND in_old) AS kept_count"),
            expr("count_if(NOT in_old) AS added_count"),
            expr("count_if(NOT in_new) AS removed_count"),
        )
    )
    return reports.select("doc_id", "filer_code", "period_end", "previous_doc_id").join(
        changes, "doc_id"
    )


def text_block_search(
    spark: SparkSession, folder: str, terms: Sequence[str] = ("為替", "訴訟", "esg")
) -> DataFrame:
    """Count search term mentions in filing text blocks. The default terms cover exchange rates, lawsuits and ESG."""
    return count_mentions(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents"), terms
    )


def risk_text_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each company's risk section changed since its previous annual report."""
    return compare_sections(
        *read_tables(spark, folder, "raw_financial_facts", "raw_documents"),
        RISK_SECTION_ELEMENT_ID,
    )
