"""Deduplicate overlapping five-year summaries into a panel with one row per company and fiscal year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filingforge.models.documents import company_reports
from filingforge.models.results import compute_key_figures, with_fiscal_year
from filingforge.operators.groups import max_row_per_group
from filingforge.sources.tables import read_tables

# Each panel figure takes the first non-null value among its source metrics.
PANEL_FIGURES = {
    "net_sales": ["net_sales"],
    "profit": ["profit_attributable_to_owners", "net_income"],
    "net_assets": ["net_assets"],
    "total_assets": ["total_assets"],
    "equity_to_asset_ratio": ["equity_to_asset_ratio"],
    "roe": ["roe"],
    "operating_cash_flow": ["operating_cash_flow"],
}

# Sort key that orders a company's reports from oldest to latest.
REPORT_ORDER = ["period_end", "submit_datetime", "doc_id"]


def build_year_panel(
    raw_facts: DataFrame,
    raw_documents: DataFrame,
    figures: Sequence[str] = tuple(PANEL_FIGURES),
) -> DataFrame:
    """Return each company's ``figures`` per fiscal year, all from the latest annual report covering that year.

    The result has one row per filer and year regardless of filing volume, so windows and joins by filer do not skew.
    """
    metrics = [metric for name in figures for metric in PANEL_FIGURES[name]]
    figures_df = compute_key_figures(raw_facts, metrics).selectExpr(
        "doc_id",
        "year_offset",
        *[f"coalesce({', '.join(PANEL_FIGURES[name])}) AS {name}" for name in figures],
    )
    candidates = with_fiscal_year(
        figures_df.join(company_reports(raw_documents), "doc_id")
    )
    latest_df = max_row_per_group(
        candidates,
        ["filer_code", "fiscal_year"],
        [*REPORT_ORDER, "year_offset", *figures],
    )
    return latest_df.drop("period_end", "submit_datetime")


def with_industry(panel: DataFrame, raw_companies: DataFrame) -> DataFrame:
    """Add ``industry`` to filer-year rows. It is null for filers missing from the filer master."""
    return panel.join(
        raw_companies.select("filer_code", "industry"), "filer_code", "left"
    )


def company_year_panel(
    spark: SparkSession, folder: str, figures: Sequence[str] = tuple(PANEL_FIGURES)
) -> DataFrame:
    """Return one row per company and fiscal year from the latest report, with the company's industry."""
    *tables, raw_companies = read_tables(
        spark, folder, "raw_financial_facts", "raw_documents", "raw_companies"
    )
    panel = with_industry(build_year_panel(*tables, figures), raw_companies)
    return panel.selectExpr(
        "filer_code", "fiscal_year", "doc_id", "year_offset", "industry", *figures
    )
