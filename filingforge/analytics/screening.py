"""Screen listed companies against metric bounds that must hold over several years."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc_nulls_last, lit, max_by, struct

from filingforge import codes
from filingforge.models.panel import PANEL_FIGURES, build_year_panel
from filingforge.operators.ordered import with_window_measures, position
from filingforge.session import materialize
from filingforge.sources.tables import read_tables

# Maps a company-year panel metric to its inclusive (min, max) bounds; None means unbounded on that side.
MetricBounds = Mapping[str, Sequence[float | Decimal | None]]

STEADY_EARNER_BOUNDS: MetricBounds = {
    "roe": (0.05, None),
    "equity_to_asset_ratio": (0.3, 1),
    "operating_cash_flow": (0, None),
}
OUTPUT_METRICS = ("net_sales", "roe", "equity_to_asset_ratio", "operating_cash_flow")


def screen_companies(
    panel: DataFrame,
    raw_companies: DataFrame,
    first_year: int,
    last_year: int,
    bounds: MetricBounds,
    rank_by: str,
) -> DataFrame:
    """Return listed companies that satisfy all ``bounds`` in every year, with their ``panel`` row for ``last_year``.

    A missing year or a null in a bounded metric fails the screen. ``rank_no`` orders by ``rank_by`` descending with
    nulls last, then by filer code.
    """
    in_bounds = panel.filter(col("fiscal_year").between(first_year, last_year))
    for name, (min_value, max_value) in bounds.items():
        # Convert via str so that 0.3 is compared as an exact decimal, not as its floating-point approximation.
        low, high = (
            col(name) if bound is None else lit(Decimal(str(bound)))
            for bound in (min_value, max_value)
        )
        in_bounds = in_bounds.filter(col(name).between(low, high))
    metrics = [name for name in panel.columns if name in PANEL_FIGURES]
    company_stats = in_bounds.groupBy("filer_code").agg(
        count("*").alias("years"),
        max_by(struct("doc_id", *metrics), "fiscal_year").alias("last"),
    )
    qualified = (
        company_stats.filter(col("years") == last_year - first_year + 1)
        .join(raw_companies.filter(col("listing_status") == codes.LISTED), "filer_code")
        .select("filer_code", "filer_name", "sec_code", "industry", "last.*")
    )
    ranked = with_window_measures(
        materialize(qualified),
        [],
        [desc_nulls_last(rank_by), "filer_code"],
        rank_no=position(),
    )
    return ranked.select("filer_code", "rank_no", *qualified.columns[1:])


def company_screen(
    spark: SparkSession,
    folder: str,
    first_year: int = 2022,
    last_year: int = 2024,
    bounds: MetricBounds = STEADY_EARNER_BOUNDS,
    rank_by: str = "roe",
) -> DataFrame:
    """Rank the listed companies whose metrics stay within the bounds in every year of the range."""
    metrics = list(dict.fromkeys([*OUTPUT_METRICS, *bounds, rank_by]))
    if first_year > last_year or not PANEL_FIGURES.keys() >= set(metrics):
        raise ValueError(
            f"give a range of years, and figures among {', '.join(PANEL_FIGURES)}"
        )
    *tables, raw_companies = read_tables(
        spark, folder, "raw_financial_facts", "raw_documents", "raw_companies"
    )
    return screen_companies(
        build_year_panel(*tables, metrics),
        raw_companies,
        first_year,
        last_year,
        bounds,
        rank_by,
    )
