"""Mapping from each published metric to its source elements in the five-year summary."""

from typing import NamedTuple

SUMMARY_PREFIX = "jpcrp_cor:"
SUMMARY_SUFFIX = "SummaryOfBusinessResults"


class Metric(NamedTuple):
    """A financial metric and its source summary elements, named without the prefix and suffix.

    ``fallback`` is used when ``preferred`` has no numeric value. If ``fallback_unit`` is set, its unit must match.
    """

    title: str
    preferred: str
    fallback: str | None = None
    fallback_unit: str | None = None

    @property
    def preferred_id(self) -> str:
        return SUMMARY_PREFIX + self.preferred + SUMMARY_SUFFIX

    @property
    def fallback_id(self) -> str | None:
        return self.fallback and SUMMARY_PREFIX + self.fallback + SUMMARY_SUFFIX


# Taxonomy element names per published column. IFRS elements take precedence over their Japanese GAAP equivalents,
# except for net assets per share: despite its name, EquityToAssetRatioIFRS is a per-share amount.
METRICS = {
    "net_sales": Metric("Net sales", "RevenueIFRS", "NetSales"),
    "ordinary_income": Metric("Ordinary income", "OrdinaryIncomeLoss"),
    "profit_before_tax": Metric("Profit before tax", "ProfitLossBeforeTaxIFRS"),
    "net_income": Metric("Net income", "NetIncomeLoss"),
    "profit_attributable_to_owners": Metric(
        "Profit due to the parent's owners",
        "ProfitLossAttributableToOwnersOfParentIFRS",
        "ProfitLossAttributableToOwnersOfParent",
    ),
    "comprehensive_income": Metric(
        "Comprehensive income",
        "ComprehensiveIncomeAttributableToOwnersOfParentIFRS",
        "ComprehensiveIncome",
    ),
    "net_assets": Metric(
        "Net assets", "EquityAttributableToOwnersOfParentIFRS", "NetAssets"
    ),
    "total_assets": Metric("Total assets", "TotalAssetsIFRS", "TotalAssets"),
    "capital_stock": Metric("Capital stock", "CapitalStock"),
    "total_issued_shares": Metric("Shares issued", "TotalNumberOfIssuedShares"),
    "net_assets_per_share": Metric(
        "Net assets per share",
        "NetAssetsPerShare",
        "EquityToAssetRatioIFRS",
        fallback_unit="JPYPerShares",
    ),
    "basic_eps": Metric(
        "Basic earnings per share",
        "BasicEarningsLossPerShareIFRS",
        "BasicEarningsLossPerShare",
    ),
    "diluted_eps": Metric(
        "Diluted earnings per share",
        "DilutedEarningsLossPerShareIFRS",
        "DilutedEarningsPerShare",
    ),
    "equity_to_asset_ratio": Metric(
        "Equity ratio", "RatioOfOwnersEquityToGrossAssetsIFRS", "EquityToAssetRatio"
    ),
    "roe": Metric(
        "Return on equity", "RateOfReturnOnEquityIFRS", "RateOfReturnOnEquity"
    ),
    "per": Metric(
        "Price-earnings ratio", "PriceEarningsRatioIFRS", "PriceEarningsRatio"
    ),
    "dividend_per_share": Metric("Dividend per share", "DividendPaidPerShare"),
    "interim_dividend_per_share": Metric(
        "Interim dividend per share", "InterimDividendPaidPerShare"
    ),
    "payout_ratio": Metric("Payout ratio", "PayoutRatio"),
    "cash_and_equivalents": Metric(
        "Cash and equivalents", "CashAndCashEquivalentsIFRS", "CashAndCashEquivalents"
    ),
    "operating_cash_flow": Metric(
        "Operating cash flow",
        "CashFlowsFromUsedInOperatingActivitiesIFRS",
        "NetCashProvidedByUsedInOperatingActivities",
    ),
    "investing_cash_flow": Metric(
        "Investing cash flow",
        "CashFlowsFromUsedInInvestingActivitiesIFRS",
        "NetCashProvidedByUsedInInvestingActivities",
    ),
    "financing_cash_flow": Metric(
        "Financing cash flow",
        "CashFlowsFromUsedInFinancingActivitiesIFRS",
        "NetCashProvidedByUsedInFinancingActivities",
    ),
}

METRIC_BY_ELEMENT = {
    element_id: name
    for name, metric in METRICS.items()
    for element_id in (metric.preferred_id, metric.fallback_id)
    if element_id
}
