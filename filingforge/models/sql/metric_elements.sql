-- Each metric with the names of its summary elements, in order of preference.
SELECT metric, 'jpcrp_cor:' || unnest(names) || 'SummaryOfBusinessResults' AS element_id,
    generate_subscripts(names, 1) AS choice
FROM (VALUES
    ('net_sales', ['RevenueIFRS', 'NetSales']),
    ('ordinary_income', ['OrdinaryIncomeLoss']),
    ('profit_before_tax', ['ProfitLossBeforeTaxIFRS']),
    ('net_income', ['NetIncomeLoss']),
    ('profit_attributable_to_owners',
        ['ProfitLossAttributableToOwnersOfParentIFRS', 'ProfitLossAttributableToOwnersOfParent']),
    ('comprehensive_income', ['ComprehensiveIncomeAttributableToOwnersOfParentIFRS', 'ComprehensiveIncome']),
    ('net_assets', ['EquityAttributableToOwnersOfParentIFRS', 'NetAssets']),
    ('total_assets', ['TotalAssetsIFRS', 'TotalAssets']),
    ('capital_stock', ['CapitalStock']),
    ('total_issued_shares', ['TotalNumberOfIssuedShares']),
    ('net_assets_per_share', ['NetAssetsPerShare', 'EquityToAssetRatioIFRS']),
    ('basic_eps', ['BasicEarningsLossPerShareIFRS', 'BasicEarningsLossPerShare']),
    ('diluted_eps', ['DilutedEarningsLossPerShareIFRS', 'DilutedEarningsPerShare']),
    ('equity_to_asset_ratio', ['RatioOfOwnersEquityToGrossAssetsIFRS', 'EquityToAssetRatio']),
    ('roe', ['RateOfReturnOnEquityIFRS', 'RateOfReturnOnEquity']),
    ('per', ['PriceEarningsRatioIFRS', 'PriceEarningsRatio']),
    ('dividend_per_share', ['DividendPaidPerShare']),
    ('interim_dividend_per_share', ['InterimDividendPaidPerShare']),
    ('payout_ratio', ['PayoutRatio']),
    ('cash_and_equivalents', ['CashAndCashEquivalentsIFRS', 'CashAndCashEquivalents']),
    ('operating_cash_flow',
        ['CashFlowsFromUsedInOperatingActivitiesIFRS', 'NetCashProvidedByUsedInOperatingActivities']),
    ('investing_cash_flow',
        ['CashFlowsFromUsedInInvestingActivitiesIFRS', 'NetCashProvidedByUsedInInvestingActivities']),
    ('financing_cash_flow',
        ['CashFlowsFromUsedInFinancingActivitiesIFRS', 'NetCashProvidedByUsedInFinancingActivities'])
) AS metrics(metric, names)
