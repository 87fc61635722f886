-- uses: summary_facts, metric_sources, documents_latest
SELECT * FROM (
    SELECT doc_id, filer_code, sec_code, corporate_number, filer_name, period_end, year_offset,
        year(period_end) + year_offset AS fiscal_year, metric, metric_value
    FROM (SELECT DISTINCT doc_id, year_offset FROM summary_facts WHERE is_picked)
    LEFT JOIN metric_sources USING (doc_id, year_offset)
    LEFT JOIN documents_latest USING (doc_id)
) PIVOT (max(metric_value) FOR metric IN (
    'net_sales', 'ordinary_income', 'profit_before_tax', 'net_income', 'profit_attributable_to_owners',
    'comprehensive_income', 'net_assets', 'total_assets', 'capital_stock', 'total_issued_shares',
    'net_assets_per_share', 'basic_eps', 'diluted_eps', 'equity_to_asset_ratio', 'roe', 'per', 'dividend_per_share',
    'interim_dividend_per_share', 'payout_ratio', 'cash_and_equivalents', 'operating_cash_flow',
    'investing_cash_flow', 'financing_cash_flow'))
