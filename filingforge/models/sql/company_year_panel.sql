-- uses: business_results, company_reports
SELECT r.filer_code, fiscal_year, doc_id, year_offset, industry, net_sales,
    coalesce(profit_attributable_to_owners, net_income) AS profit,
    net_assets, total_assets, equity_to_asset_ratio, roe, operating_cash_flow
FROM business_results r JOIN company_reports USING (doc_id) LEFT JOIN raw_companies c ON c.filer_code = r.filer_code
WHERE fiscal_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.filer_code, fiscal_year ORDER BY r.period_end DESC, submit_datetime DESC NULLS LAST, doc_id DESC) = 1
