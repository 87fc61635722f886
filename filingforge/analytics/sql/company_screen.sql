-- uses: company_year_panel
SELECT filer_code, row_number() OVER (ORDER BY roe DESC, filer_code) AS rank_no, filer_name, sec_code, c.industry,
    doc_id, net_sales, roe, equity_to_asset_ratio, operating_cash_flow
FROM (
    SELECT * FROM company_year_panel
    WHERE fiscal_year BETWEEN 2022 AND 2024
        AND roe >= 0.05 AND equity_to_asset_ratio BETWEEN 0.3 AND 1 AND operating_cash_flow >= 0
    QUALIFY count(*) OVER (PARTITION BY filer_code) = 3 AND fiscal_year = 2024
) JOIN raw_companies c USING (filer_code)
WHERE listing_status = '上場'
