-- uses: company_year_panel
SELECT industry, fiscal_year, count(*) AS company_count,
    avg(net_sales::DOUBLE) AS mean_net_sales, median(net_sales::DOUBLE) AS median_net_sales,
    avg(equity_to_asset_ratio::DOUBLE) FILTER (equity_to_asset_ratio <= 1) AS mean_equity_ratio,
    median(equity_to_asset_ratio::DOUBLE) FILTER (equity_to_asset_ratio <= 1) AS median_equity_ratio
FROM company_year_panel GROUP BY ALL
