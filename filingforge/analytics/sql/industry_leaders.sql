-- uses: company_year_panel
SELECT industry, fiscal_year, row_number() OVER by_size::INTEGER AS rank_no, filer_code, net_sales,
    net_sales / sum(net_sales::DOUBLE) OVER market AS sales_share,
    sum(net_sales::DOUBLE) OVER by_size / sum(net_sales::DOUBLE) OVER market AS cumulative_share
FROM company_year_panel WHERE industry IS NOT NULL AND net_sales > 0
WINDOW market AS (PARTITION BY industry, fiscal_year),
    by_size AS (PARTITION BY industry, fiscal_year ORDER BY net_sales DESC, filer_code)
QUALIFY rank_no <= 5
