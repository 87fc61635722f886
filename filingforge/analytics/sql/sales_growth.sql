-- uses: company_year_panel
WITH RECURSIVE years AS (
    SELECT filer_code, fiscal_year, net_sales FROM company_year_panel WHERE net_sales > 0
), rises AS (
    SELECT *, 0 AS run FROM years
    UNION ALL
    SELECT y.*, run + 1 FROM rises r
    JOIN years y ON y.filer_code = r.filer_code AND y.fiscal_year = r.fiscal_year + 1 AND y.net_sales > r.net_sales
)
SELECT y.filer_code, y.fiscal_year, y.net_sales, y.net_sales / one.net_sales - 1 AS growth,
    pow(y.net_sales / four.net_sales, 0.25) - 1 AS compound_growth, max(run) AS rising_years
FROM rises y
LEFT JOIN years one ON one.filer_code = y.filer_code AND one.fiscal_year = y.fiscal_year - 1
LEFT JOIN years four ON four.filer_code = y.filer_code AND four.fiscal_year = y.fiscal_year - 4
GROUP BY ALL
