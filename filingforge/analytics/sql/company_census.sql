-- uses: stg_companies
SELECT CASE grouping(industry, listing_status) WHEN 0 THEN 'detail' WHEN 1 THEN 'industry' ELSE 'total' END AS level,
    industry, listing_status, count(*) AS filer_count, count(*) FILTER (is_consolidated) AS consolidated_count,
    count(capital) AS capital_count, sum(capital)::DECIMAL(38, 0) AS total_capital
FROM stg_companies GROUP BY ROLLUP (industry, listing_status)
