-- uses: active_filings
SELECT industry, year(period_end)::INTEGER AS period_year, count(*) AS report_count,
    avg(submit_date - period_end) AS mean_days, median(submit_date - period_end) AS median_days,
    max(submit_date - period_end)::INTEGER AS max_days
FROM active_filings LEFT JOIN raw_companies USING (filer_code)
WHERE doc_type_code = '120' AND fund_code IS NULL AND submit_date - period_end IS NOT NULL GROUP BY ALL
