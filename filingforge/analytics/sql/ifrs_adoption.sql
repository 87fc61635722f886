-- uses: company_reports, metric_sources
WITH kept AS (
    SELECT DISTINCT ON (filer_code, fiscal_year) filer_code, year(period_end) AS fiscal_year, is_ifrs
    FROM company_reports
    JOIN (SELECT doc_id, bool_or(is_ifrs) AS is_ifrs FROM metric_sources WHERE year_offset = 0 GROUP BY ALL)
        USING (doc_id)
    WHERE period_end IS NOT NULL ORDER BY period_end DESC, submit_datetime DESC NULLS LAST, doc_id DESC
)
SELECT industry, k.fiscal_year, count(*) AS company_count, count(*) FILTER (k.is_ifrs) AS ifrs_count,
    count(*) FILTER (k.is_ifrs AND NOT earlier.is_ifrs) AS switch_count
FROM kept k
LEFT JOIN kept earlier ON earlier.filer_code = k.filer_code AND earlier.fiscal_year = k.fiscal_year - 1
LEFT JOIN raw_companies c ON c.filer_code = k.filer_code
GROUP BY ALL
