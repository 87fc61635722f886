-- uses: business_results
SELECT fiscal_year, metric, count(*) AS row_count, count(figure) AS filled_count,
    count(DISTINCT filer_code) FILTER (figure IS NOT NULL) AS filer_count, count(figure) / count(*) AS filled_share
FROM business_results UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(
    * EXCLUDE (doc_id, filer_code, sec_code, corporate_number, filer_name, period_end, year_offset, fiscal_year))))
GROUP BY ALL
