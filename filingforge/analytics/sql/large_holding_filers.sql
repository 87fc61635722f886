-- uses: active_filings
SELECT filer_code, c.filer_name, count(*) AS report_count, count(DISTINCT issuer_code) AS issuer_count,
    max(submit_date) AS last_submit_date, row_number() OVER (ORDER BY count(*) DESC, filer_code)::INTEGER AS rank_no
FROM active_filings LEFT JOIN raw_companies c USING (filer_code)
WHERE doc_type_code = '350' AND filer_code IS NOT NULL GROUP BY filer_code, c.filer_name QUALIFY rank_no <= 20
