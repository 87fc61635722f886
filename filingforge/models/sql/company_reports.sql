-- uses: active_filings
SELECT * FROM active_filings WHERE doc_type_code = '120' AND fund_code IS NULL AND filer_code IS NOT NULL
